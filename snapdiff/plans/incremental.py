"""Keeping the stored catalog and daily feed current without rebuilding them.

Catalog merge
    The stored catalog is partitioned by the day on which an entry was last seen, so entries gone for long
    stay untouched. Each row also holds how many first rows its id has. With that, the m x n rows of an id
    give back its m first and n last rows, and a merge reads the stored catalog and the new rows, never
    the old history:

    * first sightings of the new rows are combined with the stored ones (the earlier wins; equal instants
      add up), and so are last rows (the later wins);
    * ``exists_in_latest`` is recomputed for untouched entries when the newest instant moves.

    New rows are whole snapshots. Merging one again replaces what it gave before, so a repeated merge
    changes nothing. All changed partitions are replaced in one step, so a merge that is cut off leaves the old
    catalog, and can be repeated.

Daily append
    New rows change the feed of their own days and of the observed day after each. Those days
    are recomputed from the history of just those days and their predecessors (pruned by the
    history's day partitions) and replace their partitions of the stored feed; a day left with
    no changes has its partition emptied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import broadcast_if_small, repeat_rows
from snapdiff.functions.timeaxis import after, day_of, instant
from snapdiff.operators.calendar import shared_neighbours
from snapdiff.operators.catalog import first_sightings
from snapdiff.operators.changes import change_counts_on_axis, daily_changes
from snapdiff.plans.refresh import FIRST_ROWS, SEEN_DAY, STORED_CATALOG, load, newest_without_id, store_feed
from snapdiff.schema import (
    CATALOG_COLUMNS,
    CATALOG_TABLE,
    CHANGE_SCHEMA,
    CUTOFF,
    DAILY_TABLE,
    ENTRY_COLUMNS,
    IMAGE_CREATED,
    IMAGE_DAY,
    IMAGE_HASH,
    IMAGE_TAG,
)
from snapdiff.sources.tables import table_path
from snapdiff.sources.versions import read_table, replace_partitions, version_numbers

FIRST_COLUMNS = ["first_seen", "first_seen_in_tag", "first_seen_in_image"]
LAST_COLUMNS = ["last_seen", "last_seen_in_tag", "last_seen_in_image"]


def merge_catalog(
    spark: SparkSession, target: str, new_rows: DataFrame, since: str | None = CUTOFF
) -> DataFrame:
    """Merge newly loaded snapshots into the stored catalog by id; return it read back."""
    path = table_path(target, CATALOG_TABLE)
    stored = read_table(spark, path, STORED_CATALOG)
    n = after(new_rows, since)
    fresh = first_sightings(n).checkpoint()
    newest = max((t for t in (d.agg(F.max("last_seen")).first()[0] for d in (stored, fresh)) if t), default=None)
    in_latest = F.coalesce(F.col("last_seen") == instant(newest and newest.isoformat(sep=" ")), F.lit(False))
    merged_again = broadcast_if_small(n.select(IMAGE_CREATED, IMAGE_TAG, IMAGE_HASH).distinct())

    def not_replaced(rows: DataFrame, columns: list[str]) -> DataFrame:
        # What an earlier merge of the same snapshots gave comes anew from the new rows.
        match = [F.col(c).eqNullSafe(merged_again[k]) for c, k in zip(columns, merged_again.columns)]
        return rows.join(merged_again, match, "left_anti")

    # Touched ids, with their last sighting among the new and among the stored rows.
    new_last = broadcast_if_small(
        fresh.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("last_seen").alias("_new_last"))
    )
    mine = stored.join(new_last, "id")
    sides = new_last.join(mine.groupBy("id").agg(F.max("last_seen").alias("_old_last")), "id", "left").checkpoint()

    # An id's m x n stored rows: each first row occurs n times, each last row m times.
    of_id = Window.partitionBy("id")
    known = mine.groupBy("id", *FIRST_COLUMNS, FIRST_ROWS).agg(F.count(F.lit(1)).alias("_n"))
    known = known.withColumn("copies", (F.col("_n") * F.col(FIRST_ROWS) / F.sum("_n").over(of_id)).cast("long"))
    firsts = (
        not_replaced(known, FIRST_COLUMNS)
        .select("id", *FIRST_COLUMNS, "copies")
        .unionByName(
            fresh.where(F.col("id").isNotNull()).select(
                "id",
                "first_seen",
                F.col("first_tag").alias("first_seen_in_tag"),
                F.col("first_hash").alias("first_seen_in_image"),
                "copies",
            )
        )
        .withColumn("_first", F.min("first_seen").over(of_id))
        .where(F.col("first_seen") == F.col("_first"))
        .withColumn(FIRST_ROWS, F.sum("copies").over(of_id))
        .select("id", *FIRST_COLUMNS, FIRST_ROWS, "copies")
    )
    take_new = sides.where(F.coalesce(F.col("_new_last") >= F.col("_old_last"), F.lit(True))).select(
        F.col("id").alias("_id"), F.col("_new_last").alias("_at")
    )
    new_lasts = n.join(take_new, (n["id"] == take_new["_id"]) & (n[IMAGE_CREATED] == take_new["_at"]), "left_semi")
    old_lasts = (
        not_replaced(mine.where(F.col("last_seen") >= F.col("_new_last")), LAST_COLUMNS)
        .groupBy(*ENTRY_COLUMNS, *LAST_COLUMNS, FIRST_ROWS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_n", (F.col("_n") / F.col(FIRST_ROWS)).cast("long"))
        .drop(FIRST_ROWS)
    )
    lasts = new_lasts.select(
        *ENTRY_COLUMNS,
        F.col(IMAGE_CREATED).alias("last_seen"),
        F.col(IMAGE_TAG).alias("last_seen_in_tag"),
        F.col(IMAGE_HASH).alias("last_seen_in_image"),
    ).unionByName(repeat_rows(old_lasts, "_n", spread=False))
    rebuilt = lasts.join(repeat_rows(firsts, "copies"), "id")

    # The days whose partitions change: where touched ids were and will be, and where flags flip.
    unnamed = fresh.where(F.col("id").isNull()).select(F.to_date("last_seen").alias(SEEN_DAY), "last_seen")
    flipped = stored.where(F.col("id").isNotNull() & (F.col("exists_in_latest") != in_latest))
    moved = sides.select(F.explode(F.array("_old_last", F.greatest("_old_last", "_new_last"))).alias("last_seen"))
    changed = (
        moved.select(F.to_date("last_seen").alias(SEEN_DAY))
        .unionByName(flipped.select(SEEN_DAY))
        .unionByName(unnamed.select(SEEN_DAY))
        .where(F.col(SEEN_DAY).isNotNull())
        .distinct()
    )
    days = [r[0] for r in changed.collect()]
    if not days:
        return load(spark, target, CATALOG_TABLE)
    of_days = stored.where(F.col(SEEN_DAY).isin(days))
    marks = newest_without_id(
        unnamed.unionByName(of_days.where(F.col("id").isNull()).select(SEEN_DAY, "last_seen"))
    )
    content = (
        of_days.where(F.col("id").isNotNull())
        .join(new_last, "id", "left_anti")
        .drop("exists_in_latest", SEEN_DAY)
        .unionByName(rebuilt)
        .withColumns({"exists_in_latest": in_latest, SEEN_DAY: F.to_date("last_seen")})
        .unionByName(marks)
    )
    replace_partitions(content.select(*STORED_CATALOG.names), path, SEEN_DAY, days)
    return load(spark, target, CATALOG_TABLE)


def start_daily_feed(history: DataFrame, target: str, since: str | None = CUTOFF) -> None:
    """Build the daily feed from scratch and store it partitioned by day."""
    store_feed(daily_changes(history, since), target, DAILY_TABLE)


def _day_literal(value) -> str:
    return value.isoformat(sep=" ")


def extend_daily_feed(
    spark: SparkSession,
    history: DataFrame,
    new_rows: DataFrame,
    target: str,
    since: str | None = CUTOFF,
) -> DataFrame:
    """Bring the stored daily feed up to date after ``new_rows`` joined ``history``.

    ``history`` must already hold the new rows. Returns the stored feed, read back.
    """
    keep = [IMAGE_DAY] if IMAGE_DAY in history.columns else []
    points = after(history, since).select(day_of(IMAGE_CREATED).alias("day"), "id", *keep)
    new_days = after(new_rows, since).select(day_of(IMAGE_CREATED).alias("day"))
    return refresh_feed_days(spark, points, new_days, target)


def refresh_feed_days(
    spark: SparkSession,
    points: DataFrame,
    new_days: DataFrame,
    target: str,
    weight: str | None = None,
    observed_days: DataFrame | None = None,
) -> DataFrame:
    """Recompute the stored daily feed on the days that ``new_days`` reach.

    ``points`` holds ``day`` and ``id`` for all history after the cutoff (optionally a
    ``weight`` column of row counts, and the history's ``sg_image_day`` partition column for
    pruning). ``observed_days`` lists every observed day when the caller keeps that list;
    otherwise it is derived from ``points``. The days reached are the new days and the observed
    day after each; they are few, so their list is small enough to name partitions with.
    """
    days = observed_days if observed_days is not None else points.select("day")
    cal = shared_neighbours(days, "day")
    reach = (
        new_days.select("day")
        .distinct()
        .join(cal, "day")
        .select(F.explode(F.array("day", "next")).alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    # The reached days with their predecessors: a handful of rows, fetched in one job.
    pairs = reach.join(cal, "day").select("day", "prev").collect()
    affected = sorted(r["day"] for r in pairs)
    if not affected:
        return load(spark, target, DAILY_TABLE)
    prior = {r["prev"] for r in pairs if r["prev"] is not None}
    needed = sorted(set(affected) | prior)
    wanted = F.col("day").isin([_day_value(d) for d in needed])
    if IMAGE_DAY in points.columns:
        wanted = wanted & F.col(IMAGE_DAY).isin([d.date() for d in needed])
    reached = F.col("day").isin([_day_value(d) for d in affected])
    cols = ["day", "id"] + ([weight] if weight else [])
    counts = change_counts_on_axis(
        points.where(wanted).select(*cols), "day", calendar=cal, weight=weight
    ).where(reached)
    rows = repeat_rows(counts, "copies").select("day", "id", "is_added")
    replace_partitions(rows, table_path(target, DAILY_TABLE), "day", affected)
    return load(spark, target, DAILY_TABLE)


def ensure_feed(spark: SparkSession, target: str) -> None:
    """Create an empty stored daily feed unless one exists."""
    if not version_numbers(spark, table_path(target, DAILY_TABLE)):
        store_feed(spark.createDataFrame([], CHANGE_SCHEMA), target, DAILY_TABLE)


def _day_value(day) -> F.Column:
    return F.lit(_day_literal(day)).cast("timestamp_ntz")
