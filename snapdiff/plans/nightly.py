"""The nightly run: load what is missing, bring the stored tables up to date, report corrections.

The derived tables are updated, not rebuilt: the catalog by merging new snapshots into it, the daily feed on the days
they reach, and the weekly and monthly feeds in the periods of those days. Each table is replaced in one step. What
the tables cover is written down last. So if a run dies midway, every table is whole, and the next run takes up
the same snapshots again and completes what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapdiff.functions.frames import broadcast_if_small
from snapdiff.functions.timeaxis import month_start, week_start
from snapdiff.operators.changes import monthly_changes, weekly_changes
from snapdiff.plans.incremental import extend_daily_feed, merge_catalog
from snapdiff.plans.refresh import PERIODS, load, store_catalog, store_feeds
from snapdiff.plans.sync import sync
from snapdiff.schema import (
    CHANGE_SCHEMA,
    CUTOFF,
    DAILY_TABLE,
    HISTORY_SCHEMA,
    IMAGE_CREATED,
    IMAGE_DAY,
    IMAGE_HASH,
    IMAGE_TAG,
    MONTHLY_TABLE,
    WEEKLY_TABLE,
)
from snapdiff.sources.tables import read_history, table_path
from snapdiff.sources.versions import read_folders, read_table, replace_partitions, replace_table, version_folders, version_numbers

COVERED_TABLE = "covered_snapshots"
DESCRIPTOR = [IMAGE_HASH, IMAGE_TAG, IMAGE_CREATED]
# The snapshots that the stored tables cover, each with the version of the daily feed that was last reported.
COVERED_SCHEMA = StructType([*(HISTORY_SCHEMA[c] for c in DESCRIPTOR), StructField("feed_version", LongType(), True)])


def start_tables(spark: SparkSession, history_path: str, target: str, since: str | None = CUTOFF) -> None:
    """Build and store all four derived tables, ready for nightly updates."""
    history = read_history(spark, history_path)
    covered = history.select(*DESCRIPTOR).distinct().checkpoint()
    store_catalog(history, target, since)
    store_feeds(history, target, since)
    _cover(spark, covered, target)


def _cover(spark: SparkSession, snapshots: DataFrame, target: str) -> None:
    version = version_numbers(spark, table_path(target, DAILY_TABLE))[-1]
    rows = snapshots.select(*DESCRIPTOR, F.lit(version).cast("long").alias("feed_version"))
    replace_table(rows.coalesce(1), table_path(target, COVERED_TABLE))


def _refresh_periods(spark: SparkSession, target: str, name: str, days: list) -> None:
    """Recompute the stored feed ``name`` in the periods that hold ``days``."""
    period = PERIODS[name]
    of, build = (week_start, weekly_changes) if name == WEEKLY_TABLE else (month_start, monthly_changes)
    reached = spark.createDataFrame([(d,) for d in days], "day TIMESTAMP_NTZ").select(of("day").alias(period)).distinct()
    values = [r[0] for r in reached.collect()]
    daily = load(spark, target, DAILY_TABLE)
    rows = build(daily.where(of("day").isin([F.lit(v) for v in values])))
    replace_partitions(rows, table_path(target, name), period, values)


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the daily feed that occur a different number of times in ``before`` and ``after``.

    Columns: day, id, is_added, rows_before, rows_after. Null ids equal each other.
    """
    sides = before.select("*", F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select("*", F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    counts = sides.groupBy("day", "id", "is_added").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
    return counts.where(F.col("rows_before") != F.col("rows_after"))


def nightly_update(
    spark: SparkSession,
    manifest: DataFrame,
    exports: DataFrame,
    history_path: str,
    target: str,
    since: str | None = CUTOFF,
) -> DataFrame:
    """Load all pending snapshots, update the stored tables in ``target``, and return the feed's corrections.

    Corrections are what readers of the daily feed have to change since the last finished run (see
    :func:`corrections`): new days, and revised ones where a snapshot was back-filled. Tables that aren't there
    yet are built from the history as it was before the load.
    """
    covered_path, feed_path = table_path(target, COVERED_TABLE), table_path(target, DAILY_TABLE)
    if not version_numbers(spark, covered_path):
        start_tables(spark, history_path, target, since)
    # A snapshot that was taken out of the history may be loaded again now, and is new to the tables then.
    held = read_history(spark, history_path).select(*DESCRIPTOR).distinct()
    covered = read_table(spark, covered_path, COVERED_SCHEMA).join(held, DESCRIPTOR, "left_semi").checkpoint()
    sync(spark, manifest, exports, history_path, dry_run=False)

    history = read_history(spark, history_path)
    reported = covered.agg(F.max("feed_version")).first()[0] or version_numbers(spark, feed_path)[0]
    loaded = history.select(*DESCRIPTOR).distinct().checkpoint()
    new = loaded.join(covered, DESCRIPTOR, "left_anti").checkpoint()
    days = sorted({r[0].date() for r in new.select(IMAGE_CREATED).collect()})
    if days:
        of_days = history.where(F.col(IMAGE_DAY).isin(days)) if IMAGE_DAY in history.columns else history
        new_rows = of_days.join(broadcast_if_small(new), DESCRIPTOR, "left_semi")
        merge_catalog(spark, target, new_rows, since)
        extend_daily_feed(spark, history, new_rows, target, since)

    # Only partitions that differ between the two versions can hold corrections.
    old, now = set(version_folders(spark, feed_path, reported)), set(version_folders(spark, feed_path))
    before, after = (read_folders(spark, feed_path, CHANGE_SCHEMA, sorted(f)) for f in (old - now, now - old))
    changed = [r[0] for r in before.select("day").unionByName(after.select("day")).distinct().collect()]
    if changed:
        for name in (WEEKLY_TABLE, MONTHLY_TABLE):
            _refresh_periods(spark, target, name, changed)
    found = corrections(before, after).checkpoint()
    if days or changed:
        _cover(spark, loaded, target)
    return found
