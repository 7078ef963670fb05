"""Change feeds: which entries appeared or disappeared between consecutive observations.

Daily feed
    Each observed day D after the first is compared with the previous observed day P, however
    far back; all snapshots of a day form one population. A row on D whose id is absent from P
    (or NULL) is an addition dated D; a row on P whose id is absent from D is a removal dated D,
    except that a NULL id always reads as an addition. Duplicated rows are repeated in the
    output; an id present on both days gives nothing, whatever the counts.

Plan
    Every history row, reduced to ``(day, id)``, is tagged through a broadcast calendar with its
    day's neighbours and emits two records: "present on D" (unless D is the first day) and
    "present on the day before next(D)" keyed by next(D). One ``groupBy(day, id)`` with partial
    aggregation then sums both flags, so the history crosses the network once, already reduced
    to one row per distinct ``(day, id)`` per map task. NULL ids match nothing; they form one
    group per day in the same aggregate and only their counts matter. Duplicates travel as
    counts and are expanded at the end.

Weekly and monthly feeds roll the daily feed up per period: an id is kept when its first and
last change in the period point the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import BROADCAST_ROWS, broadcast_if_small, repeat_rows
from snapdiff.functions.timeaxis import after, day_of, month_start, week_start
from snapdiff.operators.calendar import shared_neighbours
from snapdiff.schema import CUTOFF, IMAGE_CREATED, IMAGE_DAY


def change_counts_on_axis(
    points: DataFrame,
    axis: str,
    key: str = "id",
    calendar: DataFrame | None = None,
    max_calendar_rows: int = BROADCAST_ROWS,
    null_earlier_is_added: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Changes between consecutive values of ``axis``, with duplicates as a count.

    ``points`` has one row per history row with columns ``axis`` and ``key``. The result has
    ``axis``, ``key``, ``is_added`` and ``copies`` (how many identical feed rows it stands for).
    A NULL key never matches: on the later side it is an addition; on the earlier side it is
    an addition too, unless ``null_earlier_is_added`` is off. With ``weight``, each point
    stands for that many history rows (points pre-aggregated to counts).
    """
    cal = calendar if calendar is not None else shared_neighbours(points, axis, max_calendar_rows)
    tagged = points.join(cal, axis)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    now = F.struct(
        F.when(F.col("prev").isNotNull(), F.col(axis)).alias(axis),
        w.alias("now"),
        F.lit(0).cast("long").alias("was"),
    )
    was = F.struct(F.col("next").alias(axis), F.lit(0).cast("long").alias("now"), w.alias("was"))
    records = tagged.select(key, F.inline(F.array(now, was))).where(F.col(axis).isNotNull())

    # One partial aggregate for all keys; NULL keys form one group per axis value, and a large
    # NULL group collapses map-side like any other.
    sums = records.groupBy(axis, key).agg(F.sum("now").alias("now"), F.sum("was").alias("was"))
    is_null = F.col(key).isNull()
    total = F.col("now") + F.col("was")
    keyed = F.array(F.struct((F.col("was") == 0).alias("is_added"), total.alias("copies")))
    if null_earlier_is_added:
        unkeyed = F.array(F.struct(F.lit(True).alias("is_added"), total.alias("copies")))
    else:
        unkeyed = F.array(
            F.struct(F.lit(True).alias("is_added"), F.col("now").alias("copies")),
            F.struct(F.lit(False).alias("is_added"), F.col("was").alias("copies")),
        )
    keep = is_null | (F.col("now") == 0) | (F.col("was") == 0)
    return (
        sums.where(keep)
        .select(axis, key, F.inline(F.when(is_null, unkeyed).otherwise(keyed)))
        .where(F.col("copies") > 0)
    )


def daily_points(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """``(day, id)`` for every history row after the cutoff: the only columns the feed reads."""
    return after(history, since).select(day_of(IMAGE_CREATED).alias("day"), "id")


def daily_change_multiplicities(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """The daily feed before expansion: ``day, id, is_added, copies``."""
    return change_counts_on_axis(daily_points(history, since), "day")


def daily_changes(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Daily feed of additions and removals: ``day, id, is_added``, one row per change."""
    return repeat_rows(daily_change_multiplicities(history, since), "copies").select(
        "day", "id", "is_added"
    )


def change_digest(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """The daily feed for readers: ``day, id, is_added, domain, name, permalink``.

    An added entry shows what it was called on its day, a removed one what it was called on the observed
    day before: one row per distinct ``(domain, name, permalink)``. Rows without an id give nothing, but
    their days count as observed.

    Changes are found on ``(day, id)`` alone. Only the rows that they point at are then read with names.
    """
    h = after(history, since)
    points = h.select(day_of(IMAGE_CREATED).alias("day"), "id")
    calendar = shared_neighbours(points, "day")
    moved = change_counts_on_axis(points.where(F.col("id").isNotNull()), "day", calendar=calendar)
    pointers = broadcast_if_small(
        moved.join(calendar, "day").select(
            "day",
            F.col("id").alias("_moved_id"),
            "is_added",
            F.when(F.col("is_added"), F.col("day")).otherwise(F.col("prev")).alias("_named_on"),
        )
    )
    match = (F.col("id") == F.col("_moved_id")) & (day_of(IMAGE_CREATED) == F.col("_named_on"))
    if IMAGE_DAY in h.columns:
        match = match & (F.col(IMAGE_DAY) == F.to_date("_named_on"))
    return h.join(pointers, match).select("day", "id", "is_added", "domain", "name", "permalink").distinct()


def period_changes(daily: DataFrame, period: str) -> DataFrame:
    """Net change per id per ``week`` or ``month``, rolled up from a daily feed.

    NULL ids are dropped. ``min_by``/``max_by`` pick the direction on the id's earliest and
    latest day in the period; both are partial aggregates, so one shuffle on ``(period, id)``
    suffices and no event reaches a join. A non-null id has one direction per day, so ties on
    the day are harmless.
    """
    start = {"week": week_start, "month": month_start}[period]
    return (
        daily.where(F.col("id").isNotNull())
        .groupBy(start("day").alias(period), "id")
        .agg(
            F.min_by("is_added", "day").alias("first"),
            F.max_by("is_added", "day").alias("last"),
        )
        .where(F.col("first") == F.col("last"))
        .select(period, "id", F.col("last").alias("is_added"))
    )


def weekly_changes(daily: DataFrame) -> DataFrame:
    """Net change per id per Monday-started week: ``week, id, is_added``."""
    return period_changes(daily, "week")


def monthly_changes(daily: DataFrame) -> DataFrame:
    """Net change per id per calendar month: ``month, id, is_added``."""
    return period_changes(daily, "month")


def _added_removed(df: DataFrame, axis: str, weight: str | None = None) -> DataFrame:
    w = F.col(weight) if weight else F.lit(1)
    return df.groupBy(axis).agg(
        F.sum(F.when(F.col("is_added"), w).otherwise(0)).cast("long").alias("added"),
        F.sum(F.when(~F.col("is_added"), w).otherwise(0)).cast("long").alias("removed"),
    )


def daily_change_counts(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Additions and removals per observed day that has any: ``day, added, removed``.

    Counted from the feed's multiplicities, so duplicated rows are never expanded.
    """
    return _added_removed(daily_change_multiplicities(history, since), "day", "copies")


def period_change_counts(changes: DataFrame, period: str) -> DataFrame:
    """Additions and removals per period of a weekly or monthly feed."""
    return _added_removed(changes, period)


def largest_daily_removals(
    history: DataFrame, since: str | None = CUTOFF, top: int = 5
) -> DataFrame:
    """The ``top`` observed days with the most removals, ties to the earlier day.

    Days without removals are left out. The top-k is a ``TakeOrderedAndProject`` over the
    per-day totals; only ``top`` rows are ranked afterwards.
    """
    per_day = (
        daily_change_multiplicities(history, since)
        .where(~F.col("is_added"))
        .groupBy("day")
        .agg(F.sum("copies").cast("long").alias("removed"))
    )
    best = per_day.orderBy(F.desc("removed"), F.asc("day")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("removed"), F.asc("day")))
    return best.select(rank.cast("int").alias("rank"), "day", "removed")


def changes_between_images(
    history: DataFrame, since: str = "2022-02-01 00:00:00"
) -> DataFrame:
    """Entries added and removed between two snapshot instants, however far apart.

    A is the earliest instant on or after ``since``; B is the newest instant. Rows sharing an
    instant form one population, whatever their tag. Both instants are scalar subqueries, so the
    scan reads the two populations only.
    """
    ts = F.col(IMAGE_CREATED)
    first = history.where(ts >= F.lit(since).cast("timestamp_ntz")).agg(F.min(IMAGE_CREATED)).scalar()
    last = history.agg(F.max(IMAGE_CREATED)).scalar()
    both = history.where((ts == first) | (ts == last)).select(
        "id",
        F.when(ts == last, 1).otherwise(0).alias("now"),
        F.when(ts == first, 1).otherwise(0).alias("was"),
    )
    keyed = (
        both.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sum("now").alias("now"), F.sum("was").alias("was"))
        .where((F.col("now") == 0) | (F.col("was") == 0))
        .select("id", (F.col("was") == 0).alias("is_added"), (F.col("now") + F.col("was")).alias("copies"))
    )
    unkeyed = (
        both.where(F.col("id").isNull())
        .agg(F.sum(F.col("now") + F.col("was")).alias("copies"))
        .select(F.lit(None).cast("string").alias("id"), F.lit(True).alias("is_added"), "copies")
        .where(F.col("copies") > 0)
    )
    return repeat_rows(keyed.unionByName(unkeyed), "copies")


def image_change_counts(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Snapshot-by-snapshot additions and removals, to spot broken or partial scrapes.

    One row per snapshot instant after the first: ``image_created``, ``prev_created``, its
    ``rows``, and how many rows were ``added`` or ``removed`` against the previous instant.
    Rows without an id match nothing, so they count as added at the later instant and as
    removed at the earlier one.
    """
    points = after(history, since).select(F.col(IMAGE_CREATED).alias("instant"), "id")
    cal = shared_neighbours(points, "instant")
    moved = _added_removed(
        change_counts_on_axis(points, "instant", calendar=cal, null_earlier_is_added=False),
        "instant",
        "copies",
    )
    sizes = points.groupBy("instant").agg(F.count(F.lit(1)).alias("rows"))
    return (
        cal.where(F.col("prev").isNotNull())
        .join(sizes, "instant")
        .join(moved, "instant", "left")
        .select(
            F.col("instant").alias("image_created"),
            F.col("prev").alias("prev_created"),
            "rows",
            F.coalesce("added", F.lit(0)).cast("long").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        )
    )
