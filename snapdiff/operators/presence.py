"""When each entry was present: sightings, runs of consecutive observed days, returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import BROADCAST_ROWS, broadcast_if_small
from snapdiff.functions.timeaxis import after, day_of, week_start
from snapdiff.schema import CUTOFF, IMAGE_CREATED


def entity_sightings(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Per non-null id: distinct snapshot instants, first and last, and distinct domains.

    Both distinct counts come from partial aggregates over narrow projections that meet in one
    join on ``id``.
    """
    h = after(history, since).where(F.col("id").isNotNull())
    instants = (
        h.select("id", IMAGE_CREATED)
        .distinct()
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.min(IMAGE_CREATED).alias("first_seen"),
            F.max(IMAGE_CREATED).alias("last_seen"),
        )
    )
    domains = (
        h.select("id", "domain")
        .distinct()
        .groupBy("id")
        .agg(F.count("domain").alias("domains"))
    )
    return instants.join(domains, "id").select(
        "id", "images", "first_seen", "last_seen", F.col("domains").cast("long")
    )


def presence_spans(
    history: DataFrame, since: str | None = CUTOFF, max_calendar_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Maximal runs of consecutive observed days on which each non-null id is present.

    Observed days get an ordinal from a broadcast calendar; within one id, consecutive
    ordinals minus the row number is constant along a run (gaps and islands). An id has at most
    one row per observed day here, so no window partition outgrows the calendar.
    """
    h = after(history, since)
    days = h.select(day_of(IMAGE_CREATED).alias("day")).distinct()
    ordinals = broadcast_if_small(
        days.select("day", F.row_number().over(Window.orderBy("day")).alias("ordinal")),
        max_calendar_rows,
    )
    present = (
        h.where(F.col("id").isNotNull())
        .select("id", day_of(IMAGE_CREATED).alias("day"))
        .distinct()
        .join(ordinals, "day")
    )
    island = F.col("ordinal") - F.row_number().over(Window.partitionBy("id").orderBy("ordinal"))
    return (
        present.withColumn("_island", island)
        .groupBy("id", "_island")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .select("id", "first_day", "last_day", "days")
    )


def returning_entities(spans: DataFrame) -> DataFrame:
    """Ids with two or more presence spans: how many, first day, start of the last return."""
    return (
        spans.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("spans"),
            F.min("first_day").alias("first_day"),
            F.max("first_day").alias("last_return_day"),
        )
        .where(F.col("spans") >= 2)
    )


def new_entries_per_week(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """How many ids were first seen in each Monday-started week."""
    first = (
        after(history, since)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(IMAGE_CREATED).alias("first_seen"))
    )
    return first.groupBy(week_start("first_seen").alias("week")).agg(
        F.count(F.lit(1)).alias("entries")
    )


def entry_availability(
    history: DataFrame, since: str | None = CUTOFF, max_calendar_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """How reliably each entry was present over its lifetime.

    Per non-null id: ``first_day`` and ``last_day`` it was seen, ``days_present`` (observed days
    with the id), ``days_observed`` (observed days from its first to its last day, inclusive)
    and ``availability``, their ratio. Days come from a broadcast calendar with ordinals, so the
    per-id work is two partial aggregates and no window.
    """
    h = after(history, since)
    days = h.select(day_of(IMAGE_CREATED).alias("day")).distinct()
    ordinals = broadcast_if_small(
        days.select("day", F.row_number().over(Window.orderBy("day")).alias("ordinal")),
        max_calendar_rows,
    )
    present = (
        h.where(F.col("id").isNotNull())
        .select("id", day_of(IMAGE_CREATED).alias("day"))
        .distinct()
        .join(ordinals, "day")
    )
    per_id = present.groupBy("id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_present"),
        (F.max("ordinal") - F.min("ordinal") + 1).cast("long").alias("days_observed"),
    )
    return per_id.withColumn("availability", F.col("days_present") / F.col("days_observed"))
