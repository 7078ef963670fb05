"""Per publishing domain: entries per day, the largest domains, approximate reach.

One domain may hold a large share of all rows. Every aggregate here is partial (map-side
combined) and the exact distinct counts first group by ``(domain, id)``, which spreads a hot
domain over as many tasks as it has ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after, day_of, newest_rows
from snapdiff.operators.changes import change_counts_on_axis, period_changes
from snapdiff.schema import CUTOFF, IMAGE_CREATED

# Size of the HyperLogLog sketches, as a power of 2: estimates stay within a few percent of the exact
# count, and small counts are exact.
SKETCH_LG_K = 14


def domain_daily_counts(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Distinct non-null ids per ``(day, domain)``; an id under two domains counts in both."""
    return (
        after(history, since)
        .where(F.col("id").isNotNull())
        .select(day_of(IMAGE_CREATED).alias("day"), "domain", "id")
        .distinct()
        .groupBy("day", "domain")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def top_domains_in_latest(history: DataFrame, since: str | None = CUTOFF, top: int = 10) -> DataFrame:
    """The ``top`` domains by distinct entries in the newest snapshot instant.

    Ties go to the smaller domain in plain character order. Only rows at the newest instant
    are read: the instant is a scalar subquery compared in the scan's filter.
    """
    counts = (
        newest_rows(history, since).where(F.col("domain").isNotNull())
        .select("domain", "id")
        .distinct()
        .groupBy("domain")
        .agg(F.count("id").alias("entries"))
    )
    order = [F.desc("entries"), F.asc("domain")]
    best = counts.orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), "domain", "entries")


def _about_distinct(column: str) -> Column:
    """An estimate of a text column's distinct values; the sketch leaves out the empty text."""
    sketched = F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))
    return (sketched + F.coalesce(F.max((F.col(column) == "").cast("int")), F.lit(0))).cast("double")


def approx_distinct_ids_per_day(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """An estimate of the distinct non-null ids per observed day (all snapshots together)."""
    return (
        after(history, since)
        .groupBy(day_of(IMAGE_CREATED).alias("day"))
        .agg(_about_distinct("id").alias("approx_ids"))
    )


def approx_domain_distinct_entries(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """An estimate of the distinct ids each domain has published since the cutoff."""
    return (
        after(history, since)
        .where(F.col("id").isNotNull())
        .groupBy("domain")
        .agg(_about_distinct("id").alias("approx_entries"))
    )


def domain_weekly_changes(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Weekly net additions and removals of listings per publishing domain.

    A listing is an ``(id, domain)`` pair, so an entry moving to another domain counts as a
    removal from one and an addition to the other. The daily feed of listings is rolled up per
    week as for entries (first and last change in the week agree), then counted per
    ``(week, domain)``. Rows without an id are left out; a NULL domain is its own group.
    Repeated rows do not matter for a net change, so the feed is never expanded.
    """
    points = (
        after(history, since)
        .where(F.col("id").isNotNull())
        .select(
            day_of(IMAGE_CREATED).alias("day"),
            F.struct("domain", "id").alias("listing"),
        )
    )
    daily = change_counts_on_axis(points, "day", key="listing").withColumnRenamed("listing", "id")
    weekly = period_changes(daily, "week")
    return weekly.groupBy("week", F.col("id")["domain"].alias("domain")).agg(
        F.sum(F.col("is_added").cast("long")).alias("added"),
        F.sum((~F.col("is_added")).cast("long")).alias("removed"),
    )
