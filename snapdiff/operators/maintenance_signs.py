"""Signs that publishers or scrapes have stopped: overdue entries and outages of whole domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import broadcast_if_small
from snapdiff.functions.timeaxis import after, day_of
from snapdiff.schema import CUTOFF, IMAGE_CREATED

SECONDS_A_DAY = 86_400


def _days(span: F.Column) -> F.Column:
    """A time span in days, with fractions."""
    return span.cast("interval second").cast("decimal(20,6)").cast("double") / SECONDS_A_DAY


def overdue_entries(history: DataFrame) -> DataFrame:
    """Entries of the newest snapshot that wait for an update longer than ever before.

    Columns: id, updates, last_update, longest_gap_days, wait_days. Entries with fewer than two distinct update
    times show no rhythm and are left out.
    """
    newest = history.agg(F.max(IMAGE_CREATED)).scalar()
    # One row per update, however many snapshots show it.
    updates = history.where(F.col("id").isNotNull()).groupBy("id", "updated_at").agg(F.max(IMAGE_CREATED).alias("seen"))
    before = F.lag("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    entries = (
        updates.withColumn("gap", F.when(F.col("updated_at").isNotNull(), F.col("updated_at") - before))
        .groupBy("id")
        .agg(
            F.count("updated_at").alias("updates"),
            F.max("updated_at").alias("last_update"),
            F.max("gap").alias("gap"),
            F.max("seen").alias("seen"),
        )
    )
    waiting = entries.where(F.col("seen") == newest).withColumn("wait", newest - F.col("last_update"))
    return waiting.where((F.col("updates") >= 2) & (F.col("wait") > F.col("gap"))).select(
        "id", "updates", "last_update", _days(F.col("gap")).alias("longest_gap_days"), _days(F.col("wait")).alias("wait_days")
    )


def domain_outages(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Runs of observed days on which a domain had no entry, between days on which it had some.

    Columns: domain, first_day, last_day, days, entries_before (on the day just before) and entries_returned (those of
    them that are there on the day just after).
    """
    h = after(history, since).select("domain", "id", day_of(IMAGE_CREATED).alias("day"))
    # One row per observed day: one task numbers them.
    days = h.select("day").distinct()
    calendar = broadcast_if_small(days.select("day", F.row_number().over(Window.orderBy("day")).alias("place")))
    present = h.where(F.col("domain").isNotNull() & F.col("id").isNotNull())
    seen = present.select("domain", "day").distinct().join(calendar, "day")
    by_domain = Window.partitionBy("domain").orderBy("place")
    gaps = seen.select(
        "domain", F.lag("day").over(by_domain).alias("before"), F.col("day").alias("after"),
        F.lag("place").over(by_domain).alias("from"), F.col("place").alias("to"),
    ).where(F.col("to") - F.col("from") > 1)
    gaps = broadcast_if_small(gaps)
    edges = gaps.select("domain", F.col("before").alias("day"), F.col("from"), F.lit(1).alias("b"), F.lit(0).alias("a"))
    edges = edges.unionByName(gaps.select("domain", F.col("after").alias("day"), F.col("from"), F.lit(0).alias("b"), F.lit(1).alias("a")))
    entries = (
        present.join(broadcast_if_small(edges), ["domain", "day"])
        .groupBy("domain", "from", "id")
        .agg(F.max("b").alias("b"), F.max("a").alias("a"))
        .groupBy("domain", "from")
        .agg(F.sum("b").alias("entries_before"), F.sum(F.col("a") * F.col("b")).alias("entries_returned"))
    )
    first, last = (calendar.select(F.col("day").alias(n), F.col("place").alias(f"_{n}")) for n in ("first_day", "last_day"))
    return (
        gaps.join(entries, ["domain", "from"])
        .join(first, F.col("from") + 1 == F.col("_first_day"))
        .join(last, F.col("to") - 1 == F.col("_last_day"))
        .select(
            "domain", "first_day", "last_day", (F.col("to") - F.col("from") - 1).cast("int").alias("days"),
            "entries_before", "entries_returned",
        )
    )
