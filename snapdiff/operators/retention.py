"""How long entries stay published, by the month in which they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after, month_start
from snapdiff.schema import CUTOFF, IMAGE_CREATED


def entry_retention(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Per cohort and observed month from its own on: how many of its entries were seen, and their share.

    An entry's cohort is the month of its first sighting. Months in which none of a cohort is seen give 0;
    months without any snapshot are left out. Columns: ``cohort, month, cohort_size, entries, share``.

    One shuffle on the id reduces the history to a list of months per entry; the rest is counted per pair
    of months.
    """
    month = month_start(IMAGE_CREATED)
    h = after(history, since)
    seen = (
        h.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.collect_set(month).alias("months"))
        .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("entries"))
        .checkpoint()
    )
    observed = h.select(month.alias("month")).distinct()
    last = observed.agg(F.max("month")).scalar()
    # Every entry is seen in its cohort's own month.
    sizes = seen.where(F.col("cohort") == F.col("month")).select("cohort", F.col("entries").alias("cohort_size"))
    following = F.sequence(F.to_date("cohort"), F.to_date(last), F.expr("INTERVAL 1 MONTH"))
    grid = sizes.select("cohort", "cohort_size", F.explode(following.cast("array<timestamp_ntz>")).alias("month"))
    entries = F.coalesce("entries", F.lit(0))
    return (
        grid.join(observed, "month", "left_semi")
        .join(seen, ["cohort", "month"], "left")
        .select(
            "cohort",
            "month",
            "cohort_size",
            entries.alias("entries"),
            (entries / F.col("cohort_size")).alias("share"),
        )
    )
