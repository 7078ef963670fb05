"""Entries that continue under a new id on the same domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after
from snapdiff.schema import CUTOFF, IMAGE_CREATED


def entry_redirects(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Which listing took a removed one's place: id, domain, last_seen, next_id, final_id, exists_in_latest.

    A listing is an id on a domain. Its successor is the first to appear on the domain, after the listing was last
    seen, with the name that it had then; of several at once, the one with the smaller id. ``final_id`` follows
    successors to the end.
    """
    newest = history.agg(F.max(IMAGE_CREATED)).scalar()
    h = after(history, since).where(F.col("id").isNotNull() & F.col("domain").isNotNull())
    names = h.groupBy("domain", "id", IMAGE_CREATED).agg(F.min("name").alias("name"))
    listings = (
        names.groupBy("domain", "id")
        .agg(
            F.min(IMAGE_CREATED).alias("first_seen"),
            F.max(IMAGE_CREATED).alias("last_seen"),
            F.min_by("name", IMAGE_CREATED).alias("first_name"),
            F.max_by("name", IMAGE_CREATED).alias("last_name"),
        )
        .checkpoint()
    )
    # From the newest event back, each end meets the earliest start after it. No pairs of equal names are formed.
    starts = listings.select(
        "domain", F.col("first_name").alias("name"), F.col("first_seen").alias("at"), F.lit(1).alias("kind"),
        F.struct("first_seen", "id").alias("start"), F.lit(None).cast("string").alias("id"),
    )
    ends = listings.select(
        "domain", F.col("last_name").alias("name"), F.col("last_seen").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast(starts.schema["start"].dataType).alias("start"), "id",
    )
    later = Window.partitionBy("domain", "name").orderBy(F.desc("at"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).where(F.col("name").isNotNull()).withColumn("next", F.min("start").over(later)["id"])
    links = events.where((F.col("kind") == 0) & F.col("next").isNotNull()).select(
        "domain", "id", F.col("at").alias("last_seen"), F.col("next").alias("next_id"), F.col("next").alias("final_id")
    )
    # Each step doubles how far a link reaches.
    while True:
        links = links.checkpoint()
        onward = links.select("domain", F.col("id").alias("final_id"), F.col("final_id").alias("_further"))
        further = links.join(onward, ["domain", "final_id"], "left")
        if further.where(F.col("_further").isNotNull()).isEmpty():
            break
        links = further.withColumn("final_id", F.coalesce("_further", "final_id")).select(links.columns)
    final = listings.select("domain", F.col("id").alias("final_id"), (F.col("last_seen") == newest).alias("exists_in_latest"))
    return links.join(final, ["domain", "final_id"]).select(
        "id", "domain", "last_seen", "next_id", "final_id", "exists_in_latest"
    )
