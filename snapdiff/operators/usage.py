"""Usage and licensing read from the entries' JSON payload.

Only the fields a query needs are parsed, with declared schemas, so a payload field the source
adds later changes nothing and a malformed document reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after, newest_rows
from snapdiff.schema import CUTOFF, IMAGE_CREATED

COUNTERS = "download_count BIGINT, page_views STRUCT<page_views_total: BIGINT>"
LICENCE = "license STRING"
CATEGORIES = "categories ARRAY<STRING>"


def entry_usage_growth(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Views and downloads each entry gained between its first and last sighting.

    Per non-null id: ``first_seen``, ``last_seen``, the total page views at both sightings
    (``first_views``, ``last_views``) and the gains in views and downloads. Rows of one entry
    at one instant (an entry listed on two domains) count with their greatest counters.
    """
    counters = F.from_json("resource", COUNTERS)
    per_sighting = (
        after(history, since)
        .where(F.col("id").isNotNull())
        .groupBy("id", IMAGE_CREATED)
        .agg(
            F.max(counters["page_views"]["page_views_total"]).alias("views"),
            F.max(counters["download_count"]).alias("downloads"),
        )
    )
    per_entry = per_sighting.groupBy("id").agg(
        F.min(IMAGE_CREATED).alias("first_seen"),
        F.max(IMAGE_CREATED).alias("last_seen"),
        F.min_by("views", IMAGE_CREATED).alias("first_views"),
        F.max_by("views", IMAGE_CREATED).alias("last_views"),
        F.min_by("downloads", IMAGE_CREATED).alias("_d0"),
        F.max_by("downloads", IMAGE_CREATED).alias("_d1"),
    )
    return per_entry.select(
        "id",
        "first_seen",
        "last_seen",
        "first_views",
        "last_views",
        (F.col("last_views") - F.col("first_views")).alias("views_gained"),
        (F.col("_d1") - F.col("_d0")).alias("downloads_gained"),
    )


def latest_license_mix(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Distinct entries per licence in the newest snapshot instant, largest share first.

    A licence given as JSON null, or absent, is the NULL group. ``share`` is the fraction of all
    distinct entries at that instant.
    """
    latest = newest_rows(history, since).where(F.col("id").isNotNull()).select(
        F.from_json("metadata", LICENCE)["license"].alias("license"), "id"
    )
    entries = latest.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    counts = latest.distinct().groupBy("license").agg(F.count(F.lit(1)).alias("entries"))
    return counts.select("license", "entries", (F.col("entries") / entries).alias("share"))


def latest_category_mix(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Distinct entries per category in the newest snapshot instant.

    Categories come from ``classification.categories``; an entry in several categories counts
    in each, and an entry with none (or an unreadable classification) is left out.
    """
    categories = F.from_json("classification", CATEGORIES)["categories"]
    latest = newest_rows(history, since).where(F.col("id").isNotNull()).select(
        F.explode(categories).alias("category"), "id"
    )
    return (
        latest.where(F.col("category").isNotNull())
        .distinct()
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
