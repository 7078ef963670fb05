"""Edits to an entry's attributes between consecutive sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after
from snapdiff.schema import CUTOFF, ENTRY_COLUMNS, IMAGE_CREATED

# Attributes compared between sightings: every entry column but the key and the domain.
COMPARED = [c for c in ENTRY_COLUMNS if c not in ("id", "domain")]


def attribute_change_feed(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Which attributes of a listing changed since its previous sighting.

    A listing is an ``(id, domain)`` pair: the same entry published on two domains is tracked
    per domain. For each sighting after the listing's first, ``changed`` lists the attributes
    whose value differs from the previous sighting; sightings without edits are left out.

    Only 64-bit fingerprints of the attributes cross the shuffle, never the text itself.
    Rows of one listing in one snapshot make one sighting, whose attributes are the sets of their values;
    repeated rows don't matter. Columns: ``id, domain, seen_at, prev_seen_at,
    changed``.
    """
    prints = [F.array_sort(F.collect_set(F.xxhash64(F.col(c)))).alias(c) for c in COMPARED]
    sightings = (
        after(history, since)
        .where(F.col("id").isNotNull())
        .groupBy("id", "domain", F.col(IMAGE_CREATED).alias("seen_at"))
        .agg(*prints)
    )
    order = Window.partitionBy("id", "domain").orderBy("seen_at")
    lagged = sightings.select(
        "id",
        "domain",
        "seen_at",
        F.lag("seen_at").over(order).alias("prev_seen_at"),
        *[c for c in COMPARED],
        *[F.lag(c).over(order).alias(f"_prev_{c}") for c in COMPARED],
    )
    changed = F.filter(
        F.array(*[F.when(F.col(c) != F.col(f"_prev_{c}"), F.lit(c)) for c in COMPARED]),
        lambda x: x.isNotNull(),
    )
    return (
        lagged.where(F.col("prev_seen_at").isNotNull())
        .select("id", "domain", "seen_at", "prev_seen_at", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def entry_renames(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Name changes of each listing between consecutive sightings, with both names.

    A listing is an ``(id, domain)`` pair (a NULL domain is its own listing); rows without an id
    are left out. Rows of one listing in one snapshot make one sighting with a set of names. Names that
    went are paired, in order, with names that came; a name that only came or only went is no rename.
    A change to or from NULL counts. Columns: ``id, domain, renamed_at, prev_seen_at,
    old_name, new_name``. The window holds one row per sighting of one listing.
    """
    sightings = (
        after(history, since)
        .where(F.col("id").isNotNull())
        .groupBy("id", "domain", F.col(IMAGE_CREATED).alias("renamed_at"))
        .agg(F.collect_set(F.struct("name")).alias("names"))
    )
    order = Window.partitionBy("id", "domain").orderBy("renamed_at")
    lagged = sightings.withColumns(
        {"prev_seen_at": F.lag("renamed_at").over(order), "prev_names": F.lag("names").over(order)}
    )
    went = F.array_sort(F.array_except("prev_names", "names"))
    came = F.array_sort(F.array_except("names", "prev_names"))
    pairs = F.arrays_zip(went.alias("went"), came.alias("came"))
    return (
        lagged.select("id", "domain", "renamed_at", "prev_seen_at", F.explode(pairs).alias("pair"))
        .where(F.col("pair.went").isNotNull() & F.col("pair.came").isNotNull())
        .select(
            "id",
            "domain",
            "renamed_at",
            "prev_seen_at",
            F.col("pair.went.name").alias("old_name"),
            F.col("pair.came.name").alias("new_name"),
        )
    )
