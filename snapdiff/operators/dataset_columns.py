"""Changes to the columns that published datasets list in their resource document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after
from snapdiff.schema import CUTOFF, IMAGE_CREATED

COLUMN_LISTS = "columns_field_name ARRAY<STRING>, columns_datatype ARRAY<STRING>"


def schema_change_feed(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Columns added to, dropped from or retyped in each dataset between consecutive sightings.

    A listing is an ``(id, domain)`` pair; a NULL domain is a value of its own. Its columns at an instant
    are the distinct pairs of name and type over its rows there; a missing type is NULL, unnamed columns
    are left out, and so are rows without a list of names. A new type gives a removal and an addition.
    Columns: ``id, domain, seen_at, column_name, column_type, is_added``.

    Repeated rows collapse before the shuffle. The window holds one row per sighting of one listing.
    """
    names, types = F.col("lists.columns_field_name"), F.col("lists.columns_datatype")
    pairs = F.transform(names, lambda name, i: F.struct(name.alias("name"), F.get(types, i).alias("type")))
    named = F.array_sort(F.array_distinct(F.filter(pairs, lambda pair: pair["name"].isNotNull())))
    sightings = (
        after(history, since)
        .where(F.col("id").isNotNull())
        .select("id", "domain", F.col(IMAGE_CREATED).alias("seen_at"), F.from_json("resource", COLUMN_LISTS).alias("lists"))
        .where(names.isNotNull())
        .select("id", "domain", "seen_at", named.alias("found"))
        .groupBy("id", "domain", "seen_at")
        .agg(F.array_distinct(F.flatten(F.collect_set("found"))).alias("found"))
    )
    order = Window.partitionBy("id", "domain").orderBy("seen_at")

    def flagged(pairs, is_added):
        return F.transform(
            pairs,
            lambda p: F.struct(
                p["name"].alias("column_name"), p["type"].alias("column_type"), F.lit(is_added).alias("is_added")
            ),
        )

    return (
        sightings.withColumn("before", F.lag("found").over(order))
        .where(F.col("before").isNotNull())
        .select(
            "id",
            "domain",
            "seen_at",
            F.inline(
                F.concat(
                    flagged(F.array_except("found", "before"), True),
                    flagged(F.array_except("before", "found"), False),
                )
            ),
        )
    )
