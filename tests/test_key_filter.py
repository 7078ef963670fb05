"""The filter in front of the catalog's payload join."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from snapdiff.functions.key_filter import keep_likely
from snapdiff.operators.catalog import entity_catalog
from tests.builders import CLEAN, DIRTY, history


def test_filter_loses_no_row_and_keeps_few_others(spark):
    keys = spark.range(5000).select((F.col("id") * 7).alias("k"))
    rows = spark.range(100_000).withColumn("payload", F.lit("x"))
    kept = keep_likely(rows, F.xxhash64("id"), keys, F.xxhash64("k"), 5000)
    assert kept.columns == rows.columns
    found = {r["id"] for r in kept.collect()}
    assert {7 * i for i in range(5000)} <= found and len(found) < 5000 + 95_000 * 0.08


def test_catalog_is_the_same_when_vanished_entries_are_too_many_to_broadcast(spark):
    h = history(spark, CLEAN).unionByName(history(spark, DIRTY))
    small, large = (collections.Counter(tuple(r) for r in entity_catalog(h, max_broadcast_rows=n).collect()) for n in (1000, 0))
    assert small == large and small
