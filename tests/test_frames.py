"""Row repetition and size-checked broadcasting."""

from __future__ import annotations

import collections

from snapdiff.functions.frames import broadcast_if_small, repeat_rows


def test_repeat_rows_matches_brute_force_across_chunks(spark):
    counts = [("a", 1), ("b", 4), ("c", 5), ("d", 23), ("e", 0), ("f", 8)]
    df = spark.createDataFrame(counts, "k STRING, n LONG")
    got = collections.Counter(r["k"] for r in repeat_rows(df, "n", chunk=4).collect())
    assert got == {k: n for k, n in counts if n > 0}


def test_broadcast_only_within_the_bound(spark):
    df = spark.range(10)
    hinted = broadcast_if_small(df, max_rows=10)._jdf.queryExecution().analyzed().toString()
    plain = broadcast_if_small(spark.range(11), max_rows=10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in plain.lower()


def test_a_huge_count_is_expanded_by_several_tasks(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("hot", 400), ("cold", 1)], "k STRING, n LONG")
    out = repeat_rows(df, "n", chunk=10).withColumn("part", F.spark_partition_id())
    hot_parts = {r["part"] for r in out.where("k = 'hot'").select("part").distinct().collect()}
    assert out.count() == 401
    assert len(hot_parts) > 1
