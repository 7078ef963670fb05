"""Loading snapshots one by one, and taking one back out."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from snapdiff.operators.catalog import entity_catalog
from snapdiff.operators.changes import daily_changes
from snapdiff.plans import maintenance, refresh
from snapdiff.plans.sync import load_each
from snapdiff.schema import CATALOG_TABLE, DAILY_TABLE, ENTRY_COLUMNS, HISTORY_COLUMNS, MANIFEST_SCHEMA
from snapdiff.sources.history_table import write_history
from snapdiff.sources.tables import read_history
from tests.builders import CLEAN, DIRTY, history, tag_of, ts


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_a_bad_export_does_not_hold_up_the_others(spark, scratch):
    snaps = CLEAN[2:7]
    h = history(spark, snaps)
    for label in ("s2", "s3", "s5", "s6"):
        rows = h.where(F.col("sg_image_hash") == label).select(*ENTRY_COLUMNS)
        if label == "s3":
            rows = rows.drop("owner")
        if label == "s5":
            rows = rows.limit(0)
        rows.write.parquet(f"{scratch}/staged/{label}")  # there is none for s4
    manifest = spark.createDataFrame(
        [(label, created.replace(" ", "T"), [tag_of(created)]) for label, created, _ in snaps], MANIFEST_SCHEMA
    )
    path = f"{scratch}/history"
    report = load_each(spark, manifest, lambda i: spark.read.parquet(f"{scratch}/staged/{i}"), path)
    got = [(r["seq"], r["image_hash"], r["outcome"], r["rows_appended"]) for r in report.orderBy("seq").collect()]
    assert got == [
        (1, "s2", "loaded", 3),
        (2, "s3", "failed", 0),
        (3, "s4", "failed", 0),
        (4, "s5", "empty", 0),
        (5, "s6", "loaded", 4),
    ]
    kept = h.where(F.col("sg_image_hash").isin("s2", "s6")).select(*HISTORY_COLUMNS)
    assert _bag(read_history(spark, path).select(*HISTORY_COLUMNS)) == _bag(kept)


def test_a_retracted_snapshot_leaves_history_and_derived_tables(spark, scratch):
    h = history(spark, CLEAN + DIRTY)
    # The same instant under a second tag, with a quote in it, goes too.
    again = h.where(F.col("sg_image_hash") == "d3").withColumn("sg_image_tag", F.lit("it's again"))
    path, target = f"{scratch}/history", f"{scratch}/derived"
    write_history(h.unionByName(again), path)
    refresh.refresh_derived(read_history(spark, path), target)
    for _ in range(2):
        maintenance.retract_snapshot(spark, path, ts("2022-03-02 12:00:00"), target)
        rest = h.where(F.col("sg_image_hash") != "d3")
        assert _bag(read_history(spark, path).select(*HISTORY_COLUMNS)) == _bag(rest)
        assert _bag(refresh.load(spark, target, DAILY_TABLE)) == _bag(daily_changes(rest))
        assert _bag(refresh.load(spark, target, CATALOG_TABLE)) == _bag(entity_catalog(rest))
