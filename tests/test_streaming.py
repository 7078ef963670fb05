"""Streaming jobs end where the batch jobs end, also across a restart."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from snapdiff.operators.changes import daily_changes
from snapdiff.operators.inventory import image_population
from snapdiff.plans.sync import sync
from snapdiff.schema import ENTRY_COLUMNS, MANIFEST_SCHEMA
from snapdiff.sources.tables import read_history
from snapdiff.streaming import daily, population
from snapdiff.streaming.daily import stream_daily_changes
from snapdiff.streaming.exports import stream_sync_exports
from snapdiff.streaming.population import stream_image_population
from tests.builders import CLEAN, DIRTY, history, tag_of


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_daily_stream_survives_a_restart_and_absorbs_late_rows(spark, scratch):
    source, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    h = history(spark, CLEAN + DIRTY)
    late = F.col("sg_image_hash").isin("s3", "d2")
    _arrive(h.where(~late & (F.col("sg_image_hash") < "s5")), source)
    stream_daily_changes(spark, source, target, ckpt)
    _arrive(h.where(~late & (F.col("sg_image_hash") >= "s5")), source)
    _arrive(h.where(late), source)
    out = stream_daily_changes(spark, source, target, ckpt)
    assert _bag(out) == _bag(daily_changes(h))


def test_daily_stream_cut_off_within_a_batch_loses_no_days(spark, scratch, monkeypatch):
    source, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    h = history(spark, CLEAN)
    _arrive(h.where(F.col("sg_image_hash") < "s5"), source)
    stream_daily_changes(spark, source, target, ckpt)
    _arrive(h.where(F.col("sg_image_hash") >= "s5"), source)

    def lost(*_, **__):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "refresh_feed_days", lost)
        with pytest.raises(Exception, match="cut off"):
            stream_daily_changes(spark, source, target, ckpt)
    assert _bag(stream_daily_changes(spark, source, target, ckpt)) == _bag(daily_changes(h))


def test_population_stream_survives_a_restart(spark, scratch):
    source, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    h = history(spark, DIRTY + CLEAN)
    _arrive(h.where(F.col("id") < "C"), source)
    stream_image_population(spark, source, target, ckpt)
    _arrive(h.where(~(F.col("id") < "C") | F.col("id").isNull()), source)
    out = stream_image_population(spark, source, target, ckpt)
    assert _bag(out) == _bag(image_population(h))


def test_population_stream_stores_only_what_a_batch_adds(spark, scratch, monkeypatch):
    source, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    h = history(spark, DIRTY + CLEAN)
    store = population._store_added

    def dies_once_stored(path, **counts):
        def apply(batch, batch_id):
            store(path, **counts)(batch, batch_id)
            if "distinct_ids" in counts:
                raise RuntimeError("cut off")

        return apply

    _arrive(h, source)
    with monkeypatch.context() as patch:
        patch.setattr(population, "_store_added", dies_once_stored)
        with pytest.raises(Exception, match="cut off"):
            stream_image_population(spark, source, target, ckpt)
    stream_image_population(spark, source, target, ckpt)
    # Rows of the same snapshots again, and a new entry of one.
    _arrive(h.where("sg_image_hash = 'd1'").withColumn("id", F.when(F.col("id") == "B", "new").otherwise(F.col("id"))), source)
    out = stream_image_population(spark, source, target, ckpt)
    assert _bag(out) == _bag(image_population(spark.read.schema(h.schema).parquet(source)))
    batches = [spark.read.parquet(f"{target}/{t}/batch=1").count() for t in (population.ROWS_TABLE, population.ENTRIES_TABLE)]
    assert batches == [1, 1]


def test_population_counts_are_made_in_many_tasks(spark, scratch):
    batch = history(spark, DIRTY + CLEAN).repartition(3)
    of, asked = spark.sparkContext, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "31"}
    before = {k: spark.conf.get(k) for k in asked}
    try:
        for k, v in asked.items():
            spark.conf.set(k, v)
        of.setJobGroup(scratch, "counts of a batch")
        population._store_added(scratch, rows=F.count(F.lit(1)))(batch, 0)
    finally:
        of.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    status = of.statusTracker()
    stages = [s for j in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(j).stageIds]
    tasks = [info.numTasks for info in map(status.getStageInfo, stages) if info]
    assert 31 in tasks
    assert spark.read.parquet(f"{scratch}/batch=0").count() == len({s[:2] for s in DIRTY + CLEAN})


def test_daily_stream_reads_only_what_it_counts(spark, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(daily, "run_available", lambda stream, *_: read.extend(stream.columns))
    _arrive(history(spark, CLEAN), f"{scratch}/in")
    stream_daily_changes(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(read) == ["id", "sg_image_created"]


def test_export_stream_loads_what_a_batch_sync_loads(spark, scratch):
    snaps = CLEAN + DIRTY
    h = history(spark, snaps)
    exports = h.select(F.col("sg_image_hash").alias("image_hash"), *ENTRY_COLUMNS)
    rows = [(label, created.replace(" ", "T"), [tag_of(created)]) for label, created, _ in snaps]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    exports.repartition("image_hash").write.partitionBy("image_hash").parquet(f"{scratch}/in")
    streamed = stream_sync_exports(
        spark, manifest, f"{scratch}/in", exports.schema, f"{scratch}/a", f"{scratch}/ckpt", files_per_batch=3
    )
    sync(spark, manifest, exports, f"{scratch}/b", dry_run=False)
    assert _bag(streamed) == _bag(read_history(spark, f"{scratch}/b").select(*streamed.columns))
