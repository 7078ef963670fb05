"""Loading snapshots into history: round trip, re-runs, caps, failures, upkeep jobs."""

from __future__ import annotations

import collections
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapdiff import jobs
from snapdiff.operators.manifest import pending_images
from snapdiff.plans import maintenance, refresh
from snapdiff.plans.sync import append_snapshot, sync, sync_until_done
from snapdiff.schema import ENTRY_COLUMNS, HISTORY_COLUMNS, MANIFEST_SCHEMA
from snapdiff.sources.history_table import ensure_history_table, history_schema_rows, write_history
from snapdiff.sources.tables import read_history
from tests.builders import CLEAN, DIRTY, history, tag_of


def _exports(spark, snaps):
    """Staged exports of the snapshots: entry columns plus the hash, reordered, plus extras."""
    h = history(spark, snaps)
    return h.select(
        F.col("sg_image_hash").alias("image_hash"),
        *reversed(ENTRY_COLUMNS),
        F.lit(7).alias("page_views"),
    )


def _manifest(spark, snaps):
    rows = [(label, created.replace(" ", "T"), ["latest", tag_of(created)]) for label, created, _ in snaps]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.select(*HISTORY_COLUMNS).collect())


def test_full_sync_reproduces_the_history_and_a_rerun_adds_nothing(spark, scratch):
    snaps = CLEAN + DIRTY
    path = f"{scratch}/history"
    plan = sync(spark, _manifest(spark, snaps), _exports(spark, snaps), path, dry_run=False)
    assert plan.count() == len(snaps) - 1  # two snapshots share 2022-03-02
    expected = history(spark, [s for s in snaps if s[0] != "d3"])
    assert _bag(read_history(spark, path)) == _bag(expected)
    again = sync(spark, _manifest(spark, snaps), _exports(spark, snaps), path, dry_run=False)
    assert again.count() == 0
    assert _bag(read_history(spark, path)) == _bag(expected)


def test_dry_run_writes_nothing(spark, scratch):
    path = f"{scratch}/history"
    plan = sync(spark, _manifest(spark, CLEAN), _exports(spark, CLEAN), path)
    assert plan.count() == len(CLEAN)
    assert not os.path.exists(path)


def test_capped_runs_converge_on_the_uncapped_load(spark, scratch):
    snaps = CLEAN + DIRTY
    rounds = sync_until_done(spark, _manifest(spark, snaps), _exports(spark, snaps), f"{scratch}/a", cap=2)
    sync(spark, _manifest(spark, snaps), _exports(spark, snaps), f"{scratch}/b", dry_run=False)
    assert rounds == 6
    assert _bag(read_history(spark, f"{scratch}/a")) == _bag(read_history(spark, f"{scratch}/b"))


def test_empty_export_leaves_no_trace_and_stays_pending(spark, scratch):
    path = f"{scratch}/history"
    exports = _exports(spark, CLEAN).where(F.col("image_hash") != "s3")
    sync(spark, _manifest(spark, CLEAN), exports, path, dry_run=False)
    stored = read_history(spark, path)
    assert stored.where(F.col("sg_image_hash") == "s3").count() == 0
    still = pending_images(_manifest(spark, CLEAN), stored).collect()
    assert [r["image_hash"] for r in still] == ["s3"]


def test_missing_entry_column_fails_before_writing(spark, scratch):
    path = f"{scratch}/history"
    with pytest.raises(ValueError):
        sync(spark, _manifest(spark, CLEAN), _exports(spark, CLEAN).drop("owner"), path, dry_run=False)
    assert not os.path.exists(path)


def test_a_load_cut_off_mid_write_leaves_no_rows(spark, scratch):
    path = f"{scratch}/history"
    # A made-up failure: reading one snapshot's rows raises inside the write job.
    broken = _exports(spark, CLEAN).withColumn(
        "name", F.when(F.col("image_hash") == "s5", F.raise_error(F.lit("disk gone"))).otherwise(F.col("name"))
    )
    with pytest.raises(Exception):
        sync(spark, _manifest(spark, CLEAN), broken, path, dry_run=False)
    assert read_history(spark, path).count() == 0
    sync(spark, _manifest(spark, CLEAN), _exports(spark, CLEAN), path, dry_run=False)
    assert _bag(read_history(spark, path)) == _bag(history(spark, CLEAN))


def test_replaying_an_append_replaces_its_partition(spark, scratch):
    path = f"{scratch}/history"
    exports = _exports(spark, CLEAN)
    for _ in range(2):
        rows = append_snapshot(spark, exports, "s2", "20221028-000500", "2022-10-28 00:05:00", path)
    assert rows.count() == 3
    assert read_history(spark, path).count() == 3


def test_history_table_is_created_once_and_keeps_all_digit_tags_as_text(spark, scratch):
    path = f"{scratch}/snapshots/dataset_history"
    assert ensure_history_table(spark, path, "snapshots.dataset_history")
    assert not ensure_history_table(spark, path, "snapshots.dataset_history")
    schema = [tuple(r) for r in history_schema_rows(spark, path).collect()]
    assert [c for _, c, _ in schema] == HISTORY_COLUMNS
    assert {t for _, c, t in schema if c.endswith("_at") or c == "sg_image_created"} == {"timestamp_ntz"}
    digits = history(spark, CLEAN[:3]).withColumn("sg_image_tag", F.lit("20221028"))
    back = maintenance.rewrite_history_partitioned(digits, f"{scratch}/digits")
    assert back.schema["sg_image_tag"].dataType.simpleString() == "string"
    assert {r[0] for r in back.select("sg_image_tag").distinct().collect()} == {"20221028"}
    assert spark.catalog.tableExists("snapshots.dataset_history")


def test_dedup_replaces_the_history_with_distinct_rows(spark, scratch):
    path = f"{scratch}/history"
    h = history(spark, DIRTY)
    write_history(h.unionByName(h), path)
    out = maintenance.dedup_history(spark, path)
    assert _bag(out) == _bag(h.dropDuplicates())
    assert _bag(read_history(spark, path)) == _bag(h.dropDuplicates())


@pytest.mark.parametrize("broadcast_rows", [maintenance.BROADCAST_ROWS, 0])
def test_dedup_compares_only_rows_that_may_be_copies(spark, scratch, monkeypatch, broadcast_rows):
    compared, dedup = [], maintenance.history_dedup
    monkeypatch.setattr(maintenance, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(maintenance, "history_dedup", lambda rows: compared.append(rows.count()) or dedup(rows))
    h = history(spark, CLEAN)
    again = h.where("sg_image_hash = 's3' and id in ('C', 'D')")
    write_history(h.unionByName(again), f"{scratch}/history")
    out = maintenance.dedup_history(spark, f"{scratch}/history")
    assert _bag(out) == _bag(h)
    # Two rows and their copies, or the whole snapshot if they are too many to broadcast.
    assert compared == [4 if broadcast_rows else 6]


def test_export_round_trip(spark, scratch):
    h = history(spark, CLEAN)
    folder = maintenance.export_snapshot(h, "s7", scratch)
    assert folder.endswith("/s7")
    back = maintenance.read_snapshot(spark, folder)
    expected = h.where(F.col("sg_image_hash") == "s7").select(*ENTRY_COLUMNS)
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(map(tuple, expected.collect()))


def test_refresh_is_repeatable_and_handles_an_empty_history(spark, scratch):
    h = history(spark, CLEAN + DIRTY)
    first = {r[0]: r[1] for r in refresh.refresh_derived(h, scratch).collect()}
    second = {r[0]: r[1] for r in refresh.refresh_derived(h, scratch).collect()}
    assert first == second
    assert set(first) == {"all_datasets", "daily_diff", "weekly_diff", "monthly_diff"}
    empty = {r[0]: r[1] for r in refresh.refresh_derived(history(spark, []), f"{scratch}/e").collect()}
    assert set(empty.values()) == {0}
    for name, schema in refresh.DERIVED_SCHEMAS.items():
        assert refresh.load(spark, f"{scratch}/e", name).schema == schema


def test_history_registered_in_the_catalog_reads_like_the_path(spark, scratch):
    from snapdiff.sources.tables import read_history_table

    path = f"{scratch}/reg/dataset_history"
    write_history(history(spark, CLEAN), path)
    ensure_history_table(spark, path, "registered.dataset_history")
    spark.sql("ALTER TABLE registered.dataset_history RECOVER PARTITIONS")
    assert _bag(read_history_table(spark, "registered.dataset_history")) == _bag(history(spark, CLEAN))


def test_export_folders_round_trip_through_sync(spark, scratch):
    from snapdiff.plans.sync import exports_from_folders

    snaps = CLEAN + DIRTY
    h = history(spark, [s for s in snaps if s[0] != "d3"])
    for label, _, _ in snaps:
        maintenance.export_snapshot(h, label, f"{scratch}/staged")
    hashes = [label for label, _, _ in snaps]
    exports = exports_from_folders(spark, f"{scratch}/staged", hashes)
    sync(spark, _manifest(spark, snaps), exports, f"{scratch}/history", dry_run=False)
    assert _bag(read_history(spark, f"{scratch}/history")) == _bag(h)


def test_export_folder_missing_a_column_fails(spark, scratch):
    from snapdiff.plans.sync import exports_from_folders

    h = history(spark, CLEAN)
    maintenance.export_snapshot(h, "s2", f"{scratch}/staged")
    h.where(F.col("sg_image_hash") == "s3").select(*ENTRY_COLUMNS[:-1]).write.parquet(f"{scratch}/staged/s3")
    with pytest.raises(ValueError):
        exports_from_folders(spark, f"{scratch}/staged", ["s2", "s3"])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cap=st.integers(1, 4), empty=st.sets(st.sampled_from(["s3", "s6", "d2"]), max_size=1))
def test_capped_loads_converge_and_a_rerun_adds_nothing(spark, cap, empty):
    import tempfile

    snaps = CLEAN + DIRTY
    exports = _exports(spark, snaps).where(~F.col("image_hash").isin(*empty)) if empty else _exports(spark, snaps)
    folder = tempfile.mkdtemp(prefix="run-")
    sync_until_done(spark, _manifest(spark, snaps), exports, f"{folder}/capped", cap=cap)
    sync(spark, _manifest(spark, snaps), exports, f"{folder}/whole", dry_run=False)
    capped = _bag(read_history(spark, f"{folder}/capped"))
    assert capped == _bag(read_history(spark, f"{folder}/whole"))
    sync(spark, _manifest(spark, snaps), exports, f"{folder}/capped", dry_run=False)
    assert _bag(read_history(spark, f"{folder}/capped")) == capped


def test_a_missing_export_folder_is_an_empty_export(spark, scratch):
    from snapdiff.plans.sync import exports_from_folders

    h = history(spark, CLEAN)
    for label in ("s0", "s1", "s2", "s4", "s5", "s6", "s7"):
        maintenance.export_snapshot(h, label, f"{scratch}/staged")
    exports = exports_from_folders(spark, f"{scratch}/staged", [label for label, _, _ in CLEAN])
    path = f"{scratch}/history"
    sync(spark, _manifest(spark, CLEAN), exports, path, dry_run=False)
    stored = read_history(spark, path)
    assert stored.where(F.col("sg_image_hash") == "s3").count() == 0
    assert [r["image_hash"] for r in pending_images(_manifest(spark, CLEAN), stored).collect()] == ["s3"]


def test_derived_tables_in_a_fixed_folder_are_replaced(spark, scratch):
    source, target = f"{scratch}/in", f"{scratch}/derived"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for snaps in (CLEAN, CLEAN[:4]):
            history(spark, snaps).write.mode("overwrite").parquet(f"{source}/dataset_history")
            sizes = {r[0]: r[1] for r in jobs.refresh_derived(spark, source, target).collect()}
            assert sizes["daily_diff"] == jobs.daily_changes(spark, source).count()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
