"""Appends add rows and never replace other snapshots; running sessions see new files."""

from __future__ import annotations

import datetime
import shutil

from pyspark.sql import functions as F

from snapdiff.operators.changes import daily_changes
from snapdiff.operators.domains import approx_domain_distinct_entries, top_domains_in_latest
from snapdiff.operators.inventory import verify_loaded_images
from snapdiff.plans.sync import append_snapshot, sync_until_done
from snapdiff.schema import ENTRY_SCHEMA, HISTORY_SCHEMA
from snapdiff.sources.history_table import ensure_history_table, write_history
from snapdiff.sources.tables import read_history
from snapdiff.streaming.exports import stream_sync_exports


def _history(spark, rows):
    """History rows from (id, domain, hash, tag, created)."""
    blank = dict.fromkeys(HISTORY_SCHEMA.names)
    full = [
        blank | {"id": i, "domain": d, "sg_image_hash": h, "sg_image_tag": t, "sg_image_created": c} for i, d, h, t, c in rows
    ]
    return spark.createDataFrame([tuple(r[c] for c in HISTORY_SCHEMA.names) for r in full], HISTORY_SCHEMA)


def _exports(spark, rows):
    """Staged exports from (hash, id)."""
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in ENTRY_SCHEMA.fields]
    values = [(h, *(i if f.name == "id" else None for f in ENTRY_SCHEMA.fields)) for h, i in rows]
    return spark.createDataFrame(values, "image_hash string, " + ", ".join(fields))


def _day(n, **more):
    return datetime.datetime(2022, 3, n, **more)


def test_a_session_sees_days_that_another_program_adds(spark, scratch):
    write_history(_history(spark, [("a", "x", "h1", "t1", _day(1)), ("a", "x", "h2", "t2", _day(2))]), f"{scratch}/h")
    assert daily_changes(read_history(spark, f"{scratch}/h")).count() == 0
    write_history(_history(spark, [("b", "x", "h3", "t3", _day(3))]), f"{scratch}/other")
    shutil.copytree(f"{scratch}/other", f"{scratch}/h", dirs_exist_ok=True)
    found = {tuple(r)[1:] for r in daily_changes(read_history(spark, f"{scratch}/h")).collect()}
    assert found == {("a", False), ("b", True)}


def test_snapshots_with_one_day_and_tag_both_stay(spark, scratch):
    exports = _exports(spark, [("h1", "a"), ("h2", "b"), ("h2", "c")])
    for image in ("h1", "h2", "h2"):
        append_snapshot(spark, exports, image, "same-tag", "2022-03-01 00:00:00", f"{scratch}/h")
    assert sorted(r["id"] for r in read_history(spark, f"{scratch}/h").collect()) == ["a", "b", "c"]


def _manifest(spark, hashes):
    rows = [(h, f"2022-03-0{i}T00:00:00", [f"2022030{i}-000000"]) for i, h in enumerate(hashes, 1)]
    return spark.createDataFrame(rows, "image_hash string, created string, tags array<string>")


def test_empty_exports_do_not_hold_up_a_capped_load(spark, scratch):
    hashes = ["e1", "e2", "e3", "h4", "h5"]
    exports = _exports(spark, [("h4", "a"), ("h5", "b")])
    assert sync_until_done(spark, _manifest(spark, hashes), exports, f"{scratch}/h", cap=1) == 3
    assert read_history(spark, f"{scratch}/h").count() == 2


def test_a_snapshot_may_come_in_several_files_and_over_a_restart(spark, scratch):
    manifest = _manifest(spark, ["h1", "h2"])
    parts = [_exports(spark, [("h1", "a"), ("h2", "b")]), _exports(spark, [("h1", "c")]), _exports(spark, [("h1", "d")])]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        out = stream_sync_exports(spark, manifest, f"{scratch}/in", part.schema, f"{scratch}/h", f"{scratch}/progress")
    assert sorted(r["id"] for r in out.collect()) == ["a", "b", "c", "d"]


def test_the_export_stream_keeps_only_rows_and_columns_that_it_loads(spark, scratch):
    exports = _exports(spark, [("h1", "a"), ("h2", "b"), ("other", "c")]).withColumn("page_views", F.lit(7))
    exports.coalesce(1).write.parquet(f"{scratch}/in")
    manifest = _manifest(spark, ["h1", "h2"])
    out = stream_sync_exports(spark, manifest, f"{scratch}/in", exports.schema, f"{scratch}/h", f"{scratch}/progress")
    assert sorted(r["id"] for r in out.collect()) == ["a", "b"]
    kept = spark.read.parquet(f"{scratch}/progress-parts")
    assert sorted(r["image_hash"] for r in kept.collect()) == ["h1", "h2"]
    assert "page_views" not in kept.columns


def test_a_registered_table_has_the_rows_already_stored(spark, scratch):
    write_history(_history(spark, [("a", "x", "h1", "t1", _day(1)), ("b", "x", "h2", "t2", _day(2))]), f"{scratch}/h")
    name = f"appends_{scratch.rpartition('-')[2].lower()}.history"
    assert not ensure_history_table(spark, f"{scratch}/h", name)
    assert spark.table(name).count() == 2


def test_rows_a_microsecond_apart_do_not_match(spark):
    exports = _exports(spark, [("h1", "a")]).withColumn("updated_at", F.lit(_day(1)).cast("timestamp_ntz"))
    loaded = _history(spark, [("a", None, "h1", "t1", _day(1))])
    same = loaded.withColumn("updated_at", F.lit(_day(1)).cast("timestamp_ntz"))
    later = loaded.withColumn("updated_at", F.lit(_day(1, microsecond=1)).cast("timestamp_ntz"))
    assert [r["matching"] for r in verify_loaded_images(same, exports).collect()] == [True]
    assert [r["matching"] for r in verify_loaded_images(later, exports).collect()] == [False]


def test_estimates_of_small_domains_and_domains_without_ids(spark):
    rows = [(f"{d}-{i}" if i else "", f"d{d}", "h1", "t1", _day(1)) for d in range(300) for i in range(15)]
    history = _history(spark, [*rows, (None, "none", "h1", "t1", _day(1))])
    estimates = approx_domain_distinct_entries(history).where("domain <> 'none'").collect()
    assert {r["approx_entries"] for r in estimates} == {15.0}
    assert top_domains_in_latest(history.where("domain = 'none'")).collect()[0]["entries"] == 0
