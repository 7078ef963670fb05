"""The nightly update against rebuilt tables, also after runs that die midway; load plans; clean-up."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapdiff.operators.catalog import entity_catalog
from snapdiff.operators.changes import daily_changes, monthly_changes, weekly_changes
from snapdiff.plans import load_plans, maintenance, nightly, refresh
from snapdiff.plans.sync import sync, sync_until_done
from snapdiff.schema import ENTRY_COLUMNS, ENTRY_SCHEMA
from snapdiff.sources import versions
from snapdiff.sources.tables import read_history

# Snapshots by hash: creation time, tag, ids. The second and the fifth have one label in common.
SNAPSHOTS = {
    "a": ("2022-03-01T00:00:00", "20220301-000000", ["A", "B", None]),
    "b": ("2022-03-02T00:00:00", "manual-snapshot", ["A", "C", "C"]),
    "c": ("2022-03-04T00:00:00", "20220304-000000", ["B", None, None]),
    "d": ("2022-03-05T00:00:00", "20220305-000000", ["A", "B"]),
    "e": ("2022-04-02T00:00:00", "manual-snapshot", ["B", "D"]),
    "f": ("2022-04-03T00:00:00", "20220403-000000", []),
}


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _source(spark, hashes):
    rows = [(h, SNAPSHOTS[h][0], [SNAPSHOTS[h][1]]) for h in hashes]
    manifest = spark.createDataFrame(rows, "image_hash string, created string, tags array<string>")
    ids = spark.createDataFrame([(h, i) for h in SNAPSHOTS for i in SNAPSHOTS[h][2]], "image_hash string, id string")
    rest = [F.lit(None).cast(ENTRY_SCHEMA[c].dataType).alias(c) for c in ENTRY_COLUMNS if c != "id"]
    return manifest, ids.select("*", *rest)


def _check_tables(spark, path, target):
    history = read_history(spark, path)
    daily = daily_changes(history)
    wanted = {"all_datasets": entity_catalog(history), "daily_diff": daily, "weekly_diff": weekly_changes(daily), "monthly_diff": monthly_changes(daily)}
    for name, rows in wanted.items():
        assert _bag(refresh.load(spark, target, name)) == _bag(rows), name


def test_nightly_updates_equal_rebuilt_tables_whatever_dies(spark, scratch, monkeypatch):
    path, target = f"{scratch}/history", f"{scratch}/tables"
    sync(spark, *_source(spark, "ad"), path, dry_run=False)
    nightly.start_tables(spark, path, target)
    before = _bag(daily_changes(read_history(spark, path)))

    published, publish = [], versions.publish

    def dies_at_the_third(*args):
        published.append(args)
        if len(published) == 3:
            raise RuntimeError("cut off")
        return publish(*args)

    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", dies_at_the_third)
        with pytest.raises(RuntimeError):
            nightly.nightly_update(spark, *_source(spark, "abcdef"), path, target)
    assert all(refresh.load(spark, target, name).count() >= 0 for name in refresh.DERIVED_SCHEMAS)

    found = nightly.nightly_update(spark, *_source(spark, "abcdef"), path, target).collect()
    after = _bag(daily_changes(read_history(spark, path)))
    assert {(r[0], r[1], r[2]): (r[3], r[4]) for r in found} == {
        k: (before[k], after[k]) for k in before | after if before[k] != after[k]
    }
    _check_tables(spark, path, target)
    assert nightly.nightly_update(spark, *_source(spark, "abcdef"), path, target).isEmpty()

    # Cleaning up frees the old versions once and leaves the tables as they are.
    tables = {name: f"{target}/{name}" for name in refresh.DERIVED_SCHEMAS}
    assert max(r["bytes_freed"] for r in maintenance.clean_up(spark, tables).collect()) > 0
    assert not any(versions.outdated_folders(spark, p) for p in tables.values())
    assert {r["bytes_freed"] for r in maintenance.clean_up(spark, tables).collect()} == {0}
    _check_tables(spark, path, target)


def test_a_retracted_snapshot_that_is_loaded_again_counts_as_new(spark, scratch):
    path, target = f"{scratch}/history", f"{scratch}/tables"
    nightly.nightly_update(spark, *_source(spark, "acd"), path, target)
    maintenance.retract_snapshot(spark, path, dt.datetime(2022, 3, 4), target)
    _check_tables(spark, path, target)
    nightly.nightly_update(spark, *_source(spark, "acd"), path, target)
    assert read_history(spark, path).where("sg_image_hash = 'c'").count() == 3
    _check_tables(spark, path, target)


def test_snapshots_that_share_a_tag_are_all_loaded(spark, scratch):
    source = _source(spark, SNAPSHOTS)
    sync(spark, *source, f"{scratch}/whole", dry_run=False)
    whole = _bag(read_history(spark, f"{scratch}/whole"))
    assert len({r[-4] for r in whole}) == 5
    for cap in (1, 2):
        sync_until_done(spark, *source, f"{scratch}/{cap}", cap=cap)
        assert _bag(read_history(spark, f"{scratch}/{cap}")) == whole
    # A load that stops after two snapshots leaves its plan open, and the next one finishes it.
    for cap in (2, None):
        sync(spark, *source, f"{scratch}/stopped", cap=cap, dry_run=False)
    assert _bag(read_history(spark, f"{scratch}/stopped")) == whole
    left = load_plans.missing_images(source[0], read_history(spark, f"{scratch}/stopped"), f"{scratch}/stopped")
    assert [r["image_hash"] for r in left.collect()] == ["f"]


def test_data_still_being_written_is_kept(spark, scratch, monkeypatch):
    versions.replace_table(spark.range(3), f"{scratch}/t")
    kept = []

    def clean_first(session, root, change):
        kept.append((versions.outdated_folders(session, root), versions.remove_outdated(session, root)))
        return publish(session, root, change)

    publish = versions.publish
    monkeypatch.setattr(versions, "publish", clean_first)
    versions.replace_table(spark.range(5), f"{scratch}/t")
    assert len(kept[0][0]) == 1 and kept[0][1] == 0
    assert versions.read_table(spark, f"{scratch}/t", spark.range(1).schema).count() == 5
