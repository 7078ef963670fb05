"""Incremental upkeep equals a rebuild, whatever the split between old and new rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from snapdiff.operators.catalog import entity_catalog
from snapdiff.operators.changes import daily_changes
from snapdiff.plans import incremental, refresh
from snapdiff.sources.history_table import write_history
from snapdiff.sources import versions
from snapdiff.sources.tables import read_history
from tests.builders import CLEAN, DIRTY, history

SPLITS = [
    # new rows are newer than every old row
    lambda c: c >= F.lit("2022-10-31 00:00:00").cast("timestamp_ntz"),
    # new rows are older (late back-fills) than some old rows
    lambda c: c <= F.lit("2022-10-29 12:00:00").cast("timestamp_ntz"),
    # new rows interleave with old rows
    lambda c: F.dayofmonth(c) % 2 == 0,
]


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _both(spark):
    replayed = history(spark, DIRTY)
    return history(spark, CLEAN).unionByName(replayed).unionByName(replayed.where(F.col("id") == "A"))


@pytest.mark.parametrize("split", range(len(SPLITS)))
def test_catalog_merge_equals_rebuild(spark, scratch, split):
    h = _both(spark)
    is_new = SPLITS[split](F.col("sg_image_created"))
    refresh.store_catalog(h.where(~is_new), scratch)
    merged = incremental.merge_catalog(spark, scratch, h.where(is_new))
    assert _bag(merged) == _bag(entity_catalog(h))


def test_catalog_merge_of_the_same_instant_under_another_tag(spark, scratch):
    h = history(spark, CLEAN)
    retagged = h.where(F.col("sg_image_hash") == "s7").withColumn("sg_image_tag", F.lit("retagged-s7-tag"))
    refresh.store_catalog(h, scratch)
    merged = incremental.merge_catalog(spark, scratch, retagged)
    assert _bag(merged) == _bag(entity_catalog(h.unionByName(retagged)))


def test_merging_the_same_snapshots_again_changes_nothing(spark, scratch):
    h = _both(spark)
    is_new = SPLITS[2](F.col("sg_image_created"))
    refresh.store_catalog(h.where(~is_new), scratch)
    for _ in range(2):
        merged = incremental.merge_catalog(spark, scratch, h.where(is_new))
        assert _bag(merged) == _bag(entity_catalog(h))


def test_a_merge_leaves_entries_gone_for_long_alone(spark, scratch):
    h = history(spark, CLEAN)
    is_new = F.col("sg_image_hash") == "s7"
    refresh.store_catalog(h.where(~is_new), scratch)
    root = f"{scratch}/all_datasets"

    def folders():
        # E was last seen on this day.
        return [f for f in versions.version_folders(spark, root) if f.endswith("last_seen_day=2022-10-31")]

    before = folders()
    assert _bag(incremental.merge_catalog(spark, scratch, h.where(is_new))) == _bag(entity_catalog(h))
    assert len(before) == 1 and folders() == before


def test_a_merge_cut_off_leaves_the_old_catalog(spark, scratch, monkeypatch):
    h = _both(spark)
    is_new = SPLITS[0](F.col("sg_image_created"))
    refresh.store_catalog(h.where(~is_new), scratch)

    def lost(*_):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", lost)
        with pytest.raises(RuntimeError):
            incremental.merge_catalog(spark, scratch, h.where(is_new))
    assert _bag(refresh.load(spark, scratch, "all_datasets")) == _bag(entity_catalog(h.where(~is_new)))
    assert _bag(incremental.merge_catalog(spark, scratch, h.where(is_new))) == _bag(entity_catalog(h))


@pytest.mark.parametrize("split", range(len(SPLITS)))
def test_daily_append_equals_rebuild(spark, scratch, split):
    h = _both(spark)
    is_new = SPLITS[split](F.col("sg_image_created"))
    path = f"{scratch}/history"
    write_history(h.where(~is_new), path)
    incremental.start_daily_feed(read_history(spark, path), scratch)
    write_history(h.where(is_new), path)
    feed = incremental.extend_daily_feed(spark, read_history(spark, path), h.where(is_new), scratch)
    assert _bag(feed) == _bag(daily_changes(h))


def test_a_day_whose_changes_vanish_is_emptied(spark, scratch):
    base = [("a", "2022-05-01 00:05:00", ["A", "B"]), ("b", "2022-05-02 00:05:00", ["A"])]
    late = [("c", "2022-05-02 12:00:00", ["B"])]
    path = f"{scratch}/history"
    write_history(history(spark, base), path)
    incremental.start_daily_feed(read_history(spark, path), scratch)
    write_history(history(spark, late), path)
    feed = incremental.extend_daily_feed(spark, read_history(spark, path), history(spark, late), scratch)
    assert feed.count() == 0
