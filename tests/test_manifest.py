"""Choosing snapshots to load, on the worked manifest."""

from __future__ import annotations

import pytest

from snapdiff.operators import manifest as plan
from tests.builders import MANIFEST, history, loaded_with_tags, manifest


def test_tags_resolve_by_length_and_text_order(spark):
    got = {r["image_hash"]: r["image_tag"] for r in plan.resolve_tags(manifest(spark)).collect()}
    assert got == {
        "h1": "20221027-000131",
        "h2": "20221027-120131",
        "h4": "20221028-060500",
        "h6": "not-a-timestamp",
        "h7": "20221031-000400",
    }


def test_creation_text_with_any_fraction_parses(spark):
    rows = {r["image_hash"]: r["created"] for r in plan.resolve_tags(manifest(spark)).collect()}
    assert rows["h1"].isoformat() == "2022-10-27T00:01:31.500000"
    assert rows["h2"].microsecond == 1
    bare = manifest(spark, [("m", "2022-01-01T00:00:00", ["20220101-000000"])])
    assert plan.resolve_tags(bare).first()["created"].isoformat() == "2022-01-01T00:00:00"


def test_daily_keeps_the_first_tagged_snapshot_of_each_day(spark):
    kept = sorted(r["image_hash"] for r in plan.daily_images(manifest(spark)).collect())
    assert kept == ["h1", "h4", "h6", "h7"]
    dropped = {r["image_hash"]: r["reason"] for r in plan.dropped_images(manifest(spark)).collect()}
    assert dropped == {"h2": "not_first_of_day", "h3": "untagged", "h5": "untagged"}


@pytest.mark.parametrize(
    "loaded, cap, daily, expected",
    [
        (["20221028-060500"], None, True, ["h1", "h6", "h7"]),
        (["20221028-060500"], 0, True, ["h1", "h6", "h7"]),
        (["20221028-060500"], 2, True, ["h1", "h6"]),
        (["20221028-060500"], None, False, ["h1", "h2", "h6", "h7"]),
        (["20221027-000131"], None, True, ["h4", "h6", "h7"]),
        (["20221028-060000"], None, True, ["h1", "h4", "h6", "h7"]),
    ],
)
def test_pending_plans(spark, loaded, cap, daily, expected):
    rows = plan.pending_images(manifest(spark), loaded_with_tags(spark, loaded), cap, daily).collect()
    assert [r["image_hash"] for r in sorted(rows, key=lambda r: r["seq"])] == expected
    assert sorted(r["seq"] for r in rows) == list(range(1, len(rows) + 1))


def test_negative_cap_is_an_error(spark):
    with pytest.raises(ValueError):
        plan.pending_images(manifest(spark), loaded_with_tags(spark, []), cap=-1)


def test_backfill_lists_pending_snapshots_older_than_the_newest_load(spark):
    rows = plan.pending_backfill(manifest(spark), loaded_with_tags(spark, ["20221028-060500"])).collect()
    assert [r["image_hash"] for r in rows] == ["h1"]


def test_load_status_of_an_empty_history_is_one_null_row(spark):
    rows = plan.load_status(history(spark, [])).collect()
    assert [tuple(r) for r in rows] == [(0, None, None, None)]


def test_summary_of_a_plan(spark):
    row = plan.sync_summary(manifest(spark), loaded_with_tags(spark, ["20221028-060500"])).first()
    assert tuple(row) == (4, 1, 3, "20221027-000131", "20221031-000400")
    empty = plan.sync_summary(manifest(spark, MANIFEST[:1]), loaded_with_tags(spark, ["20221027-000131"])).first()
    assert tuple(empty) == (1, 1, 0, None, None)


def test_a_history_not_created_yet_reads_as_empty(spark, tmp_path):
    from snapdiff.sources.tables import read_history

    missing = read_history(spark, str(tmp_path / "nothing-here"))
    assert missing.count() == 0 and len(missing.columns) == 15
    rows = plan.pending_images(manifest(spark), missing).collect()
    assert sorted(r["image_hash"] for r in rows) == ["h1", "h4", "h6", "h7"]


def test_nested_manifest_response_flattens_in_node_order(spark, tmp_path):
    import json

    from snapdiff.sources.manifest_response import read_manifest_response

    def node(h, created, tags):
        body = {"created": created, "imageHash": h}
        if tags is not None:
            body["tagsByNamespaceAndRepositoryAndImageHash"] = {"nodes": [{"tag": t} for t in tags]}
        return body

    # Two made-up response pages, written the way the source returns them.
    pages = [
        [node("h1", "2022-10-27T00:01:31.5", ["latest", "20221027-000131"]), node("h2", "2022-10-27T12:01:31", None)],
        [node("h3", "2022-10-28T00:00:10.123456", ["b", None, "a"])],
    ]
    for i, nodes in enumerate(pages):
        (tmp_path / f"page{i}.json").write_text(json.dumps({"data": {"images": {"nodes": nodes}}}, indent=2))
    rows = {r["image_hash"]: (r["created"], r["tags"]) for r in read_manifest_response(spark, str(tmp_path)).collect()}
    assert rows == {
        "h1": ("2022-10-27T00:01:31.5", ["latest", "20221027-000131"]),
        "h2": ("2022-10-27T12:01:31", []),
        "h3": ("2022-10-28T00:00:10.123456", ["b", None, "a"]),
    }
    assert [r["image_tag"] for r in plan.resolve_tags(read_manifest_response(spark, str(tmp_path))).collect()] == [
        "20221027-000131"
    ]
