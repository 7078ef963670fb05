"""The lifecycle catalog on the worked examples."""

from __future__ import annotations

import collections

from snapdiff.operators import catalog
from tests.builders import CLEAN, DIRTY, history


def test_clean_catalog_takes_payload_from_the_last_sighting(spark):
    rows = {r["id"]: r for r in catalog.entity_catalog(history(spark, CLEAN)).collect()}
    assert set(rows) == set("ABCDEFG")
    expected = {
        "A": ("A@s7", "s2", "s7", True),
        "B": ("B@s6", "s2", "s6", False),
        "C": ("C@s7", "s2", "s7", True),
        "D": ("D@s3", "s3", "s3", False),
        "E": ("E@s5", "s5", "s5", False),
        "F": ("F@s7", "s3", "s7", True),
        "G": ("G@s7", "s6", "s7", True),
    }
    for key, (name, first, last, latest) in expected.items():
        r = rows[key]
        assert (r["name"], r["first_seen_in_image"], r["last_seen_in_image"], r["exists_in_latest"]) == (
            name,
            first,
            last,
            latest,
        )
        assert r["first_seen_in_tag"] == r["first_seen"].strftime("%Y%m%d-%H%M%S")


def test_dirty_catalog_multiplies_duplicates(spark):
    rows = catalog.entity_catalog(history(spark, DIRTY)).collect()
    counts = collections.Counter((r["id"], r["exists_in_latest"]) for r in rows)
    assert counts == {("A", True): 6, ("B", False): 4, ("C", False): 4, ("D", True): 1}


def test_null_ids_count_towards_the_newest_instant(spark):
    snaps = [
        ("a", "2022-06-01 00:05:00", ["A"]),
        ("b", "2022-06-02 00:05:00", ["A", None]),
        ("c", "2022-06-03 00:05:00", [None]),
    ]
    rows = catalog.entity_catalog(history(spark, snaps)).collect()
    assert [(r["id"], r["exists_in_latest"]) for r in rows] == [("A", False)]


def test_catalog_as_of_ignores_later_snapshots(spark):
    rows = catalog.entity_catalog(history(spark, CLEAN), as_of="2022-10-30 23:00:00").collect()
    got = {r["id"]: (r["last_seen_in_image"], r["exists_in_latest"]) for r in rows}
    assert got == {
        "A": ("s4", True),
        "B": ("s4", True),
        "C": ("s4", True),
        "D": ("s3", False),
        "F": ("s3", False),
    }


def test_dedup_catalog_stops_replays_multiplying(spark):
    replayed = history(spark, DIRTY).unionByName(history(spark, DIRTY))
    plain = catalog.entity_catalog(replayed).count()
    deduped = catalog.entity_catalog_dedup(replayed).count()
    # Repeated ids within one snapshot are identical rows here, so they collapse too: one row
    # per entry remains.
    assert (plain, deduped) == (4 * 15, 4)


def test_current_and_removed_split_the_catalog(spark):
    full = catalog.entity_catalog(history(spark, CLEAN))
    assert sorted(r["id"] for r in catalog.current_entries(full).collect()) == list("ACFG")
    assert sorted(r["id"] for r in catalog.removed_entries(full).collect()) == list("BDE")


def test_small_broadcast_bound_falls_back_to_a_shuffle_join(spark):
    h = history(spark, CLEAN + DIRTY)
    wide = sorted(map(tuple, catalog.entity_catalog(h).collect()))
    narrow = sorted(map(tuple, catalog.entity_catalog(h, max_broadcast_rows=0).collect()))
    assert wide == narrow


def test_empty_history_gives_an_empty_catalog_with_full_schema(spark):
    out = catalog.entity_catalog(history(spark, []))
    assert out.count() == 0
    assert len(out.columns) == 19
