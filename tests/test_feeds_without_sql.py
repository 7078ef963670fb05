"""Feeds with no fixed output, checked against brute-force models on built rows."""

from __future__ import annotations

import collections
import datetime as dt

from snapdiff.operators.attributes import attribute_change_feed, entry_renames
from snapdiff.operators.domains import domain_weekly_changes
from snapdiff.schema import HISTORY_SCHEMA

T = [dt.datetime(2022, 3, 1, 0, 5) + dt.timedelta(days=d) for d in (0, 1, 2, 6, 7, 13)]
FIXED = dt.datetime(2020, 1, 1)


def _row(i, domain, when, name="n", description="d", resource="{}"):
    return (i, domain, name, description, FIXED, FIXED, resource, "{}", "{}", None, None, None, "h", "t", when)


def test_attribute_feed_lists_changed_columns_between_sightings(spark):
    rows = [
        _row("A", "d1", T[0], name="first"),
        _row("A", "d1", T[1], name="renamed"),
        _row("A", "d1", T[1], name="renamed"),  # a replayed row, same values
        _row("A", "d1", T[3], name="renamed", description="new text", resource='{"views": 2}'),
        _row("A", "d2", T[1]),  # same id on another domain: its own listing
        _row("A", "d2", T[2]),
        _row(None, "d1", T[0], name="x"),  # rows without an id are ignored
        _row(None, "d1", T[1], name="y"),
        _row("B", None, T[0], description=None),  # a NULL domain and a description appearing
        _row("B", None, T[2], description="now set"),
        _row("C", "d1", dt.datetime(2021, 12, 30), name="old"),  # before the cutoff
        _row("C", "d1", T[0], name="kept"),
    ]
    got = {
        (r["id"], r["domain"], r["seen_at"], r["prev_seen_at"]): sorted(r["changed"])
        for r in attribute_change_feed(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    }
    assert got == {
        ("A", "d1", T[1], T[0]): ["name"],
        ("A", "d1", T[3], T[1]): ["description", "resource"],
        ("B", None, T[2], T[0]): ["description"],
    }


def test_attribute_feed_sees_an_edit_to_one_of_several_rows(spark):
    rows = [_row("A", "d1", T[0], name=n) for n in ("one", "two")]
    rows += [_row("A", "d1", T[1], name=n) for n in ("two", "one", "one")]  # the same values
    rows += [_row("A", "d1", T[2], name=n) for n in ("one", "three")]
    rows += [_row("A", "d1", T[3], name=n) for n in ("one", None)]
    got = attribute_change_feed(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    assert {(r["seen_at"], *r["changed"]) for r in got} == {(T[2], "name"), (T[3], "name")}


def test_renames_see_an_edit_to_one_of_several_rows(spark):
    rows = [_row("A", "d1", T[0], name=n) for n in ("one", "two")]
    rows += [_row("A", "d1", T[1], name=n) for n in ("one", "three", "three")]
    rows += [_row("A", "d1", T[2], name=n) for n in ("one", None)]
    rows += [_row("A", "d1", T[3], name="one")]  # a row less is no rename
    rows += [_row("B", None, T[0], name=None), _row("B", None, T[2], name="set")]
    got = entry_renames(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {
        ("A", "d1", T[1], T[0], "two", "three"),
        ("A", "d1", T[2], T[1], "three", None),
        ("B", None, T[2], T[0], None, "set"),
    }


def _weekly_model(snaps):
    """Net listing changes per (week, domain): the week's last observed day against the last
    observed day before the week (the first observed day for the week holding it)."""
    days = sorted(snaps)

    def monday(d):
        return dt.datetime.combine((d - dt.timedelta(days=d.weekday())).date(), dt.time())

    out = collections.Counter()
    for week in sorted({monday(d) for d in days[1:]}):
        inside = [d for d in days if monday(d) == week]
        before = [d for d in days if d < inside[0]]
        start = snaps[before[-1]] if before else snaps[inside[0]]
        end = snaps[inside[-1]]
        for domain, _ in end - start:
            out[(week, domain, True)] += 1
        for domain, _ in start - end:
            out[(week, domain, False)] += 1
    return out


def test_domain_weekly_changes_match_the_model(spark):
    snaps = {
        T[0]: {("d1", "A"), ("d1", "B"), ("d2", "A")},
        T[1]: {("d1", "A"), ("d2", "A"), ("d2", "C")},
        T[2]: {("d1", "A"), ("d1", "B"), ("d2", "C")},
        T[3]: {("d1", "A"), ("d2", "B"), (None, "D")},
        T[4]: {("d2", "B"), (None, "D"), ("d1", "E")},
        T[5]: {("d2", "B")},
    }
    rows = [_row(i, domain, when) for when, listings in snaps.items() for domain, i in listings]
    rows += [_row("A", "d1", T[1]), _row(None, "d1", T[2]), _row(None, "d9", T[5])]  # replays, no ids
    got = collections.Counter()
    for r in domain_weekly_changes(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect():
        got[(r["week"], r["domain"], True)] += r["added"]
        got[(r["week"], r["domain"], False)] += r["removed"]
    assert +got == _weekly_model({d: set(v) for d, v in snaps.items()})
