"""Changes found from stored bitmaps against the daily feed and a plain comparison of days."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from snapdiff.operators.changes import daily_changes
from snapdiff.plans import presence_index
from tests.builders import CLEAN, DIRTY, history


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _many(seed):
    """Made-up days, each with most of some thousand ids, a few of them repeated or missing."""
    rng = random.Random(seed)
    days = []
    for d in (1, 2, 4, 9, 10):
        ids = [f"e{i}" for i in range(5000) if rng.random() < 0.97]
        days.append((f"m{d}", f"2022-05-{d:02} 00:05:00", ids + rng.choices(ids, k=40) + [None] * (d % 3)))
    return days


@pytest.mark.parametrize("snapshots", [CLEAN, DIRTY, _many(1), []], ids=["clean", "dirty", "many", "empty"])
def test_neighbouring_days_give_the_daily_feed(spark, scratch, snapshots):
    h = history(spark, snapshots)
    presence_index.index_days(spark, h, scratch)
    found = presence_index.compare_days(spark, scratch, presence_index.neighbouring_days(spark, scratch))
    assert _bag(found) == _bag(daily_changes(h))


def test_days_far_apart_after_updates(spark, scratch):
    snapshots = _many(2)
    presence_index.index_days(spark, history(spark, snapshots[:3]), scratch)
    numbers = {r["id"]: r["number"] for r in presence_index.entry_numbers(spark, scratch).collect()}
    # A later update adds two days and revises one; ids keep their numbers.
    snapshots[2] = ("m4", snapshots[2][1], ["e1", "e1", "new"])
    presence_index.index_days(spark, history(spark, snapshots), scratch, [dt.date(2022, 5, d) for d in (4, 9, 10)])
    after = {r["id"]: r["number"] for r in presence_index.entry_numbers(spark, scratch).collect()}
    assert numbers.items() <= after.items() and len(set(after.values())) == len(after) == max(after.values()) + 1

    held = {s[1][:10]: collections.Counter(s[2]) for s in snapshots}
    for a, b in (("2022-05-01", "2022-05-10"), ("2022-05-04", "2022-05-09"), ("2022-05-02", "2022-05-04")):
        was, now = held[a], held[b]
        want = collections.Counter({(i, True): n for i, n in now.items() if i and i not in was})
        want.update({(i, False): n for i, n in was.items() if i and i not in now})
        want[(None, True)] = was[None] + now[None]
        found = _bag(presence_index.changes_between_days(spark, scratch, a, b).select("id", "is_added"))
        assert found == +want
    pairs = presence_index.days_apart(spark, scratch, 7).collect()
    assert {(r["day"].day, r["earlier"].day) for r in pairs} == {(9, 2), (10, 2)}


def test_a_day_without_rows_leaves_the_index(spark, scratch):
    presence_index.index_days(spark, history(spark, DIRTY), scratch)
    presence_index.index_days(spark, history(spark, DIRTY[:1]), scratch, [dt.date(2022, 3, 2)])
    assert {r["day"].day for r in presence_index.presence_bitmaps(spark, scratch).collect()} == {1}
