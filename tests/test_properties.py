"""Properties of the change feeds over random small histories (non-null ids)."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapdiff.operators import changes
from snapdiff.schema import HISTORY_SCHEMA

IDS = ["A", "B", "C", "D", "a", " A"]
DAYS = [dt.datetime(2022, 3, 1) + dt.timedelta(days=d) for d in (0, 1, 2, 5, 6, 7, 13, 20, 31, 40)]

snapshots = st.dictionaries(
    st.sampled_from(DAYS),
    st.lists(st.sampled_from(IDS), max_size=6),
    min_size=1,
    max_size=7,
)


def _frame(spark, snaps):
    rows = []
    for day, ids in snaps.items():
        created = day + dt.timedelta(minutes=5)
        for i in ids:
            rows.append((i, "d", None, None, None, None, None, None, None, None, None, None, "h", "t", created))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(snapshots)
def test_baseline_plus_changes_reproduces_each_day(spark, snaps):
    feed = changes.daily_changes(_frame(spark, snaps)).collect()
    observed = sorted(d for d, ids in snaps.items() if ids)
    present = {d: set(snaps[d]) for d in observed}
    current = set(present[observed[0]]) if observed else set()
    by_day = collections.defaultdict(list)
    for r in feed:
        by_day[r["day"]].append(r)
    for day in observed[1:]:
        for r in by_day[day]:
            (current.add if r["is_added"] else current.discard)(r["id"])
        assert current == present[day]


@SETTINGS
@given(snapshots)
def test_an_ids_distinct_events_alternate(spark, snaps):
    feed = changes.daily_changes(_frame(spark, snaps)).collect()
    events = collections.defaultdict(dict)
    for r in feed:
        events[r["id"]][r["day"]] = r["is_added"]
    for per_day in events.values():
        directions = [per_day[d] for d in sorted(per_day)]
        assert all(a != b for a, b in zip(directions, directions[1:]))


@SETTINGS
@given(snapshots)
def test_weekly_net_change_is_the_difference_of_week_ends(spark, snaps):
    daily = changes.daily_changes(_frame(spark, snaps))
    weekly = {(r["week"], r["id"]): r["is_added"] for r in changes.weekly_changes(daily).collect()}
    observed = sorted(d for d, ids in snaps.items() if ids)
    if not observed:
        assert not weekly
        return

    def monday(d):
        return dt.datetime.combine((d - dt.timedelta(days=d.weekday())).date(), dt.time())

    expected = {}
    for week in sorted({monday(d) for d in observed[1:]}):
        inside = [d for d in observed if monday(d) == week]
        before = [d for d in observed if d < inside[0]]
        start = set(snaps[before[-1]]) if before else set(snaps[inside[0]])
        end = set(snaps[inside[-1]])
        for i in end - start:
            expected[(week, i)] = True
        for i in start - end:
            expected[(week, i)] = False
    assert weekly == expected
