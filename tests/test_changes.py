"""Daily, weekly and monthly change feeds on the worked examples."""

from __future__ import annotations

import collections
import datetime as dt

from snapdiff.operators import changes
from snapdiff.operators.calendar import observation_calendar, snapshot_gaps
from tests.builders import CLEAN, DIRTY, history, signed


def by_key(rows, key):
    out = collections.defaultdict(collections.Counter)
    for r in rows:
        out[r[key].date().isoformat()] += signed([r])
    return dict(out)


def test_clean_daily_feed(spark):
    rows = changes.daily_changes(history(spark, CLEAN)).collect()
    assert by_key(rows, "day") == {
        "2022-10-29": collections.Counter(["-B", "+D", "+F"]),
        "2022-10-30": collections.Counter(["+B", "-D", "-F"]),
        "2022-10-31": collections.Counter(["-C", "+E", "+F"]),
        "2022-11-03": collections.Counter(["-E", "+G"]),
        "2022-11-07": collections.Counter(["-B", "+C"]),
    }
    assert all(r["day"].time() == dt.time(0) for r in rows)


def test_clean_weekly_and_monthly(spark):
    daily = changes.daily_changes(history(spark, CLEAN))
    weekly = changes.weekly_changes(daily).collect()
    assert by_key(weekly, "week") == {
        "2022-10-31": collections.Counter(["-C", "+F", "+G"]),
        "2022-11-07": collections.Counter(["-B", "+C"]),
    }
    monthly = changes.monthly_changes(daily).collect()
    assert by_key(monthly, "month") == {
        "2022-10-01": collections.Counter(["-C", "+E", "+F"]),
        "2022-11-01": collections.Counter(["-B", "+C", "-E", "+G"]),
    }


def test_dirty_daily_keeps_duplicates_and_null_ids(spark):
    rows = changes.daily_changes(history(spark, DIRTY)).collect()
    assert by_key(rows, "day") == {
        "2022-03-02": collections.Counter(["-B", "-B", "+C", "+C", "+D", "+None", "+None"])
    }


def test_dirty_period_feeds_collapse_duplicates_and_drop_nulls(spark):
    daily = changes.daily_changes(history(spark, DIRTY))
    expected = collections.Counter(["-B", "+C", "+D"])
    assert signed(changes.weekly_changes(daily).collect()) == expected
    assert signed(changes.monthly_changes(daily).collect()) == expected


def test_counts_agree_with_the_feed(spark):
    h = history(spark, DIRTY + CLEAN)
    feed = changes.daily_changes(h).collect()
    expected = collections.Counter()
    for r in feed:
        expected[(r["day"], r["is_added"])] += 1
    got = {}
    for r in changes.daily_change_counts(h).collect():
        got[(r["day"], True)] = r["added"]
        got[(r["day"], False)] = r["removed"]
    assert {k: v for k, v in got.items() if v} == dict(expected)


def test_largest_daily_removals_ranks_ties_to_the_earlier_day(spark):
    rows = changes.largest_daily_removals(history(spark, CLEAN)).collect()
    assert [(r["rank"], r["day"].date().isoformat(), r["removed"]) for r in rows] == [
        (1, "2022-10-30", 2),
        (2, "2022-10-29", 1),
        (3, "2022-10-31", 1),
        (4, "2022-11-03", 1),
        (5, "2022-11-07", 1),
    ]


def test_first_day_is_a_baseline_and_cutoff_is_strict(spark):
    cal = observation_calendar(history(spark, CLEAN)).orderBy("day").collect()
    assert cal[0]["day"].date().isoformat() == "2022-10-28"
    assert cal[0]["prev_day"] is None
    assert len(cal) == 6
    gaps = snapshot_gaps(history(spark, CLEAN)).collect()
    assert [(r["day"].date().isoformat(), r["gap_days"]) for r in gaps] == [
        ("2022-11-03", 3),
        ("2022-11-07", 4),
    ]


def test_one_snapshot_gives_no_changes(spark):
    h = history(spark, [("s", "2022-05-01 00:05:00", ["A", "B", None])])
    assert changes.daily_changes(h).count() == 0


def test_empty_history_gives_empty_typed_feeds(spark):
    h = history(spark, [])
    daily = changes.daily_changes(h)
    assert daily.count() == 0
    assert [f.dataType.simpleString() for f in daily.schema.fields] == ["timestamp_ntz", "string", "boolean"]
    assert changes.weekly_changes(daily).count() == 0


def test_changes_between_two_instants(spark):
    h = history(spark, CLEAN)
    rows = changes.changes_between_images(h, "2022-10-29 00:00:00").collect()
    # s3 (A C D F) against the newest, s7 (A C F G).
    assert signed(rows) == collections.Counter(["-D", "+G"])


def test_image_change_counts_count_null_ids_on_both_sides(spark):
    rows = changes.image_change_counts(history(spark, DIRTY)).orderBy("image_created").collect()
    got = [(r["rows"], r["added"], r["removed"]) for r in rows]
    # d2 against d1: C C NULL added, B B NULL removed. d3 against d2: D added, C C NULL removed.
    assert got == [(4, 3, 3), (4, 1, 3)]


def test_presentation_order_puts_nulls_last(spark):
    from snapdiff.operators.ordering import feed_in_order

    rows = feed_in_order(changes.daily_changes(history(spark, DIRTY))).collect()
    assert [r["id"] for r in rows] == ["B", "B", "C", "C", "D", None, None]
