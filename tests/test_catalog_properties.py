"""The catalog against a brute-force model, and the incremental merge against a rebuild."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapdiff.operators.catalog import entity_catalog
from snapdiff.plans import incremental, refresh
from snapdiff.schema import HISTORY_SCHEMA

INSTANTS = [dt.datetime(2021, 12, 31, 0, 5), dt.datetime(2022, 1, 1)] + [
    dt.datetime(2022, 2, 1, 0, 5) + dt.timedelta(days=d, hours=h) for d in (0, 1, 3) for h in (0, 12)
]

# One made-up row: (instant index, id or None, tag suffix, name).
rows_strategy = st.lists(
    st.tuples(
        st.integers(0, len(INSTANTS) - 1),
        st.sampled_from(["A", "B", "b", None]),
        st.sampled_from(["x", "y"]),
        st.sampled_from(["n1", "n2"]),
    ),
    max_size=25,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [
        (i, "d", name, None, None, None, None, None, None, None, None, None, f"h{k}", f"t{k}{tag}", INSTANTS[k])
        for k, i, tag, name in rows
    ]
    return spark.createDataFrame(data, HISTORY_SCHEMA)


def _model(rows):
    h = [(INSTANTS[k], i, f"t{k}{tag}", f"h{k}", name) for k, i, tag, name in rows if INSTANTS[k] > INSTANTS[1]]
    if not h:
        return collections.Counter()
    newest = max(t for t, *_ in h)
    out = collections.Counter()
    for i in {i for _, i, *_ in h if i is not None}:
        mine = [r for r in h if r[1] == i]
        first, last = min(r[0] for r in mine), max(r[0] for r in mine)
        for f in (r for r in mine if r[0] == first):
            for l in (r for r in mine if r[0] == last):
                out[(i, l[4], first, last, f[2], l[2], f[3], l[3], last == newest)] += 1
    return out


def _got(df):
    cols = ["id", "name", "first_seen", "last_seen", "first_seen_in_tag", "last_seen_in_tag",
            "first_seen_in_image", "last_seen_in_image", "exists_in_latest"]
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


@SETTINGS
@given(rows_strategy)
def test_catalog_matches_the_model(spark, rows):
    assert _got(entity_catalog(_frame(spark, rows))) == _model(rows)


@SETTINGS
@given(rows_strategy, st.integers(0, len(INSTANTS)))
def test_merge_matches_the_model(spark, rows, cut):
    h = _frame(spark, rows)
    is_new = F.col("sg_image_created") >= F.lit(INSTANTS[cut].isoformat(sep=" ") if cut < len(INSTANTS) else "2100-01-01").cast("timestamp_ntz")
    target = tempfile.mkdtemp(prefix="run-")
    refresh.store_catalog(h.where(~is_new), target)
    merged = incremental.merge_catalog(spark, target, h.where(is_new))
    assert _got(merged) == _model(rows)
