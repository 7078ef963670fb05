"""Small histories and manifests built row by row for the tests.

All rows are made up for the tests: labels stand in for snapshot hashes, and entry names record
which snapshot a row came from, so a test can see which row an operator picked.
"""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapdiff.schema import HISTORY_SCHEMA, MANIFEST_SCHEMA

# (label, snapshot time, ids): the clean history of the worked example.
CLEAN = [
    ("s0", "2021-12-31 00:05:00", ["A", "Z"]),
    ("s1", "2022-01-01 00:00:00", ["A", "Y"]),
    ("s2", "2022-10-28 00:05:00", ["A", "B", "C"]),
    ("s3", "2022-10-29 00:05:00", ["A", "C", "D", "F"]),
    ("s4", "2022-10-30 00:05:00", ["A", "B", "C"]),
    ("s5", "2022-10-31 00:05:00", ["A", "B", "E", "F"]),
    ("s6", "2022-11-03 00:05:00", ["A", "B", "F", "G"]),
    ("s7", "2022-11-07 00:05:00", ["A", "C", "F", "G"]),
]

# The dirty history: repeated ids, NULL ids, two snapshots on one day.
DIRTY = [
    ("d1", "2022-03-01 00:05:00", ["A", "A", "B", "B", None]),
    ("d2", "2022-03-02 00:05:00", ["A", "C", "C", None]),
    ("d3", "2022-03-02 12:00:00", ["A", "A", "A", "D"]),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def tag_of(text: str) -> str:
    return ts(text).strftime("%Y%m%d-%H%M%S")


def history_rows(snapshots, domain="data.example") -> list[tuple]:
    rows = []
    for label, created, ids in snapshots:
        for i in ids:
            name = None if i is None else f"{i}@{label}"
            rows.append(
                (
                    i,
                    domain,
                    name,
                    f"about {i}",
                    ts(created),
                    ts("2020-01-01 00:00:00"),
                    '{"type": "table"}',
                    "{}",
                    "{}",
                    None if i is None else f"https://{domain}/d/{i}",
                    None if i is None else f"https://{domain}/x/{i}",
                    '{"id": "o1"}',
                    label,
                    tag_of(created),
                    ts(created),
                )
            )
    return rows


def history(spark: SparkSession, snapshots, domain="data.example") -> DataFrame:
    return spark.createDataFrame(history_rows(snapshots, domain), HISTORY_SCHEMA)


# The manifest of the worked example: (hash, created text, tags).
MANIFEST = [
    ("h1", "2022-10-27T00:01:31.5", ["latest", "20221027", "20221027-000131"]),
    ("h2", "2022-10-27T12:01:31.000001", ["20221027-120131"]),
    ("h3", "2022-10-28T00:00:10.123456", ["nightly"]),
    ("h4", "2022-10-28T06:00:00.250", ["20221028-060000", "20221028-060500"]),
    ("h5", "2022-10-29T00:02:00.0", []),
    ("h6", "2022-10-30T00:03:00.1", ["20221030-000300", "not-a-timestamp"]),
    ("h7", "2022-10-31T00:04:00.9", ["20221031-000400"]),
]


def manifest(spark: SparkSession, rows=MANIFEST) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def loaded_with_tags(spark: SparkSession, tags) -> DataFrame:
    """A history with one made-up row per loaded tag."""
    rows = [
        ("x", "d", "n", None, None, None, None, None, None, None, None, None, f"hash-{t}", t, ts("2022-10-28 06:00:00"))
        for t in tags
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def signed(rows, key="id") -> collections.Counter:
    """``+X`` / ``-X`` strings of change rows, as a multiset."""
    return collections.Counter(("+" if r["is_added"] else "-") + str(r[key]) for r in rows)
