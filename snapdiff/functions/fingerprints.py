"""Fingerprints that stand for whole rows, so that wide text stays out of shuffles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of the columns as JSON: equal rows give equal text, and NULL differs from an empty string.

    Values are cast to text first, since JSON would cut times to milliseconds.
    """
    return F.sha2(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in columns))), 256)
