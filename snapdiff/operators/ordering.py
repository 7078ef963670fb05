"""Presentation order for derived tables.

Stored tables promise no row order: sorting them globally would cost a range shuffle of the
whole table on every rebuild. Apply these when a result is shown or exported in order. NULLs
sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_in_order(catalog: DataFrame) -> DataFrame:
    """The catalog ordered by domain, then name."""
    return catalog.orderBy(F.asc_nulls_last("domain"), F.asc_nulls_last("name"))


def feed_in_order(feed: DataFrame, period: str = "day") -> DataFrame:
    """A change feed ordered by its period column (``day``, ``week`` or ``month``), then id."""
    return feed.orderBy(F.asc_nulls_last(period), F.asc_nulls_last("id"))


def snapshots_in_order(
    snapshots: DataFrame, created: str = "created", image_hash: str = "image_hash"
) -> DataFrame:
    """Snapshot descriptors oldest first, ties by hash."""
    return snapshots.orderBy(F.asc_nulls_last(created), F.asc_nulls_last(image_hash))
