"""Observed days (or instants) in order, each with its neighbours.

The calendar has one row per observed day, so it is tiny next to the history: it is built from
a distinct projection of one column, then ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import BROADCAST_ROWS, broadcast_if_small
from snapdiff.functions.timeaxis import after, day_of
from snapdiff.schema import CUTOFF, IMAGE_CREATED


def neighbours(points: DataFrame, axis: str) -> DataFrame:
    """``axis``, ``prev`` and ``next`` for the distinct values of ``axis`` in ``points``."""
    order = Window.orderBy(axis)
    return (
        points.select(axis)
        .where(F.col(axis).isNotNull())
        .distinct()
        .select(
            axis,
            F.lag(axis).over(order).alias("prev"),
            F.lead(axis).over(order).alias("next"),
        )
    )


def shared_neighbours(points: DataFrame, axis: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The calendar of ``points``, materialised once and broadcast when its size allows."""
    return broadcast_if_small(neighbours(points, axis), max_rows)


def observation_calendar(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """One row per observed day after the cutoff: ``day`` and the previous observed ``prev_day``.

    Days without snapshots are skipped, not filled.
    """
    days = after(history, since).select(day_of(IMAGE_CREATED).alias("day"))
    return neighbours(days, "day").select("day", F.col("prev").alias("prev_day"))


def snapshot_gaps(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """Observed days whose previous observed day is more than one day earlier."""
    cal = observation_calendar(history, since)
    gap = F.datediff(F.to_date("day"), F.to_date("prev_day"))
    return cal.where(gap > 1).select("day", "prev_day", gap.cast("int").alias("gap_days"))
