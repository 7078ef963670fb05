"""Versions of entries: each state once, with the time over which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.fingerprints import row_fingerprint
from snapdiff.functions.frames import broadcast_if_small
from snapdiff.operators.calendar import shared_neighbours
from snapdiff.schema import ENTRY_COLUMNS, IMAGE_CREATED, IMAGE_DAY

# What makes up an entry's state. The resource document holds view counters that move with every snapshot.
STATE_COLUMNS = [c for c in ENTRY_COLUMNS if c != "resource"]


def entry_versions(history: DataFrame) -> DataFrame:
    """Condense the history into one row per state and unbroken run of snapshots that show it.

    Columns: ``STATE_COLUMNS``, ``valid_from`` (the run's first instant) and ``valid_to`` (the first
    instant after the run, NULL while it lasts). The rows with ``valid_from <= T`` and ``valid_to`` NULL
    or after T are the distinct states at instant T. NULLs equal each other, NULL ids included.

    Runs are found on fingerprints alone. Payload is then read only from the rows at which a state first
    appears, and these are few next to the history.
    """
    instant = F.col(IMAGE_CREATED)
    seen = history.select(row_fingerprint(STATE_COLUMNS).alias("_state"), instant.alias("instant")).distinct()
    axis = shared_neighbours(history.select(instant.alias("instant")), "instant")
    order = Window.partitionBy("_state").orderBy("instant")
    edges = (
        seen.join(axis, "instant")
        .withColumn("_starts", ~F.lag("instant").over(order).eqNullSafe(F.col("prev")) | F.col("prev").isNull())
        .withColumn("_ends", ~F.lead("instant").over(order).eqNullSafe(F.col("next")) | F.col("next").isNull())
        .where(F.col("_starts") | F.col("_ends"))
    )
    # Between edges, a run's start is followed by its end.
    runs = (
        edges.withColumn("_after", F.lead("next").over(order))
        .where("_starts")
        .select(
            "_state",
            F.col("instant").alias("valid_from"),
            F.when(F.col("_ends"), F.col("next")).otherwise(F.col("_after")).alias("valid_to"),
        )
        .checkpoint()
    )
    firsts = broadcast_if_small(
        runs.groupBy(F.col("_state").alias("_first_state")).agg(F.min("valid_from").alias("_first_at"))
    )
    match = (F.col("_state") == F.col("_first_state")) & (instant == F.col("_first_at"))
    if IMAGE_DAY in history.columns:
        match = match & (F.col(IMAGE_DAY) == F.to_date("_first_at"))
    states = (
        history.withColumn("_state", row_fingerprint(STATE_COLUMNS))
        .join(firsts, match, "left_semi")
        .select("_state", *STATE_COLUMNS)
        .dropDuplicates(["_state"])
    )
    return runs.join(states, "_state").select(*STATE_COLUMNS, "valid_from", "valid_to")
