"""DataFrame helpers: repeating rows by a count, and broadcasting only what is checked small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows repeated more often than this are split into chunks spread over tasks first.
REPEAT_CHUNK = 100_000

# Default bound on the rows of a side that may be broadcast.
BROADCAST_ROWS = 2_000_000


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK, spread: bool = True
) -> DataFrame:
    """Emit each row ``count_col`` times and drop the count column.

    Aggregating duplicates to a count before a shuffle and expanding afterwards keeps repeated
    rows out of the shuffle. Each row first becomes pieces of at most ``chunk`` copies, so no
    array grows beyond ``chunk``; with ``spread`` the (narrow) pieces are dealt round-robin over
    tasks before they expand, so a row with a huge count is expanded by many tasks instead of
    one. The input is read once.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    pieces = df.where(n > 0).select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)))).alias("_piece"),
    )
    if spread:
        pieces = pieces.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_piece") * F.lit(chunk))
    return pieces.select(*cols, F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_copy")).drop(
        "_copy"
    )


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise a small derived table once, and mark it for broadcast if it fits.

    The table is checkpointed and counted. One within ``max_rows`` rows is broadcast; for a larger one
    Spark plans a shuffle join, with adaptive skew handling. It isn't cached: a cached plan would
    answer later reads of the same files, and hide what another program has added to them.
    """
    small = df.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small
