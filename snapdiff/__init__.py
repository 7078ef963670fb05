"""snapdiff: track a catalog across periodic full snapshots with Spark.

A *snapshot* (image) is the whole catalog at one instant, one row per entry. Snapshots are
appended to a history table with three lineage columns; from that history the library derives a
lifecycle catalog of entries and daily, weekly and monthly feeds of additions and removals.

Every operator is a function from DataFrames to a DataFrame built on Spark's own functions, so
Catalyst can push filters into the scans, prune columns and plan the shuffles. Only the modules
in ``snapdiff.plans`` and ``snapdiff.streaming`` write.
"""

from snapdiff.schema import CUTOFF, ENTRY_COLUMNS, HISTORY_COLUMNS

__all__ = ["CUTOFF", "ENTRY_COLUMNS", "HISTORY_COLUMNS"]
