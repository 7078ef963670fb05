"""Column expressions and DataFrame helpers used across the operators."""

from snapdiff.functions.frames import broadcast_if_small, repeat_rows
from snapdiff.functions.timeaxis import after, day_of, month_start, parse_created, week_start
from snapdiff.functions.tags import canonical_tag

__all__ = [
    "after",
    "broadcast_if_small",
    "canonical_tag",
    "day_of",
    "month_start",
    "parse_created",
    "repeat_rows",
    "week_start",
]
