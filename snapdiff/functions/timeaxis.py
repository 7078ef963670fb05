"""The time axis: cutoffs, calendar days, weeks and months of zoneless timestamps.

Everything goes through dates, so the session time zone never shifts a bucket: ``date_trunc``
would turn a zoneless timestamp into a zoned one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.schema import CUTOFF, IMAGE_CREATED, IMAGE_DAY

NTZ = "timestamp_ntz"

# ISO creation time with an optional fraction of one to six digits and no zone.
CREATED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def instant(text: str | None) -> Column:
    """A zoneless timestamp literal, or a typed NULL."""
    return F.lit(text).cast(NTZ)


def after(df: DataFrame, since: str | None = CUTOFF, ts: str = IMAGE_CREATED) -> DataFrame:
    """Rows whose snapshot time is strictly after ``since``; all rows when it is None.

    A plain comparison with a literal, so the scan lists it under PushedFilters.
    """
    if since is None:
        return df
    return df.where(_with_day(df, F.col(ts) > instant(since), F.col(IMAGE_DAY) >= _date(since)))


def until(df: DataFrame, as_of: str | None, ts: str = IMAGE_CREATED) -> DataFrame:
    """Rows whose snapshot time is at most ``as_of``; all rows when it is None."""
    if as_of is None:
        return df
    return df.where(_with_day(df, F.col(ts) <= instant(as_of), F.col(IMAGE_DAY) <= _date(as_of)))


def _date(text: str) -> Column:
    return F.to_date(instant(text))


def _with_day(df: DataFrame, cond: Column, day_cond: Column) -> Column:
    # A history stored by this library carries its partition column; a predicate on it lets
    # the scan skip whole partitions, which a predicate on the timestamp alone cannot.
    return cond & day_cond if IMAGE_DAY in df.columns else cond


def day_of(ts: str | Column = IMAGE_CREATED) -> Column:
    """Calendar date of a timestamp, as a midnight timestamp."""
    return F.to_date(ts).cast(NTZ)


def week_start(day: str | Column) -> Column:
    """Monday 00:00 of the week holding ``day``."""
    return F.trunc(F.to_date(day), "week").cast(NTZ)


def month_start(day: str | Column) -> Column:
    """First day of the month holding ``day``, at 00:00."""
    return F.trunc(F.to_date(day), "month").cast(NTZ)


def parse_created(text: str | Column) -> Column:
    """Parse the source's ISO creation text into a zoneless timestamp."""
    return F.to_timestamp_ntz(text, F.lit(CREATED_FORMAT))


def newest_rows(history: DataFrame, since: str | None) -> DataFrame:
    """The rows at the newest snapshot instant after ``since``; a history stored by day is read for that day only."""
    h = after(history, since)
    newest = h.agg(F.max(IMAGE_CREATED)).scalar()
    if IMAGE_DAY in h.columns:
        h = h.where(F.col(IMAGE_DAY) == F.to_date(newest))
    return h.where(F.col(IMAGE_CREATED) == newest)
