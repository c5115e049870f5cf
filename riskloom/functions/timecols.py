"""Time helpers for zone-less timestamps.

Stored timestamps carry no zone (``TIMESTAMP_NTZ``). Literals are cast to the
same type so comparisons stay on the raw column and reach the Parquet scan
as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str) -> Column:
    """A date literal."""
    return F.lit(value).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``."""
    return micros_between(start, end) / 1e6


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end``."""
    return micros_between(start, end) / 3.6e9


_EPOCH = "1970-01-01 00:00:00"


def event_instant(ts: Column) -> Column:
    """A zone-less timestamp as an instant whose UTC wall clock equals it.

    Event-time operators (watermarks, windows) need instants; building them
    from the micros since the epoch, not by a cast, keeps windows aligned to
    the stored wall clock whatever the session time zone is.
    """
    return F.timestamp_micros(micros_between(ts_lit(_EPOCH), ts))


def wall_clock(instant: Column) -> Column:
    """The inverse of ``event_instant``: an instant back to a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), ts_lit(_EPOCH))
