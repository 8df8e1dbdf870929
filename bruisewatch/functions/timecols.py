"""Time arithmetic in integer microseconds on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ column."""
    return F.timestamp_diff("MICROSECOND", _epoch(), F.col(col) if isinstance(col, str) else col)


def from_micros(us: str | Column) -> Column:
    """TIMESTAMP_NTZ from microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", F.col(us) if isinstance(us, str) else us, _epoch())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)


def bucket_index(col: str | Column, step_us: int) -> Column:
    """Index of the clock-aligned bucket of width ``step_us`` holding the time."""
    return F.floor(epoch_micros(col) / F.lit(step_us)).cast("long")


def time_chunk(col: str | Column, width_us: int) -> Column:
    """Coarse time chunk used to split long series across tasks."""
    return bucket_index(col, width_us)
