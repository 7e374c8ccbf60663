"""Arithmetic on UTC `timestamp_ntz` columns.

Nothing here casts through the session time zone, so results don't depend on it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.spec import EPOCH

MINUTE = 60
HOUR = 3600


def timestamp_ntz_lit(dt: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(dt and dt.isoformat()).cast("timestamp_ntz")


def start_of_hour(dt: datetime) -> datetime:
    """Truncate a datetime to the hour."""
    return dt.replace(minute=0, second=0, microsecond=0)


def seconds(count: int) -> Column:
    """Return an interval literal of `count` seconds."""
    return F.expr(f"INTERVAL {count:d} SECONDS")


def period_start(time_col: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `time_col`.

    This uses Spark's `window`, which is limited to one per `select` and drops null timestamps.
    """
    return F.window(time_col, f"{window_seconds} seconds").start


def period_end(time_col: Column | str, window_seconds: int) -> Column:
    """Return the end of the tumbling window containing `time_col`. See `period_start`."""
    return F.window(time_col, f"{window_seconds} seconds").end


def hour_start(time_col: Column | str = "received_at") -> Column:
    """Truncate `time_col` to the hour, aliased as `hour_start`."""
    return period_start(time_col, HOUR).alias("hour_start")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def interval_to_whole_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncating the fractional part."""
    return interval.cast("long")


def epoch_seconds(time_col: str) -> Column:
    """Return whole seconds since the epoch."""
    return interval_to_whole_seconds(F.col(time_col) - timestamp_ntz_lit(EPOCH))


def to_instant(time_col: str) -> Column:
    """Convert a UTC time to the zoned timestamp that watermarks require, truncated to seconds."""
    return F.timestamp_seconds(epoch_seconds(time_col))


def from_instant(instant: Column) -> Column:
    """Convert a zoned timestamp to a UTC `timestamp_ntz`."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_lit(EPOCH)
    )


def in_time_range(
    time_col: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether `time_col` is in `[start, end)`. None leaves that side unbounded."""
    after_start = F.lit(True) if start is None else time_col >= timestamp_ntz_lit(start)
    before_end = F.lit(True) if end is None else time_col < timestamp_ntz_lit(end)
    return after_start & before_end
