"""Per-tag counts as a sparse time series of five-minute periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, MINUTE, epoch_seconds, period_start
from tagtide.operators.posts import count_tags

PERIOD_SECONDS = 5 * MINUTE
PERIODS_PER_HOUR = HOUR // PERIOD_SECONDS


def count_tags_by_period(posts: DataFrame, *by: str) -> DataFrame:
    """Count tags per period as `(period_start, *by, tag, cnt, period)`, omitting zero counts."""
    start = period_start("received_at", PERIOD_SECONDS).alias("period_start")
    return with_period_number(count_tags(posts, start, *by))


def with_period_number(rows: DataFrame) -> DataFrame:
    """Add `period`, the number of periods between the epoch and `period_start`."""
    return rows.withColumn(
        "period", F.floor(epoch_seconds("period_start") / PERIOD_SECONDS)
    )


def period_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-tag range window between two inclusive period offsets (negative is earlier)."""
    return (
        Window.partitionBy("tag")
        .orderBy("period")
        .rangeBetween(start_offset, end_offset)
    )


def sum_uses_between(start_offset: int, end_offset: int) -> Column:
    """Sum a tag's counts over `period_range_window`, treating missing periods as 0."""
    return F.zeroifnull(
        F.sum("cnt").over(period_range_window(start_offset, end_offset))
    )
