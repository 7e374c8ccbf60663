"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Spark's `session_window` sends all events of a key to one task. To limit skew, events are first
pre-aggregated into bursts, one per key and gap-length period. This is safe because a session
boundary cannot fall between two events in the same period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import seconds


def aggregate_bursts(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rows `(*keys, period, first_seen, last_seen, cnt)` to one per key and period."""
    return events.groupBy(*keys, "period").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("cnt").alias("cnt"),
    )


def sessionize_bursts(bursts: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Return each burst `(key, period)` with its session's `started_at`, `last_seen` and `cnt`.

    Only a gap strictly greater than `gap_seconds` starts a new session.
    """
    key_window = Window.partitionBy(key).orderBy("first_seen")
    within_gap = F.col("first_seen") <= F.lag("last_seen").over(key_window) + seconds(
        gap_seconds
    )
    session_window = Window.partitionBy(key, "started_at")
    return (
        bursts.withColumn(
            "opens_at", F.when(within_gap, None).otherwise(F.col("first_seen"))
        )
        .withColumn("started_at", F.max("opens_at").over(key_window))
        .withColumn("last_seen", F.max("last_seen").over(session_window))
        .withColumn("cnt", F.sum("cnt").over(session_window))
        .drop("opens_at", "first_seen")
    )
