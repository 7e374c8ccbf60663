"""Burst detection and lifecycle metrics for individual tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, period_start, seconds
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import lookup_join
from tagtide.operators.periods import (
    PERIOD_SECONDS,
    PERIODS_PER_HOUR,
    count_tags_by_period,
    sum_uses_between,
)
from tagtide.operators.posts import explode_tags
from tagtide.operators.windows import slide_to_window_end, pane_end, window_total_ranges
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def tag_bursts(
    spark: SparkSession, tables: Tables, min_count: int = 5, min_factor: int = 3
) -> DataFrame:
    """Find periods where a tag's count is at least `min_factor` times its trailing one-hour mean.

    The feed's first hour is excluded because it has no full hour of history for a baseline.
    """
    posts = POSTS.read(spark, tables)
    first_period = posts.agg(F.min("received_at").alias("earliest")).select(
        period_start("earliest", PERIOD_SECONDS)
    )
    cnt = F.col("cnt")
    prev_hour_cnt = F.col("hour_before")
    baseline = prev_hour_cnt / PERIODS_PER_HOUR
    return (
        count_tags_by_period(posts)
        .withColumn("hour_before", sum_uses_between(-PERIODS_PER_HOUR, -1))
        .filter(F.col("period_start") >= first_period.scalar() + seconds(HOUR))
        .filter(
            (cnt >= min_count) & (cnt * PERIODS_PER_HOUR >= prev_hour_cnt * min_factor)
        )
        .select(
            "period_start",
            "tag",
            cnt,
            baseline.alias("baseline"),
            ((cnt - baseline) / F.sqrt(baseline + 1)).alias("score"),
        )
    )


def tag_lifecycle(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each tag's first and last use, peak window and median arrival time.

    The median is computed in two stages so that no task sorts all uses of a popular tag:
    first find the pane that contains it, then the arrival time within that pane.
    """
    uses = explode_tags(POSTS.read(spark, tables), pane_end(spec), "received_at")
    panes = checkpointed(
        uses.groupBy("tag", "pane_end").agg(
            F.count("*").alias("cnt"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    tag_window = Window.partitionBy("tag")
    preceding_cnt = F.col("earlier")
    total = F.col("total")
    median_panes = (
        panes.withColumns(
            {
                "earlier": F.sum("cnt").over(tag_window.orderBy("pane_end"))
                - F.col("cnt"),
                "total": F.sum("cnt").over(tag_window),
                "first_seen": F.min("first_seen").over(tag_window),
                "last_seen": F.max("last_seen").over(tag_window),
            }
        )
        .filter(
            (2 * preceding_cnt < total) & (2 * (preceding_cnt + F.col("cnt")) >= total)
        )
        .drop("cnt")
    )
    medians = (
        lookup_join(uses, median_panes, ["tag", "pane_end"])
        .groupBy(*median_panes.columns, "received_at")
        .agg(F.count("*").alias("cnt"))
        .withColumn(
            "so_far",
            preceding_cnt + F.sum("cnt").over(tag_window.orderBy("received_at")),
        )
        .filter(2 * F.col("so_far") >= total)
        .groupBy("tag", total.alias("cnt"), "first_seen", "last_seen")
        .agg(F.min("received_at").alias("half_at"))
    )
    peak_slide = F.min_by("first_slide", F.struct(-F.col("cnt"), "first_slide"))
    peaks = (
        window_total_ranges(panes, spec=spec)
        .groupBy("tag")
        .agg(
            slide_to_window_end(peak_slide, spec).alias("peak_end"),
            F.max("cnt").alias("peak_cnt"),
        )
    )
    return medians.join(peaks, "tag")
