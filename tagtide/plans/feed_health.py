"""Feed health metrics: empty windows, outages, late posts and malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_ntz_lit,
    hour_start,
    interval_to_whole_seconds,
    period_start,
    seconds,
)
from tagtide.functions.tags import tag_count, extract_tags
from tagtide.operators.frames import checkpointed
from tagtide.operators.idle import find_first_empty_windows, get_idle_stop_time
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordered import with_preceding_aggregates
from tagtide.operators.timeline import build_timeline
from tagtide.operators.windows import (
    SLIDE_RANGE_COLUMNS,
    pane_end,
    window_total_ranges,
    explode_windows,
    window_sums,
)
from tagtide.sources.feed_lines import parse_lines, parse_notices
from tagtide.sources.tables import FEED_LINES, POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def window_activity(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return post and tag counts for every window, with a running count of windows without tags."""
    posts = POSTS.read(spark, tables)
    # Count each post once: under its first tag, or under a null tag if it has none.
    panes = checkpointed(
        posts.select(
            pane_end(spec), F.posexplode_outer(extract_tags()).alias("position", "tag")
        )
        .groupBy("pane_end", "tag")
        .agg(
            F.count("tag").alias("cnt"),
            F.count_if(F.zeroifnull("position") == 0).alias("posts"),
        )
    )
    volumes = window_sums(panes, (), spec, n_posts=F.col("posts"), n_tags=F.col("cnt"))
    distinct_tag_counts = (
        explode_windows(
            window_total_ranges(panes, spec=spec).groupBy(*SLIDE_RANGE_COLUMNS).count(),
            spec,
        )
        .groupBy("window_end")
        .agg(F.sum("count").alias("n_distinct_tags"))
    )
    pane_starts = panes.select(F.col("pane_end") - seconds(spec.slide_seconds)).toDF(
        "received_at"
    )
    window_stats = checkpointed(
        build_timeline(pane_starts, spec)
        .ends(spark)
        .join(volumes, "window_end", "left")
        .join(distinct_tag_counts, "window_end", "left")
        .fillna(0)
        .withColumns(
            {
                "is_blank": F.col("n_tags") == 0,
                "chunk": period_start("window_end", HOUR),
            }
        )
    )
    blank_flag = F.col("is_blank").cast("long")
    return with_preceding_aggregates(
        window_stats, (), ["window_end"], sums={"earlier_blanks": blank_flag}
    ).select(
        *("window_end", "n_posts", "n_tags", "n_distinct_tags", "is_blank"),
        (F.col("earlier_blanks") + blank_flag).alias("blanks_so_far"),
    )


def idle_stop_point(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the window end `stop_at` where a live job would hit its idle timeout, or no rows."""
    posts = POSTS.read(spark, tables)
    timeline = build_timeline(posts, spec)
    tagged_panes = posts.filter(tag_count() > 0).select(pane_end(spec))
    stop_at = get_idle_stop_time(find_first_empty_windows(tagged_panes, timeline), spec)
    return (
        timeline.ends(spark)
        .filter(F.col("window_end") == timestamp_ntz_lit(stop_at))
        .toDF("stop_at")
    )


def feed_outages(
    spark: SparkSession,
    tables: Tables,
    min_gap_seconds: int = 20,
    surge_seconds: int = MINUTE,
) -> DataFrame:
    """Detect gaps in the feed and measure the surge of delayed posts after each one.

    An outage is longer than `min_gap_seconds`, so it cannot fit inside a period of that length.
    Only the first and last arrival of each period therefore need to be sorted.
    """
    posts = POSTS.read(spark, tables)
    periods = checkpointed(
        posts.groupBy(period_start("received_at", min_gap_seconds).alias("period"))
        .agg(
            F.min("received_at").alias("gap_end"),
            F.max("received_at").alias("last_arrival"),
        )
        .withColumn("chunk", period_start("period", HOUR))
    )
    gap_start = F.col("gap_start")
    gap_end = F.col("gap_end")
    surge_interval = seconds(surge_seconds)
    # A surge overlaps at most two periods of its own length, so the range join becomes an equi-join.
    gaps = (
        with_preceding_aggregates(
            periods, (), ["period"], maxima={"gap_start": F.col("last_arrival")}
        )
        .filter(gap_end > gap_start + seconds(min_gap_seconds))
        .select(
            gap_start, gap_end, period_start(gap_end, surge_seconds).alias("period")
        )
        .withColumn(
            "period", F.explode(F.array("period", F.col("period") + surge_interval))
        )
    )
    created_at = F.col("created_at")
    arrivals = posts.withColumn("period", period_start("received_at", surge_seconds))
    return (
        lookup_join(arrivals, gaps, ["period"])
        .filter(
            (F.col("received_at") >= gap_end)
            & (F.col("received_at") < gap_end + surge_interval)
        )
        .groupBy(gap_start, gap_end)
        .agg(
            interval_to_whole_seconds(gap_end - gap_start).alias("gap_seconds"),
            F.count("*").alias("n_after"),
            F.count_if((created_at > gap_start) & (created_at < gap_end)).alias(
                "n_held"
            ),
        )
    )


def late_post_losses(
    spark: SparkSession,
    tables: Tables,
    watermark_delays: Sequence[int] = (0, 5, 60, 120, 600, 3600),
    batch_seconds: int = DEFAULT_SPEC.slide_seconds,
) -> DataFrame:
    """Count the posts and tags that event-time boards would drop, per hour and watermark delay.

    As with a streaming watermark, a post is dropped if its event time is more than the delay
    behind `front`, the maximum event time across all earlier micro-batches.
    """
    arrivals = POSTS.read(spark, tables).select(
        period_start("received_at", batch_seconds).alias("batch"),
        "created_at",
        tag_count().alias("n_tags"),
    )
    batches = checkpointed(
        arrivals.groupBy("batch")
        .agg(F.max("created_at").alias("newest"))
        .withColumn("chunk", period_start("batch", HOUR))
    )
    max_event_times = with_preceding_aggregates(
        batches, (), ["batch"], maxima={"front": F.col("newest")}
    ).select("batch", F.col("chunk").alias("hour_start"), "front")
    loss_metrics = [
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.count("*").alias("n_posts"),
            F.count_if(is_dropped := F.col("behind") > seconds(delay)).alias(
                "lost_posts"
            ),
            F.sum(F.when(is_dropped, F.col("n_tags")).otherwise(0)).alias("lost_tags"),
        )
        for delay in watermark_delays
    ]
    return (
        lookup_join(arrivals, max_event_times, ["batch"])
        .withColumn("behind", F.col("front") - F.col("created_at"))
        .groupBy("hour_start")
        .agg(F.array(*loss_metrics).alias("losses"))
        .select("hour_start", F.inline("losses"))
    )


def feed_line_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count raw lines per minute by kind: post, delete, notice, keep-alive or malformed."""
    lines_per_minute = F.sum("n_lines").over(Window.partitionBy("minute_start"))
    return (
        parse_lines(FEED_LINES.read(spark, tables))
        .groupBy(period_start("received_at", MINUTE).alias("minute_start"), "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("raw_line")).alias("n_bytes"),
        )
        .withColumn("share", F.col("n_lines") / lines_per_minute)
    )


def feed_notice_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize feed notices per hour: withheld posts, slow-consumer warnings and disconnects."""
    return (
        parse_notices(FEED_LINES.read(spark, tables))
        .groupBy(hour_start())
        .agg(
            F.count_if("is_limit").alias("n_limits"),
            F.zeroifnull(F.sum("withheld")).alias("n_withheld"),
            F.count_if("is_warning").alias("n_warnings"),
            F.max("percent_full").alias("max_percent_full"),
            F.count_if("is_disconnect").alias("n_disconnects"),
        )
    )
