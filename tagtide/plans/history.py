"""Board and count history tables: backfill, correction after deletes, and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_ntz_lit,
    in_time_range,
    epoch_seconds,
    hour_start,
    period_start,
    start_of_hour,
)
from tagtide.operators.boards import (
    ALL_BOARDS_SCHEMA,
    GLOBAL_BOARDS_SCHEMA,
    boards,
    union_boards,
)
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import count_tags, get_latest_hour, filter_by_arrival_time
from tagtide.operators.windows import pane_counts
from tagtide.sources.tables import POST_DELETES, POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.folders import Folder, job_folder
from tagtide.storage.partitions import HourlyTable, collect_distinct_hours

COUNT_HISTORY_SCHEMA = "bucket_start timestamp_ntz, bucket_seconds int, lang string, tag string, cnt bigint"

# The current hour is not compacted. Counts up to this long before it use minute buckets,
# and older counts use hourly buckets.
MINUTE_BUCKET_RETENTION = timedelta(hours=2)


def backfill(
    posts: DataFrame,
    folder: Folder,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> HourlyTable:
    """Recompute global and language boards for windows ending in the given hours (default: all).

    Only those hourly partitions of the history in `folder` are overwritten.
    """
    POSTS.check(posts, "received_at", "lang", "text")
    for hour in filter(None, (first_hour, last_hour)):
        if hour != start_of_hour(hour):
            raise ValueError(f"not the start of an hour: {hour}")
    end = last_hour and last_hour + timedelta(hours=1)
    posts_in_range = filter_by_arrival_time(
        posts, first_hour and first_hour - spec.window, end
    )
    panes = checkpointed(pane_counts(posts_in_range, ["lang"], spec))
    entries = union_boards(boards(panes, spec=spec), boards(panes, ["lang"], spec))
    entries = entries.filter(in_time_range(F.col("window_end"), first_hour, end))

    history = HourlyTable(folder, ALL_BOARDS_SCHEMA, "window_end")
    stale_hours = [
        h for h in history.hours() if (first_hour or h) <= h <= (last_hour or h)
    ]
    history.replace(checkpointed(entries) if stale_hours else entries, stale_hours)
    return history


def manifest(history: HourlyTable) -> DataFrame:
    """Summarize a board history by hour and board type."""
    return (
        history.read()
        .groupBy(hour_start("window_end"), "board")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("window_end").alias("n_windows"),
            F.count_distinct("tag").alias("n_tags"),
            F.sum("cnt").alias("total_cnt"),
        )
    )


def backfill_board_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Backfill the hourly history of global and language boards, and return its manifest."""
    posts = spark.read.parquet(POSTS.path(data_dir))
    folder = job_folder(spark, "board-history", output)
    return manifest(backfill(posts, folder, first_hour, last_hour))


def diff_boards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries of the `old` global boards that are updated or deleted in `new`.

    Assumes that every (`window_end`, `rank`) key in `new` also exists in `old`.
    """
    old, new = (
        df.withColumnsRenamed({"tag": f"{prefix}_tag", "cnt": f"{prefix}_cnt"})
        for prefix, df in (("old", old), ("new", new))
    )
    is_deleted = F.col("new_tag").isNull()
    is_updated = (F.col("old_tag") != F.col("new_tag")) | (
        F.col("old_cnt") != F.col("new_cnt")
    )
    change_type = F.when(is_deleted, "delete").otherwise("update").alias("change")
    return (
        old.join(new, ["window_end", "rank"], "left")
        .filter(is_deleted | is_updated)
        .select(
            "window_end",
            "rank",
            change_type,
            "old_tag",
            "old_cnt",
            "new_tag",
            "new_cnt",
        )
    )


def apply_changes(history: HourlyTable, changes: DataFrame) -> None:
    """Merge the output of `diff_boards` into the affected hourly partitions. This is idempotent."""
    hours = collect_distinct_hours(changes, "window_end")
    unchanged = history.read(hours).join(changes, ["window_end", "rank"], "left_anti")
    updated = changes.filter(F.col("change") == "update").select(
        "window_end",
        "rank",
        F.col("new_tag").alias("tag"),
        F.col("new_cnt").alias("cnt"),
    )
    history.replace(checkpointed(unchanged.unionByName(updated)), hours)


def board_corrections_after_deletes(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the global boards, correct them for deleted posts, and return the changed entries."""
    deletes = POST_DELETES.read(spark, tables).select(
        "post_id", F.lit(True).alias("deleted")
    )
    flagged_posts = lookup_join(
        POSTS.read(spark, tables), deletes.distinct(), ["post_id"], "left"
    )
    panes = checkpointed(pane_counts(flagged_posts, ["deleted"], spec))
    history = HourlyTable(
        job_folder(spark, "global-boards", output), GLOBAL_BOARDS_SCHEMA, "window_end"
    )
    history.replace(boards(panes, spec=spec))

    corrected = boards(panes.filter(F.col("deleted").isNull()), spec=spec)
    changes = checkpointed(diff_boards(history.read(), corrected))
    apply_changes(history, changes)
    return changes


def write_count_history(posts: DataFrame, folder: Folder) -> HourlyTable:
    """Write tag counts per slide and language to a history table partitioned by hour."""
    bucket_seconds = DEFAULT_SPEC.slide_seconds
    history = HourlyTable(folder, COUNT_HISTORY_SCHEMA, "bucket_start")
    history.replace(
        count_tags(
            posts,
            period_start("received_at", bucket_seconds).alias("bucket_start"),
            F.lit(bucket_seconds).alias("bucket_seconds"),
            "lang",
        )
    )
    return history


def compact_history(history: HourlyTable, current_hour: datetime) -> None:
    """Roll up past hours into minute or hourly buckets, skipping already compacted partitions.

    Raises `ValueError` without overwriting anything if any tag's total would change.
    """
    is_recent = F.col("bucket_start") >= timestamp_ntz_lit(
        current_hour - MINUTE_BUCKET_RETENTION
    )
    target_seconds = F.greatest(
        "bucket_seconds", F.when(is_recent, MINUTE).otherwise(HOUR)
    )
    past_counts = history.read(
        [hour for hour in history.hours() if hour < current_hour]
    )
    hours_to_compact = collect_distinct_hours(
        past_counts.filter(F.col("bucket_seconds") < target_seconds), "bucket_start"
    )
    if not hours_to_compact:
        return
    original = history.read(hours_to_compact)
    offset = F.pmod(epoch_seconds("bucket_start"), target_seconds)
    target_start = F.timestamp_add("SECOND", -offset, F.col("bucket_start"))
    compacted = checkpointed(
        original.withColumns(
            {"bucket_start": target_start, "bucket_seconds": target_seconds}
        )
        .groupBy("bucket_start", "bucket_seconds", "lang", "tag")
        .agg(F.sum("cnt").alias("cnt"))
    )
    if not totals_agree(original, compacted):
        raise ValueError(f"compaction would change the totals in {history.folder.path}")
    history.replace(compacted)


def totals_agree(before: DataFrame, after: DataFrame) -> bool:
    """Return whether both DataFrames have the same total for every hour, language and tag."""
    return (
        before.unionByName(after.withColumn("cnt", -F.col("cnt")))
        .groupBy(hour_start("bucket_start"), "lang", "tag")
        .agg(F.sum("cnt").alias("balance"))
        .filter(F.col("balance") != 0)
        .isEmpty()
    )


def compact_count_history(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the tag counts per slide, compact all but the latest hour, and return the history."""
    posts = POSTS.read(spark, tables)
    history = write_count_history(posts, job_folder(spark, "count-history", output))
    compact_history(history, get_latest_hour(posts))
    return history.read()
