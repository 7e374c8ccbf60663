"""Tag extraction, deduplication and arrival-time filtering for posts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import in_time_range, start_of_hour
from tagtide.functions.tags import may_contain_tags, extract_tags
from tagtide.operators.frames import staged, union_all
from tagtide.operators.joins import choose_join_strategy
from tagtide.operators.ranking import top_n_per_group
from tagtide.spec import EPOCH
from tagtide.storage.partitions import partition_start


def explode_tags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per tag occurrence, with the given post columns and `tag`."""
    return posts.filter(may_contain_tags()).select(
        *columns, F.explode(extract_tags()).alias("tag")
    )


def count_tags(posts: DataFrame, *by: Column | str) -> DataFrame:
    """Count the occurrences of each tag per `by` group as `cnt`."""
    occurrences = explode_tags(posts, *by)
    return occurrences.groupBy(*occurrences.columns).agg(F.count("*").alias("cnt"))


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by `post_id`, keeping the given columns of the earliest delivery.

    Columns are projected before the shuffle, so selecting tags instead of text reduces its size.
    """
    deliveries = posts.select(
        "post_id", F.col("received_at").alias("_arrival"), *columns
    )
    return top_n_per_group(deliveries, ["post_id"], ["_arrival"], 1, "_turn").drop(
        "_arrival", "_turn"
    )


def split_unique_and_duplicates(
    rows: DataFrame, *others: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into `(unique, duplicates)`, counting each `post_id` across `rows` and `others`.

    Only the IDs are aggregated, so wide rows with no duplicates to merge can avoid a shuffle.
    """
    post_ids = union_all(table.select("post_id") for table in (rows, *others))
    duplicate_ids = staged(
        post_ids.groupBy("post_id").count().filter("count > 1").drop("count")
    )
    join = choose_join_strategy(duplicate_ids)
    keys = ["post_id"]
    return join(rows, duplicate_ids, keys, "left_anti"), join(
        rows, duplicate_ids, keys, "left_semi"
    )


def filter_by_arrival_time(
    posts: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the posts received in `[start, end)`.

    Spark cannot push `timestamp_ntz` predicates down to Parquet. If the table is partitioned by
    arrival `date` and `hour`, as the ingest job writes it, also filter on those to prune partitions.
    """
    if {"date", "hour"} <= set(posts.columns):
        posts = posts.filter(
            in_time_range(partition_start(), start and start_of_hour(start), end)
        )
    return posts.filter(in_time_range(F.col("received_at"), start, end))


def latest_arrival(posts: DataFrame) -> datetime:
    """Return the latest `received_at`, or the epoch if there are no posts."""
    return posts.agg(F.max("received_at")).first()[0] or EPOCH


def get_latest_hour(posts: DataFrame) -> datetime:
    """Return `latest_arrival` truncated to the hour."""
    return start_of_hour(latest_arrival(posts))
