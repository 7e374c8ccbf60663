"""Log output metrics and processing time for each micro-batch of the live boards."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, start_of_hour
from tagtide.operators.frames import union_all
from tagtide.sources.feeds import Feed
from tagtide.sources.tables import POSTS
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable
from tagtide.storage.folders import Folder, job_folder
from tagtide.storage.partitions import HourlyTable
from tagtide.streaming.publishers import CombinedBoardPublisher
from tagtide.streaming.slides import SlideJob

PUBLICATIONS_SCHEMA = (
    "batch_start timestamp_ntz, n_posts bigint, closed_through timestamp_ntz, n_windows bigint, "
    "n_entries bigint, total_cnt bigint, lag_seconds double"
)


class LoggedBoardsJob(SlideJob):
    """Publishes the global and language boards and logs one row per micro-batch to `publications`.

    Output metrics are computed from the written files. `batch_start` is the latest arrival time,
    truncated to the hour.
    """

    def __init__(
        self, feed: Feed, folder: Folder, spec: BoardSpec = DEFAULT_SPEC
    ) -> None:
        self.boards = CombinedBoardPublisher(folder)
        super().__init__(feed, folder, [self.boards], spec)
        self.log = publication_log(folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        super().process(batch_df, batch_id)
        lag_seconds = time.monotonic() - start_time
        progress = self.progress_before(batch_id + 1)
        entries = union_all(
            publisher.table.read_batch(batch_id) for publisher in self.boards.parts
        )
        summary = entries.agg(
            timestamp_ntz_lit(progress.latest and start_of_hour(progress.latest)).alias(
                "batch_start"
            ),
            F.lit(progress.n_posts).alias("n_posts"),
            timestamp_ntz_lit(progress.clock).alias("closed_through"),
            F.count_distinct("window_end").alias("n_windows"),
            F.count("*").alias("n_entries"),
            F.zeroifnull(F.sum("cnt")).alias("total_cnt"),
            F.lit(lag_seconds).alias("lag_seconds"),
        )
        self.log.append(summary, batch_id)


def publication_log(folder: Folder) -> BatchTable:
    return BatchTable(folder / "publications", PUBLICATIONS_SCHEMA)


def stream_publication_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Replay the posts in hourly batches and log each batch's output metrics and duration."""
    folder = job_folder(spark, "publications", output)
    staging_folder = job_folder(spark, "hours")
    posts = POSTS.read(spark, data_dir).select("received_at", "lang", "text")
    hourly_posts = HourlyTable(staging_folder, posts.schema.toDDL(), "received_at")
    hourly_posts.replace(posts)
    input_folder = folder / "inbox"
    read_options = {"recursiveFileLookup": "true"}
    for hour in hourly_posts.hours():
        hour_folder = input_folder / f"{hour:%Y-%m-%dT%H}"
        if not (hour_folder / "_SUCCESS").exists():
            hourly_posts.read([hour]).write.mode("overwrite").parquet(hour_folder.path)
        # Only this hour is unread, and `batch_bytes` is large enough to fit it in one micro-batch.
        feed = Feed(
            input_folder.path, batch_bytes=input_folder.size(), options=read_options
        )
        LoggedBoardsJob(feed, folder, spec).catch_up()
    staging_folder.discard()
    return publication_log(folder).read()
