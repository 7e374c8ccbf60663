"""Jobs that ingest the feed's raw JSON lines into typed tables or build boards from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.sources.feed_lines import (
    QUARANTINE_SCHEMA,
    parse_lines,
    lines_to_posts,
    get_rejected_lines,
)
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.sources.tables import FEED_LINES, POST_DELETES
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable
from tagtide.storage.folders import Folder, job_folder
from tagtide.storage.partitions import hourly_partition_columns, overwrite_partitions
from tagtide.streaming.jobs import SideTableJob, StreamJob
from tagtide.streaming.publishers import CombinedBoardPublisher
from tagtide.streaming.slides import SlideJob

INGESTED_POSTS_SCHEMA = (
    "line_id bigint, received_at timestamp_ntz, post_id bigint, created_at timestamp_ntz, "
    "user_id bigint, lang string, text string, repost_of_id bigint, reply_to_id bigint, "
    "followers bigint, country_code string"
)


class IngestJob(StreamJob):
    """Parses raw lines once and routes them to the `posts`, `deletes` and `quarantine` tables."""

    def __init__(self, feed: Feed, folder: Folder) -> None:
        super().__init__(feed, folder)
        self.deletes = BatchTable(
            folder / "deletes", f"line_id bigint, {POST_DELETES.schema}"
        )
        self.quarantine = BatchTable(folder / "quarantine", QUARANTINE_SCHEMA)
        self._posts = (folder / "posts").create()
        self._schema = StructType.fromDDL(INGESTED_POSTS_SCHEMA)

    def plan(self) -> DataFrame:
        return parse_lines(self.feed.stream(self.spark))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            posts = batch_df.filter(F.col("kind") == "post").select(*self._schema.names)
            # The batch ID is the last partition column, so a replay overwrites only its own files.
            partition_cols = hourly_partition_columns("received_at") | {
                "batch": F.lit(batch_id)
            }
            overwrite_partitions(posts, self._posts, **partition_cols)
            deletes = batch_df.filter(F.col("kind") == "delete").withColumns(
                {
                    "post_id": F.col("deleted_post_id"),
                    "user_id": F.col("deleted_user_id"),
                }
            )
            self.deletes.append(deletes, batch_id)
            self.quarantine.append(get_rejected_lines(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def posts(self) -> DataFrame:
        """Read the ingested posts."""
        stored_posts = self.spark.read.schema(self._schema).parquet(self._posts.path)
        return stored_posts.select(*self._schema.names)


def create_quarantine_job(parsed_feed: Feed, folder: Folder) -> SideTableJob:
    """Create a job that writes a parsed feed's malformed and invalid lines to `quarantine`."""
    return SideTableJob(
        parsed_feed,
        BatchTable(folder / "quarantine", QUARANTINE_SCHEMA),
        get_rejected_lines,
    )


def ingest_feed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw lines as typed posts partitioned by arrival hour, and quarantine bad lines."""
    job = IngestJob(
        stored_feed(spark, data_dir, FEED_LINES), job_folder(spark, "ingest", output)
    )
    job.run()
    return job.posts()


def raw_feed_to_boards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stream both live boards from raw lines, skipping notices and quarantining bad lines."""
    folder = job_folder(spark, "raw-feed-boards", output)
    raw_feed = stored_feed(spark, data_dir, FEED_LINES)
    publisher = CombinedBoardPublisher(folder)
    job = SlideJob(replace(raw_feed, decode=lines_to_posts), folder, [publisher], spec)
    job.run_with(create_quarantine_job(job.feed, folder))
    return publisher.read()
