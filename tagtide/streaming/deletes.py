"""Detect tags that are posted to reach the leaderboard and deleted shortly afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import MINUTE, epoch_seconds, seconds, to_instant
from tagtide.functions.tags import may_contain_tags, extract_tags
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.sources.tables import POST_DELETES
from tagtide.storage.batches import BatchTable
from tagtide.storage.folders import Folder, job_folder
from tagtide.streaming.jobs import StreamJob

DELETED_TAGS_SCHEMA = (
    "post_id bigint, posted_at timestamp_ntz, deleted_at timestamp_ntz, tag string, "
    "user_id bigint, lang string, cnt bigint"
)


class QuickDeletesJob(StreamJob):
    """Runs a stream-stream join of posts and deletes, and writes the matches to `deleted_tags`.

    A delete event matches if it arrives between `before_seconds` before a post's delivery and
    `after_seconds` after it. This time range lets Spark evict state for both sides of the join as
    the watermark advances.
    """

    def __init__(
        self,
        posts: Feed,
        deletes: Feed,
        folder: Folder,
        before_seconds: int = MINUTE,
        after_seconds: int = 10 * MINUTE,
    ) -> None:
        super().__init__(posts, folder)
        self.deletes = deletes
        self.before_seconds = before_seconds
        self.after_seconds = after_seconds
        self.matches = BatchTable(folder / "deleted_tags", DELETED_TAGS_SCHEMA)

    def plan(self) -> DataFrame:
        # Add a time bucket to the join key to reduce skew from frequently redelivered posts.
        bucket_seconds = self.before_seconds + self.after_seconds
        tagged_posts = self.feed.stream(self.spark).filter(may_contain_tags())
        deliveries = _deduplicate_arrivals(
            tagged_posts.select(
                "post_id",
                "received_at",
                "user_id",
                "lang",
                extract_tags().alias("tags"),
            ),
            self.feed,
            "posted",
        ).withColumn("period", F.floor(epoch_seconds("posted_at") / bucket_seconds))
        first_bucket = F.floor(
            (epoch_seconds("deleted_at") - self.after_seconds) / bucket_seconds
        )
        delete_events = _deduplicate_arrivals(
            self.deletes.stream(self.spark).drop("user_id"), self.deletes, "deleted"
        ).withColumn("period", F.explode(F.array(first_bucket, first_bucket + 1)))

        before = seconds(self.before_seconds)
        after = seconds(self.after_seconds)
        range_conditions = [
            F.col(deleted_col).between(
                F.col(posted_col) - before, F.col(posted_col) + after
            )
            for posted_col, deleted_col in (
                ("posted_clock", "deleted_clock"),
                ("posted_at", "deleted_at"),
            )
        ]
        key_conditions = [
            deliveries[key] == delete_events[key] for key in ("post_id", "period")
        ]
        return deliveries.join(delete_events, key_conditions + range_conditions).select(
            deliveries.post_id, "posted_at", "deleted_at", "user_id", "lang", "tags"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tag_uses = batch_df.withColumn("tag", F.explode("tags")).drop("tags")
        self.matches.write(
            tag_uses.groupBy(*tag_uses.columns).agg(F.count("*").alias("cnt")), batch_id
        )


def stream_quickly_deleted_tags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the post and delete streams to find tags whose posts are deleted soon after posting."""
    job = QuickDeletesJob(
        stored_feed(spark, data_dir),
        stored_feed(spark, data_dir, POST_DELETES),
        job_folder(spark, "quick-deletes", output),
    )
    job.run()
    return job.matches.read()


def _deduplicate_arrivals(df: DataFrame, feed: Feed, prefix: str) -> DataFrame:
    """Deduplicate by post ID and arrival time.

    The arrival time is returned as `<prefix>_at` and as the watermarked `<prefix>_clock`.
    """
    time_col = f"{prefix}_at"
    watermark_col = f"{prefix}_clock"
    return (
        df.withColumnRenamed("received_at", time_col)
        .withColumn(watermark_col, to_instant(time_col))
        # Add a second: without a window, a row exactly at the watermark is already late.
        .withWatermark(watermark_col, f"{feed.disorder_seconds + 1} seconds")
        .dropDuplicates(["post_id", time_col, watermark_col])
    )
