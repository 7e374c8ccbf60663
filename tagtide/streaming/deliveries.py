"""Live leaderboards that handle late and duplicate post deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import seconds
from tagtide.functions.tags import extract_tags
from tagtide.operators.frames import checkpointed, union_all
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.sources.tables import POSTS
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable, KeyedTable
from tagtide.storage.folders import Folder, job_folder, write_metrics
from tagtide.streaming.jobs import SideTableJob
from tagtide.streaming.publishers import GlobalBoardPublisher, LanguageBoardPublisher
from tagtide.streaming.slides import Publisher, SlideJob

ALLOWED_DELAY_SECONDS = 120


def is_late(allowed_seconds: int) -> Column:
    """Return whether a post was received more than `allowed_seconds` after it was created."""
    return F.col("received_at") > F.col("created_at") + seconds(allowed_seconds)


class EventTimeJob(SlideJob):
    """Computes event-time leaderboards, excluding posts more than `allowed_seconds` late.

    The job's clock still advances by arrival time. Using event time would let a post with a skewed
    timestamp close windows early, and make the result depend on micro-batch boundaries.
    """

    def __init__(
        self,
        feed: Feed,
        folder: Folder,
        publishers: Sequence[Publisher],
        spec: BoardSpec = DEFAULT_SPEC,
        allowed_seconds: int = ALLOWED_DELAY_SECONDS,
    ) -> None:
        super().__init__(feed, folder, publishers, spec)
        if allowed_seconds < 0 or allowed_seconds % spec.slide_seconds:
            raise ValueError(
                f"the delay must be a whole number of slides: {allowed_seconds}"
            )
        self.allowed_seconds = allowed_seconds

    def dated(self, posts: DataFrame) -> DataFrame:
        # Keep late posts with null text so that they still advance the clock, like heartbeats.
        is_on_time = ~is_late(self.allowed_seconds)
        counted_at = F.when(is_on_time, F.col("created_at")).otherwise(
            F.col("received_at")
        )
        return posts.withColumns(
            {"text": F.when(is_on_time, F.col("text")), "counted_at": counted_at}
        )

    def complete_through(self, clock: datetime) -> datetime:
        return clock - timedelta(seconds=self.allowed_seconds)

    def closing_time(self, last_arrival: datetime) -> datetime:
        max_event_time = (
            self.feed.stored(self.spark).agg(F.max("created_at")).first()[0]
        )
        last_window = self.spec.last_window_of(
            max(last_arrival, max_event_time or last_arrival)
        )
        return last_window + timedelta(seconds=self.allowed_seconds)


class SeenPosts:
    """Deduplicates post deliveries across micro-batches using the `seen_posts` table.

    `dropDuplicates` would keep an arbitrary delivery within a micro-batch, not the earliest.
    Deliveries are therefore buffered until their pane closes, then checked against this table.
    """

    def __init__(self, folder: Folder) -> None:
        schema = "post_id bigint, closed_at timestamp_ntz"
        self.table = KeyedTable(folder / "seen_posts", schema, ["post_id"])

    @staticmethod
    def in_closed_panes(job: PaneJob, content: Column) -> DataFrame:
        """Stream each post's earliest delivery per pane as `(post_id, closed_at, content)`."""
        df = job.arrivals().select(
            "clock", "post_id", "received_at", content.alias("content")
        )
        return job.per_pane(
            df, ["post_id"], F.min_by("content", "received_at").alias("content")
        )

    def admit(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Return the earliest delivery of each unseen post, and record those posts as seen."""
        posts = deliveries.filter(F.isnotnull("post_id"))
        new_posts = checkpointed(
            posts.groupBy("post_id")
            .agg(
                F.min("closed_at").alias("closed_at"),
                F.min_by("content", "closed_at").alias("content"),
            )
            .join(self.table.matching(posts, before=batch_id), "post_id", "left_anti")
        )
        self.table.upsert(new_posts, batch_id)
        return new_posts


class FirstDeliveryJob(SlideJob):
    """Computes leaderboards from each post's first delivery, however late duplicates arrive."""

    def __init__(
        self,
        feed: Feed,
        folder: Folder,
        publishers: Sequence[Publisher],
        spec: BoardSpec = DEFAULT_SPEC,
    ) -> None:
        # Rows reach `process` aggregated and delayed, so their count can't signal the feed's end.
        super().__init__(replace(feed, n_rows=None), folder, publishers, spec)
        self.seen = SeenPosts(folder)

    def plan(self) -> DataFrame:
        return self.seen.in_closed_panes(
            self, F.struct("lang", extract_tags().alias("tags"))
        )

    def pane_counts(
        self, batch_df: DataFrame, batch_id: int, is_missed: Column
    ) -> DataFrame:
        deliveries = checkpointed(batch_df)
        new_posts = self.seen.admit(deliveries, batch_id)
        tag_uses = new_posts.select(
            "closed_at", "content.lang", F.explode("content.tags").alias("tag")
        )
        # The watermark lags the latest arrival by `disorder_seconds`, so add that delay back.
        latest_arrival = F.max("closed_at") + seconds(self.feed.disorder_seconds)
        return (
            union_all([tag_uses, deliveries.select("closed_at")])
            .groupBy(F.col("closed_at").alias("pane_end"), "lang", "tag")
            .agg(
                F.count("tag").alias("cnt"),
                F.count("*").alias("n_posts"),
                latest_arrival.alias("latest"),
            )
            .withColumns(
                dict.fromkeys(["ticked_at", "missed_at", "missed_text"], F.lit(None))
            )
        )


def stream_event_time_boards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
    allowed_seconds: int = ALLOWED_DELAY_SECONDS,
) -> DataFrame:
    """Stream per-language leaderboards by event time, and store and count late posts separately."""
    folder = job_folder(spark, "event-time-boards", output)
    feed = stored_feed(spark, data_dir)
    publisher = LanguageBoardPublisher(folder)
    late_posts = BatchTable(folder / "late_posts", POSTS.schema)
    side_job = SideTableJob(
        feed, late_posts, lambda posts: posts.filter(is_late(allowed_seconds))
    )
    EventTimeJob(feed, folder, [publisher], spec, allowed_seconds).run_with(side_job)
    write_metrics(
        folder,
        "lateness",
        late_rows=late_posts.read().count(),
        allowed_seconds=allowed_seconds,
    )
    return publisher.read()


def stream_first_delivery_boards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stream the global leaderboard, deduplicating redelivered posts."""
    folder = job_folder(spark, "first-delivery-boards", output)
    publisher = GlobalBoardPublisher(folder)
    FirstDeliveryJob(stored_feed(spark, data_dir), folder, [publisher], spec).run()
    return publisher.read()
