"""Live leaderboard job that counts tags per pane and passes closed windows to publishers.

Spark's built-in window aggregation emits a window one micro-batch after the row that closes it,
which would delay every board by a slide. Instead, each micro-batch stores its pane counts as a
small table and immediately publishes the windows it closed, using the tables that overlap them.
Each count is written once rather than once per window, and a table is deleted when its panes have
expired. The exception is a batch with a long time span: its active panes are compacted into the
next batch so that its expired panes are no longer scanned.
"""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, interval_to_whole_seconds
from tagtide.functions.tags import may_contain_tags, extract_tags
from tagtide.operators.boards import boards, boards_for_windows
from tagtide.operators.concurrency import map_concurrently
from tagtide.operators.frames import union_all
from tagtide.operators.timeline import Timeline
from tagtide.operators.windows import pane_end
from tagtide.sources.feeds import Feed, read_tick_stream
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable, BatchStateStore
from tagtide.storage.folders import Folder
from tagtide.streaming.jobs import PaneJob

log = logging.getLogger(__name__)

PANE_COUNTS_SCHEMA = (
    "pane_end timestamp_ntz, lang string, tag string, cnt bigint, n_posts bigint, "
    "latest timestamp_ntz, ticked_at timestamp_ntz, missed_at timestamp_ntz, missed_text string"
)
MISSED_POSTS_SCHEMA = "received_at timestamp_ntz, lang string, text string"

# Summary metrics for a micro-batch, observed while its counts are written.
_BATCH_SUMMARY_EXPRS = (
    "min(IF(n_posts > 0 AND missed_at IS NULL, pane_end, NULL)) AS oldest",
    "max(IF(n_posts > 0 AND missed_at IS NULL, pane_end, NULL)) AS newest",
    "coalesce(sum(IF(missed_at IS NULL, n_posts, NULL)), 0) AS n_posts",
    "sum(IF(missed_at IS NOT NULL, n_posts, NULL)) AS n_missed",
    "max(latest) AS latest",
    "max(ticked_at) AS ticked_at",
)

_SLIDES_PER_FILE = 720

# A job with no backlog closes at most this many slides per batch. At that size, summing their
# panes directly is cheapest.
_SMALL_BATCH_SLIDES = 3


@dataclass(frozen=True)
class SlideBatch:
    """The consecutive windows closed by one micro-batch, and the pane counts they cover.

    `n_earlier` is the number of windows already published, and `latest_arrival` is the latest
    arrival time seen so far.
    """

    batch_id: int
    timeline: Timeline
    panes: DataFrame
    n_earlier: int
    latest_arrival: datetime

    @property
    def spec(self) -> BoardSpec:
        return self.timeline.spec

    def ends(self) -> DataFrame:
        """Return one row per `window_end`, including empty windows."""
        return self.timeline.ends(self.panes.sparkSession)

    def boards(
        self, group_cols: Sequence[str] = (), size: int | None = None
    ) -> DataFrame:
        """Return the global boards for these windows, or language boards if grouped by `lang`."""
        spec = replace(self.spec, size=size or self.spec.size)
        if len(self.timeline) <= _SMALL_BATCH_SLIDES:
            return boards_for_windows(self.panes, self.ends(), group_cols, spec)
        return boards(self.panes, group_cols, spec).filter(self.timeline.holds())

    def in_order(self, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Partition and sort by `window_end` so that output files cover consecutive time ranges."""
        elapsed = interval_to_whole_seconds(
            F.col("window_end") - timestamp_ntz_lit(self.timeline.first_end)
        )
        partition_id = F.floor(
            elapsed / (_SLIDES_PER_FILE * self.spec.slide_seconds)
        ).cast("int")
        n_files = math.ceil(len(self.timeline) / _SLIDES_PER_FILE)
        return df.repartitionById(n_files, partition_id).sortWithinPartitions(
            "window_end", *sort_cols
        )

    def through(self, last_end: datetime) -> SlideBatch:
        """Return a copy limited to windows that end at or before `last_end`."""
        last_end = min(last_end, self.timeline.last_end)
        return replace(self, timeline=replace(self.timeline, last_end=last_end))


class Publisher(ABC):
    """Base class for `SlideJob` outputs. Receives each window once, in chronological order."""

    @abstractmethod
    def publish(self, slides: SlideBatch) -> None:
        """Write the slides. After a failure, they are replayed with the same batch ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all output published so far."""

    def is_finished(self) -> bool:
        """Return whether the job should stop."""
        return False


def publish_all(publishers: Sequence[Publisher], slides: SlideBatch) -> None:
    """Run the publishers concurrently, so total latency is that of the slowest one."""
    map_concurrently(
        slides.panes.sparkSession,
        lambda publisher: publisher.publish(slides),
        publishers,
    )


class _RetainedBatch(NamedTuple):
    """A micro-batch whose counts are still needed, with its earliest and latest pane ends."""

    batch_id: int
    oldest: datetime
    newest: datetime


@dataclass(frozen=True)
class Progress:
    """The state of a job after a micro-batch.

    Attributes:
        n_posts: Number of rows counted in this batch.
        n_read: Total number of rows read across all batches.
        latest: Latest arrival time so far.
        heard_at: Wall-clock time of the feed's last row. Tracked only if it has an idle timeout.
        clock: The watermark: the pane end before which no more arrivals are expected.
        first_end: End of the first published window.
        next_end: End of the next window to publish.
    """

    n_posts: int = 0
    n_read: int = 0
    counted: Sequence[_RetainedBatch] = ()
    latest: datetime | None = None
    heard_at: datetime | None = None
    clock: datetime | None = None
    first_end: datetime | None = None
    next_end: datetime | None = None

    @classmethod
    def from_note(
        cls, n_posts: int, n_read: int, counted: list, **timestamps: str | None
    ) -> Progress:
        parse = datetime.fromisoformat
        parsed = {name: value and parse(value) for name, value in timestamps.items()}
        counted = [
            _RetainedBatch(batch_id, *map(parse, bounds))
            for batch_id, *bounds in counted
        ]
        return cls(n_posts, n_read, counted, **parsed)

    def merged(
        self, batch_id: int, compacted: Sequence[_RetainedBatch], since: datetime
    ) -> Progress:
        """Record that the `compacted` batches' panes from `since` onwards moved into `batch_id`."""
        current = [batch for batch in self.counted if batch.batch_id == batch_id]
        unchanged = [
            batch for batch in self.counted if batch not in (*current, *compacted)
        ]
        oldest = min([since, *(batch.oldest for batch in current)])
        newest = max(batch.newest for batch in (*current, *compacted))
        return replace(
            self, counted=[*unchanged, _RetainedBatch(batch_id, oldest, newest)]
        )


class SlideJob(PaneJob):
    """Reads posts once and fans out closed windows to any number of publishers.

    When a bounded feed ends, the job publishes through the last window that contains the final
    post, or only through the first such window if `drained` is false. Late posts, which arrive
    after their pane has closed, are written to the `missed_posts` table.
    """

    def __init__(
        self,
        feed: Feed,
        folder: Folder,
        publishers: Sequence[Publisher],
        spec: BoardSpec = DEFAULT_SPEC,
        drained: bool = True,
    ) -> None:
        super().__init__(feed, folder, spec)
        self.publishers = publishers
        self.drained = drained
        self._counts = BatchStateStore(folder / "pane_counts", PANE_COUNTS_SCHEMA)
        self._closes_after_rows: int | None = None
        self._clock: datetime | None = None

    def finish(self) -> None:
        # The batch that reads the last row can close all windows, unless heartbeats make the row
        # count unreliable.
        if not self._heartbeats().names():
            self._closes_after_rows = self.feed.n_rows
        super().finish()

    def run_on_until(self, end: datetime) -> None:
        if self._clock != end:
            super().run_on_until(end)

    def plan(self) -> DataFrame:
        posts = self.dated(self.with_heartbeats())
        posts = posts.select("received_at", "counted_at", "lang", "text")
        if self.feed.patience_seconds is None:
            return posts.withColumn("ticked_at", timestamp_ntz_lit(None))
        return union_all(
            [
                posts,
                read_tick_stream(self.spark).withColumn(
                    "counted_at", F.col("ticked_at")
                ),
            ]
        )

    def dated(self, posts: DataFrame) -> DataFrame:
        """Add `counted_at`, the timestamp used to assign a post to windows."""
        return posts.withColumn("counted_at", F.col("received_at"))

    def pane_counts(
        self, batch_df: DataFrame, batch_id: int, is_late: Column
    ) -> DataFrame:
        """Aggregate a micro-batch into `PANE_COUNTS_SCHEMA` rows in a single pass.

        Rows with a null tag only track progress or carry a post that matches `is_late`.
        """
        late_cols = {"missed_at": "received_at", "missed_text": "text"}
        tags = F.posexplode_outer(
            F.when(may_contain_tags() & F.isnull("missed_at"), extract_tags())
        )
        is_post = (F.zeroifnull("position") == 0) & F.isnotnull("received_at")
        return (
            batch_df.withColumns(
                {
                    name: F.when(is_late, F.col(source))
                    for name, source in late_cols.items()
                }
            )
            .withColumn("pane_end", pane_end(self.spec, "counted_at"))
            .select("*", tags.alias("position", "tag"))
            .groupBy("pane_end", "lang", "tag", *late_cols)
            .agg(
                F.count("tag").alias("cnt"),
                F.count_if(is_post).alias("n_posts"),
                F.max("received_at").alias("latest"),
                F.max("ticked_at").alias("ticked_at"),
            )
        )

    def progress_before(self, batch_id: int) -> Progress:
        metadata = self._counts.note_for(batch_id)
        return Progress.from_note(**metadata) if metadata else Progress()

    def missed_posts(self) -> BatchTable:
        return BatchTable(self.folder / "missed_posts", MISSED_POSTS_SCHEMA)

    def complete_through(self, watermark: datetime) -> datetime:
        """Return the last window end that is final once all rows before `watermark` are read."""
        return watermark

    def closing_time(self, last_arrival: datetime) -> datetime:
        if self.drained:
            return self.spec.last_window_of(last_arrival)
        return super().closing_time(last_arrival)

    def should_stop(self) -> bool:
        return super().should_stop() or any(
            publisher.is_finished() for publisher in self.publishers
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self.progress_before(batch_id)
        is_late = (
            F.col("received_at") < timestamp_ntz_lit(previous.clock)
        ) & F.isnotnull("text")
        observation = Observation()
        counts = self.pane_counts(batch_df, batch_id, is_late)
        counts = counts.observe(observation, *map(F.expr, _BATCH_SUMMARY_EXPRS))
        if batches_to_compact := self._mostly_spent(previous):
            is_active = F.col("pane_end") >= timestamp_ntz_lit(
                self._first_pane_of(previous.next_end)
            )
            counts = union_all(
                [counts, self._tag_counts(batches_to_compact).filter(is_active)]
            )
        counts = self._counts.save(
            counts, batch_id, [batch.batch_id for batch in previous.counted]
        )
        metrics = Row(**observation.get)
        if metrics.n_missed:
            log.warning("batch %d set %d late posts aside", batch_id, metrics.n_missed)
            late_posts = counts.filter(F.isnotnull("missed_at")).selectExpr(
                "missed_at AS received_at", "lang", "missed_text AS text", "n_posts"
            )
            post_index = F.explode(F.sequence(F.lit(1), "n_posts"))
            self.missed_posts().append(late_posts.select("*", post_index), batch_id)
            self.dropped_as_late += metrics.n_missed
        progress = self._advanced(previous, metrics, batch_id)
        if batches_to_compact:
            progress = progress.merged(
                batch_id, batches_to_compact, self._first_pane_of(previous.next_end)
            )
        progress = self._publish(progress, batch_id)
        self._counts.save_note(asdict(progress), batch_id)
        self._clock = progress.clock

    def _mostly_spent(self, progress: Progress) -> list[_RetainedBatch]:
        """Return batches whose expired time range exceeds both half their span and one window.

        Spark can't push `timestamp_ntz` filters down to Parquet, so without compaction every
        publisher would scan all their counts on each later slide. The short batches of a job
        with no backlog are not compacted.
        """
        if progress.next_end is None:
            return []
        cutoff = self._first_pane_of(progress.next_end)
        return [
            batch
            for batch in progress.counted
            if cutoff - batch.oldest > max(self.spec.window, batch.newest - cutoff)
        ]

    def _first_pane_of(self, window_end: datetime) -> datetime:
        return window_end - self.spec.window + self.spec.slide

    def _tag_counts(self, batches: Iterable[_RetainedBatch]) -> DataFrame:
        counts = self._counts.read_batch(*(batch.batch_id for batch in batches))
        return counts.select("pane_end", "lang", "tag", "cnt").filter(
            F.isnotnull("tag")
        )

    def _advanced(self, progress: Progress, metrics: Row, batch_id: int) -> Progress:
        """Advance the watermark from the batch's rows, or by elapsed time after an idle timeout."""
        n_read = progress.n_read + metrics.n_posts + (metrics.n_missed or 0)
        progress = replace(progress, n_posts=metrics.n_posts, n_read=n_read)
        if metrics.n_posts:
            progress = replace(
                progress,
                counted=[
                    *progress.counted,
                    _RetainedBatch(batch_id, metrics.oldest, metrics.newest),
                ],
                latest=max(metrics.latest, progress.latest or metrics.latest),
                heard_at=metrics.ticked_at,
            )
        if progress.latest is None:
            return progress
        feed_time = progress.latest - timedelta(seconds=self.feed.disorder_seconds)
        if n_read == self._closes_after_rows:
            feed_time = self.closing_time(self.feed.ends_at)
        elif metrics.ticked_at:
            progress = replace(
                progress, heard_at=progress.heard_at or metrics.ticked_at
            )
            idle_deadline = progress.heard_at + timedelta(
                seconds=self.feed.patience_seconds
            )
            if metrics.ticked_at > idle_deadline:
                feed_time = progress.latest + (metrics.ticked_at - idle_deadline)
        watermark = self.spec.first_window_of(feed_time) - self.spec.slide
        return replace(progress, clock=max(watermark, progress.clock or watermark))

    def _publish(self, progress: Progress, batch_id: int) -> Progress:
        """Publish the windows closed by the watermark and evict expired batches."""
        if progress.clock is None:
            return progress
        start = progress.next_end or min(batch.oldest for batch in progress.counted)
        timeline = Timeline(start, self.complete_through(progress.clock), self.spec)
        if not timeline:
            return progress
        overlapping_batches = (
            batch for batch in progress.counted if batch.oldest <= timeline.last_end
        )
        pane_range = replace(timeline, first_end=self._first_pane_of(start))
        panes = self._tag_counts(overlapping_batches).filter(
            pane_range.holds("pane_end")
        )
        first_end = progress.first_end or start
        next_end = timeline.last_end + self.spec.slide
        n_published = (start - first_end) // self.spec.slide
        publish_all(
            self.publishers,
            SlideBatch(batch_id, timeline, panes, n_published, progress.latest),
        )
        retained = [
            batch
            for batch in progress.counted
            if batch.newest > next_end - self.spec.window
        ]
        return replace(
            progress, counted=retained, first_end=first_end, next_end=next_end
        )
