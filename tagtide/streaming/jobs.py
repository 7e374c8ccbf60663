"""The lifecycle shared by all streaming jobs: start, resume, flush the final windows and stop."""

from __future__ import annotations

import logging
import signal
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.clock import from_instant, to_instant
from tagtide.operators.frames import scratch, union_all
from tagtide.sources.feeds import Feed
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable
from tagtide.storage.folders import Folder

log = logging.getLogger(__name__)

# Create this file in a job's directory to stop the job, regardless of which node runs it.
STOP_FILE = "_STOP"

_IDENTITY_FILE = "_job.json"

_POLL_SECONDS = 0.5
_COMMIT_POLL_SECONDS = 0.01


def with_arrival_watermark(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the arrival time as `clock`, with a watermark delay of the feed's `disorder_seconds`."""
    timestamped_df = df.withColumn("clock", to_instant("received_at"))
    return timestamped_df.withWatermark("clock", f"{feed.disorder_seconds} seconds")


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint, state and output in one directory.

    A new job using the same directory resumes from the previous job's checkpoint.
    """

    output_mode = "append"

    def __init__(
        self, feed: Feed, folder: Folder, spec: BoardSpec = DEFAULT_SPEC
    ) -> None:
        self.feed = feed
        self.folder = folder.create()
        self.spec = spec
        self.spark = folder.spark
        self.query: StreamingQuery | None = None
        self.dropped_as_late = 0
        self._checkpoint = self.folder / "_checkpoint"
        self._started_batch: int | None = None
        self._reported_batch = -1
        self._stop = threading.Event()

    @abstractmethod
    def plan(self) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the stream built by `plan`. Must be idempotent."""

    def run(self) -> None:
        """Process a bounded feed to completion, or a live feed until stopped."""
        if self.feed.is_complete:
            self.finish()
        else:
            self.follow()

    def run_with(self, side_job: StreamJob) -> None:
        """Run this job and `side_job` concurrently. If either stops early, so does the other."""
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(inheritable_thread_target(self.spark)(side_job.run))
            future.add_done_callback(lambda f: f.exception() and self.request_stop())
            try:
                self.run()
                if not self.should_stop():
                    wait([future])
            finally:
                side_job.request_stop()
        future.result()

    def follow(self) -> None:
        """Trigger every slide interval until stopped by `request_stop`, a signal or `STOP_FILE`."""
        self._run(processingTime=f"{self.spec.slide_seconds} seconds")

    def catch_up(self) -> None:
        """Process all available data and stop, keeping open windows in state for the next run."""
        self._run(availableNow=True)

    def finish(self) -> None:
        """Process the rest of a bounded feed and flush any open windows."""
        self.catch_up()

    def request_stop(self) -> None:
        """Request a graceful stop after the current micro-batch. Thread-safe."""
        self._stop.set()

    def should_stop(self) -> bool:
        return self._stop.is_set() or (self.folder / STOP_FILE).exists()

    def _run(self, **trigger: str | bool) -> None:
        if self.should_stop():
            return
        self._claim_folder()
        writer = (
            self.plan()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint.path)
            .foreachBatch(self._start_batch)
            .trigger(**trigger)
        )
        with _deferred_signals(self.request_stop):
            self.query = query = writer.start()
            try:
                while not (query.awaitTermination(_POLL_SECONDS) or self.should_stop()):
                    self._report_progress(query)
                self._await_commit(query)
            finally:
                query.stop()
            self._report_progress(query)

    def _claim_folder(self) -> None:
        """Record the job type and spec on the first run, and validate that they match on resume."""
        identity = {"job": type(self).__name__, **asdict(self.spec)}
        if not (self.folder / _IDENTITY_FILE).exists():
            self.folder.write_json(_IDENTITY_FILE, identity)
        elif (saved_identity := self.folder.read_json(_IDENTITY_FILE)) != identity:
            raise ValueError(
                f"{self.folder.path} holds the state of another job: {saved_identity}"
            )

    def _start_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._started_batch = batch_id
        with scratch(self.spark):
            self.process(batch_df, batch_id)

    def _await_commit(self, query: StreamingQuery) -> None:
        """Wait for the in-flight micro-batch to commit, so that stopping loses no work.

        If the next batch starts before the query stops, it is aborted and replayed on the next run.
        """
        pending_states = (None, self._committed_batch())
        while (
            self._committed_batch() in pending_states
            and query.status["isTriggerActive"]
        ):
            if query.awaitTermination(_COMMIT_POLL_SECONDS):
                return

    def _committed_batch(self) -> int | None:
        """Return the ID of the last batch passed to `process` if Spark committed it, else None."""
        batch_id = self._started_batch
        return (
            batch_id
            if (self._checkpoint / "commits" / str(batch_id)).exists()
            else None
        )

    def _report_progress(self, query: StreamingQuery) -> None:
        """Count and log rows dropped for arriving later than `disorder_seconds` allows."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self._reported_batch:
            return
        for progress in query.recentProgress:
            if (
                progress.batchId > self._reported_batch
                and "addBatch" in progress.durationMs
            ):
                self._reported_batch = progress.batchId
                n_late = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                self.dropped_as_late += n_late
                if n_late:
                    log.warning(
                        "batch %d dropped %d groups of late rows",
                        progress.batchId,
                        n_late,
                    )


class SideTableJob(StreamJob):
    """Appends a transformed feed to a side table, e.g. to capture rows that a main job rejects."""

    def __init__(
        self, feed: Feed, table: BatchTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(feed, table.folder)
        self.table = table
        self.select = transform

    def plan(self) -> DataFrame:
        return self.select(self.feed.stream(self.spark))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)


class PaneJob(StreamJob):
    """A job that aggregates rows into arrival-time panes and processes each pane once it closes.

    The watermark is based on `received_at`, and open panes are kept in Spark's state store. Since
    only new rows advance a watermark, the end of a bounded feed is marked by *heartbeats*: rows
    that contain only an arrival time.
    """

    def closing_time(self, last_arrival: datetime) -> datetime:
        """Return the pane end to advance the watermark to after a bounded feed's last arrival."""
        return self.spec.first_window_of(last_arrival)

    def arrivals(self) -> DataFrame:
        """Return the union of the feed and the heartbeats, with the watermarked column `clock`.

        Filters on the result are pushed down below the watermark, so they must retain heartbeats.
        """
        return with_arrival_watermark(self.with_heartbeats(), self.feed)

    def with_heartbeats(self) -> DataFrame:
        reader = self.spark.readStream.schema("received_at timestamp_ntz")
        return union_all(
            [self.feed.stream(self.spark), reader.json(self._heartbeats().path)]
        )

    def per_pane(
        self, df: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate rows from `arrivals` by pane and `keys`, with the pane end as `closed_at`."""
        return (
            df.groupBy(F.window("clock", f"{self.spec.slide_seconds} seconds"), *keys)
            .agg(*aggregates)
            .withColumn("closed_at", from_instant(F.col("window.end")))
            .drop("window")
        )

    def finish(self) -> None:
        # Drain the backlog first so heartbeats can't advance the watermark past unprocessed files.
        self.catch_up()
        if self.feed.ends_at and not self.should_stop():
            self.run_on_until(self.closing_time(self.feed.ends_at))

    def run_on_until(self, end: datetime) -> None:
        """Advance the watermark through the pane end `end`. Call only after draining the feed."""
        # The first heartbeat opens the last pane, and the second advances the watermark past it.
        timestamps = (
            end - self.spec.slide,
            end + timedelta(seconds=self.feed.disorder_seconds),
        )
        heartbeats = [{"received_at": timestamp} for timestamp in timestamps]
        self._heartbeats().write_json(f"{end:%Y%m%dT%H%M%S}.json", heartbeats)
        self.catch_up()

    def _heartbeats(self) -> Folder:
        return (self.folder / "heartbeats").create()


@contextmanager
def _deferred_signals(on_signal: Callable[[], None]) -> Iterator[None]:
    """Call `on_signal` on SIGTERM or SIGINT, and defer the signal until the block exits."""
    if threading.current_thread() is not threading.main_thread():
        yield
        return
    pending_signals = []

    def defer_signal(signum: int, _frame: object) -> None:
        pending_signals.append(signum)
        on_signal()

    previous_handlers = {
        signum: signal.signal(signum, defer_signal)
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)
    if pending_signals:
        signal.raise_signal(pending_signals[0])
