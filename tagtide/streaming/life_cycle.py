"""Live leaderboard jobs with idle-feed shutdown and cold restarts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.operators.boards import boards
from tagtide.operators.frames import checkpointed
from tagtide.operators.idle import (
    OpenRun,
    find_first_empty_windows,
    split_into_runs,
    get_idle_stop_time,
    with_latest_pane,
)
from tagtide.operators.joins import lookup_join
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.sources.tables import POSTS
from tagtide.spec import EMPTY_WINDOWS_UNTIL_IDLE, DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable, KeyedTable
from tagtide.storage.folders import Folder, TimestampLog, job_folder
from tagtide.streaming.live_boards import publish_stored_posts
from tagtide.streaming.publishers import (
    CombinedBoardPublisher,
    GlobalBoardPublisher,
    TablePublisher,
)
from tagtide.streaming.slides import Publisher, SlideJob, SlideBatch, publish_all

OUTCOMES_SCHEMA = "window_end timestamp_ntz, outcome string"
RUN_BOARDS_SCHEMA = f"run_no int, {OUTCOMES_SCHEMA}, rank int, tag string, cnt bigint"
RUNS_SCHEMA = (
    "run_no int, started_at timestamp_ntz, stopped_at timestamp_ntz, state int"
)


class IdleStopPublisher(Publisher):
    """Forwards slides to other publishers until the feed is idle, then stops the job permanently.

    The `outcomes` table records each slide as `board`, `blank` or, for the final one, `stop`. With
    `only_in_silence`, only empty windows after the latest arrival count towards the idle threshold,
    so historical gaps don't stop the job.
    """

    def __init__(
        self,
        folder: Folder,
        publishers: Sequence[Publisher],
        only_in_silence: bool = False,
    ) -> None:
        self.publishers = publishers
        self.only_in_silence = only_in_silence
        self.outcomes = BatchTable(folder / "outcomes", OUTCOMES_SCHEMA)
        self._blanks = TimestampLog(folder / "blanks")
        self._stops = TimestampLog(folder / "stopped_at")

    def publish(self, slides: SlideBatch) -> None:
        if self.is_finished():
            return
        empty_windows = self._idle_blanks(slides)
        stop_at = get_idle_stop_time(empty_windows, slides.spec)
        recorded_slides = slides.through(stop_at) if stop_at else slides
        forwarded_slides = slides.through(empty_windows[-1]) if stop_at else slides

        if forwarded_slides.timeline:
            publish_all(self.publishers, forwarded_slides)
        if recorded_slides.timeline:
            outcome = (
                F.when(F.col("window_end") == timestamp_ntz_lit(stop_at), "stop")
                .when(F.col("is_blank"), "blank")
                .otherwise("board")
            )
            outcomes = self._with_blanks(recorded_slides, empty_windows).withColumn(
                "outcome", outcome
            )
            self.outcomes.append(recorded_slides.in_order(outcomes), slides.batch_id)
        for window_end in empty_windows:
            self._blanks.add(window_end)
        if stop_at == recorded_slides.timeline.last_end:
            self._stops.add(stop_at)

    def is_finished(self) -> bool:
        return bool(self._stops.times())

    def read(self) -> DataFrame:
        """Return each slide's outcome joined with the first publisher's board rows."""
        return _with_entries(
            self.outcomes.read(), self.publishers[0].read(), ["window_end"]
        )

    def _idle_blanks(self, slides: SlideBatch) -> list[datetime]:
        """Return the first empty windows that count as idle, across this and earlier batches."""
        since = self._counting_since(slides)
        timeline = replace(
            slides.timeline, first_end=max(since, slides.timeline.first_end)
        )
        empty_ends = {
            *self._blanks.times(),
            *(find_first_empty_windows(slides.panes, timeline) if timeline else ()),
        }
        return sorted(end for end in empty_ends if end >= since)[
            :EMPTY_WINDOWS_UNTIL_IDLE
        ]

    def _counting_since(self, slides: SlideBatch) -> datetime:
        """Return the earliest window end at which an empty window counts as idle."""
        if self.only_in_silence:
            return slides.spec.first_window_of(slides.latest_arrival)
        return datetime.min

    def _with_blanks(
        self, slides: SlideBatch, idle_windows: Sequence[datetime]
    ) -> DataFrame:
        """Return each `window_end` with an `is_blank` flag, valid for windows before the stop.

        If every empty window counts as idle, `idle_windows` lists them all, which avoids
        rescanning the panes.
        """
        if slides.timeline.first_end >= self._counting_since(slides):
            is_idle_window = F.col("window_end").isin(
                [*map(timestamp_ntz_lit, idle_windows)]
            )
            return slides.ends().withColumn("is_blank", is_idle_window)
        windows = with_latest_pane(slides.panes, slides.timeline)
        return windows.withColumn("is_blank", F.isnull("newest_pane"))


class ColdRestartPublisher(TablePublisher):
    """Publishes global boards, simulating a stop and immediate cold restart on an idle feed.

    Writes the boards of all runs to `run_boards`, and each run's start and stop times to `runs`.
    All runs share one streaming query: a run starts cold because it aggregates only its own panes.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(BatchTable(folder / "run_boards", RUN_BOARDS_SCHEMA))
        self.runs = KeyedTable(folder / "runs", RUNS_SCHEMA, ["run_no"])

    def publish(self, slides: SlideBatch) -> None:
        run = self._open_run(slides)
        outcomes = checkpointed(split_into_runs(slides.panes, slides.timeline, run))
        # Assign each pane to the run of the first window that contains it. Panes from earlier
        # batches either belong to the open run or are filtered out.
        pane_runs = outcomes.select(F.col("window_end").alias("pane_end"), "run_no")
        active_panes = slides.panes.filter(
            F.col("pane_end") > timestamp_ntz_lit(run.started_at)
        )
        panes = lookup_join(active_panes, pane_runs, ["pane_end"], "left").fillna(
            {"run_no": run.run_no}
        )
        entries = boards(panes, ["run_no"], slides.spec).withColumn(
            "outcome", F.lit("board")
        )
        run_boards = _with_entries(
            outcomes, entries, ["window_end", "run_no", "outcome"]
        )
        self.append_in_order(slides, run_boards, "rank")

        runs = outcomes.groupBy("run_no", "started_at").agg(
            F.max(F.when(F.col("outcome") == "stop", F.col("window_end"))).alias(
                "stopped_at"
            ),
            F.max_by("state", "window_end").alias("state"),
        )
        self.runs.upsert(runs, slides.batch_id)

    def _open_run(self, slides: SlideBatch) -> OpenRun:
        last_run = (
            self.runs.read(before=slides.batch_id).orderBy(F.desc("run_no")).first()
        )
        if last_run is None:
            return OpenRun(1, slides.timeline.first_end - slides.spec.slide)
        if last_run.stopped_at is not None:
            return OpenRun(last_run.run_no + 1, last_run.stopped_at)
        return OpenRun(last_run.run_no, last_run.started_at, last_run.state)


def stream_until_idle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stream the global board and stop the job after four empty windows."""
    return publish_stored_posts(
        spark,
        data_dir,
        output,
        spec,
        lambda folder: IdleStopPublisher(folder, [GlobalBoardPublisher(folder)]),
    )


def idle_stop_cold_restarts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stream the global board, restarting with empty window state after every idle stop."""
    return publish_stored_posts(
        spark, data_dir, output, spec, ColdRestartPublisher, drained=False
    )


def wall_clock_live_boards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stream the global and language boards in processing time until the feed is idle.

    Windows keep advancing without input, so after the last post the job runs for one more window
    plus five slides of wall-clock time (85 seconds with the default spec).
    """
    folder = job_folder(spark, "wall-clock-boards", output)
    publisher = IdleStopPublisher(folder, [CombinedBoardPublisher(folder)])
    SlideJob(
        Feed(POSTS.path(data_dir), is_stamped=True), folder, [publisher], spec
    ).run()
    return publisher.read()


def stream_boards_through_silence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Process a feed's backlog, drain the global board in wall-clock time, and stop when idle.

    The feed is treated as unbounded. Once input stops, feed time advances with the wall clock, so
    stopping takes one window plus five slides. An empty feed has no timestamp to advance from and
    is skipped.
    """
    folder = job_folder(spark, "silent-boards", output)
    publisher = IdleStopPublisher(
        folder, [GlobalBoardPublisher(folder)], only_in_silence=True
    )
    bounded_feed = stored_feed(spark, data_dir)
    if bounded_feed.ends_at:
        feed = replace(
            bounded_feed, is_complete=False, ends_at=None, patience_seconds=0
        )
        SlideJob(feed, folder, [publisher], spec).run()
    return publisher.read()


def _with_entries(
    outcomes: DataFrame, entries: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join board entries onto outcomes. A slide without entries gets one row with rank 0."""
    return outcomes.join(entries, join_keys, "left").fillna({"rank": 0})
