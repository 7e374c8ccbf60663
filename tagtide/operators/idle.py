"""Empty window detection and the rule that stops a job whose feed is idle.

Empty global boards are counted cumulatively and need not be consecutive. The board after the fourth
is dropped regardless of its contents and ends the run. A new run starts with empty windows and the
count reset to zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.operators.ordered import StateMachine, with_preceding_aggregates
from tagtide.operators.timeline import Timeline
from tagtide.operators.windows import explode_windows, with_slide_range
from tagtide.spec import EMPTY_WINDOWS_UNTIL_IDLE, BoardSpec


def with_latest_pane(panes: DataFrame, timeline: Timeline) -> DataFrame:
    """Return every `window_end` with its latest non-empty pane as `newest_pane`, or null if none."""
    pane_ranges = with_slide_range(panes.select("pane_end").distinct(), timeline.spec)
    latest_panes = (
        explode_windows(pane_ranges, timeline.spec)
        .groupBy("window_end")
        .agg(F.max("pane_end").alias("newest_pane"))
    )
    return timeline.ends(panes.sparkSession).join(latest_panes, "window_end", "left")


def find_first_empty_windows(panes: DataFrame, timeline: Timeline) -> list[datetime]:
    """Return the end times of the earliest empty windows, up to `EMPTY_WINDOWS_UNTIL_IDLE` of them."""
    empty_windows = with_latest_pane(panes, timeline).filter(
        F.col("newest_pane").isNull()
    )
    return [
        row.window_end
        for row in empty_windows.orderBy("window_end").take(EMPTY_WINDOWS_UNTIL_IDLE)
    ]


def get_idle_stop_time(
    empty_window_ends: Sequence[datetime], spec: BoardSpec
) -> datetime | None:
    """Return the window end at which the run stops, or None if the idle threshold is not reached."""
    if len(empty_window_ends) < EMPTY_WINDOWS_UNTIL_IDLE:
        return None
    return empty_window_ends[EMPTY_WINDOWS_UNTIL_IDLE - 1] + spec.slide


class _RunState(NamedTuple):
    blanks: int
    has_seen_tags: bool


def _advance_run_state(run: _RunState, tags: str) -> tuple[str, _RunState]:
    """Return a window's outcome and the next run state.

    `tags` is `newest` if the latest pane has tags, `older` if only earlier panes do, or `none`.
    If the run has not seen any tags yet, older tags predate it and are ignored.
    """
    if run.blanks == EMPTY_WINDOWS_UNTIL_IDLE:
        return "stop", _RunState(0, False)
    if tags == "newest" or (tags == "older" and run.has_seen_tags):
        return "board", run._replace(has_seen_tags=True)
    return "blank", run._replace(blanks=run.blanks + 1)


_RUN_STATE_MACHINE = StateMachine(
    states=[
        _RunState(*state)
        for state in product(range(EMPTY_WINDOWS_UNTIL_IDLE + 1), (False, True))
    ],
    inputs=("newest", "older", "none"),
    step=_advance_run_state,
)


class OpenRun(NamedTuple):
    """The in-progress run that the next slide belongs to."""

    run_no: int
    started_at: datetime
    state: int = 0


def split_into_runs(panes: DataFrame, timeline: Timeline, run: OpenRun) -> DataFrame:
    """Split the timeline into runs at each idle stop, resuming from `run`.

    Each `window_end` gets its `outcome` (`board`, `blank` or `stop`), the `run_no` and
    `started_at` of its run, and the `state` to resume from.
    """
    latest_pane = F.col("newest_pane")
    tag_recency = F.when(latest_pane.isNull(), "none").when(
        latest_pane == F.col("window_end"), "newest"
    )
    slides = with_latest_pane(panes, timeline).select(
        "window_end",
        tag_recency.otherwise("older").alias("input"),
        F.lit(run.state).alias("state"),
    )
    is_stop = F.col("output") == "stop"
    return with_preceding_aggregates(
        _RUN_STATE_MACHINE.run(slides, keys=(), order=["window_end"]),
        keys=(),
        order=["window_end"],
        sums={"stops": is_stop.cast("int")},
        maxima={"last_stop": F.when(is_stop, F.col("window_end"))},
    ).select(
        "window_end",
        F.col("output").alias("outcome"),
        (F.col("stops") + run.run_no).cast("int").alias("run_no"),
        F.coalesce("last_stop", timestamp_ntz_lit(run.started_at)).alias("started_at"),
        "state",
    )
