"""Generate a gap-free series of window ends, including empty windows that grouping would omit."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.spec import DEFAULT_SPEC, EPOCH, BoardSpec


@dataclass(frozen=True)
class Timeline:
    """Window ends from `first_end` to `last_end` inclusive; empty if `first_end > last_end`."""

    first_end: datetime
    last_end: datetime
    spec: BoardSpec = DEFAULT_SPEC

    def __len__(self) -> int:
        return max(0, (self.last_end - self.first_end) // self.spec.slide + 1)

    def ends(self, spark: SparkSession) -> DataFrame:
        """Return one row per `window_end`."""
        offset = F.col("id") * self.spec.slide_seconds
        window_end = F.timestamp_add(
            "SECOND", offset, timestamp_ntz_lit(self.first_end)
        )
        return spark.range(len(self)).select(window_end.alias("window_end"))

    def holds(self, end_col: str = "window_end") -> Column:
        return F.col(end_col).between(
            timestamp_ntz_lit(self.first_end), timestamp_ntz_lit(self.last_end)
        )


def build_timeline(
    posts: DataFrame, spec: BoardSpec = DEFAULT_SPEC, *, drained: bool = True
) -> Timeline:
    """Build a timeline starting at the first window that contains a post.

    If `drained`, it ends at the last window containing the latest post. Otherwise it ends at the
    first such window, matching a streaming job's progress when that post arrived.
    """
    earliest, latest = posts.agg(F.min("received_at"), F.max("received_at")).first()
    if earliest is None:
        return Timeline(EPOCH + spec.slide, EPOCH, spec)
    last_end = spec.last_window_of(latest) if drained else spec.first_window_of(latest)
    return Timeline(spec.first_window_of(earliest), last_end, spec)
