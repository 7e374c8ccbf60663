"""Sliding-window aggregation that avoids recounting rows for each overlapping window.

Occurrences are pre-aggregated per *pane*, which reduces even a hot tag to one row per slide before
the shuffle. A tag's window total changes only when one of its panes enters or leaves the window,
so its totals are run-length encoded as ranges of windows with a constant total. Ranges are exploded
into windows as late as possible, and for boards only if they can reach the top N.

A range spans `first_slide` to `last_slide` inclusive, which index window ends from the epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    timestamp_ntz_lit,
    epoch_seconds,
    period_end,
    seconds,
)
from tagtide.operators.frames import repartition_fixed
from tagtide.operators.posts import count_tags
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.spec import DEFAULT_SPEC, EPOCH, BoardSpec

SLIDE_RANGE_COLUMNS = ("first_slide", "last_slide")

# Size of a time chunk, in window lengths. Chunks are aggregated and ranked independently.
_WINDOWS_PER_CHUNK = 10


def pane_end(spec: BoardSpec = DEFAULT_SPEC, time_col: str = "received_at") -> Column:
    """Return the end of the pane containing the timestamp in `time_col`."""
    return period_end(time_col, spec.slide_seconds).alias("pane_end")


def pane_counts(
    posts: DataFrame, by: Sequence[str] = (), spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count tag occurrences per pane, returning `(pane_end, *by, tag, cnt)`."""
    return count_tags(posts, pane_end(spec), *by)


def with_slide_range(panes: DataFrame, spec: BoardSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the slide range of the windows that contain each pane."""
    first_slide = F.floor(epoch_seconds("pane_end") / spec.slide_seconds)
    return panes.withColumn("first_slide", first_slide).withColumn(
        "last_slide", F.col("first_slide") + (spec.panes_per_window - 1)
    )


def sum_overlapping_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    spec: BoardSpec,
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum each key's overlapping ranges into disjoint ranges with constant totals.

    Only ranges whose first measure is positive are returned. The input should have only a few
    ranges per key and slide, so that the number of rows per key and chunk stays bounded.
    """
    first_slide = F.col("first_slide")
    last_slide = F.col("last_slide")
    chunk = F.col("chunk")
    chunk_size = _slides_per_chunk(spec)
    chunks = F.sequence(
        F.floor(first_slide / chunk_size), F.floor(last_slide / chunk_size)
    )
    start_delta = F.struct(
        F.greatest(first_slide, chunk * chunk_size).alias("first_slide"), *measures
    )
    end_delta = F.struct(
        F.least(last_slide + 1, (chunk + 1) * chunk_size).alias("first_slide"),
        *((-F.col(name)).alias(name) for name in measures),
    )
    chunk_window = Window.partitionBy(*keys, chunk).orderBy(first_slide)
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        repartition_fixed(ranges.withColumn("chunk", F.explode(chunks)), *keys, "chunk")
        .select(*keys, chunk, F.inline(F.array(start_delta, end_delta)))
        .select(
            *keys,
            first_slide,
            (F.lead(first_slide).over(chunk_window) - 1).alias("last_slide"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
        )
        .filter((F.col(measures[0]) > 0) & (first_slide <= last_slide))
    )


def window_total_ranges(
    panes: DataFrame, by: Sequence[str] = (), spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return window totals `(tag, *by, first_slide, last_slide, cnt)`, summed per tag and `by`."""
    return sum_overlapping_ranges(with_slide_range(panes, spec), ["tag", *by], spec)


def slide_to_window_end(slide: Column, spec: BoardSpec = DEFAULT_SPEC) -> Column:
    """Convert a slide index to its window end timestamp."""
    return timestamp_ntz_lit(EPOCH) + slide * seconds(spec.slide_seconds)


def explode_windows(ranges: DataFrame, spec: BoardSpec = DEFAULT_SPEC) -> DataFrame:
    """Explode each slide range into one row per `window_end`."""
    window_ends = F.sequence(
        *(slide_to_window_end(F.col(bound), spec) for bound in SLIDE_RANGE_COLUMNS),
        seconds(spec.slide_seconds),
    )
    return ranges.withColumn("window_end", F.explode(window_ends))


def window_totals(
    panes: DataFrame, by: Sequence[str] = (), spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each tag's count in every window containing it as `(window_end, *by, tag, cnt)`."""
    return explode_windows(window_total_ranges(panes, by, spec), spec).select(
        "window_end", *by, "tag", "cnt"
    )


def rank_tags_per_window(
    ranges: DataFrame, by: Sequence[str], spec: BoardSpec, measure: str = "cnt"
) -> DataFrame:
    """Return the top tags by `measure` per window and `by` group, with `window_end` and `rank`.

    A range outranked by `spec.size` others with the same bounds cannot reach the top N in any of
    its windows, so it is pruned first. The number of rows left to explode is then bounded by the
    feed's duration, regardless of tag cardinality. Ranges from `sum_overlapping_ranges` never cross
    a chunk boundary, so each chunk is exploded and ranked within its partition.
    """
    order = ranking_order(measure)
    candidates = top_n_per_group(
        ranges, [*SLIDE_RANGE_COLUMNS, *by], order, spec.size
    ).drop("rank")
    chunk = F.floor(F.col("first_slide") / _slides_per_chunk(spec))
    exploded = (
        repartition_fixed(candidates.withColumn("chunk", chunk), "chunk", *by)
        .withColumn("slide", F.explode(F.sequence(*SLIDE_RANGE_COLUMNS)))
        .drop(*SLIDE_RANGE_COLUMNS)
    )
    ranked = top_n_per_group(exploded, ["slide", *by, "chunk"], order, spec.size)
    return ranked.withColumn(
        "window_end", slide_to_window_end(F.col("slide"), spec)
    ).drop("slide", "chunk")


def window_sums(
    panes: DataFrame, by: Sequence[str], spec: BoardSpec, **measures: Column
) -> DataFrame:
    """Sum `measures` per window and `by` group. The `by` columns should have low cardinality."""
    per_pane = panes.groupBy("pane_end", *by).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    return (
        explode_windows(with_slide_range(per_pane, spec), spec)
        .groupBy("window_end", *by)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def explode_panes(windows: DataFrame, spec: BoardSpec = DEFAULT_SPEC) -> DataFrame:
    """Explode each window into one row per `pane_end`, for joining with pane counts."""
    first_pane = F.col("window_end") - seconds(spec.overlap_seconds)
    pane_ends = F.sequence(first_pane, "window_end", seconds(spec.slide_seconds))
    return windows.withColumn("pane_end", F.explode(pane_ends))


def _slides_per_chunk(spec: BoardSpec) -> int:
    return _WINDOWS_PER_CHUNK * spec.panes_per_window
