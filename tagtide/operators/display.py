"""Dashboard display rules: filter languages and carry forward the boards of inactive ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, period_end, seconds
from tagtide.operators.boards import boards_for_windows
from tagtide.operators.timeline import Timeline
from tagtide.sources.tables import LANG_BLACKLIST, LANG_DIM, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def displayed_languages(lang_dim: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the languages in `lang_dim` that are not blacklisted, as `(lang, lang_name)`."""
    return lang_dim.join(blacklist, "code", "left_anti").select(
        F.col("code").alias("lang"), F.col("name").alias("lang_name")
    )


def read_displayed_languages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Read the language dimension and blacklist tables and apply `displayed_languages`."""
    return displayed_languages(
        LANG_DIM.read(spark, tables), LANG_BLACKLIST.read(spark, tables)
    )


def explode_ranks(df: DataFrame, size: int) -> DataFrame:
    """Repeat each row for every `rank` from 1 to `size`."""
    return df.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(size))))


def fill_board_ranks(
    board_keys: DataFrame,
    panes: DataFrame,
    by: Sequence[str] = (),
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Expand each `(*by, as_of, ...)` row to all board ranks of the window ending at `as_of`.

    `tag` and `cnt` are null for unused ranks, and for every rank if `as_of` is null.
    """
    windows = board_keys.select(F.col("as_of").alias("window_end"), *by).distinct()
    entries = boards_for_windows(panes, windows, by, spec).withColumnRenamed(
        "window_end", "as_of"
    )
    return (
        explode_ranks(board_keys, spec.size)
        .join(entries, [*by, "as_of", "rank"], "left")
        .select(*board_keys.columns, "rank", "tag", "cnt")
    )


def global_board_ranks(
    panes: DataFrame, as_of: datetime, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return all ranks of the global board for the window ending at `as_of`.

    The previous global board is never carried forward, even if this window is empty.
    """
    board_key = panes.sparkSession.range(1).select(
        timestamp_ntz_lit(as_of).alias("as_of")
    )
    return fill_board_ranks(board_key, panes, spec=spec)


def last_tagged_windows(
    panes: DataFrame, cutoff: datetime, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the latest non-empty window end at or before `cutoff` for each `lang`, as `as_of`."""
    last_window = F.max("pane_end") + seconds(spec.overlap_seconds)
    return (
        panes.filter(F.col("pane_end") <= timestamp_ntz_lit(cutoff))
        .groupBy("lang")
        .agg(F.least(last_window, timestamp_ntz_lit(cutoff)).alias("as_of"))
    )


def last_tagged_windows_as_of(
    panes: DataFrame, timeline: Timeline, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute `last_tagged_windows` at each `shown_at` of a timeline coarser than the slide interval.

    The as-of lookup avoids a range join by forward-filling each language's latest pane until the
    next timestamp that has a newer one.
    """
    step = timeline.spec.slide_seconds
    seen_from = period_end(F.col("pane_end") - seconds(spec.slide_seconds), step)
    latest_windows = panes.groupBy("lang", seen_from.alias("seen_from")).agg(
        (F.max("pane_end") + seconds(spec.overlap_seconds)).alias("last_window")
    )
    superseded_at = F.lead("seen_from").over(
        Window.partitionBy("lang").orderBy("seen_from")
    )
    seen_until = F.coalesce(
        superseded_at - seconds(step), timestamp_ntz_lit(timeline.last_end)
    )
    return (
        latest_windows.withColumn("seen_until", seen_until)
        .withColumn(
            "shown_at", F.explode(F.sequence("seen_from", "seen_until", seconds(step)))
        )
        .select("shown_at", "lang", F.least("last_window", "shown_at").alias("as_of"))
    )
