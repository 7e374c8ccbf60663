"""Compute boards, the top tags per window, from pane counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.frames import union_all
from tagtide.operators.joins import join_null_safe
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.operators.windows import (
    window_total_ranges,
    rank_tags_per_window,
    explode_panes,
)
from tagtide.spec import DEFAULT_SPEC, BoardSpec

GLOBAL_BOARDS_SCHEMA = "window_end timestamp_ntz, rank int, tag string, cnt bigint"
LANGUAGE_BOARDS_SCHEMA = (
    "window_end timestamp_ntz, lang string, rank int, tag string, cnt bigint"
)
ALL_BOARDS_SCHEMA = "window_end timestamp_ntz, board string, lang string, rank int, tag string, cnt bigint"


def boards(
    panes: DataFrame, by: Sequence[str] = (), spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the top tags per window and `by` group as `(window_end, *by, rank, tag, cnt)`.

    Counts are summed across any other columns, so per-language panes also yield the global board.
    """
    ranked = rank_tags_per_window(window_total_ranges(panes, by, spec), by, spec)
    return ranked.select("window_end", *by, "rank", "tag", "cnt")


def boards_for_windows(
    panes: DataFrame,
    windows: DataFrame,
    by: Sequence[str] = (),
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute `boards` for the given `windows` only.

    The rows of `windows` must be distinct and have a `window_end`. Include the `by` columns to
    restrict each row to a single board.
    """
    join_keys = ["pane_end", *(name for name in by if name in windows.columns)]
    totals = (
        join_null_safe(panes, explode_panes(windows, spec), join_keys)
        .groupBy("window_end", *by, "tag")
        .agg(F.sum("cnt").alias("cnt"))
    )
    ranked = top_n_per_group(totals, ["window_end", *by], ranking_order(), spec.size)
    return ranked.select("window_end", *by, "rank", "tag", "cnt")


def union_boards(global_boards: DataFrame, language_boards: DataFrame) -> DataFrame:
    """Union the global and per-language boards.

    The `board` column distinguishes global rows from rows whose language is null.
    """
    combined = union_all(
        [
            global_boards.withColumn("board", F.lit("global")),
            language_boards.withColumn("board", F.lit("language")),
        ]
    )
    return combined.select("window_end", "board", "lang", "rank", "tag", "cnt")
