"""Batch jobs for the dashboard's views and its language coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import MINUTE, timestamp_ntz_lit
from tagtide.functions.tags import tag_count
from tagtide.operators.boards import boards
from tagtide.operators.display import (
    fill_board_ranks,
    global_board_ranks,
    last_tagged_windows,
    last_tagged_windows_as_of,
    read_displayed_languages,
)
from tagtide.operators.frames import checkpointed
from tagtide.operators.posts import filter_by_arrival_time
from tagtide.operators.timeline import build_timeline
from tagtide.operators.windows import pane_counts
from tagtide.plans.boards import find_busiest_window
from tagtide.sources.tables import LANG_BLACKLIST, LANG_DIM, POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def lang_display_board(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the boards of the displayed languages, with their display names."""
    displayed_langs = read_displayed_languages(spark, tables)
    panes = _count_displayed_panes(POSTS.read(spark, tables), displayed_langs, spec)
    return (
        boards(panes, ["lang"], spec)
        .join(displayed_langs, "lang")
        .select("window_end", "lang", "lang_name", "rank", "tag", "cnt")
    )


def board_fixed_rows(
    spark: SparkSession,
    tables: Tables,
    window_end: datetime | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return one row per displayed language and rank for one window, by default the busiest."""
    posts = POSTS.read(spark, tables)
    displayed_langs = read_displayed_languages(spark, tables)
    window_end = window_end or find_busiest_window(posts, spec)
    window_posts = filter_by_arrival_time(posts, window_end - spec.window, window_end)
    board_keys = displayed_langs.select(
        "lang", timestamp_ntz_lit(window_end).alias("as_of")
    )
    panes = _count_displayed_panes(window_posts, displayed_langs, spec)
    return fill_board_ranks(board_keys, panes, ["lang"], spec).drop("as_of")


def latest_global_board(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per rank of the global board as of the latest post, even if it has no tags."""
    posts = POSTS.read(spark, tables)
    latest_end = build_timeline(posts, spec, drained=False).last_end
    window_posts = filter_by_arrival_time(posts, latest_end - spec.window, latest_end)
    return global_board_ranks(
        pane_counts(window_posts, spec=spec), latest_end, spec
    ).drop("as_of")


def sticky_lang_board(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each displayed language's last known board as of the latest post, even if stale."""
    posts = POSTS.read(spark, tables)
    displayed_langs = read_displayed_languages(spark, tables)
    panes = checkpointed(_count_displayed_panes(posts, displayed_langs, spec))
    latest_end = build_timeline(posts, spec, drained=False).last_end
    board_keys = displayed_langs.select("lang").join(
        last_tagged_windows(panes, latest_end, spec), "lang", "left"
    )
    return fill_board_ranks(checkpointed(board_keys), panes, ["lang"], spec)


def replay_sticky_lang_boards(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Replay the dashboard, returning each displayed language's last known board per minute."""
    posts = POSTS.read(spark, tables)
    displayed_langs = read_displayed_languages(spark, tables)
    panes = checkpointed(_count_displayed_panes(posts, displayed_langs, spec))
    timeline = build_timeline(posts, BoardSpec(MINUTE, MINUTE), drained=False)
    board_keys = (
        timeline.ends(spark)
        .withColumn("page", displayed_langs.agg(F.collect_list("lang")).scalar())
        .select(F.col("window_end").alias("shown_at"), F.explode("page").alias("lang"))
        .join(
            last_tagged_windows_as_of(panes, timeline, spec),
            ["shown_at", "lang"],
            "left",
        )
    )
    return fill_board_ranks(checkpointed(board_keys), panes, ["lang"], spec)


def dashboard_language_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each language's post and tag volume, and whether the dashboard displays it."""
    usage = checkpointed(
        POSTS.read(spark, tables)
        .groupBy("lang")
        .agg(F.count("*").alias("n_posts"), F.sum(tag_count()).alias("n_tags"))
    )
    lang = F.col("code").alias("lang")
    lang_dim = LANG_DIM.read(spark, tables).select(
        lang, F.col("name").alias("lang_name")
    )
    blacklist = LANG_BLACKLIST.read(spark, tables).select(
        lang, F.lit(True).alias("is_hidden")
    )
    coverage = (
        F.when(F.col("lang").isNull(), "missing")
        .when(F.col("is_hidden"), "blacklisted")
        .when(F.col("lang_name").isNull(), "unlisted")
        .when(F.col("n_posts").isNull(), "unused")
        .otherwise("displayed")
    )
    total_tag_count = usage.agg(F.sum("n_tags")).scalar()
    return (
        usage.join(lang_dim, "lang", "full")
        .join(blacklist, "lang", "left")
        .select(
            "lang",
            "lang_name",
            coverage.alias("coverage"),
            F.zeroifnull("n_posts").alias("n_posts"),
            F.zeroifnull("n_tags").alias("n_tags"),
            F.zeroifnull(F.try_divide("n_tags", total_tag_count)).alias("tag_share"),
        )
    )


def _count_displayed_panes(
    posts: DataFrame, displayed_langs: DataFrame, spec: BoardSpec
) -> DataFrame:
    """Count tags per pane and language, filtering to displayed languages before tag extraction."""
    return pane_counts(posts.join(displayed_langs, "lang", "left_semi"), ["lang"], spec)
