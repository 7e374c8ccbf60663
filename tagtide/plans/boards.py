"""Batch jobs for the global and per-language boards and their derived views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.functions.tags import tag_count
from tagtide.operators.boards import boards
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import join_null_safe
from tagtide.operators.posts import count_tags, filter_by_arrival_time
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.operators.windows import pane_counts, pane_end, window_sums, explode_panes
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, EPOCH, BoardSpec


def top_tags_global(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global board for every window that contains a tag."""
    return boards(pane_counts(POSTS.read(spark, tables), spec=spec), spec=spec)


def top_tags_by_lang(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the board for every window and language, including languages not displayed."""
    return boards(
        pane_counts(POSTS.read(spark, tables), ["lang"], spec), ["lang"], spec
    )


def top_tags_by_country(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the board for every window and country, using only posts with a country code."""
    geotagged = (
        POSTS.read(spark, tables)
        .withColumn("country_code", F.col("place.country_code"))
        .filter(F.col("country_code") != "")
    )
    return boards(
        pane_counts(geotagged, ["country_code"], spec), ["country_code"], spec
    )


def find_busiest_window(posts: DataFrame, spec: BoardSpec = DEFAULT_SPEC) -> datetime:
    """Return the earliest window end with the most tag occurrences, or `EPOCH` for empty input."""
    per_post = posts.select(pane_end(spec), tag_count().alias("cnt"))
    volumes = window_sums(per_post, (), spec, cnt=F.col("cnt"))
    busiest = volumes.orderBy(F.desc("cnt"), "window_end").first()
    return busiest.window_end if busiest else EPOCH


def top_tags_snapshot(
    spark: SparkSession,
    tables: Tables,
    window_end: datetime | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return one window's global board with each tag's share of all tag occurrences.

    `window_end` defaults to the end of the busiest window.
    """
    posts = POSTS.read(spark, tables)
    window_end = window_end or find_busiest_window(posts, spec)
    counts = count_tags(
        filter_by_arrival_time(posts, window_end - spec.window, window_end)
    )
    total_tag_count = counts.agg(F.sum("cnt")).scalar()
    return top_n_per_group(counts, (), ranking_order(), spec.size).select(
        timestamp_ntz_lit(window_end).alias("window_end"),
        "rank",
        "tag",
        "cnt",
        (F.col("cnt") / total_tag_count).alias("share"),
    )


def tag_lang_breakdown(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Break down each global board entry by language, ranked by descending count."""
    panes = checkpointed(pane_counts(POSTS.read(spark, tables), ["lang"], spec))
    entry_keys = ["window_end", "rank", "tag", "cnt"]
    rank_window = Window.partitionBy("window_end", "rank").orderBy(
        F.desc("lang_cnt"), F.asc_nulls_last("lang")
    )
    return (
        explode_panes(boards(panes, spec=spec), spec)
        .join(panes.withColumnRenamed("cnt", "lang_cnt"), ["pane_end", "tag"])
        .groupBy(*entry_keys, "lang")
        .agg(F.sum("lang_cnt").alias("lang_cnt"))
        .select(
            *entry_keys,
            F.row_number().over(rank_window).alias("lang_rank"),
            "lang",
            "lang_cnt",
        )
    )


def top_four_lang_boards(
    spark: SparkSession,
    tables: Tables,
    spec: BoardSpec = DEFAULT_SPEC,
    n_languages: int = 4,
) -> DataFrame:
    """Return the boards of each window's top `n_languages` languages by tag occurrences."""
    panes = checkpointed(pane_counts(POSTS.read(spark, tables), ["lang"], spec))
    top_languages = top_n_per_group(
        window_sums(panes, ["lang"], spec, lang_total=F.col("cnt")),
        by=["window_end"],
        order=[F.desc("lang_total"), F.asc_nulls_last("lang")],
        size=n_languages,
        name="lang_rank",
    )
    return join_null_safe(
        boards(panes, ["lang"], spec), top_languages, ["window_end", "lang"]
    ).select("window_end", "lang_rank", "lang", "lang_total", "rank", "tag", "cnt")
