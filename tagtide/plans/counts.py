"""Batch jobs for tag extraction and sliding-window tag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import may_contain_tags, extract_tags
from tagtide.operators.frames import checkpointed, union_all
from tagtide.operators.windows import pane_counts, window_totals
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def hashtag_tokens(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each tag occurrence with its language, arrival time and position in the post."""
    columns = ("post_id", "received_at", "lang")
    return (
        POSTS.read(spark, tables)
        .filter(may_contain_tags())
        .select(*columns, F.posexplode(extract_tags()).alias("position", "tag"))
        .select(*columns, (F.col("position") + 1).alias("tag_no"), "tag")
    )


def tag_totals(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each tag per window, across all languages."""
    return window_totals(pane_counts(POSTS.read(spark, tables), spec=spec), spec=spec)


def lang_tag_totals(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each tag per window and language. A null language forms its own group."""
    return window_totals(
        pane_counts(POSTS.read(spark, tables), ["lang"], spec), ["lang"], spec
    )


def both_boards(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the global and per-language window totals from a single scan of the posts."""
    panes = checkpointed(pane_counts(POSTS.read(spark, tables), ["lang"], spec))
    return union_all(
        window_totals(panes, by, spec).withColumn("is_global", F.lit(not by))
        for by in (["lang"], [])
    )
