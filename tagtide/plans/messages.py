"""Build the messages and report that the live job would have published for a stored feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.messages import (
    build_breakdown_messages,
    build_global_messages,
    build_language_messages,
    build_language_report,
)
from tagtide.operators.timeline import build_timeline
from tagtide.plans.boards import tag_lang_breakdown, top_tags_by_lang, top_tags_global
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def top_tags_json(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Serialize each window's global board as a JSON message, or `[]` if it is empty."""
    window_ends = build_timeline(POSTS.read(spark, tables), spec).ends(spark)
    return build_global_messages(top_tags_global(spark, tables, spec), window_ends)


def top_tags_by_lang_json(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Serialize each window's language boards as one JSON message, or `[]` if there are none."""
    window_ends = build_timeline(POSTS.read(spark, tables), spec).ends(spark)
    return build_language_messages(top_tags_by_lang(spark, tables, spec), window_ends)


def tag_lang_breakdown_json(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Serialize the language breakdown of the global board's tags as one JSON message per window."""
    window_ends = build_timeline(POSTS.read(spark, tables), spec).ends(spark)
    return build_breakdown_messages(
        tag_lang_breakdown(spark, tables, spec), window_ends
    )


def report_lines(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Format each language board as a heading and a line of tags with their counts."""
    return build_language_report(top_tags_by_lang(spark, tables, spec))
