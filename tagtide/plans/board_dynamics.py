"""Board changes over time: rank movements, streaks, churn and top contributing posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import hour_start, seconds
from tagtide.operators.boards import boards
from tagtide.operators.frames import checkpointed, union_all
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import count_tags, deduplicate_posts
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.operators.windows import pane_counts
from tagtide.plans.boards import top_tags_by_lang, top_tags_global
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec


def board_rank_moves(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Classify each tag's global rank change since the previous slide: new, up, down, same or out.

    Each entry is emitted for both its own window and the next one to avoid a self-join.
    """
    rank = F.col("rank")
    prev_rank = F.col("prev_rank")
    slides_ago = F.col("slides_ago")
    target_window_end = F.col("window_end") + slides_ago * seconds(spec.slide_seconds)
    move = (
        F.when(prev_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < prev_rank, "up")
        .when(rank > prev_rank, "down")
        .otherwise("same")
    )
    return (
        top_tags_global(spark, tables, spec)
        .withColumn("slides_ago", F.explode(F.lit([0, 1])))
        .groupBy(target_window_end.alias("window_end"), "tag")
        .agg(
            F.max(F.when(slides_ago == 0, rank)).alias("rank"),
            F.max(F.when(slides_ago == 1, rank)).alias("prev_rank"),
        )
        .withColumn("move", move)
    )


def board_stints(
    spark: SparkSession, tables: Tables, spec: BoardSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each tag's streaks on a language board, with the best rank and peak count of each."""
    row_number = F.row_number().over(
        Window.partitionBy("tag", "lang").orderBy("window_end")
    )
    # Gaps and islands: this difference is constant across consecutive windows.
    stint_key = F.col("window_end") - row_number * seconds(spec.slide_seconds)
    return (
        top_tags_by_lang(spark, tables, spec)
        .withColumn("stint", stint_key)
        .groupBy("lang", "tag", "stint")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("n_windows"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("stint")
    )


def board_churn_by_window(
    spark: SparkSession,
    tables: Tables,
    window_lengths: Sequence[int] = (30, 60, 120, 300),
) -> DataFrame:
    """Compare the global board's hourly churn and sparsity across candidate window lengths.

    `new_share` is the fraction of entries absent from the previous slide's board, and
    `single_use_share` is the fraction with a count of 1. A longer window lowers both, but detects
    trends later.
    """
    panes = checkpointed(pane_counts(POSTS.read(spark, tables)))
    entries = union_all(
        boards(panes, spec=BoardSpec(length)).withColumn(
            "window_seconds", F.lit(length)
        )
        for length in window_lengths
    )
    tag_window = Window.partitionBy("tag", "window_seconds").orderBy("window_end")
    prev_window_end = F.col("window_end") - seconds(DEFAULT_SPEC.slide_seconds)
    is_new = ~F.lag("window_end").over(tag_window).eqNullSafe(prev_window_end)
    return (
        entries.withColumn("is_new", is_new.cast("int"))
        .groupBy("window_seconds", hour_start("window_end"))
        .agg(
            F.count("*").alias("n_entries"),
            F.avg("is_new").alias("new_share"),
            F.avg((F.col("cnt") == 1).cast("int")).alias("single_use_share"),
        )
    )


def board_driving_posts(
    spark: SparkSession,
    tables: Tables,
    size: int = DEFAULT_SPEC.size,
    posts_per_tag: int = 3,
) -> DataFrame:
    """Return the posts that contributed most to each hour's top tags, counting their reposts."""
    posts = POSTS.read(spark, tables)
    source_id = F.coalesce("repost_of_id", "post_id").alias("source_id")
    source_counts = checkpointed(count_tags(posts, hour_start(), source_id))
    totals = source_counts.groupBy("hour_start", "tag").agg(F.sum("cnt").alias("cnt"))
    top_tags = top_n_per_group(totals, ["hour_start"], ranking_order(), size)
    entry_keys = ["hour_start", "tag"]
    top_sources = checkpointed(
        top_n_per_group(
            lookup_join(
                source_counts.withColumnRenamed("cnt", "source_cnt"),
                top_tags,
                entry_keys,
            ),
            by=entry_keys,
            order=[F.desc("source_cnt"), "source_id"],
            size=posts_per_tag,
            name="source_rank",
        )
    )
    top_source_ids = top_sources.select(F.col("source_id").alias("post_id"))
    originals = deduplicate_posts(
        lookup_join(posts, top_source_ids, ["post_id"], "left_semi"),
        F.col("user_id").alias("source_user_id"),
        F.col("text").alias("source_text"),
    ).withColumnRenamed("post_id", "source_id")
    return top_sources.join(originals, "source_id", "left").select(
        *("hour_start", "rank", "tag", "cnt"),
        *("source_rank", "source_id", "source_cnt", "source_user_id", "source_text"),
    )
