"""Tag co-occurrence within posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.tags import extract_tags
from tagtide.operators.frames import (
    checkpointed,
    explode_for_pairing,
    repartition_fixed,
)
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import deduplicate_posts


def tag_sets(posts: DataFrame) -> DataFrame:
    """Return the distinct tag sets and their post counts as `(set_id, tags, n_posts)`.

    Reposts and copied texts are aggregated into one weighted row before any downstream explode.
    """
    tags = F.sort_array(F.array_distinct(extract_tags())).alias("tags")
    return checkpointed(
        deduplicate_posts(posts, tags)
        .filter(F.size("tags") > 0)
        .groupBy("tags")
        .agg(F.count("*").alias("n_posts"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def explode_tag_sets(sets: DataFrame, *columns: str) -> DataFrame:
    """Explode each set into one `(set_id, n_posts, *columns, tag)` row per tag."""
    return sets.select("set_id", "n_posts", *columns, F.explode("tags").alias("tag"))


def drop_rare_tags(sets: DataFrame, min_posts: int) -> DataFrame:
    """Drop tags found in fewer than `min_posts` posts, then keep sets with at least two tags.

    No combination containing a rare tag can reach `min_posts`. `tags` becomes a sorted array of
    `(tag, tag_posts)`, so per-tag post counts are available downstream without a join.
    """
    frequent_tags = (
        explode_tag_sets(sets)
        .groupBy("tag")
        .agg(F.sum("n_posts").alias("tag_posts"))
        .filter(F.col("tag_posts") >= min_posts)
    )
    filtered = lookup_join(
        explode_tag_sets(sets.filter(F.size("tags") > 1)), frequent_tags, ["tag"]
    )
    return (
        repartition_fixed(filtered, "set_id")
        .groupBy("set_id", "n_posts")
        .agg(F.sort_array(F.collect_list(F.struct("tag", "tag_posts"))).alias("tags"))
        .filter(F.size("tags") > 1)
    )


def cooccurring_tag_pairs(sets: DataFrame, min_posts: int) -> DataFrame:
    """Return the tag pairs `a < b` that co-occur in at least `min_posts` posts.

    `n_together` counts posts with both tags, and `n_either` counts posts with at least one.
    Pairs are generated within a post, so the work per set is bounded by post length regardless of
    tag popularity. Counts are partially aggregated before the shuffle.
    """
    later_tags = F.slice("tags", F.col("position") + 2, F.size("tags"))
    return (
        drop_rare_tags(sets, min_posts)
        .transform(explode_for_pairing, "tags", "first", "tags")
        .select("n_posts", "first", F.explode(later_tags).alias("second"))
        .groupBy(
            F.col("first.tag").alias("a"),
            F.col("second.tag").alias("b"),
            (F.col("first.tag_posts") + F.col("second.tag_posts")).alias("n_either"),
        )
        .agg(F.sum("n_posts").alias("n_together"))
        .filter(F.col("n_together") >= min_posts)
        .withColumn("n_either", F.col("n_either") - F.col("n_together"))
    )
