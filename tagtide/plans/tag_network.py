"""Tag co-occurrence graph queries. Posts are deduplicated, as are the tags within each post."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.fractions import fraction_sort_key
from tagtide.operators.cooccurrence import (
    explode_tag_sets,
    cooccurring_tag_pairs,
    tag_sets,
    drop_rare_tags,
)
from tagtide.operators.frames import (
    checkpointed,
    explode_for_pairing,
    staged,
    union_all,
)
from tagtide.operators.graphs import connected_components, modularity_communities
from tagtide.operators.joins import (
    reusable_salted_join,
    choose_join_strategy,
    lookup_join,
)
from tagtide.operators.ranking import top_n_per_group
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC

# An edge requires two shared posts, since a single co-occurrence may be chance.
MIN_SHARED_POSTS = 2


def related_tags(
    spark: SparkSession, tables: Tables, size: int = DEFAULT_SPEC.size
) -> DataFrame:
    """Return each tag's top co-occurring tags, ranked by Jaccard similarity."""
    n_intersection = F.col("n_together")
    n_union = F.col("n_either")
    directions = F.array(
        *(
            F.struct(F.col(x).alias("tag"), F.col(y).alias("related_tag"))
            for x, y in ("ab", "ba")
        )
    )
    edges = cooccurring_tag_pairs(
        tag_sets(POSTS.read(spark, tables)), MIN_SHARED_POSTS
    ).select(F.inline(directions), n_intersection, n_union)
    order = [
        fraction_sort_key(n_intersection, n_union).desc(),
        n_intersection.desc(),
        "related_tag",
    ]
    return top_n_per_group(edges, ["tag"], order, size).select(
        "tag",
        "rank",
        "related_tag",
        n_intersection,
        (n_intersection / n_union).alias("jaccard"),
    )


def frequent_tag_sets(
    spark: SparkSession,
    tables: Tables,
    min_posts: int = 3,
    min_support: Fraction = Fraction(1, 2000),
    max_tags: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more tags, with support measured over tagged posts.

    Uses Apriori: an itemset is extended with another tag only if it is frequent itself.
    """
    sets = tag_sets(POSTS.read(spark, tables))
    n_tagged = sets.agg(F.sum("n_posts")).first()[0] or 0
    threshold = max(min_posts, math.ceil(n_tagged * min_support))
    baskets = checkpointed(drop_rare_tags(sets, threshold)).withColumn(
        "tags", F.col("tags.tag")
    )
    singletons = explode_for_pairing(baskets, "tags", "tag_set", "tags")
    candidates = singletons.withColumn("used", F.col("position") + 1)
    levels = []
    for n_tags in range(2, max_tags + 1):
        candidates = _extend_tag_sets(candidates)
        frequent = checkpointed(
            candidates.groupBy("tag_set", F.lit(n_tags).alias("n_tags"))
            .agg(F.sum("n_posts").alias("n_posts"))
            .filter(F.col("n_posts") >= threshold)
        )
        levels.append(frequent)
        if n_tags < max_tags:
            candidates = choose_join_strategy(frequent)(
                candidates, frequent, ["tag_set"], "left_semi"
            )
    return union_all(levels).withColumn("support", F.col("n_posts") / n_tagged)


def tag_topic_groups(
    spark: SparkSession, tables: Tables, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Group tags into topics: connected components over the edges that meet `min_jaccard`.

    Each topic is named after its lexicographically smallest tag.
    """
    sets = tag_sets(POSTS.read(spark, tables))
    strong_edges = cooccurring_tag_pairs(sets, MIN_SHARED_POSTS).filter(
        F.col("n_together") * min_jaccard.denominator
        >= F.col("n_either") * min_jaccard.numerator
    )
    labels = staged(connected_components(strong_edges).withColumnRenamed("node", "tag"))
    join = choose_join_strategy(labels)
    posts_per_topic = (
        join(explode_tag_sets(sets), labels, ["tag"], "inner")
        .drop("tag")
        .distinct()
        .groupBy("label")
        .agg(F.sum("n_posts").alias("n_posts"))
    )
    topics = _summarize_groups(labels, "topic").join(posts_per_topic, "label")
    return join(labels, checkpointed(topics), ["label"], "inner").drop("label")


def tag_communities(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect tag communities by modularity, which separates them even if hub tags connect them."""
    edges = cooccurring_tag_pairs(tag_sets(POSTS.read(spark, tables)), MIN_SHARED_POSTS)
    edges = checkpointed(edges.select("a", "b", F.col("n_together").alias("weight")))
    labels = staged(modularity_communities(edges).withColumnRenamed("node", "tag"))
    tags = (
        edges.select(F.explode(F.array("a", "b")).alias("tag"), "weight")
        .groupBy("tag")
        .agg(F.sum("weight").alias("strength"))
        .join(labels, "tag")
    )
    return lookup_join(tags, _summarize_groups(labels, "community"), ["label"]).drop(
        "label"
    )


def tag_centrality(
    spark: SparkSession, tables: Tables, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each co-occurring tag, with edges weighted by shared post count.

    Edges are never materialized. A tag's incoming contribution from a post is the post's total
    minus its own, so an iteration is linear in the number of tags, even for a post with thousands.
    """
    sets = tag_sets(POSTS.read(spark, tables)).filter(F.size("tags") > 1)
    memberships = explode_tag_sets(
        sets.withColumn("weight", F.col("n_posts") * (F.size("tags") - 1)), "weight"
    )
    tags = checkpointed(
        memberships.groupBy("tag")
        .agg(F.sum("weight").alias("strength"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_tags = max(tags.count(), 1)
    join = choose_join_strategy(tags)
    memberships = checkpointed(
        join(memberships, tags, ["tag"], "inner").drop("tag", "weight")
    )

    outgoing = F.col("given")
    incoming = F.col("n_posts") * (
        F.sum(outgoing).over(Window.partitionBy("set_id")) - outgoing
    )
    scores = tags.select("node", F.lit(1 / n_tags).alias("score"))
    with reusable_salted_join(memberships, ["node"]) as join_memberships:
        for _ in range(steps):
            scores = checkpointed(
                join_memberships(scores)
                .withColumn("given", F.col("score") / F.col("strength"))
                .select("node", incoming.alias("received"))
                .groupBy("node")
                .agg(
                    ((1 - damping) / n_tags + damping * F.sum("received")).alias(
                        "score"
                    )
                )
            )
    return tags.join(scores, "node").drop("node")


def _extend_tag_sets(candidates: DataFrame) -> DataFrame:
    """Extend each `tag_set` by one tag, with a row per element of `tags` after the first `used`."""
    remaining_tags = F.slice("tags", F.col("used") + 1, F.size("tags"))
    return candidates.select(
        "*", F.posexplode(remaining_tags).alias("skipped", "tag")
    ).select(
        "n_posts",
        F.concat_ws(" ", "tag_set", "tag").alias("tag_set"),
        "tags",
        (F.col("used") + F.col("skipped") + 1).alias("used"),
    )


def _summarize_groups(labels: DataFrame, name_col: str) -> DataFrame:
    return labels.groupBy("label").agg(
        F.min("tag").alias(name_col), F.count("*").alias("n_tags")
    )
