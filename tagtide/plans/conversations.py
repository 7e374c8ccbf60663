"""Tag propagation through replies and reposts. Posts are deduplicated to their first delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import extract_tags
from tagtide.operators.frames import checkpointed, staged, union_all
from tagtide.operators.graphs import find_forest_roots
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import deduplicate_posts
from tagtide.sources.tables import POSTS, Tables


def reply_thread_tags(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each reply thread's size, depth and most frequent tag.

    A thread's root post may be missing from the feed. Replies that lead to a cycle are excluded.
    """
    columns = F.col("reply_to_id").alias("parent"), extract_tags().alias("tags")
    posts = staged(
        deduplicate_posts(POSTS.read(spark, tables), *columns).withColumnRenamed(
            "post_id", "node"
        )
    )
    replies = find_forest_roots(posts.filter(F.col("parent").isNotNull()))
    roots = replies.select(
        F.col("root").alias("node"), "root", F.lit(0).alias("depth")
    ).distinct()
    thread_posts = checkpointed(
        replies.unionByName(roots).join(posts.drop("parent"), "node")
    )
    thread_stats = thread_posts.groupBy("root").agg(
        (F.min("depth") == 0).alias("root_seen"),
        F.count_if(F.col("depth") > 0).alias("n_replies"),
        F.max("depth").cast("int").alias("max_depth"),
    )
    tag_stats = (
        thread_posts.select("root", F.explode("tags").alias("tag"))
        .groupBy("root", "tag")
        .agg(F.count("*").alias("cnt"))
        .groupBy("root")
        .agg(
            F.sum("cnt").alias("n_tags"),
            F.min_by("tag", F.struct(-F.col("cnt"), "tag")).alias("top_tag"),
        )
    )
    threads = thread_stats.join(tag_stats, "root", "left").fillna({"n_tags": 0})
    return threads.withColumnRenamed("root", "root_id")


def tag_adoption_cascades(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how far each tag spread between accounts versus being adopted independently.

    An account *adopts* a tag with its first post containing it. If that post reposts or replies to
    an account that adopted the tag earlier, the adoption belongs to that account's cascade.
    """
    posts = staged(
        deduplicate_posts(
            POSTS.read(spark, tables),
            "user_id",
            "received_at",
            F.coalesce("repost_of_id", "reply_to_id").alias("parent_id"),
            F.array_distinct(extract_tags()).alias("tags"),
        )
    )
    adoptions = staged(
        posts.withColumn("tag", F.explode("tags"))
        .groupBy("tag", F.col("user_id").alias("node"))
        .agg(F.min(F.struct("received_at", "post_id", "parent_id")).alias("first"))
        .select("tag", "node", "first.received_at", "first.parent_id")
    )
    # Viral posts and accounts are hot keys, so look up each parent only once per tag.
    adoptions_with_parent = adoptions.filter(F.col("parent_id").isNotNull())
    adoption_times = adoptions.select("tag", "node", "received_at").toDF(
        "tag", "parent", "adopted_at"
    )
    parent_adoptions = (
        adoptions_with_parent.select("tag", "parent_id")
        .distinct()
        .join(
            posts.select("post_id", "user_id").toDF("parent_id", "parent"), "parent_id"
        )
        .transform(lookup_join, adoption_times, ["tag", "parent"])
    )
    edges = lookup_join(
        adoptions_with_parent, parent_adoptions, ["tag", "parent_id"]
    ).filter(F.col("adopted_at") < F.col("received_at"))
    cascades = (
        find_forest_roots(edges, ["tag"])
        .groupBy("tag", "root")
        .agg(F.count("*").alias("followers"), F.max("depth").alias("depth"))
    )
    n_adopters = F.count("node")
    return (
        union_all([adoptions, cascades])
        .groupBy("tag")
        .agg(
            n_adopters.alias("n_adopters"),
            (n_adopters - F.zeroifnull(F.sum("followers"))).alias("n_origins"),
            F.zeroifnull(F.max("depth")).cast("int").alias("max_depth"),
            (F.zeroifnull(F.max("followers")) + 1).alias("largest_cascade"),
        )
    )
