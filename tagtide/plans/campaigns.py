"""Tag manipulation signals: high author concentration, or identical text from many accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import MINUTE, hour_start, period_start
from tagtide.functions.tags import tag_count
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import count_tags, deduplicate_posts
from tagtide.operators.sessions import aggregate_bursts, sessionize_bursts
from tagtide.sources.tables import POSTS, Tables

WAVE_GAP_SECONDS = MINUTE
CAMPAIGN_ACCOUNTS = 5


def tag_author_concentration(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top author and Herfindahl index (sum of squared shares) per hour and tag."""
    uses, total_uses = F.col("uses"), F.sum("uses")
    return (
        count_tags(POSTS.read(spark, tables), hour_start(), "user_id")
        .withColumnRenamed("cnt", "uses")
        .groupBy("hour_start", "tag")
        .agg(
            total_uses.alias("cnt"),
            F.count("*").alias("n_authors"),
            F.min_by("user_id", F.struct(-uses, "user_id")).alias("top_user_id"),
            (F.max(uses) / total_uses).alias("top_share"),
            (F.sum(uses**2) / total_uses**2).alias("concentration"),
        )
    )


def find_wave_members(posts: DataFrame, min_posts: int, gap_seconds: int) -> DataFrame:
    """Return the users in each wave: a session of at least `min_posts` posts with identical text.

    `posts` must be materialized, with one row `(text, received_at, user_id)` per post. Each output
    row has the wave's `text`, `started_at`, `ended_at` and `n_posts`, plus a `user_id` and that
    user's post count (`own_posts`). Nearly all texts are too rare to form a wave, so they are
    filtered out by hash first.
    """
    hashed = posts.withColumn("digest", F.xxhash64("text"))
    frequent_hashes = (
        hashed.groupBy("digest")
        .count()
        .filter(F.col("count") >= min_posts)
        .drop("count")
    )
    user_bursts = checkpointed(
        lookup_join(hashed, frequent_hashes, ["digest"], "left_semi")
        .groupBy(
            "text", period_start("received_at", gap_seconds).alias("period"), "user_id"
        )
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.count("*").alias("cnt"),
        )
    )
    waves = (
        sessionize_bursts(aggregate_bursts(user_bursts, "text"), "text", gap_seconds)
        .withColumnsRenamed({"last_seen": "ended_at", "cnt": "n_posts"})
        .filter(F.col("n_posts") >= min_posts)
    )
    return (
        lookup_join(user_bursts, waves, ["text", "period"])
        .groupBy("text", "started_at", "ended_at", "n_posts", "user_id")
        .agg(F.sum("cnt").alias("own_posts"))
    )


def pasted_tag_campaigns(
    spark: SparkSession,
    tables: Tables,
    min_accounts: int = CAMPAIGN_ACCOUNTS,
    gap_seconds: int = WAVE_GAP_SECONDS,
) -> DataFrame:
    """Find waves in which many accounts post identical tagged text in quick succession."""
    text = F.when(
        F.col("repost_of_id").isNull() & (tag_count() > 0), F.col("text")
    ).alias("text")
    posts = deduplicate_posts(POSTS.read(spark, tables), "received_at", "user_id", text)
    originals = checkpointed(posts.filter(F.col("text").isNotNull()).drop("post_id"))
    return (
        find_wave_members(originals, min_accounts, gap_seconds)
        .groupBy("text", "started_at", "ended_at", "n_posts")
        .agg(F.count("*").alias("n_accounts"))
        .filter(F.col("n_accounts") >= min_accounts)
        .withColumn("n_tags", F.col("n_posts") * tag_count())
    )
