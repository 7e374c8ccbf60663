"""Detect automated or coordinated accounts that promote tags, and exclude them from the boards."""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import MINUTE, period_start, seconds
from tagtide.functions.tags import extract_tags
from tagtide.operators.boards import boards
from tagtide.operators.frames import checkpointed, staged, union_all
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import deduplicate_posts
from tagtide.operators.timeline import build_timeline
from tagtide.operators.windows import pane_counts, explode_panes
from tagtide.plans.campaigns import (
    CAMPAIGN_ACCOUNTS,
    WAVE_GAP_SECONDS,
    find_wave_members,
)
from tagtide.sources.tables import POST_DELETES, POSTS, Tables
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.folders import job_folder
from tagtide.storage.partitions import append_run

# Each manipulation signal ranges from 0 to 1. Its weight is the confidence it gives at its maximum.
SIGNAL_WEIGHTS = {
    "always_on": 0.9,  # Fraction of the feed's minutes in which the account posted.
    "pace": 0.9,  # Posts per active minute, relative to BOT_POSTS_PER_MINUTE.
    "repetition": 0.9,  # Fraction of tagged posts that duplicate the account's own text.
    "fixation": 0.4,  # Fraction of tagged posts that contain the account's most used tag.
    "coordination": 1.0,  # Fraction of tagged posts that belong to a copy-paste campaign.
    "deletion": 0.9,  # Fraction of tagged posts that were deleted quickly.
}
FLAG_THRESHOLD = 0.5

BOT_POSTS_PER_MINUTE = 10
QUICK_DELETE_SECONDS = 10 * MINUTE

# Pseudo-counts of benign activity added to the denominators, so that no account is flagged for
# just one or two posts.
SMOOTHING_POSTS = 2
SMOOTHING_MINUTES = 30


def aggregate_account_activity(raw_posts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Compute the per-account counts used by the manipulation signals.

    Each uses a two-stage aggregation to avoid skew, spreading even the busiest account over all tasks.
    """
    posts = staged(
        deduplicate_posts(
            raw_posts,
            "user_id",
            "received_at",
            F.array_distinct(extract_tags()).alias("tags"),
            F.xxhash64("text").alias("text_hash"),
            F.col("repost_of_id").isNull().alias("is_original"),
        )
    )
    tagged = posts.filter(F.size("tags") > 0)

    def aggregate_by_user(
        df: DataFrame, key: Column | str, **aggregates: Column
    ) -> DataFrame:
        counts = (
            df.select("user_id", key)
            .toDF("user_id", "by")
            .groupBy("user_id", "by")
            .count()
        )
        return counts.groupBy("user_id").agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )

    minute = period_start("received_at", MINUTE)
    first_deletes = deletes.groupBy("post_id").agg(
        F.min("received_at").alias("deleted_at")
    )
    quickly_deleted = tagged.join(first_deletes, "post_id").filter(
        F.col("deleted_at") <= F.col("received_at") + seconds(QUICK_DELETE_SECONDS)
    )
    wave_keys = ["text", "started_at"]
    originals = tagged.filter("is_original").withColumnRenamed("text_hash", "text")
    wave_members = checkpointed(
        find_wave_members(originals, CAMPAIGN_ACCOUNTS, WAVE_GAP_SECONDS)
    )
    campaigns = (
        wave_members.groupBy(*wave_keys)
        .count()
        .filter(F.col("count") >= CAMPAIGN_ACCOUNTS)
    )
    campaign_members = lookup_join(wave_members, campaigns, wave_keys, "left_semi")
    partial_counts = union_all(
        [
            aggregate_by_user(
                posts, minute, n_posts=F.sum("count"), n_minutes=F.count("*")
            ),
            aggregate_by_user(
                tagged, "text_hash", n_tagged=F.sum("count"), n_texts=F.count("*")
            ),
            aggregate_by_user(tagged, F.explode("tags"), n_favourite=F.max("count")),
            quickly_deleted.select("user_id", F.lit(1).alias("n_deleted")),
            campaign_members.select("user_id", F.col("own_posts").alias("n_pasted")),
        ]
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in partial_counts.columns[1:]
    )
    return partial_counts.groupBy("user_id").agg(*totals)


def score_accounts(posts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return the signals, a `score` from 0 to 1 and `is_flagged` for each account that uses tags.

    Signals are treated as independent and combined with a noisy-OR. They are squared first, so that
    many weak signals, which are normal for an active user, don't add up to a flag.
    """
    feed_minutes = len(build_timeline(posts, BoardSpec(MINUTE, MINUTE)))
    smoothed_n_tagged = F.col("n_tagged") + SMOOTHING_POSTS
    post_rate = F.col("n_posts") / (F.col("n_minutes") + SMOOTHING_POSTS)
    signals = {
        "always_on": F.col("n_minutes") / (feed_minutes + SMOOTHING_MINUTES),
        "pace": F.least(post_rate / BOT_POSTS_PER_MINUTE, F.lit(1.0)),
        "repetition": (F.col("n_tagged") - F.col("n_texts")) / smoothed_n_tagged,
        "fixation": F.col("n_favourite") / smoothed_n_tagged,
        "coordination": F.col("n_pasted") / smoothed_n_tagged,
        "deletion": F.col("n_deleted") / smoothed_n_tagged,
    }
    score = 1 - prod(
        1 - weight * F.col(name) ** 2 for name, weight in SIGNAL_WEIGHTS.items()
    )
    return (
        aggregate_account_activity(posts, deletes)
        .filter(F.col("n_tagged") > 0)
        .withColumns(signals)
        .select("user_id", "n_posts", "n_tagged", *SIGNAL_WEIGHTS, score.alias("score"))
        .withColumn("is_flagged", F.col("score") >= FLAG_THRESHOLD)
    )


def account_manipulation_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every account that uses tags for automated or coordinated tag promotion."""
    return score_accounts(POSTS.read(spark, tables), POST_DELETES.read(spark, tables))


def flag_trend_manipulators(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the `account_scores` table, and return the global boards excluding flagged accounts.

    `removed_cnt` is the count that flagged accounts contributed to the tag in the window.
    """
    folder = job_folder(spark, "manipulators", output)
    scores = append_run(
        account_manipulation_scores(spark, tables), folder / "account_scores"
    )
    flagged_accounts = scores.filter("is_flagged").select("user_id", "is_flagged")
    posts_with_flags = lookup_join(
        POSTS.read(spark, tables), flagged_accounts, ["user_id"], "left"
    )
    panes = checkpointed(pane_counts(posts_with_flags, ["is_flagged"], spec))
    removed_counts = panes.filter("is_flagged").select(
        "pane_end", "tag", F.col("cnt").alias("removed")
    )
    return (
        explode_panes(
            boards(panes.filter(F.col("is_flagged").isNull()), spec=spec), spec
        )
        .join(removed_counts, ["pane_end", "tag"], "left")
        .groupBy("window_end", "rank", "tag", "cnt")
        .agg(F.zeroifnull(F.sum("removed")).alias("removed_cnt"))
    )
