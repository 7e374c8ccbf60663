"""Recommend to each account a board of tags that similar accounts have used and it hasn't.

An account belongs to three cohorts (the `circle` column): accounts with the same primary language,
accounts with the same most used tag, and all accounts. Each cohort ranks its members' tags, and a
tag's score for an account is its maximum over that account's cohorts. No step compares accounts
pairwise or cross joins them with all tags.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import HOUR, timestamp_ntz_lit, interval_to_seconds
from tagtide.functions.words import metadata_feature
from tagtide.operators.frames import (
    checkpointed,
    repartition_fixed,
    repartition_for_rows,
    staged,
    union_all,
)
from tagtide.operators.joins import hot_keys, lookup_join, salted_join
from tagtide.operators.ordered import with_global_row_number
from tagtide.operators.posts import get_latest_hour, explode_tags
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.sources.tables import POSTS, Tables
from tagtide.storage.folders import job_folder, write_metrics
from tagtide.storage.partitions import append_run

GLOBAL_COHORT = "everyone"
# Exponential time decay: the weight of a tag use halves for every hour before the cutoff.
HALF_LIFE_SECONDS = HOUR
# Pseudo-count added to each cohort's size to down-weight small cohorts.
SMOOTHING_MEMBERS = 50

# Cohort rankings are joined to their members in pages of this many entries.
_PAGE_LENGTH = 16


def user_tag_affinities(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each account's tag usage before `cutoff`, as `(user_id, tag, cnt, lang, freshness)`."""
    half_lives = (
        interval_to_seconds(timestamp_ntz_lit(cutoff) - F.max("received_at"))
        / HALF_LIFE_SECONDS
    )
    return (
        explode_tags(
            posts.filter(F.col("received_at") < timestamp_ntz_lit(cutoff)),
            "user_id",
            "lang",
            "received_at",
        )
        .groupBy("user_id", "tag")
        .agg(
            F.count("*").alias("cnt"),
            F.max(F.struct("received_at", "lang")).lang.alias("lang"),
            F.pow(0.5, half_lives).alias("freshness"),
        )
    )


def build_cohort_rankings(affinities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return cohort members `(user_id, n_used, circle)` and tag rankings `(circle, tag, score)`."""
    cohorts = F.array(
        metadata_feature("writes", F.mode("lang", deterministic=True)),
        metadata_feature("likes", F.max(F.struct("cnt", "freshness", "tag")).tag),
        F.lit(GLOBAL_COHORT),
    )
    members = staged(
        affinities.groupBy("user_id")
        .agg(F.count("*").alias("n_used"), cohorts.alias("circles"))
        .select("user_id", "n_used", F.explode("circles").alias("circle"))
    )
    cohort_sizes = members.groupBy("circle").agg(F.count("*").alias("members"))
    score = F.col("use") / (F.col("members") + SMOOTHING_MEMBERS)
    return members, staged(
        lookup_join(affinities, members, ["user_id"])
        .groupBy("circle", "tag")
        .agg(F.sum("freshness").alias("use"))
        .transform(lookup_join, cohort_sizes, ["circle"])
        .select("circle", "tag", score.alias("score"))
    )


def top_unused_tags(
    members: DataFrame, rankings: DataFrame, affinities: DataFrame, size: int
) -> DataFrame:
    """Return each account's exact top `size` unused tags, by maximum score over its cohorts.

    An account with n tags needs only the top n + `size` entries of a ranking: at least `size` of
    those are unused, and they outrank the rest. Candidates are partitioned by account, with the
    partition count scaled to the row count. Skewed accounts are also salted by tag.
    """
    sort_cols = ["circle", "negated", "tag"]
    entries = staged(
        with_global_row_number(
            rankings.withColumn("negated", -F.col("score")), sort_cols, "position"
        )
    )
    cohort_ranges = entries.groupBy("circle").agg(
        F.min("position").alias("top"), F.max("position").alias("bottom")
    )
    last_position = F.least("bottom", F.col("top") + F.col("n_used") + size - 1).alias(
        "last"
    )
    user_ranges = staged(
        lookup_join(members, cohort_ranges, ["circle"]).select(
            "user_id", "top", last_position
        )
    )
    pages = entries.groupBy(_page_number("position").alias("page")).agg(
        F.collect_list(F.struct("position", "tag", "score")).alias("places")
    )
    candidates = (
        user_ranges.withColumn(
            "page", F.explode(F.sequence(_page_number("top"), _page_number("last")))
        )
        .transform(repartition_fixed, "user_id", "page")
        .transform(salted_join, pages, ["page"], "inner")
        .select("user_id", "top", "last", F.inline("places"))
        .filter(F.col("position").between(F.col("top"), F.col("last")))
        .select("user_id", "tag", "score")
    )
    candidate_counts = user_ranges.groupBy("user_id").agg(
        F.sum(F.col("last") - F.col("top") + 1).alias("count")
    )
    n_rows = (candidate_counts.agg(F.sum("count")).first()[0] or 0) + affinities.count()
    salted = (
        union_all(
            [
                candidates,
                affinities.select("user_id", "tag", F.lit(True).alias("is_used")),
            ]
        )
        .join(F.broadcast(hot_keys(candidate_counts, ["user_id"])), "user_id", "left")
        .withColumn("part", F.pmod(F.xxhash64("tag"), F.coalesce("_parts", F.lit(1))))
    )
    top_per_salt = (
        repartition_for_rows(n_rows, salted, "user_id", "part")
        .groupBy("user_id", "part", "tag")
        .agg(F.max("score").alias("score"), F.max("is_used").alias("is_used"))
        .filter(F.col("is_used").isNull())
        .transform(top_n_per_group, ["user_id", "part"], ranking_order("score"), size)
        .select("user_id", "tag", "score")
    )
    top_tags = top_n_per_group(
        repartition_for_rows(n_rows, top_per_salt, "user_id"),
        ["user_id"],
        ranking_order("score"),
        size,
    )
    return top_tags.select("user_id", "rank", "tag")


def personal_tag_boards(
    spark: SparkSession, tables: Tables, output: str | None = None, size: int = 10
) -> DataFrame:
    """Build boards from posts before the latest hour, write them, and evaluate them on that hour.

    The baseline recommends each account's most popular unused tags, by number of accounts.
    """
    posts = POSTS.read(spark, tables)
    cutoff = get_latest_hour(posts)
    affinities = staged(user_tag_affinities(posts, cutoff))
    members, rankings = build_cohort_rankings(affinities)
    recommendations = top_unused_tags(members, rankings, affinities, size)
    global_cohort = F.lit(GLOBAL_COHORT).alias("circle")
    popularity = affinities.groupBy(global_cohort, "tag").agg(
        F.count("*").alias("score")
    )
    baseline = top_unused_tags(members, popularity, affinities, size)

    holdout = explode_tags(
        posts.filter(F.col("received_at") >= timestamp_ntz_lit(cutoff)), "user_id"
    ).distinct()
    holdout = checkpointed(holdout.withColumn("is_hit", F.lit(True)))
    folder = job_folder(spark, "personal-boards", output)
    evaluated = recommendations.join(holdout, ["user_id", "tag"], "left").fillna(
        {"is_hit": False}
    )
    boards = append_run(
        evaluated.select("user_id", "rank", "tag", "is_hit"), folder / "boards"
    )

    n_accounts = boards.filter(F.col("rank") == 1).count()

    def compute_hit_rate(hits: DataFrame) -> float | None:
        return (
            hits.select("user_id").distinct().count() / n_accounts
            if n_accounts
            else None
        )

    write_metrics(
        folder,
        "quality",
        accounts=n_accounts,
        hit_rate=compute_hit_rate(boards.filter("is_hit")),
        hit_rate_of_most_popular=compute_hit_rate(
            baseline.join(holdout, ["user_id", "tag"])
        ),
    )
    return boards


def _page_number(position_col: str) -> Column:
    return F.floor(F.col(position_col) / _PAGE_LENGTH)
