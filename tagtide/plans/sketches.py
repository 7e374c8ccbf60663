"""Bounded-memory estimates: top tags, reach, audience overlap, arrival delay and sampled boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import hour_start, interval_to_seconds
from tagtide.operators.frames import checkpointed, repartition_fixed
from tagtide.operators.joins import join_null_safe, lookup_join
from tagtide.operators.posts import count_tags, explode_tags
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC
from tagtide.storage.folders import Folder, job_folder
from tagtide.storage.partitions import HourlyTable

# Distinct-count sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
# The rank error of a quantile is at most 1/QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1_000

REACH_SKETCHES_SCHEMA = (
    "tag string, hour_start timestamp_ntz, cnt bigint, authors binary"
)


def approx_top_tags_by_lang(
    spark: SparkSession, tables: Tables, size: int = DEFAULT_SPEC.size
) -> DataFrame:
    """Return the top tags per language and hour, in bounded memory regardless of tag cardinality.

    The aggregation can spill to disk, and each task emits only its top `size` tags per group.
    No sketch is needed, so `est_cnt` is exact.
    """
    keys = ["hour_start", "lang"]
    counts = count_tags(POSTS.read(spark, tables), hour_start(), "lang")
    totals = counts.groupBy(*keys).agg(F.sum("cnt").alias("n_tags"))
    ranked = join_null_safe(
        top_n_per_group(counts, keys, ranking_order(), size), totals, keys
    )
    return ranked.select(*keys, "rank", "tag", F.col("cnt").alias("est_cnt"), "n_tags")


def write_reach_sketches(posts: DataFrame, folder: Folder) -> HourlyTable:
    """Write a HyperLogLog sketch of the distinct authors per tag and hour."""
    table = HourlyTable(folder, REACH_SKETCHES_SCHEMA, "hour_start")
    table.replace(
        explode_tags(posts, hour_start(), "user_id")
        .groupBy("tag", "hour_start")
        .agg(
            F.count("*").alias("cnt"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("authors"),
        )
    )
    return table


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per tag by merging hourly sketches, such as `table.read(hours)`."""
    return sketches.groupBy("tag").agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("est_authors")
    )


def approx_tag_reach(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Estimate hourly and cumulative distinct authors per tag, using only the stored sketches."""
    folder = job_folder(spark, "tag-reach", output)
    running_sketch = F.hll_union_agg("authors").over(
        Window.partitionBy("tag").orderBy("hour_start")
    )
    return (
        write_reach_sketches(POSTS.read(spark, tables), folder)
        .read()
        .select(
            "tag",
            "hour_start",
            "cnt",
            F.hll_sketch_estimate("authors").alias("est_authors"),
            F.hll_sketch_estimate(running_sketch).alias("est_authors_so_far"),
        )
    )


def approx_tag_audience_overlap(
    spark: SparkSession, tables: Tables, tags: int = 100
) -> DataFrame:
    """Estimate the Jaccard similarity between the audiences of each pair of top tags.

    Each audience is reduced to a fixed-size theta sketch, and only those sketches are compared.
    """
    posts = POSTS.read(spark, tables)
    top_tags = top_n_per_group(count_tags(posts), (), ranking_order(), tags).drop("cnt")
    sketches = checkpointed(
        lookup_join(explode_tags(posts, "user_id"), top_tags, ["tag"])
        .groupBy("rank", "tag")
        .agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("audience"))
    )
    pairs = repartition_fixed(sketches.filter(F.col("rank") > 1), "rank").withColumn(
        "other_rank", F.explode(F.sequence(F.lit(1), F.col("rank") - 1))
    )
    other_sketches = sketches.toDF("other_rank", "other_tag", "other_audience")
    n_intersection = F.theta_sketch_estimate(
        F.theta_intersection("audience", "other_audience")
    )
    n_union = (
        F.theta_sketch_estimate("audience")
        + F.theta_sketch_estimate("other_audience")
        - n_intersection
    )
    return lookup_join(pairs, other_sketches, ["other_rank"]).select(
        F.least("tag", "other_tag").alias("tag_a"),
        F.greatest("tag", "other_tag").alias("tag_b"),
        F.least(n_intersection / n_union, F.lit(1.0)).alias("est_jaccard"),
    )


def approx_arrival_delay_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate quantiles of the creation-to-arrival delay in seconds, per hour and language."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    delay = F.col("received_at") - F.col("created_at")
    summary = (
        POSTS.read(spark, tables)
        .select(hour_start(), "lang", delay.alias("delay"))
        .groupBy("hour_start", "lang")
        .agg(
            F.count("*").alias("n_posts"),
            F.percentile_approx(
                "delay", list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("at"),
            F.max("delay").alias("longest"),
        )
    )
    return summary.select(
        "hour_start",
        "lang",
        "n_posts",
        *(
            interval_to_seconds(F.col("at")[index]).alias(name)
            for index, name in enumerate(quantiles)
        ),
        interval_to_seconds(F.col("longest")).alias("max_delay"),
    )


def sampled_hourly_boards(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    one_in: int = 10,
    size: int = DEFAULT_SPEC.size,
) -> DataFrame:
    """Store a sample of the posts and estimate each hour's global board from it.

    Sampling hashes `post_id`, so it is deterministic and keeps every delivery of a sampled post.
    """
    normalized_hash = F.xxhash64("post_id") / 2.0**64 + 0.5
    sample = HourlyTable(
        job_folder(spark, "sampled-posts", output), POSTS.schema, "received_at"
    )
    sample.replace(POSTS.read(spark, tables).filter(normalized_hash < 1 / one_in))
    ranked = top_n_per_group(
        count_tags(sample.read(), hour_start()), ["hour_start"], ranking_order(), size
    )
    return ranked.select(
        "hour_start", "rank", "tag", (F.col("cnt") * one_in).alias("est_cnt")
    )
