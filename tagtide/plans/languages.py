"""Tag usage by language: volumes, distinctive tags, similarity and cross-language spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import hour_start, interval_to_whole_seconds
from tagtide.functions.fractions import fraction_sort_key
from tagtide.functions.tags import has_known_lang, extract_tags
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import join_null_safe
from tagtide.operators.posts import count_tags, explode_tags
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC


def language_usage_rollup(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count posts and tags by hour and language, with subtotals for each and a grand total."""
    # Count each post once: under its first tag, or under a null tag if it has none.
    per_tag = (
        POSTS.read(spark, tables)
        .select(
            hour_start(),
            "lang",
            F.posexplode_outer(extract_tags()).alias("position", "tag"),
        )
        .groupBy("hour_start", "lang", "tag")
        .agg(
            F.count_if(F.zeroifnull("position") == 0).alias("n_posts"),
            F.count_if(F.col("position") == 0).alias("n_tagged"),
            F.count("tag").alias("n_tags"),
        )
    )
    count_columns = ("n_posts", "n_tagged", "n_tags")
    level = F.lit(["hour_lang", "hour", "lang", "all"])[F.grouping_id()]
    return (
        per_tag.cube("hour_start", "lang")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("tag").alias("n_distinct_tags"),
        )
        .select("level", "hour_start", "lang", *count_columns, "n_distinct_tags")
    )


def tag_language_spread(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each multilingual tag's origin language and the lag to its first use per language."""
    first_seen_window = Window.partitionBy("tag").orderBy("first_seen", "lang")
    origin_first_seen = F.first("first_seen").over(first_seen_window)
    return (
        explode_tags(
            POSTS.read(spark, tables).filter(has_known_lang()), "lang", "received_at"
        )
        .groupBy("tag", "lang")
        .agg(F.count("*").alias("cnt"), F.min("received_at").alias("first_seen"))
        .withColumns(
            {
                "reach_order": F.row_number().over(first_seen_window),
                "origin_lang": F.first("lang").over(first_seen_window),
                "lag_seconds": interval_to_whole_seconds(
                    F.col("first_seen") - origin_first_seen
                ),
                "n_langs": F.count("*").over(Window.partitionBy("tag")),
            }
        )
        .filter(F.col("n_langs") > 1)
        .drop("n_langs")
    )


def distinctive_tags_by_lang(
    spark: SparkSession,
    tables: Tables,
    min_count: int = 5,
    size: int = DEFAULT_SPEC.size,
) -> DataFrame:
    """Return each language's top tags by lift: share in the language divided by overall share."""
    counts = checkpointed(count_tags(POSTS.read(spark, tables), "lang"))
    cnt, tag_total = F.col("cnt"), F.col("tag_total")
    candidates = counts.withColumn(
        "tag_total", F.sum(cnt).over(Window.partitionBy("tag"))
    ).filter(cnt >= min_count)
    order = [fraction_sort_key(cnt, tag_total).desc(), *ranking_order()]
    lang_totals = counts.groupBy("lang").agg(F.sum(cnt).alias("lang_total"))
    lift = (cnt / F.col("lang_total")) / (tag_total / counts.agg(F.sum(cnt)).scalar())
    top_tags = top_n_per_group(candidates, ["lang"], order, size)
    return join_null_safe(top_tags, lang_totals, ["lang"]).select(
        "lang", "rank", "tag", cnt, tag_total, lift.alias("lift")
    )


def language_tag_similarity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the cosine similarity of tag counts for each hour and language pair.

    Both self-joins have at most one row per language for each join key, so their fan-out is
    bounded by the number of language codes rather than by feed volume.
    """
    posts = POSTS.read(spark, tables).filter(has_known_lang())
    counts = checkpointed(
        count_tags(posts, hour_start(), "lang").withColumn(
            "cnt", F.col("cnt").cast("double")
        )
    )
    norms = counts.groupBy("hour_start", "lang").agg(
        F.sqrt(F.sum(F.col("cnt") ** 2)).alias("norm")
    )
    pair_keys = ["hour_start", "lang_a", "lang_b"]
    dot_products = (
        _language_pairs(counts, ["hour_start", "tag"], "cnt")
        .groupBy(*pair_keys)
        .agg(
            F.count("*").alias("n_shared"),
            F.sum(F.col("cnt_a") * F.col("cnt_b")).alias("dot"),
        )
    )
    cosine = F.zeroifnull("dot") / (F.col("norm_a") * F.col("norm_b"))
    return (
        _language_pairs(norms, ["hour_start"], "norm")
        .join(dot_products, pair_keys, "left")
        .select(
            *pair_keys,
            F.zeroifnull("n_shared").alias("n_shared"),
            cosine.alias("cosine"),
        )
    )


def _language_pairs(
    df: DataFrame, join_keys: list[str], value_column: str
) -> DataFrame:
    left, right = (
        df.withColumnsRenamed(
            {"lang": f"lang_{side}", value_column: f"{value_column}_{side}"}
        )
        for side in "ab"
    )
    return left.join(right, join_keys).filter(F.col("lang_a") < F.col("lang_b"))
