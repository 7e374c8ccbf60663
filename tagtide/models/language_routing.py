"""Route posts without a usable language code to a language board."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.functions.tags import has_known_lang, tag_count
from tagtide.functions.words import BIAS_FEATURE, metadata_feature, extract_words
from tagtide.operators.frames import checkpointed, repartition_fixed, staged
from tagtide.operators.joins import lookup_join
from tagtide.operators.posts import deduplicate_posts, get_latest_hour
from tagtide.sources.tables import POSTS, Tables
from tagtide.storage.folders import job_folder, write_metrics

# A common word has a weight for nearly every language. Pivot this many languages into the columns
# of one row, so that the scoring join doesn't fan out to a row per post, feature and language.
_BLOCK = 32
_SLOTS = [f"slot_{index}" for index in range(_BLOCK)]


class LanguageRouter(NamedTuple):
    """A naive Bayes model: `languages (block, slot, lang)` and `weights (clue, block, *slots)`."""

    languages: DataFrame
    weights: DataFrame


def language_features() -> Column:
    """Return a post's features: words, their prefixes (a fallback for unseen words) and author."""
    word_features = F.transform(
        extract_words(),
        lambda word: F.array(word, metadata_feature("begins", F.substring(word, 1, 2))),
    )
    non_text_features = F.array(
        F.lit(BIAS_FEATURE), metadata_feature("by", F.col("user_id"))
    )
    return F.array_union(F.flatten(word_features), non_text_features)


def train_router(labelled_posts: DataFrame) -> LanguageRouter:
    """Train weights whose sum over a post's features is each language's log posterior.

    Smoothing is proportional to a language's share of posts. A feature then contributes equally to
    all languages it was never seen with and needs no weight for them, so the model is as sparse as
    the data.
    """
    counts = checkpointed(
        labelled_posts.select("lang", F.explode(language_features()).alias("clue"))
        .groupBy("clue", "lang")
        .agg(F.count("*").alias("n_posts"))
    )
    is_prior = F.col("clue") == BIAS_FEATURE
    lang_index = (
        F.row_number().over(
            Window.partitionBy("clue").orderBy(F.desc("n_posts"), "lang")
        )
        - 1
    )
    languages = counts.filter(is_prior).select(
        F.floor(lang_index / _BLOCK).alias("block"),
        (lang_index % _BLOCK).alias("slot"),
        "lang",
        (F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("clue"))).alias(
            "share"
        ),
    )
    weight = F.when(is_prior, F.log("share")).otherwise(
        F.log1p(F.col("n_posts") / F.col("share"))
    )
    slot_weights = (
        F.max(F.when(F.col("slot") == slot, F.col("weight"))).alias(name)
        for slot, name in enumerate(_SLOTS)
    )
    weighted = lookup_join(counts, languages, ["lang"]).withColumn("weight", weight)
    return LanguageRouter(
        languages.drop("share"), weighted.groupBy("clue", "block").agg(*slot_weights)
    )


def predict_board_language(posts: DataFrame, router: LanguageRouter) -> DataFrame:
    """Predict `board_lang` for each distinct `post_id`, with its posterior as `confidence`."""
    max_score = F.col("best")
    exp_sum = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc + F.zeroifnull(F.exp(score - max_score)),
    )
    features = repartition_fixed(posts, "post_id").select(
        "post_id", F.explode(language_features()).alias("clue")
    )
    predictions = (
        lookup_join(features, router.weights, ["clue"])
        .groupBy("post_id", "block")
        .agg(F.array(*map(F.sum, _SLOTS)).alias("scores"))
        .withColumn(
            "best", F.max(F.array_max("scores")).over(Window.partitionBy("post_id"))
        )
        .withColumn("slot", F.array_position("scores", max_score) - 1)
        .groupBy("post_id")
        .agg(
            F.min(F.when(F.col("slot") >= 0, F.struct("block", "slot"))).alias(
                "winner"
            ),
            (1 / F.sum(exp_sum)).alias("confidence"),
        )
        .select("post_id", "winner.*", "confidence")
    )
    return lookup_join(predictions, router.languages, ["block", "slot"]).select(
        "post_id", F.col("lang").alias("board_lang"), "confidence"
    )


def route_undetermined_posts(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train on labelled posts before the latest hour, and route unlabelled posts that have tags.

    Labelled posts with tags from the latest hour are also routed, as a holdout set (role `check`)
    for measuring accuracy.
    """
    raw_posts = POSTS.read(spark, tables)
    is_before_cutoff = F.col("received_at") < timestamp_ntz_lit(
        get_latest_hour(raw_posts)
    )
    role = (
        F.when(~has_known_lang(), "route")
        .when(is_before_cutoff, "train")
        .otherwise("check")
    )
    posts = staged(
        deduplicate_posts(raw_posts, role.alias("role"), "lang", "user_id", "text")
    )
    model = train_router(posts.filter(F.col("role") == "train"))
    to_route = posts.filter((F.col("role") != "train") & (tag_count() > 0))
    routed = checkpointed(
        to_route.drop("user_id", "text").join(
            predict_board_language(to_route, model), "post_id"
        )
    )

    is_correct = (F.col("board_lang") == F.col("lang")).cast("int")
    holdout = routed.filter(F.col("role") == "check")
    metrics = holdout.agg(
        F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")
    ).first()
    write_metrics(
        job_folder(spark, "language-routing", output), "quality", **metrics.asDict()
    )
    return routed
