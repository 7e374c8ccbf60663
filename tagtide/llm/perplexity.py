"""Classify document quality by perplexity under per-language models trained on trusted text.

A model gives its own training data artificially low perplexity. To avoid this leakage, texts are
split into two folds by hash, and each fold is scored by the model trained on the other fold's
trusted text. Every trusted document is therefore used for both training and threshold calibration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm import kneser_ney
from tagtide.llm.rows import (
    pack_passthrough,
    collect_at_most,
    or_empty,
    unpack_passthrough,
)
from tagtide.operators.frames import staged
from tagtide.operators.joins import choose_join_strategy

MAX_LANGUAGES = 2_000
# Short texts have noisy scores, so smooth each with this many pseudo-words of median perplexity.
SMOOTHING_WORDS = 10
_BYTES_PER_WORD = 6


def score_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    margin: float = 1.5,
    min_trusted: int = 5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score documents `(doc_id, lang, text)` with models trained on those listed in `trusted`.

    Returns the `perplexity` of the full text, a version `smoothed` towards the language's median,
    and `kept`, which is false if `smoothed` exceeds the language's `threshold`. The threshold is
    `margin` times the `quantile` of the trusted documents' perplexities.

    Null is treated as a separate language. A language with fewer than `min_trusted` trusted
    documents has no threshold, and its documents are kept. Null, empty and blank texts have no
    perplexity and are not kept. Trusted documents are matched on `doc_id`, so a null id is never
    trusted. Duplicate rows get the same result and are counted individually.
    """
    trusted = staged(
        trusted.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
    )
    has_words = or_empty("text").rlike(r"[^\x20\x09-\x0D]")
    join_key = F.xxhash64("doc_id", "lang", F.isnull("lang"), "text").alias("key")
    num_bytes = F.when(has_words, F.octet_length("text")).alias("bytes")
    doc_stats = staged(
        docs.select(pack_passthrough(keep), "doc_id", "lang", join_key, num_bytes).join(
            trusted, "doc_id", "left"
        )
    )
    totals = doc_stats.groupBy("lang").agg(
        F.sum("bytes").alias("bytes"), F.bool_or("is_trusted")
    )
    lang_stats = collect_at_most(totals, MAX_LANGUAGES, "languages")
    languages = sorted(
        lang for lang, _, is_trusted in lang_stats if is_trusted and lang is not None
    )

    lang_index = _language_index(F.col("lang"), languages)
    fold = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    texts = docs.select("doc_id", "lang", "text").filter(
        has_words & lang_index.isNotNull()
    )
    training_texts = choose_join_strategy(trusted)(
        texts, trusted, ["doc_id"], "left_semi"
    )
    models = kneser_ney.train(
        training_texts.select((2 * lang_index + fold).alias("model"), "text"),
        2 * (len(languages) + 1),
    )
    scores = kneser_ney.log_perplexities(
        texts.select(join_key, (2 * lang_index + 1 - fold).alias("model"), "text"),
        models,
        sum(row.bytes or 0 for row in lang_stats) / _BYTES_PER_WORD,
    )
    scored = staged(
        doc_stats.join(staged(scores), "key", "left").withColumn("language", lang_index)
    )

    # Compute quantiles from a histogram so that no task has to hold all documents of a language.
    thresholds = (
        scored.filter(F.col("is_trusted") & F.isnotnull("log_perplexity"))
        .groupBy("language", F.round("log_perplexity", 3).alias("level"))
        .count()
        .groupBy("language")
        .agg(
            F.percentile("level", quantile, F.col("count")).alias("level"),
            F.percentile("level", 0.5, F.col("count")).alias("median"),
            F.sum("count").alias("n_trusted"),
        )
        .filter(F.col("n_trusted") >= min_trusted)
        .select("language", "median", (margin * F.exp("level")).alias("threshold"))
    )
    doc_weight = F.col("tokens") / (F.col("tokens") + SMOOTHING_WORDS)
    smoothed = doc_weight * F.col("log_perplexity") + (1 - doc_weight) * F.col("median")
    exceeds_threshold = F.coalesce(F.col("smoothed") > F.col("threshold"), F.lit(False))
    classified = (
        scored.join(F.broadcast(thresholds), "language", "left")
        .withColumns(
            {"perplexity": F.exp("log_perplexity"), "smoothed": F.exp(smoothed)}
        )
        .withColumn("kept", F.isnotnull("bytes") & ~exceeds_threshold)
    )
    return unpack_passthrough(classified, "perplexity", "smoothed", "threshold", "kept")


def _language_index(lang: Column, languages: list[str]) -> Column:
    """Return the 1-based index of `lang` in `languages`, 0 if it is null, or null if unlisted."""
    position = F.array_position(F.lit(languages).cast("array<string>"), lang)
    return F.when(lang.isNull(), 0).when(position > 0, position).cast("int")
