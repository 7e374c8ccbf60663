"""Find synonymous tags by comparing their context words.

Each tag is represented by a vector of its significant context words, and tags are compared by cosine
similarity. They needn't share a post, nor a language if they share names and loanwords. Candidate
pairs come from locality-sensitive hashing (LSH), and all pairs in a bucket are compared, in tiles.

All tags on one topic have similar contexts. Synonyms are distinguished by low co-occurrence: authors
pick one of them, whereas tags that are merely related are often used together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import may_contain_tags, extract_tags
from tagtide.functions.words import extract_words
from tagtide.operators.cooccurrence import cooccurring_tag_pairs
from tagtide.operators.frames import (
    checkpointed,
    explode_for_pairing,
    repartition_fixed,
    staged,
)
from tagtide.operators.joins import lookup_join
from tagtide.operators.ranking import top_n_per_group
from tagtide.sources.tables import POSTS, Tables

# Minimum co-occurrence count, lift and log-likelihood ratio for a word to count as significant
# context for a tag.
MIN_TEXTS = 2
MIN_LIFT = 3
MIN_SIGNIFICANCE = 5

# Number of words sampled from each tag's vector. Tags that sample the same word share a bucket.
MINHASH_SAMPLES = 32
# A bucket is divided into parts of about this many tags. A tile compares two parts.
PART_TAGS = 256

# A pair's score is halved when the sets of texts containing each tag have this Jaccard similarity.
HALVING_OVERLAP = 0.05

_TILE = ("bucket", "left", "right")
_MATRIX_COLUMNS = 4096


def distinct_original_texts(posts: DataFrame) -> DataFrame:
    """Extract `tags` and `words` per distinct text. Reposts and duplicates add no information."""
    originals = posts.filter(
        F.col("repost_of_id").isNull() & may_contain_tags()
    ).select("text")
    return checkpointed(
        repartition_fixed(originals.distinct(), "text").select(
            F.monotonically_increasing_id().alias("set_id"),
            F.lit(1).alias("n_posts"),
            F.array_distinct(extract_tags()).alias("tags"),
            extract_words().alias("words"),
        )
    )


def significant_context_words(texts: DataFrame) -> DataFrame:
    """Return `(tag, word, weight)` for words that co-occur with a tag significantly above chance."""
    tag = F.explode("tags").alias("tag")
    word = F.explode("words").alias("word")

    def count_frequent(df: DataFrame, count_col: str) -> DataFrame:
        counts = df.groupBy(*df.columns).agg(F.count("*").alias(count_col))
        return counts.filter(F.col(count_col) >= MIN_TEXTS)

    observed = F.col("n_together")
    expected = F.col("n_texts") * (F.col("word_texts") / texts.count())
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    pairs = explode_for_pairing(texts, "words", "word", "tags").select(tag, "word")
    return (
        count_frequent(pairs, "n_together")
        .transform(lookup_join, count_frequent(texts.select(tag), "n_texts"), ["tag"])
        .transform(
            lookup_join, count_frequent(texts.select(word), "word_texts"), ["word"]
        )
        .filter(
            (observed >= MIN_LIFT * expected)
            & (log_likelihood_ratio >= MIN_SIGNIFICANCE)
        )
        .select("tag", "word", F.sqrt(log_likelihood_ratio).alias("weight"))
    )


def tag_vectors(context: DataFrame) -> DataFrame:
    """Build each tag's `vector` of `(word, weight)` and its LSH `buckets`, the sampled word hashes.

    Sampling uses weighted MinHash, so the more similar two vectors are, the more likely they are to
    sample the same word.
    """
    weight = F.col("weight")
    word_hash = F.xxhash64("word")
    uniforms = (
        F.xxhash64(word_hash, F.lit(seed)) / 2.0**64 + 0.5
        for seed in range(MINHASH_SAMPLES)
    )
    minhashes = F.array(
        *(F.min_by(word_hash, -F.log(uniform) / weight**2) for uniform in uniforms)
    )
    vector = F.sort_array(F.collect_list(F.struct(word_hash.alias("word"), weight)))
    return context.groupBy("tag").agg(
        vector.alias("vector"), F.array_distinct(minhashes).alias("buckets")
    )


def top_matches_by_tile(
    vectors: DataFrame, cooccurrences: DataFrame, size: int, min_score: float
) -> DataFrame:
    """Score all pairs in each bucket, and return each tag's top `size` matches per tile.

    Each tile receives the `cooccurring_tag_pairs` rows for its tags, so it ranks by the final score
    and never drops a match that belongs in the overall top `size`.
    """

    def assign_part(tag_col: str) -> Column:
        return F.pmod(F.xxhash64(tag_col), F.col("parts"))

    def tile_keys(part_a: Column, part_b: Column) -> list[Column | str]:
        return [
            "bucket",
            F.least(part_a, part_b).alias("left"),
            F.greatest(part_a, part_b).alias("right"),
        ]

    def score_tile(members: pa.Table, pairs: pa.Table) -> pa.Table:
        return _top_matches_in_tile(members, pairs, size, min_score)

    entries = vectors.select("tag", "vector", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    part_counts = staged(
        shared_buckets.select(
            "bucket", F.ceil(F.col("count") / PART_TAGS).alias("parts")
        )
    )
    members = (
        lookup_join(entries, part_counts, ["bucket"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            *tile_keys(assign_part("tag"), F.col("other")),
            assign_part("tag").alias("part"),
            "tag",
            "vector",
        )
    )
    buckets = vectors.select("tag", "buckets")
    pairs = (
        cooccurrences.join(buckets.toDF("a", "of_a"), "a")
        .join(buckets.toDF("b", "of_b"), "b")
        .select(
            *cooccurrences.columns,
            F.explode(F.array_intersect("of_a", "of_b")).alias("bucket"),
        )
        .transform(lookup_join, part_counts, ["bucket"])
        .select(*tile_keys(assign_part("a"), assign_part("b")), *cooccurrences.columns)
    )
    tiles = (
        repartition_fixed(members, *_TILE)
        .groupBy(*_TILE)
        .cogroup(repartition_fixed(pairs, *_TILE).groupBy(*_TILE))
    )
    schema = (
        "tag string, similar_tag string, score double, cosine double, n_together bigint"
    )
    return tiles.applyInArrow(score_tile, schema)


def similar_tags_by_context(
    spark: SparkSession, tables: Tables, size: int = 5, min_score: float = 0.1
) -> DataFrame:
    """Return each tag's likely synonyms: tags with a similar context that rarely co-occur with it.

    `cosine` is the similarity of their context vectors, and `score` is that value penalised for the
    `n_together` texts that contain both tags.
    """
    texts = distinct_original_texts(POSTS.read(spark, tables))
    vectors = staged(tag_vectors(staged(significant_context_words(texts))))
    scored = (
        top_matches_by_tile(
            vectors, staged(cooccurring_tag_pairs(texts, min_posts=1)), size, min_score
        )
        .groupBy("tag", "similar_tag")
        .agg(*(F.max(name).alias(name) for name in ("score", "cosine", "n_together")))
    )
    ranked = top_n_per_group(scored, ["tag"], [F.desc("score"), "similar_tag"], size)
    return ranked.select("tag", "rank", "similar_tag", "score", "cosine", "n_together")


def _top_matches_in_tile(
    members: pa.Table, cooccurrences: pa.Table, size: int, min_score: float
) -> pa.Table:
    """Return each tag's top matches in the tile's other part, breaking ties by tag name."""
    members = members.sort_by("tag")
    tags = members["tag"].combine_chunks()
    parts = members["part"].to_numpy()
    cosines = _cosine_similarities(members["vector"].combine_chunks()).round(9)
    scores = cosines.copy()
    pair_counts = np.zeros(cosines.shape, np.int64)
    if len(cooccurrences):
        a, b = (pc.index_in(cooccurrences[name], tags).to_numpy() for name in "ab")
        pair_counts[a, b] = pair_counts[b, a] = cooccurrences["n_together"].to_numpy()
        jaccard = pair_counts[a, b] / cooccurrences["n_either"].to_numpy()
        scores[a, b] = scores[b, a] = cosines[a, b] / (1 + jaccard / HALVING_OVERLAP)
    np.fill_diagonal(scores, -np.inf)
    if members["left"][0] != members["right"][0]:
        scores[parts[:, None] == parts] = -np.inf

    rows = np.arange(len(tags))
    remaining = scores.copy()
    for _ in range(min(size, len(tags))):
        remaining[rows, remaining.argmax(axis=1)] = -np.inf
    top_idx = np.nonzero(np.isinf(remaining) & (scores >= min_score))
    columns = [
        tags.take(top_idx[0]),
        tags.take(top_idx[1]),
        scores[top_idx],
        cosines[top_idx],
        pair_counts[top_idx],
    ]
    return pa.table(columns, ["tag", "similar_tag", "score", "cosine", "n_together"])


def _cosine_similarities(vectors: pa.ListArray) -> np.ndarray:
    """Compute pairwise cosine similarities in chunks of words. The diagonal is not meaningful."""
    words, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    row_idx = pc.list_parent_indices(vectors).to_numpy()
    weights = weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
    _, word_ids, word_counts = np.unique(words, return_inverse=True, return_counts=True)
    is_shared = word_counts > 1
    col_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[word_ids]
    cosines = np.zeros((len(vectors), len(vectors)))
    for start in range(0, is_shared.sum(), _MATRIX_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + _MATRIX_COLUMNS)
        matrix = np.zeros((len(vectors), col_idx[in_chunk].max() - start + 1))
        matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = weights[in_chunk]
        cosines += matrix @ matrix.T
    return cosines
