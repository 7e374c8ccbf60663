"""Word trigram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Multiple models, such as one per language, are trained and applied together. All unigrams, bigrams
and trigrams are stored in shards, without pruning. A text is scored by shuffling its trigrams to
the shards and summing the partial scores.

Lookups are independent of each other, because the recursion factorises into a product:

    P(w | u v) = P(w) * backoff(v) * gain(v w) * backoff(u v) * gain(u v w)
    gain(v w) = P(w | v) / (backoff(v) * P(w))
    gain(u v w) = 1 + ratio(u v w) / P(w | v)

The ratio is the trigram's discounted count divided by the total discount mass of the context `u v`.
Gains and backoff weights are 1 for unseen n-grams. The shard of a bigram `v w` returns both gains
and the probability of `w`, and pre-applies the backoff weights of `w` and `v w` for the next word.
All of these are available locally, because bigrams are sharded by their last rare word and common
words are broadcast to every task.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import shards
from tagtide.llm.blocks import Batches, split_into_blocks, run_starts
from tagtide.llm.shards import (
    Columns,
    HashIndex,
    distinct,
    hash_entries,
    shard_of,
    totals,
)
from tagtide.llm.word_numbers import (
    BOUNDARY,
    WordIdMapping,
    is_short_id,
    build_word_ids,
)
from tagtide.operators.frames import scratch, staged, union_all
from tagtide.session import temporary_conf

# Score against a quarter of the shards at a time, reducing peak shuffle disk usage fourfold.
WAVES = 4
_TRAINING_WAVES = 2
_MIN_SHARDS = 6 * WAVES
_TRAINED_WORDS_PER_SHARD = 1_000_000
_SCORED_WORDS_PER_TASK = 32_000_000
_BLOCK_BYTES = 4 << 20
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Chunk types are identified by their column count.
_WORD_COLUMNS = 5
_REQUEST_COLUMNS = 6
_PAIR_COLUMNS = 8
# Sentinel shard id for chunks of common words.
_ALL_SHARDS = -1
# Discount estimation needs counts of counts up to 4. Higher counts share one bucket.
_COUNT_CLASSES = 6
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class _BigramStats(NamedTuple):
    """A shard's bigrams `v w`, each with `n_trigrams` consecutive entries in `u` and `ratios`.

    `counts` holds continuation counts (distinct preceding words), or raw counts at a text's start.
    """

    model: np.ndarray
    v: np.ndarray
    w: np.ndarray
    counts: np.ndarray
    log_backoffs: np.ndarray
    n_trigrams: np.ndarray
    u: np.ndarray
    ratios: np.ndarray


class _WordStats(NamedTuple):
    """Per-word continuation `counts`, and count `totals` of the bigrams starting with the word."""

    model: np.ndarray
    word: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray

    def at_home_in(self, shard: int, n_shards: int) -> _WordStats:
        """Filter out words that were replicated to this shard only because its bigrams use them."""
        is_owned = is_short_id(self.word) | (
            shard_of([self.model, self.word], n_shards) == shard
        )
        return _WordStats(*(column[is_owned] for column in self))


@dataclass(frozen=True)
class Unigrams:
    """Per-model unigram `discounts`, `total` count and `unknown` word probability."""

    discounts: np.ndarray
    total: np.ndarray
    unknown: np.ndarray

    def chances(self, words: _WordStats) -> np.ndarray:
        discounted = words.counts - _lookup_discounts(
            self.discounts, words.model, words.counts
        )
        return discounted / self.total[words.model] + self.unknown[words.model]

    def factors(self, words: _WordStats) -> np.ndarray:
        """Return each word's log probability contribution, relative to an unknown word."""
        return _to_micronats(
            np.log(self.chances(words) * words.backoffs / self.unknown[words.model])
        )


@dataclass(frozen=True)
class ModelSummary:
    """Statistics broadcast to every task. `common` is one chunk of `_WordStats` with short ids."""

    pair_discounts: np.ndarray
    unigrams: Unigrams
    offsets: np.ndarray
    common: pa.RecordBatch


@dataclass(frozen=True)
class TrigramModels:
    """`table` holds the chunks of all shards, and `shares` each shard's fraction of training words.

    The two broadcasts hold per-model statistics and entries for at most `SHORT_IN_ALL` words.
    """

    numbering: Broadcast[WordIdMapping]
    summary: Broadcast[ModelSummary]
    table: DataFrame
    shares: np.ndarray


def train(texts: DataFrame, n_models: int) -> TrigramModels:
    """Train trigram models on every word of the texts `(model, text)`. Model ids start at 0."""
    spark = texts.sparkSession
    with _low_resource_conf(spark), scratch(spark) as materialise:
        id_mapping, n_words = build_word_ids(texts, n_models)
        word_ids = spark.sparkContext.broadcast(id_mapping)
        n_shards = max(_MIN_SHARDS, math.ceil(n_words / _TRAINED_WORDS_PER_SHARD))
        counted = _shard_trigrams_by_context(texts, word_ids, n_shards)
        loads, trigram_discounts = _compute_trigram_stats(counted, n_models, n_shards)
        bigrams = union_all(
            map(
                materialise, _shard_by_last_bigram(counted, trigram_discounts, n_shards)
            )
        )
        counts_of_counts = shards.sum_vectors(
            bigrams,
            lambda _, *columns: _count_classes(
                columns[0], _BigramStats(*columns).counts, n_models
            ),
            n_models * _COUNT_CLASSES,
        )
        bigram_discounts = discounts(counts_of_counts.reshape(n_models, -1))
        words = materialise(_aggregate_word_stats(bigrams, bigram_discounts, n_shards))
        summary = _summarise(words, bigram_discounts, id_mapping.offsets(), n_shards)
    table = bigrams.union(words)
    shares = loads / max(loads.sum(), 1)
    return TrigramModels(word_ids, spark.sparkContext.broadcast(summary), table, shares)


def log_perplexities(
    texts: DataFrame, models: TrigramModels, n_words: float
) -> DataFrame:
    """Return `(key, log_perplexity, tokens)` for texts `(key, model, text)`.

    End of text counts as a token. Trigrams can't distinguish a doubled word from endless
    repetition, so a third consecutive occurrence is scored as unknown. Rows with the same key are
    aggregated. `n_words` is an estimate of the total word count, used to size tasks.
    """
    with _low_resource_conf(texts.sparkSession):
        scores = [
            staged(_sum_scores(_score_wave(texts, models, n_words, wave)))
            for wave in range(WAVES)
        ]
    mean = F.col("micronats") / F.col("tokens") / 1e6
    return _sum_scores(union_all(scores)).select(
        "key", mean.alias("log_perplexity"), "tokens"
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate each model's discounts for counts of 0, 1, 2, and 3 or more.

    Falls back to fixed discounts when there are too few n-grams for a valid estimate.
    """
    n = counts_of_counts.astype(float)
    k = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        estimates = (
            k
            - (k + 1)
            * (n[:, [1]] / (n[:, [1]] + 2 * n[:, [2]]))
            * n[:, k + 1]
            / n[:, k]
        )
    is_valid = ((estimates > 0) & (estimates < k)).all(axis=1, keepdims=True)
    return np.pad(np.where(is_valid, estimates, _FALLBACK_DISCOUNTS), ((0, 0), (1, 0)))


@contextmanager
def _low_resource_conf(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each job and limit Arrow batches to one block."""
    # A batch includes the row that takes it over the limit, so leave headroom in the block.
    batch_bytes = str(_BLOCK_BYTES * 15 // 16)
    with temporary_conf(spark, _DROP_SHUFFLE_FILES, "true"), temporary_conf(
        spark, _BATCH_BYTES, batch_bytes
    ):
        yield


def _count_classes(model: np.ndarray, counts: np.ndarray, n_models: int) -> np.ndarray:
    buckets = model * _COUNT_CLASSES + np.minimum(counts, _COUNT_CLASSES - 1)
    return np.bincount(buckets, minlength=n_models * _COUNT_CLASSES).reshape(
        n_models, -1
    )


def _lookup_discounts(
    discount_table: np.ndarray, model: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return discount_table[model, np.minimum(counts, 3)]


def _to_micronats(log_values: np.ndarray) -> np.ndarray:
    """Convert nats to fixed-point integers so that sums don't depend on evaluation order."""
    return np.rint(log_values * 1e6).astype(np.int32)


def _append_zero(factors: np.ndarray) -> np.ndarray:
    return np.pad(factors, (0, 1))


def _bigram_shard(
    model: np.ndarray, v: np.ndarray, w: np.ndarray, n_shards: int
) -> np.ndarray:
    """Return each bigram's shard, keyed by its last rare word, or both words if neither is rare."""
    rare_word = np.where(is_short_id(w), v, w)
    return shard_of(
        [model, np.where(is_short_id(rare_word), v << 16 | w, rare_word)], n_shards
    )


def _shard_trigrams_by_context(
    texts: DataFrame, word_ids: Broadcast[WordIdMapping], n_shards: int
) -> DataFrame:
    """Return trigrams `(model, u, v, w, count)` sharded by context `u v`, one chunk per shard."""

    def count_trigrams(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            trigrams, group_ids = distinct(
                shards.concat_chunks(word_ids.value.trigrams(block))[1:]
            )
            shard_ids = _bigram_shard(*trigrams[:3], n_shards)
            yield shards.pack_batch(
                shards.split_by_shard(shard_ids, *trigrams, totals(group_ids))
            )

    # Rebalancing splits shards skewed by a hot bigram. The second stage merges the partial counts.
    pieces = texts.mapInArrow(count_trigrams, shards.CHUNK_SCHEMA).hint(
        "rebalance", "shard"
    )
    partials = shards.map_shards(pieces, _merge_counts)
    return staged(
        shards.map_shards(partials.repartitionById(n_shards, "shard"), _merge_counts)
    )


def _merge_counts(
    shard: int, pieces: Iterator[Columns]
) -> Iterable[tuple[int, Columns]]:
    def merge_chunks(chunks: list[Columns]) -> Columns:
        if len(chunks) == 1:
            return chunks[0]
        *trigrams, counts = shards.concat_chunks(chunks)
        trigrams, group_ids = distinct(trigrams)
        return [*trigrams, totals(group_ids, counts)]

    buffer, n_unmerged = [], 0
    for chunk in pieces:
        buffer.append(chunk)
        n_unmerged += len(chunk[0])
        if n_unmerged > _TRAINED_WORDS_PER_SHARD:
            buffer, n_unmerged = [merge_chunks(buffer)], 0
    return [(shard, merge_chunks(buffer))]


def _compute_trigram_stats(counted: DataFrame, n_models: int, n_shards: int) -> Columns:
    """Return each shard's lookup load on the training corpus, and the trigram discounts."""

    def compute_stats(_: int, *columns: np.ndarray) -> np.ndarray:
        model, _, v, w, counts = columns
        loads = np.bincount(_bigram_shard(model, v, w, n_shards), counts, n_shards)
        return np.append(loads, _count_classes(model, counts, n_models))

    stats = shards.sum_vectors(
        counted, compute_stats, n_shards + n_models * _COUNT_CLASSES
    )
    return [stats[:n_shards], discounts(stats[n_shards:].reshape(n_models, -1))]


def _shard_by_last_bigram(
    counted: DataFrame, discount_table: np.ndarray, n_shards: int
) -> list[DataFrame]:
    """Discount the trigrams and reshard them by `v w` as `_BigramStats`, one DataFrame per wave."""

    def apply_discounts(
        shard: int, pieces: Iterator[Columns]
    ) -> Iterator[tuple[int, Columns]]:
        model, u, v, w, counts = next(pieces)
        discount = _lookup_discounts(discount_table, model, counts)
        contexts, group_ids = distinct([model, u, v])
        discount_mass = np.bincount(group_ids, discount)
        # A text's first word has only the boundary as context, so it uses the bigram model alone.
        ratios = np.float32(
            (v != BOUNDARY) * (counts - discount) / discount_mass[group_ids]
        )
        yield from shards.split_by_shard(
            _bigram_shard(model, v, w, n_shards), model, v, w, u, counts, ratios
        )
        # Encode each bigram's log backoff weight as a trigram row with a count of 0.
        backoffs = np.float32(
            (contexts[2] != BOUNDARY)
            * np.log(discount_mass / totals(group_ids, counts))
        )
        zeros = np.zeros(len(discount_mass), np.uint8)
        yield shard, [*contexts, zeros, zeros, backoffs]

    def shuffle_wave(wave: int) -> DataFrame:
        def emit_wave(
            shard: int, pieces: Iterator[Columns]
        ) -> Iterator[tuple[int, Columns]]:
            return (
                chunk
                for chunk in apply_discounts(shard, pieces)
                if chunk[0] % _TRAINING_WAVES == wave
            )

        n_partitions = math.ceil(n_shards / _TRAINING_WAVES)
        partition_id = (F.col("shard") / _TRAINING_WAVES).cast("int")
        return shards.map_shards(counted, emit_wave).repartitionById(
            n_partitions, partition_id
        )

    return [
        shards.map_shards(shuffle_wave(wave), _merge_bigrams)
        for wave in range(_TRAINING_WAVES)
    ]


def _merge_bigrams(
    shard: int, pieces: Iterator[Columns]
) -> Iterable[tuple[int, Columns]]:
    model, v, w, u, counts, values = shards.concat_chunks(pieces)
    bigrams, group_ids = distinct([model, v, w])
    is_trigram = counts > 0
    adjusted_counts = totals(group_ids, np.where(v == BOUNDARY, counts, is_trigram))
    backoffs = np.float32(np.bincount(group_ids, values * ~is_trigram))
    order = np.flatnonzero(is_trigram)[np.argsort(group_ids[is_trigram])]
    trigrams = [totals(group_ids, is_trigram), u[order], values[order]]
    return [(shard, [*bigrams, adjusted_counts, backoffs, *trigrams])]


def _aggregate_word_stats(
    bigrams: DataFrame, bigram_discounts: np.ndarray, n_shards: int
) -> DataFrame:
    """Aggregate `_WordStats` by owning shard and replicate rare words to shards that use them."""

    def compute_partials(
        shard: int, pieces: Iterator[Columns]
    ) -> Iterator[tuple[int, Columns]]:
        stats = _BigramStats(*next(pieces))
        words, group_ids = distinct(
            [np.tile(stats.model, 2), np.append(stats.v, stats.w)]
        )
        (v_idx, w_idx), size = np.split(group_ids, 2), len(words[0])
        partials = [
            np.bincount(w_idx[stats.counts > 0], minlength=size),
            np.bincount(v_idx, stats.counts, size).astype(np.int64),
            *(
                np.bincount(v_idx[np.minimum(stats.counts, 3) == k], None, size)
                for k in (1, 2, 3)
            ),
        ]
        return shards.split_by_shard(
            shard_of(words, n_shards), *words, np.full(size, shard), *partials
        )

    def merge_partials(
        shard: int, pieces: Iterator[Columns]
    ) -> Iterator[tuple[int, Columns]]:
        model, word, sources, counts, context_totals, *successor_counts = (
            shards.concat_chunks(pieces)
        )
        (model, word), group_ids = distinct([model, word])
        discount_mass = sum(
            totals(group_ids, successor_counts[k - 1]) * bigram_discounts[model, k]
            for k in (1, 2, 3)
        )
        context_totals = totals(group_ids, context_totals)
        words = [
            model,
            word,
            totals(group_ids, counts),
            context_totals,
            np.float32(discount_mass / context_totals),
        ]
        yield _ALL_SHARDS, [column[is_short_id(word)] for column in words]
        yield shard, [column[~is_short_id(word)] for column in words]
        is_replica = (sources != shard) & ~is_short_id(word)[group_ids]
        yield from shards.split_by_shard(
            sources[is_replica], *(column[group_ids[is_replica]] for column in words)
        )

    partial_stats = shards.map_shards(bigrams, compute_partials).repartitionById(
        n_shards, "shard"
    )
    return shards.map_shards(partial_stats, merge_partials)


def _summarise(
    words: DataFrame, bigram_discounts: np.ndarray, offsets: np.ndarray, n_shards: int
) -> ModelSummary:
    n_models = len(bigram_discounts)

    def compute_stats(shard: int, *columns: np.ndarray) -> np.ndarray:
        owned_words = _WordStats(*columns).at_home_in(shard, n_shards)
        total = np.bincount(owned_words.model, owned_words.counts, n_models)
        return np.append(
            total, _count_classes(owned_words.model, owned_words.counts, n_models)
        )

    stats = shards.sum_vectors(words, compute_stats, n_models * (1 + _COUNT_CLASSES))
    total = np.maximum(stats[:n_models], 1)
    counts_of_counts = stats[n_models:].reshape(n_models, -1)
    discount_table = discounts(counts_of_counts)
    n_words = counts_of_counts.sum(axis=1)
    discount_mass = (
        counts_of_counts * discount_table[:, np.minimum(np.arange(_COUNT_CLASSES), 3)]
    ).sum(axis=1)
    # With no training text, a model's vocabulary is just the end-of-text and unknown tokens.
    unigrams = Unigrams(
        discount_table,
        total,
        np.where(n_words > 0, discount_mass / total / (n_words + 1), 0.5),
    )

    batches = words.filter(F.col("shard") == _ALL_SHARDS).toArrow().to_batches()
    common = shards.concat_chunks(chunk for _, chunk in shards.unpack_batches(batches))
    return ModelSummary(
        bigram_discounts, unigrams, offsets, shards.pack_batch([(_ALL_SHARDS, common)])
    )


def _score_wave(
    texts: DataFrame, models: TrigramModels, n_words: float, wave: int
) -> DataFrame:
    """Join the texts' trigrams with one wave of shards, returning partial sums by text and shard.

    To handle skew, each shard is replicated across tasks in proportion to its share of the words.
    """
    word_ids = models.numbering
    summary = models.summary
    n_shards = len(models.shares)
    in_wave = np.arange(n_shards) % WAVES == wave
    n_replicas = in_wave * (
        1 + models.shares * n_words // _SCORED_WORDS_PER_TASK
    ).astype(int)
    replica_offsets = np.cumsum(n_replicas) - n_replicas

    def build_requests(batches: Batches) -> Batches:
        # Seed by partition id so a retried task picks the same replicas, regardless of row order.
        salt = random.Random(TaskContext.get().partitionId()).getrandbits(31)
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            yield shards.pack_batch(
                (replica_offsets[shard] + salt % n_replicas[shard], columns)
                for shard, columns in _build_lookup_requests(
                    block, word_ids.value, in_wave
                )
            )

    def score_requests(batches: Batches) -> Batches:
        for _, replica_chunks in groupby(shards.unpack_batches(batches), itemgetter(0)):
            model_chunks, shard = [], None
            for _, columns in replica_chunks:
                if len(columns) != _REQUEST_COLUMNS:
                    model_chunks.append(columns)
                    continue
                shard = shard or _Shard(model_chunks, summary.value)
                yield shard.answer(*columns)

    spark = texts.sparkSession
    shard_ids = np.repeat(np.arange(n_shards, dtype=np.int32), n_replicas)
    replicas = pa.table(
        {"shard": shard_ids, "lane": np.arange(len(shard_ids), dtype=np.int32)}
    )
    replicated_shards = models.table.join(
        F.broadcast(spark.createDataFrame(replicas)), "shard"
    )
    return (
        replicated_shards.select(F.col("lane").alias("shard"), "columns")
        .union(texts.mapInArrow(build_requests, shards.CHUNK_SCHEMA))
        .repartitionById(len(shard_ids), "shard")
        .sortWithinPartitions("shard", F.size("columns") == _REQUEST_COLUMNS)
        .mapInArrow(score_requests, "key bigint, micronats bigint, tokens bigint")
    )


def _build_lookup_requests(
    block: pa.RecordBatch, word_ids: WordIdMapping, in_wave: np.ndarray
) -> Iterator[tuple[int, Columns]]:
    """Yield one request per shard: text keys, trigram counts per text, and `(model, u, v, w)`."""

    def filter_to_wave(trigrams: Columns) -> Columns:
        _, model, _, v, w = trigrams
        shard_ids = _bigram_shard(model, v, w, len(in_wave))
        indices = np.flatnonzero(in_wave.take(shard_ids))
        return [column.take(indices) for column in (shard_ids, *trigrams)]

    text_keys = block["key"].to_numpy()
    lookups = shards.concat_chunks(
        map(filter_to_wave, word_ids.trigrams(block, mask_stutter=True))
    )
    for shard, (rows, *trigram_columns) in shards.split_by_shard(*lookups):
        starts = run_starts(rows)
        yield shard, [
            text_keys[rows[starts]],
            np.diff(starts, append=len(rows)),
            *trigram_columns,
        ]


def _pop_chunks(pieces: list[Columns], n_columns: int) -> Columns:
    """Remove and concatenate the chunks with `n_columns` columns, so they are freed after use."""
    columns = shards.concat_chunks(chunk for chunk in pieces if len(chunk) == n_columns)
    pieces[:] = [chunk for chunk in pieces if len(chunk) != n_columns]
    return columns or list(np.zeros((n_columns, 0), np.int64))


class _Shard:
    """Log factor lookup tables for one shard. Each ends in a 0, the default for unseen n-grams."""

    def __init__(self, pieces: list[Columns], summary: ModelSummary) -> None:
        self.summary = summary
        pieces += (chunk for _, chunk in shards.unpack_batches([summary.common]))
        bigrams = _BigramStats(*_pop_chunks(pieces, _PAIR_COLUMNS))
        probs = self._learn_pairs(
            bigrams, self._learn_words(_pop_chunks(pieces, _WORD_COLUMNS))
        )

        gains = _to_micronats(
            np.log1p(bigrams.ratios / np.repeat(probs, bigrams.n_trigrams))
        )
        keys = hash_entries(bigrams[:3])
        trigram_keys = hash_entries([np.repeat(keys, bigrams.n_trigrams), bigrams.u])
        del bigrams, probs
        self.trigrams = HashIndex(trigram_keys)
        self.trigram_factors = _append_zero(gains)
        self.pairs = HashIndex(keys)

    def _learn_words(self, columns: Columns) -> _WordStats:
        words = _WordStats(*columns)
        self.words = HashIndex(hash_entries(words[:2]))
        self.word_factors = _append_zero(self.summary.unigrams.factors(words))
        common_idx = np.flatnonzero(is_short_id(words.word))
        self.common_factors = np.zeros(self.summary.offsets[-1] + 1, np.int32)
        self.common_factors[self._slots(*words[:2])[common_idx]] = self.word_factors[
            common_idx
        ]
        return words

    def _learn_pairs(self, bigrams: _BigramStats, words: _WordStats) -> np.ndarray:
        """Set the bigram log factors and return `P(w | v)` for each bigram."""
        v, w = (
            self.words[hash_entries([bigrams.model, word])]
            for word in (bigrams.v, bigrams.w)
        )
        backoff_probs = words.backoffs[v] * self.summary.unigrams.chances(words)[w]
        discounted = bigrams.counts - _lookup_discounts(
            self.summary.pair_discounts, bigrams.model, bigrams.counts
        )
        probs = discounted / words.totals[v] + backoff_probs
        gains = np.log(probs / backoff_probs)
        self.pair_factors = _append_zero(_to_micronats(gains + bigrams.log_backoffs))
        return probs

    def answer(
        self, text_keys: np.ndarray, lengths: np.ndarray, *trigrams: np.ndarray
    ) -> pa.RecordBatch:
        model, u, v, w = trigrams
        keys = hash_entries([model, v, w])
        bigram_idx = self.pairs[keys]
        seen = np.flatnonzero(bigram_idx >= 0)
        rare = np.flatnonzero(~is_short_id(w))

        factors = _to_micronats(np.log(self.summary.unigrams.unknown)).take(model)
        factors += self.common_factors.take(self._slots(model, w))
        factors[rare] += self.word_factors[
            self.words[hash_entries([model[rare], w[rare]])]
        ]
        factors += self.pair_factors.take(bigram_idx)
        factors[seen] += self.trigram_factors[
            self.trigrams[hash_entries([keys[seen], u[seen]])]
        ]
        micronats = -np.add.reduceat(
            factors, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        return pa.record_batch(
            {"key": text_keys, "micronats": micronats, "tokens": lengths}
        )

    def _slots(self, model: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.where(
            is_short_id(word),
            self.summary.offsets.take(model) + word.view(np.int64),
            -1,
        )


def _sum_scores(sums: DataFrame) -> DataFrame:
    return sums.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("micronats", "tokens"))
    )
