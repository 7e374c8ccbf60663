"""Encode texts as trigrams of word IDs without building a full vocabulary.

Each word has its own ID. Frequent words get short IDs to reduce shuffle size, and all other words
get hash-based IDs. The choice of frequent words does not affect any count or score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import Batches, split_into_blocks, mix64
from tagtide.llm.shards import Columns, HashIndex
from tagtide.operators.frames import scratch, staged

# Reserved IDs for text boundaries and out-of-vocabulary words, then the first regular word ID.
BOUNDARY, UNKNOWN, FIRST_WORD = range(3)
# Maximum number of words with short IDs, per model and across all models.
SHORT_PER_MODEL, SHORT_IN_ALL = 65_000, 500_000

_HASH_BITS = 47
_BLOCK_BYTES = 8 << 20
# Sized so that the arrays for one slice of text fit in the CPU cache.
_SLICE_BYTES = 256 << 10
# Words are read eight bytes at a time. The last read is padded with 0xFF, which UTF-8 never uses.
_PADDING_MASKS = np.array([2**64 - 256**n_bytes for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class WordIdMapping:
    """The `hashes` of the frequent words, ordered by model, and the number of them per model."""

    hashes: np.ndarray
    sizes: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return each model's offset in a flat vector over all short IDs, then the total length."""
        return np.append(0, np.cumsum(FIRST_WORD + self.sizes))

    def trigrams(
        self, block: pa.RecordBatch, mask_stutter: bool = False
    ) -> Iterator[Columns]:
        """Yield `(row, model, u, v, w)` for every word and end-of-text token, one slice at a time.

        With `mask_stutter`, a word becomes `UNKNOWN` from its third consecutive occurrence on.
        """
        row_offset = 0
        for sub_batch in split_into_blocks([block], _SLICE_BYTES):
            token_counts, hashes = hash_tokens(sub_batch)
            padded_ids = np.append(
                np.full(2, BOUNDARY, np.uint64), self._number(hashes)
            )
            u = padded_ids[:-2]
            v = padded_ids[1:-1]
            w = padded_ids[2:]
            w[np.cumsum(token_counts) - 1] = BOUNDARY
            if mask_stutter:
                w[(w == v) & (w == u) & (w != BOUNDARY)] = UNKNOWN
            rows = np.arange(row_offset, row_offset + len(sub_batch), dtype=np.int32)
            row = rows.repeat(token_counts)
            model = sub_batch["model"].to_numpy().repeat(token_counts)
            yield [row, model, np.where(v == BOUNDARY, v, u), v, w]
            row_offset += len(sub_batch)

    @cached_property
    def _short_numbers(self) -> tuple[HashIndex, np.ndarray]:
        ranks = np.concatenate(
            [np.arange(size, dtype=np.uint16) for size in [*self.sizes, 1]]
        )
        return HashIndex(self.hashes), FIRST_WORD + ranks

    def _number(self, hashes: np.ndarray) -> np.ndarray:
        index, short_ids = self._short_numbers
        positions = index[hashes]
        hashed_ids = (hashes >> (64 - _HASH_BITS)) | (1 << _HASH_BITS)
        return np.where(positions >= 0, short_ids.take(positions), hashed_ids)


def is_short_id(word_ids: np.ndarray) -> np.ndarray:
    return word_ids < 1 << _HASH_BITS


def hash_tokens(block: pa.RecordBatch) -> Columns:
    """Return the token count of each `(model, text)` row and a model-seeded hash of each token.

    Texts are split on spaces and U+0009 to U+000D, and each gets an end-of-text token.
    """
    texts = block["text"].cast(pa.large_binary())
    end_marker = b" \xff "
    buffer = b" " + end_marker.join([*texts.to_pylist(), b" " * 8])
    codes = np.frombuffer(buffer, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + len(end_marker))
    token_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    seeds = mix64(block["model"].to_numpy().astype(np.uint64)).repeat(token_counts)
    hashes = mix64(
        seeds ^ (uint64_view[starts] | _PADDING_MASKS.take(sizes, mode="clip"))
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        next_bytes = uint64_view[starts[pending] + offset] | _PADDING_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), sizes[pending].tolist())
    full_hashes = (
        xxhash.xxh3_64_intdigest(buffer[start : start + size]) for start, size in spans
    )
    hashes[pending] ^= np.fromiter(full_hashes, np.uint64)
    return [token_counts, hashes]


def build_word_ids(texts: DataFrame, n_models: int) -> tuple[WordIdMapping, int]:
    """Build a word ID mapping from `(model, text)` rows and return it with the total word count."""

    def hash_words(sub_batch: pa.RecordBatch) -> np.ndarray:
        token_counts, hashes = hash_tokens(sub_batch)
        return np.delete(hashes, np.cumsum(token_counts) - 1)

    def count_words(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, _BLOCK_BYTES):
            for model in block["model"].unique():
                sub_batches = split_into_blocks(
                    [block.filter(pc.equal(block["model"], model))], _SLICE_BYTES
                )
                word_hashes = np.concatenate(
                    [hash_words(sub_batch) for sub_batch in sub_batches]
                )
                hashes, frequencies = np.unique(
                    word_hashes.view(np.int64), return_counts=True
                )
                columns = [pa.repeat(model, len(hashes)), hashes, frequencies]
                yield pa.record_batch(columns, ["model", "hash", "uses"])

    with scratch(texts.sparkSession):
        counts = staged(
            texts.mapInArrow(count_words, "model int, hash bigint, uses bigint")
            .groupBy("model", "hash")
            .agg(F.sum("uses").alias("uses"))
        )
        by_frequency = counts.filter("uses > 1").orderBy(
            F.desc("uses"), "model", "hash"
        )
        top_words = by_frequency.limit(SHORT_IN_ALL).toArrow().sort_by("model")
        n_words = counts.agg(F.sum("uses")).first()[0] or 0
    sizes = np.bincount(top_words["model"].to_numpy(), minlength=n_models)
    hashes_by_model = np.split(
        top_words["hash"].to_numpy().view(np.uint64), np.cumsum(sizes)[:-1]
    )
    hashes = np.concatenate(
        [model_hashes[:SHORT_PER_MODEL] for model_hashes in hashes_by_model]
    )
    return WordIdMapping(hashes, np.minimum(sizes, SHORT_PER_MODEL)), n_words
