"""Vectorised text processing within a task, in blocks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tagtide.llm.rows import pack_passthrough, unpack_passthrough

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 1 << 15

Batches = Iterator[pa.RecordBatch]


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches at row boundaries into blocks with about `block_bytes` of `text` each."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        end_offsets = np.cumsum(
            np.maximum(sizes, block_bytes // BLOCK_ROWS), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    text_col: Column,
    make_transform: Callable[[], Callable[[pa.Array], Sequence]],
    result_schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Compute columns from a non-null text column, without a shuffle.

    Each task calls `make_transform` once. It must return a function that maps a block of texts to
    one array per column of `result_schema`.
    """
    fields = StructType.fromDDL(result_schema)
    names = ["carried", *fields.names]

    def transform_batches(batches: Batches) -> Batches:
        transform = make_transform()
        for block in split_into_blocks(batches):
            yield pa.record_batch([block["carried"], *transform(block["text"])], names)

    texts = df.select(pack_passthrough(keep), text_col.alias("text"))
    schema = StructType([texts.schema["carried"], *fields])
    return unpack_passthrough(
        texts.mapInArrow(transform_batches, schema), *fields.names
    )


@dataclass(frozen=True)
class TokenisedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    Word i is `dictionary[codes[i]]` and belongs to the text at index `owners[i]`.
    """

    dictionary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenisedTexts:
        """Tokenise on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> TokenisedTexts:
        """Build from pre-tokenised texts, dropping empty tokens."""
        tokens = lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        text_ids = pc.list_parent_indices(lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids.to_numpy(),
            len(lists),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def totals(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, indexed by dictionary code, over the words of each text."""
        return np.bincount(self.owners, np.asarray(values)[self.codes], self.n_texts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def factorise_rows(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine columns of integer codes into a single code per distinct row."""
    row_codes = first
    for column in others:
        combined = (
            row_codes.astype(np.int64) * (int(column.max(initial=0)) + 1) + column
        )
        row_codes = pa.array(combined).dictionary_encode().indices.to_numpy()
    return row_codes


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lookup_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)
