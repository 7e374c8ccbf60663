"""Shuffle large numeric tables as compressed columnar chunks instead of individual rows.

A chunk is one Spark row: a `shard` ID and the `columns` for a subset of that shard's entries.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import Batches, run_starts, mix64

CHUNK_SCHEMA = "shard int, columns array<binary>"

Columns = list[np.ndarray]

# Sentinel for values that are stored in full; only smaller values are packed into two bytes.
_OVERFLOW_MARKER = 0xFFFF
# Header of a packed column: dtype and length.
_HEADER = "<3sI"


def pack_batch(chunks: Iterable[tuple[int, Columns]]) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        {"shard": shard, "columns": [_pack(column, compressor) for column in columns]}
        for shard, columns in chunks
    ]
    schema = pa.schema({"shard": pa.int32(), "columns": pa.list_(pa.binary())})
    return pa.RecordBatch.from_pylist(rows, schema)


def unpack_batches(batches: Batches) -> Iterator[tuple[int, Columns]]:
    for batch in batches:
        for shard, columns in zip(batch["shard"], batch["columns"]):
            yield shard.as_py(), [_unpack(column) for column in columns.as_py()]


def split_by_shard(
    shards: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, Columns]]:
    """Partition entries by shard, preserving their order within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, end in pairwise([*run_starts(shards[order]), len(order)]):
        yield int(shards[order[start]]), [
            column[order[start:end]] for column in columns
        ]


def map_shards(
    chunks: DataFrame,
    func: Callable[[int, Iterator[Columns]], Iterable[tuple[int, Columns]]],
) -> DataFrame:
    """Within each partition, stream each shard's chunks through `func` to produce new chunks."""

    def map_partition(batches: Batches) -> Batches:
        for shard, group in groupby(unpack_batches(batches), itemgetter(0)):
            yield pack_batch(func(shard, map(itemgetter(1), group)))

    return chunks.sortWithinPartitions("shard").mapInArrow(map_partition, CHUNK_SCHEMA)


def sum_vectors(
    chunks: DataFrame, func: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Sum the integer vectors of length `size` returned by `func(shard, *columns)` per chunk."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        for shard, columns in unpack_batches(batches):
            vector = func(shard, *columns).ravel().astype(np.int64)
            indices = np.flatnonzero(vector)
            yield pa.record_batch({"slot": indices, "amount": vector[indices]})

    entries = chunks.mapInArrow(emit_nonzero_entries, "slot bigint, amount bigint")
    sums = entries.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size, np.int64)
    vector[sums["slot"].to_numpy()] = sums["amount"].to_numpy()
    return vector


def concat_chunks(chunks: Iterable[Columns]) -> Columns:
    """Concatenate the entries of several chunks, in order."""
    return [np.concatenate(parts) if parts[1:] else parts[0] for parts in zip(*chunks)]


def hash_entries(columns: Columns) -> np.ndarray:
    hashes = columns[0].astype(np.uint64)
    for column in columns[1:]:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
        hashes += column.astype(np.uint64, copy=False)
    return mix64(hashes)


def shard_of(columns: Columns, n_shards: int) -> np.ndarray:
    return hash_entries(columns).astype(np.uint32) % n_shards


def distinct(columns: Columns) -> tuple[Columns, np.ndarray]:
    """Deduplicate entries of up to four columns, returning the unique entries and inverse indices.

    Unique entries are sorted by their values clipped to 16 bits, which compresses well.
    """
    hashes = hash_entries(columns)
    hash_order = np.argsort(hashes)
    starts = run_starts(hashes[hash_order])
    sort_keys = np.zeros(len(hashes), np.uint64)
    for column in columns:
        sort_keys <<= 16
        sort_keys |= np.minimum(column, _OVERFLOW_MARKER).astype(np.uint64, copy=False)
    order = np.argsort(sort_keys[hash_order[starts]])
    ranks = np.empty(len(order), np.int32)
    inverse = np.empty(len(hashes), np.int32)
    ranks[order] = np.arange(len(order))
    inverse[hash_order] = np.repeat(ranks, np.diff(starts, append=len(hashes)))
    unique_indices = hash_order[starts[order]]
    return [column[unique_indices] for column in columns], inverse


def totals(inverse: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Sum `counts` per `distinct` entry, or count occurrences if `counts` is omitted."""
    return np.bincount(inverse, counts).astype(np.int64)


class HashIndex:
    """Vectorised lookup of positions in an array of unique `hashes`; missing hashes map to -1.

    Hashes are uniformly distributed, so their high bits determine where to start probing in the
    sorted array.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        n_bits = len(hashes).bit_length() + 1
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.places = np.append(order, -1).astype(np.int32)
        self.shift = 64 - n_bits
        gaps = np.diff(self._first_bits(self.hashes), prepend=-1)
        self.starts = np.arange(len(self.hashes), dtype=np.int32).repeat(gaps)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        positions = self.starts.take(self._first_bits(keys)).astype(np.int64)
        pending = np.flatnonzero(self.hashes.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes.take(positions[pending]) < keys[pending]]
        return np.where(
            self.hashes.take(positions) == keys, self.places.take(positions), -1
        )

    def _first_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress a column one byte plane at a time, since bytes at the same position are similar.

    64-bit values are stored in two bytes where they fit, followed by the overflow values in full.
    float32 values are dictionary-encoded: the indices come first, then the dictionary.
    """
    parts = [np.ascontiguousarray(values)]
    if values.itemsize == 8:
        bits = parts[0].view(np.uint64)
        parts = [
            np.minimum(bits, _OVERFLOW_MARKER).astype(np.uint16),
            bits[bits >= _OVERFLOW_MARKER],
        ]
    elif values.dtype == np.float32:
        encoded = pa.array(parts[0].view(np.uint32)).dictionary_encode()
        parts = [encoded.indices.to_numpy(), encoded.dictionary.to_numpy()]
    stream = compressor.compressobj(size=sum(part.nbytes for part in parts))
    packed = [struct.pack(_HEADER, values.dtype.str.encode(), len(values))]
    for part in filter(len, parts):
        for plane in part.view(np.uint8).reshape(-1, part.itemsize).T:
            packed.append(stream.compress(plane.tobytes()))
            packed.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*packed, stream.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    def interleave(planes: np.ndarray, width: int) -> np.ndarray:
        return np.stack(planes.reshape(width, -1), axis=1).ravel().view(f"u{width}")

    dtype_code, length = struct.unpack_from(_HEADER, packed)
    dtype = np.dtype(dtype_code.decode())
    planes = np.frombuffer(
        zstandard.decompress(packed[struct.calcsize(_HEADER) :]), np.uint8
    )
    if dtype == np.float32:
        return (
            interleave(planes[4 * length :], 4)
            .take(interleave(planes[: 4 * length], 4))
            .view(dtype)
        )
    if dtype.itemsize != 8:
        return interleave(planes, dtype.itemsize).view(dtype)
    bits = interleave(planes[: 2 * length], 2).astype(np.uint64)
    bits[bits == _OVERFLOW_MARKER] = interleave(planes[2 * length :], 8)
    return bits.view(dtype)
