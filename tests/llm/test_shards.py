from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tagtide.llm import shards

SMALL_INTS = st.integers(0, 3)
HASHES = st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(
    arrays(st.sampled_from(["u8", "i8", "f8", "i4", "f4", "u1"]), st.integers(0, 50))
)
def test_pack_unpack_round_trip_is_lossless(values):
    uint16_boundary_values = np.arange(0xFFFD, 0x10002, dtype=np.uint64)
    ((shard, columns),) = shards.unpack_batches(
        [shards.pack_batch([(7, [values, uint16_boundary_values])])]
    )
    assert shard == 7 and columns[0].dtype == values.dtype
    assert columns[0].tobytes() == values.tobytes()
    assert columns[1].tolist() == uint16_boundary_values.tolist()


@settings(deadline=None)
@given(st.lists(st.tuples(SMALL_INTS, SMALL_INTS, SMALL_INTS)))
def test_duplicate_keys_are_aggregated_and_indexed(entries):
    first, second, counts = np.array(entries, np.int64).reshape(-1, 3).T
    expected = Counter()
    for a, b, count in entries:
        expected[a, b] += count
    columns, group_indices = shards.distinct([first, second])
    pairs = list(zip(*columns))
    assert list(zip(pairs, shards.totals(group_indices, counts))) == sorted(
        expected.items()
    )

    swapped_key_indices = shards.HashIndex(shards.hash_entries(columns))[
        shards.hash_entries([second, first])
    ]
    assert list(swapped_key_indices) == [
        pairs.index((b, a)) if (b, a) in pairs else -1 for a, b, _ in entries
    ]


@settings(deadline=None)
@given(st.lists(HASHES, unique=True), st.lists(HASHES))
def test_hash_index_handles_clustered_and_extreme_hashes(indexed_hashes, other_hashes):
    lookup_hashes = [*indexed_hashes, *other_hashes, 0, 2**64 - 1]
    indices = shards.HashIndex(np.array(indexed_hashes, np.uint64))[
        np.array(lookup_hashes, np.uint64)
    ]
    assert indices.tolist() == [
        indexed_hashes.index(h) if h in indexed_hashes else -1 for h in lookup_hashes
    ]
