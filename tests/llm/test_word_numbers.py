import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import word_numbers
from tagtide.llm.word_numbers import (
    BOUNDARY,
    FIRST_WORD,
    UNKNOWN,
    WordIdMapping,
    hash_tokens,
)
from tests.llm.corpus import split_words

# Runs of one letter produce words that differ only after a long common prefix.
TEXT_FRAGMENTS = [
    *"ab \t\n\v\f\r\x00\x08\x0e\xa0\xff\u3000",
    "a" * 7,
    "a" * 8,
    "a" * 31,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def make_record_batch(rows):
    model_ids, texts = zip(*rows)
    return pa.record_batch({"model": pa.array(model_ids, pa.int32()), "text": texts})


def assert_hashes_match_words_one_to_one(rows):
    lengths, hashes = hash_tokens(make_record_batch(rows))
    tokens = [
        (model_id, word)
        for model_id, text in rows
        for word in [*split_words(text), None]
    ]
    assert lengths.tolist() == [len(split_words(text)) + 1 for _, text in rows]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), TEXTS), min_size=1))
def test_hashes_are_unique_per_model_and_word(rows):
    assert_hashes_match_words_one_to_one(rows)


def test_hash_depends_on_every_byte_of_long_words():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    ]
    assert_hashes_match_words_one_to_one([(0, " ".join(words)), (0, "\n".join(words))])


def test_trigrams_respect_text_boundaries_regardless_of_slice_size(monkeypatch):
    (_, (hash_a, hash_b, _)), (a, b) = hash_tokens(
        make_record_batch([(1, "a b")])
    ), FIRST_WORD + np.arange(2)
    mapping = WordIdMapping(np.array([hash_a, hash_b]), np.array([0, 2]))
    batch = make_record_batch(
        [(1, text) for text in ["a a a a b", "", " ", "", "b b", "b"]]
    )
    word_ids = [[a, a, UNKNOWN, UNKNOWN, b], [], [], [], [b, b], [b]]
    padded = [[BOUNDARY, BOUNDARY, *ids, BOUNDARY] for ids in word_ids]
    expected = [
        (k, 1, *trigram)
        for k, ids in enumerate(padded)
        for trigram in zip(ids, ids[1:], ids[2:])
    ]
    for slice_bytes in (4, 1 << 20):
        monkeypatch.setattr(word_numbers, "_SLICE_BYTES", slice_bytes)
        slices = mapping.trigrams(batch, mask_stutter=True)
        assert [entry for columns in slices for entry in zip(*columns)] == expected
