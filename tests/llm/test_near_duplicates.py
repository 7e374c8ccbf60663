from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagtide.llm import queries
from tagtide.llm.near_duplicates import Banding, _minhash_signatures, near_duplicates
from tagtide.llm.tables import DOCUMENTS
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    make_document,
    make_documents_df,
    generate_text,
    replace_word,
    split_words,
)


def ngrams(text):
    words = split_words(text)
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}


def reference_cluster_duplicates(texts):
    ngram_sets = list(map(ngrams, texts))
    degrees, cluster_labels = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(ngram_sets[a] & ngram_sets[b])
        if 5 * intersection_size >= 4 * (
            len(ngram_sets[a]) + len(ngram_sets[b]) - intersection_size
        ):
            degrees.update([a, b])
            min_label, max_label = sorted((cluster_labels[a], cluster_labels[b]))
            cluster_labels = [
                min_label if label == max_label else label for label in cluster_labels
            ]
    cluster_sizes = Counter(cluster_labels)
    return [
        (k, label, degrees[k], cluster_sizes[label], k == label)
        for k, label in enumerate(cluster_labels)
    ]


def make_distinct_words(start, count):
    return " ".join(f"w{k}" for k in range(start, start + count))


def test_tiled_groups_chains_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(1, 110)
    long_text = generate_text(2, 30_000)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        *(replace_word(base_text, k % 110, f"new{k % 70}") for k in range(90)),
        *[base_text] * 20,
        *(make_distinct_words(8 * k, 100) for k in range(12)),
        # This pair is exactly at the Jaccard similarity threshold; the next pair is just below it.
        *(make_distinct_words(1000, count) for count in (44, 54)),
        *(make_distinct_words(2000, count) for count in (44, 55)),
        *(f"{generate_text(3, 100)} {generate_text(100 + k, 25)}" for k in range(20)),
        long_text,
        replace_word(long_text, -1),
        f"{long_text} {generate_text(4, 30_000)}",
    ]
    result = near_duplicates(make_documents_df(spark, texts), tile_ngrams=20_000)
    assert collect_sorted_rows(result) == reference_cluster_duplicates(texts)


def test_query_matches_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(DOCUMENTS.path(sample_dir)).sort_by("doc_id")["text"].to_pylist()
    )
    assert collect_sorted_rows(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == reference_cluster_duplicates(texts)


def test_keeps_one_duplicate_row_and_orders_null_ids_last(spark):
    text = generate_text(1)
    rows = [
        make_document(4, text),
        make_document(4, text),
        make_document(None, f"{text} more"),
        make_document(4, "b"),
    ]
    assert collect_sorted_rows(near_duplicates(make_documents_df(spark, rows))) == [
        (None, 4, 2, 3, False),
        (4, 4, 0, 1, True),
        (4, 4, 2, 3, False),
        (4, 4, 2, 3, True),
    ]


def test_observed_recall_at_threshold_matches_theoretical_recall():
    banding = Banding.for_recall(0.8, 0.99)
    texts = [
        make_distinct_words(100 * k, count) for k in range(4000) for count in (44, 54)
    ]
    _, buckets = _minhash_signatures(pa.array(texts), 5, banding)
    pairs = np.array(buckets.to_pylist()).reshape(-1, 2, banding.bands)
    observed_recall = (pairs[:, 0] == pairs[:, 1]).any(axis=1).mean()
    assert banding.recall(0.8) >= 0.99
    assert observed_recall == pytest.approx(banding.recall(0.8), abs=0.005)


def test_unreachable_recall_raises_value_error():
    with pytest.raises(ValueError, match="can't reach"):
        Banding.for_recall(0.01, 0.999)
