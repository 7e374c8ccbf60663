from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.quality_rules import BAD, LabelModel, score_by_rules
from tagtide.llm.tables import DOCUMENTS, LABELS
from tests.helpers import write_table
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    generate_text,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            k + j
            for k, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    texts = [
        *ODD_TEXTS,
        "a b c",
        "a b c",
        "a b c x a b\nc",
        "line\n \n \nline\nline \n\n\nline\r\nline",
        "<a> #b* $c% &d|",
        *(generate_text(k, 49 + k) for k in range(3)),
        f"{generate_text(5, 15)} {generate_text(6, 30, 'de')} {generate_text(5, 15)}",
        generate_text(7, 500_000),
    ]
    data_dir = write_table(
        tmp_path, DOCUMENTS, [make_document(*pair) for pair in enumerate(texts)]
    )
    result = collect_sorted_by_id(queries.quality_rule_results(spark, data_dir))
    assert [row[1:7] for row in result] == list(map(reference_quality_metrics, texts))
    assert not any(row.kept for row in result if row.base_failed)


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_tolerates_one_failed_rule_but_rejects_multiple_failures(spark):
    clean_texts = [generate_text(k) for k in range(100)]
    # Synthetic low-quality texts.
    low_quality_texts = [
        " ".join(f"{word}!!#" for word in generate_text(k, 9).upper().split() * 9)
        for k in range(20)
    ]
    repeated_heading_text = "\n".join(
        f"chorus\n{generate_text(k, 40)}" for k in range(4)
    )
    rows = [
        repeated_heading_text,
        *clean_texts,
        *low_quality_texts,
        None,
        make_document(None, clean_texts[0]),
        make_document(None, clean_texts[0]),
    ]
    result = collect_sorted_by_id(score_by_rules(make_documents_df(spark, rows)))
    assert BAD in result[0].votes
    assert [row.kept for row in result] == [True] * 101 + [False] * 21 + [True] * 2


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    predictions_df = score_by_rules(DOCUMENTS.read(spark, sample_dir)).select(
        "doc_id", "kept"
    )
    is_correct = (F.col("kept") == (F.col("quality") == 1)).cast("int")
    labelled_df = predictions_df.join(LABELS.read(spark, sample_dir), "doc_id")
    assert (
        min(
            row[1]
            for row in labelled_df.groupBy("quality").agg(F.avg(is_correct)).collect()
        )
        > 0.9
    )
