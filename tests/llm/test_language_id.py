import math
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from tagtide.llm import language_id, queries
from tagtide.llm.language_id import identify_language, train_language_model
from tagtide.llm.tables import DOCUMENTS
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    generate_text,
)


def backoff_levels(word):
    """Return the features per backoff level: the word, then its character n-grams, longest first."""
    padded = f" {word} "
    ngrams = (
        [padded[k : k + n] for k in range(len(padded) - n + 1)] for n in (4, 3, 2, 1)
    )
    return [[word], *ngrams]


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def reference_predict_language(examples, text):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    counts = defaultdict(Counter)
    for lang, example in examples:
        for word in tokenize_words(example):
            for level, features in enumerate(backoff_levels(word)):
                counts[lang, level].update(features)
    languages = sorted({lang for lang, _ in examples})

    def score_word(word, lang):
        for level, features in enumerate(backoff_levels(word)):
            if known_features := [
                f for f in features if any(f in counts[x, level] for x in languages)
            ]:
                lang_counts = counts[lang, level]
                return fmean(
                    math.log(lang_counts[feature] / lang_counts.total() or 1e-7)
                    for feature in known_features
                )
        return 0.0

    likelihoods = {
        lang: math.exp(fmean(score_word(w, lang) for w in tokenize_words(text)))
        for lang in languages
    }
    return max(likelihoods, key=likelihoods.get), pytest.approx(
        max(likelihoods.values()) / sum(likelihoods.values()), 1e-5
    )


def test_predictions_match_brute_force(spark):
    examples = [
        (lang, generate_text(k, 200, lang)) for k, lang in enumerate(["en", "de", "en"])
    ]
    examples.append(examples[0])
    invalid_rows = [make_document(8, None), make_document(9, "zzz", None)]
    train_df = make_documents_df(
        spark,
        [*(make_document(1, text, lang) for lang, text in examples), *invalid_rows],
    )
    texts = [
        *ODD_TEXTS,
        "12 + 3 ́",
        "Тест",
        "Ungkeitschungkeittz!",
        "wh-er ING,ly's 4ü",
        f"{generate_text(10, 50, 'de')} {generate_text(11, 400, 'en')}",
    ]
    result = collect_sorted_by_id(
        identify_language(
            make_documents_df(spark, texts), train_language_model(train_df)
        )
    )
    assert [row[1:] for row in result] == [
        reference_predict_language(examples, text) for text in texts
    ]
    # The Cyrillic word's only known features are its padding spaces, which favor the language
    # with shorter words.
    assert [row.lang_pred for row in result[-5:]] == ["und", "en", "de", "en", "en"]


@pytest.mark.parametrize("common_entries", [1, 150])
def test_joined_features_score_the_same_as_common_features(
    spark, monkeypatch, common_entries
):
    monkeypatch.setattr(language_id, "COMMON_ENTRIES", common_entries)
    examples = [
        ("en", generate_text(0, 200)),
        ("de", f"{generate_text(1, 200, 'de')} {generate_text(2, 30)}"),
    ]
    train_df = make_documents_df(
        spark, [make_document(1, text, lang) for lang, text in examples]
    )
    texts = [
        None,
        "Тест",
        "qthq qeiq-qeiq",
        "wh-er ING,ly's 4ü",
        generate_text(3, 40),
        generate_text(4, 40, "de"),
    ]
    result = collect_sorted_by_id(
        identify_language(
            make_documents_df(spark, texts), train_language_model(train_df)
        )
    )
    assert [row[1:] for row in result] == [
        reference_predict_language(examples, text) for text in texts
    ]


def test_rare_language_and_singleton_word_are_retained_under_class_imbalance(spark):
    # Synthetic training data: 12 million words in one language and three in another.
    large_df = spark.range(120).select(
        F.lit("en").alias("lang"), F.repeat(F.lit("the "), 100_000)
    )
    small_df = make_documents_df(
        spark,
        [make_document(0, "hyvää yötä kissa", "fi"), make_document(1, "kiss", "en")],
    )
    model = train_language_model(small_df.select("lang", "text").union(large_df))
    result = collect_sorted_by_id(
        identify_language(make_documents_df(spark, ["yötä", "hyvä", "kiss"]), model)
    )
    assert [row.lang_pred for row in result] == ["fi", "fi", "en"]
    assert result[2].score == pytest.approx(10 / 11)


def test_model_without_training_examples_predicts_undetermined(spark):
    docs = make_documents_df(spark, [make_document(None, "words", None)] * 2)
    assert (
        collect_sorted_rows(identify_language(docs, train_language_model(docs)))
        == [(None, "und", 0.0)] * 2
    )


def test_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    predictions = queries.predicted_languages(spark, sample_dir)
    rows = predictions.join(
        DOCUMENTS.read(spark, sample_dir).drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert fmean(row.lang_pred == row.lang for row in rows if row.held_out) > 0.97
