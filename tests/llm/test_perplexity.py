import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tagtide.llm import kneser_ney, queries, word_numbers
from tagtide.llm.perplexity import score_by_perplexity
from tagtide.llm.tables import LABELS
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    generate_text,
    split_words,
)

EDGE, UNKNOWN = "<edge of text>", "<unknown word>"


class ReferenceNgramModel:
    """Dictionary-based trigram model using the textbook modified Kneser-Ney recursion."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in split_words(text)}
        trigrams = Counter(
            ngram for text in texts for ngram in self.trigrams(split_words(text))
        )
        bigrams = Counter()
        for (_, v, w), count in trigrams.items():
            bigrams[v, w] += count if v == EDGE else 1
        counts_by_order = [Counter((w,) for _, w in bigrams), bigrams, trigrams]
        self.discounts = [
            self.discounts_of(Counter(counts.values())) for counts in counts_by_order
        ]
        self.after = defaultdict(dict)
        for counts in counts_by_order:
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
        self.after.pop((EDGE, EDGE), None)

    @staticmethod
    def discounts_of(n):
        if all(n[k] for k in (1, 2, 3)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(0 < discount < k for k, discount in enumerate(discounts, 1)):
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    @staticmethod
    def trigrams(words):
        padded = [EDGE, EDGE, *words, EDGE]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 2)
        )
        if not (next_counts := self.after.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram) - 1]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    def log_perplexity(self, text):
        words = split_words(text)
        masked = [
            UNKNOWN if words[max(k - 2, 0) : k] == [word, word] else word
            for k, word in enumerate(words)
        ]
        return -fmean(
            math.log(self.probability(ngram)) for ngram in self.trigrams(masked)
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(k) for k in range(20)])
    for context in [
        (EDGE, EDGE),
        (EDGE, "th"),
        ("th", "er"),
        (UNKNOWN, "th"),
        ("never", "seen"),
    ]:
        probs = [
            model.probability((*context, word))
            for word in [*model.known, EDGE, UNKNOWN]
        ]
        assert sum(probs) == pytest.approx(1)


def test_sharded_scores_match_reference_model(spark, monkeypatch):
    # Use small limits to force many blocks, many merges, and several scoring tasks per shard.
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 1 << 15)
    monkeypatch.setattr(kneser_ney, "_TRAINED_WORDS_PER_SHARD", 900)
    monkeypatch.setattr(kneser_ney, "_SCORED_WORDS_PER_TASK", 100)
    # Most words are identified by hash rather than by short ID, which must not affect their counts.
    monkeypatch.setattr(word_numbers, "SHORT_PER_MODEL", 5)
    train_corpora = [
        [generate_text(k % 180) for k in range(200)],
        [generate_text(1, 30, "de"), "a a a a"],
        [],
    ]
    texts = [
        *filter(None, ODD_TEXTS),
        generate_text(1),
        generate_text(500),
        generate_text(501, lang="de"),
        "th " * 50,
    ]
    train_rows = [
        (model_id, text)
        for model_id, corpus in enumerate(train_corpora)
        for text in corpus
    ]
    cases = [(model_id, text) for model_id in range(3) for text in texts]

    models = kneser_ney.train(
        make_df(spark, "model int, text string", train_rows).repartition(2), 3
    )
    rows = [(key, *case) for key, case in enumerate(cases)]
    input_df = make_df(spark, "key bigint, model int, text string", rows)
    result = collect_sorted_rows(
        kneser_ney.log_perplexities(input_df.repartition(3), models, 3000)
    )
    reference_models = list(map(ReferenceNgramModel, train_corpora))
    expected = [
        reference_models[model_id].log_perplexity(text) for model_id, text in cases
    ]
    assert [score for _, score, _ in result] == pytest.approx(expected, abs=1e-4)


def test_applies_per_language_thresholds_and_handles_edge_cases(spark):
    langs = ["en", "de", None]
    trusted_docs = [
        make_document(k, generate_text(k, lang=langs[k % 3] or "en"), langs[k % 3])
        for k in range(150)
    ]
    # Synthetic low-quality and edge-case rows: (text, language, expected `kept` value).
    cases = [
        (generate_text(200), "en", True),
        (generate_text(201, 100_000), "en", True),
        ("Unheard", "en", True),
        (generate_text(202, lang="de"), "de", True),
        (generate_text(202, lang="de"), "en", False),
        (generate_text(202, lang="de"), None, False),
        (generate_text(203).replace(" ", "$$ "), "en", False),
        ("th " * 100, "en", False),
        ("$$ $$", "xx", True),
        (None, "en", False),
        (" \n", "xx", False),
    ]
    case_docs = [
        make_document(200 + k, text, lang) for k, (text, lang, _) in enumerate(cases)
    ]
    docs_df = make_documents_df(
        spark,
        [*trusted_docs, *case_docs, *[make_document(None, generate_text(204))] * 2],
    )
    trusted_ids_df = make_df(
        spark, "doc_id bigint", [(k,) for k in [*range(150), 0, None, 999]]
    )
    result = collect_sorted_by_id(score_by_perplexity(docs_df, trusted_ids_df))
    assert [row.kept for row in result] == [True] * 150 + [
        case[-1] for case in cases
    ] + [True] * 2
    assert len({row.threshold for row in result[:150]}) == 3
    assert result[-1] == result[-2]


def test_query_keeps_good_documents_and_drops_most_bad_ones(spark, sample_dir):
    result_df = queries.perplexity_filter_results(spark, sample_dir)
    rows = result_df.join(LABELS.read(spark, sample_dir), "doc_id").collect()
    assert fmean(row.kept for row in rows if row.quality == 1) > 0.98
    assert fmean(row.kept for row in rows if row.quality == 0) < 0.3
