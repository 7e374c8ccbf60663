"""Quality rules combined by weak supervision.

Each rule labels a document as good or bad, or abstains. Rule accuracies are not given up front:
expectation-maximisation estimates them from rule agreement across the corpus. A document is then
classified by its posterior probability of being good, so one failed rule need not reject it.

The texts are scanned once. Fitting needs only the count of each vote pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.blocks import TokenisedTexts, map_texts, factorise_rows
from tagtide.llm.rows import (
    pack_passthrough,
    collect_at_most,
    or_empty,
    unpack_passthrough,
)
from tagtide.operators.frames import staged

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_VOTE_PATTERNS = 3**12

# Counts computed for each text. Words are delimited by spaces and U+0009 to U+000D.
SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, with no more than ordinary punctuation",
    "n_capital_words": "words in capitals",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most used word",
}

_PLAIN_WORD = r"""^["'(¿¡«„“]?[\pL\pM]+(['’-][\pL\pM]+)*["')»“”]?[.,;:!?]?["')»“”]?$"""


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on the `SIGNALS`. Abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words < 50"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule("letters", "n_letter_words < 0.8 * n_words"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    Rule("capitals", "n_capital_words > 0.3 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < 2 * sqrt(n_words)",
        "n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule("dominant_word", "n_top_word > 0.2 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """A naive Bayes model of rule votes.

    `chances[rule, label, vote + 1]` is P(vote | label), where the label is bad (0) or good (1).
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, prior_weight: float = 10.0
    ) -> LabelModel:
        """Fit the model by EM to the vote patterns `votes[pattern, rule]` and their `counts`.

        EM starts from a prior that rules are mostly correct, which also adds `prior_weight`
        pseudo-documents per class. This prevents label switching and regularises small corpora.
        """
        prior = np.array([[0.35, 0.50, 0.15], [0.02, 0.58, 0.40]])
        one_hot_votes = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
        model = cls(0.5, np.tile(prior, (votes.shape[1], 1, 1)))
        for _ in range(1_000):
            log_odds = model.prior_odds() + np.einsum(
                "prv,rv->p", one_hot_votes, model.vote_odds()
            )
            p_good = 1 / (1 + np.exp(-log_odds))
            class_counts = counts[:, None] * np.stack([1 - p_good, p_good], axis=1)
            vote_counts = (
                np.einsum("prv,pt->rtv", one_hot_votes, class_counts)
                + prior_weight * prior
            )
            good_share = (class_counts[:, 1].sum() + prior_weight) / (
                counts.sum() + 2 * prior_weight
            )
            previous = model
            model = cls(
                good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            if np.abs(model.chances - previous.chances).max() < 1e-9:
                break
        return model

    def prior_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def vote_odds(self) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    def accuracies(self) -> np.ndarray:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([[1 - self.good_share], [self.good_share]])
        p_correct = joint[:, 0, BAD + 1] + joint[:, 1, GOOD + 1]
        return p_correct / (p_correct + joint[:, 0, GOOD + 1] + joint[:, 1, BAD + 1])

    def posterior(self, votes: Column) -> Column:
        terms = (
            F.lit(log_odds.tolist())[votes[k] + 1]
            for k, log_odds in enumerate(self.vote_odds())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_odds()))))


def score_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `SIGNALS`, rule `votes`, posterior `quality` and `kept` flag for each `text`.

    Null, empty and blank texts have all-zero signals and are not kept. Long texts are not
    truncated. Duplicate rows get the same result and are counted individually when fitting.
    """
    texts = docs.select(pack_passthrough(keep).alias("own"), "text")
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    doc_votes = staged(
        map_texts(texts, or_empty("text"), lambda: _compute_signals, schema, ["own"])
        .withColumnRenamed("own", "carried")
        .withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    )
    pattern_counts = doc_votes.groupBy("votes").count()
    patterns = sorted(
        collect_at_most(pattern_counts, MAX_VOTE_PATTERNS, "patterns of votes")
    )
    model = LabelModel.fit(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(rules)),
        np.array([count for _, count in patterns]),
    )
    classified = doc_votes.withColumn(
        "quality", model.posterior(F.col("votes"))
    ).withColumn("kept", (F.col("quality") >= min_probability) & (F.col("n_words") > 0))
    return unpack_passthrough(classified, *SIGNALS, "votes", "quality", "kept")


def _compute_signals(texts: pa.Array) -> list[np.ndarray]:
    words = TokenisedTexts.of_texts(texts)
    lines = TokenisedTexts.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~np.asarray(pc.ascii_is_space(lines.dictionary))
    line_text_ids, line_codes, line_freqs = _term_frequencies(lines)
    word_text_ids, _, word_freqs = _term_frequencies(words)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, word_text_ids, word_freqs)
    signals = {
        "n_words": words.counts(),
        "word_chars": words.totals(pc.utf8_length(words.dictionary)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.dictionary, r"[#*$%&|<>]")
        ),
        "n_dup_lines": np.bincount(
            line_text_ids, (line_freqs - 1) * has_word[line_codes], len(texts)
        ),
        "n_repeat_words": _words_in_repeats(words),
        "n_lines": lines.totals(has_word),
        "n_letter_words": words.totals(
            pc.match_substring_regex(words.dictionary, r"\pL")
        ),
        "n_plain_words": words.totals(
            pc.match_substring_regex(words.dictionary, _PLAIN_WORD)
        ),
        "n_capital_words": words.totals(pc.utf8_is_upper(words.dictionary)),
        "n_distinct_words": np.bincount(word_text_ids, minlength=len(texts)),
        "n_top_word": max_word_freq,
    }
    return [signals[name].astype(np.int64) for name in SIGNALS]


def _term_frequencies(
    terms: TokenisedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term code and frequency of each distinct term in each text."""
    stride = len(terms.dictionary) + 1
    keys, freqs = np.unique(terms.owners * stride + terms.codes, return_counts=True)
    return *np.divmod(keys, stride), freqs


def _words_in_repeats(words: TokenisedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    trigram_ids = factorise_rows(
        words.owners[starts], *(words.codes[starts + k] for k in range(3))
    )
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(words.codes), bool)
    for k in range(3):
        covered[repeat_starts + k] = True
    return np.bincount(words.owners[covered], minlength=words.n_texts)
