"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word is scored by the mean over its known character n-grams, using the
longest length with a match. The predicted language has the highest mean over all words in the text.

The model is two tables holding every word and n-gram seen in training. Common features would be hot
join keys, so they are replicated to each task and only the rest are joined. This split does not
affect scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.blocks import (
    Batches,
    TokenisedTexts,
    split_into_blocks,
    hash_strings,
    map_texts,
    lookup_sorted,
    concat_ranges,
    run_starts,
    mix64,
)
from tagtide.llm.rows import (
    pack_passthrough,
    collect_at_most,
    or_empty,
    unpack_passthrough,
)
from tagtide.operators.frames import scratch, repartition_fixed, staged
from tagtide.operators.joins import adaptive_join
from tagtide.session import temporary_conf

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
# Maximum entries a task holds for words, or for each n-gram length. The rest are joined.
COMMON_ENTRIES = 2_000_000

_WORD = 0
_TRAINING_BLOCK_BYTES = 8 << 20
# Fixed-point units per nat. Gains are integers so that sums don't depend on evaluation order.
_MICRONATS = 1e6
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Frequencies:
    """A sparse (CSR) feature-by-language matrix. `keys[i]` has entries `bounds[i]:bounds[i + 1]`.

    A gain is a feature's log frequency minus that of a feature unseen in the language.
    """

    keys: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> Frequencies:
        order = np.lexsort((languages, keys))
        starts = run_starts(keys[order])
        bounds = np.append(starts, len(keys)).astype(np.int32)
        gains = gains[order].astype(np.int32)
        return cls(
            keys[order][starts], bounds, languages[order].astype(np.int16), gains
        )

    def sum_gains(
        self, features: np.ndarray, row_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gains summed by row and language, and a mask of features found in the table."""
        key_idx = lookup_sorted(self.keys, features)
        is_found = key_idx >= 0
        row_ids = row_ids[is_found]
        key_idx = key_idx[is_found]
        n_entries = self.bounds[key_idx + 1] - self.bounds[key_idx]
        entries = concat_ranges(self.bounds[key_idx], n_entries)
        flat_idx = np.repeat(row_ids, n_entries) * shape[1] + self.languages[entries]
        sums = np.bincount(flat_idx, self.gains[entries], shape[0] * shape[1]).reshape(
            shape
        )
        return sums.astype(np.int64), is_found


@dataclass(frozen=True)
class CommonFeatures:
    """Common features replicated to every task: words in `tables[0]`, n-grams in `tables[n]`."""

    n_languages: int
    tables: list[Frequencies]

    def read_texts(self, texts: pa.Array) -> list:
        """Return each text's word count, has-letters flag, common-word gains and rare words."""
        tokens, words = _tokenise_words(texts)
        hashes = hash_strings(words.dictionary)
        shape = (len(hashes), self.n_languages)
        gains, is_common = self.tables[_WORD].sum_gains(
            hashes, np.arange(len(hashes)), shape
        )
        sums = np.zeros((len(texts), self.n_languages), np.int64)
        for language, column in enumerate(gains.T):
            sums[:, language] = tokens.totals(words.totals(column))
        n_words = tokens.totals(words.counts()).astype(np.int64)
        n_alpha = tokens.totals(
            words.totals(pc.match_substring_regex(words.dictionary, r"\pL"))
        )
        return [
            n_words,
            n_alpha > 0,
            _matrix_to_list_array(sums),
            _word_counts(tokens, words, ~is_common),
        ]

    def read_words(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        """Yield the gains of the `n` common n-grams, and the `rare` n-grams, per word and length.

        A word with a common n-gram never backs off to shorter lengths, so those are omitted.
        """
        for length in range(len(self.tables) - 1, 0, -1):
            keys, word_idx = _char_ngrams(words, length)
            shape = (len(words), self.n_languages)
            sums, is_common = self.tables[length].sum_gains(keys, word_idx, shape)
            n_common = np.bincount(word_idx[is_common], minlength=len(words))
            n_rare = np.bincount(word_idx[~is_common], minlength=len(words))
            yield pa.record_batch(
                {
                    "word": words,
                    "length": np.full(len(words), length, np.int32),
                    "n": n_common,
                    "gains": _matrix_to_list_array(sums),
                    "rare": _to_list_array(keys[~is_common].view(np.int64), n_rare),
                }
            )
            words = words.filter(n_common == 0)


@dataclass(frozen=True)
class LanguageModel:
    """`words` is keyed by `(language, word)`, and `ngrams` by `(language, length, key)`."""

    languages: list[str]
    words: DataFrame
    ngrams: DataFrame
    common: CommonFeatures


def train_language_model(
    docs: DataFrame, max_ngram_length: int = 4, unseen_frequency: float = 1e-7
) -> LanguageModel:
    """Count the words and character n-grams of documents `(lang, text)`, skipping rows with nulls.

    Words are lowercased runs of letters and combining marks. Every observed word and n-gram is
    retained, however rare. Unseen features get the smaller of `unseen_frequency` and the frequency
    of 0.1 occurrences in the largest language. Duplicate rows are counted each time.
    """
    labelled = docs.select("lang", "text").dropna()
    lang_rows = collect_at_most(
        labelled.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(row.lang for row in lang_rows)

    def count_words(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, _TRAINING_BLOCK_BYTES):
            for label in block["lang"].unique():
                tokens, words = _tokenise_words(
                    block["text"].filter(pc.equal(block["lang"], label))
                )
                counts = np.bincount(
                    words.codes, np.bincount(tokens.codes)[words.owners]
                )
                language = np.full(
                    len(counts), languages.index(label.as_py()), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": language,
                        "word": words.dictionary,
                        "uses": counts.astype(np.int64),
                    }
                )

    def count_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for length in range(1, max_ngram_length + 1):
                keys, word_idx = _char_ngrams(batch["word"], length)
                occurrences = pa.table(
                    batch.select(["language", "uses"]).take(word_idx)
                )
                occurrences = occurrences.append_column(
                    "key", pa.array(keys.view(np.int64))
                )
                sums = occurrences.group_by(
                    ["language", "key"], use_threads=False
                ).aggregate([("uses", "sum")])
                lengths = pa.array(np.full(len(sums), length, np.int32))
                columns = [sums["language"], lengths, sums["key"], sums["uses_sum"]]
                yield from pa.table(
                    columns, ["language", "length", "key", "uses"]
                ).to_batches()

    spark = docs.sparkSession
    total = F.sum("uses").alias("uses")
    with temporary_conf(spark, _DROP_SHUFFLE_FILES, "true"), scratch(
        spark
    ) as materialise:
        words = staged(
            labelled.mapInArrow(count_words, "language int, word string, uses bigint")
            .groupBy("language", F.lit(_WORD).alias("length"), "word")
            .agg(total)
        )
        ngrams = staged(
            words.mapInArrow(
                count_ngrams, "language int, length int, key bigint, uses bigint"
            )
            .groupBy("language", "length", "key")
            .agg(total)
        )
        words = materialise(_with_gains(words, "word", unseen_frequency))
        ngrams = materialise(_with_gains(ngrams, "key", unseen_frequency))

    common = words.filter("is_common").select("word", "language", "gain").toArrow()
    tables = [_build_frequencies(common, hash_strings(common["word"].combine_chunks()))]
    common = (
        ngrams.filter("is_common").select("length", "key", "language", "gain").toArrow()
    )
    for length in range(1, max_ngram_length + 1):
        entries = common.filter(pc.equal(common["length"], length))
        tables.append(
            _build_frequencies(entries, entries["key"].to_numpy().view(np.uint64))
        )
    return LanguageModel(
        languages, words, ngrams, CommonFeatures(len(languages), tables)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language `lang_pred` and its `score` for each full `text`. Shuffles rare words.

    The score is the top language's softmax probability over mean per-word log likelihoods. Ties are
    broken by language name. Texts that are null or contain no letters get `und` and 0, as do all
    texts if the model has no languages. Duplicate rows get the same result.
    """
    spark, common = docs.sparkSession, model.common
    schema = (
        "n_words bigint, has_letters boolean, gains array<bigint>,"
        " rare array<struct<word: string, uses: bigint>>"
    )
    texts = docs.select(pack_passthrough(keep), "text")
    texts = map_texts(
        texts, or_empty("text"), lambda: common.read_texts, schema, ["carried"]
    )
    with temporary_conf(spark, _DROP_SHUFFLE_FILES, "true"), scratch(
        spark
    ) as materialise:
        texts = staged(texts.withColumn("row", F.monotonically_increasing_id()))
        scored = texts.join(_score_languages(texts, model), "row", "left")
        best = F.col("ranking")[0]
        scale = F.col("n_words") * _MICRONATS
        sum_exp = F.aggregate(
            "ranking",
            F.lit(0.0),
            lambda acc, x: acc + F.exp((best.loss - x.loss) / scale),
        )
        labels = F.lit(model.languages).cast("array<string>")
        is_determined = F.col("has_letters") & F.col("ranking").isNotNull()
        prediction = {
            "lang_pred": F.when(is_determined, labels[best.language]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_determined, 1 / sum_exp).otherwise(0.0),
        }
        return unpack_passthrough(
            materialise(scored.withColumns(prediction)[["carried", *prediction]]),
            *prediction,
        )


def _with_gains(
    counts: DataFrame, feature_col: str, unseen_frequency: float
) -> DataFrame:
    """Add `gain`, `is_common` and `is_first`, which flags each feature's lowest language id."""
    # One row per language and length, which bounds the size of the window and the broadcast.
    totals = (
        counts.groupBy("language", "length")
        .agg(F.sum("uses").alias("total"))
        .withColumn("overall", F.sum("total").over(Window.partitionBy("length")))
        .withColumn("largest", F.max("total").over(Window.partitionBy("length")))
    )
    # A feature seen once must score higher than an unseen one, regardless of corpus size.
    frequency_floor = F.least(F.lit(unseen_frequency), 0.1 / F.col("largest"))
    gain = F.log(F.col("uses") / F.col("total") / frequency_floor)
    window = Window.partitionBy("length", feature_col)
    return counts.join(F.broadcast(totals), ["language", "length"]).select(
        *counts.columns,
        F.rint(gain * _MICRONATS).cast("long").alias("gain"),
        (F.avg("uses").over(window) >= F.col("overall") / COMMON_ENTRIES).alias(
            "is_common"
        ),
        (F.min("language").over(window) == F.col("language")).alias("is_first"),
    )


def _score_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a `ranking` of `(loss, language)` per `row`, from its common, rare and OOV words."""
    word_counts = texts.select("row", F.inline("rare"))
    rare_gains = model.words.filter("NOT is_common").select("word", "language", "gain")
    oov_words = word_counts.select("word").distinct().join(rare_gains, "word", "anti")
    gains = rare_gains.unionByName(staged(_back_off_to_ngrams(oov_words, model)))
    loss = F.struct((-F.col("gain")).alias("loss"), "language")
    return (
        adaptive_join(word_counts, gains, ["word"], "inner")
        .select("row", "language", (F.col("uses") * F.col("gain")).alias("gain"))
        .union(texts.select("row", F.posexplode("gains")))
        .groupBy("row", "language")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(loss)).alias("ranking"))
    )


def _back_off_to_ngrams(oov_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(word, language, gain)` for OOV words, scored by their longest known n-grams."""
    common = model.common

    def extract_ngrams(batches: Batches) -> Batches:
        for block in split_into_blocks(batches):
            yield from common.read_words(block["text"])

    schema = (
        "word string, length int, n bigint, gains array<bigint>, rare array<bigint>"
    )
    words = staged(oov_words.toDF("text").mapInArrow(extract_ngrams, schema))
    keys = words.select("word", "length", F.explode("rare").alias("key"))
    common_gains = words.filter("n > 0").select(
        "*", F.posexplode("gains").alias("language", "gain")
    )
    # To avoid double counting, a known n-gram adds to `n` only under its first language.
    ngram_gains = (
        adaptive_join(
            keys, model.ngrams.filter("NOT is_common"), ["length", "key"], "inner"
        )
        .selectExpr("word", "length", "language", "gain", "if(is_first, 1, 0) AS n")
        .union(
            common_gains.selectExpr(
                "word", "length", "language", "gain", "if(language = 0, n, 0)"
            )
        )
    )
    longest_first = Window.partitionBy("word").orderBy(F.desc("length"))
    return (
        repartition_fixed(ngram_gains, "word")
        .groupBy("word", "length", "language")
        .agg(F.sum("n").alias("n"), F.sum("gain").alias("gain"))
        .withColumns(
            {"place": F.rank().over(longest_first), "n": F.sum("n").over(longest_first)}
        )
        .filter("place = 1")
        .select(
            "word",
            "language",
            F.rint(F.col("gain") / F.col("n")).cast("long").alias("gain"),
        )
    )


def _build_frequencies(entries: pa.Table, keys: np.ndarray) -> Frequencies:
    return Frequencies.of(
        keys, entries["language"].to_numpy(), entries["gain"].to_numpy()
    )


def _word_counts(
    tokens: TokenisedTexts, words: TokenisedTexts, word_mask: np.ndarray
) -> pa.Array:
    """Return a list of `(word, uses)` per text, for the distinct words selected by `word_mask`."""
    codes = words.codes[word_mask[words.codes]]
    n_selected = words.totals(word_mask).astype(np.int64)
    token_idx = np.flatnonzero(n_selected[tokens.codes])
    token_codes = tokens.codes[token_idx]
    codes = codes[
        concat_ranges(
            (np.cumsum(n_selected) - n_selected)[token_codes], n_selected[token_codes]
        )
    ]
    text_idx = np.repeat(tokens.owners[token_idx], n_selected[token_codes]).astype(
        np.int64
    )
    pairs, counts = np.unique(text_idx * len(word_mask) + codes, return_counts=True)
    text_idx, codes = np.divmod(pairs, len(word_mask))
    entries = pa.StructArray.from_arrays(
        [words.dictionary.take(codes), counts], ["word", "uses"]
    )
    return _to_list_array(entries, np.bincount(text_idx, minlength=tokens.n_texts))


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return _to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _tokenise_words(texts: pa.Array) -> tuple[TokenisedTexts, TokenisedTexts]:
    """Split texts into tokens on whitespace, then each distinct token into lowercase words."""
    tokens = TokenisedTexts.of_texts(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", " "
    )
    return tokens, TokenisedTexts.of_texts(normalised)


def _char_ngrams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source word index of every character n-gram in the space-padded words."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    padded_lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    counts = np.maximum(padded_lengths - length + 1, 0)
    starts = concat_ranges(np.cumsum(padded_lengths) - padded_lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + code_points[starts + offset]
    return mix64(hashes), np.repeat(np.arange(len(words)), counts)
