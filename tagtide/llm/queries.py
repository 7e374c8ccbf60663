"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from importlib.resources import files
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import Vocabulary, encode
from tagtide.llm.capture_index import index_captures
from tagtide.llm.exact_duplicates import exact_duplicates
from tagtide.llm.language_id import identify_language, train_language_model
from tagtide.llm.mixing import Source, mix_sources, prose_ratio
from tagtide.llm.near_duplicates import near_duplicates
from tagtide.llm.perplexity import score_by_perplexity
from tagtide.llm.personal_data import KINDS, find_personal_data, train_span_model
from tagtide.llm.quality_rules import score_by_rules
from tagtide.llm.rows import or_empty
from tagtide.llm.span_examples import generate_synthetic_examples
from tagtide.llm.tables import DOCUMENTS, LABELS, PAGES
from tagtide.llm.url_filter import ALLOW, BLOCK, BLOCKLIST_RULES, filter_urls, site_rule
from tagtide.llm.warc import write_archives
from tagtide.storage.folders import job_folder

SITE_RULES = (
    site_rule(ALLOW, "com"),
    site_rule(BLOCK, "example.com", "/en/"),
    site_rule(ALLOW, "www.example.com", "/en/"),
    site_rule(BLOCK, "net", "/es/"),
    site_rule(BLOCK, "net", "/fr/"),
)


def get_query_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of query `name`. Only a few can be expressed in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def source_weights(sources: list[Source]) -> dict[Source, float]:
    """Assign the repeating weights 5, 2, 1 to `sources`, which are given in name order."""
    return dict(zip(sources, cycle([5, 2, 1])))


def longest_text() -> Column:
    """Rank duplicates by text length, since the longest preserves the most formatting."""
    return F.length(or_empty("text"))


def token_digests() -> dict[str, Column]:
    """Return columns for comparing `token_ids` and their `decoded` bytes across runs."""
    return {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good and never as bad or toxic."""
    is_clean = (F.min("quality") == 1) & (F.zeroifnull(F.max("toxic")) == 0)
    labels = (
        LABELS.read(spark, data_dir).groupBy("doc_id").agg(is_clean.alias("is_clean"))
    )
    return labels.filter("is_clean").select("doc_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return near_duplicates(DOCUMENTS.read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    return mix_sources(
        DOCUMENTS.read(spark, data_dir), source_weights, prose_ratio(F.col("text"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked `certain`."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            rank = F.array_position(F.lit(list(KINDS)), span.kind)
            label = F.concat_ws(":", span.kind, span.start, span.end)
            return F.struct(
                rank.alias("rank"), span.start.alias("start"), label.alias("label")
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct)).label, ","
        )

    def count_certain_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    model = train_span_model(generate_synthetic_examples(spark))
    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(DOCUMENTS.read(spark, data_dir), model).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = encode(
        DOCUMENTS.read(spark, data_dir), Vocabulary.load(), and_decode=True
    )
    return encoded.withColumns(token_digests()).drop("token_ids", "decoded")


def archived_captures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives and return the index built by reading them back."""
    archives = write_archives(
        PAGES.read(spark, data_dir), job_folder(spark, "archives", output)
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    order_cols = ["url_key", "position"]
    return index_captures(archives).select(
        "page_id", *payload_cols, "record_type", "refers_to", *order_cols
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them `held_out` from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model, keep=["doc_id", "held_out"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the site rules to each page, falling back to the blocklist if none matches."""
    return filter_urls(PAGES.read(spark, data_dir), SITE_RULES + BLOCKLIST_RULES)


def perplexity_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using models trained on trusted text."""
    return score_by_perplexity(
        DOCUMENTS.read(spark, data_dir), trusted_documents(spark, data_dir)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, marking the longest of each group as kept."""
    return exact_duplicates(DOCUMENTS.read(spark, data_dir), preference=longest_text())


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules. Very short or highly repetitive texts fail regardless of score."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return score_by_rules(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
    )
