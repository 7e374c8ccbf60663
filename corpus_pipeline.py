"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage consumes the previous stage's output. All but the last return the `documents` schema.
Rows are identified by all their columns, so results join back correctly even when ids are null
or duplicated. Extra columns are dropped, and empty input gives empty output. See each stage's
operator for how it handles null texts, empty texts and ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import Vocabulary, encode
from tagtide.llm.exact_duplicates import exact_duplicates
from tagtide.llm.mixing import mix_sources, prose_ratio
from tagtide.llm.near_duplicates import near_duplicates
from tagtide.llm.perplexity import score_by_perplexity
from tagtide.llm.queries import (
    longest_text,
    source_weights,
    token_digests,
    trusted_documents,
)
from tagtide.llm.rows import ROW_KEY, with_row_hash, take
from tagtide.llm.tables import DOCUMENTS
from tagtide.operators.frames import scratch
from tagtide.storage.folders import job_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with much higher perplexity than the trusted documents."""
    docs = _select_documents(docs)
    scores = score_by_perplexity(docs, trusted_documents(spark, sf_dir), keep=ROW_KEY)
    return take(docs, scores, "kept")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id."""
    docs = _select_documents(docs)
    return take(
        docs, exact_duplicates(docs, preference=longest_text(), keep=ROW_KEY), "kept"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    docs = _select_documents(docs)
    return take(docs, near_duplicates(docs, keep=ROW_KEY), "kept")


def apply_source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per sampled copy."""
    docs = _select_documents(docs)
    plan = mix_sources(docs, source_weights, prose_ratio(F.col("text")), keep=ROW_KEY)
    return take(docs, plan, "copies")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as `token_ids`, with digests of the ids and their decoded bytes."""
    encoded = encode(
        docs, Vocabulary.load(), and_decode=True, keep=["doc_id", "lang", "source"]
    )
    return encoded.withColumns(token_digests()).drop("decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("mix", apply_source_mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared folder."""
    docs = DOCUMENTS.read(spark, sf_dir)
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch(spark):
            stage(spark, docs, sf_dir).write.parquet((folder / name).path)
        docs = spark.read.parquet((folder / name).path)
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return with_row_hash(docs.select("doc_id", "text", "lang", "source", "n_chars"))
