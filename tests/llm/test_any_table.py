"""Test that every operator handles empty input and column name collisions."""

import pytest
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import Vocabulary, encode
from tagtide.llm.capture_index import index_captures
from tagtide.llm.exact_duplicates import exact_duplicates
from tagtide.llm.language_id import identify_language, train_language_model
from tagtide.llm.mixing import mix_sources
from tagtide.llm.near_duplicates import near_duplicates
from tagtide.llm.perplexity import score_by_perplexity
from tagtide.llm.personal_data import find_personal_data, train_span_model
from tagtide.llm.quality_rules import score_by_rules
from tagtide.llm.span_examples import generate_synthetic_examples
from tagtide.llm.url_filter import filter_urls
from tagtide.llm.warc import write_archives
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import CLASHING_NAMES, make_documents_df, generate_text

OPERATORS = {
    "near_duplicates": near_duplicates,
    "exact_duplicates": exact_duplicates,
    "quality_rules": score_by_rules,
    "url_filter": filter_urls,
    "mixing": lambda docs, keep: mix_sources(docs, {"web": 1}, keep=keep),
    "byte_bpe": lambda docs, keep: encode(docs, Vocabulary.load(), True, keep),
    "language_id": lambda docs, keep: identify_language(
        docs, train_language_model(docs), keep
    ),
    "perplexity": lambda docs, keep: score_by_perplexity(docs, docs, keep=keep),
    "personal_data": lambda docs, keep: find_personal_data(
        docs,
        train_span_model(generate_synthetic_examples(docs.sparkSession, 300)),
        keep,
    ),
}


def table(spark, texts):
    page_columns = {
        "page_id": F.col("doc_id"),
        "url": F.lit("http://a.org/"),
        "html": F.col("text"),
    }
    colliding_columns = dict.fromkeys(CLASHING_NAMES, F.lit("theirs"))
    return make_documents_df(spark, texts).withColumns(page_columns | colliding_columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_keep_columns_pass_through_unless_replaced_by_output(spark, name):
    docs = table(
        spark, [generate_text(1), generate_text(1) + " more", generate_text(1)]
    )
    result = OPERATORS[name](docs, keep=docs.columns)
    empty_result = OPERATORS[name](table(spark, []), keep=["doc_id"])
    assert empty_result.collect() == []

    output_columns = empty_result.columns[1:]
    passthrough_columns = [
        column for column in docs.columns if column.lower() not in output_columns
    ]
    assert result.columns == passthrough_columns + output_columns
    assert collect_sorted_rows(result, *passthrough_columns) == collect_sorted_rows(
        docs, *passthrough_columns
    )
    assert all("theirs" not in row for row in result.select(*output_columns).collect())


def test_archives_ignore_extra_columns_and_accept_rows_after_empty_write(spark, folder):
    assert index_captures(write_archives(table(spark, []), folder)).collect() == []
    index = index_captures(write_archives(table(spark, ["a", "bc"]), folder))
    assert collect_sorted_rows(index, "page_id", "payload_bytes") == [(0, 1), (1, 2)]
