from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tagtide.llm import queries
from tagtide.llm.mixing import mix_sources, prose_ratio, allocate_budget
from tagtide.session import temporary_conf
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    generate_text,
    split_words,
)


def test_excess_budget_of_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 70, "c": 920, "d": 0}
    weights = {"a": 5, "b": 2, "c": 3, "d": 1}
    assert allocate_budget(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 210,
        "c": 760,
        "d": 0,
    }
    assert allocate_budget({"a": 9, "b": 9}, {"a": 1, "b": 2}, 10, 3)["a"] == Fraction(
        10, 3
    )
    assert allocate_budget({"a": 10, "b": 90}, {"a": 1}, 100, 3) == {"a": 30, "b": 0}


def test_sources_approximate_targets_using_full_epochs_first(spark):
    sources = ["a", "b", "b", "é", "é", "é", "é", "é", "Z", None]
    texts = [*ODD_TEXTS, *(generate_text(k, 1 + k % 40) for k in range(1000))]
    rows = [
        make_document(k, text, source=sources[k % 10]) for k, text in enumerate(texts)
    ]
    docs = make_documents_df(
        spark, [*rows, make_document(len(rows), None, source="void")]
    )

    def mix_documents(docs):
        return mix_sources(docs, queries.source_weights, prose_ratio(F.col("text")))

    result = collect_sorted_by_id(mix_documents(docs))
    assert [row.size for row in result] == [
        *(len(split_words(text)) for text in texts),
        0,
    ]
    rows_by_source = defaultdict(list)
    for row in result[:-1]:
        rows_by_source[sources[row.doc_id % 10]].append(row)
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    weights = {"Z": 5, "a": 2, "b": 1, "é": 2, None: 1}
    for source, target in allocate_budget(
        sizes, weights, sum(sizes.values()), 3
    ).items():
        group, epochs = rows_by_source[source], target // sizes[source]
        assert {(row.source_size, row.target) for row in group} == {
            (sizes[source], float(target))
        }
        assert abs(sum(row.taken for row in group) - target) <= 20
        assert {row.copies for row in group if row.size} <= {epochs, min(epochs + 1, 3)}
    assert all(row.copies == 0 for row in result if row.size == 0)

    with temporary_conf(spark, "spark.sql.shuffle.partitions", "1"):
        assert collect_sorted_by_id(mix_documents(docs.coalesce(1))) == result


def test_sampling_is_proportional_to_document_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'word' AS text"
    )
    quality = F.lit([1.0, 3.0, 0.0, None])[F.col("doc_id") % 4]
    sampled_df = mix_sources(docs, {"web": 1}, quality, scale=0.02).filter("copies = 1")
    counts = dict(
        collect_sorted_rows(
            sampled_df.groupBy((F.col("doc_id") % 4).alias("kind")).count()
        )
    )
    assert counts.keys() == {0, 1} and sum(counts.values()) == 800
    assert counts[1] / counts[0] == pytest.approx(3, rel=0.2)


def test_duplicate_rows_and_null_ids_are_counted_individually(spark):
    docs = make_documents_df(spark, [make_document(None, "two words")] * 6)
    assert (
        collect_sorted_rows(mix_sources(docs, {"web": 1}, scale=1.5), "copies")
        == [(1,)] * 3 + [(2,)] * 3
    )
