from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from tagtide.llm.rows import with_row_hash, take
from tagtide.llm.tables import DOCUMENTS, LABELS
from tagtide.operators.frames import staged
from tagtide.session import temporary_conf
from tests.helpers import collect_sorted_rows, write_table
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_document,
    make_documents_df,
    get_executed_plan,
    generate_text,
    replace_word,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        make_document(k, generate_text(k), source="a" if k < 20 else "b")
        for k in range(100)
    ]
    # Synthetic low-quality documents.
    low_quality_docs = [
        make_document(100, generate_text(100).replace(" ", "## ")),
        make_document(101, None),
        make_document(102, ""),
    ]
    exact_duplicates = [make_document(110, generate_text(10)), clean_docs[11]]
    near_duplicate = make_document(120, replace_word(generate_text(12), 60))
    edge_case_doc = make_document(None, generate_text(130, 20_000), None, None)
    data_dir = write_table(
        tmp_path, LABELS, [(k, 1, 0) for k in range(60)] + [(100, None, None)]
    )

    docs_df, id_counts = (
        make_documents_df(
            spark,
            [
                *clean_docs,
                *low_quality_docs,
                *exact_duplicates,
                near_duplicate,
                edge_case_doc,
            ],
        ),
        {},
    )
    schema = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        extra_columns_df = docs_df.withColumns(
            dict.fromkeys(CLASHING_NAMES, F.lit("theirs"))
        )
        docs_df = staged(stage(spark, extra_columns_df, data_dir))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        )

    assert id_counts["quality"] == Counter([*range(100), None, 120, 110, 11])
    assert id_counts["exact_duplicates"] == Counter([*range(100), None, 120])
    assert id_counts["near_duplicates"] == Counter([*range(100), None])
    # Of 32,000 words, source "a" contributes its 2,400 three times and "b" is allocated 16,533.
    assert [id_counts["mix"][k] for k in range(20)] == [3] * 20
    assert sum(id_counts["mix"][k] for k in range(20, 100)) == 138
    assert id_counts["tokens"] == id_counts["mix"]
    for doc_id, digest in collect_sorted_rows(docs_df, "doc_id", "decoded_sha256"):
        assert digest == sha256(generate_text(doc_id).encode()).hexdigest()


def test_applying_decisions_shuffles_texts_once(spark, sample_dir):
    docs_df = with_row_hash(DOCUMENTS.read(spark, sample_dir))
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_executed_plan(
            take(docs_df, docs_df.withColumn("kept", F.lit(True)), "kept")
        )
    assert plan.count("Exchange") == 2, "one for the texts and one for the decisions"


def test_empty_tables_produce_empty_corpus(spark, tmp_path):
    write_table(tmp_path, LABELS, [])
    result_df = corpus_pipeline.run(spark, write_table(tmp_path, DOCUMENTS, []))
    assert "token_ids" in result_df.columns and result_df.collect() == []
