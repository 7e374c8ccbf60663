from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

from pyspark.sql import functions as F

from tagtide.llm import exact_duplicates as module
from tagtide.llm import queries
from tagtide.llm.exact_duplicates import exact_duplicates
from tagtide.operators.frames import staged
from tests.helpers import connect_duckdb, in_order, collect_sorted_rows
from tests.llm.corpus import (
    ODD_TEXTS,
    make_document,
    make_documents_df,
    get_executed_plan,
    generate_text,
    split_words,
)


def brute_force_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    )


def test_edge_cases_and_shared_prefixes_match_brute_force(spark):
    prefix = generate_text(0, 50_000)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        prefix + "a",
        prefix + "b",
        prefix + "\na",
        "A b",
        "a b",
        "ab ",
    ]
    result = exact_duplicates(
        make_documents_df(spark, texts), preference=queries.longest_text()
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(texts)


def test_skewed_group_is_split_across_ranges_without_python_udfs(spark):
    texts = [
        "hot" + " " * (k % 7) + "text" if k % 2 else generate_text(k % 501, 3)
        for k in range(3000)
    ]
    with patch.object(module, "staged", side_effect=staged) as staged_spy:
        result = exact_duplicates(
            make_documents_df(spark, texts), preference=queries.longest_text()
        )
    assert collect_sorted_rows(result) == brute_force_duplicates(texts)

    partitioned_df = staged_spy.call_args.args[0]
    assert (
        max(row["count"] for row in partitioned_df.groupBy("range").count().collect())
        < len(texts) / 4
    )
    assert not any(
        marker in get_executed_plan(partitioned_df) + get_executed_plan(result)
        for marker in ("Python", "InArrow")
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [f"{'same start ' * 5}{k % 5}" for k in range(40)]
    with patch.object(F, "xxhash64", lambda *_: F.lit(7)):
        result = exact_duplicates(make_documents_df(spark, texts))
    assert collect_sorted_rows(result) == brute_force_duplicates(texts)


def test_keeps_one_duplicate_row_and_orders_null_ids_last(spark):
    rows = [
        make_document(None, "a"),
        make_document(4, "a"),
        make_document(4, "a"),
        make_document(None, "b"),
    ]
    result = exact_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(
            queries.get_query_sql("exact_duplicate_groups")
        ).fetchall()
    assert collect_sorted_rows(
        queries.exact_duplicate_groups(spark, sample_dir)
    ) == in_order(expected)
