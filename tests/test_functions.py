"""Tests that column expressions match plain Python reference implementations."""

import json
import random
import re
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tagtide import BoardSpec
from tagtide.functions.clock import from_instant, to_instant
from tagtide.functions.fractions import fraction_sort_key
from tagtide.functions.json_values import with_json
from tagtide.functions.tags import normalise_tag, tag_count, extract_tags
from tagtide.functions.words import extract_words
from tests import odd_rows
from tests.helpers import make_df, timestamp_at, collect_sorted_rows


def evaluate(spark, column, texts):
    df = make_df(spark, "id int, text string", enumerate(texts))
    return [value for _, value in sorted(df.select("id", column).collect())]


def test_extract_tags_returns_whole_tokens_verbatim(spark):
    cases = {
        "": [],
        "#": ["#"],
        "#a #a b": ["#a", "#a"],
        "#a, #A #a#b": ["#a,", "#A", "#a#b"],
        "(#a x#a ＃a": [],
        "a\x0b#b": ["#b"],
        "#c #d #c　#d": ["#c #d", "#c　#d"],
    }
    assert evaluate(spark, extract_tags(), cases) == list(cases.values())


def test_tag_extraction_matches_python_split_and_filter(spark):
    rng = random.Random(1)
    alphabet = "###ab \t\n\x0b\x0c\r\x1c\x85  　\U0001f600"
    texts = odd_rows.TEXTS + ["".join(rng.choices(alphabet, k=12)) for _ in range(500)]
    expected = [
        [t for t in re.split("[ \t-\r]", text) if t.startswith("#")] for text in texts
    ]
    assert evaluate(spark, extract_tags(), texts) == expected
    assert evaluate(spark, tag_count(), texts) == list(map(len, expected))


def test_normalise_tag_merges_case_unicode_and_punctuation_variants(spark):
    variants = ["#Café", "#café!", "#CAFÉ#more", "#!"]
    assert evaluate(spark, normalise_tag("text"), variants) == [*["#café"] * 3, "#"]


def test_extract_words_excludes_tags_mentions_and_urls(spark):
    text = "Rain #wet x#y @someone https://l.example/1 rain again"
    assert evaluate(spark, extract_words(), [text]) == [["rain", "again"]]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    large_int = 10**17
    pairs = [
        (large_int - 1, large_int),
        (large_int - 2, large_int - 1),
        (1, 3),
        (large_int // 3, large_int),
        (0, 5),
        (5, 5),
    ]
    sort_key = fraction_sort_key(F.col("part"), F.col("whole"))
    sorted_rows = (
        make_df(spark, "part bigint, whole bigint", pairs).orderBy(sort_key).collect()
    )
    assert list(map(tuple, sorted_rows)) == sorted(
        pairs, key=lambda pair: Fraction(*pair)
    )


def test_timestamp_ntz_round_trips_through_instant(spark):
    timestamps = [(datetime(1969, 12, 31, 23, 59, 59),), (timestamp_at(0),)]
    df = make_df(spark, "time timestamp_ntz", timestamps)
    assert (
        collect_sorted_rows(df.select(from_instant(to_instant("time")).alias("time")))
        == timestamps
    )


def test_window_end_is_exclusive():
    spec = BoardSpec()
    assert spec.first_window_of(timestamp_at(4.999999)) == timestamp_at(5)
    assert spec.first_window_of(timestamp_at(5)) == timestamp_at(10)
    assert spec.last_window_of(timestamp_at(5)) == timestamp_at(65)


@pytest.mark.parametrize("shape", [(60, 7, 10), (60, 0, 10), (60, 5, 0)])
def test_board_spec_rejects_invalid_arguments(shape):
    with pytest.raises(ValueError):
        BoardSpec(*shape)


def parse_strict(text):
    def get_typed_field(item, key, expected_type):
        value = item.get(key) if isinstance(item, dict) else None
        return value if type(value) is expected_type else None

    try:
        items = json.loads(text)
    except (TypeError, ValueError):
        return None
    if isinstance(items, list):
        return [
            (get_typed_field(item, "tag", str), get_typed_field(item, "count", int))
            for item in items
        ]
    return None


def test_json_parsing_matches_strict_python_parser(spark):
    # Deliberately corrupt a valid payload, at one position per test case.
    valid_json = '[{"tag":"#a","count":12},{"count":3,"tag":"7"},{"tag":"true","more":[1,{"tag":2}]}]'
    corrupted = [
        valid_json[:position] + insertion + valid_json[position + n_deleted :]
        for position in range(len(valid_json) + 1)
        for n_deleted in (0, 1, 3)
        for insertion in ("", "]", "}", ",", '"', "1", ".5", "null", "[]", "\t")
    ]
    texts = [*odd_rows.BOARDS, *corrupted]
    df = make_df(spark, "id int, text string", enumerate(texts))
    parsed_df = with_json(
        df, "text", "items", "array<struct<tag: string, count: bigint>>"
    )
    actual = [
        row["items"] and [tuple(item or (None, None)) for item in row["items"]]
        for row in parsed_df.orderBy("id").collect()
    ]
    assert dict(zip(texts, actual)) == {text: parse_strict(text) for text in texts}
