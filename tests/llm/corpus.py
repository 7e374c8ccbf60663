"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm.tables import DOCUMENTS
from tests.helpers import make_df

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ou", "ly", "ed", "sh"],
    "de": ["sch", "ung", "ei", "ü", "keit", "tz", "ge", "ä"],
}

ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r",
    "one",
    "no break and　wide\x85space \x1c here",
    "😀 é 日本語 \x00 ﻿ end\n",
    "a a a a a a a",
    "x" * 300_000,
]

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    carried own row row_hash key times Kept size count copies content range run position digest node
    quality votes n_words model language bytes is_trusted perplexity token token_ids host verdict
    score span spans found value date record_id original
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate random words of up to four syllables, so that a few are common and many are rare."""
    rng = random.Random(seed)
    lengths = rng.choices([1, 2, 3, 4], [4, 4, 2, 1], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def replace_word(text: str, position: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    words[position] = replacement
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None]
) -> DataFrame:
    """Build a documents DataFrame. Rows given as plain text use their index as `doc_id`."""
    records = [
        row if isinstance(row, dict) else make_document(index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENTS.schema, records).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
