import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tagtide.llm import queries
from tagtide.llm.boosting import BoostedTrees
from tagtide.llm.personal_data import find_personal_data, train_span_model
from tagtide.llm.span_examples import generate_synthetic_examples
from tagtide.llm.tables import DOCUMENTS
from tests.helpers import make_df, collect_sorted_rows, write_table
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    get_executed_plan,
    generate_text,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_valid_card_number(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_detect_pii(text):
    spans_by_kind = {
        kind: [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
        if kind != "email" or "@" in text
    }
    serialized = ",".join(span for spans in spans_by_kind.values() for span in spans)
    return (
        *(len(spans_by_kind.get(kind, ())) for kind in PII_RULES),
        sha256(serialized.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference(spark, tmp_path):
    # Synthetic addresses and numbers, plus fragments that extend, join or invalidate them.
    fragments = ["a@b.co", "10.0.0.255", "1.2.3.256", "0001.2.3.4", "+1 (555) 010"]
    fragments += ["4111 1111-1111 1111", "4111111111111111"]
    fragments += ["7", "00", "@", ".", "-", "+", "_", " ", " ", "\n", "x", "😀", "é"]
    rng = random.Random(0)
    texts = [
        *ODD_TEXTS,
        *("".join(rng.choices(fragments, k=14)) for _ in range(1500)),
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "é a@b.co 1.2.3.4, " * 20_000,
    ]
    data_dir = write_table(
        tmp_path, DOCUMENTS, [make_document(*pair) for pair in enumerate(texts)]
    )
    result_df = queries.personal_data_spans(spark, data_dir)
    rows = collect_sorted_by_id(result_df)
    assert [row[1:6] for row in rows] == [
        reference_detect_pii(text or "") for text in texts
    ]
    for row in rows:
        rule_spans = [
            span for span in row.spans.split(",") if span.split(":")[0] in PII_RULES
        ]
        assert sha256(",".join(rule_spans).encode()).hexdigest() == row.base_sha256
    assert not re.search("Python|InArrow|Exchange", get_executed_plan(result_df))


def test_redaction_depends_on_format_and_context(spark, model):
    # All of these numbers, addresses and passwords are synthetic.
    cases = {
        "😀 call (415) 555-0132 or a@b.org!": "😀 call [LOCAL_PHONE] or [EMAIL]!",
        "﻿dial +1 (415) 555-0132.": "﻿dial [PHONE].",
        "my SSN: 123456789": "my SSN: [NATIONAL_ID]",
        "my order 123456789": "my order 123456789",
        "the password=9f86d081884c7d659a": "the password=[SECRET]",
        "the commit 9f86d081884c7d659a": "the commit 9f86d081884c7d659a",
        "it is 3782 822463 10005": "it is [OTHER_CARD]",
        "it is 4111111111111112": "it is 4111111111111112",
        "to DE89 3704 0044 0532 0130 00 today": "to [IBAN] today",
        "ask jo [at] example [dot] org": "ask [SPELLED_EMAIL]",
        "on 2024-05-17 at 10:30:15 for $12.50": "on 2024-05-17 at 10:30:15 for $12.50",
        "both +1 10.20.30.40 end": "both [PHONE] end",
        generate_text(1): generate_text(1),
        None: "",
    }
    rows = [*cases, make_document(None, "a@b.org"), make_document(None, "a@b.org")]
    result = collect_sorted_by_id(
        find_personal_data(make_documents_df(spark, rows), model)
    )
    assert [row.redacted for row in result] == [*cases.values(), "[EMAIL]", "[EMAIL]"]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 2_000, seed=1).withColumnRenamed(
        "spans", "marked"
    )
    rows = find_personal_data(examples_df, model, keep=["text", "marked"]).collect()
    labelled_spans = {(row.text, *span) for row in rows for span in row.marked}
    model_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans if not span.certain
    }
    detected_offsets = {
        (row.text, span.start, span.end) for row in rows for span in row.spans
    }
    assert len(model_spans & labelled_spans) > 0.95 * len(model_spans)
    assert sum(
        (text, *offsets) in detected_offsets for text, _, *offsets in labelled_spans
    ) > 0.9 * len(labelled_spans)


def test_boosted_trees_are_calibrated_and_match_generated_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] > 0.3), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    trees = BoostedTrees.fit(features[:8000], labels[:8000], n_trees=10, depth=2)
    trees = trees.calibrated(features[8000:], labels[8000:])
    assert np.abs(trees.probabilities(features) - true_probs).mean() < 0.03

    features_df = make_df(
        spark, "k int, x array<double>", list(enumerate(features[:50].tolist()))
    )
    sql_probs = [
        prob
        for _, prob in collect_sorted_rows(
            features_df.selectExpr("k", f"{trees.sql('x')} AS chance")
        )
    ]
    assert sql_probs == pytest.approx(trees.probabilities(features[:50]))
