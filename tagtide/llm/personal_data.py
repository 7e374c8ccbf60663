"""Detect and redact personal data (PII) using only built-in Spark functions, without a shuffle.

High-recall generators propose candidate spans, which may overlap. Spans that pass an exact check,
such as card numbers with a valid check digit, are marked `certain`. Boosted trees score the rest by
format and context, and each kind has its own threshold on the calibrated probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.boosting import BoostedTrees
from tagtide.llm.rows import pack_passthrough, or_empty, unpack_passthrough
from tagtide.llm.span_candidates import (
    GENERATORS,
    candidates,
    features_sql,
    sql_let,
    prefix_scan,
)

KINDS = tuple(generator.kind for generator in GENERATORS)

_LOWEST_THRESHOLD = 0.3


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and per-kind probability thresholds for redaction."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_span_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Train on examples `(text, spans)` whose spans `(kind, start, end)` label all personal data.

    Collects a sample of at most `max_candidates` labelled candidates and fits on the driver.
    Candidates from a third of the texts are held out to calibrate the trees and to find each kind's
    lowest threshold that achieves `precision`. Raises `ValueError` unless both splits contain
    positive and negative candidates.
    """
    label_sql = (
        "exists(spans, true_span -> true_span.kind = span.kind "
        "AND true_span.start = span.start AND true_span.end = span.end) IS TRUE"
    )
    sample = (
        examples.select(
            "text", "spans", F.explode(F.expr(candidates("text"))).alias("span")
        )
        .filter("NOT span.certain")
        .select(
            F.expr(features_sql()),
            F.expr(label_sql),
            F.xxhash64("text") % 3 == 0,
            F.xxhash64("text", "span").alias("draw"),
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if len({(label, held_out) for _, label, held_out, _ in sample}) < 4:
        raise ValueError("the examples have too few true and false candidates")
    features, labels, held_out, _ = map(np.array, zip(*sample))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    features, labels = features[held_out], labels[held_out]
    trees = trees.calibrated(features, labels)

    probabilities = trees.probabilities(features)
    # The leading features one-hot encode the generator that produced the candidate.
    scored_kinds = [generator.kind for generator in GENERATORS if not generator.check]
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[is_kind == 1], labels[is_kind == 1], precision
        )
        for kind, is_kind in zip(scored_kinds, features.T)
    }
    return SpanModel(trees, thresholds)


def find_personal_data(
    docs: DataFrame, model: SpanModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Scan each `text` in full and return its personal data `spans` and the `redacted` text.

    Spans are `(kind, start, end, probability, certain)`, ordered by position. Offsets are 0-based
    code points, and the end is exclusive. `certain` spans are always retained. Any other span is
    dropped if it is contained in another, or has the same range as one with a higher probability.
    Overlapping spans are merged for redaction and replaced by the first span's kind in brackets.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved.
    """
    annotated = (
        docs.select(pack_passthrough(keep), or_empty("text").alias("text"))
        .withColumn(
            "spans",
            F.expr(_outermost_spans(_filter_by_threshold(candidates("text"), model))),
        )
        .withColumn("redacted", F.expr(_redact_spans("text", "spans")))
    )
    return unpack_passthrough(annotated, "spans", "redacted")


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(_LOWEST_THRESHOLD, 1, 0.01):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _filter_by_threshold(spans: str, model: SpanModel) -> str:
    """Build SQL for the spans that meet their thresholds, with struct fields in sort-key order."""
    probability = (
        f"if(span.certain, 1D, {sql_let('x', features_sql(), model.trees.sql('x'))})"
    )
    scored = f"""transform({spans}, span -> named_struct(
        'start', span.start, 'shortness', -span.end, 'doubtful', NOT span.certain,
        'doubt', 1 - {probability}, 'kind', span.kind, 'end', span.end))"""
    thresholds = ", ".join(
        f"'{kind}', {threshold!r}D" for kind, threshold in model.thresholds.items()
    )
    meets_threshold = f"1 - span.doubt >= map({thresholds})[span.kind]"
    return f"filter({scored}, span -> NOT span.doubtful OR {meets_threshold})"


def _with_running_max_end(spans: str, body: str) -> str:
    """Bind `reach` in the SQL `body`, where `reach[i]` is the maximum end offset before span i."""
    ends = f"concat(array(0), transform({spans}, span -> span.end))"
    return sql_let(
        "ends", ends, sql_let("reach", prefix_scan("ends", "greatest({}, {})"), body)
    )


def _outermost_spans(spans: str) -> str:
    retained = "filter(ordered, (span, i) -> NOT span.doubtful OR span.end > reach[i])"
    projected = f"""transform({retained}, span -> named_struct(
        'kind', span.kind, 'start', span.start, 'end', span.end,
        'probability', 1 - span.doubt, 'certain', NOT span.doubtful))"""
    return sql_let(
        "ordered", f"sort_array({spans})", _with_running_max_end("ordered", projected)
    )


def _redact_spans(text: str, spans: str) -> str:
    # UTF-32 is fixed-width, so slicing doesn't need to scan the text from the start.
    # Prepend a byte order mark because the decoder strips one.
    def slice_sql(start: str, end: str) -> str:
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {byte_slice}, 'UTF-32')"

    segment = f"{slice_sql('reach[i]', 'span.start')} || '[' || upper(span.kind) || ']'"
    segments = (
        f"transform({spans}, (span, i) -> if(span.start < reach[i], '', {segment}))"
    )
    joined = f"array_join({segments}, '') || {slice_sql(f'reach[size({spans})]', f'length({text})')}"
    redacted = sql_let(
        "wide", f"encode({text}, 'UTF-32')", _with_running_max_end(spans, joined)
    )
    return f"if(size({spans}) = 0, {text}, {redacted})"
