"""Mix sources to target weights by weighted sampling without replacement (Efraimidis-Spirakis).

A source whose target exceeds its word count is first upsampled in full epochs. To fill the
remainder, each document gets an exponential sampling key scaled by its quality, and the source's
documents are selected in key order until their cumulative size reaches the budget.

To avoid sorting a whole source in one task, its keys are range-partitioned into cells. The cells
are sorted in parallel, and each offsets its cumulative sum by the total of the preceding cells.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.rows import (
    pack_passthrough,
    collect_at_most,
    or_empty,
    unpack_passthrough,
)
from tagtide.operators.frames import num_shuffle_partitions, staged

MAX_SOURCES = 100_000
_CELLS_PER_TASK = 2
_MIN_QUALITY = 1e-6

Source = str | None
# Weights by source, or a function that computes them from the source names found in the data.
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace (space and U+0009 to U+000D)."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of letters, combining marks and whitespace, as a cheap quality score."""
    non_prose_chars = F.regexp_count(text, F.lit(r"[^a-z \p{L}\p{M}\s]"))
    return 1 - F.try_divide(non_prose_chars, F.length(text))


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed to the other sources, or left unallocated if all are capped.
    Sources without a positive weight get zero.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_shares = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        pro_rata = remaining_budget * shares[source] / remaining_shares
        targets[source] = min(pro_rata, Fraction(max_epochs) * sizes[source])
        remaining_budget -= targets[source]
        remaining_shares -= shares[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    quality: Column | None = None,
    scale: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample documents `(doc_id, source, text)` for a mix of `scale` times the corpus word count.

    Returns each document's `size` in words, its source's `source_size` and `target`, the number of
    `copies` sampled, and their total word count as `taken`. Documents are never split, and the last
    one is included only if it brings the total closer to the target, so a source is off by at most
    half a document. The result is deterministic for a given `seed`, regardless of partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Documents with a null or non-positive `quality` get the lowest priority. Duplicate rows are
    counted individually and get the same sampling key. Raises `ValueError` if there are more than
    `MAX_SOURCES` sources.
    """
    quality = (
        F.lit(1.0) if quality is None else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    doc_stats = staged(
        docs.select(
            pack_passthrough(keep),
            "source",
            word_count(or_empty("text")).alias("size"),
            F.greatest(quality, F.lit(_MIN_QUALITY)).alias("quality"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        )
    )
    plan = _plan_sampling(doc_stats, weights, scale, max_epochs)
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    # Expected fraction of the source's sampling keys that fall below this one.
    quantile = -F.expm1(-F.col("key") * F.col("mean_quality"))
    cell = F.col("first_cell") + F.least(
        F.floor(quantile * F.col("cells")), F.col("cells") - 1
    )
    keyed_docs = (
        doc_stats.join(
            F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned_source"))
        )
        .withColumn("key", -F.log(uniform) / F.col("quality"))
        .withColumn("cell", cell)
    )
    # Small enough to broadcast: a few cells per task plus one per source.
    cell_offsets = (
        keyed_docs.groupBy("first_cell", "cell")
        .agg(F.sum("size").alias("size"))
        .select(
            "cell", _cumulative_size_before("first_cell", "cell").alias("cell_start")
        )
    )
    offset = F.col("cell_start") + _cumulative_size_before(
        "cell", "key", "draw", F.xxhash64("carried")
    )
    is_sampled = offset + F.col("size") / 2 <= F.col("remainder")
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
    ).otherwise(0)
    mixed = (
        keyed_docs.join(F.broadcast(cell_offsets), "cell")
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return unpack_passthrough(mixed, "size", "source_size", "target", "taken", "copies")


def _cumulative_size_before(partition_col: str, *order_cols: Column | str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("size").over(window))


def _plan_sampling(
    doc_stats: DataFrame, weights: Weights, scale: float, max_epochs: int
) -> DataFrame:
    """Build one row per source with its target (full epochs plus a remainder) and cell range."""
    totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("docs"),
        F.avg("quality").alias("quality"),
    )
    source_stats = collect_at_most(totals, MAX_SOURCES, "sources")
    sizes = {row.source: row.size for row in source_stats}
    if callable(weights):
        weights = weights(sorted(sizes, key=lambda source: (source is None, source)))
    targets = allocate_budget(sizes, weights, scale * sum(sizes.values()), max_epochs)

    total_cells = _CELLS_PER_TASK * num_shuffle_partitions(doc_stats.sparkSession)
    total_docs = sum(row.docs for row in source_stats)
    first_cell = 0
    plan = []
    for row in source_stats:
        epochs, remainder = divmod(targets[row.source], max(row.size, 1))
        num_cells = 1 + total_cells * row.docs // total_docs
        plan.append(
            {
                "planned_source": row.source,
                "source_size": row.size,
                "target": float(targets[row.source]),
                "epochs": epochs,
                "remainder": float(remainder),
                "mean_quality": row.quality,
                "first_cell": first_cell,
                "cells": num_cells,
            }
        )
        first_cell += num_cells
    schema = pa.schema(
        {"planned_source": pa.string()}
        | dict.fromkeys(["source_size", "epochs", "first_cell", "cells"], pa.int64())
        | dict.fromkeys(["target", "remainder", "mean_quality"], pa.float64())
    )
    return doc_stats.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))
