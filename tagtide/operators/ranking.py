"""Top-N ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str = "cnt") -> list[Column]:
    """Return the board sort order: `measure` descending, with ties broken by tag in UTF-8 byte order."""
    return [F.desc(measure), F.asc("tag")]


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    size: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first `size` rows per group in `order`, with a 1-based rank in the column `name`.

    Spark also applies the limit before the shuffle, so each task emits at most `size` rows per
    group regardless of the group's size.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, rank).filter(F.col(name) <= size)
