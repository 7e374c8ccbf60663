"""Pass the caller's columns through an operator, and apply its decisions to the full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tagtide.operators.frames import staged

# Composite key that distinguishes rows even when ids are null or duplicated. See `with_row_hash`.
ROW_KEY = ("doc_id", "row_hash")


def or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def pack_passthrough(columns: Sequence[str]) -> Column:
    """Pack passthrough columns into a struct to avoid name collisions with operator columns."""
    return F.struct(*columns).alias("carried")


def unpack_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the `carried` struct's fields, then `result_cols`, which replace same-named fields."""
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in names), *result_cols
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raises `ValueError` if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit} {description}")
    return rows


def with_row_hash(docs: DataFrame) -> DataFrame:
    """Add `row_hash`, a hash of all columns that forms the `ROW_KEY` together with `doc_id`."""
    return docs.withColumn(
        "row_hash", F.xxhash64(*docs.columns, *map(F.isnull, docs.columns))
    )


def take(docs: DataFrame, decisions: DataFrame, count_col: str) -> DataFrame:
    """Emit each row of `docs` as many times as its `count_col` value in `decisions`.

    `docs` must come from `with_row_hash`, and `count_col` may be numeric or boolean. Identical rows
    are deduplicated before the texts' only shuffle to avoid hot keys, and their counts are summed.
    """
    # The hash already distinguishes a null id from 0, so the join doesn't need to.
    join_keys = [F.zeroifnull("doc_id").alias("id"), "row_hash"]
    row_struct = F.struct(*(name for name in docs.columns if name != "row_hash")).alias(
        "row"
    )
    copy_counts = decisions.groupBy(*join_keys).agg(
        F.sum(F.col(count_col).cast("long")).alias("times")
    )
    deduped = (
        docs.select(*join_keys, row_struct)
        .groupBy("id", "row_hash")
        .agg(F.first("row").alias("row"))
    )
    return (
        deduped.join(staged(copy_counts.filter("times > 0")), ["id", "row_hash"])
        .select("row", F.explode(F.sequence(F.lit(1), "times")))
        .select("row.*")
    )
