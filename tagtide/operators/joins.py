"""Scalable join helpers: size-checked broadcast joins, salted joins and null-safe joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tagtide.operators.frames import (
    checkpointed,
    num_shuffle_partitions,
    repartition_fixed,
)

# Session config key for the maximum size, in bytes, of a table that the library will broadcast.
BROADCAST_LIMIT = "spark.tagtide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SLOT_BYTES = 8

# A join strategy with the signature `(rows, table, keys, how)`.
Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` that has few rows per key."""
    table = checkpointed(table)
    return choose_join_strategy(table)(rows, table, keys, how)


def choose_join_strategy(table: DataFrame) -> Join:
    """Choose a join strategy based on the estimated size of a checkpointed table.

    Returns a broadcast join if it is within the session's limit, and `salted_join` otherwise.
    The strategy can be reused for any table that is no larger.
    """
    limit_bytes = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = table.agg(
        F.sum(sum(map(_estimate_field_bytes, table.schema)))
    ).first()[0]
    return _broadcast_join if (size_bytes or 0) <= limit_bytes else salted_join


@contextmanager
def reusable_salted_join(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same `rows` to a new table on each iteration of a loop.

    The rows are salted once, as in `salted_join`, and cached. Each table is shuffled regardless of
    its size, since a broadcast would route it through the driver on every iteration.
    """
    hot = hot_keys(rows.groupBy(*keys).count(), keys)
    join_keys = [*keys, "_part"]
    salted = (
        repartition_fixed(_salt_rows(rows, hot, keys), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda table: salted.join(
            _replicate_hot_keys(table, hot, keys).hint("merge"), join_keys
        ).drop("_part")
    finally:
        salted.unpersist()


def hot_keys(counts: DataFrame, keys: Sequence[str], count: str = "count") -> DataFrame:
    """Return the most frequent keys in `counts`, each with its number of salt buckets as `_parts`.

    The n-th most frequent key has at most 1/n of the rows, so with t partitions, t/n buckets are
    enough and only the top t keys are needed. Each task selects its local top t before the merge.
    """
    n_partitions = num_shuffle_partitions(counts.sparkSession)
    order = [F.desc(count), *keys]
    top_keys = counts.filter(F.col(count) > 1).orderBy(*order).limit(n_partitions)
    rank = F.row_number().over(Window.orderBy(*order))
    return checkpointed(
        top_keys.select(*keys, F.ceil(n_partitions / rank).alias("_parts"))
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `rows` to mitigate skew.

    The salt is derived from the source partition ID, which is stable across task retries. If `hot`
    (the `hot_keys` of `rows`) is omitted, the join keys of `rows` are evaluated twice.
    """
    if hot is None:
        hot = hot_keys(rows.groupBy(*keys).count(), keys)
    salted = _salt_rows(rows, hot, keys)
    replicated = _replicate_hot_keys(table, hot, keys)
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def adaptive_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two materialized tables directly, relying on AQE to split skewed partitions."""
    return rows.join(table, list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys, such as a null language, match."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _salt_rows(rows: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    salt = F.pmod(F.spark_partition_id(), F.coalesce("_parts", F.lit(1)))
    return (
        rows.join(F.broadcast(hot), list(keys), "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )


def _replicate_hot_keys(
    table: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return (
        table.join(F.broadcast(hot), list(keys), "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )


def _estimate_field_bytes(field: StructField) -> Column:
    match field.dataType:
        case StringType() | BinaryType():
            return _SLOT_BYTES + F.zeroifnull(F.octet_length(field.name))
        case ArrayType() | MapType() | StructType():
            return _SLOT_BYTES + F.zeroifnull(F.octet_length(F.to_json(field.name)))
        case _:
            return F.lit(_SLOT_BYTES)


def _broadcast_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return rows.join(F.broadcast(table), list(keys), how)
