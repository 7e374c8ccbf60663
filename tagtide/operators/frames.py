"""General DataFrame helpers for checkpointing, repartitioning and unions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.storage.folders import Folder, job_folder, shared_folder

# A task can group and sort this many narrow rows in a few hundred MB of memory.
ROWS_PER_TASK = 1_000_000

_LONG_LIST = 100

_scratch_folder: ContextVar[Folder | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data `checkpointed` or `staged` within this context on exit.

    Yields a function like `staged` for results that must outlive the context.
    """
    parent_folder = _scratch_folder.get()
    folder = job_folder(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield lambda rows: _stored(rows, parent_folder)
    finally:
        _scratch_folder.reset(token)
        folder.discard()


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder so that the result survives executor loss."""
    if _scratch_folder.get():
        return staged(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialize `rows` like `checkpointed`, but as a Parquet table.

    This enables column pruning and gives the optimizer accurate size statistics. A checkpoint keeps
    the size estimate of its source plan, which is squared by every self-join in a loop.
    """
    return _stored(rows, _scratch_folder.get())


def _stored(rows: DataFrame, folder: Folder | None) -> DataFrame:
    spark = rows.sparkSession
    path = ((folder or job_folder(spark, "staged")) / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit count so AQE cannot coalesce small partitions."""
    return rows.repartition(num_shuffle_partitions(rows.sparkSession), *keys)


def repartition_for_rows(n_rows: int, rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition like `repartition_fixed`, using more partitions if `n_rows` requires them."""
    n_partitions = max(
        num_shuffle_partitions(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)
    )
    return rows.repartition(n_partitions, *keys)


def explode_for_pairing(
    rows: DataFrame, items: str, name: str, pair_with: str
) -> DataFrame:
    """Explode `items` into `position` and the column `name`, for pairing with the array `pair_with`.

    Rows with a long `pair_with` array are repartitioned after the explode, so that no single task
    generates all of their pairs.
    """
    is_long = F.size(pair_with) > _LONG_LIST
    short_rows, long_rows = (
        rows.filter(condition).select("*", F.posexplode(items).alias("position", name))
        for condition in (~is_long, is_long)
    )
    return short_rows.union(repartition_fixed(long_rows, name, pair_with))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
