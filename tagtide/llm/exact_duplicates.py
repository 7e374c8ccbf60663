"""Sort-based exact deduplication, using only built-in Spark functions.

The normalised bytes are range-partitioned on sampled bounds, each partition is sorted by Spark's
external sort, and every row is compared in full with the previous row. Hashes only help to
distribute rows; they never determine whether two texts are equal.

To handle skew, a range bound may fall inside a duplicate group, splitting a huge group across many
tasks. One row from each partial group goes through a second, small sort that merges the results.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.rows import pack_passthrough, or_empty, unpack_passthrough
from tagtide.operators.frames import num_shuffle_partitions, staged

WHITE_SPACE = " \t\n\x0b\f\r"

_PREFIX_BYTES = 24
_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 1_000_000
# Per-row sort overhead, excluding the text.
_ROW_BYTES = 200


def remove_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = remove_white_space,
    preference: Column | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Group documents `(doc_id, text)` by normalised text and flag one row per group to keep.

    Returns `keep_id`, `group_size`, `kept` and `text_sha256`, the digest of the normalised text.
    The row with the highest `preference` is kept, with ties broken by the smallest id.

    Null texts are treated as empty, and null ids sort last. Exactly one row per group is `kept`,
    even if the input has identical rows. Texts are compared in full, regardless of length.
    """

    def build_sort_keys(rows: DataFrame) -> DataFrame:
        # Equal texts share a `stem`. The hash avoids skew from distinct texts with a common prefix.
        prefix = F.substring("content", 1, _PREFIX_BYTES)
        content_hash = F.xxhash64("content")
        return (
            rows.select(
                pack_passthrough(keep),
                "doc_id",
                (F.lit(0) if preference is None else preference).alias("preference"),
                normalise(or_empty("text")).cast("binary").alias("content"),
            )
            .withColumn("tie", F.xxhash64("doc_id", "carried"))
            .withColumn(
                "stem",
                F.concat(F.hex(prefix), F.lit("/"), F.hex(content_hash), F.lit("/")),
            )
            .withColumn("place", F.concat("stem", F.hex("tie")))
        )

    n_ranges = num_shuffle_partitions(docs.sparkSession)
    n_samples = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = docs.sample(min(1.0, n_samples / max(docs.count(), 1)), seed=0)
    bounds = _compute_range_bounds(build_sort_keys(sample), n_ranges)
    first_range = _range_partition_id(F.col("stem"), bounds)
    last_range = _range_partition_id(F.concat("stem", F.lit("~")), bounds)
    partitioned = (
        build_sort_keys(docs)
        .withColumn("range", _range_partition_id(F.col("place"), bounds))
        .withColumn("is_divided", first_range != last_range)
        .drop("stem", "place")
        .repartitionById(len(bounds) + 1, "range")
    )
    partial_groups = staged(
        _mark_first_in_run(partitioned, "range", F.lit(1))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn(
            "content", F.when(F.col("kept") & F.col("is_divided"), F.col("content"))
        )
        .transform(_summarise_runs, "range")
    )

    result = F.struct("keep_id", "group_size", "kept")
    candidates = partial_groups.filter("kept AND is_divided").withColumnRenamed(
        "run", "piece"
    )
    groups = _mark_first_in_run(candidates, "text_sha256", F.col("group_size"))
    merged = _summarise_runs(groups, "text_sha256").select(
        "range", F.col("piece").alias("run"), result.alias("whole")
    )
    # Each range has at most two split groups, one at each end, which bounds the broadcast size.
    final_result = F.coalesce("whole", result)
    joined = partial_groups.join(
        F.broadcast(merged), ["range", "run"], "left"
    ).withColumns(
        {
            "keep_id": final_result.keep_id,
            "group_size": final_result.group_size,
            "kept": F.col("kept") & final_result.kept,
        }
    )
    return unpack_passthrough(joined, "keep_id", "group_size", "kept", "text_sha256")


def _compute_range_bounds(sample_df: DataFrame, n_ranges: int) -> list[str]:
    """Return the sort keys that split the sample into ranges of roughly equal byte size."""
    sample = sorted(sample_df.select("place", F.length("content")).collect())
    if not sample:
        return []
    end_offsets = list(accumulate(size + _ROW_BYTES for _, size in sample))
    indices = (
        bisect_left(end_offsets, end_offsets[-1] * k / n_ranges)
        for k in range(1, n_ranges)
    )
    return sorted({sample[index][0] for index in indices})


def _range_partition_id(place: Column, bounds: list[str]) -> Column:
    """Return the number of range bounds at or below the sort key `place`, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_col = F.split(F.lit(",".join(bounds)), ",")
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(F.get(bounds_col, acc + step - 1) <= place, acc + step).otherwise(
            acc
        )

    return F.aggregate(steps, F.lit(0), advance)


def _mark_first_in_run(rows: DataFrame, partition: str, weight: Column) -> DataFrame:
    """Sort each partition by content and mark the first row in each run of duplicates as `kept`."""
    window = Window.partitionBy(partition).orderBy(
        "content", F.desc("preference"), F.asc_nulls_last("doc_id"), "tie"
    )
    return rows.withColumns(
        {
            "kept": ~F.lag("content").over(window).eqNullSafe(F.col("content")),
            "position": F.row_number().over(window),
            "weight": weight,
        }
    )


def _summarise_runs(rows: DataFrame, partition: str) -> DataFrame:
    """Number the runs of duplicates and add each run's first id and total weight to its rows."""
    cumulative_window = Window.partitionBy(partition).orderBy("position")
    run_window = (
        Window.partitionBy(partition, "run")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return rows.withColumn(
        "run", F.count_if("kept").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.first("doc_id").over(run_window),
            "group_size": F.sum("weight").over(run_window),
        }
    )
