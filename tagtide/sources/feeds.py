"""Feeds: streaming sources backed by files or Kafka topics."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import from_instant
from tagtide.operators.frames import union_all
from tagtide.sources.tables import POSTS, Table
from tagtide.storage.folders import Folder

# Default limit on the file bytes read per core in one micro-batch. A feed can override it.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024

# A Kafka record's line id packs the offset into this many low bits and the partition above them.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class Feed:
    """A streaming source and the metadata a job needs to read it without data loss.

    Attributes:
        path: A directory that files are moved into once complete, a single file, or a Kafka topic.
        table: The table that declares the row schema.
        source_format: A Spark source format. With `text` or `kafka`, the rows are raw feed lines.
        disorder_seconds: Maximum lateness of a row relative to the newest row in earlier files.
        batch_bytes: Maximum bytes per micro-batch; None uses `BATCH_BYTES_PER_CORE`.
        is_complete: Whether the feed is bounded, so that a job can close its final windows.
        ends_at: The latest arrival time of a bounded feed; None if it is empty.
        n_rows: The row count of a bounded feed, if known.
        is_stamped: Whether `received_at` is set to the processing time as rows are read.
        patience_seconds: Idle timeout for a feed with its own timestamps, after which boards
            advance by wall-clock time from the latest arrival. If None, they wait for the next row.
        decode: Transforms the rows into the job's input format, such as raw lines into posts.
        options: Additional Spark reader options, such as `kafka.bootstrap.servers`.
    """

    path: str
    table: Table = POSTS
    source_format: str = "parquet"
    disorder_seconds: int = 0
    batch_bytes: int | None = None
    is_complete: bool = False
    ends_at: datetime | None = None
    n_rows: int | None = None
    is_stamped: bool = False
    patience_seconds: int | None = None
    decode: Callable[[DataFrame], DataFrame] | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        df = self._source(spark)
        if self.is_stamped:
            df = union_all([df, read_tick_stream(spark)]).select(*df.columns)
            df = df.withColumn("received_at", _batch_time())
        return self.decode(df) if self.decode else df

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the feed's current files as a batch DataFrame."""
        reader = spark.read.format(self.source_format).options(**self.options)
        return reader.schema(self.table.schema).load(self.path)

    def budget(self, spark: SparkSession) -> int:
        """Return the maximum number of file bytes to read per micro-batch."""
        return (
            self.batch_bytes
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def _source(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.source_format).options(**self.options)
        if self.source_format == "kafka":
            return kafka_records_to_lines(reader.option("subscribe", self.path).load())
        reader = reader.option("maxBytesPerTrigger", self.budget(spark))
        path = self.path
        if Folder(spark, path).is_file():
            # The file source accepts only directories and globs, so match a single file by glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        if self.source_format == "text":
            line_id = F.lit(None).cast("long").alias("line_id")
            return reader.load(path).select(line_id, F.col("value").alias("raw_line"))
        return reader.schema(self.table.schema).load(path)


def kafka_records_to_lines(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed lines, using the record timestamp as `received_at`."""
    line_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        line_id.alias("line_id"),
        from_instant(F.col("timestamp")).alias("received_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_line"),
    )


def stored_feed(
    spark: SparkSession,
    data_dir: str,
    table: Table = POSTS,
    batch_bytes: int | None = None,
) -> Feed:
    """Create a bounded feed from a table in `data_dir`. See `create_replay_feed`."""
    return create_replay_feed(
        spark, table.path(data_dir), table, batch_bytes=batch_bytes
    )


def create_replay_feed(
    spark: SparkSession,
    path: str,
    table: Table = POSTS,
    source_format: str = "parquet",
    batch_bytes: int | None = None,
) -> Feed:
    """Create a bounded feed from stored files, so that a job drops no rows and closes every window.

    A single scan finds the latest arrival time and how far the files' time ranges overlap.
    It collects one row per file to the driver, comparable to Spark's own file listing.
    """
    feed = Feed(path, table, source_format, batch_bytes=batch_bytes, is_complete=True)
    written_at = F.unix_millis("_metadata.file_modification_time").alias("written_at")
    file_stats = (
        feed.stored(spark)
        .filter(F.isnotnull("received_at"))
        .groupBy(written_at, "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.min("received_at").alias("oldest"),
            F.max("received_at").alias("newest"),
            F.count("*").alias("n_rows"),
        )
        .collect()
    )
    empty_file_bytes = Folder(spark, path).size() - sum(
        file.file_size for file in file_stats
    )
    return replace(
        feed,
        ends_at=max((file.newest for file in file_stats), default=None),
        n_rows=sum(file.n_rows for file in file_stats),
        disorder_seconds=_max_out_of_order_seconds(
            sorted(file_stats), feed.budget(spark) - empty_file_bytes
        ),
    )


def read_tick_stream(spark: SparkSession) -> DataFrame:
    """Emit one `ticked_at` row per trigger, so that micro-batches run even if no data arrives."""
    source = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return source.load().select(_batch_time().alias("ticked_at"))


def _batch_time() -> Column:
    """Return the micro-batch start time. Spark checkpoints it, so it is stable across retries."""
    return from_instant(F.current_timestamp())


def _max_out_of_order_seconds(file_stats: list[Row], first_batch_bytes: int) -> int:
    """Return the maximum lateness of any file relative to what earlier micro-batches may read."""
    max_seen = datetime.min
    max_lateness = timedelta(0)
    n_bytes = 0
    for _, group in groupby(file_stats, lambda file: file.written_at):
        # Files are read in order of modification time, with ties in arbitrary order.
        group = list(group)
        newest = max(max_seen, *(file.newest for file in group))
        n_bytes += sum(file.file_size for file in group)
        if n_bytes > first_batch_bytes:
            oldest = min(file.oldest for file in group)
            max_lateness = max(
                max_lateness, (newest if len(group) > 1 else max_seen) - oldest
            )
        max_seen = newest
    return math.ceil(max_lateness.total_seconds())
