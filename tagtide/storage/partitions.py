"""Partitioned Parquet tables that are updated by overwriting whole partitions."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, epoch_seconds, hour_start
from tagtide.spec import EPOCH
from tagtide.storage.folders import Folder


def overwrite_partitions(
    rows: DataFrame, folder: Folder, rebalance: bool = True, **partition_cols: Column
) -> None:
    """Write `rows` with dynamic partition overwrite, leaving other partitions unchanged.

    Rebalancing splits a large partition across tasks and keeps a small one in a single file.
    Without it there is no shuffle, and each task writes a file for every partition it has rows for.
    """
    rows = rows.withColumns(partition_cols)
    (
        (rows.hint("rebalance", *partition_cols) if rebalance else rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(folder.path)
    )


def append_run(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write `rows` to the table's next `run=<number>` partition and read them back."""
    run_ids = (name.removeprefix("run=") for name in folder.create().names())
    path = (
        folder / f"run={1 + max(map(int, filter(str.isdigit, run_ids)), default=0)}"
    ).path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def hourly_partition_columns(time_col: str) -> dict[str, Column]:
    """Derive the `date` and `hour` partition columns from a timestamp column."""
    return {"date": F.col(time_col).cast("date"), "hour": F.hour(time_col)}


def partition_start() -> Column:
    """Return a partition's start time, derived from its `hourly_partition_columns`."""
    return F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz"))


def collect_distinct_hours(rows: DataFrame, time_col: str) -> list[datetime]:
    """Collect the distinct hours of a timestamp column in order, one per hourly partition."""
    return sorted(
        row.hour_start for row in rows.select(hour_start(time_col)).distinct().collect()
    )


class HourlyTable:
    """A table partitioned as `date=.../hour=...` on one of its timestamp columns."""

    def __init__(self, folder: Folder, schema: str, time_col: str) -> None:
        self.folder = folder.create()
        self.schema = schema
        self.time = time_col

    def read(self, hours: Collection[datetime] | None = None) -> DataFrame:
        """Read the whole table, or only the given hours using partition pruning."""
        reader = self.folder.spark.read.schema(f"{self.schema}, date date, hour int")
        rows = reader.parquet(self.folder.path)
        if hours is not None:
            rows = rows.filter(
                partition_start().isin([timestamp_ntz_lit(hour) for hour in hours])
            )
        return rows.drop("date", "hour")

    def hours(self) -> list[datetime]:
        """List the hours that have a partition."""
        return sorted(
            datetime.strptime(f"{date_dir} {hour_dir}", "date=%Y-%m-%d hour=%H")
            for date_dir in self.folder.names()
            if date_dir.startswith("date=")
            for hour_dir in (self.folder / date_dir).names()
        )

    def replace(
        self, rows: DataFrame, hours: Collection[datetime] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any others listed in `hours`.

        `rows` may be derived from this table, as old files remain until the write commits.
        If `hours` is given, `rows` is evaluated twice, so it should be cheap or checkpointed.
        """
        empty_hours = (
            set(hours) - set(collect_distinct_hours(rows, self.time)) if hours else ()
        )
        overwrite_partitions(
            rows, self.folder, rebalance, **hourly_partition_columns(self.time)
        )
        for hour in empty_hours:
            partition = self.folder / f"date={hour.date()}" / f"hour={hour.hour}"
            rows.limit(0).write.mode("overwrite").parquet(partition.path)


class TimePartitionedTable:
    """A table partitioned into short time slices, so that an update rewrites only a few files."""

    def __init__(
        self, folder: Folder, schema: str, time_col: str, seconds: int
    ) -> None:
        self.folder = folder.create()
        self.schema = schema
        self.seconds = seconds
        self.slice = F.floor(epoch_seconds(time_col) / seconds)

    def slices_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct slice IDs of `rows`, which must have the table's time column."""
        return {
            slice_id
            for (slice_id,) in rows.select(self.slice).dropna().distinct().collect()
        }

    def has_slices(self, start: datetime, seconds: int) -> bool:
        """Return whether any partition, even an empty one, overlaps `[start, start + seconds)`."""
        start_sec = int((start - EPOCH).total_seconds())
        first_id = start_sec // self.seconds
        last_id = (start_sec + seconds - 1) // self.seconds
        return any(
            self._folder_of(slice_id).exists()
            for slice_id in range(first_id, last_id + 1)
        )

    def read(self, slice_ids: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given slices using partition pruning."""
        reader = self.folder.spark.read.schema(f"{self.schema}, slice bigint")
        rows = reader.parquet(self.folder.path)
        return (
            rows if slice_ids is None else rows.filter(F.col("slice").isin(*slice_ids))
        ).drop("slice")

    def replace(
        self, rows: DataFrame, slice_ids: Collection[int], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate any others in `slice_ids`.

        `rows` is evaluated once. Every write generates new file names, so a partition whose file
        listing is unchanged received no rows.
        """
        previous_files = {slice_id: self._files_of(slice_id) for slice_id in slice_ids}
        overwrite_partitions(rows, self.folder, rebalance, slice=self.slice)
        for slice_id, files in previous_files.items():
            if files and files == self._files_of(slice_id):
                rows.limit(0).write.mode("overwrite").parquet(
                    self._folder_of(slice_id).path
                )

    def _folder_of(self, slice_id: int) -> Folder:
        return self.folder / f"slice={slice_id}"

    def _files_of(self, slice_id: int) -> set[str]:
        folder = self._folder_of(slice_id)
        return set(folder.names()) if folder.exists() else set()
