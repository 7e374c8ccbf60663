"""Tables that a streaming job writes one micro-batch at a time.

Each batch writes to its own `batch=<id>` partition and reads only the output of earlier batches.
Writes are therefore idempotent when Spark replays a batch after a failure.
Batch IDs are zero-padded so that partition names sort in batch order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.operators.joins import lookup_join
from tagtide.storage.folders import Folder

_PREFIX = "batch="
_SUCCESS_MARKER = "_SUCCESS"


class BatchTable:
    """An append-only table with exactly-once batch writes."""

    def __init__(
        self, folder: Folder, schema: str, file_format: str = "parquet"
    ) -> None:
        self.folder = folder.create()
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format
        self._written: set[int] = set()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        if not self._is_done(batch_id):
            self.write(df, batch_id)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt.

        Use this instead of `append` for the output of a stateful stream, because Spark commits
        state only when the batch is evaluated.
        """
        (
            df.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema)
            )
            .write.mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .format(self.file_format)
            .save(self._folder_of(batch_id).path)
        )
        self._written.add(batch_id)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._load().drop("batch")

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches without scanning the others. Missing batches are skipped."""
        reader = self.folder.spark.read.schema(self.schema).format(self.file_format)
        stored_ids = [i for i in batch_ids if i in self._written or self._is_done(i)]
        return (
            reader.load([self._folder_of(i).path for i in stored_ids])
            if stored_ids
            else self.empty()
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.folder.spark.range(1).select(*null_cols).limit(0)

    def forget_before(self, batch_id: int) -> None:
        """Delete the batches before `batch_id` that this instance wrote."""
        self._keep_only([i for i in self._written if i >= batch_id])

    def _load(self) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        return (
            self.folder.spark.read.schema(schema)
            .format(self.file_format)
            .load(self.folder.path)
        )

    def _folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"{_PREFIX}{batch_id:010}"

    def _is_done(self, batch_id: int) -> bool:
        return (self._folder_of(batch_id) / _SUCCESS_MARKER).exists()

    def _batch_ids(self, before: int | None) -> list[int]:
        """List the stored batch IDs, newest first, optionally only those below `before`."""
        names = (name for name in self.folder.names() if name.startswith(_PREFIX))
        ids = (int(name.removeprefix(_PREFIX)) for name in names)
        return sorted((i for i in ids if before is None or i < before), reverse=True)

    def _keep_only(self, batch_ids: Collection[int | None]) -> None:
        """Delete the batches not in `batch_ids`, but only those that this instance wrote."""
        for stale_id in self._written.difference(batch_ids):
            self._folder_of(stale_id).discard()
            self._written.remove(stale_id)


class BatchStateStore(BatchTable):
    """State carried from one micro-batch to the next: rows plus a small JSON metadata file."""

    _NOTE = "_note.json"

    def save(
        self, df: DataFrame, batch_id: int, retained_ids: Collection[int] = ()
    ) -> DataFrame:
        """Write the state rows and read them back. `df` is evaluated even on replay.

        Of the earlier batches, only the previous one and those in `retained_ids` are kept.
        """
        self.write(df, batch_id)
        self._keep_only([*retained_ids, self._previous(batch_id), batch_id])
        return self.read_batch(batch_id)

    def save_note(self, metadata: Any, batch_id: int) -> None:
        """Write JSON metadata alongside the rows already saved for this batch."""
        self._folder_of(batch_id).write_json(self._NOTE, metadata)

    def rows_for(self, batch_id: int) -> DataFrame:
        """Return the latest state rows saved before this batch."""
        previous_id = self._previous(batch_id)
        return self.empty() if previous_id is None else self.read_batch(previous_id)

    def note_for(self, batch_id: int) -> Any:
        """Return the latest metadata saved before this batch, or None."""
        previous_id = self._previous(batch_id)
        return (
            None
            if previous_id is None
            else self._folder_of(previous_id).read_json(self._NOTE)
        )

    def _previous(self, batch_id: int) -> int | None:
        return next(iter(self._batch_ids(before=batch_id)), None)


class _Version(NamedTuple):
    """A batch partition holding the changes of `n_batches` batches, starting at batch `since`."""

    batch_id: int
    since: int
    n_batches: int


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows, and readers take the latest row per key. To limit read
    amplification, `merge_width` partitions of similar size are compacted into one, so the number
    of times a row is rewritten grows only logarithmically with the number of batches.
    """

    _MERGED = "_merged.json"

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], merge_width: int = 8
    ) -> None:
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.merge_width = merge_width

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently insert or replace rows by key. Keys must be unique within `df`."""
        active_versions = self._current(before=batch_id)
        if to_compact := self._due_for_merging(active_versions):
            updates = df.select(*self.schema.names, F.lit(batch_id).alias("batch"))
            self.write(
                self._newest(self._rows_of(to_compact).unionByName(updates)), batch_id
            )
            n_batches = 1 + sum(version.n_batches for version in to_compact)
            self._folder_of(batch_id).write_json(
                self._MERGED, [to_compact[-1].since, n_batches]
            )
        else:
            self.write(df, batch_id)
        self._keep_only([batch_id, *(version.batch_id for version in active_versions)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`."""
        active_versions = self._current(before)
        df = self._rows_of(active_versions)
        return self._newest(df) if len(active_versions) > 1 else df.drop("batch")

    def matching(self, df: DataFrame, before: int) -> DataFrame:
        """Like `read`, but only for the keys in `df`. Other keys are dropped before any shuffle."""
        if not (active_versions := self._current(before)):
            return self.empty()
        keys_df = df.select(*self.keys).distinct()
        return self._newest(
            lookup_join(self._rows_of(active_versions), keys_df, self.keys, "left_semi")
        )

    def _current(self, before: int | None) -> list[_Version]:
        """Return the committed versions not superseded by compaction, newest first."""
        versions = []
        for batch_id in self._batch_ids(before):
            if (not versions or batch_id < versions[-1].since) and self._is_done(
                batch_id
            ):
                folder = self._folder_of(batch_id)
                is_compacted = (folder / self._MERGED).exists()
                batch_span = (
                    folder.read_json(self._MERGED) if is_compacted else (batch_id, 1)
                )
                versions.append(_Version(batch_id, *batch_span))
        return versions

    def _due_for_merging(self, active_versions: list[_Version]) -> list[_Version]:
        """Select the versions to compact, newest first.

        Returns the longest prefix whose total batch count, including the incoming batch, is at
        least `merge_width` times that of its oldest version.
        """
        n_to_compact, n_batches = 0, 1
        for count, version in enumerate(active_versions, 1):
            n_batches += version.n_batches
            if n_batches >= self.merge_width * version.n_batches:
                n_to_compact = count
        return active_versions[:n_to_compact]

    def _rows_of(self, versions: list[_Version]) -> DataFrame:
        return self._load().filter(
            F.col("batch").isin([version.batch_id for version in versions])
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_values = [F.max_by(name, "batch").alias(name) for name in value_cols]
        return df.groupBy(*self.keys).agg(*latest_values).select(*self.schema.names)
