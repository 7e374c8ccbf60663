"""Directory helpers for Hadoop-compatible file systems, and the shared working directory."""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session whose Hadoop configuration is used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        file_system, path = self._resolve()
        return [entry.getPath().getName() for entry in file_system.listStatus(path)]

    def create(self) -> Folder:
        """Create the directory if it doesn't exist. Raises `OSError` on failure."""
        try:
            file_system, path = self._resolve()
            created = file_system.mkdirs(path)
        except (Py4JJavaError, PySparkException) as error:
            raise OSError(f"can't reach the folder {self.path}") from error
        if not created:
            raise OSError(f"can't create the folder {self.path}")
        return self

    def discard(self) -> None:
        """Delete recursively. Use only on working directories the caller created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def write_json(self, name: str, value: Any) -> None:
        """Write a small value to the JSON file `name`. Timestamps are serialized as strings."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(json.dumps(value, default=str).encode())

    def read_json(self, name: str) -> Any:
        file_system, path = (self / name)._resolve()
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


class TimestampLog:
    """A small, append-only set of timestamps, stored as file names so that adding one is atomic."""

    _NAME = "%Y-%m-%dT%H-%M-%S.json"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder.create()

    def add(self, timestamp: datetime, metadata: Any = None) -> None:
        self.folder.write_json(timestamp.strftime(self._NAME), metadata)

    def note(self, timestamp: datetime) -> Any:
        """Return a timestamp's metadata, or None if it is missing or was truncated by a crash."""
        name = timestamp.strftime(self._NAME)
        try:
            return (
                self.folder.read_json(name) if (self.folder / name).exists() else None
            )
        except json.JSONDecodeError:
            return None

    def times(self) -> list[datetime]:
        return sorted(
            datetime.strptime(name, self._NAME) for name in self.folder.names()
        )


def write_metrics(folder: Folder, name: str, **metrics: Any) -> None:
    """Log a job's metrics and write them to `<name>.json` in its directory."""
    log.info("%s: %s", name, metrics)
    folder.write_json(f"{name}.json", metrics)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="tagtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def job_folder(spark: SparkSession, name: str, path: str | None = None) -> Folder:
    """Get or create the directory `path`, defaulting to a unique one for this run of job `name`."""
    if path is not None:
        return Folder(spark, path).create()
    return (shared_folder(spark) / "tagtide" / f"{name}-{uuid.uuid4().hex}").create()
