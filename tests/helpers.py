"""Helpers to build test tables, inject job failures and compare results with reference SQL."""

import json
import os
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide import sql
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.sources.tables import POSTS, Table
from tagtide.storage.folders import Folder
from tagtide.streaming.jobs import StreamJob

START = datetime(2025, 5, 1, 4)

_ids = count(1_000_000)
_write_times = count(int(time.time()) - 3600)


def timestamp_at(second: float) -> datetime:
    """Return the timestamp `second` seconds after `START`."""
    return START + timedelta(seconds=second)


def make_post(
    second: float, text: str, lang: str | None = "en", **overrides: object
) -> dict:
    """Build a post from a new account, created and received at `timestamp_at(second)`."""
    defaults = {
        "post_id": next(_ids),
        "user_id": next(_ids),
        "created_at": timestamp_at(second),
    }
    return (
        defaults
        | {"received_at": timestamp_at(second), "text": text, "lang": lang}
        | overrides
    )


def delete(second: float, post_id: int) -> dict:
    return {"post_id": post_id, "user_id": 1, "received_at": timestamp_at(second)}


def make_line(second: float, raw_line: str) -> dict:
    return {
        "line_id": -next(_ids),
        "received_at": timestamp_at(second),
        "raw_line": raw_line,
    }


def make_message(
    second: float, event_name: str, payload: str | None = None, server_id: int = 1
) -> dict:
    return {
        "message_id": next(_ids),
        "server_id": server_id,
        "received_at": timestamp_at(second),
        "event_name": event_name,
        "payload": payload,
    }


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, table: Table, rows: Iterable[dict | tuple]) -> str:
    """Append a Parquet file to a table and return `data_dir`. Streams read files in write order."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    written_at = next(_write_times)
    temp_path = table_dir / f".{written_at}.parquet"
    pq.write_table(_arrow_table(table.schema, rows), temp_path)
    os.utime(temp_path, (written_at, written_at))
    temp_path.rename(table_dir / f"{written_at}.parquet")
    return str(data_dir)


def make_per_file_feed(
    spark: SparkSession, data_dir: str | Path, table: Table = POSTS
) -> Feed:
    """Create a feed that reads a stored table with one micro-batch per file."""
    return stored_feed(spark, data_dir, table, batch_bytes=1)


def run_with_crash_recovery(
    make_job: Callable[[], StreamJob], crash_in: int = 2
) -> StreamJob:
    """Crash a job between writing and committing a micro-batch, then resume with a new instance."""
    failing_job = make_job()
    original_process = failing_job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == crash_in:
            raise RuntimeError("planned crash")

    with (
        patch.object(failing_job, "process", process_and_fail),
        pytest.raises(StreamingQueryException, match="planned crash"),
    ):
        failing_job.run()
    restarted_job = make_job()
    restarted_job.run()
    assert restarted_job.dropped_as_late == 0
    return restarted_job


def read_in_filename_order(folder: Folder, *columns: str) -> list[tuple]:
    """Return a table's rows as seen by a consumer that reads its files in filename order."""
    rows = []
    for file in sorted(map(str, Path(folder.path).rglob("part-*"))):
        if file.endswith(".json"):
            rows += map(json.loads, Path(file).read_bytes().splitlines())
        else:
            rows += pq.read_table(file).to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return in_order(map(tuple, df.select(*columns or df.columns).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_reference_query(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query over the tables in `data_dir` and the shared CTEs; return sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return in_order(connection.sql(sql.with_shared_ctes(query)).fetchall())


@contextmanager
def temporary_confs(spark: SparkSession, confs: dict[str, str]) -> Iterator[None]:
    """Set Spark configs within a block. They are unset on exit, not restored to earlier values."""
    for key, value in confs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in confs:
            spark.conf.unset(key)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its tasks read from files."""

    def get_input_records_by_stage() -> dict[int, int]:
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return {
            s.stageId(): s.inputRecords()
            for s in map(stages.apply, range(stages.size()))
        }

    previous_stage_id = max(get_input_records_by_stage(), default=-1)
    action()
    return sum(
        n_rows
        for stage_id, n_rows in get_input_records_by_stage().items()
        if stage_id > previous_stage_id
    )


def assert_matches_statement(
    result: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Assert that `result` has the same columns and rows as the reference SQL statement `name`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql.load_statement(name))
        expected_columns, expected_rows = expected.columns, in_order(
            expected.fetchall()
        )
    assert result.columns == expected_columns
    if "double" in dict(result.dtypes).values():
        expected_rows = [tuple(map(_approx_if_float, row)) for row in expected_rows]
    assert collect_sorted_rows(result) == expected_rows


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
