"""Schema drift detection: the fields and types observed in the raw feed, and when they appear."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import hour_start
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import lookup_join
from tagtide.sources.tables import FEED_LINES, Tables

ROOT = "$"

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_FIELD_STATS_SCHEMA = "hour_start timestamp_ntz, path string, json_type string, n_lines bigint, first bigint"


def profile_fields_by_hour(lines: DataFrame) -> DataFrame:
    """Return the JSON object count and first line ID for each hour, `path` and `json_type`.

    The schema is not known in advance, so each task parses its lines in Python and emits only
    partial aggregates. Top-level objects have the path `ROOT`.
    """

    def extract_fields(line: str) -> set[tuple[str, str]]:
        try:
            # NaN and Infinity are not valid JSON; `parse_constant=int` rejects them.
            parsed = json.loads(line, parse_int=float, parse_constant=int)
        except (ValueError, RecursionError):
            return set()
        fields = set()
        stack = [(ROOT, parsed)] if isinstance(parsed, dict) else []
        while stack:
            path, value = stack.pop()
            json_type = _JSON_TYPES.get(type(value), "null")
            fields.add((path.encode(errors="replace").decode(), json_type))
            if isinstance(value, dict):
                stack += ((f"{path}.{key}", member) for key, member in value.items())
            elif isinstance(value, list):
                stack += ((f"{path}[]", item) for item in value)
        return fields

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_counts, first_line_ids = Counter(), {}
            for line_id, hour, line in zip(
                *batch.sort_by("line_id").to_pydict().values()
            ):
                for field in extract_fields(line):
                    line_counts[hour, *field] += 1
                    first_line_ids.setdefault((hour, *field), line_id)
            if line_counts:
                columns = zip(
                    *(
                        (*key, line_counts[key], first_line_ids[key])
                        for key in line_counts
                    )
                )
                column_names = ["hour_start", "path", "json_type", "n_lines", "first"]
                yield pa.record_batch(list(map(list, columns)), column_names)

    return (
        lines.select("line_id", hour_start(), "raw_line")
        .filter(F.col("raw_line").contains("{"))
        .mapInArrow(count_fields, _FIELD_STATS_SCHEMA)
        .groupBy("hour_start", "path", "json_type")
        .agg(F.sum("n_lines").alias("n_lines"), F.min("first").alias("first_line_id"))
    )


def feed_schema_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the fields and types in each hour's raw lines, flagging new paths and new types."""
    fields = checkpointed(profile_fields_by_hour(FEED_LINES.read(spark, tables)))
    is_root = F.col("path") == ROOT
    hour = F.col("hour_start")
    object_counts = fields.filter(is_root).select(
        hour, F.col("n_lines").alias("n_objects")
    )
    change_type = (
        F.when(hour == F.min(hour).over(Window.partitionBy("path")), "new_path")
        .when(
            hour == F.min(hour).over(Window.partitionBy("path", "json_type")),
            "new_type",
        )
        .otherwise("known")
    )
    return (
        lookup_join(fields.filter(~is_root), object_counts, ["hour_start"])
        .withColumns(
            {"share": F.col("n_lines") / F.col("n_objects"), "change": change_type}
        )
        .drop("n_objects")
    )
