"""Write pages to WARC archives, deduplicating large payloads, and read payloads back.

Tasks write archives directly, using file names unique to each attempt. An archive becomes visible
only once Spark has committed its row to the `manifest` table, so orphaned files from failed or
duplicate task attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.llm import warc_records as records
from tagtide.llm.blocks import Batches, split_into_blocks
from tagtide.llm.rows import pack_passthrough, or_empty, unpack_passthrough
from tagtide.operators.frames import repartition_fixed, staged
from tagtide.operators.joins import hot_keys, salted_join
from tagtide.storage.folders import Folder

MANIFEST_SCHEMA = "path string, n_records bigint, n_bytes bigint"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_FETCH_BATCH_SIZE = 64


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Append a WARC record per page `(page_id, url, html)` to a folder and return its manifest.

    Among pages with an identical payload of at least `min_revisit_bytes`, the one with the largest
    ID is written as a response and the rest as revisits that refer to it. `captured_at` is a
    timezone-naive UTC timestamp. Archives roll over on reaching `archive_bytes`, and records are
    never split across files.

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and a null
    timestamp becomes `UNKNOWN_DATE`. Null IDs sort lowest. Duplicate rows yield identical records.
    """
    directory = folder.create().qualified()
    captures = _prepare_captures(pages, captured_at, min_revisit_bytes)
    capture = F.struct("page_id", "record_id", "url", "date")
    originals = staged(
        captures.filter(F.isnotnull("content"))
        .groupBy("content")
        .agg(F.max(capture).alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    # Use the record ID as the join key for small pages to avoid skew on the null key.
    captures = captures.withColumn("content", F.coalesce("content", "record_id"))
    skewed_keys = hot_keys(originals, ["content"])
    joined = salted_join(captures, originals, ["content"], "left", skewed_keys)
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            block.to_pylist() for block in split_into_blocks(batches)
        )
        for first_row in rows:
            path = f"{directory}/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            with records.create_file(path) as file:
                n_bytes = file.write(_info_record(compression_level))
                for row in chain([first_row], rows):
                    n_bytes += file.write(_capture_record(row, compression_level))
                    n_records += 1
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    rows = joined.select(
        "page_id", "record_id", "url", "date", "text", original.alias("original")
    )
    rows.mapInArrow(write_partition, MANIFEST_SCHEMA).write.mode("append").parquet(
        (folder / "manifest").path
    )
    return list_archives(folder)


def list_archives(folder: Folder) -> DataFrame:
    """Return a folder's committed archives as `(path, n_records, n_bytes)`."""
    return folder.spark.read.schema(MANIFEST_SCHEMA).parquet((folder / "manifest").path)


def fetch_payloads(
    captures: DataFrame, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Read the `payload` for each capture index row by seeking to its `stored` location."""

    def fetch_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _FETCH_BATCH_SIZE):
                sub_batch = batch.slice(start, _FETCH_BATCH_SIZE)
                payloads = []
                for path, locations in groupby(
                    sub_batch["stored"].to_pylist(), lambda loc: loc["path"]
                ):
                    file_system, fs_path = records.resolve_filesystem(path)
                    with file_system.open_input_file(fs_path) as file:
                        for location in locations:
                            member = file.get_stream(
                                location["offset"], location["length"]
                            )
                            payloads.append(next(records.parse(member)).payload)
                yield pa.record_batch(
                    {"carried": sub_batch["carried"], "payload": payloads}
                )

    lookups = captures.select(pack_passthrough(keep), "stored")
    schema = StructType([lookups.schema["carried"]]).add("payload", "binary")
    sorted_lookups = repartition_fixed(lookups, "carried").sortWithinPartitions(
        "stored"
    )
    return unpack_passthrough(
        sorted_lookups.mapInArrow(fetch_partition, schema), "payload"
    )


def _prepare_captures(
    pages: DataFrame, captured_at: Column | None, min_revisit_bytes: int
) -> DataFrame:
    """Add `date` and `record_id` to each page, plus a `content` digest for large payloads."""
    timestamp = F.lit(None) if captured_at is None else captured_at
    date = F.regexp_replace(timestamp.cast("string"), r"^(\S+) (.{8}).*", "$1T$2Z")
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "date", "content")), 256)
    # Format as a UUIDv8, the version that allows custom hash algorithms.
    record_id = F.regexp_replace(
        record_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    is_large = F.octet_length("text") >= min_revisit_bytes
    return (
        pages.select(
            "page_id",
            "url",
            F.coalesce(date, F.lit(UNKNOWN_DATE)).alias("date"),
            or_empty("html").cast("binary").alias("text"),
        )
        .withColumn("content", F.sha2("text", 256))
        .withColumns(
            {"record_id": record_id, "content": F.when(is_large, F.col("content"))}
        )
    )


def _info_record(compression_level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "Content-Type": "application/warc-fields",
    }
    return records.serialise(
        fields, b"software: tagtide\r\nformat: WARC 1.1\r\n", compression_level
    )


def _capture_record(row: dict, compression_level: int) -> bytes:
    payload, original = row["text"], row["original"]
    fields = {
        "WARC-Type": records.REVISIT if original else records.RESPONSE,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": records.as_uri(row["url"]),
        "WARC-Payload-Digest": records.labelled_digest(payload),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return records.serialise(
            fields, records.http_head(len(payload)) + payload, compression_level
        )
    fields |= {
        "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": records.as_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
    }
    return records.serialise(fields, records.http_head(len(payload)), compression_level)
