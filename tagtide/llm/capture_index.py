"""Index the captures in a set of WARC archives, sorted by URL key and timestamp.

This is an external merge sort. Tasks read the archives and write their captures as sorted runs of
index lines. The runs are range-partitioned on sampled bounds, and one task per range merges its
slices of the runs with a loser tree. Bounds are whole lines, so even the captures of a single URL
can be spread across many tasks.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha1
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm import warc_records as records
from tagtide.llm.blocks import Batches
from tagtide.operators.frames import num_shuffle_partitions, repartition_fixed, staged
from tagtide.operators.joins import salted_join

RUN_LINES = 100_000
RANGE_LINES = 250_000

_SLICE_LINES = 256
_SLICE_SAMPLES_PER_RANGE = 20
_SLICES_SCHEMA = "run string, number bigint, lines array<string>"
_DETAILS_SCHEMA = (
    "url string, page_id bigint, record_type string, refers_to string, payload_bytes bigint, "
    "payload_digest string, stored struct<path: string, offset: bigint, length: bigint>"
)
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)


def index_captures(
    archives: DataFrame, run_lines: int = RUN_LINES, range_lines: int = RANGE_LINES
) -> DataFrame:
    """Build a sorted index of the response and revisit records in the archives at `path`.

    `position` is zero-based and ordered by `url_key`, `captured_at` and `record_id`, so a URL's
    captures are contiguous. Each row also has `url`, `page_id` and `record_type`, plus
    `payload_bytes`, the hex SHA-1 `payload_digest` and the payload location in `stored`.
    Revisits inherit those three from the original response, whose page id is `refers_to`. They are
    null if that response is missing from the archives. A corrupt archive fails the job.
    """

    def make_runs(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            lines, run_index = _index_lines(path), 0
            while run := sorted(islice(lines, run_lines)):
                starts = range(0, len(run), _SLICE_LINES)
                slices = [run[start : start + _SLICE_LINES] for start in starts]
                run_id, run_index = f"{path}#{run_index}", run_index + 1
                yield pa.record_batch(
                    {
                        "run": [run_id] * len(slices),
                        "number": list(starts),
                        "lines": slices,
                    }
                )

    runs = staged(
        repartition_fixed(archives.select("path")).mapInArrow(make_runs, _SLICES_SCHEMA)
    )
    range_bounds = _sample_range_bounds(runs, range_lines)

    def split_by_range(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(len(batch)):
                (row,) = batch.slice(i, 1).to_pylist()
                groups = groupby(
                    row["lines"], lambda line: bisect_right(range_bounds, line)
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        row | {"lines": list(lines), "range": range_id}
                        for range_id, lines in groups
                    ]
                )

    merged = staged(
        runs.mapInArrow(split_by_range, f"{_SLICES_SCHEMA}, range bigint")
        .repartition(len(range_bounds) + 1, "range")
        .groupBy("range")
        .applyInArrow(_merge_range, "range bigint, place bigint, line string")
    )
    return _resolve_revisits(_assign_positions(merged))


def url_key(url: str) -> str:
    """The sort key of a URL, such as `com,example)/a?x=1&y=2`, which keeps a site's pages together.

    Case, scheme, user, `www.`, a default port, the fragment and the order of arguments are ignored.
    """
    host, path, query = _URL.match(records.as_uri(url).lower()).groups("")
    hostname, _, port = re.sub(r"^www\d*\.|:(80|443)$", "", host).partition(":")
    host_key = ",".join(reversed(hostname.split("."))) + (port and f":{port}")
    return f"{host_key}){path or '/'}" + (
        query and "?" + "&".join(sorted(query.split("&")))
    )


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    # Node i has children 2i and 2i + 1, and run r is the leaf `n_runs + r`.
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _index_lines(path: str) -> Iterator[str]:
    """Yield one index line per capture: URL key, timestamp, record id and JSON details."""
    for record in records.read_file(path):
        fields = record.fields
        warc_type = record.fields["warc-type"]
        if warc_type not in (records.RESPONSE, records.REVISIT):
            continue
        url = fields["warc-target-uri"]
        details = {
            "url": url,
            "record_type": warc_type,
            "refers_to": fields.get("warc-refers-to"),
        }
        if "page-id" in fields:
            details["page_id"] = int(fields["page-id"])
        if warc_type == records.RESPONSE:
            payload = record.payload
            details["payload_bytes"] = len(payload)
            details["payload_digest"] = sha1(payload).hexdigest()
            details["stored"] = {
                "path": path,
                "offset": record.offset,
                "length": record.length,
            }
        timestamp = fields["warc-date"].removesuffix("Z")
        yield f"{url_key(url)} {timestamp} {fields['warc-record-id']} {json.dumps(details)}"


def _sample_range_bounds(runs: DataFrame, range_lines: int) -> list[str]:
    n_lines = runs.agg(F.sum(F.size("lines"))).first()[0] or 1
    n_ranges = max(
        num_shuffle_partitions(runs.sparkSession), math.ceil(n_lines / range_lines)
    )
    fraction = min(1.0, n_ranges * _SLICE_SAMPLES_PER_RANGE / n_lines)
    sample_df = runs.select(F.explode("lines")).sample(fraction, seed=0)
    sample = sorted(line for (line,) in sample_df.collect())
    return sorted(
        {sample[len(sample) * k // n_ranges] for k in range(1, n_ranges) if sample}
    )


def _merge_range(slices: pa.Table) -> pa.Table:
    slices = slices.sort_by([("run", "ascending"), ("number", "ascending")])
    by_run = groupby(zip(slices["run"].to_pylist(), slices["lines"]), itemgetter(0))
    runs = [
        chain.from_iterable(lines.as_py() for _, lines in list(run))
        for _, run in by_run
    ]
    lines = pa.array(merge_runs(runs), pa.string())
    range_ids = pa.repeat(slices["range"][0], len(lines))
    return pa.table(
        {"range": range_ids, "place": pa.array(range(len(lines))), "line": lines}
    )


def _assign_positions(merged: DataFrame) -> DataFrame:
    """Parse index lines into columns and convert per-range positions to global positions."""
    sizes = dict(merged.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(k, 0) for k in range(max(sizes, default=0))), initial=0
    )
    range_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("range")
    ]
    parts = F.split("line", " ", 4)
    return merged.select(
        (range_offset + F.col("place")).alias("position"),
        parts[0].alias("url_key"),
        parts[1].try_cast("timestamp_ntz").alias("captured_at"),
        parts[2].alias("record_id"),
        F.inline(F.array(F.from_json(parts[3], _DETAILS_SCHEMA))),
    )


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    captures = staged(captures)
    payload_cols = ["payload_bytes", "payload_digest", "stored"]
    responses = captures.filter(F.col("record_type") == records.RESPONSE).drop(
        "refers_to"
    )
    revisits = captures.filter(F.col("record_type") == records.REVISIT).drop(
        *payload_cols
    )
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
            "original"
        )
    )
    resolved = salted_join(revisits, originals, ["refers_to"], "left").drop("refers_to")
    resolved = resolved.select("*", "original.*").drop("original")
    return responses.unionByName(resolved, allowMissingColumns=True)
