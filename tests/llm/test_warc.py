import gzip
from datetime import datetime, timedelta
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.llm import queries, warc_records
from tagtide.llm.capture_index import index_captures, merge_runs, url_key
from tagtide.llm.tables import PAGES
from tagtide.llm.warc import list_archives, fetch_payloads, write_archives
from tests.helpers import make_df, in_order, collect_sorted_rows, write_table
from tests.llm.corpus import ODD_TEXTS, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab", max_size=3), max_size=6), max_size=12))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(list(map(sorted, runs)))) == sorted(
        x for run in runs for x in run
    )


def test_url_key_canonicalizes_urls():
    assert (
        url_key("HTTPS://me@www.Example.com:443/A?y=2&x=1#top")
        == "com,example)/a?x=1&y=2"
    )
    assert url_key("http://blog.example.com:8080") == "com,example,blog:8080)/"
    assert url_key("no url\n") == ")no%20url%0a"


def test_query_marks_large_duplicate_payloads_as_revisits(spark, tmp_path):
    # A payload that resembles a WARC record, and payloads of 999 and 1000 bytes.
    edge_case_payloads = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "é" * 499 + "x",
        "é" * 500,
    ]
    payloads = [*ODD_TEXTS, *edge_case_payloads] * 3
    urls = [None, "", "http://a.org/ x\r\nWARC-Type: revisit", "http://é.org/"]
    rows = [(k, urls[k % 4], html) for k, html in enumerate(payloads)]
    last_id_by_html = {html: k for k, html in enumerate(payloads)}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = (
            ("revisit", last_id_by_html[html])
            if len(payload) >= 1000 and page_id != last_id_by_html[html]
            else None
        )
        expected.append(
            (
                page_id,
                len(payload),
                sha1(payload).hexdigest(),
                *(revisit or ("response", None)),
            )
        )
    result_df = queries.archived_captures(spark, write_table(tmp_path, PAGES, rows))
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == expected


def test_capture_index_is_sorted_across_runs_and_payloads_round_trip(spark, folder):
    rows = [
        (
            k,
            (
                "http://hot.example.org/"
                if k % 2
                else f"http://www.site{k % 37}.example.com/{k % 3}"
            ),
            generate_text(k % 90, 400),
            datetime(2025, 1, 1) + timedelta(hours=k * 7919 % 1000),
        )
        for k in range(600)
    ]
    rows += [rows[-1], rows[1], (None, None, rows[0][2], None)]
    pages_df = make_df(
        spark, f"{PAGES.schema}, fetched timestamp_ntz", rows
    ).repartition(3)
    archives_df = write_archives(
        pages_df, folder, F.col("fetched"), archive_bytes=40_000
    )
    paths = [
        Path(warc_records.resolve_filesystem(path)[1])
        for (path,) in collect_sorted_rows(archives_df, "path")
    ]
    assert len(paths) > 6
    decompressed = b"".join(gzip.decompress(path.read_bytes()) for path in paths)
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 91

    # Simulate a partial file left by a lost executor.
    (Path(folder.path) / "unfinished.warc.gz").write_bytes(paths[0].read_bytes()[:-9])
    index_df = index_captures(list_archives(folder), run_lines=40, range_lines=50)
    index_rows = collect_sorted_rows(index_df, "position", "url_key", "captured_at")
    sort_keys = [
        (url_key(url), fetched_at or datetime(1970, 1, 1))
        for _, url, _, fetched_at in rows
    ]
    assert index_rows == [
        (position, *key) for position, key in enumerate(sorted(sort_keys))
    ]
    assert collect_sorted_rows(fetch_payloads(index_df)) == in_order(
        (row[0], row[2].encode()) for row in rows
    )


def test_parse_rejects_truncated_archive():
    record = warc_records.serialise({"WARC-Type": "resource"}, b"content", 1)
    with pytest.raises(ValueError, match="cut off"):
        list(warc_records.parse(pa.BufferReader(record + record[:-1])))
