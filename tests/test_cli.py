"""Test that the CLI runs jobs with the given options and reports errors clearly."""

import pytest

from tagtide import cli, queries
from tagtide.sources.tables import FEED_LINES, POSTS
from tests.helpers import (
    make_line,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture(autouse=True)
def on_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def posts(tmp_path):
    return POSTS.path(
        write_table(
            tmp_path, POSTS, [make_post(0, "#a #a #b"), make_post(3600, "#c", "es")]
        )
    )


def test_live_applies_window_slide_and_size_options(spark, posts, folder):
    board_args = ["--window", "20", "--slide", "10", "--size", "1"]
    cli.main(["live", posts, folder.path, "--complete", *board_args])
    boards_df = spark.read.parquet((folder / "global_boards").path)
    assert collect_sorted_rows(boards_df, "window_end", "tag") == [
        *[(timestamp_at(10), "#a"), (timestamp_at(20), "#a")],
        *[(timestamp_at(3610), "#c"), (timestamp_at(3620), "#c")],
    ]
    with pytest.raises(SystemExit, match="state of another job"):
        cli.main(["live", posts, folder.path, "--complete"])


def test_live_quarantines_malformed_raw_lines(spark, tmp_path, folder):
    # The second line is intentionally truncated.
    write_table(
        tmp_path,
        FEED_LINES,
        [make_line(0, '{"id":1,"text":"#a"}'), make_line(1, '{"id":2,"te')],
    )
    cli.main(["live", FEED_LINES.path(tmp_path), folder.path, "--raw", "--complete"])
    assert spark.read.parquet((folder / "global_boards").path).count() == 12
    assert collect_sorted_rows(
        spark.read.parquet((folder / "quarantine").path), "raw_line", "reason"
    ) == [('{"id":2,"te', "not one complete JSON object")]


def test_live_fails_fast_if_output_is_unreachable(posts, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(SystemExit, match="the folder"):
        cli.main(["live", posts, str(tmp_path / "file" / "boards")])


def test_ingest_output_feeds_downstream_jobs(spark, tmp_path, folder):
    lines = [
        make_line(3600 * hour, '{"id":1,"text":"#a","lang":"en"}') for hour in range(2)
    ]
    ingest_dir = folder / "ingested"
    totals_dir = folder / "totals"
    write_table(tmp_path, FEED_LINES, lines)
    cli.main(
        ["follow", "ingest", FEED_LINES.path(tmp_path), ingest_dir.path, "--complete"]
    )
    cli.main(
        ["follow", "totals", (ingest_dir / "posts").path, totals_dir.path, "--complete"]
    )
    totals_df = spark.read.parquet((totals_dir / "totals").path)
    assert collect_sorted_rows(totals_df, "lang", "tag", "cnt") == [("en", "#a", 2)]


def test_backfill_respects_hour_range(posts, folder, capsys):
    cli.main(["backfill", posts, folder.path, "--first-hour", "2025-05-01T05"])
    manifest = capsys.readouterr().out
    assert "2025-05-01 05:00:00" in manifest and "04:00:00" not in manifest


def test_query_command_runs_query_by_name(spark, posts, tmp_path, folder):
    cli.main(["query", "hashtag_tokens", str(tmp_path), "--output", folder.path])
    assert collect_sorted_rows(spark.read.parquet(folder.path), "tag") == [
        ("#a",),
        ("#a",),
        ("#b",),
        ("#c",),
    ]


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == queries.__all__
    assert all(description.endswith(".") for description in descriptions.values())
