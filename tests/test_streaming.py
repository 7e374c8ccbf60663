"""Tests that streaming results are unaffected by micro-batch boundaries, failures and restarts."""

import json
import signal
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tagtide import queries
from tagtide.operators.display import read_displayed_languages
from tagtide.operators.frames import staged
from tagtide.operators.timeline import Timeline
from tagtide.operators.windows import pane_counts
from tagtide.sources.feeds import Feed, kafka_records_to_lines, stored_feed
from tagtide.sources.tables import (
    FEED_LINES,
    LANG_BLACKLIST,
    LANG_DIM,
    POST_DELETES,
    POSTS,
    RELAY_MESSAGES,
)
from tagtide.spec import BoardSpec
from tagtide.storage.batches import BatchTable
from tagtide.streaming import publishers
from tagtide.streaming.alerts import QuietLanguagePublisher
from tagtide.streaming.deletes import QuickDeletesJob
from tagtide.streaming.deliveries import EventTimeJob, FirstDeliveryJob
from tagtide.streaming.jobs import STOP_FILE, SideTableJob
from tagtide.streaming.life_cycle import ColdRestartPublisher, IdleStopPublisher
from tagtide.streaming.outlets import (
    NUMBERED_MESSAGES_SCHEMA,
    KafkaSink,
    to_kafka_records,
)
from tagtide.streaming.raw_feed import IngestJob
from tagtide.streaming.relay import RelayJob
from tagtide.streaming.slides import SlideJob, SlideBatch
from tagtide.streaming.tag_state import (
    DecayedScoresJob,
    RunningTotalsJob,
    TagSessionsJob,
)
from tagtide.streaming.variety import CardinalityJob
from tests import odd_rows
from tests.helpers import (
    assert_matches_statement,
    delete,
    run_reference_query,
    make_per_file_feed,
    make_df,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    count_rows_read,
    run_with_crash_recovery,
    read_in_filename_order,
    write_table,
)


def utc_now():
    return datetime.now(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory):
    """Write three files per source table, with overlapping times, gaps and cross-file duplicates."""
    folder = tmp_path_factory.mktemp("pieces")
    duplicate = make_post(2, "#a #b", post_id=1, user_id=1)
    posts_by_file = [
        [
            duplicate,
            make_post(12, "#b #b", None),
            make_post(20, "#late", created_at=timestamp_at(-101)),
            make_post(85, ""),
        ],
        [
            make_post(30, "#c", "es"),
            duplicate,
            make_post(100, "#a", "es", user_id=1, created_at=timestamp_at(-20)),
        ],
        [
            duplicate | {"received_at": timestamp_at(99)},
            make_post(260, "#d", created_at=timestamp_at(400)),
        ],
    ]
    lines = odd_rows.lines()
    messages = odd_rows.messages()
    for file_index, posts in enumerate(posts_by_file):
        write_table(folder, POSTS, posts)
        write_table(
            folder, POST_DELETES, [delete(40 + 300 * file_index, 1), delete(40, 1)]
        )
        write_table(folder, FEED_LINES, lines[file_index::3])
    messages.sort(key=lambda row: row["received_at"])
    for chunk in (
        messages[:150] + messages[160:170],
        messages[150:160],
        messages[170:],
    ):
        write_table(folder, RELAY_MESSAGES, chunk)
    write_table(
        folder, LANG_DIM, [(code, "live", "Name") for code in ("en", "es", "fr", "de")]
    )
    return write_table(folder, LANG_BLACKLIST, [("de",)])


def test_dashboard_alerts_and_cold_restarts_recover_after_crash(spark, pieces, folder):
    def make_publishers():
        languages = read_displayed_languages(spark, pieces)
        return {
            "live_dashboard_state": publishers.DashboardPublisher(folder, languages),
            "stream_quiet_languages": QuietLanguagePublisher(folder, languages),
            "idle_stop_cold_restarts": ColdRestartPublisher(folder),
        }

    feed = make_per_file_feed(spark, pieces)
    # Without a row count, heartbeats close the feed in a fourth micro-batch.
    feed = replace(feed, n_rows=None)
    run_with_crash_recovery(
        lambda: SlideJob(feed, folder, list(make_publishers().values()), drained=False),
        crash_in=3,
    )
    for name, publisher in make_publishers().items():
        assert_matches_statement(publisher.read(), name, pieces)
    restart_publisher = ColdRestartPublisher(folder)
    stops = collect_sorted_rows(
        restart_publisher.read().filter("outcome = 'stop'"), "run_no", "window_end"
    )
    assert (
        stops
        and collect_sorted_rows(
            restart_publisher.runs.read().dropna(), "run_no", "stopped_at"
        )
        == stops
    )


def test_idle_stop_persists_across_restarts(spark, pieces, folder):
    def make_job():
        publisher = IdleStopPublisher(folder, [publishers.GlobalBoardPublisher(folder)])
        return SlideJob(make_per_file_feed(spark, pieces), folder, [publisher])

    job = run_with_crash_recovery(make_job)
    assert_matches_statement(job.publishers[0].read(), "stream_until_idle", pieces)
    [(stop_at,)] = run_reference_query(pieces, "FROM idle_stop")
    assert max(
        collect_sorted_rows(
            publishers.GlobalBoardPublisher(folder).read(), "window_end"
        )
    ) < (stop_at,)
    assert make_job().should_stop()


@pytest.mark.parametrize(
    ("name", "kind", "publisher"),
    [
        ("stream_event_time_boards", EventTimeJob, publishers.LanguageBoardPublisher),
        (
            "stream_first_delivery_boards",
            FirstDeliveryJob,
            publishers.GlobalBoardPublisher,
        ),
    ],
)
def test_corrected_boards_recover_after_crash(
    spark, pieces, folder, name, kind, publisher
):
    feed = make_per_file_feed(spark, pieces)
    crash_batch_id = 2 if kind is EventTimeJob else 3
    run_with_crash_recovery(
        lambda: kind(feed, folder, [publisher(folder)]), crash_batch_id
    )
    assert_matches_statement(publisher(folder).read(), name, pieces)


@pytest.mark.parametrize(
    ("name", "kind", "result"),
    [
        ("stream_running_tag_totals", RunningTotalsJob, lambda job: job.totals.read()),
        ("stream_decayed_tag_scores", DecayedScoresJob, lambda job: job.scores()),
        ("stream_tag_sessions", TagSessionsJob, lambda job: job.sessions.read()),
    ],
)
def test_tag_state_recovers_after_crash(spark, pieces, folder, name, kind, result):
    feed = make_per_file_feed(spark, pieces)
    assert_matches_statement(
        result(run_with_crash_recovery(lambda: kind(feed, folder))), name, pieces
    )


def test_scores_decay_over_many_half_lives(spark, tmp_path, folder):
    posts = [
        make_post(0, "#old #a"),
        make_post(7199, "#a"),
        make_post(7201, "#a"),
        make_post(7202, ""),
    ]
    job = DecayedScoresJob(
        make_per_file_feed(spark, write_table(tmp_path, POSTS, posts)), folder, 1
    )
    job.run()
    assert dict(collect_sorted_rows(job.scores(), "tag", "score")) == pytest.approx(
        {"#a": 0.625, "#old": 0}
    )


def test_cardinality_sketches_recover_after_crash(spark, pieces, folder):
    feed = make_per_file_feed(spark, pieces)
    reference_sql = """
        SELECT window_end, count(*), count(DISTINCT tag), count(DISTINCT user_id)
        FROM window_uses GROUP BY window_end"""
    job = run_with_crash_recovery(lambda: CardinalityJob(feed, folder))
    assert collect_sorted_rows(job.variety.read()) == run_reference_query(
        pieces, reference_sql
    )


def test_deletes_join_posts_exactly_once_in_any_arrival_order(spark, pieces, folder):
    feeds = make_per_file_feed(spark, pieces), make_per_file_feed(
        spark, pieces, POST_DELETES
    )
    job = run_with_crash_recovery(lambda: QuickDeletesJob(*feeds, folder))
    assert_matches_statement(job.matches.read(), "stream_quickly_deleted_tags", pieces)


def test_relay_recovers_server_state_and_forwards_messages_unchanged(
    spark, pieces, folder
):
    feed = make_per_file_feed(spark, pieces, RELAY_MESSAGES)
    job = run_with_crash_recovery(lambda: RelayJob(feed, folder), crash_in=3)
    assert_matches_statement(job.decisions.read(), "relay_decisions", pieces)
    relayed_ids_sql = "SELECT message_id FROM decisions WHERE action = 'relay'"
    assert collect_sorted_rows(job.relayed.read()) == run_reference_query(
        pieces, f"FROM relay_messages WHERE message_id IN ({relayed_ids_sql})"
    )
    assert collect_sorted_rows(
        job.control_log.read(), "message_id", "action"
    ) == run_reference_query(
        pieces,
        "SELECT message_id, action FROM decisions WHERE action IN ('launch', 'shutdown')",
    )


def test_ingest_routes_each_raw_line_to_its_table_exactly_once(spark, pieces, folder):
    feed = make_per_file_feed(spark, pieces, FEED_LINES)
    job = run_with_crash_recovery(lambda: IngestJob(feed, folder), crash_in=1)
    assert_matches_statement(job.posts(), "ingest_feed_lines", pieces)
    line_counts = dict(
        queries.feed_line_audit(spark, pieces).groupBy("kind").sum("n_lines").collect()
    )
    assert (
        collect_sorted_rows(job.deletes.read(), "post_id", "user_id")
        == [(4, 9)] * line_counts["delete"]
    )
    assert (
        job.quarantine.read().dropna().count()
        == line_counts["malformed"] + line_counts["invalid"]
    )
    assert (folder / "posts" / "date=2025-05-01" / "hour=4").exists()


def test_empty_feed_produces_no_slides(spark, tmp_path):
    assert queries.stream_top_tags_messages(
        spark, write_table(tmp_path, POSTS, [])
    ).isEmpty()


def test_late_posts_are_quarantined_and_reported(spark, pieces, folder):
    queries.stream_event_time_boards(spark, pieces, folder.path)
    assert collect_sorted_rows(
        spark.read.parquet((folder / "late_posts").path), "text"
    ) == [("#late",)]
    assert folder.read_json("lateness.json")["late_rows"] == 1


def test_restart_reads_only_new_files_and_counts_dropped_late_rows(
    spark, tmp_path, folder
):
    def catch_up(posts):
        if posts:
            write_table(tmp_path, POSTS, posts)
        job = SlideJob(
            Feed(POSTS.path(tmp_path)),
            folder,
            [publishers.GlobalBoardPublisher(folder)],
        )
        job.catch_up()
        rows_read = sum(progress.numInputRows for progress in job.query.recentProgress)
        return (
            rows_read,
            job.dropped_as_late,
            collect_sorted_rows(job.publishers[0].read()),
        )

    catch_up([make_post(0, "#a"), make_post(6, "#a")])
    expected_boards = [(timestamp_at(5), 1, "#a", 1), (timestamp_at(10), 1, "#a", 3)]
    assert catch_up(
        [make_post(1, "#missed"), make_post(7, "#a"), make_post(10, "")]
    ) == (3, 1, expected_boards)
    assert catch_up([]) == (0, 0, expected_boards)
    assert read_in_filename_order(folder / "missed_posts", "text") == [("#missed",)]


@pytest.mark.parametrize("means", ["file", "signal"])
def test_streaming_job_shuts_down_gracefully(spark, tmp_path, folder, means):
    class StopRequestingPublisher(publishers.GlobalBoardPublisher):
        def publish(self, slides):
            if means == "file":
                Path(folder.path, STOP_FILE).touch()
            else:
                signal.raise_signal(signal.SIGTERM)
            super().publish(slides)

    write_table(tmp_path, POSTS, [make_post(0, "#a"), make_post(5, "")])
    job = SlideJob(
        Feed(POSTS.path(tmp_path)), folder, [StopRequestingPublisher(folder)]
    )
    active_on_signal = []
    previous_handler = signal.signal(
        signal.SIGTERM, lambda *_: active_on_signal.append(job.query.isActive)
    )
    try:
        job.run()
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    assert active_on_signal == ([False] if means == "signal" else [])
    assert job.query.exception() is None
    assert collect_sorted_rows(job.publishers[0].read()) == [
        (timestamp_at(5), 1, "#a", 1)
    ]


def test_in_flight_batch_completes_before_shutdown(spark, pieces, folder):
    job = IngestJob(Feed(FEED_LINES.path(pieces), FEED_LINES), folder)
    job.should_stop = (folder / "_checkpoint" / "offsets" / "0").exists
    job.run()
    assert_matches_statement(job.posts(), "ingest_feed_lines", pieces)


def test_side_job_failure_stops_main_job(spark, pieces, folder):
    feed = Feed(POSTS.path(pieces))
    error_col = F.raise_error(F.lit("planned failure")).alias("value")
    table = BatchTable(folder / "side", "value string")
    job = SlideJob(feed, folder, [publishers.GlobalBoardPublisher(folder)])
    with pytest.raises(StreamingQueryException, match="planned failure"):
        job.run_with(
            SideTableJob(feed, table, lambda posts_df: posts_df.select(error_col))
        )
    assert not spark.streams.active


def test_wall_clock_job_publishes_without_input_until_idle_timeout(spark, tmp_path):
    write_table(
        tmp_path,
        POSTS,
        [make_post(0, "#a #a"), make_post(9999, "#b", None), make_post(5, "")],
    )
    started_at = utc_now()
    published_df = queries.wall_clock_live_boards(spark, tmp_path, spec=BoardSpec(3, 1))
    finished_at = utc_now()
    window_ends, outcomes = zip(
        *collect_sorted_rows(published_df.select("window_end", "outcome").distinct())
    )
    assert outcomes == (*["board"] * 3, *["blank"] * 4, "stop")
    assert [(end - window_ends[0]).total_seconds() for end in window_ends] == list(
        range(8)
    )
    assert started_at < window_ends[0] and window_ends[-1] <= finished_at
    entries_df = (
        published_df.filter("rank > 0")
        .groupBy("board", "lang", "rank", "tag", "cnt")
        .count()
    )
    assert collect_sorted_rows(entries_df) == [
        ("global", None, 1, "#a", 2, 3),
        ("global", None, 2, "#b", 1, 3),
        ("language", None, 1, "#b", 1, 3),
        ("language", "en", 1, "#a", 2, 3),
    ]


def test_wall_clock_job_restarts_without_data_loss_or_early_output(
    spark, tmp_path, folder
):
    class ClockCheckingPublisher(publishers.GlobalBoardPublisher):
        has_seen_all = False

        def publish(self, slides):
            assert slides.timeline.last_end <= utc_now() < deadline
            super().publish(slides)
            self.has_seen_all = self.read().filter("tag = '#after'").count() == 3

        def is_finished(self):
            return self.has_seen_all

    texts, deadline = iter(["#before", "#after"]), utc_now() + timedelta(minutes=3)

    def make_job():
        path = POSTS.path(write_table(tmp_path, POSTS, [make_post(0, next(texts))]))
        return SlideJob(
            Feed(path, is_stamped=True),
            folder,
            [ClockCheckingPublisher(folder)],
            BoardSpec(3, 1),
        )

    run_with_crash_recovery(make_job, crash_in=0)
    boards_df = ClockCheckingPublisher(folder).read()
    assert collect_sorted_rows(boards_df.groupBy("tag").sum("cnt")) == [
        ("#after", 3),
        ("#before", 3),
    ]


def test_job_drains_and_stops_on_idle_feed_but_not_on_earlier_gap(
    spark, tmp_path, folder
):
    write_table(
        tmp_path,
        POSTS,
        [make_post(0.5, "#a"), make_post(9, "#b #b"), make_post(10.9, "")],
    )
    published_df = queries.stream_boards_through_silence(
        spark, tmp_path, folder.path, BoardSpec(2, 1)
    )
    board_a, board_b, blank = (
        ("board", 1, "#a", 1),
        ("board", 1, "#b", 2),
        ("blank", 0, None, None),
    )
    slides = [
        board_a,
        board_a,
        *[blank] * 7,
        board_b,
        board_b,
        *[blank] * 4,
        ("stop", 0, None, None),
    ]
    assert collect_sorted_rows(published_df) == [
        (timestamp_at(end), *slide) for end, slide in enumerate(slides, 1)
    ]
    empty_input_dir = write_table(tmp_path / "empty", POSTS, [])
    assert queries.stream_boards_through_silence(spark, empty_input_dir).isEmpty()


def test_blank_slides_of_idle_feed_are_detected_in_single_scan(spark, folder):
    posts_df = make_df(spark, POSTS.schema, [make_post(1, f"#{i}") for i in range(100)])
    panes_df = staged(pane_counts(posts_df, ["lang"]))
    slides = SlideBatch(
        1, Timeline(timestamp_at(60), timestamp_at(95)), panes_df, 11, timestamp_at(1)
    )
    publisher = IdleStopPublisher(folder, [], only_in_silence=True)
    rows_read = count_rows_read(spark, lambda: publisher.publish(slides))
    outcomes = ["board", *["blank"] * 4, "stop"]
    assert collect_sorted_rows(publisher.outcomes.read()) == list(
        zip(map(timestamp_at, range(60, 90, 5)), outcomes)
    )
    assert rows_read < 2 * 100


def test_idle_stop_handles_duplicates_and_posts_without_text(spark, tmp_path):
    posts = [
        make_post(0, None, None),
        *[make_post(6.5, "#a", None)] * 2,
        make_post(7.2, None),
        make_post(7.5, ""),
    ]
    write_table(tmp_path, POSTS, posts)
    published_df = queries.stream_boards_through_silence(
        spark, tmp_path, spec=BoardSpec(3, 1)
    )
    board_a, blank = ("board", 1, "#a", 2), ("blank", 0, None, None)
    slides = [
        *[blank] * 6,
        board_a,
        board_a,
        board_a,
        *[blank] * 4,
        ("stop", 0, None, None),
    ]
    assert collect_sorted_rows(published_df) == [
        (timestamp_at(end), *slide) for end, slide in enumerate(slides, 1)
    ]


def test_window_is_published_by_batch_that_closes_it(spark, tmp_path):
    posts = [
        make_post(3590, "#a #a"),
        make_post(3594, "#b", None),
        make_post(3605, "#a"),
        make_post(10800, "#open"),
    ]
    log_df = queries.stream_publication_log(spark, write_table(tmp_path, POSTS, posts))
    assert collect_sorted_rows(log_df.drop("lag_seconds")) == [
        (timestamp_at(0), 2, timestamp_at(3590), 0, 0, 0),
        (timestamp_at(3600), 1, timestamp_at(3605), 3, 12, 18),
        (timestamp_at(10800), 1, timestamp_at(10800), 12, 9 * 4 + 3 * 2, 9 * 8 + 3 * 2),
    ]
    assert log_df.filter("lag_seconds > 0").count() == 3


def test_counts_are_not_read_back_unless_window_closes(spark, tmp_path, folder):
    write_table(tmp_path, POSTS, [make_post(1, f"#{i}") for i in range(100)])
    job = SlideJob(
        Feed(POSTS.path(tmp_path)), folder, [publishers.CombinedBoardPublisher(folder)]
    )
    assert count_rows_read(spark, job.catch_up) == job.progress_before(1).n_posts == 100


def test_later_batches_scan_large_batch_only_once(spark, tmp_path, folder):
    write_table(
        tmp_path,
        POSTS,
        [make_post(second, f"#{second}") for second in range(0, 3600, 2)],
    )
    publisher = publishers.CombinedBoardPublisher(folder)
    job = SlideJob(Feed(POSTS.path(tmp_path), batch_bytes=1), folder, [publisher])
    job.catch_up()
    for second in (3600, 3605):
        write_table(tmp_path, POSTS, [make_post(second, "#a")])
    assert count_rows_read(spark, job.catch_up) < 2 * 1800


def test_open_pane_state_survives_edge_case_rows_and_crash(spark, tmp_path, folder):
    for rows in (
        [],
        [
            make_post(0, "#a"),
            make_post(590, None),
            make_post(598, ""),
            *[make_post(595, "#a #b", None)] * 2,
        ],
        [make_post(599, "#a", None), make_post(620, "#b"), make_post(1200, "#c")],
        [],
        [make_post(1201, "#c", None), make_post(1230, None, None)],
    ):
        write_table(tmp_path, POSTS, rows)
    feed = make_per_file_feed(spark, tmp_path)
    publisher = publishers.CombinedBoardPublisher(folder)
    run_with_crash_recovery(lambda: SlideJob(feed, folder, [publisher]))
    assert_matches_statement(publisher.read(), "live_trend_boards", tmp_path)


def test_replay_limits_batch_size_and_allows_only_for_cross_batch_lateness(
    spark, pieces
):
    single_batch_feed = stored_feed(spark, pieces)
    per_file_feed = make_per_file_feed(spark, pieces)
    assert single_batch_feed.budget(spark) > per_file_feed.budget(spark) == 1
    assert (single_batch_feed.disorder_seconds, per_file_feed.disorder_seconds) == (
        0,
        85 - 2,
    )
    assert single_batch_feed.ends_at == per_file_feed.ends_at == timestamp_at(260)


def test_long_running_tag_session_has_bounded_writes_per_batch(spark, tmp_path, folder):
    for second in range(0, 120, 30):
        write_table(
            tmp_path,
            POSTS,
            [make_post(second, "#a", user_id=second + i) for i in range(50)],
        )
    job = TagSessionsJob(make_per_file_feed(spark, tmp_path), folder)
    rows_written = Counter()
    original_write = BatchTable.write

    def counting_write(table, df, batch_id):
        original_write(table, df, batch_id)
        rows_written[batch_id] += table.read_batch(batch_id).count()

    with patch.object(BatchTable, "write", counting_write):
        job.run()
    assert collect_sorted_rows(job.sessions.read()) == [
        ("#a", timestamp_at(0), timestamp_at(90), 200, 140)
    ]
    assert max(rows_written.values()) <= 2 * 50 + 2


def test_messages_convert_to_kafka_records_in_sequence_order(spark):
    rows = [
        (seq_no, timestamp_at(5), "topTags", '[{"tag":"#é"}]') for seq_no in (3, 1, 2)
    ]
    records = to_kafka_records(
        make_df(spark, NUMBERED_MESSAGES_SCHEMA, rows).repartition(3)
    ).collect()
    assert [json.loads(record.value)["seq_no"] for record in records] == [1, 2, 3]
    assert {(r.key, r.partition, json.loads(r.value)["payload"]) for r in records} == {
        ("topTags", 0, rows[0][-1])
    }
    with pytest.raises(OSError, match="topic boards"):
        KafkaSink(spark, "boards", {})


def test_kafka_records_convert_to_feed_lines(spark):
    payload = json.dumps({"id": 1, "text": "#é"}, ensure_ascii=False)
    sent_at = timestamp_at(1.5).replace(tzinfo=UTC)
    records_df = make_df(
        spark,
        "value binary, partition int, offset bigint, timestamp timestamp",
        [
            (payload.encode(), 0, 7, sent_at),
            (b"\xff", 0, 8, sent_at),
            (None, 1, 7, sent_at),
        ],
    )
    assert collect_sorted_rows(kafka_records_to_lines(records_df)) == [
        (7, timestamp_at(1.5), payload),
        (8, timestamp_at(1.5), "�"),
        (2**48 + 7, timestamp_at(1.5), None),
    ]
