"""Tests on small inputs with expected results computed by hand rather than by reference SQL."""

import json
import math

import pytest

from tagtide import queries
from tagtide.sources.tables import (
    FEED_LINES,
    LANG_BLACKLIST,
    LANG_DIM,
    POSTS,
    RELAY_MESSAGES,
)
from tagtide.spec import BoardSpec
from tests.helpers import (
    make_df,
    make_line,
    make_message,
    timestamp_at,
    make_post,
    collect_sorted_rows,
)

SHORT_WINDOW_SPEC = BoardSpec(window_seconds=10, slide_seconds=5, size=2)


@pytest.fixture
def run(spark):
    def run_query(query_name, table, rows, **kwargs):
        tables = {
            table.name: make_df(spark, table.schema, rows),
            "lang_dim": make_df(
                spark, LANG_DIM.schema, [("en", "live", ""), ("de", "live", "")]
            ),
            "lang_blacklist": make_df(spark, LANG_BLACKLIST.schema, [("de",)]),
        }
        return getattr(queries, query_name)(spark, tables, **kwargs)

    return run_query


def make_board(**counts):
    return [{"tag": f"#{tag}", "count": count} for tag, count in counts.items()]


def make_language_boards_json(**boards):
    return json.dumps(
        [{"lang": lang, "topTags": entries} for lang, entries in boards.items()]
    )


def test_stint_ends_when_tag_drops_off_board(run):
    posts = [make_post(0, "#z"), make_post(5, "#a #a #b #b"), make_post(10, "#z #z #z")]
    assert collect_sorted_rows(
        run("board_stints", POSTS, posts, spec=SHORT_WINDOW_SPEC).drop("lang")
    ) == [
        ("#a", timestamp_at(10), timestamp_at(15), 2, 1, 2),
        ("#b", timestamp_at(10), timestamp_at(10), 1, 2, 2),
        ("#z", timestamp_at(5), timestamp_at(5), 1, 1, 1),
        ("#z", timestamp_at(15), timestamp_at(20), 2, 1, 3),
    ]


def test_rank_changes_extend_one_slide_past_last_board(run):
    posts = [make_post(0, "#a"), make_post(5, "#b #b")]
    assert collect_sorted_rows(
        run("board_rank_moves", POSTS, posts, spec=SHORT_WINDOW_SPEC)
    ) == [
        (timestamp_at(5), "#a", 1, None, "new"),
        (timestamp_at(10), "#a", 2, 1, "down"),
        (timestamp_at(10), "#b", 1, None, "new"),
        (timestamp_at(15), "#a", None, 2, "out"),
        (timestamp_at(15), "#b", 1, 1, "same"),
        (timestamp_at(20), "#b", None, 1, "out"),
    ]


def test_rising_tags_are_ranked_by_gain_over_previous_window(run):
    posts = [make_post(0, "#steady #up"), make_post(10, "#steady #up #up #up")]
    rising_tags = collect_sorted_rows(
        run("rising_tag_boards", POSTS, posts, spec=SHORT_WINDOW_SPEC)
    )
    assert rising_tags[4:] == [(timestamp_at(end), 1, "#up", 3, 2) for end in (15, 20)]


def test_post_is_dropped_only_beyond_allowed_lateness(run):
    late_posts = [
        make_post(105, "#a #b", created_at=timestamp_at(second))
        for second in (95, 94, 39)
    ]
    losses_df = run("late_post_losses", POSTS, [make_post(100, ""), *late_posts])
    assert collect_sorted_rows(
        losses_df, "wait_seconds", "n_posts", "lost_posts", "lost_tags"
    ) == [
        *[(0, 4, 3, 6), (5, 4, 2, 4), (60, 4, 1, 2)],
        *[(wait_seconds, 4, 0, 0) for wait_seconds in (120, 600, 3600)],
    ]


def test_outage_requires_gap_over_twenty_seconds(run):
    posts = [make_post(second, "") for second in (0, 20, 60, 80, 100, 100.5)]
    posts += [
        make_post(40.5, "", created_at=timestamp_at(second)) for second in (20, 30)
    ]
    assert collect_sorted_rows(run("feed_outages", POSTS, posts)) == [
        (timestamp_at(20), timestamp_at(40.5), 20, 5, 1)
    ]


def test_burst_requires_five_occurrences_and_three_times_baseline_mean(run):
    baseline_post = make_post(0, "#edge " * 24 + "#usual " * 25)
    bursts_df = run(
        "tag_bursts",
        POSTS,
        [baseline_post, make_post(3600, "#edge #usual " * 6 + "#few " * 4)],
    )
    assert collect_sorted_rows(bursts_df) == [
        (timestamp_at(3600), "#edge", 6, 2.0, pytest.approx(4 / math.sqrt(3)))
    ]


def test_tag_lifecycle_reports_earliest_peak_on_tie(run):
    posts = [
        make_post(1, "#a"),
        make_post(59, "#a"),
        make_post(200, "#a #a"),
        make_post(900, "#a"),
    ]
    assert collect_sorted_rows(run("tag_lifecycle", POSTS, posts)) == [
        (
            "#a",
            5,
            timestamp_at(1),
            timestamp_at(900),
            timestamp_at(200),
            timestamp_at(60),
            2,
        )
    ]


def test_job_run_starts_on_viewer_and_ends_on_message_after_fourth_empty_board(run):
    messages = [
        make_message(0, "topTags", "[]"),
        make_message(1, "browser"),
        make_message(2, "browser"),
    ]
    messages += [
        make_message(second, "topTags", "[ ]") for second in (3.5, 13.5, 24, 29)
    ]
    assert collect_sorted_rows(
        run("relay_job_runs", RELAY_MESSAGES, [*messages, make_message(30, "browser")])
    ) == [
        (1, 1, timestamp_at(1), timestamp_at(29), 3, 3, 2.5, 1),
        (1, 2, timestamp_at(30), None, 0, 0, None, 0),
    ]


def test_dashboard_shows_latest_parseable_board_per_language_unchanged(run):
    messages = [
        make_message(0, "topTags", json.dumps(make_board(a=1, b=2))),
        make_message(
            1,
            "topTagByLangs",
            make_language_boards_json(en=make_board(c=3), de=make_board(hidden=1)),
        ),
        make_message(
            2, "topTagByLangs", make_language_boards_json(es=make_board(unlisted=1))
        ),
        # Intentionally truncated JSON.
        make_message(3, "topTags", "[{"),
    ]
    dashboard_df = run("dashboard_from_messages", RELAY_MESSAGES, messages)
    assert dashboard_df.count() == 20
    assert collect_sorted_rows(dashboard_df.dropna(subset="tag").drop("server_id")) == [
        (None, 1, "#a", 1, timestamp_at(0)),
        (None, 2, "#b", 2, timestamp_at(0)),
        ("en", 1, "#c", 3, timestamp_at(1)),
    ]


def test_validation_counts_affected_boards_per_violation(run):
    oversized_board = make_board(**dict.fromkeys("abcdefghijk", 1))
    payload = make_language_boards_json(
        en=make_board(a=1, b=2),
        de=make_board(a=0) + make_board(a=1),
        es=oversized_board,
    )
    violations_df = run(
        "validate_board_messages",
        RELAY_MESSAGES,
        [make_message(0, "topTagByLangs", payload)],
    )
    assert dict(collect_sorted_rows(violations_df, "fault", "n_boards")) == dict(
        unsorted=2, repeated_tag=1, bad_entry=1, too_long=1
    )


def test_global_and_language_messages_are_paired_and_reconciled(run):
    cases = [
        (make_board(), make_language_boards_json(), "agree", 0),
        (
            make_board(a=3) + make_board(a=9),
            make_language_boards_json(en=make_board(a=1), de=make_board(a=2)),
            "agree",
            0,
        ),
        (
            make_board(a=1),
            make_language_boards_json(en=make_board(a="x") + make_board(a=1)),
            "agree",
            0,
        ),
        (
            make_board(a=3, b=2),
            make_language_boards_json(en=make_board(a=4), de=make_board(b=1)),
            "conflict",
            2,
        ),
        # The language board is full, so #b may be below its cutoff; #c ties for the last global rank.
        (
            make_board(a=3, b=2),
            make_language_boards_json(en=make_board(a=3, c=2)),
            "agree",
            0,
        ),
        (
            make_board(a=3, b=2),
            make_language_boards_json(en=make_board(a=2, c=3)),
            "conflict",
            2,
        ),
        (
            make_board(a=3),
            make_language_boards_json(en=make_board(a=3), de=make_board(c=1)),
            "conflict",
            1,
        ),
        (make_board(a=1), None, "unreadable", None),
    ]
    messages, expected = [], []
    for second, (global_entries, language_payload, *outcome) in enumerate(cases):
        messages += [
            make_message(second, "topTags", json.dumps(global_entries)),
            make_message(second, "browser"),
        ]
        messages.append(make_message(second, "topTagByLangs", language_payload))
        expected.append(
            (1, messages[-3]["message_id"], messages[-1]["message_id"], *outcome)
        )
    unpaired = [make_message(8, "topTagByLangs"), make_message(9, "topTags")]
    unpaired.append(make_message(9, "topTagByLangs", "[]", server_id=2))
    language_msg_id, global_msg_id, other_server_msg_id = (
        message["message_id"] for message in unpaired
    )
    result_df = run(
        "reconcile_board_messages", RELAY_MESSAGES, messages + unpaired, size=2
    )
    assert collect_sorted_rows(result_df) == [
        (1, None, language_msg_id, "unpaired", None),
        *expected,
        (1, global_msg_id, None, "unpaired", None),
        (2, None, other_server_msg_id, "unpaired", None),
    ]


def test_schema_drift_flags_new_fields_and_types_in_hour_first_seen(run):
    early_lines = [
        make_line(0, ' {"id": "x", "id": 1e999, "\\u0061": [[1, 2], null]} '),
        make_line(1, "{}"),
    ]
    # None of these parses as a single valid JSON object.
    early_lines += [
        make_line(2, text) for text in ('{"a": NaN}', "{} {}", '[{"a": 1}]', '{"a', "")
    ]
    later_lines = [
        make_line(3600, '{"id": "7", "a": [], "b": {"C": true}}') for _ in range(2)
    ]
    early_line_id = early_lines[0]["line_id"]
    later_line_id = later_lines[1]["line_id"]
    assert collect_sorted_rows(
        run("feed_schema_drift", FEED_LINES, early_lines + later_lines)
    ) == [
        (timestamp_at(0), "$.a", "array", 1, early_line_id, 0.5, "new_path"),
        (timestamp_at(0), "$.a[]", "array", 1, early_line_id, 0.5, "new_path"),
        (timestamp_at(0), "$.a[]", "null", 1, early_line_id, 0.5, "new_path"),
        (timestamp_at(0), "$.a[][]", "number", 1, early_line_id, 0.5, "new_path"),
        (timestamp_at(0), "$.id", "number", 1, early_line_id, 0.5, "new_path"),
        (timestamp_at(3600), "$.a", "array", 2, later_line_id, 1.0, "known"),
        (timestamp_at(3600), "$.b", "object", 2, later_line_id, 1.0, "new_path"),
        (timestamp_at(3600), "$.b.C", "boolean", 2, later_line_id, 1.0, "new_path"),
        (timestamp_at(3600), "$.id", "string", 2, later_line_id, 1.0, "new_type"),
    ]
