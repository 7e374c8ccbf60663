"""Test window counts and leaderboards against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtide import BoardSpec, queries
from tagtide.operators.boards import boards, boards_for_windows
from tagtide.operators.idle import (
    OpenRun,
    find_first_empty_windows,
    split_into_runs,
    get_idle_stop_time,
)
from tagtide.operators.timeline import Timeline
from tagtide.operators.windows import pane_counts, window_totals
from tagtide.sources.tables import POSTS
from tests.helpers import (
    make_df,
    in_order,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    write_table,
)

SPECS = [BoardSpec(), BoardSpec(30, 10, 3), BoardSpec(7, 7, 1)]


@pytest.fixture(scope="module")
def posts():
    rng = random.Random(2)
    tags = [f"#{number}" for number in range(40)]
    weights = [1 / (1 + number) for number in range(40)]
    return [
        make_post(
            rng.choice([0, 300, 3550]) + rng.randrange(200) / 2,
            " ".join(rng.choices(tags, weights, k=rng.randrange(4))),
            rng.choice(["en", "en", "es", "", None]),
        )
        for _ in range(400)
    ]


@pytest.mark.parametrize("spec", SPECS, ids=str)
def test_window_totals_match_builtin_sliding_window(spark, posts, spec):
    posts_df = make_df(spark, POSTS.schema, posts)
    sliding_window = F.window(
        "received_at", f"{spec.window_seconds} seconds", f"{spec.slide_seconds} seconds"
    )
    expected_df = (
        posts_df.withColumn("tag", F.explode(F.split("text", r"\s+")))
        .filter(F.col("tag").startswith("#"))
        .groupBy(sliding_window.end.alias("window_end"), "lang", "tag")
        .count()
    )
    totals_df = window_totals(pane_counts(posts_df, ["lang"], spec), ["lang"], spec)
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("by", [[], ["lang"]], ids=str)
@pytest.mark.parametrize("spec", SPECS, ids=str)
def test_boards_match_brute_force_ranking(spark, posts, spec, by):
    counts = defaultdict(Counter)
    for row in posts:
        for slide in range(spec.window_seconds // spec.slide_seconds):
            window_end = spec.first_window_of(row["received_at"]) + slide * spec.slide
            counts[window_end, *(row[name] for name in by)].update(row["text"].split())
    expected = [
        (*board_key, rank, tag, tag_counts[tag])
        for board_key, tag_counts in counts.items()
        for rank, tag in enumerate(
            sorted(tag_counts, key=lambda t: (-tag_counts[t], t))[: spec.size], 1
        )
    ]
    panes_df = pane_counts(make_df(spark, POSTS.schema, posts), ["lang"], spec)
    assert collect_sorted_rows(boards(panes_df, by, spec)) == in_order(expected)
    window_ends_df = make_df(
        spark, "window_end timestamp_ntz", {board_key[:1] for board_key in counts}
    )
    assert collect_sorted_rows(
        boards_for_windows(panes_df, window_ends_df, by, spec)
    ) == in_order(expected)


def test_ties_break_by_utf8_order_without_exceeding_board_size(spark):
    # The emoji sorts last in UTF-8, but would sort before the fullwidth tilde in UTF-16.
    tags = [*(f"#{digit}" for digit in range(9)), "#～", "#\U0001f600"]
    ranked_df = boards(
        pane_counts(make_df(spark, POSTS.schema, [make_post(0, " ".join(tags[::-1]))]))
    )
    assert collect_sorted_rows(ranked_df.select("rank", "tag").distinct()) == list(
        enumerate(tags[:10], 1)
    )


def test_language_counts_sum_to_global_tag_count(spark, posts):
    tables = {"posts": make_df(spark, POSTS.schema, posts)}
    breakdown_df = queries.tag_lang_breakdown(spark, tables)
    totals_df = breakdown_df.groupBy("window_end", "rank", "tag").agg(
        F.sum("lang_cnt").alias("cnt")
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        queries.top_tags_global(spark, tables)
    )


def test_snapshot_returns_top_tags_at_given_window_end(spark, tmp_path):
    feed = [
        make_post(0, "#old #old #old"),
        make_post(60, "#a #a #b"),
        make_post(119.9, "#a"),
        make_post(120, "#new"),
    ]
    snapshot_df = queries.top_tags_snapshot(
        spark, write_table(tmp_path, POSTS, feed), timestamp_at(120)
    )
    assert collect_sorted_rows(snapshot_df) == [
        (timestamp_at(120), 1, "#a", 3, 0.75),
        (timestamp_at(120), 2, "#b", 1, 0.25),
    ]


@pytest.mark.parametrize(
    ("slides", "stop"),
    [(".....", 5), ("....#", 5), (".#.#.#.#", 8), ("#...", None), ("....", None)],
)
def test_run_stops_one_slide_after_fourth_empty_window(spark, slides, stop):
    spec = BoardSpec(5, 5)
    window_ends = [timestamp_at(5 * number) for number in range(1, len(slides) + 1)]
    non_empty_panes = [
        (end,) for end, slide in zip(window_ends, slides) if slide == "#"
    ]
    panes_df = make_df(spark, "pane_end timestamp_ntz", non_empty_panes)
    timeline = Timeline(window_ends[0], window_ends[-1], spec)
    expected = [window_ends[stop - 1]] if stop else []

    stop_time = get_idle_stop_time(find_first_empty_windows(panes_df, timeline), spec)
    assert [end for end in window_ends if end == stop_time] == expected
    runs_df = split_into_runs(panes_df, timeline, OpenRun(1, timestamp_at(0)))
    assert [
        row.window_end for row in runs_df.filter("outcome = 'stop'").collect()
    ] == expected
