"""Tests that approximate queries stay within their error bounds of the exact results."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tagtide import queries
from tagtide.plans.sketches import estimate_reach, write_reach_sketches
from tagtide.sources.tables import POSTS
from tests import odd_rows
from tests.helpers import (
    run_reference_query,
    make_df,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Edge-case posts plus tag and user cardinalities too high for any sketch to stay exact."""
    rng = random.Random(5)
    posts = []
    for i in range(60_000):
        second = rng.uniform(3500, 3700)
        popular_tag = f"#top{int(rng.paretovariate(0.7))}" if i % 2 else ""
        posts.append(
            make_post(
                second,
                f"#rare{i} {popular_tag}",
                "en" if popular_tag else "es",
                user_id=rng.randrange(200_000),
                created_at=timestamp_at(second - rng.expovariate(0.2)),
            )
        )
    posts += [
        make_post(3590, "#all", "fr", user_id=user_id) for user_id in range(50_000)
    ]
    return write_table(
        tmp_path_factory.mktemp("crowded"), POSTS, odd_rows.posts() + posts
    )


def assert_close_counts(estimates, exact_counts, slack):
    errors = [
        (abs(estimate - exact), exact)
        for estimate, exact in zip(estimates, exact_counts, strict=True)
    ]
    assert all(error <= max(0.2 * exact, 3) for error, exact in errors)
    assert sum(
        error <= max(0.05 * exact, slack) for error, exact in errors
    ) >= 0.95 * len(errors)


def counts_by_group(rows):
    groups = defaultdict(dict)
    for *group, tag, count in rows:
        groups[tuple(group)][tag] = count
    return groups


def test_approx_top_tags_error_is_within_a_thousandth_of_group_total(spark, crowded):
    result = collect_sorted_rows(queries.approx_top_tags_by_lang(spark, crowded))
    estimated = counts_by_group(
        (hour, lang, tag, cnt) for hour, lang, _, tag, cnt, _ in result
    )
    exact = counts_by_group(
        run_reference_query(
            crowded, "SELECT hour_start, lang, tag, count(*) FROM uses GROUP BY ALL"
        )
    )
    assert {row[:2]: row[-1] for row in result} == {
        g: sum(c.values()) for g, c in exact.items()
    }
    for group, counts in exact.items():
        board, tolerance = estimated[group], sum(counts.values()) / 1000
        assert len(board) == min(10, len(counts))
        assert all(
            abs(estimate - counts[tag]) <= tolerance for tag, estimate in board.items()
        )
        threshold = min(counts[tag] for tag in board) + 2 * tolerance
        assert all(
            count <= threshold for tag, count in counts.items() if tag not in board
        )


def test_approx_top_tags_counts_heavy_hitters_exactly_at_high_cardinality(
    spark, tmp_path
):
    top_tags = [f"#z{i}" for i in range(10)]
    texts = [" ".join(f"#r{100 * row + k}" for k in range(100)) for row in range(1200)]
    write_table(tmp_path, POSTS, [make_post(0, text) for text in texts + top_tags * 6])
    board_df = queries.approx_top_tags_by_lang(spark, tmp_path)
    assert collect_sorted_rows(board_df, "tag", "est_cnt") == [
        (tag, 6) for tag in top_tags
    ]


def test_hourly_and_cumulative_reach_are_within_tolerance(spark, crowded):
    estimated = list(
        zip(*collect_sorted_rows(queries.approx_tag_reach(spark, crowded)))
    )
    reference_sql = """
        SELECT tag, hour_start, count(*), count(DISTINCT user_id),
            sum(count(DISTINCT user_id) FILTER (is_new)) OVER (PARTITION BY tag ORDER BY hour_start)
        FROM (
            SELECT *, hour_start = min(hour_start) OVER (PARTITION BY tag, user_id) AS is_new
            FROM uses
        ) GROUP BY tag, hour_start"""
    exact = list(zip(*run_reference_query(crowded, reference_sql)))
    assert estimated[:3] == exact[:3]
    assert_close_counts(estimated[3], exact[3], slack=1)
    assert_close_counts(estimated[4], exact[4], slack=1)


def test_reach_merges_stored_sketches_for_arbitrary_hours(spark, folder):
    hour_user_pairs = [(0, 1), (0, 2), (1, 3), (2, 2), (2, 4)]
    posts = [
        make_post(3600 * hour, "#a", user_id=user_id)
        for hour, user_id in hour_user_pairs
    ]
    table = write_reach_sketches(make_df(spark, POSTS.schema, posts), folder)
    assert collect_sorted_rows(
        estimate_reach(table.read([timestamp_at(0), timestamp_at(7200)]))
    ) == [("#a", 3)]


def test_streaming_distinct_counts_are_within_tolerance_per_window(spark, crowded):
    estimated = list(
        zip(*collect_sorted_rows(queries.stream_approx_window_variety(spark, crowded)))
    )
    reference_sql = """
        SELECT window_end, count(*), count(DISTINCT tag), count(DISTINCT user_id)
        FROM window_uses GROUP BY window_end"""
    exact = list(zip(*run_reference_query(crowded, reference_sql)))
    assert estimated[:2] == exact[:2]
    assert_close_counts(estimated[2], exact[2], slack=2)
    assert_close_counts(estimated[3], exact[3], slack=2)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, crowded):
    reference_sql = """
        SELECT hour_start, lang,
            list_sort(list((epoch_us(received_at) - epoch_us(created_at)) / 1e6))
        FROM deliveries GROUP BY ALL"""
    estimated = collect_sorted_rows(
        queries.approx_arrival_delay_quantiles(spark, crowded)
    )
    for row, (hour, lang, delays) in zip(
        estimated, run_reference_query(crowded, reference_sql), strict=True
    ):
        size = len(delays)
        assert (*row[:3], row[-1]) == (hour, lang, size, delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6]):
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size) + 1, size)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_audience_overlap_approximates_jaccard_similarity_for_every_pair(
    spark, crowded
):
    reference_sql = "SELECT tag, list(user_id) FROM uses GROUP BY tag ORDER BY -count(*), tag LIMIT 100"
    audiences = {
        tag: set(user_ids)
        for tag, user_ids in run_reference_query(crowded, reference_sql)
    }
    result = collect_sorted_rows(queries.approx_tag_audience_overlap(spark, crowded))
    assert [row[:2] for row in result] == list(combinations(audiences, 2))
    for a, b, estimate in result:
        exact = len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        assert estimate == pytest.approx(exact, abs=0.02)


def test_sampled_boards_are_deterministic_and_match_scaled_sample_counts(
    spark, crowded, tmp_path
):
    sample_path = tmp_path / "posts.parquet"
    result = collect_sorted_rows(
        queries.sampled_hourly_boards(spark, crowded, str(sample_path))
    )
    assert result == collect_sorted_rows(queries.sampled_hourly_boards(spark, crowded))
    reference_sql = """
        SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY -count(*), tag) AS n,
            tag, 10 * count(*)
        FROM uses GROUP BY hour_start, tag QUALIFY n <= 10"""
    assert result == run_reference_query(tmp_path, reference_sql)

    counts_sql = "SELECT post_id, count(*) FROM posts GROUP BY post_id"
    sample = set(run_reference_query(tmp_path, counts_sql))
    population = set(run_reference_query(crowded, counts_sql))
    assert sample < population
    assert len(sample) / len(population) == pytest.approx(0.1, abs=0.005)


def test_sampled_counts_are_within_sampling_error(spark, sample_dir):
    reference_sql = """
        SELECT hour_start, tag, [sum(uses), 30 + 15 * sqrt(sum(uses * uses))]
        FROM (SELECT hour_start, tag, post_id, count(*) AS uses FROM uses GROUP BY ALL)
        GROUP BY hour_start, tag"""
    sampled_df = queries.sampled_hourly_boards(spark, sample_dir)
    boards = counts_by_group(
        collect_sorted_rows(sampled_df, "hour_start", "tag", "est_cnt")
    )
    for hour, tag_stats in counts_by_group(
        run_reference_query(sample_dir, reference_sql)
    ).items():
        board = boards[hour]
        cutoff = min(board.values()) if len(board) == 10 else 0
        for tag, (exact, tolerance) in tag_stats.items():
            assert (
                abs(board[tag] - exact) <= tolerance
                if tag in board
                else exact - cutoff <= tolerance
            )
