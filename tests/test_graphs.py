"""Tests for graph algorithms against brute-force references, and for tag-based story tracking."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

from tagtide import queries
from tagtide.operators.graphs import connected_components, find_forest_roots
from tagtide.sources.tables import POSTS
from tagtide.streaming.stories import StoriesJob
from tests.helpers import (
    run_reference_query,
    make_per_file_feed,
    make_df,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    run_with_crash_recovery,
    write_table,
)


def reference_connected_components(edges):
    component = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return set(component.values())


def group_nodes_by_label(node_labels):
    groups = defaultdict(set)
    for node, label in node_labels:
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def test_find_forest_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = {node: node - 1 for node in range(1, 70)}
    cycles = {100: 100, 101: 102, 102: 103, 103: 101, 104: 103}
    edges_df = make_df(spark, "node bigint, parent bigint", (chain | cycles).items())
    assert collect_sorted_rows(find_forest_roots(edges_df)) == [
        (node, 0, node) for node in chain
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    random_edges = [
        (f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)
    ]
    edges = random_edges + [(f"path{step}", f"path{step + 1}") for step in range(200)]
    labels_df = connected_components(make_df(spark, "a string, b string", edges))
    assert group_nodes_by_label(
        collect_sorted_rows(labels_df, "node", "label")
    ) == reference_connected_components(edges)


def test_hub_tag_does_not_merge_communities(spark, tmp_path):
    cliques = [[f"#{prefix}{i}" for i in range(4)] for prefix in "abc"]
    texts = [f"{x} {y}" for tags in cliques for x, y in combinations(tags, 2)] * 4
    texts += [f"#popular {tags[0]}" for tags in cliques] * 2 + ["", "#", "#once #only"]
    write_table(tmp_path, POSTS, [make_post(0, text) for text in texts])
    actual = dict(
        collect_sorted_rows(
            queries.tag_communities(spark, tmp_path), "tag", "community"
        )
    )
    assert actual.pop("#popular")
    assert actual == {tag: tags[0] for tags in cliques for tag in tags}


def test_communities_are_connected_and_have_high_modularity(spark, sample_dir):
    community = dict(
        collect_sorted_rows(
            queries.tag_communities(spark, sample_dir), "tag", "community"
        )
    )
    edges = run_reference_query(
        sample_dir, "SELECT tag, other, n_together FROM tag_pairs WHERE n_together >= 2"
    )
    internal_edges = [
        (a, b, weight) for a, b, weight in edges if community[a] == community[b]
    ]
    internal_and_self_edges = [(a, b) for a, b, _ in internal_edges] + [
        (a, a) for a, _, _ in edges
    ]
    assert group_nodes_by_label(community.items()) == reference_connected_components(
        internal_and_self_edges
    )

    weighted_degree = Counter()
    for tag, _, weight in edges:
        weighted_degree[community[tag]] += weight
    expected_weight = (
        sum(degree**2 for degree in weighted_degree.values()) / weighted_degree.total()
    )
    assert (
        sum(weight for *_, weight in internal_edges) - expected_weight
    ) / weighted_degree.total() >= 0.5


def test_story_lifecycle_events_are_correct_and_survive_restarts(
    spark, tmp_path, folder
):
    texts_by_period = [
        ["#a #b"] * 4 + ["#x #y"] * 2 + ["", "#alone", "#chance #meeting"],
        ["#a #b"] * 5 + ["#x #y"] * 2,
        ["#a #b"] * 4 + ["#x #y"] * 2 + ["#b #x"] * 2,
        ["#a #b"] * 4 + ["#x #y"] * 2,
        ["nothing"],
    ]
    posts = []
    for period, texts in enumerate(texts_by_period):
        posts += [make_post(900 * period, text) for text in texts]
        # Deliver every post so far twice more; duplicates must not affect the result.
        redelivered = [
            post | {"received_at": timestamp_at(900 * period)} for post in posts
        ]
        write_table(tmp_path, POSTS, redelivered * 2)
    columns = ("period_end", "event", "n_posts")
    expected = [
        (timestamp_at(900), "appears", 2),
        (timestamp_at(900), "appears", 4),
        (timestamp_at(1800), "grows", 5),
        (timestamp_at(1800), "holds", 2),
        (timestamp_at(2700), "joins", 0),
        (timestamp_at(2700), "merges", 8),
        (timestamp_at(3600), "shrinks", 4),
        (timestamp_at(3600), "splits", 2),
        (timestamp_at(4500), "fades", 0),
        (timestamp_at(4500), "fades", 0),
    ]
    single_run_df = queries.stream_evolving_stories(spark, tmp_path)
    assert collect_sorted_rows(single_run_df, *columns) == expected
    assert sorted(Counter(collect_sorted_rows(single_run_df, "story")).values()) == [
        2,
        3,
        5,
    ]

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    resumed_job = run_with_crash_recovery(
        lambda: StoriesJob(make_per_file_feed(spark, tmp_path), folder), 3
    )
    assert collect_sorted_rows(resumed_job.events.read()) == collect_sorted_rows(
        single_run_df
    )
    assert set(checkpoint_dir.rglob("part-*")) <= files_before
    post_counts_df = resumed_job.posts.read().groupBy("period_end", "story").count()
    active_df = single_run_df.filter("n_posts > 0")
    assert collect_sorted_rows(post_counts_df) == collect_sorted_rows(
        active_df, "period_end", "story", "n_posts"
    )
