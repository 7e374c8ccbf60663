"""Tests that query plans stay scalable and that large-data code paths return the same rows."""

import random
import re
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tagtide import queries
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import (
    BROADCAST_LIMIT,
    hot_keys,
    choose_join_strategy,
    salted_join,
)
from tagtide.operators.ordered import with_global_row_number, with_preceding_aggregates
from tagtide.operators.posts import deduplicate_posts
from tagtide.operators.relay import with_relay_decisions
from tagtide.session import temporary_conf
from tagtide.sources.tables import POSTS, RELAY_MESSAGES
from tagtide.storage.folders import Folder
from tagtide.storage.partitions import HourlyTable
from tests.helpers import (
    assert_matches_statement,
    make_df,
    make_message,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    temporary_confs,
)

LARGE_DATA_CONF = {
    BROADCAST_LIMIT: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling broadcast joins and AQE partition coalescing."""
    with temporary_confs(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame (half the keys are 0, a few are null) and a lookup table of even keys."""
    id_col = F.col("id")
    join_key = F.when(id_col % 2 == 0, 0).when(id_col % 101 != 0, F.floor(id_col / 2))
    skewed_df = spark.range(0, 4000, 1, 16).withColumn("key", join_key)
    return skewed_df, spark.range(0, 2000, 2).select(
        id_col.alias("key"), (-id_col).alias("value")
    )


def test_boards_use_single_pruned_scan_and_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(queries.top_tags_by_lang(spark, odd_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "received_at:timestamp_ntz,lang:string,text:string"
    ]
    assert "partial_count" in plan
    assert "row_number(), 10, Partial" in plan
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_snapshot_prunes_partitions_outside_its_window(spark, tmp_path):
    posts = [
        make_post(0, "#long_ago"),
        make_post(7199, "#before"),
        make_post(7200, "#after"),
    ]
    table = HourlyTable(
        Folder(spark, POSTS.path(tmp_path)), POSTS.schema, "received_at"
    )
    table.replace(make_df(spark, POSTS.schema, posts))
    # Deliberately corrupt this file so the query fails unless its partition is pruned.
    next(tmp_path.rglob("hour=4/*.parquet")).write_text("no Parquet")
    snapshot_df = queries.top_tags_snapshot(spark, tmp_path, timestamp_at(7205))
    assert collect_sorted_rows(snapshot_df, "tag") == [("#after",), ("#before",)]


def test_duplicate_posts_are_dropped_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 1, Partial" in plan_of(
        deduplicate_posts(POSTS.read(spark, odd_dir))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_spreads_hot_key_across_partitions(skewed):
    joined_df = salted_join(*skewed, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) >= 4


def test_hot_key_detection_avoids_single_partition_sort(spark, skewed, plan_of):
    counts_df = skewed[0].groupBy("key").count()
    with (
        temporary_conf(spark, "spark.sql.shuffle.partitions", "2000"),
        patch("tagtide.operators.joins.checkpointed", lambda df: df),
    ):
        plan = plan_of(hot_keys(counts_df, ["key"]))
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_tag_centrality_reuses_hot_keys_across_iterations(spark, odd_dir):
    with patch(
        "tagtide.operators.joins.hot_keys", side_effect=hot_keys
    ) as hot_keys_spy:
        queries.tag_centrality(spark, odd_dir, steps=3)
    assert [call.args[1] for call in hot_keys_spy.call_args_list] == [["tag"], ["node"]]


def test_tag_centrality_does_not_broadcast_scores(spark, odd_dir, plan_of):
    with patch(
        "tagtide.plans.tag_network.checkpointed", side_effect=checkpointed
    ) as checkpoint_spy:
        queries.tag_centrality(spark, odd_dir, steps=4)
    plans = [plan_of(call.args[0]) for call in checkpoint_spy.call_args_list]
    assert "score#" in plans[-1]
    assert not re.search(r"BroadcastExchange.*\nInput.*score#", "".join(plans))


def test_join_strategy_respects_broadcast_limit(spark):
    with temporary_confs(spark, {BROADCAST_LIMIT: "1000"}):
        assert choose_join_strategy(spark.range(10)) is not salted_join
        assert choose_join_strategy(spark.range(1000)) is salted_join


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_continue_across_chunks(spark):
    values = random.Random(3).choices(range(100), k=50)
    df = make_df(spark, "at int, value int", enumerate(values))
    running_df = with_preceding_aggregates(
        df.withColumn("chunk", F.floor(F.col("at") / 7)),
        keys=(),
        order=["at"],
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
    )
    expected = zip(
        range(50), [0, *accumulate(values)], [None, *accumulate(values, max)]
    )
    assert collect_sorted_rows(running_df, "at", "total", "peak") == list(expected)
    assert collect_sorted_rows(with_global_row_number(df, ["at"], "n"), "at", "n") == [
        (i, i + 1) for i in range(50)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_relay_decisions_split_high_volume_server_into_chunks(spark):
    empty_messages = [make_message(second, "topTags", "[]") for second in range(20_000)]
    decisions = (
        with_relay_decisions(make_df(spark, RELAY_MESSAGES.schema, empty_messages))
        .orderBy("received_at")
        .collect()
    )
    assert len({row.chunk for row in decisions}) >= 4
    assert [row.action for row in decisions] == [*["relay"] * 4, "shutdown"] * 4_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "board_driving_posts",
        "feed_outages",
        "frequent_tag_sets",
        "pasted_tag_campaigns",
        "relay_job_runs",
        "tag_adoption_cascades",
        "tag_centrality",
        "tag_topic_groups",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(spark, odd_dir, name):
    assert_matches_statement(getattr(queries, name)(spark, odd_dir), name, odd_dir)
