"""Tests that storage writes are idempotent and rewrite only the affected partitions."""

from pathlib import Path

import pytest

from tagtide import queries
from tagtide.operators.boards import GLOBAL_BOARDS_SCHEMA
from tagtide.operators.frames import scratch, staged
from tagtide.operators.posts import filter_by_arrival_time
from tagtide.plans import history
from tagtide.plans.merges import HourlyTagCounts, PostArchive
from tagtide.sources.tables import POST_DELETES, POSTS, RELAY_MESSAGES
from tagtide.storage.batches import BatchTable, KeyedTable
from tagtide.storage.folders import Folder, TimestampLog
from tagtide.storage.partitions import HourlyTable, TimePartitionedTable
from tests.helpers import (
    assert_matches_statement,
    delete,
    run_reference_query,
    make_df,
    make_message,
    timestamp_at,
    make_post,
    collect_sorted_rows,
    count_rows_read,
    write_table,
)

KEY_VALUE_SCHEMA = "key string, value int"


def list_parquet_files(folder):
    return {
        file.relative_to(folder.path) for file in Path(folder.path).rglob("*.parquet")
    }


def get_rewritten_partitions(files_before, folder):
    return {file.parent.name for file in files_before ^ list_parquet_files(folder)}


def test_batch_append_is_idempotent(spark, folder):
    table = BatchTable(folder, KEY_VALUE_SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]


def test_upserts_survive_retries_and_compaction(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"], merge_width=2)
    expected = {}
    changes = [("a", 0), (None, 1), ("a", None), ("b", 3), (None, 4), ("c", 5)]
    for batch_id, (key, value) in enumerate(changes):
        for _attempt in range(2):
            table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [(key, value)]), batch_id)
        assert dict(collect_sorted_rows(table.read(before=batch_id))) == expected
        expected[key] = value
    assert dict(collect_sorted_rows(table.read())) == expected
    assert len(folder.names()) < len(changes)
    assert (
        collect_sorted_rows(table.read_batch(5)) == changes[4:]
    ), "old rows aren't rewritten by every merge"


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in staged(spark.range(3)).inputFiles())


def test_creating_unreachable_folder_raises(spark):
    with pytest.raises(OSError, match="nowhere"):
        Folder(spark, "nowhere://boards").create()


def test_backfill_overwrites_only_requested_partitions(spark, folder):
    posts = [
        make_post(10, "#a"),
        make_post(3590, "#across"),
        make_post(3700, "#b", None),
        make_post(7300, "#c"),
    ]
    posts_df = make_df(spark, POSTS.schema, posts)
    entries = collect_sorted_rows(history.backfill(posts_df, folder).read())

    files_before = list_parquet_files(folder)
    rerun_table = history.backfill(
        posts_df, folder, timestamp_at(3600), timestamp_at(3600)
    )
    assert collect_sorted_rows(rerun_table.read()) == entries
    assert get_rewritten_partitions(files_before, folder) == {"hour=5"}

    filtered_table = history.backfill(
        posts_df.filter("text != '#c'"), folder, first_hour=timestamp_at(7200)
    )
    assert collect_sorted_rows(filtered_table.read()) == [
        entry for entry in entries if "#c" not in entry
    ]


def test_backfill_validates_schema_before_writing(spark, folder):
    posts_df = make_df(spark, "received_at string, text string", [("today", "#a")])
    with pytest.raises(ValueError, match="received_at should be timestamp_ntz.*lang"):
        history.backfill(posts_df, folder)
    assert not folder.exists()


def test_corrected_boards_exclude_deleted_posts(spark, tmp_path, folder):
    retained_posts = [make_post(0, " ".join(f"#{i}" for i in range(10)))]
    deleted_posts = [
        make_post(20, "#spam #spam", post_id=1),
        make_post(4000, "#alone", post_id=2),
    ]
    write_table(tmp_path, POSTS, retained_posts + deleted_posts)
    write_table(
        tmp_path,
        POST_DELETES,
        [delete(0, 1), delete(9, 1), delete(9, 2), delete(9, 404)],
    )
    changes_df = queries.board_corrections_after_deletes(spark, tmp_path, folder.path)

    boards_table = HourlyTable(folder, GLOBAL_BOARDS_SCHEMA, "window_end")
    expected = run_reference_query(
        write_table(tmp_path / "kept", POSTS, retained_posts), "FROM global_boards"
    )
    assert collect_sorted_rows(boards_table.read()) == expected
    history.apply_changes(boards_table, changes_df)
    assert collect_sorted_rows(boards_table.read()) == expected


def test_compaction_validates_totals_and_is_idempotent(spark, folder, monkeypatch):
    posts = [
        make_post(3600 * hour + second, "#a")
        for hour in (0, 2, 3)
        for second in (0, 7, 70)
    ]
    counts = history.write_count_history(make_df(spark, POSTS.schema, posts), folder)
    files_before = list_parquet_files(folder)
    assert not history.totals_agree(counts.read(), counts.read().limit(8))
    with monkeypatch.context() as patched, pytest.raises(ValueError, match="totals"):
        patched.setattr(history, "totals_agree", lambda *_: False)
        history.compact_history(counts, timestamp_at(10800))
    assert list_parquet_files(folder) == files_before

    history.compact_history(counts, timestamp_at(10800))
    buckets = collect_sorted_rows(counts.read(), "bucket_seconds", "cnt")
    assert buckets == [(5, 1), (5, 1), (5, 1), (60, 1), (60, 2), (3600, 3)]
    compacted_files = list_parquet_files(folder)
    history.compact_history(counts, timestamp_at(10800))
    assert list_parquet_files(folder) == compacted_files


def test_load_missing_from_commit_log_is_not_double_counted(spark, folder, monkeypatch):
    posts = [
        make_post(0, "#a", None),
        make_post(3600, "#b"),
        make_post(7200, "#a", None, created_at=timestamp_at(5)),
    ]
    counts = HourlyTagCounts(folder)
    counts.merge(make_df(spark, POSTS.schema, posts[:2]))

    files_before = list_parquet_files(folder)
    with monkeypatch.context() as patched:
        patched.setattr(TimestampLog, "add", lambda *_: None)
        counts.merge(make_df(spark, POSTS.schema, posts[2:]))
    for _attempt in range(2):
        counts.merge(make_df(spark, POSTS.schema, posts))
    assert get_rewritten_partitions(files_before, folder) == {"hour=4"}
    assert counts.applied.times() == [
        timestamp_at(0),
        timestamp_at(3600),
        timestamp_at(7200),
    ]
    assert collect_sorted_rows(counts.read()) == [
        (timestamp_at(0), None, "#a", 2, 1, timestamp_at(7200)),
        (timestamp_at(3600), "en", "#b", 1, 0, timestamp_at(3600)),
    ]


def test_archive_merges_out_of_order_loads_and_purges_deleted_content(spark, folder):
    deliveries = [
        make_post(0, "first", post_id=1, followers=1),
        make_post(7200, "again", post_id=1, followers=None),
        make_post(7200, "deleted before it came", post_id=2),
        make_post(0, "deleted later", post_id=3),
    ]
    posts_df = make_df(spark, POSTS.schema, deliveries * 2)
    deletes_df = make_df(spark, POST_DELETES.schema, [delete(3600, 2), delete(3600, 3)])
    archive = PostArchive(folder)
    for load_start in (7200, 3600, 0, 7200):
        hour_bounds = timestamp_at(load_start), timestamp_at(load_start + 3600)
        archive.merge(
            filter_by_arrival_time(posts_df, *hour_bounds),
            filter_by_arrival_time(deletes_df, *hour_bounds),
        )
    columns = ("post_id", "text", "last_received_at", "followers", "n_deliveries")
    assert collect_sorted_rows(archive.read(), *columns) == [
        (1, "first", timestamp_at(7200), None, 2)
    ]
    assert collect_sorted_rows(archive.contents.read(), "text") == [("first",)]


def test_partially_loaded_hour_is_merged_again(spark, tmp_path, folder):
    def run_merge(query_name):
        return getattr(queries, query_name)(spark, tmp_path, (folder / query_name).path)

    query_names = ("merge_hourly_tag_counts", "merge_post_archive")
    early_posts = [make_post(0, "#a", post_id=1), make_post(400, "#gone", post_id=2)]
    later_posts = [
        make_post(1800, "#a #b"),
        early_posts[0] | {"received_at": timestamp_at(1900)},
        make_post(3660, "#c"),
    ]
    for posts, deletes in ((early_posts, []), (later_posts, [delete(1860, 2)])):
        write_table(tmp_path, POSTS, posts)
        write_table(tmp_path, POST_DELETES, deletes)
        for query_name in query_names:
            assert_matches_statement(run_merge(query_name), query_name, tmp_path)
    with pytest.raises(ValueError, match="lacks rows"):
        HourlyTagCounts(folder / query_names[0]).merge(
            make_df(spark, POSTS.schema, later_posts[:1])
        )


def test_merge_rewrites_only_content_partitions_with_deleted_posts(spark, folder):
    initial_posts = [make_post(600 * i, "text", post_id=i) for i in (0, 1, 2)]
    initial_posts.append(make_post(1201, "beside", post_id=3))
    archive = PostArchive(folder)
    contents_folder = folder / "contents"
    archive.merge(
        make_df(spark, POSTS.schema, initial_posts),
        make_df(spark, POST_DELETES.schema, []),
    )
    files_before = list_parquet_files(contents_folder)

    reloaded_df = make_df(
        spark,
        POSTS.schema,
        [*initial_posts, initial_posts[0] | {"received_at": timestamp_at(3600)}],
    )
    archive.merge(reloaded_df, make_df(spark, POST_DELETES.schema, [delete(3601, 2)]))
    assert len(files_before) == 3 and files_before - list_parquet_files(
        contents_folder
    ) == {max(files_before)}
    assert collect_sorted_rows(archive.read(), "post_id", "n_deliveries") == [
        (0, 2),
        (1, 1),
        (3, 1),
    ]


def test_content_is_written_at_most_twice_across_loads_with_deletes(
    spark, folder, monkeypatch
):
    def counting_replace(df, *args, **kwargs):
        rows_written.append(df.count())
        original_replace(df, *args, **kwargs)

    posts = [make_post(3600 * (i // 10), "text", post_id=i) for i in range(50)]
    delete_hour_by_id = {
        10 * post_hour + hour: hour for hour in range(5) for post_hour in range(hour)
    }
    deletes = [
        delete(3600 * hour, post_id) for post_id, hour in delete_hour_by_id.items()
    ]
    archive = PostArchive(folder)
    original_replace = archive.contents.replace
    rows_written = []
    monkeypatch.setattr(archive.contents, "replace", counting_replace)
    archive.merge(
        make_df(spark, POSTS.schema, posts),
        make_df(spark, POST_DELETES.schema, deletes),
    )
    expected = [(i,) for i in range(50) if i not in delete_hour_by_id]
    assert (
        collect_sorted_rows(archive.read(), "post_id")
        == collect_sorted_rows(archive.contents.read(), "post_id")
        == expected
    )
    assert sum(rows_written) <= 2 * len(posts)


def test_missed_purge_does_not_expose_deleted_posts_and_is_retried(
    spark, folder, monkeypatch
):
    posts_df = make_df(
        spark,
        POSTS.schema,
        [make_post(0, "kept", post_id=1), make_post(1, "gone", post_id=2)],
    )
    deletes_df = make_df(spark, POST_DELETES.schema, [delete(3600, 2)])
    archive = PostArchive(folder)
    with monkeypatch.context() as patched:
        patched.setattr(archive, "_purge", lambda: None)
        archive.merge(posts_df, deletes_df)
    assert collect_sorted_rows(archive.read(), "text") == [("kept",)]
    archive.merge(posts_df, deletes_df)
    assert collect_sorted_rows(archive.contents.read(), "text") == [("kept",)]
    files_after_purge = list_parquet_files(folder)
    archive.merge(posts_df, deletes_df)
    assert list_parquet_files(folder) == files_after_purge


def test_archive_merge_does_not_rescan_previous_loads(spark, tmp_path):
    posts = [make_post(36 * i, "text", post_id=i) for i in range(800)]
    redeliveries = [
        make_post(3600 * hour, "again", post_id=hour) for hour in range(1, 8)
    ]
    write_table(tmp_path, POSTS, posts + redeliveries)
    write_table(tmp_path, POST_DELETES, [delete(3600, 0)])
    assert count_rows_read(
        spark, lambda: queries.merge_post_archive(spark, tmp_path)
    ) < 9 * len(posts)


def test_partitions_are_overwritten_and_cleared_in_single_scan(spark, folder):
    schema = "id int, time timestamp_ntz"
    df = make_df(spark, schema, enumerate(map(timestamp_at, (0, 1, 60, 120))))
    table = TimePartitionedTable(folder, schema, "time", 60)
    table.replace(df, ())
    assert table.has_slices(timestamp_at(120), 60) and not table.has_slices(
        timestamp_at(-60), 60
    )
    affected_partitions = table.slices_of(df.filter("id < 3"))
    remaining_df = table.read(affected_partitions).filter("id % 2 = 1")
    assert (
        count_rows_read(spark, lambda: table.replace(remaining_df, affected_partitions))
        == 3
    )
    assert collect_sorted_rows(table.read(), "id") == [(1,), (3,)]


def test_archive_never_writes_duplicate_or_deleted_content_with_edge_case_rows(
    spark, folder, monkeypatch
):
    def merge(posts, deletes):
        archive.merge(
            make_df(spark, POSTS.schema, posts),
            make_df(spark, POST_DELETES.schema, deletes),
        )

    archive = PostArchive(folder)
    monkeypatch.setattr(archive, "_purge", lambda: None)
    posts = [
        make_post(0, "first", post_id=1),
        make_post(3600, "merged again", post_id=2),
    ]
    deletes = [delete(0, 3), delete(10800, 4)]
    merge(posts, deletes)
    new_posts = [
        make_post(3601, "after a stored delivery", post_id=1),
        make_post(3602, "after a stored notice", post_id=3),
        make_post(3603, "before a stored notice", post_id=4),
        make_post(3604, None, None, post_id=5),
        make_post(7200, "after a new delivery", post_id=5),
        make_post(7201, "after a new notice", post_id=6),
        make_post(7202, "without an id", post_id=None),
        make_post(7203, "without a time", post_id=7, received_at=None),
    ]
    merge(posts + new_posts * 2, [*deletes, delete(3605, 6), delete(10801, None)])
    assert collect_sorted_rows(
        archive.contents.read().dropna(subset="post_id"), "post_id", "text"
    ) == [
        (1, "first"),
        (2, "merged again"),
        (5, None),
    ]
    assert collect_sorted_rows(archive.read(), "post_id", "n_deliveries") == [
        (1, 2),
        (2, 1),
        (5, 2),
    ]


def test_malformed_messages_are_quarantined(spark, tmp_path, folder):
    # The last payload is intentionally truncated.
    payloads = ['[{"tag":"#a","count":1}]', "[]", None, '[{"tag"']
    write_table(
        tmp_path,
        RELAY_MESSAGES,
        [make_message(0, "topTags", payload) for payload in payloads],
    )
    assert collect_sorted_rows(
        queries.archive_board_messages(spark, tmp_path, folder.path), "tag"
    ) == [("#a",)]
    assert (folder / "entries" / "date=2025-05-01" / "board=global").exists()
    assert collect_sorted_rows(
        spark.read.parquet((folder / "quarantine").path), "payload", "reason"
    ) == [
        (None, "no payload"),
        ('[{"tag"', "not one complete JSON list"),
    ]


def test_retained_result_is_cleaned_up_only_by_outer_scratch_scope(spark):
    def files_exist(df):
        return any(Folder(spark, path).exists() for path in df.inputFiles())

    with scratch(spark):
        with scratch(spark) as retain:
            staged_df = staged(spark.range(3))
            result_df = retain(staged_df.filter("id > 0"))
        assert not files_exist(staged_df) and collect_sorted_rows(result_df) == [
            (1,),
            (2,),
        ]
    assert not files_exist(result_df)
