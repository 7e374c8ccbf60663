"""Queries over dashboard server message logs: page state, job runs, archiving and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import interval_to_seconds, seconds
from tagtide.functions.tags import TAG_PREFIX
from tagtide.operators.display import explode_ranks, read_displayed_languages
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import join_null_safe, lookup_join
from tagtide.operators.ordered import with_preceding_aggregates
from tagtide.operators.ranking import top_n_per_group
from tagtide.operators.relay import MESSAGE_ORDER, with_relay_decisions
from tagtide.sources.board_messages import (
    GLOBAL_EVENT,
    parse_board_messages,
    explode_boards,
)
from tagtide.sources.tables import RELAY_MESSAGES, Tables
from tagtide.spec import DEFAULT_SPEC
from tagtide.storage.folders import Folder, job_folder
from tagtide.storage.partitions import overwrite_partitions

SENT_ENTRIES_SCHEMA = (
    "message_id bigint, server_id bigint, received_at timestamp_ntz, board string, board_no int, "
    "lang string, rank int, tag string, cnt bigint"
)


def parse_or_quarantine_boards(messages: DataFrame, folder: Folder) -> DataFrame:
    """Return one row per parsed board and write unparseable messages to the `quarantine` table."""
    is_unparseable = F.col("boards").isNull()
    parsed = checkpointed(
        parse_board_messages(messages).withColumn(
            "payload", F.when(is_unparseable, F.col("payload"))
        )
    )
    reason = F.when(F.col("payload").isNull(), "no payload").otherwise(
        "not one complete JSON list"
    )
    rejected = (
        parsed.filter(is_unparseable)
        .drop("board", "boards")
        .withColumn("reason", reason)
    )
    overwrite_partitions(
        rejected, folder / "quarantine", date=F.col("received_at").cast("date")
    )
    return explode_boards(parsed)


def dashboard_from_messages(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    size: int = DEFAULT_SPEC.size,
) -> DataFrame:
    """Rebuild each server's final page: one row per rank of its latest relayed boards, as sent."""
    messages = RELAY_MESSAGES.read(spark, tables)
    decisions = with_relay_decisions(
        messages.filter(F.col("event_name") == GLOBAL_EVENT)
    )
    shutdown_ids = decisions.filter(F.col("action") == "shutdown").select("message_id")
    parsed_boards = parse_or_quarantine_boards(
        messages, job_folder(spark, "dashboard-pages", output)
    )
    relayed = lookup_join(parsed_boards, shutdown_ids, ["message_id"], "left_anti")
    latest_boards = top_n_per_group(
        relayed.filter((F.col("board") == "global") | F.col("lang").isNotNull()),
        by=["server_id", "lang"],
        order=[F.desc(name) for name in (*MESSAGE_ORDER, "board_no")],
        size=1,
    ).select("server_id", "lang", F.col("received_at").alias("as_of"), "entries")

    global_board_lang = F.lit(None).cast("string")
    page_langs = read_displayed_languages(spark, tables).agg(
        F.array_append(F.collect_list("lang"), global_board_lang)
    )
    slots = (
        messages.select("server_id")
        .distinct()
        .withColumn("page", page_langs.scalar())
        .select("server_id", F.explode("page").alias("lang"))
    )
    return (
        explode_ranks(
            join_null_safe(slots, latest_boards, ["server_id", "lang"], "left"), size
        )
        .withColumn("entry", F.try_element_at("entries", F.col("rank")))
        .select("server_id", "lang", "rank", "entry.*", "as_of")
    )


def relay_job_runs(
    spark: SparkSession, tables: Tables, overdue_seconds: int = 10
) -> DataFrame:
    """Summarize each board job run: launch and shutdown times, startup time and overdue slides."""
    received_at = F.col("received_at")
    action = F.col("action")
    is_launch = action == "launch"
    is_shutdown = action == "shutdown"
    is_slide = (
        (action == "relay") & F.col("kind").isin("global", "blank") & F.col("job_on")
    )
    events = with_preceding_aggregates(
        with_relay_decisions(RELAY_MESSAGES.read(spark, tables)).filter(
            is_launch | is_slide | is_shutdown
        ),
        keys=["server_id"],
        order=MESSAGE_ORDER,
        sums={"earlier_launches": is_launch.cast("int")},
        maxima={"previous": F.struct(*MESSAGE_ORDER, "action")},
    )
    run_no = (F.col("earlier_launches") + is_launch.cast("int")).cast("int")
    is_overdue = (F.col("previous.action") == "relay") & (
        received_at > F.col("previous.received_at") + seconds(overdue_seconds)
    )
    first_slide_at = F.min(F.when(is_slide, received_at))
    return (
        events.filter(run_no > 0)
        .groupBy("server_id", run_no.alias("run_no"))
        .agg(
            F.min(received_at).alias("started_at"),
            F.min(F.when(is_shutdown, received_at)).alias("stopped_at"),
            F.count_if(is_slide).alias("n_slides"),
            F.count_if(is_slide & (F.col("kind") == "blank")).alias("n_blank"),
            interval_to_seconds(first_slide_at - F.min(received_at)).alias(
                "startup_seconds"
            ),
            F.count_if(is_slide & is_overdue).alias("n_overdue"),
        )
    )


def archive_board_messages(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Flatten board messages to one row per entry, write them to a table and return it.

    `entries` is partitioned by date and board. Null and malformed payloads go to `quarantine`.
    """
    folder = job_folder(spark, "board-messages", output)
    board_cols = ("message_id", "server_id", "received_at", "board", "board_no", "lang")
    entries = (
        parse_or_quarantine_boards(RELAY_MESSAGES.read(spark, tables), folder)
        .select(*board_cols, F.posexplode("entries").alias("position", "entry"))
        .select(*board_cols, (F.col("position") + 1).alias("rank"), "entry.*")
    )
    table = (folder / "entries").create()
    overwrite_partitions(
        entries, table, date=F.col("received_at").cast("date"), board=F.col("board")
    )
    return (
        spark.read.schema(SENT_ENTRIES_SCHEMA)
        .parquet(table.path)
        .select(*entries.columns)
    )


def validate_board_messages(
    spark: SparkSession, tables: Tables, size: int = DEFAULT_SPEC.size
) -> DataFrame:
    """Return one row per board message and failed check, with the number of boards that fail it."""
    checks = {
        "too_long": lambda entries: F.size(entries) > size,
        "unsorted": _is_unsorted,
        "repeated_tag": _has_duplicate_tags,
        "bad_entry": lambda entries: F.exists(entries, _is_invalid_entry),
    }
    parse_failure = F.create_map(F.lit("unreadable"), F.lit(0))
    failure_counts = F.map_from_arrays(
        F.lit(list(checks)),
        F.array(
            *(F.size(F.filter("boards.entries", check)) for check in checks.values())
        ),
    )
    failures = F.when(F.col("boards").isNull(), parse_failure).otherwise(
        F.map_filter(failure_counts, lambda _, n_boards: n_boards > 0)
    )
    return parse_board_messages(RELAY_MESSAGES.read(spark, tables)).select(
        "message_id", "server_id", F.explode(failures).alias("fault", "n_boards")
    )


def _is_unsorted(entries: Column) -> Column:
    increases = F.transform(
        entries, lambda entry, index: entry.cnt > F.get(entries, index - 1).cnt
    )
    return F.array_contains(increases, True)


def _has_duplicate_tags(entries: Column) -> Column:
    tags = F.array_compact(entries["tag"])
    return F.size(F.array_distinct(tags)) < F.size(tags)


def _is_invalid_entry(entry: Column) -> Column:
    return ~F.coalesce(
        entry.tag.startswith(TAG_PREFIX) & (entry.cnt >= 1), F.lit(False)
    )
