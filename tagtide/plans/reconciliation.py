"""Reconcile the global and language messages of each window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.frames import checkpointed
from tagtide.operators.ordered import with_global_row_number
from tagtide.operators.relay import MESSAGE_ORDER
from tagtide.sources.board_messages import (
    GLOBAL_EVENT,
    LANGUAGE_EVENT,
    parse_board_messages,
)
from tagtide.sources.tables import RELAY_MESSAGES, Tables
from tagtide.spec import DEFAULT_SPEC

_PAIR_KEYS = ["server_id", "pair"]


def reconcile_board_messages(
    spark: SparkSession, tables: Tables, size: int = DEFAULT_SPEC.size
) -> DataFrame:
    """Pair each global message with the language message that follows it, and count conflicts.

    A tag's per-language counts must sum to its global count. The sum may be lower only if the tag
    could have been truncated from a full language board. A tag may be missing from the global
    board only if that board is full and all its counts are at least as high as the tag's.
    """
    messages = RELAY_MESSAGES.read(spark, tables)
    parsed = parse_board_messages(messages)
    boards = F.transform(
        "boards", lambda board: _distinct_valid_entries(board.entries)
    ).alias("boards")
    paired_messages = checkpointed(
        _pair_messages(messages).join(parsed.select("message_id", boards), "message_id")
    )

    is_global = F.col("is_global")
    full_boards = F.filter("boards", lambda board: F.size(board) >= size)
    pairs = paired_messages.groupBy(*_PAIR_KEYS).agg(
        F.max(F.when(is_global, F.col("message_id"))).alias("global_id"),
        F.max(F.when(~is_global, F.col("message_id"))).alias("lang_id"),
        F.count("boards").alias("n_readable"),
        F.max(F.when(is_global, F.array_min(F.get(full_boards, 0).cnt))).alias(
            "entry_count"
        ),
        F.max(F.when(~is_global, F.size(full_boards))).alias("n_full"),
    )
    tag_counts = (
        paired_messages.select(
            *_PAIR_KEYS, is_global, F.explode("boards").alias("board")
        )
        .select(
            *_PAIR_KEYS,
            is_global,
            (F.size("board") >= size).alias("is_full"),
            F.inline("board"),
        )
        .groupBy(*_PAIR_KEYS, "tag")
        .agg(
            F.max(F.when(is_global, F.col("cnt"))).alias("cnt"),
            F.sum(
                F.when(is_global, 0).otherwise(F.col("cnt")).cast("decimal(20)")
            ).alias("total"),
            F.count_if(~is_global & F.col("is_full")).alias("on_full"),
        )
    )
    is_conflict = F.expr("""tag IS NOT NULL AND if(
            cnt IS NULL,
            entry_count IS NULL OR total > entry_count,
            total > cnt OR (total < cnt AND on_full = n_full))""")
    status = (
        F.when(F.isnull("global_id") | F.isnull("lang_id"), "unpaired")
        .when(F.isnull("n_conflicts"), "unreadable")
        .when(F.col("n_conflicts") > 0, "conflict")
        .otherwise("agree")
    )
    n_conflicts = F.when(F.max("n_readable") == 2, F.count_if(is_conflict)).cast("int")
    return (
        pairs.join(tag_counts, _PAIR_KEYS, "left")
        .groupBy(*_PAIR_KEYS, "global_id", "lang_id")
        .agg(n_conflicts.alias("n_conflicts"))
        .select(
            "server_id", "global_id", "lang_id", status.alias("status"), "n_conflicts"
        )
    )


def _pair_messages(messages: DataFrame) -> DataFrame:
    """Assign the same `pair` ID to a global message and the language message directly after it."""
    order = ["server_id", *MESSAGE_ORDER]
    is_global = F.col("event_name") == GLOBAL_EVENT
    board_messages = messages.filter(
        is_global | (F.col("event_name") == LANGUAGE_EVENT)
    )
    numbered = with_global_row_number(
        board_messages.select(*order, is_global.alias("is_global")), order, "pair"
    )
    return numbered.withColumn("pair", F.col("pair") + F.col("is_global").cast("int"))


def _distinct_valid_entries(entries: Column) -> Column:
    """Drop entries with a null tag or count, then deduplicate by tag, keeping the first."""

    def deduplicate_by_tag(valid_entries: Column) -> Column:
        return F.filter(
            valid_entries,
            lambda entry, i: F.array_position(valid_entries.tag, entry.tag) == i + 1,
        )

    valid_entries = F.filter(
        entries, lambda entry: entry.tag.isNotNull() & entry.cnt.isNotNull()
    )
    return F.transform(F.array(valid_entries), deduplicate_by_tag)[0]
