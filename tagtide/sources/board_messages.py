"""Parse the JSON board messages sent to the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.json_values import with_json

# Event names recognized by dashboard servers.
VIEWER_EVENT = "browser"
GLOBAL_EVENT = "topTags"
LANGUAGE_EVENT = "topTagByLangs"

# A global payload is an array of entries, and a language payload is an array of boards. Their
# field names don't overlap, so one schema parses both.
_ENTRY = "tag: string, count: bigint"
PAYLOAD_SCHEMA = (
    f"array<struct<{_ENTRY}, lang: string, topTags: array<struct<{_ENTRY}>>>>"
)


def is_empty_payload(payload_col: str = "payload") -> Column:
    """Return whether a payload is an empty JSON array. False for null and malformed payloads."""
    return F.coalesce(
        F.col(payload_col).rlike(r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"),
        F.lit(False),
    )


def parse_board_messages(messages: DataFrame) -> DataFrame:
    """Filter to board messages and add the columns `board` (`global` or `language`) and `boards`.

    `boards` is an array of `(lang, entries)` structs, with the `(tag, cnt)` entries as sent.
    It is null if the payload isn't one complete JSON array. Values that are missing or have
    the wrong type are null.
    """
    is_global = F.col("event_name") == GLOBAL_EVENT
    items = F.col("items")

    def build_board(lang: Column, raw_entries: Column) -> Column:
        entries = F.transform(
            raw_entries, lambda e: F.struct(e.tag.alias("tag"), e["count"].alias("cnt"))
        )
        return F.struct(
            lang.alias("lang"), F.coalesce(entries, F.array()).alias("entries")
        )

    boards = (
        F.when(items.isNull(), None)
        .when(is_global, F.array(build_board(F.lit(None).cast("string"), items)))
        .otherwise(
            F.transform(items, lambda item: build_board(item.lang, item.topTags))
        )
    )
    board_messages = messages.filter(
        F.col("event_name").isin(GLOBAL_EVENT, LANGUAGE_EVENT)
    )
    return (
        with_json(board_messages, "payload", "items", PAYLOAD_SCHEMA)
        .withColumns(
            {
                "board": F.when(is_global, "global").otherwise("language"),
                "boards": boards,
            }
        )
        .drop("items")
    )


def explode_boards(parsed: DataFrame) -> DataFrame:
    """Explode messages to one row per board, with a 1-based `board_no`, `lang` and `entries`."""
    return (
        parsed.select("*", F.posexplode("boards").alias("position", "sent"))
        .select("*", (F.col("position") + 1).alias("board_no"), "sent.*")
        .drop("boards", "position", "sent")
    )
