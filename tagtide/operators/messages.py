"""Format boards as JSON messages and a text report for downstream consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.sources.board_messages import GLOBAL_EVENT, LANGUAGE_EVENT

BREAKDOWN_EVENT = "topLangsByTag"

MESSAGES_SCHEMA = "window_end timestamp_ntz, event_name string, payload string"
REPORT_SCHEMA = "window_end timestamp_ntz, lang string, heading string, entries string"


def build_global_messages(
    global_boards: DataFrame, window_ends: DataFrame
) -> DataFrame:
    """Build a `[{"tag":..,"count":..},..]` message per window end, including empty windows."""
    payloads = global_boards.groupBy("window_end").agg(
        _collect_entries().alias("payload")
    )
    return _build_messages(payloads, window_ends, GLOBAL_EVENT)


def build_language_messages(
    language_boards: DataFrame, window_ends: DataFrame
) -> DataFrame:
    """Build a `[{"lang":..,"topTags":[..]},..]` message per window end, including empty windows.

    Languages are sorted in byte order. The null language sorts first and omits the `lang` key.
    """
    payloads = (
        language_boards.groupBy("window_end", "lang")
        .agg(_collect_entries().alias("topTags"))
        .groupBy("window_end")
        .agg(F.sort_array(F.collect_list(F.struct("lang", "topTags"))).alias("payload"))
    )
    return _build_messages(payloads, window_ends, LANGUAGE_EVENT)


def build_breakdown_messages(breakdown: DataFrame, window_ends: DataFrame) -> DataFrame:
    """Build a `[{"tag":..,"topLangs":[{"lang":..,"count":..},..]},..]` message per window end."""
    languages = _collect_sorted("lang_rank", "lang", F.col("lang_cnt").alias("count"))
    payloads = (
        breakdown.groupBy("window_end", "rank", "tag")
        .agg(languages.alias("topLangs"))
        .groupBy("window_end")
        .agg(_collect_sorted("rank", "tag", "topLangs").alias("payload"))
    )
    return _build_messages(payloads, window_ends, BREAKDOWN_EVENT)


def build_language_report(language_boards: DataFrame) -> DataFrame:
    """Format each board as two lines of text: a `heading` like `en :` and `entries` like ` (#a,2)`."""
    formatted_entries = F.transform(
        _collect_entries(),
        lambda entry: F.concat(
            F.lit(" ("),
            entry["tag"],
            F.lit(","),
            entry["count"].cast("string"),
            F.lit(")"),
        ),
    )
    heading = F.concat(F.coalesce("lang", F.lit("null")), F.lit(" :"))
    return language_boards.groupBy("window_end", "lang").agg(
        heading.alias("heading"), F.array_join(formatted_entries, "").alias("entries")
    )


def _collect_entries() -> Column:
    """Aggregate the rows of one board into an array of `(tag, count)`, ordered by rank."""
    return _collect_sorted("rank", "tag", F.col("cnt").alias("count"))


def _collect_sorted(sort_key: str, *fields: Column | str) -> Column:
    return F.sort_array(
        F.collect_list(F.struct(sort_key, F.struct(*fields).alias("item")))
    )["item"]


def _build_messages(
    payloads: DataFrame, window_ends: DataFrame, event_name: str
) -> DataFrame:
    serialized = payloads.withColumn(
        "payload", F.to_json("payload", {"ignoreNullFields": "true"})
    )
    # Force a sort-merge join to prevent a broadcast: there is one wide payload row per window.
    return window_ends.join(serialized.hint("merge"), "window_end", "left").select(
        "window_end",
        F.lit(event_name).alias("event_name"),
        F.coalesce("payload", F.lit("[]")).alias("payload"),
    )
