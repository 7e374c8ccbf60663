"""Parse raw feed lines into posts, delete notices and other record types."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.clock import from_instant
from tagtide.functions.json_values import is_present, with_json

# The JSON keys that identify connection status notices.
NOTICE_KEYS = ("limit", "warning", "disconnect")
_NOTICE_FIELDS = ", ".join(f"{key}: variant" for key in NOTICE_KEYS)
_NOTICE_METRICS_SCHEMA = (
    "struct<limit: struct<track: bigint>, warning: struct<percent_full: bigint>>"
)

# Combined schema for posts, delete notices and connection notices.
LINE_SCHEMA = f"""struct<
    id: bigint, text: string, lang: string, created_at: string, in_reply_to_status_id: bigint,
    user: struct<id: bigint, followers_count: bigint>,
    place: struct<country_code: string>,
    retweeted_status: struct<id: bigint>,
    delete: struct<status: struct<id: bigint, user_id: bigint>>,
    {_NOTICE_FIELDS}
>"""

# Maps each output column to its source JSON field.
LINE_FIELDS = {
    "post_id": "id",
    "created_at": "created_at",
    "user_id": "user.id",
    "lang": "lang",
    "text": "text",
    "repost_of_id": "retweeted_status.id",
    "reply_to_id": "in_reply_to_status_id",
    "followers": "user.followers_count",
    "country_code": "place.country_code",
    "deleted_post_id": "delete.status.id",
    "deleted_user_id": "delete.status.user_id",
}

# Timestamps look like "Wed Apr 30 21:01:43 +0000 2025". Spark can't parse the weekday name.
_TIME_PATTERN = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (\w{3} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})\z"
)
_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

QUARANTINE_SCHEMA = (
    "line_id bigint, received_at timestamp_ntz, raw_line string, reason string"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the `LINE_FIELDS` columns and classify each line by `kind`. No rows are dropped.

    `kind` is the first match among `keep_alive`, `malformed` (not a JSON object), `post`,
    `delete`, `notice` and `invalid`. A field that is missing or has the wrong type is null.
    """
    json = F.col("json")
    content = F.btrim("raw_line", F.lit(" \t\r\n"))
    kind = (
        F.when(content.isNull() | (content == ""), "keep_alive")
        .when(json.isNull() | ~content.startswith("{"), "malformed")
        .when(F.col("post_id").isNotNull() & F.col("text").isNotNull(), "post")
        .when(F.col("deleted_post_id").isNotNull(), "delete")
        .when(reduce(or_, (is_present(json[key]) for key in NOTICE_KEYS)), "notice")
        .otherwise("invalid")
    )
    return (
        with_json(lines, "raw_line", "json", LINE_SCHEMA)
        .withColumns(
            {name: F.col(f"json.{field}") for name, field in LINE_FIELDS.items()}
        )
        .withColumns({"kind": kind, "created_at": _parse_time(F.col("created_at"))})
        .drop("json")
    )


def parse_notices(lines: DataFrame) -> DataFrame:
    """Return the connection notices, with an `is_<key>` flag for each of `NOTICE_KEYS`.

    Limit notices report the number of posts `withheld`; warnings report the queue's `percent_full`.
    """
    flags = {f"is_{key}": is_present(F.col("json")[key]) for key in NOTICE_KEYS}
    notices = (
        with_json(lines, "raw_line", "json", f"struct<{_NOTICE_FIELDS}>")
        .withColumns(flags)
        .filter(reduce(or_, map(F.col, flags)))
    )
    return with_json(notices, "raw_line", "figures", _NOTICE_METRICS_SCHEMA).select(
        "received_at",
        *flags,
        F.col("figures.limit.track").alias("withheld"),
        "figures.warning.percent_full",
    )


def lines_to_posts(lines: DataFrame) -> DataFrame:
    """Parse lines into posts for the live boards.

    Other lines are kept with null text so that they still advance event time.
    """
    parsed = parse_lines(lines)
    return parsed.withColumn(
        "text", F.when(F.col("post_id").isNotNull(), F.col("text"))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed and invalid lines from `parse_lines`, each with a rejection reason."""
    reason = (
        F.when(F.col("kind") == "malformed", "not one complete JSON object")
        .when(F.col("post_id").isNull(), "id is not a 64-bit integer")
        .otherwise("text is not a string")
    )
    return parsed.filter(F.col("kind").isin("malformed", "invalid")).select(
        "line_id", "received_at", "raw_line", reason.alias("reason")
    )


def _parse_time(raw_timestamp: Column) -> Column:
    without_weekday = F.regexp_extract(raw_timestamp, _TIME_PATTERN, 1)
    return from_instant(F.try_to_timestamp(without_weekday, F.lit(_TIME_FORMAT)))
