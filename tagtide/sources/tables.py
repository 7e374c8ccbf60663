"""The input tables and their declared schemas. All timestamps are UTC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The input of a batch job: a data directory, or a mapping from table name to DataFrame.
Tables = str | Mapping[str, DataFrame]


@dataclass(frozen=True)
class Table:
    """An input table stored under the data directory as `<name>.parquet` (a file or directory)."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, tables: Tables) -> DataFrame:
        if isinstance(tables, Mapping):
            return tables[self.name]
        return spark.read.schema(self.schema).parquet(self.path(tables))

    def check(self, df: DataFrame, *columns: str) -> None:
        """Raise `ValueError` unless `df` has the given columns with their declared types."""
        expected_schema = StructType.fromDDL(self.schema)
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name in columns
            if actual_types.get(name)
            != (expected_type := expected_schema[name].dataType.simpleString())
        ]
        if errors:
            raise ValueError(f"not a table of {self.name}: {'; '.join(errors)}")


# One row per delivery of a post. A post may be delivered more than once.
POSTS = Table(
    "posts",
    "post_id bigint, received_at timestamp_ntz, created_at timestamp_ntz, user_id bigint, "
    "lang string, text string, repost_of_id bigint, reply_to_id bigint, followers bigint, "
    "place struct<country_code: string, name: string>",
)

# Post delete notices from the feed.
POST_DELETES = Table(
    "post_deletes", "post_id bigint, user_id bigint, received_at timestamp_ntz"
)

# The raw feed, one JSON document per line.
FEED_LINES = Table(
    "feed_lines", "line_id bigint, received_at timestamp_ntz, raw_line string"
)

# Messages that dashboard servers received from viewers and board jobs.
RELAY_MESSAGES = Table(
    "relay_messages",
    "message_id bigint, server_id bigint, received_at timestamp_ntz, event_name string, "
    "payload string",
)

# The languages that the dashboard has a board for, and those that it hides.
LANG_DIM = Table("lang_dim", "code string, status string, name string")
LANG_BLACKLIST = Table("lang_blacklist", "code string")
