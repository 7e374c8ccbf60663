"""Incremental tables that ingest the feed as one load per arrival hour.

Each table tracks what every load contributed, and merging a load replaces that contribution. A load
that partially failed, arrived out of order, or covered an incomplete hour can therefore be merged
again safely. Its row count and checksum determine whether that is needed.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_ntz_lit,
    hour_start,
    period_start,
)
from tagtide.operators.frames import scratch, staged, union_all
from tagtide.operators.joins import choose_join_strategy, lookup_join, salted_join
from tagtide.operators.posts import count_tags, split_unique_and_duplicates
from tagtide.session import temporary_conf
from tagtide.sources.tables import POST_DELETES, POSTS, Tables
from tagtide.storage.folders import Folder, TimestampLog, job_folder
from tagtide.storage.partitions import (
    HourlyTable,
    TimePartitionedTable,
    collect_distinct_hours,
)

# Scale the number of write tasks with the load size to avoid many small files.
_POSTS_PER_WRITER = 100_000

_HAS_CONTENT_PREDICATE = "n_deliveries > 0 AND NOT is_deleted"


class IncrementalTable(ABC):
    """Base class for a stored table with a log of the loads merged into it."""

    def __init__(self, folder: Folder) -> None:
        self.applied = TimestampLog(folder / "_loads")

    def _merge_loads(
        self, pending_loads: dict[datetime, list[dict]], changes: DataFrame
    ) -> None:
        """Merge the `changes` for each pending load.

        The changes are first staged, partitioned by load, to avoid rescanning the feed per load.
        """
        spark = changes.sparkSession
        staging_folder = job_folder(spark, "loads")
        staging_table = HourlyTable(staging_folder, changes.schema.toDDL(), "load")
        staging_table.replace(_filter_by_loads(changes, pending_loads), rebalance=False)
        for load in sorted(pending_loads):
            with scratch(spark):
                self._merge(
                    load, staging_table.read([load]), pending_loads[load][-1]["rows"]
                )
            self.applied.add(load, pending_loads[load])
        staging_folder.discard()

    def _due(self, arrivals: DataFrame) -> dict[datetime, list[dict]]:
        """Return the loads whose current version is not yet merged, each with all its versions."""
        checksum = F.sum(F.xxhash64("post_id", "received_at").cast("decimal(20)")).cast(
            "string"
        )
        load_stats = arrivals.groupBy("load").agg(
            F.count("*"), checksum, F.min("received_at")
        )
        pending_loads = {}
        for load, n_rows, checksum, earliest in load_stats.collect():
            version = {
                "rows": n_rows,
                "checksum": checksum,
                "from": earliest.isoformat(),
            }
            versions = self.applied.note(load) or []
            if version in versions:
                continue
            if any(
                old["rows"] >= n_rows or old["from"] < version["from"]
                for old in versions
            ):
                raise ValueError(
                    f"the load of {load} lacks rows that it had when it was merged"
                )
            pending_loads[load] = [*versions, version]
        return pending_loads

    @abstractmethod
    def _merge(self, load: datetime, changes: DataFrame, n_arrivals: int) -> None:
        """Replace a load's previous contribution with the `changes` from its `n_arrivals` rows."""


class PostArchive(IncrementalTable):
    """An archive with one row per post, split into two tables so redeliveries never rewrite text.

    `contents` holds the first delivery of every non-deleted post. `sightings` is a narrow table of
    metadata per post and load. Its delete notices act as tombstones that reject later deliveries.

    A post is soft-deleted by the load containing its notice. Its text is purged only after all loads
    in a call are merged, because one hour's notices affect the files of most earlier hours.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.contents = TimePartitionedTable(
            folder / "contents",
            "post_id bigint, received_at timestamp_ntz, created_at timestamp_ntz, "
            "user_id bigint, lang string, text string",
            "received_at",
            5 * MINUTE,
        )
        self.sightings = HourlyTable(
            folder / "sightings",
            "post_id bigint, load timestamp_ntz, is_deleted boolean, n_deliveries bigint, "
            "received_at timestamp_ntz, "
            "latest struct<last_received_at: timestamp_ntz, followers: bigint>",
            "load",
        )

    def merge(self, posts: DataFrame, deletes: DataFrame) -> None:
        """Merge posts and deletes in hourly loads. Each hour must include all its rows so far."""
        spark = posts.sparkSession
        tombstones = deletes.select(
            "post_id", "received_at", F.lit(True).alias("is_deleted")
        )
        arrivals = _with_load_hour(
            union_all([posts.withColumn("is_deleted", F.lit(False)), tombstones])
        )
        with scratch(spark), temporary_conf(
            spark, "spark.sql.parquet.compression.codec", "zstd"
        ):
            if pending_loads := self._due(arrivals):
                self._merge_loads(
                    pending_loads,
                    self._changes(
                        _filter_by_loads(arrivals, pending_loads), pending_loads
                    ),
                )
            self._purge()

    def read(self) -> DataFrame:
        """Return the posts that have not been deleted."""
        columns = self.contents.read().columns
        return (
            self._stored()
            .filter("is_current")
            .select(*columns, "latest.*", "n_deliveries")
        )

    def _stored(self) -> DataFrame:
        """Return the stored contents with per-post totals and an `is_current` flag."""
        metadata_by_post = (
            self.sightings.read().repartition("post_id").groupBy("post_id")
        )
        totals = metadata_by_post.agg(
            F.max("latest").alias("latest"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.bool_or("is_deleted").alias("is_deleted"),
            F.min("received_at").alias("first_received_at"),
        )
        is_current = F.expr("NOT is_deleted AND received_at <= first_received_at")
        # Avoid a broadcast: the totals have one row per post, even if the compressed files are small.
        stored = self.contents.read().join(totals.hint("merge"), "post_id")
        return stored.withColumn("is_current", is_current)

    def _changes(
        self, arrivals: DataFrame, pending_loads: Iterable[datetime]
    ) -> DataFrame:
        """Deduplicate by post and load, setting `is_refused` if another load supersedes the text."""
        is_delivery = ~F.col("is_deleted")
        earliest = F.struct("received_at", "created_at", "user_id", "lang", "text")
        latest = F.struct(F.col("received_at").alias("last_received_at"), "followers")
        records = arrivals.select(
            "post_id",
            "load",
            "is_deleted",
            is_delivery.cast("long").alias("n_deliveries"),
            F.when(is_delivery, earliest).alias("earliest"),
            F.when(is_delivery, latest).alias("latest"),
        )
        unique, duplicates = split_unique_and_duplicates(records, self.sightings.read())
        deduplicated = duplicates.groupBy("post_id", "load").agg(
            F.bool_or("is_deleted").alias("is_deleted"),
            F.size(F.collect_set("earliest.received_at")).alias("n_deliveries"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
        # Text deleted within the same load is never stored, so drop it early.
        text = F.when(~F.col("is_deleted"), F.col("earliest.text"))
        deduplicated = staged(
            deduplicated.withColumn(
                "earliest", F.col("earliest").withField("text", text)
            )
        )
        flagged = self._with_refusals(deduplicated, pending_loads)
        return unique.withColumn("is_refused", F.lit(False)).unionByName(flagged)

    def _with_refusals(
        self, changes: DataFrame, pending_loads: Iterable[datetime]
    ) -> DataFrame:
        """Add `is_refused`: an earlier load has the post, or a later one has a stored tombstone.

        Pending loads are merged chronologically and each overwrites its own `sightings`, so a single
        read determines the state each will see. A post has at most two rows per load here.
        """
        candidate_ids = changes.filter(_HAS_CONTENT_PREDICATE).select("post_id")
        matched = lookup_join(
            self.sightings.read(), candidate_ids, ["post_id"], "left_semi"
        )
        stored = matched.select(
            "post_id", "load", "is_deleted", F.lit(True).alias("is_stored")
        )
        history = union_all([changes.withColumn("is_stored", F.lit(False)), stored])

        load = F.col("load")
        is_stored = F.col("is_stored")
        post_window = Window.partitionBy("post_id")
        first_load = F.min(
            F.when(~(is_stored & _is_in_loads(pending_loads)), load)
        ).over(post_window)
        last_delete_load = F.max(F.when(is_stored & F.col("is_deleted"), load)).over(
            post_window
        )
        is_refused = (first_load < load) | (F.coalesce(last_delete_load, load) > load)
        return (
            history.withColumn("is_refused", is_refused)
            .filter(~is_stored)
            .drop("is_stored")
        )

    def _merge(self, load: datetime, changes: DataFrame, n_arrivals: int) -> None:
        n_writers = math.ceil(n_arrivals / _POSTS_PER_WRITER)
        metadata = changes.select("*", "earliest.received_at").drop(
            "earliest", "is_refused"
        )
        inserts = changes.filter(_HAS_CONTENT_PREDICATE).filter("NOT is_refused")
        contents = inserts.select("post_id", "earliest.*").coalesce(n_writers)
        # Only a previously written load can leave stale partitions that need clearing.
        partitions = (
            self.contents.slices_of(metadata)
            if self.contents.has_slices(load, HOUR)
            else ()
        )
        self.contents.replace(contents, partitions, rebalance=False)
        self.sightings.replace(metadata.coalesce(n_writers), rebalance=False)

    def _purge(self) -> None:
        """Rewrite the affected partitions to remove deleted posts and duplicate deliveries."""
        join_keys = ["post_id", "received_at"]
        stale_keys = staged(self._stored().filter("NOT is_current").select(join_keys))
        if affected_partitions := self.contents.slices_of(stale_keys):
            join = choose_join_strategy(stale_keys)
            remaining = join(
                self.contents.read(affected_partitions),
                stale_keys,
                join_keys,
                "left_anti",
            )
            self.contents.replace(
                remaining, affected_partitions, rebalance=join is salted_join
            )


class HourlyTagCounts(IncrementalTable):
    """Tag counts by event-time hour and language. Late-arriving posts update past hours."""

    _KEYS = ("hour_start", "lang", "tag")

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        schema = (
            "hour_start timestamp_ntz, lang string, tag string, cnt bigint, late_cnt bigint, "
            "last_load timestamp_ntz, loads array<struct<load: timestamp_ntz, cnt: bigint>>"
        )
        self.table = HourlyTable(folder, schema, "hour_start")

    def merge(self, posts: DataFrame) -> None:
        """Merge the posts' tag counts in hourly loads. Each hour must include all its rows so far."""
        arrivals = _with_load_hour(posts)
        counts = count_tags(arrivals, "load", hour_start("created_at"), "lang")
        self._merge_loads(self._due(arrivals), counts)

    def read(self) -> DataFrame:
        return self.table.read().drop("loads")

    def _merge(self, load: datetime, changes: DataFrame, n_arrivals: int) -> None:
        stored = self.table.read(collect_distinct_hours(changes, "hour_start"))
        other_loads = stored.select(*self._KEYS, F.inline("loads")).filter(
            F.col("load") != timestamp_ntz_lit(load)
        )
        late_count = F.when(
            F.col("hour_start") < F.col("load"), F.col("cnt")
        ).otherwise(0)
        self.table.replace(
            other_loads.unionByName(changes)
            .groupBy(*self._KEYS)
            .agg(
                F.sum("cnt").alias("cnt"),
                F.sum(late_count).alias("late_cnt"),
                F.max("load").alias("last_load"),
                F.collect_list(F.struct("load", "cnt")).alias("loads"),
            )
        )


def merge_post_archive(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge posts and delete notices into an archive in hourly loads, and return the archive."""
    archive = PostArchive(job_folder(spark, "post-archive", output))
    archive.merge(POSTS.read(spark, tables), POST_DELETES.read(spark, tables))
    return archive.read()


def merge_hourly_tag_counts(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge hourly loads of posts into the tag counts by event-time hour, and return the counts."""
    counts = HourlyTagCounts(job_folder(spark, "hourly-tag-counts", output))
    counts.merge(POSTS.read(spark, tables))
    return counts.read()


def _with_load_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("load", period_start("received_at", HOUR))


def _filter_by_loads(df: DataFrame, loads: Iterable[datetime]) -> DataFrame:
    return df.filter(_is_in_loads(loads))


def _is_in_loads(loads: Iterable[datetime]) -> Column:
    return F.col("load").isin([*map(timestamp_ntz_lit, loads)])
