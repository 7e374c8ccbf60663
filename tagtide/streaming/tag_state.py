"""Streaming per-tag state that spans windows: running totals, decayed scores and sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    MINUTE,
    timestamp_ntz_lit,
    from_instant,
    interval_to_seconds,
    seconds,
)
from tagtide.functions.tags import explode_tags_outer
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import choose_join_strategy
from tagtide.operators.posts import explode_tags
from tagtide.operators.sessions import aggregate_bursts, sessionize_bursts
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.storage.batches import BatchTable, BatchStateStore, KeyedTable
from tagtide.storage.folders import Folder, job_folder
from tagtide.streaming.jobs import PaneJob, StreamJob, with_arrival_watermark

USAGE_STATS_SCHEMA = "cnt bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"
SCORES_SCHEMA = (
    "tag string, era timestamp_ntz, score double, cnt bigint, last_seen timestamp_ntz"
)
SESSIONS_SCHEMA = "tag string, started_at timestamp_ntz, last_seen timestamp_ntz, cnt bigint, n_authors bigint"

# To avoid overflow, weights are relative to the start of an era: a window of this many half-lives.
_HALF_LIVES_PER_ERA = 720


def _usage_aggregates() -> list[Column]:
    return [
        F.count("*").alias("cnt"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ]


class RunningTotalsJob(StreamJob):
    """Maintains the `totals` table of all-time counts per language and tag.

    The aggregates are kept in the state store, and only changed keys are upserted into the table.
    """

    output_mode = "update"

    def __init__(self, feed: Feed, folder: Folder) -> None:
        super().__init__(feed, folder)
        schema = f"lang string, tag string, {USAGE_STATS_SCHEMA}"
        self.totals = KeyedTable(folder / "totals", schema, ["lang", "tag"])

    def plan(self) -> DataFrame:
        occurrences = explode_tags(self.feed.stream(self.spark), "lang", "received_at")
        return occurrences.groupBy("lang", "tag").agg(*_usage_aggregates())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, batch_id)


class DecayedScoresJob(StreamJob):
    """Maintains the `scores` table, in which the weight of an occurrence halves every half-life.

    Uses forward decay: new occurrences get larger weights instead of old ones being rescaled, so a
    score is a plain sum in the state store and inactive tags need no updates. Each row holds a
    tag's score for one era as of its last occurrence; the remaining decay is applied on read. Rows
    with a null tag track the timestamps of untagged posts.
    """

    output_mode = "update"

    def __init__(
        self, feed: Feed, folder: Folder, half_life_seconds: int = 10 * MINUTE
    ) -> None:
        super().__init__(feed, folder)
        self.half_life_seconds = half_life_seconds
        self.table = KeyedTable(folder / "scores", SCORES_SCHEMA, ["tag", "era"])

    def plan(self) -> DataFrame:
        era_window = F.window(
            "clock", f"{_HALF_LIVES_PER_ERA * self.half_life_seconds} seconds"
        )
        era_start = from_instant(F.col("era.start"))
        weight = self._fading(F.col("received_at"), era_start)
        return (
            with_arrival_watermark(self.feed.stream(self.spark), self.feed)
            .select(
                era_window.alias("era"),
                "received_at",
                explode_tags_outer().alias("tag"),
            )
            .groupBy("era", "tag")
            .agg(F.sum(weight).alias("weight"), *_usage_aggregates())
            .withColumn(
                "score", F.col("weight") * self._fading(era_start, F.col("last_seen"))
            )
            .withColumn("era", era_start)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def scores(self) -> DataFrame:
        """Return each tag's decayed score as of the latest post."""
        stored_scores = self.table.read()
        as_of = timestamp_ntz_lit(stored_scores.agg(F.max("last_seen")).first()[0])
        return (
            stored_scores.filter(F.col("tag").isNotNull())
            .groupBy("tag")
            .agg(
                F.sum(F.col("score") * self._fading(F.col("last_seen"), as_of)).alias(
                    "score"
                ),
                F.sum("cnt").alias("cnt"),
                F.max("last_seen").alias("last_seen"),
                as_of.alias("as_of"),
            )
        )

    def _fading(self, start_time: Column, end_time: Column) -> Column:
        return F.pow(
            0.5, interval_to_seconds(end_time - start_time) / self.half_life_seconds
        )


class TagSessionsJob(PaneJob):
    """Sessionizes tag usage, writing each session to `sessions` after `gap_seconds` of inactivity.

    Each open session is one row of state. Its accounts are appended to a table incrementally and
    counted once, when the session closes, so long-running sessions don't slow down micro-batches.
    """

    def __init__(self, feed: Feed, folder: Folder, gap_seconds: int = MINUTE) -> None:
        super().__init__(feed, folder)
        if gap_seconds < self.spec.slide_seconds:
            raise ValueError(f"the gap must be at least one slide: {gap_seconds}")
        self.gap_seconds = gap_seconds
        self.sessions = BatchTable(folder / "sessions", SESSIONS_SCHEMA)
        usage_schema = (
            f"tag string, user_id bigint, period timestamp_ntz, {USAGE_STATS_SCHEMA}"
        )
        self._inbox = BatchStateStore(folder / "inbox", usage_schema)
        self._open = BatchStateStore(
            folder / "open_sessions",
            f"tag string, period timestamp_ntz, {USAGE_STATS_SCHEMA}, since bigint",
        )
        self._accounts = BatchTable(
            folder / "open_accounts",
            "tag string, started_at timestamp_ntz, user_id bigint",
        )

    def closing_time(self, last_arrival: datetime) -> datetime:
        return self.spec.first_window_of(
            last_arrival + timedelta(seconds=self.gap_seconds)
        )

    def plan(self) -> DataFrame:
        occurrences = (
            self.arrivals()
            .select(
                "clock", "received_at", "user_id", explode_tags_outer().alias("tag")
            )
            .withColumn("user_id", F.when(F.col("tag").isNotNull(), F.col("user_id")))
        )
        closed_panes = self.per_pane(
            occurrences, ["tag", "user_id"], *_usage_aggregates()
        )
        return closed_panes.withColumnRenamed("closed_at", "period")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        closed_panes = self._inbox.save(batch_df, batch_id)
        latest_period_end = closed_panes.agg(F.max("period")).first()[0]
        if latest_period_end is None:
            return
        tag_usage = closed_panes.filter(F.isnotnull("tag"))
        open_sessions = self._open.rows_for(batch_id)
        bursts = (
            aggregate_bursts(tag_usage, "tag")
            .withColumn("since", F.lit(batch_id))
            .unionByName(open_sessions)
        )
        bursts = checkpointed(sessionize_bursts(bursts, "tag", self.gap_seconds))
        session_keys = ["tag", "started_at"]
        join = choose_join_strategy(bursts)
        sessions = checkpointed(
            bursts.groupBy(*session_keys).agg(
                F.max("last_seen").alias("last_seen"),
                F.max("cnt").alias("cnt"),
                F.min("since").alias("since"),
            )
        )
        sessionized_usage = join(
            tag_usage,
            bursts.select(*session_keys, "period"),
            ["tag", "period"],
            "inner",
        )
        self._accounts.append(
            sessionized_usage.select(*session_keys, "user_id").distinct(), batch_id
        )

        # `since` is the ID of the first batch that contains accounts for the session.
        is_closed = F.col("last_seen") + seconds(self.gap_seconds) < timestamp_ntz_lit(
            latest_period_end
        )
        first_batch = F.col("since")
        min_batch_id, min_closed_batch_id = sessions.agg(
            F.min(first_batch), F.min(F.when(is_closed, first_batch))
        ).first()
        if min_closed_batch_id is not None:
            closed_sessions = sessions.filter(is_closed)
            accounts = self._accounts.read_batch(
                *range(min_closed_batch_id, batch_id + 1)
            )
            authors = (
                join(accounts, closed_sessions, session_keys, "left_semi")
                .distinct()
                .groupBy(*session_keys)
            )
            session_stats = closed_sessions.join(
                authors.agg(F.count("*").alias("n_authors")), session_keys
            )
            self.sessions.append(session_stats, batch_id)
        start_columns = dict.fromkeys(["period", "first_seen"], F.col("started_at"))
        self._open.save(
            sessions.filter(~is_closed).withColumns(start_columns), batch_id
        )
        self._accounts.forget_before(batch_id if min_batch_id is None else min_batch_id)


def stream_running_tag_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a stored table of all-time counts per language and tag."""
    job = RunningTotalsJob(
        stored_feed(spark, data_dir), job_folder(spark, "tag-totals", output)
    )
    job.run()
    return job.totals.read()


def stream_decayed_tag_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a trend score per tag, using exponential decay instead of a window cutoff."""
    job = DecayedScoresJob(
        stored_feed(spark, data_dir), job_folder(spark, "tag-scores", output)
    )
    job.run()
    return job.scores()


def stream_tag_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each tag's activity, closing a session after one minute of inactivity."""
    job = TagSessionsJob(
        stored_feed(spark, data_dir), job_folder(spark, "tag-sessions", output)
    )
    job.run()
    return job.sessions.read()
