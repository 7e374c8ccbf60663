"""Alerts for leader changes and inactivity on the live per-language leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import (
    timestamp_ntz_lit,
    interval_to_whole_seconds,
    seconds,
)
from tagtide.operators.display import read_displayed_languages
from tagtide.operators.frames import checkpointed, union_all
from tagtide.operators.ranking import top_n_per_group
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable, KeyedTable
from tagtide.storage.folders import Folder
from tagtide.streaming.live_boards import publish_stored_posts
from tagtide.streaming.publishers import TablePublisher
from tagtide.streaming.slides import SlideBatch

LEADERS_SCHEMA = "lang string, window_end timestamp_ntz, tag string"
LEADER_CHANGES_SCHEMA = (
    f"{LEADERS_SCHEMA}, cnt bigint, prev_tag string, prev_since timestamp_ntz"
)
QUIET_SPELLS_SCHEMA = (
    "lang string, quiet_from timestamp_ntz, alert_at timestamp_ntz, n_windows bigint, "
    "resumed_at timestamp_ntz"
)


class LeaderChangePublisher(TablePublisher):
    """Writes an alert to `leader_changes` whenever a language's top-ranked tag changes."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(BatchTable(folder / "leader_changes", LEADER_CHANGES_SCHEMA))
        self.leaders = KeyedTable(folder / "leaders", LEADERS_SCHEMA, ["lang"])

    def publish(self, batch: SlideBatch) -> None:
        lang_window = Window.partitionBy("lang").orderBy("window_end")
        changes = (
            union_all(
                [
                    self.leaders.read(before=batch.batch_id),
                    batch.boards(["lang"], size=1),
                ]
            )
            .withColumn("prev_tag", F.lag("tag").over(lang_window))
            .filter(~F.col("tag").eqNullSafe(F.col("prev_tag")))
            .withColumn("prev_since", F.lag("window_end").over(lang_window))
            .filter(batch.timeline.holds())
        )
        self.table.append(changes, batch.batch_id)
        alerts = self.table.read_batch(batch.batch_id)
        self.leaders.upsert(
            top_n_per_group(alerts, ["lang"], [F.desc("window_end")], 1), batch.batch_id
        )


class QuietLanguagePublisher(TablePublisher):
    """Alerts when a displayed language has had no tags for `patience` consecutive windows.

    The alert is upserted into `quiet_spells` for as long as the inactivity lasts, and its
    `resumed_at` is set when the language has a tag again.
    """

    def __init__(
        self, folder: Folder, displayed_languages: DataFrame, patience: int = 4
    ) -> None:
        super().__init__(
            KeyedTable(
                folder / "quiet_spells", QUIET_SPELLS_SCHEMA, ["lang", "quiet_from"]
            )
        )
        self.last_tagged = KeyedTable(
            folder / "last_tagged", "lang string, pane_end timestamp_ntz", ["lang"]
        )
        self.displayed = displayed_languages
        self.patience = patience

    def publish(self, batch: SlideBatch) -> None:
        spec = batch.spec
        tagged_panes = checkpointed(
            batch.panes.select("lang", "pane_end")
            .filter(batch.timeline.holds("pane_end"))
            .unionByName(self.last_tagged.read(before=batch.batch_id))
            .join(self.displayed, "lang", "left_semi")
            .distinct()
        )
        quiet_from = F.col("pane_end") + seconds(spec.window_seconds)
        resumed_at = F.lead("pane_end").over(
            Window.partitionBy("lang").orderBy("pane_end")
        )
        duration = (
            F.coalesce(
                resumed_at, timestamp_ntz_lit(batch.timeline.last_end + spec.slide)
            )
            - quiet_from
        )
        gaps = tagged_panes.select(
            "lang",
            quiet_from.alias("quiet_from"),
            (quiet_from + seconds((self.patience - 1) * spec.slide_seconds)).alias(
                "alert_at"
            ),
            F.floor(interval_to_whole_seconds(duration) / spec.slide_seconds).alias(
                "n_windows"
            ),
            resumed_at.alias("resumed_at"),
        )
        self.table.upsert(
            gaps.filter(F.col("n_windows") >= self.patience), batch.batch_id
        )
        latest_panes = tagged_panes.groupBy("lang").agg(
            F.max("pane_end").alias("pane_end")
        )
        self.last_tagged.upsert(latest_panes, batch.batch_id)


def stream_leader_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Alert whenever a language's top-ranked tag changes."""
    return publish_stored_posts(spark, data_dir, output, spec, LeaderChangePublisher)


def stream_quiet_languages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Alert when a displayed language's leaderboard is stale after four slides without tags."""
    displayed_languages = read_displayed_languages(spark, data_dir)
    return publish_stored_posts(
        spark,
        data_dir,
        output,
        spec,
        lambda folder: QuietLanguagePublisher(folder, displayed_languages),
        drained=False,
    )
