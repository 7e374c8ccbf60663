"""Stream stored posts to live leaderboards, output as tables, messages, a report or a dashboard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit
from tagtide.operators.display import read_displayed_languages
from tagtide.sources.feeds import create_replay_feed, stored_feed
from tagtide.sources.tables import POSTS
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.folders import Folder, job_folder
from tagtide.streaming.publishers import (
    CombinedBoardPublisher,
    DashboardPublisher,
    GlobalMessagePublisher,
    LanguageBoardPublisher,
    LanguageMessagePublisher,
    TextReportPublisher,
)
from tagtide.streaming.slides import Publisher, SlideJob


def publish_stored_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    spec: BoardSpec,
    publisher_factory: Callable[[Folder], Publisher],
    drained: bool = True,
) -> DataFrame:
    """Stream the posts in `data_dir` to a single publisher and return its output."""
    folder = job_folder(spark, "live-boards", output)
    publisher = publisher_factory(folder)
    SlideJob(stored_feed(spark, data_dir), folder, [publisher], spec, drained).run()
    return publisher.read()


def live_trend_boards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Run the main job: publish each sliding window's top tags, globally and per language."""
    return publish_stored_posts(spark, data_dir, output, spec, CombinedBoardPublisher)


def stream_top_tags_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Publish the global board as one JSON message per slide, even if it is empty."""
    return publish_stored_posts(spark, data_dir, output, spec, GlobalMessagePublisher)


def stream_lang_board_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Publish all language boards as one JSON message per slide, even if there are none."""
    return publish_stored_posts(spark, data_dir, output, spec, LanguageMessagePublisher)


def stream_lang_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Stream a text report with a heading and the top tags for each slide and language."""
    return publish_stored_posts(spark, data_dir, output, spec, TextReportPublisher)


def live_dashboard_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Keep the dashboard table up to date and return its state as of the latest post."""
    languages = read_displayed_languages(spark, data_dir)
    return publish_stored_posts(
        spark,
        data_dir,
        output,
        spec,
        lambda folder: DashboardPublisher(folder, languages, spec),
        drained=False,
    )


def resume_boards_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Process the posts in two halves with a restart in between, and return the language boards.

    The second job restores open windows from the first job's folder and reads only new files.
    """
    folder = job_folder(spark, "resumed-boards", output)
    input_folder = folder / "inbox"
    posts = POSTS.read(spark, data_dir).select("received_at", "lang", "text")
    earliest, latest = map(
        timestamp_ntz_lit, posts.agg(F.min("received_at"), F.max("received_at")).first()
    )
    in_first_half = F.col("received_at") - earliest < latest - F.col("received_at")

    def stage_and_create_job(df: DataFrame) -> SlideJob:
        df.write.mode("append").parquet(input_folder.path)
        return SlideJob(
            create_replay_feed(spark, input_folder.path),
            folder,
            [LanguageBoardPublisher(folder)],
            spec,
        )

    stage_and_create_job(posts.filter(in_first_half)).catch_up()
    stage_and_create_job(posts.filter(~in_first_half)).finish()
    return LanguageBoardPublisher(folder).read()
