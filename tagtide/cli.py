"""The command line: the live boards, other live jobs, a backfill, or any query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tagtide import queries
from tagtide.operators.display import read_displayed_languages
from tagtide.plans.history import backfill, manifest
from tagtide.session import build_session
from tagtide.sources.feed_lines import lines_to_posts
from tagtide.sources.feeds import Feed, create_replay_feed
from tagtide.sources.tables import FEED_LINES, POSTS, RELAY_MESSAGES, Table
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.folders import Folder
from tagtide.streaming import publishers
from tagtide.streaming.alerts import LeaderChangePublisher, QuietLanguagePublisher
from tagtide.streaming.life_cycle import ColdRestartPublisher, IdleStopPublisher
from tagtide.streaming.outlets import KafkaSink, LogSink
from tagtide.streaming.raw_feed import IngestJob, create_quarantine_job
from tagtide.streaming.relay import RelayJob
from tagtide.streaming.slides import Publisher, SlideJob
from tagtide.streaming.stories import StoriesJob
from tagtide.streaming.tag_state import (
    DecayedScoresJob,
    RunningTotalsJob,
    TagSessionsJob,
)
from tagtide.streaming.variety import CardinalityJob

OUTPUTS = {
    "boards": publishers.CombinedBoardPublisher,
    "global-messages": publishers.GlobalMessagePublisher,
    "language-messages": publishers.LanguageMessagePublisher,
    "message-log": LogSink,
    "report": publishers.TextReportPublisher,
    "leader-changes": LeaderChangePublisher,
    "cold-restarts": ColdRestartPublisher,
}

# Streaming jobs that maintain their own output tables, each paired with its input table.
JOBS = {
    "ingest": (IngestJob, FEED_LINES),
    "relay": (RelayJob, RELAY_MESSAGES),
    "totals": (RunningTotalsJob, POSTS),
    "scores": (DecayedScoresJob, POSTS),
    "sessions": (TagSessionsJob, POSTS),
    "variety": (CardinalityJob, POSTS),
    "stories": (StoriesJob, POSTS),
}

RAW_FORMATS = ("text", "kafka")

IDLE_TIMEOUT_SECONDS = 60


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in queries.__all__:
            print(f"{name}: {_job_description(getattr(queries, name))}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # Streaming jobs defer SIGTERM until the current micro-batch completes.
    exit_code = 0 if args.command in ("live", "follow") else 1
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: sys.exit(exit_code))
    try:
        args.run(build_session(), args)
    except (OSError, ValueError, AnalysisException) as error:
        sys.exit(f"tagtide: {error}")
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.until_idle and args.patience is None:
        args.patience = IDLE_TIMEOUT_SECONDS
    spec = BoardSpec(args.window, args.slide, args.size)
    folder = Folder(spark, args.output).create()
    outputs: list[Publisher] = [OUTPUTS[name](folder) for name in args.publish]
    if args.languages:
        displayed_langs = read_displayed_languages(spark, args.languages)
        outputs.append(publishers.DashboardPublisher(folder, displayed_langs, spec))
        outputs.append(QuietLanguagePublisher(folder, displayed_langs))
    if args.topic:
        outputs.append(KafkaSink(spark, args.topic, _kafka_options(args)))
    if args.until_idle:
        outputs = [IdleStopPublisher(folder, outputs)]
    if args.raw or args.format in RAW_FORMATS:
        feed = replace(_build_feed(spark, args, FEED_LINES), decode=lines_to_posts)
        SlideJob(feed, folder, outputs, spec).run_with(
            create_quarantine_job(feed, folder)
        )
    else:
        SlideJob(_build_feed(spark, args, POSTS), folder, outputs, spec).run()


def _kafka_options(args: argparse.Namespace) -> dict[str, str]:
    return {key: value for key, value in args.option if key.startswith("kafka.")}


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, table = JOBS[args.job]
    if args.format in RAW_FORMATS and table != FEED_LINES:
        raise ValueError(f"the job {args.job} reads {table.name}, not raw lines")
    job_class(_build_feed(spark, args, table), Folder(spark, args.output)).run()


def _build_feed(spark: SparkSession, args: argparse.Namespace, table: Table) -> Feed:
    use_processing_time = args.stamp or args.format == "text"
    if args.complete:
        if use_processing_time or args.option or args.format == "kafka":
            raise ValueError(
                "--complete needs plain files whose rows carry their arrival time"
            )
        return create_replay_feed(spark, args.input, table, args.format)
    return Feed(
        args.input,
        table,
        args.format,
        args.disorder,
        is_stamped=use_processing_time,
        patience_seconds=None if use_processing_time else args.patience,
        options=dict(args.option),
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    history = backfill(
        spark.read.parquet(args.input),
        Folder(spark, args.output),
        args.first_hour,
        args.last_hour,
        BoardSpec(args.window, args.slide, args.size),
    )
    manifest(history).orderBy("hour_start", "board").show(
        2 * len(history.hours()), truncate=False
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = getattr(queries, args.name)(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _job_description(job: object) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _build_feed_parser() -> argparse.ArgumentParser:
    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument(
        "--format",
        choices=("parquet", "orc", "json", *RAW_FORMATS),
        default="parquet",
        help="text and kafka carry raw JSON lines; text implies --stamp; kafka's input is a topic",
    )
    feed.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option for Spark's reader, such as kafka.bootstrap.servers",
    )
    feed.add_argument(
        "--stamp", action="store_true", help="take arrival times from the clock"
    )
    feed.add_argument(
        "--disorder", type=int, default=0, help="seconds by which files may overlap"
    )
    feed.add_argument(
        "--complete", action="store_true", help="close the last windows and end"
    )
    return feed


def _build_parser() -> argparse.ArgumentParser:
    paths = argparse.ArgumentParser(add_help=False)
    paths.add_argument("input", help="a folder of files")
    paths.add_argument(
        "output", help="the folder for the job's tables and its saved progress"
    )
    boards = argparse.ArgumentParser(add_help=False, parents=[paths])
    boards.add_argument(
        "--window", type=int, default=DEFAULT_SPEC.window_seconds, help="seconds"
    )
    boards.add_argument(
        "--slide", type=int, default=DEFAULT_SPEC.slide_seconds, help="seconds"
    )
    boards.add_argument(
        "--size", type=int, default=DEFAULT_SPEC.size, help="tags per board"
    )
    feed = _build_feed_parser()

    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    live = commands.add_parser(
        "live", parents=[boards, feed], help="publish boards as posts come"
    )
    live.set_defaults(run=_run_live)
    live.add_argument("--publish", nargs="+", choices=OUTPUTS, default=["boards"])
    live.add_argument(
        "--languages",
        metavar="DATA_DIR",
        help="a folder with lang_dim and lang_blacklist; adds the dashboard and its stale alerts",
    )
    live.add_argument(
        "--topic", help="also push both messages of every slide to this Kafka topic"
    )
    live.add_argument(
        "--patience",
        type=int,
        help="seconds of silence after which boards move on by the clock; by default they wait, "
        f"or with --until-idle for {IDLE_TIMEOUT_SECONDS} seconds",
    )
    live.add_argument(
        "--raw", action="store_true", help="the rows are feed lines, not posts"
    )
    live.add_argument(
        "--until-idle", action="store_true", help="stop after four blank boards"
    )

    follow = commands.add_parser("follow", help="run another live job")
    follow.set_defaults(run=_run_streaming_job, patience=None)
    jobs = follow.add_subparsers(dest="job", required=True)
    for name, (job_class, _) in JOBS.items():
        jobs.add_parser(name, parents=[paths, feed], help=_job_description(job_class))

    history = commands.add_parser(
        "backfill", parents=[boards], help="recompute stored boards"
    )
    history.set_defaults(run=_run_backfill)
    for flag in ("--first-hour", "--last-hour"):
        history.add_argument(
            flag, type=datetime.fromisoformat, help="in UTC, as 2025-04-30T22"
        )

    query = commands.add_parser("query", help="run a query on a folder of tables")
    query.set_defaults(run=_run_query)
    query.add_argument("name", choices=queries.__all__, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )

    commands.add_parser("list", help="list the queries")
    return parser
