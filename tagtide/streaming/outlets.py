"""Sinks that deliver each slide's messages with consecutive sequence numbers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, interval_to_whole_seconds
from tagtide.operators.messages import (
    MESSAGES_SCHEMA,
    build_global_messages,
    build_language_messages,
)
from tagtide.sources.board_messages import GLOBAL_EVENT
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable
from tagtide.storage.folders import Folder
from tagtide.streaming.live_boards import publish_stored_posts
from tagtide.streaming.slides import Publisher, SlideBatch

NUMBERED_MESSAGES_SCHEMA = f"seq_no bigint, {MESSAGES_SCHEMA}"


class MessageSink(Publisher, ABC):
    """Base class for sinks that receive each slide's global message, then its language message.

    Sinks validate their destination on construction. A message's `seq_no` is derived from its
    window, so it is stable across restarts.
    """

    def publish(self, slides: SlideBatch) -> None:
        messages = build_global_messages(slides.boards(), slides.ends()).union(
            build_language_messages(slides.boards(["lang"]), slides.ends())
        )
        elapsed = interval_to_whole_seconds(
            F.col("window_end") - timestamp_ntz_lit(slides.timeline.first_end)
        )
        window_index = slides.n_earlier + F.floor(elapsed / slides.spec.slide_seconds)
        seq_no = 2 * window_index + F.when(
            F.col("event_name") == GLOBAL_EVENT, 1
        ).otherwise(2)
        numbered_messages = messages.select(seq_no.alias("seq_no"), "*")
        self.push(slides.in_order(numbered_messages, "seq_no"), slides.batch_id)

    @abstractmethod
    def push(self, messages: DataFrame, batch_id: int) -> None:
        """Send `NUMBERED_MESSAGES_SCHEMA` rows, already sorted within and across partitions."""


class LogSink(MessageSink):
    """Writes JSON lines to `message_log`, for consumers to read in filename order."""

    def __init__(self, folder: Folder) -> None:
        self.log = BatchTable(folder / "message_log", NUMBERED_MESSAGES_SCHEMA, "json")

    def push(self, messages: DataFrame, batch_id: int) -> None:
        self.log.append(messages, batch_id)

    def read(self) -> DataFrame:
        return self.log.read()


class KafkaSink(MessageSink):
    """Writes to partition 0 of a Kafka topic. After a crash, consumers deduplicate by `seq_no`."""

    def __init__(
        self, spark: SparkSession, topic: str, options: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.topic = topic
        self.options = options
        try:
            self.read().first()
        except (Py4JJavaError, PySparkException) as error:
            raise OSError(f"can't reach the topic {topic}") from error

    def push(self, messages: DataFrame, batch_id: int) -> None:
        writer = (
            to_kafka_records(messages).write.format("kafka").options(**self.options)
        )
        writer.option("topic", self.topic).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.options)
        message = F.from_json(F.col("value").cast("string"), NUMBERED_MESSAGES_SCHEMA)
        records = reader.option("subscribe", self.topic).load()
        return records.select(message.alias("message")).select("message.*")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records in a single sorted partition.

    Ordering is only guaranteed for a single producer. With two messages per slide, one task
    is enough.
    """
    sorted_messages = messages.repartition(1).sortWithinPartitions("seq_no")
    value = F.to_json(F.struct("*")).alias("value")
    return sorted_messages.select(
        F.col("event_name").alias("key"), value, F.lit(0).alias("partition")
    )


def push_board_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
    sink: MessageSink | None = None,
) -> DataFrame:
    """Push both messages of each slide to a sink (`LogSink` by default) and read them back."""
    return publish_stored_posts(
        spark, data_dir, output, spec, lambda folder: sink or LogSink(folder)
    )
