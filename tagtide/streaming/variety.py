"""Approximate distinct counts of tags and their authors per sliding window, in bounded memory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.clock import from_instant
from tagtide.functions.tags import explode_tags_outer
from tagtide.plans.sketches import SKETCH_BITS
from tagtide.sources.feeds import Feed, stored_feed
from tagtide.spec import DEFAULT_SPEC, BoardSpec
from tagtide.storage.batches import BatchTable
from tagtide.storage.folders import Folder, job_folder
from tagtide.streaming.jobs import PaneJob

CARDINALITY_SCHEMA = (
    "window_end timestamp_ntz, n_tags bigint, est_tags bigint, est_authors bigint"
)


class CardinalityJob(PaneJob):
    """Writes the `variety` table. The state is two HyperLogLog sketches per pane and window."""

    def __init__(
        self, feed: Feed, folder: Folder, spec: BoardSpec = DEFAULT_SPEC
    ) -> None:
        super().__init__(feed, folder, spec)
        self.variety = BatchTable(folder / "variety", CARDINALITY_SCHEMA)

    def closing_time(self, last_arrival: datetime) -> datetime:
        return self.spec.last_window_of(last_arrival)

    def plan(self) -> DataFrame:
        slide_duration = f"{self.spec.slide_seconds} seconds"
        window_duration = f"{self.spec.window_seconds} seconds"
        author_id = F.when(F.col("tag").isNotNull(), F.col("user_id"))
        return (
            self.arrivals()
            .select("clock", "user_id", explode_tags_outer().alias("tag"))
            .groupBy(F.window("clock", slide_duration).alias("pane"))
            .agg(
                F.count("tag").alias("n_tags"),
                F.hll_sketch_agg("tag", SKETCH_BITS).alias("tags"),
                F.hll_sketch_agg(author_id, SKETCH_BITS).alias("authors"),
            )
            .groupBy(F.window("pane", window_duration, slide_duration))
            .agg(
                F.sum("n_tags").alias("n_tags"),
                F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("est_tags"),
                F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("est_authors"),
            )
            .withColumn("window_end", from_instant(F.col("window.end")))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.variety.write(batch_df.filter(F.col("n_tags") > 0), batch_id)


def stream_approx_window_variety(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: BoardSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Estimate distinct counts of tags and their authors for each sliding window of the stream."""
    job = CardinalityJob(
        stored_feed(spark, data_dir), job_folder(spark, "variety", output), spec
    )
    job.run()
    return job.variety.read()
