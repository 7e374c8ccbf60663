"""Cluster tags by the shape of their usage curve around its peak."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.operators.frames import checkpointed
from tagtide.operators.periods import count_tags_by_period
from tagtide.sources.tables import POSTS, Tables
from tagtide.storage.folders import job_folder
from tagtide.storage.partitions import append_run

# A shape covers half an hour on either side of the tag's peak period.
OFFSETS = range(-6, 7)


def trend_shapes(posts: DataFrame, min_uses: int) -> DataFrame:
    """Return each tag's peak and its `shape`: the surrounding counts, normalised by the peak count."""
    tag_window = Window.partitionBy("tag")
    peak = F.min(F.struct((-F.col("cnt")).alias("negated"), "period")).over(tag_window)
    offset_col = F.col("offset")
    counts = (
        F.sum(F.when(offset_col == offset, F.col("cnt")).otherwise(0))
        for offset in OFFSETS
    )
    return (
        count_tags_by_period(posts)
        .withColumns(
            {
                "offset": F.col("period") - peak.period,
                "uses": F.sum("cnt").over(tag_window),
            }
        )
        .filter(F.col("uses") >= min_uses)
        .groupBy("tag")
        .agg(
            F.max(F.when(offset_col == 0, F.col("period_start"))).alias("peak_start"),
            F.max("cnt").alias("peak_cnt"),
            F.array(*(count / F.max("cnt") for count in counts)).alias("shape"),
        )
    )


def cluster_trend_shapes(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    n_clusters: int = 4,
    min_uses: int = 20,
) -> DataFrame:
    """Cluster trend shapes with k-means, for example into short spikes and steady usage.

    Write each cluster's centroid to `mean_shapes`, and return each tag's distance from its centroid.
    """
    shapes = checkpointed(trend_shapes(POSTS.read(spark, tables), min_uses))
    if shapes.isEmpty():
        clustered = shapes.withColumn("cluster", F.lit(0))
    else:
        points = shapes.withColumn("features", array_to_vector(F.col("shape")))
        k_means = KMeans(k=n_clusters, seed=0, tol=1e-2, predictionCol="cluster")
        clustered = k_means.fit(points).transform(points)

    mean_shape = F.array(
        *(F.avg(F.col("shape")[index]) for index in range(len(OFFSETS)))
    )
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("n_tags"), mean_shape.alias("mean")
    )
    centroids = append_run(
        centroids, job_folder(spark, "trend-shapes", output) / "mean_shapes"
    )

    squared_diffs = F.zip_with("shape", "mean", lambda value, mean: (value - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        "tag", "peak_start", "peak_cnt", "cluster", distance.alias("distance")
    )
