"""Forecast each tag's next five-minute period from its history.

Both models are trained on data before the *cutoff*, the start of the feed's latest clock hour, and
are evaluated on that hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import timestamp_ntz_lit, seconds, start_of_hour
from tagtide.operators.frames import checkpointed
from tagtide.operators.joins import lookup_join
from tagtide.operators.periods import (
    PERIOD_SECONDS,
    PERIODS_PER_HOUR,
    count_tags_by_period,
    sum_uses_between,
)
from tagtide.operators.posts import latest_arrival
from tagtide.operators.ranking import ranking_order, top_n_per_group
from tagtide.sources.tables import POSTS, Tables
from tagtide.spec import DEFAULT_SPEC
from tagtide.storage.folders import job_folder, write_metrics

_PERIOD = timedelta(seconds=PERIOD_SECONDS)


def board_examples(posts: DataFrame, size: int) -> DataFrame:
    """Build one example per tag and period, with end-of-period `features` and label `on_next_board`.

    Counts are normalised by `bar`, the lowest count on that period's board, so that the model
    generalises from busy hours to quiet ones.
    """
    counts = checkpointed(count_tags_by_period(posts))
    top_tags = checkpointed(top_n_per_group(counts, ["period"], ranking_order(), size))
    thresholds = top_tags.groupBy("period").agg(F.min("cnt").alias("bar"))
    next_board = top_tags.select((F.col("period") - 1).alias("period"), "tag", "rank")
    usage_levels = [
        F.col("cnt"),
        sum_uses_between(-1, -1),
        sum_uses_between(-3, -2) / 2,
        sum_uses_between(1 - PERIODS_PER_HOUR, 0) / PERIODS_PER_HOUR,
    ]
    features = F.array(*(F.log1p(level) - F.log1p("bar") for level in usage_levels))
    return (
        lookup_join(counts, thresholds, ["period"])
        .withColumn("features", features)
        .join(next_board, ["period", "tag"], "left")
        .withColumn("on_next_board", F.col("rank").isNotNull())
    )


def predict_next_board(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    size: int = DEFAULT_SPEC.size,
) -> DataFrame:
    """Predict each active tag's probability of being on the next board, using logistic regression."""
    posts = POSTS.read(spark, tables)
    latest = latest_arrival(posts)
    cutoff = start_of_hour(latest)
    start = F.col("period_start")
    examples = checkpointed(board_examples(posts, size))
    examples = examples.withColumn("label", F.col("on_next_board").cast("double"))
    # Avoid label leakage: train only on examples whose label period has ended by the cutoff.
    training = checkpointed(
        examples.filter(start <= timestamp_ntz_lit(cutoff - 2 * _PERIOD))
        .groupBy("features", "label")
        .count()
    )
    scored = _vectorise_features(
        examples.filter(
            start.between(
                timestamp_ntz_lit(cutoff), timestamp_ntz_lit(latest - _PERIOD)
            )
        )
    )

    if training.select("label").distinct().count() == 2:
        regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
        scored = regression.fit(_vectorise_features(training)).transform(scored)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.col("cnt") / (F.col("cnt") + F.col("bar"))
    scored = checkpointed(scored.withColumn("probability", probability))

    metrics = scored.agg(
        F.count("*").alias("rows"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("squared_error"),
        F.var_pop("label").alias("squared_error_of_best_constant"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(scored) if metrics.squared_error_of_best_constant else None
    folder = job_folder(spark, "next-board", output)
    write_metrics(folder, "quality", area_under_roc=auc, **metrics.asDict())
    return scored.select("period_start", "tag", "cnt", "on_next_board", "probability")


def count_examples(posts: DataFrame, min_uses: int) -> DataFrame:
    """Build lag `features` for each tag and period with at least `min_uses` in the preceding hour."""
    lag = F.col("lag")

    def sum_uses(min_lag: int, max_lag: int) -> Column:
        return F.sum(F.when(lag.between(min_lag, max_lag), F.col("cnt")).otherwise(0))

    lag_ranges = [
        (1, 1),
        (2, 2),
        (3, 4),
        (5, 8),
        (9, PERIODS_PER_HOUR),
        (1, PERIODS_PER_HOUR),
    ]
    active_ratio = F.count_if(lag > 0) / PERIODS_PER_HOUR
    target_start = F.col("period_start") + lag * seconds(PERIOD_SECONDS)
    return (
        count_tags_by_period(posts)
        .withColumn("all_uses", F.sum("cnt").over(Window.partitionBy("tag")))
        .filter(F.col("all_uses") >= min_uses)
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(PERIODS_PER_HOUR))))
        .groupBy(target_start.alias("period_start"), "tag")
        .agg(
            sum_uses(1, 1).alias("prev_cnt"),
            sum_uses(0, 0).alias("cnt"),
            sum_uses(1, PERIODS_PER_HOUR).alias("hour_before"),
            F.array(
                *(F.log1p(sum_uses(*lag_range)) for lag_range in lag_ranges),
                active_ratio,
            ).alias("features"),
        )
        .filter(F.col("hour_before") >= min_uses)
    )


def forecast_tag_counts(
    spark: SparkSession, tables: Tables, output: str | None = None, min_uses: int = 5
) -> DataFrame:
    """Forecast each active tag's count per period, using linear regression on log counts."""
    posts = POSTS.read(spark, tables)
    latest = latest_arrival(posts)
    cutoff = start_of_hour(latest)
    examples = _vectorise_features(checkpointed(count_examples(posts, min_uses)))
    examples = examples.withColumn("label", F.log1p("cnt"))
    training = examples.filter(F.col("period_start") < timestamp_ntz_lit(cutoff))
    scored = examples.filter(
        F.col("period_start").between(
            timestamp_ntz_lit(cutoff), timestamp_ntz_lit(latest)
        )
    )

    if training.isEmpty():
        forecast = (F.col("prev_cnt") + F.col("hour_before") / PERIODS_PER_HOUR) / 2
    else:
        scored = (
            LinearRegression(regParam=1e-3, solver="normal")
            .fit(training)
            .transform(scored)
        )
        forecast = F.greatest(F.expm1("prediction"), F.lit(0.0))
    scored = scored.withColumn("forecast", forecast)

    def mean_squared_log_error(prediction: Column | str) -> Column:
        return F.avg((F.log1p(prediction) - F.col("label")) ** 2)

    metrics = scored.agg(
        F.count("*").alias("rows"),
        mean_squared_log_error("forecast").alias("squared_log_error"),
        mean_squared_log_error("prev_cnt").alias("squared_log_error_of_last_count"),
        mean_squared_log_error(F.lit(0)).alias("squared_log_error_of_zero"),
    ).first()
    write_metrics(
        job_folder(spark, "tag-forecasts", output), "quality", **metrics.asDict()
    )
    return scored.select("period_start", "tag", "prev_cnt", "cnt", "forecast")


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))
