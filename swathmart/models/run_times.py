"""Predict a work order's run time from its product, node, retry status and imaging duration.

These features have multiplicative effects on run time, so the model is log-linear.
"""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.times import parse_time, seconds_between, timestamp_literal
from swathmart.models import linear
from swathmart.operators.processing import get_timed_runs
from swathmart.sources.scratch import materialize
from swathmart.sources.tables import create_small_dataframe

# The default prediction when there is no training data, and the bounds on all predictions.
DEFAULT_SECONDS = 3600
_SHORTEST_SECONDS, _LONGEST_SECONDS = 0.001, 1e9


def _build_features() -> dict[str, Column]:
    # Bin in steps of about 1% so that the examples still aggregate into few rows.
    log_span = F.when(F.col("imaged") >= 0, F.round(F.log1p("imaged"), 2))
    return {
        "prod_name": F.col("prod_name"),
        "nodename": F.col("nodename"),
        "is_retry": (F.col("revision_number") > 0).cast("int"),
        "log_span": log_span,
        "span_unknown": log_span.isNull().cast("int"),
    }


def build_examples(runs: DataFrame) -> DataFrame:
    """Return `started`, `actual_seconds` and features for each work order's latest successful run."""
    successful_runs = get_timed_runs(
        runs.where((F.col("status") == 0) & F.col("workorder_id").isNotNull())
    )
    imaging_times = {
        name: parse_time(name) for name in ("prod_start_time", "prod_end_time")
    }
    successful_runs = successful_runs.withColumns(imaging_times).withColumn(
        "imaged", seconds_between(*imaging_times)
    )
    run = F.struct(
        "started",
        F.col("seconds").cast("double").alias("actual_seconds"),
        *(feature.alias(name) for name, feature in _build_features().items()),
    )
    return (
        successful_runs.groupBy("workorder_id")
        .agg(F.max(run).alias("run"))
        .select("workorder_id", "run.*")
    )


def train(examples: DataFrame, folder: str) -> None:
    """Fit and save a regression on `build_examples` output. A weak prior handles empty input."""
    features = list(_build_features())
    weighted_examples = examples.groupBy(*features).agg(
        F.avg(F.log("actual_seconds")).alias("label"),
        F.count("*").cast("double").alias("weight"),
    )
    prior = create_small_dataframe(
        examples.sparkSession,
        [(math.log(DEFAULT_SECONDS), 0.01)],
        "label double, weight double",
    )
    estimator = LinearRegression(solver="l-bfgs", regParam=0.002, tol=1e-5, maxIter=50)
    linear.fit_and_save(
        estimator, weighted_examples.unionByName(prior, True), features, folder
    )


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Return `workorder_id`, `actual_seconds` and the saved model's `predicted_seconds`."""
    seconds = F.round(F.exp("prediction"), 3)
    clamped = F.least(
        F.greatest(seconds, F.lit(_SHORTEST_SECONDS)), F.lit(_LONGEST_SECONDS)
    )
    predictions = linear.load_and_predict(examples, folder)
    return predictions.select(
        "workorder_id", "actual_seconds", clamped.alias("predicted_seconds")
    )


def compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the work order count and the median and 90th percentile of the relative error."""
    relative_error = F.abs(F.col("predicted_seconds") / F.col("actual_seconds") - 1)
    metrics = predictions.agg(
        F.count("*").alias("orders"),
        F.percentile_approx(relative_error, 0.5).alias("median_relative_error"),
        F.percentile_approx(relative_error, 0.9).alias("p90_relative_error"),
    )
    return metrics.first().asDict()


def backtest(runs: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on orders that start before `cutoff`, score the rest and report evaluation metrics."""
    examples = materialize(build_examples(runs), "run-time-examples")
    is_before_cutoff = F.col("started") < timestamp_literal(cutoff)
    train(examples.where(is_before_cutoff), folder)
    predictions = linear.save_predictions(
        score(examples.where(~is_before_cutoff), folder), folder
    )
    linear.report_metrics(runs.sparkSession, folder, compute_metrics(predictions))
    return predictions
