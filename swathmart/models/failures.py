"""Predict base product (RSLC) failures from scene features available before processing."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.times import timestamp_literal
from swathmart.model import COMPLETED, FAILED, product_column
from swathmart.models import linear
from swathmart.sources.tables import create_small_dataframe

_CATEGORICAL_COLUMNS = (
    "orbit_fidelty",
    "baq_mode",
    "transmit_polarization",
    "receive_polarization",
)
_RECORDS_BIN_WIDTH = 2_000
_LATITUDE_BIN_WIDTH = 10


def _build_features() -> dict[str, Column]:
    """Build categorical features, binned size and absolute latitude, and missing-value flags."""
    num_records = F.col("num_records_in_scene")
    abs_latitude = F.abs("scene_center_lat")
    size_bin = F.when(num_records >= 0, F.floor(num_records / _RECORDS_BIN_WIDTH))
    latitude_bin = F.when(
        abs_latitude <= 90, F.floor(abs_latitude.cast("double") / _LATITUDE_BIN_WIDTH)
    )
    return {
        **{name: F.col(name) for name in _CATEGORICAL_COLUMNS},
        "size": size_bin,
        "size_unknown": size_bin.isNull().cast("int"),
        "polar": latitude_bin * latitude_bin,
        "position_unknown": latitude_bin.isNull().cast("int"),
    }


def build_examples(scenes: DataFrame) -> DataFrame:
    """Return the start time, features and `label` (1 if RSLC failed) of scenes with a known outcome."""
    status = F.lower(product_column("RSLC", "gen_status"))
    return scenes.where(status.isin(FAILED, COMPLETED)).select(
        "id",
        "scene_start_time",
        (status == FAILED).cast("int").alias("label"),
        *(feature.alias(name) for name, feature in _build_features().items()),
    )


def train(examples: DataFrame, folder: str) -> None:
    """Fit a logistic regression on the output of `build_examples` and save it.

    Each class gets a pseudocount of 0.5 as a prior, so the model predicts 0.5 with no training data.
    """
    features = list(_build_features())
    weighted_examples = examples.groupBy(*features, "label").agg(
        F.count("*").cast("double").alias("weight")
    )
    prior = create_small_dataframe(
        examples.sparkSession, [(0, 0.5), (1, 0.5)], "label int, weight double"
    )
    estimator = LogisticRegression(regParam=0.005, tol=1e-5, maxIter=50)
    linear.fit_and_save(
        estimator, weighted_examples.unionByName(prior, True), features, folder
    )


def score(examples: DataFrame, folder: str) -> DataFrame:
    """Score `examples` with the saved model, returning `id`, `label` and `failure_probability`."""
    probability = vector_to_array(F.col("probability"))[1].alias("failure_probability")
    return linear.load_and_predict(examples, folder).select("id", "label", probability)


def compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the scene count, failure rate, mean squared error and area under the ROC curve."""
    error = F.col("failure_probability") - F.col("label")
    metrics = predictions.agg(
        F.count("*").alias("scenes"),
        F.avg("label").alias("failure_rate"),
        F.avg(error * error).alias("mean_squared_error"),
    ).first()
    auc = None
    if metrics.failure_rate not in (None, 0, 1):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="failure_probability"
        )
        auc = evaluator.evaluate(predictions)
    return {**metrics.asDict(), "area_under_roc": auc}


def backtest(scenes: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on scenes that start before `cutoff`, score the rest and report evaluation metrics."""
    examples = build_examples(scenes)
    is_before_cutoff = F.col("scene_start_time") < timestamp_literal(cutoff)
    train(examples.where(is_before_cutoff), folder)
    predictions = linear.save_predictions(
        score(examples.where(~is_before_cutoff), folder), folder
    )
    linear.report_metrics(scenes.sparkSession, folder, compute_metrics(predictions))
    return predictions
