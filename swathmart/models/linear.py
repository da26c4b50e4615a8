"""Shared linear model helpers: feature hashing, training on pre-aggregated rows and persistence."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession

from swathmart.sources.files import Files

# Feature hashing avoids a pass to build a vocabulary, and unseen or null values have no effect.
_NUM_HASH_FEATURES = 1 << 14

log = logging.getLogger(__name__)


def fit_and_save(
    estimator: Estimator,
    weighted_examples: DataFrame,
    features: Sequence[str],
    folder: str,
) -> None:
    """Fit `estimator` and save the model in `folder`, which must not already contain one.

    `weighted_examples` has the features, `label` and `weight`, with equivalent examples aggregated
    into one row. The solver therefore iterates over a table that barely grows with the input size.
    """
    hasher = FeatureHasher(inputCols=list(features), outputCol="features")
    stages = [
        hasher.setNumFeatures(_NUM_HASH_FEATURES),
        estimator.setWeightCol("weight"),
    ]
    Pipeline(stages=stages).fit(weighted_examples).save(f"{folder}/model")


def load_and_predict(df: DataFrame, folder: str) -> DataFrame:
    """Load the model saved in `folder` and add its predictions to `df`."""
    return PipelineModel.load(f"{folder}/model").transform(df)


def save_predictions(predictions: DataFrame, folder: str) -> DataFrame:
    """Write predictions to Parquet alongside the model and read them back."""
    predictions.write.parquet(f"{folder}/scores")
    return predictions.sparkSession.read.schema(predictions.schema).parquet(
        f"{folder}/scores"
    )


def report_metrics(
    spark: SparkSession, folder: str, metrics: Mapping[str, float | None]
) -> None:
    """Log metrics on held-out data and save them to `quality.json` alongside the model."""
    log.info("quality of the model in %s: %s", folder, metrics)
    Files(spark, folder).create_text(
        f"{folder}/quality.json", json.dumps(metrics, indent=1)
    )
