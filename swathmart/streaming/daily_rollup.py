"""Daily fact row counts per radar configuration, updated as observation files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swathmart.functions.expressions import aliased_exprs
from swathmart.model import START
from swathmart.operators.fact import (
    project_observations,
    count_rows_per_observation,
    project_scenes,
)
from swathmart.sources import schemas
from swathmart.sources.scratch import materialize
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches

FEED_SCHEMA = schemas.OBSERVATION

_TABLE = "daily_rollup"


def start(
    spark: SparkSession,
    inbox: str,
    target: str,
    scenes: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count the catalogue rows in `inbox` and the fact rows produced by joining them to `scenes`.

    Scenes are counted once at startup. State is only one row per day and configuration, so no
    watermark is needed, late data is always counted, and each batch overwrites the full rollup.
    """
    scene_counts_df = materialize(
        count_rows_per_observation(project_scenes(scenes)), "scene-counts"
    )
    daily_counts_df = (
        project_observations(pace.read(spark, inbox, FEED_SCHEMA))
        .join(scene_counts_df, "observation_id", "left")
        .groupBy(*aliased_exprs(start_day=f"date({START})", rc_id="ssar_config_id"))
        .agg(
            *aliased_exprs(
                observation_rows="count(*)", fact_rows="sum(nvl(fact_rows, 1))"
            )
        )
    )

    def write_rollup(draft: Draft, rollup_df: DataFrame) -> None:
        draft.replace(_TABLE, rollup_df)

    return publish_batches(daily_counts_df, target, write_rollup, pace, "complete")


def read(spark: SparkSession, target: str) -> DataFrame:
    """Read the rollup as of the latest batch."""
    return Store(spark, target).read(_TABLE)
