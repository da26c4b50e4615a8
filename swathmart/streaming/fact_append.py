"""Append fact rows as scene headers arrive, exactly once across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swathmart.model import FACT_COLUMNS, FACT_TABLE, START
from swathmart.operators.fact import SourceFact
from swathmart.plans import fact_table
from swathmart.sources import schemas
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches
from swathmart.streaming.tables import pop_parts_to_compact

INPUT_SCHEMA = schemas.SCENE_IN_FACT


def start(
    spark: SparkSession,
    inbox: str,
    target: str,
    observations: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append fact rows, including `scene_id`, for each scene in `inbox` that matches an observation.

    Each batch is joined and clustered the same way as a full load, so `fact_table.read_fact` can
    serve the dashboard from the target.
    """

    def process_batch(draft: Draft, scenes: DataFrame) -> None:
        if (to_compact := pop_parts_to_compact(draft, FACT_TABLE)) is not None:
            sort_keys = [START, "observation_id", "scene_id"]
            compacted = to_compact.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
            fact_table.append_rows(draft, compacted)
        fact = SourceFact.of(observations, scenes).without_sceneless()
        fact_table.append_rows(draft, fact.clustered_rows("scene_id"))

    return publish_batches(
        pace.read(spark, inbox, INPUT_SCHEMA), target, process_batch, pace
    )


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return the fact rows appended so far."""
    return Store(spark, target).read(FACT_TABLE).select("scene_id", *FACT_COLUMNS)
