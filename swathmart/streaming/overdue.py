"""Join the observation and scene streams to find observations with no scene by the deadline.

Either stream may be arbitrarily late, so a stream-stream join could never evict state, and that
state would hold all scenes of a very large observation in one task. Instead, the job stores both
streams as narrow tables partitioned by month. Each batch is joined only with the days of the other
side's history that are within the deadline of its own rows, and that join can salt hot keys. Every
pair is matched exactly once, so the counts are additive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.text import observation_id
from swathmart.functions.times import (
    interval_literal,
    is_on_days,
    month_number,
    month_of,
)
from swathmart.model import START
from swathmart.operators.joins import lookup_join
from swathmart.sources import schemas
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches
from swathmart.streaming.tables import AppendOnlyTable, KeyedTable

OBSERVATION_INPUT_SCHEMA = schemas.select_fields(
    schemas.OBSERVATION, "id", "refobs_id", START
)
SCENE_INPUT_SCHEMA = schemas.select_fields(
    schemas.SCENE, "id", "observation_id", "parsed_at"
)

DEADLINE = timedelta(hours=48)


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    totals = aliased_exprs(scenes="zeroifnull(sum(scenes))", parsed_at="min(parsed_at)")
    return matches.groupBy(*OBSERVATION_INPUT_SCHEMA).agg(*totals)


_RESULTS = KeyedTable("results", _aggregate_matches)
_OBSERVATIONS = AppendOnlyTable("observations", ["month"])
_ARRIVALS = AppendOnlyTable("arrivals", ["month"])


def _filter_to_batch_days(
    history: DataFrame, time_column: str, batch: DataFrame, *span: Column
) -> DataFrame:
    """Filter `history` to rows whose `time_column` falls on a day within any batch row's `span`."""
    date_ranges = batch.select(
        F.sequence(*(bound.cast("date") for bound in span)).alias("days")
    ).distinct()
    days = [
        day for (day,) in date_ranges.select(F.explode("days")).distinct().collect()
    ]
    partition_filter = F.col("month").isin(set(map(month_of, days)))
    return history.where(partition_filter & is_on_days(time_column, days)).drop("month")


def start(
    spark: SparkSession,
    observation_inbox: str,
    scene_inbox: str,
    target: str,
    deadline: timedelta = DEADLINE,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """For each dated observation, count the scenes parsed within `deadline` after its start."""

    def join_within_deadline(observations: DataFrame, arrivals: DataFrame) -> DataFrame:
        pairs = lookup_join(
            arrivals, observations, ["observation_id"], spread_by=["scene_id"]
        )
        is_on_time = F.col("parsed_at").between(
            F.col(START), F.col(START) + interval_literal(deadline)
        )
        return pairs.where(is_on_time).withColumn("scenes", F.lit(1))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        def append_history(
            table: AppendOnlyTable, stream: DataFrame, time_column: str
        ) -> DataFrame:
            rows = batch.where(F.isnotnull(time_column)).select(*stream.columns)
            return table.add(
                draft, rows.withColumn("month", month_number(time_column))
            ).drop("month")

        new_observations = append_history(_OBSERVATIONS, dated_observations, START)
        new_arrivals = append_history(_ARRIVALS, arrivals, "parsed_at")
        arrival_bounds = F.col(START), F.col(START) + interval_literal(deadline)
        candidate_arrivals = _filter_to_batch_days(
            draft.read(_ARRIVALS.name), "parsed_at", new_observations, *arrival_bounds
        )
        matches = join_within_deadline(new_observations, candidate_arrivals)
        if _OBSERVATIONS.name in draft.base:
            start_bounds = F.col("parsed_at") - interval_literal(deadline), F.col(
                "parsed_at"
            )
            prior_observations = draft.base.read(_OBSERVATIONS.name)
            candidate_observations = _filter_to_batch_days(
                prior_observations, START, new_arrivals, *start_bounds
            )
            matches = matches.unionByName(
                join_within_deadline(candidate_observations, new_arrivals)
            )
        updates = matches.unionByName(new_observations, allowMissingColumns=True)
        _RESULTS.update(draft, _aggregate_matches(updates))

    observations = pace.read(spark, observation_inbox, OBSERVATION_INPUT_SCHEMA)
    dated_observations = observations.where(F.isnotnull(START)).select(
        "*", observation_id()
    )
    arrivals = pace.read(spark, scene_inbox, SCENE_INPUT_SCHEMA).withColumnRenamed(
        "id", "scene_id"
    )
    combined_stream = dated_observations.unionByName(arrivals, allowMissingColumns=True)
    return publish_batches(combined_stream, target, process_batch, pace)


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per observation, flagged `overdue` until it has an on-time scene."""
    return _RESULTS.read(Store(spark, target).live()).select(
        "refobs_id",
        START,
        *aliased_exprs(
            scenes_in_time="scenes", first_parsed_at="parsed_at", overdue="scenes = 0"
        ),
    )
