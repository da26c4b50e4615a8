"""Incrementally update the monthly outcome chart as scenes arrive.

A new scene can change earlier counts: it may flip a unit between failed and succeeded, and an
observation's first scene replaces its audit row. The job stores every unit's outcome mask, uses it
to compute each batch's deltas to the observation totals, and adds the chart of those deltas to the
stored chart. Earlier scene files are never reread.

Units and observations that have a scene are both partitioned by observation month. A batch reads
only the affected partitions and filters them to its own units and observations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.outcomes import outcome_mask, succeeded
from swathmart.functions.times import month_number
from swathmart.model import START
from swathmart.operators.fact import (
    NO_SCENE_TOTALS,
    project_observations,
    project_scenes,
)
from swathmart.operators.joins import lookup_join, salted_join
from swathmart.operators.summaries import build_outcome_charts
from swathmart.sources import schemas
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches
from swathmart.streaming.tables import AppendOnlyTable, KeyedTable

INPUT_SCHEMA = schemas.SCENE_IN_FACT

# `place` encodes a unit's track and frame as a string, which makes the join key null-safe.
_UNIT_KEYS = ["observation_id", "place"]
_UNITS = AppendOnlyTable("units", ["month"])
_IMAGED = AppendOnlyTable("imaged", ["month"])


def _sum_chart_counts(charts: DataFrame) -> DataFrame:
    count_columns = charts.drop("label").columns
    return charts.groupBy("label").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in count_columns})
    )


_CHART = KeyedTable("monthly_chart", _sum_chart_counts, max_parts=1)


def start(
    spark: SparkSession,
    inbox: str,
    target: str,
    observations: DataFrame,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the chart from the scenes in `inbox`. The `observations` catalogue must not change."""
    catalogue = project_observations(observations)
    with Store(spark, target).publish() as initial_draft:
        if _CHART.name not in initial_draft:
            initial_totals = {
                name: F.lit(count) for name, count in NO_SCENE_TOTALS.items()
            }
            _CHART.update(
                initial_draft,
                _build_monthly_chart(catalogue.withColumns(initial_totals)),
            )

    months = catalogue.groupBy("observation_id").agg(
        F.min(month_number(START)).alias("month")
    )

    def process_batch(draft: Draft, scenes: DataFrame) -> None:
        track_frame_key = F.array("track", "frame").cast("string")
        outcomes = project_scenes(scenes).withColumns(
            {"mask": outcome_mask(), "place": track_frame_key}
        )
        units = outcomes.groupBy(*_UNIT_KEYS).agg(
            *aliased_exprs(fact_rows="sum(fact_rows)", mask="bit_or(mask)")
        )
        units = salted_join(
            units, months, ["observation_id"], spread_by=_UNIT_KEYS, sample_from=scenes
        )
        affected_units = _UNITS.add(draft, units)
        ids = affected_units.select("observation_id", "month").distinct()
        if _UNITS.name in draft.base:
            partition_filter = F.col("month").isin(
                affected_units.agg(F.collect_set("month")).first()[0]
            )
            history, imaged = (
                draft.base.read(t.name).where(partition_filter)
                for t in (_UNITS, _IMAGED)
            )
            history = lookup_join(
                history.drop("fact_rows"),
                affected_units.select(*_UNIT_KEYS),
                _UNIT_KEYS,
                "left_semi",
            )
            imaged = lookup_join(imaged, ids, ["observation_id"], "left_semi")
            affected_units = affected_units.unionByName(
                history, allowMissingColumns=True
            )
            ids = ids.join(imaged, "observation_id", "left_anti")
        deltas = _compute_total_deltas(
            affected_units, first_imaged=_IMAGED.add(draft, ids)
        )
        _CHART.update(
            draft, _build_monthly_chart(catalogue.join(deltas, "observation_id"))
        )

    return publish_batches(
        pace.read(spark, inbox, INPUT_SCHEMA), target, process_batch, pace
    )


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return the chart as of the latest batch."""
    return _CHART.read(Store(spark, target).live())


def _build_monthly_chart(totals: DataFrame) -> DataFrame:
    return build_outcome_charts(totals, ["monthly"]).drop("period_type")


def _compute_total_deltas(
    affected_units: DataFrame, first_imaged: DataFrame
) -> DataFrame:
    """Compute the deltas to each observation's `Fact.unit_totals`.

    `affected_units` holds the batch's units and their previously stored rows, which have a null
    `fact_rows`. Observations in `first_imaged` had no earlier scene, so their audit row is subtracted.
    """
    units = affected_units.groupBy(*_UNIT_KEYS).agg(
        *aliased_exprs(
            fact_rows="sum(fact_rows)",
            before="bit_or(IF(fact_rows IS NULL, mask, NULL))",
            after="bit_or(mask)",
        )
    )

    def count_succeeded(mask_column: str) -> Column:
        return F.count_if(succeeded(F.col(mask_column)))

    deltas = units.groupBy("observation_id").agg(
        *aliased_exprs(fact_rows="sum(fact_rows)", units="count_if(before IS NULL)"),
        (count_succeeded("after") - count_succeeded("before")).alias("succeeded_units"),
    )
    audit_rows = first_imaged.selectExpr("observation_id", "1 AS audit_row")
    net_deltas = {
        name: F.col(name) - F.zeroifnull("audit_row") for name in ("fact_rows", "units")
    }
    return (
        deltas.join(audit_rows, "observation_id", "left")
        .withColumns(net_deltas)
        .drop("audit_row")
    )
