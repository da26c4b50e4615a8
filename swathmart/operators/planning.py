"""Reconcile the catalogue with the planner's observation list and plan files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.times import day_of, parse_time
from swathmart.model import START
from swathmart.operators.joins import lookup_join
from swathmart.operators.ordered import running_sum
from swathmart.sources.scratch import materialize

# Block size, in days, for the equi-join that matches observations to time slices.
_JOIN_BLOCK_DAYS = 8


def reconcile_plans(plans: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each observation's latest plan with its catalogue entry.

    `state` is `plan_only`, `catalogue_only`, `same` if start and configuration match, or `differs`.
    """
    latest_plan = F.max(F.struct("introduced_in", START, "ssar_config_id")).alias(
        "plan"
    )
    planned = (
        plans.where(F.col("refobs_id").isNotNull())
        .groupBy("refobs_id")
        .agg(latest_plan)
        .select(
            "refobs_id",
            _plan_entry_struct(
                parse_time(f"plan.{START}"), F.col("plan.ssar_config_id")
            ).alias("plan"),
        )
    )
    catalogued = observations.select(
        "refobs_id",
        _plan_entry_struct(F.col(START), F.col("ssar_config_id")).alias("entry"),
    )
    plan, entry = F.col("plan"), F.col("entry")
    state = (
        F.when(entry.isNull(), "plan_only")
        .when(plan.isNull(), "catalogue_only")
        .when(plan == entry, "same")
        .otherwise("differs")
    )
    return planned.join(catalogued, "refobs_id", "full").select(
        "refobs_id",
        state.alias("state"),
        plan["start"].alias("planned_start"),
        entry["start"].alias("catalogue_start"),
        plan["config"].alias("planned_config"),
        entry["config"].alias("catalogue_config"),
    )


def _plan_entry_struct(start: Column, config: Column) -> Column:
    return F.struct(start.alias("start"), config.alias("config"))


def compute_plan_file_coverage(
    plan_files: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count the observations each plan file loaded, covers, and is the latest covering file for.

    Validity spans overlap, so the timeline is split at every span boundary into disjoint slices.
    An observation falls in exactly one slice, and a file's span is a sequence of consecutive
    slices. Counting per slice avoids a range join between observations and files.
    """
    spans = plan_files.selectExpr(
        "id AS file_id",
        "valid_from_ref_datetime AS since",
        "valid_until_ref_datetime AS until",
        "processed_at",
    ).where("since < until")
    boundaries = _number_span_boundaries(spans)
    file_slices = (
        spans.join(boundaries.toDF("since", "first"), "since")
        .join(boundaries.toDF("until", "stop"), "until")
        .selectExpr(
            "file_id", "processed_at", "explode(sequence(first, stop - 1)) AS cut"
        )
    )
    slice_counts = (
        _assign_time_slices(observations, boundaries).groupBy("cut", "file_id").count()
    )
    slice_coverage = file_slices.join(
        slice_counts.groupBy("cut").agg(*aliased_exprs(covered="sum(count)")), "cut"
    )
    latest_file_aggs = aliased_exprs(
        file_id="max_by(file_id, struct(processed_at, file_id))",
        newest_for="max(covered)",
    )

    counts = plan_files.selectExpr("id AS file_id", "true AS listed")
    for partial_counts in (
        observations.selectExpr("file_id", "1L AS loaded"),
        slice_counts.join(file_slices, ["cut", "file_id"]).selectExpr(
            "file_id", "count AS inside"
        ),
        slice_coverage.select("file_id", "covered"),
        slice_coverage.groupBy("cut").agg(*latest_file_aggs).drop("cut"),
    ):
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    total_aggs = aliased_exprs(
        listed="any(listed)",
        loaded="sum(loaded)",
        loaded_outside="sum(loaded - inside)",
        covered="sum(covered)",
        newest_for="sum(newest_for)",
    )
    filled_counts = counts.fillna(0, ["loaded", "inside", "covered", "newest_for"])
    return (
        filled_counts.groupBy("file_id").agg(*total_aggs).where("listed").drop("listed")
    )


def _assign_time_slices(observations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return observations that start within a slice, with its lower boundary's number as `cut`."""
    slices = (
        boundaries.selectExpr("cut", "at AS since")
        .join(boundaries.selectExpr("cut - 1 AS cut", "at AS until"), "cut")
        .withColumn(
            "block", F.explode(F.sequence(_day_block("since"), _day_block("until")))
        )
    )
    with_block = observations.withColumn("block", _day_block("ref_start_datetime"))
    candidates = lookup_join(
        with_block, materialize(slices, "time-slices"), ["block"], spread_by=["id"]
    )
    return candidates.where(
        "since <= ref_start_datetime AND ref_start_datetime < until"
    )


def _day_block(time_column: str) -> Column:
    return F.floor(F.unix_date(day_of(time_column)) / _JOIN_BLOCK_DAYS)


def _number_span_boundaries(spans: DataFrame) -> DataFrame:
    """Return the distinct span boundaries (`at`), numbered in chronological order (`cut`)."""
    boundaries = spans.select(
        F.explode(F.array("since", "until")).alias("at")
    ).distinct()
    with_block = boundaries.withColumn("block", _day_block("at"))
    numbered = running_sum(with_block, {"cut": F.lit(1)}, order=["at"], block="block")
    return materialize(numbered.select("at", "cut"), "time-cuts")
