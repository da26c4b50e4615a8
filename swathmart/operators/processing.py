"""Reports on the processing log, which records work order attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs, with_columns_evaluated_once
from swathmart.functions.times import parse_time, seconds_between
from swathmart.model import COMPLETED
from swathmart.operators.joins import apply_bloom_filter
from swathmart.operators.ordered import (
    window_before_current_row,
    split_into_ranges,
    window_through_current_row,
)
from swathmart.operators.products import explode_products

# Attempt states. If an attempt's rows conflict, the state listed later takes precedence.
RUN_STATES = ("running", "failed", "done")

_QUANTILE_PERCENTS = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def encode_progress() -> Column:
    """Pack revision and state into one integer whose maximum is the work order's current state."""
    status = F.col("status")
    state = F.when(status == 0, 2).when(status.isNotNull(), 1).otherwise(0)
    return F.shiftleft(F.col("revision_number").cast("long"), 2) + state


def decode_revision(max_progress: Column) -> Column:
    """Extract the revision from an `encode_progress` value."""
    return F.shiftright(max_progress, 2).cast("int").alias("last_revision")


def decode_run_state(max_progress: Column) -> Column:
    """Extract the run state from an `encode_progress` value."""
    state_index = max_progress.bitwiseAND(3).cast("int")
    return F.get(F.lit(list(RUN_STATES)), state_index).alias("run_state")


def get_timed_runs(runs: DataFrame) -> DataFrame:
    """Return runs with a valid, positive duration, adding `started`, `ended` and `seconds`."""
    return (
        with_columns_evaluated_once(
            runs, started=parse_time("start_time"), ended=parse_time("end_time")
        )
        .where("ended > started")
        .withColumn("seconds", seconds_between("started", "ended"))
    )


def reconcile_work_orders(runs: DataFrame, scenes: DataFrame) -> DataFrame:
    """Compare each work order's latest attempt with the status recorded on its scene.

    `verdict` is `unknown_order` if no scene references the order, `agree` if the log and the scene
    agree on whether it is complete, and `conflict` otherwise.
    """
    work_orders = (
        runs.where(F.col("workorder_id").isNotNull())
        .groupBy("workorder_id")
        .agg(
            decode_revision(F.max(encode_progress())),
            F.count_distinct("revision_number").alias("attempts"),
            decode_run_state(F.max(encode_progress())),
        )
    )
    scene_ref = F.struct(
        F.col("id").alias("scene_id"),
        "product_name",
        F.col("gen_status").alias("scene_status"),
    )
    scene_products = scenes.select("id", explode_products("workorder_id", "gen_status"))
    # Filter early, since only about a tenth of the work orders appear in the log.
    first_scene_refs = (
        apply_bloom_filter(
            scene_products.where("workorder_id IS NOT NULL"), runs, "workorder_id"
        )
        .groupBy("workorder_id")
        .agg(F.min(scene_ref).alias("mention"))
        .select("workorder_id", "mention.*")
    )
    is_done_in_log = F.col("run_state") == "done"
    is_done_in_scene = F.lower("scene_status").eqNullSafe(COMPLETED)
    verdict = (
        F.when(F.col("scene_id").isNull(), "unknown_order")
        .when(is_done_in_log == is_done_in_scene, "agree")
        .otherwise("conflict")
    )
    return work_orders.join(first_scene_refs, "workorder_id", "left").withColumn(
        "verdict", verdict
    )


def summarize_retry_outcomes(runs: DataFrame) -> DataFrame:
    """Summarize retry counts, outcomes and mean delay for failed attempts, per error code.

    This distinguishes transient errors from persistent ones. An attempt with conflicting rows is
    done if any row reports success, and otherwise takes the lowest error code.
    """
    attempts = (
        runs.where("workorder_id IS NOT NULL")
        .groupBy("workorder_id", *aliased_exprs(revision="bigint(revision_number)"))
        .agg(
            *aliased_exprs(code="IF(any(status = 0), 0, min(status))"),
            F.min(parse_time("start_time")).alias("started"),
            F.max(parse_time("end_time")).alias("ended"),
        )
    )
    retries = attempts.selectExpr(
        "workorder_id", "revision - 1 AS revision", "struct(code, started) AS retry"
    )
    wait_seconds = seconds_between("ended", "retry.started")
    return (
        attempts.where("code != 0")
        .join(retries, ["workorder_id", "revision"], "left")
        .withColumn("wait", F.when(wait_seconds >= 0, wait_seconds))
        .groupBy(*aliased_exprs(error_code="code"))
        .agg(
            *aliased_exprs(
                failed_attempts="count(*)",
                retried="count(retry)",
                retry_done="count_if(retry.code = 0)",
                retry_failed="count_if(retry.code != 0)",
                same_error_again="count_if(retry.code = code)",
                mean_wait_seconds="try_divide(double(sum(wait)), count(wait))",
            )
        )
    )


def estimate_run_time_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate the median and tail run times of successful attempts, per product and node."""
    successful_runs = get_timed_runs(runs.where(F.col("status") == 0).distinct())
    probabilities = [percent / 100 for percent in _QUANTILE_PERCENTS]
    quantiles = F.percentile_approx(
        F.col("seconds").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    return successful_runs.groupBy("prod_name", "nodename").agg(
        F.count("*").alias("runs"),
        *(
            quantiles[i].alias(f"p{p}_seconds")
            for i, p in enumerate(_QUANTILE_PERCENTS)
        ),
    )


def compute_node_peak_load(runs: DataFrame) -> DataFrame:
    """Compute each node's peak concurrency, time of peak, total run time and busy time.

    Uses a sweep line over start and end events, split into equal-sized segments so that a busy
    node doesn't cause task skew. Each segment is swept independently from zero load and aggregated
    to one row. A second sweep over those rows adds each segment's initial load.
    """
    preceding_window = window_before_current_row(["nodename"], ["first_at"])
    segments = _summarize_segments(_compute_load_deltas(runs)).withColumns(
        {
            "opening": F.zeroifnull(F.sum("net").over(preceding_window)),
            "previous_at": F.max("last_at").over(preceding_window),
        }
    )
    # Absolute load is never negative, so a node can only be idle at a segment's minimum load.
    idle_seconds = "IF(opening + lowest.level = 0, zeroifnull(lowest.seconds), 0)"
    busy_since = "IF(opening = 0, first_at, previous_at)"
    return (
        segments.withColumn(
            "busy", seconds_between(busy_since, "last_at") - F.expr(idle_seconds)
        )
        .groupBy("nodename")
        .agg(
            *aliased_exprs(
                attempts="sum(attempts)",
                peak_running="max(opening + highest.level)",
                peak_at="min(struct(-(opening + highest.level), highest.first_at)).first_at",
                work_seconds="double(sum(work))",
                busy_seconds="double(sum(busy))",
            )
        )
    )


def _additive_aggregates() -> list[Column]:
    return aliased_exprs(net="sum(net)", attempts="sum(attempts)", work="sum(work)")


def _compute_load_deltas(runs: DataFrame) -> DataFrame:
    """Sum the `net` load change, attempts started and their run time, per node and timestamp."""
    attempts = (
        get_timed_runs(runs.where(F.col("nodename").isNotNull()))
        .select(
            "workorder_id", "revision_number", "nodename", "started", "ended", "seconds"
        )
        .distinct()
    )
    events = attempts.selectExpr(
        "nodename",
        "stack(2, started, 1, 1, seconds, ended, -1, 0, NULL) AS (at, net, attempts, work)",
    )
    return events.groupBy("nodename", "at").agg(*_additive_aggregates())


def _summarize_segments(load_deltas: DataFrame) -> DataFrame:
    """Compute totals, time span and `lowest` and `highest` relative load per node and segment."""
    segment_keys = ["nodename", "range_no"]
    running_window = window_through_current_row(segment_keys, ["at"])
    load_levels = (
        split_into_ranges(load_deltas, ["at", "nodename"])
        .withColumn("level", F.sum("net").over(running_window))
        .withColumn("next_at", F.first("at").over(running_window.rowsBetween(1, 1)))
        .withColumn("seconds", seconds_between("at", "next_at"))
        .groupBy(*segment_keys, "level")
        .agg(
            *_additive_aggregates(),
            *aliased_exprs(
                seconds="sum(seconds)", first_at="min(at)", last_at="max(at)"
            ),
        )
    )
    return load_levels.groupBy(*segment_keys).agg(
        *_additive_aggregates(),
        *aliased_exprs(
            lowest="min(struct(level, seconds))",
            highest="max(struct(level, first_at))",
            first_at="min(first_at)",
            last_at="max(last_at)",
        ),
    )
