"""Product generation jobs: backlog, failures, run times and volume forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from swathmart.models import error_groups, failures, run_times, volumes
from swathmart.operators import downlinks, processing, products
from swathmart.queries.inputs import CATALOGUE, resolve_target_folder, tables
from swathmart.sources.files import new_run_path
from swathmart.sources.tables import read_table

MISSION_START = date(2024, 7, 1)
DUMP_TIME = datetime(2026, 7, 1)
TRAINING_CUTOFF = datetime(2026, 1, 1)


def product_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMP_TIME
) -> DataFrame:
    """Compute the backlog of requested but unfinished products by product, state and age."""
    return products.compute_backlog(read_table(spark, data_dir, "scene"), as_of)


def product_band_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's S-band status with its L-band status."""
    return products.summarize_band_status(read_table(spark, data_dir, "scene"))


def product_error_ranking(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank the most frequent error messages per product and radar band."""
    return products.rank_errors(read_table(spark, data_dir, "scene"), top)


def product_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the latency from imaging to product generation."""
    return products.compute_latency_percentiles(read_table(spark, data_dir, "scene"))


def repeat_pass_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each scene with the latest usable earlier pass over the same track and frame."""
    return products.find_repeat_pass_pairs(read_table(spark, data_dir, "scene"))


def work_order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each work order's latest logged attempt with the status recorded on its scene."""
    return processing.reconcile_work_orders(
        *tables(spark, data_dir, "product_run", "scene")
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry frequency and outcomes per error code."""
    return processing.summarize_retry_outcomes(
        read_table(spark, data_dir, "product_run")
    )


def node_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent attempts and busy time for each processing node."""
    return processing.compute_node_peak_load(read_table(spark, data_dir, "product_run"))


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail run times of successful attempts per product and node."""
    return processing.estimate_run_time_quantiles(
        read_table(spark, data_dir, "product_run")
    )


def downlink_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of observations linked by datatakes or downlink sessions."""
    return downlinks.find_downlink_groups(
        *tables(spark, data_dir, CATALOGUE, "session_observation")
    )


def product_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Train a model of base product failures and score the scenes from `cutoff` onward."""
    scenes = read_table(spark, data_dir, "scene")
    return failures.backtest(
        scenes, cutoff, new_run_path(resolve_target_folder(spark, target))
    )


def run_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Train a model of work order run times and predict them for orders from `cutoff` onward."""
    runs = read_table(spark, data_dir, "product_run")
    return run_times.backtest(
        runs, cutoff, new_run_path(resolve_target_folder(spark, target))
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = MISSION_START,
    history_weeks: int = 102,
) -> DataFrame:
    """Forecast observation volume per radar configuration for the next four weeks."""
    return volumes.forecast(
        read_table(spark, data_dir, CATALOGUE), first_week, history_weeks
    )


def error_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages from scenes and the processing log by cause, and count them."""
    patterns = error_groups.count_message_patterns(
        *tables(spark, data_dir, "scene", "product_run")
    )
    return error_groups.count_groups(error_groups.group_patterns(patterns))
