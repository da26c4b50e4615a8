"""Jobs that stage the sources and build, merge, partition and archive the fact table."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.text import has_status
from swathmart.functions.times import day_of, month_label, timestamp_literal
from swathmart.model import COMPLETED, FACT_TABLE, START, START_YEAR
from swathmart.operators import runs
from swathmart.operators.fact import SourceFact, starts_within
from swathmart.plans import archive, fact_table
from swathmart.plans.load import FactInputs, LoadOptions, Mode, run_load, transform
from swathmart.plans.raw_load import profile_staged_tables, stage_sources, stage_typed
from swathmart.queries import inputs
from swathmart.queries.inputs import (
    CATALOGUE,
    PREVIOUS_CATALOGUE,
    get_mart_store,
    read_source_fact,
    tables,
)
from swathmart.sources.store import Store
from swathmart.sources.tables import read_table

# Column types of `observation_plan` as declared in the planner's database.
PLAN_TYPES = {
    "refobs_id": "varchar(255)",
    "obs_type": "varchar(255)",
    "ref_start_datetime": "datetime(6)",
    "ref_end_datetime": "datetime(6)",
    "along_track_time_offset": "bigint(20)",
    "lsar_squint_time_offset": "int(11)",
    "ssar_squint_time_offset": "int(11)",
    "lsar_joint_op_time_offset": "int unsigned",
    "ssar_joint_op_time_offset": "int unsigned",
    "priority": "varchar(255)",
    "cmd_lsar_start_datetime": "datetime(6)",
    "cmd_lsar_end_datetime": "datetime(6)",
    "cmd_ssar_start_datetime": "datetime(6)",
    "cmd_ssar_end_datetime": "datetime(6)",
    "lsar_path": "varchar(255)",
    "ssar_path": "varchar(255)",
    "lsar_config_id": "SMALLINT(6)",
    "ssar_config_id": "SMALLINT(6)",
    "datatake_id": "varchar(255)",
    "segment_datatake_on_ssr": "tinyint(1)",
    "obs_support": "json",
    "introduced_in": "varchar(255)",
}

log = logging.getLogger(__name__)


def _publish_fact(mart: Store, fact: SourceFact) -> None:
    with mart.publish() as draft:
        fact_table.write_fact(draft, fact)


def _seed_fact_if_missing(mart: Store, fact: SourceFact) -> None:
    """Publish an initial fact table as the merge target if none exists."""
    if FACT_TABLE not in mart.live():
        _publish_fact(mart, fact)


def _read_live_rows(mart: Store) -> DataFrame:
    return fact_table.read_fact(mart.live()).rows()


def _fact_only_options(mode: Mode) -> LoadOptions:
    return LoadOptions(mode=mode, with_cache=False, views={})


def _fact_size_aggregates() -> list[Column]:
    return aliased_exprs(
        fact_rows="count(*)", observations="count(DISTINCT observation_id)"
    )


def _span() -> list[Column]:
    return aliased_exprs(first_start=f"min({START})", last_start=f"max({START})")


def raw_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage every table of both source databases, and report row and null counts per column."""
    staging = inputs.get_staging_store(spark, target)
    stage_sources(staging, inputs.ground_segment_sources(data_dir))
    return profile_staged_tables(staging.live())


def typed_stage(
    spark: SparkSession,
    data_dir: str,
    declared: Mapping[str, str] = PLAN_TYPES,
    target: str | None = None,
) -> DataFrame:
    """Stage `observation_plan`, casting its string columns to their declared types."""
    staging = inputs.get_staging_store(spark, target)
    name = "observation_plan"
    stage_typed(staging, name, read_table(spark, data_dir, name), declared)
    return staging.read(name)


def fact_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a new version of the fact table and return its rows."""
    mart = get_mart_store(spark, target)
    _publish_fact(mart, read_source_fact(spark, data_dir))
    fact_table.get_fact_size(mart.live())
    return _read_live_rows(mart)


def etl_full_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full ETL pipeline and return its run log."""
    warehouse = inputs.get_warehouse(spark, target)
    run_load(warehouse, inputs.ground_segment_sources(data_dir))
    return warehouse.log.read()


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the current dump into the live fact table, starting from the logged watermark.

    A missing fact table is seeded from the previous dump, and an empty run log from `data_dir`.
    """
    warehouse = inputs.get_warehouse(spark, target)
    previous, current, scenes = tables(
        spark, data_dir, PREVIOUS_CATALOGUE, CATALOGUE, "scene"
    )
    with warehouse.exclusive():
        _seed_fact_if_missing(warehouse.mart, SourceFact.of(previous, scenes))
        if warehouse.log.is_empty():
            warehouse.log.adopt(read_table(spark, data_dir, "etl_runs"))
        transform(
            warehouse, FactInputs(current, scenes), _fact_only_options(Mode.MERGE)
        )
    return _read_live_rows(warehouse.mart)


def fact_window_replace(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the fact table with rows starting at or after the watermark; count them by day."""
    mart = get_mart_store(spark, target)
    watermark = runs.get_next_watermark(read_table(spark, data_dir, "etl_runs"))
    _publish_fact(
        mart,
        SourceFact.of(*tables(spark, data_dir, CATALOGUE, "scene"), since=watermark),
    )
    obsolete = mart.retire(keep=1)
    log.info("retired, and left for the storage to clean up: %s", obsolete)
    by_day = _read_live_rows(mart).groupBy(day_of(START).alias("start_day"))
    audit_rows = F.count_if(F.col("product_name").isNull()).alias("audit_rows")
    return by_day.agg(
        *_fact_size_aggregates(), audit_rows, timestamp_literal(watermark).alias("mark")
    )


def fact_modified_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge records modified since the last such merge into the live fact table.

    A missing fact table is first seeded with the data as of the previous dump.
    """
    mart = get_mart_store(spark, target)
    previous, current, scenes = tables(
        spark, data_dir, PREVIOUS_CATALOGUE, CATALOGUE, "scene"
    )
    dumps = [(current, scenes)]
    if FACT_TABLE not in mart.live():
        is_before_watermark = F.col("parsed_at") < timestamp_literal(
            fact_table.modified_mark(previous)
        )
        dumps.insert(0, (previous, scenes.where(is_before_watermark)))
    for dump in dumps:
        with mart.publish() as draft:
            fact_table.merge_modified(draft, SourceFact.of(*dump), *dump)
    return _read_live_rows(mart)


def fact_backfill(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 12, 1),
    before: date = date(2026, 2, 1),
    target: str | None = None,
) -> DataFrame:
    """Backfill a date range from the current dump, and count the whole fact table by month.

    A missing fact table is first seeded from the previous dump.
    """
    mart = get_mart_store(spark, target)
    previous, current, scenes = tables(
        spark, data_dir, PREVIOUS_CATALOGUE, CATALOGUE, "scene"
    )
    _seed_fact_if_missing(mart, SourceFact.of(previous, scenes))
    with mart.publish() as draft:
        fact_table.reload_time_range(
            draft, SourceFact.of(current, scenes), since, before
        )
    by_month = _read_live_rows(mart).groupBy(month_label(START).alias("month"))
    return by_month.agg(
        *_fact_size_aggregates(),
        F.count_if(has_status("l0_status", COMPLETED)).alias("l0_completed_rows"),
        F.count_if(starts_within(F.col(START), since, before)).alias("reloaded_rows"),
    )


def fact_year_layout(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 10, 1),
    observation: str = inputs.STANDING_OBSERVATION,
    target: str | None = None,
) -> DataFrame:
    """Publish the fact table, and count time filter and id lookup matches per year partition."""
    mart = get_mart_store(spark, target)
    _publish_fact(mart, read_source_fact(spark, data_dir))
    fact = fact_table.read_fact(mart.live())
    searches = {
        "rows_since": fact.starting(since),
        "lookup_rows": fact.where(
            "observation_id", lambda column: column == observation
        ),
    }
    yearly_stats = fact.table.groupBy(START_YEAR).agg(
        F.count("*").alias("fact_rows"), *_span()
    )
    for name, filtered_fact in searches.items():
        counts = filtered_fact.table.groupBy(START_YEAR).agg(F.count("*").alias(name))
        yearly_stats = yearly_stats.join(counts, START_YEAR, "left")
    return yearly_stats.fillna(0, list(searches))


def fact_archive(
    spark: SparkSession,
    data_dir: str,
    before_year: int = 2025,
    target: str | None = None,
) -> DataFrame:
    """Publish the fact table, archive old year partitions, and return counts by tier and year."""
    warehouse = inputs.get_warehouse(spark, target)
    mart = warehouse.mart
    archive_store = warehouse.archive
    _publish_fact(mart, read_source_fact(spark, data_dir))
    archive.archive_years(mart, archive_store, before_year)
    history = archive.read_full_history(mart.live(), archive_store)
    return history.groupBy("tier", START_YEAR).agg(*_fact_size_aggregates(), *_span())


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest load's status for the dashboard's header."""
    return runs.get_run_status(read_table(spark, data_dir, "etl_runs"))


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark that a load would have used after each run log entry."""
    return runs.compute_watermark_history(read_table(spark, data_dir, "etl_runs"))
