"""Jobs that reconcile the source tables and audit the assistant's generated SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.functions.text import observation_id
from swathmart.operators import changes, planning, quality, runs, sketches, sql_rules
from swathmart.plans.raw_load import read_quarantined_scenes, validate_and_stage_scenes
from swathmart.queries.inputs import (
    CATALOGUE,
    PREVIOUS_CATALOGUE,
    get_staging_store,
    tables,
)
from swathmart.sources.tables import read_table

# Tables that reference an observation by its `refobs_id`.
_LINKED_TABLES = (
    "session_observation",
    "observation_plan",
    "cop_imaging_details",
    "corner_reflector",
)
_SCENE_KEYS = ("observation_id", "master_wid", "track", "cycle_number")


def scene_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return the scenes that would be dropped from the fact table or distort it."""
    staging = get_staging_store(spark, target)
    validate_and_stage_scenes(staging, *tables(spark, data_dir, "scene", CATALOGUE))
    return read_quarantined_scenes(staging.live()).select(
        "id", "observation_id", "problems"
    )


def source_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of each table's observation ids against the catalogue."""
    ids_by_table = {
        "scene": read_table(spark, data_dir, "scene").select("observation_id")
    }
    for name in _LINKED_TABLES:
        ids_by_table[name] = read_table(spark, data_dir, name).select(observation_id())
    return quality.check_referential_integrity(
        read_table(spark, data_dir, CATALOGUE), ids_by_table
    )


def scene_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations whose scenes are missing or don't match the declared count."""
    return quality.reconcile_scene_counts(*tables(spark, data_dir, CATALOGUE, "scene"))


def frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing frames within each observation's sequence of scenes."""
    return quality.find_frame_gaps(read_table(spark, data_dir, "scene"))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = _SCENE_KEYS
) -> DataFrame:
    """Find heavy-hitter key values in the scene table, without counting every key."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "scene"), columns)


def plan_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observation's latest plan with its catalogue entry."""
    return planning.reconcile_plans(
        *tables(spark, data_dir, "observation_plan", CATALOGUE)
    )


def plan_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observations that each plan file loaded, covers, and is the latest plan for."""
    return planning.compute_plan_file_coverage(
        *tables(spark, data_dir, "processed_files", CATALOGUE)
    )


def observation_dump_diff(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and return the inserts, updates and deletes between the two catalogue dumps."""
    diff_df = changes.diff_snapshots(
        *tables(spark, data_dir, PREVIOUS_CATALOGUE, CATALOGUE)
    )
    staged_df = get_staging_store(spark, target).replace("observation_changes", diff_df)
    return staged_df.select(
        "refobs_id",
        "change",
        "changed_columns",
        F.col("old.lob_status").alias("old_status"),
        F.col("new.lob_status").alias("new_status"),
        F.col("old.modified_date").alias("old_modified"),
        F.col("new.modified_date").alias("new_modified"),
    )


def fact_stale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the observations that differ between an incremental load and a full rebuild."""
    watermark = runs.get_next_watermark(read_table(spark, data_dir, "etl_runs"))
    previous, current, scenes = tables(
        spark, data_dir, PREVIOUS_CATALOGUE, CATALOGUE, "scene"
    )
    return changes.find_stale_after_merge(previous, current, scenes, watermark)


def sql_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged SQL statement against the read-only rules, without executing it."""
    audited_df = sql_rules.audit_sql(read_table(spark, data_dir, "sql_request"))
    return audited_df.select("request_id", "clean_sql", "verdict", "detail")


def sql_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged SQL requests by month and referenced table, and how many were accepted."""
    return sql_rules.summarize_table_usage(read_table(spark, data_dir, "sql_request"))
