"""Copy source tables to the staging store, applying cleaning, type casting or validation."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.operators.quality import flag_scenes, count_problems
from swathmart.operators.staging import (
    cast_to_declared,
    profile_nulls,
    nullify_zero_dates,
)
from swathmart.plans.parallel import run_in_parallel
from swathmart.session import default_settings
from swathmart.sources.store import Store, Version
from swathmart.sources.tables import Source

_VALIDATED_SCENES_TABLE = "scene_screened"

# Use a small batch size so that batches of wide tables fit in the CPU cache during the copy.
_COPY_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "512"}

# Each load fully rewrites staged tables but reads few columns, so favor write speed over file size.
_COPY_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.block.size": str(32 << 20),
}

log = logging.getLogger(__name__)


class StagingError(RuntimeError):
    """Raised when a source table cannot be staged."""


def stage_sources(staging: Store, sources: Mapping[str, Source]) -> dict[str, int]:
    """Copy every source table to `<table>_<source>` and return the row count per source.

    Zero dates become null; all other values are unchanged. The staged tables are replaced
    atomically. If any table fails, the load aborts and the staging area is left unchanged.
    """
    spark = staging.spark
    tables = [
        (key, name)
        for key, source in sources.items()
        for name in source.table_names(spark)
    ]
    with default_settings(spark, _COPY_SETTINGS), staging.publish() as draft:

        def stage_table(table: tuple[str, str]) -> int:
            suffix, name = table
            try:
                cleaned_df = nullify_zero_dates(sources[suffix].read(spark, name))
                metrics = Observation()
                observed_df = cleaned_df.observe(
                    metrics, *aliased_exprs(rows="count(*)")
                )
                draft.replace(f"{name}_{suffix}", observed_df, options=_COPY_OPTIONS)
                return metrics.get["rows"]
            except Exception as error:
                raise StagingError(
                    f"table {name} of source {suffix}: {error}"
                ) from error

        counts_by_table = run_in_parallel(spark, tables, stage_table)

    counts_by_source = dict.fromkeys(sources, 0)
    for (suffix, _), count in counts_by_table.items():
        counts_by_source[suffix] += count
    log.info("staged %d rows: %s", sum(counts_by_source.values()), counts_by_source)
    return counts_by_source


def profile_staged_tables(staging_version: Version) -> DataFrame:
    """Return row and null counts per `staged_table` and `column_name`."""
    profiles = (
        profile_nulls(staging_version.read(name)).select(
            F.lit(name).alias("staged_table"), "*"
        )
        for name in staging_version.tables
    )
    return reduce(DataFrame.unionByName, profiles)


def stage_typed(
    staging: Store, name: str, df: DataFrame, declared_types: Mapping[str, str]
) -> dict[str, int]:
    """Cast a table to its declared types and stage it. Returns the failed cast count per column."""
    cast_metrics = Observation()
    staging.replace(name, cast_to_declared(df, declared_types, cast_metrics))
    failure_counts = cast_metrics.get
    log.info("values of %s that could not be converted: %s", name, failure_counts)
    return failure_counts


def validate_and_stage_scenes(
    staging: Store, scenes: DataFrame, observations: DataFrame
) -> dict[str, int]:
    """Route scenes to the accepted or quarantine partition. Returns the scene count per problem."""
    route_col = F.expr("IF(problems = '', 'accepted', 'quarantine')")
    routed_df = flag_scenes(scenes, observations).withColumn("route", route_col)
    with staging.publish() as draft:
        draft.replace(_VALIDATED_SCENES_TABLE, routed_df, split_by=["route"])
    problem_counts = dict(count_problems(read_quarantined_scenes(draft)).collect())
    log.info("quarantined scenes by problem: %s", problem_counts)
    return problem_counts


def read_accepted_scenes(staging_version: Version) -> DataFrame:
    """Read the scenes that passed `validate_and_stage_scenes`, unchanged."""
    return (
        staging_version.read(_VALIDATED_SCENES_TABLE)
        .where("route = 'accepted'")
        .drop("route", "problems")
    )


def read_quarantined_scenes(staging_version: Version) -> DataFrame:
    """Read the scenes that failed validation, with all original columns plus `problems`."""
    return (
        staging_version.read(_VALIDATED_SCENES_TABLE)
        .where("route = 'quarantine'")
        .drop("route")
    )
