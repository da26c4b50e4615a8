"""Helpers for reading job inputs from a data folder and resolving output locations."""

from pyspark.sql import DataFrame, SparkSession

from swathmart.operators.fact import SourceFact
from swathmart.plans.load import Warehouse
from swathmart.sources.scratch import create_scratch_folder
from swathmart.sources.store import Store
from swathmart.sources.tables import FolderSource, read_table

CATALOGUE = "cop_observation"
PREVIOUS_CATALOGUE = "cop_observation_prev"

# The open-ended standing observation: a skewed key with far more scenes than any other.
STANDING_OBSERVATION = "202506900999999"


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_source_fact(
    spark: SparkSession, data_dir: str, catalogue: str = CATALOGUE
) -> SourceFact:
    """Build a `SourceFact` from a catalogue dump and the scene table in `data_dir`."""
    return SourceFact.of(*tables(spark, data_dir, catalogue, "scene"))


def ground_segment_sources(data_dir: str) -> dict[str, FolderSource]:
    """Return sources for the tables in `data_dir`, keyed by source database."""
    return {
        "mysql": FolderSource(
            data_dir,
            only=("session_observation", "observation_plan", "product_run"),
            paths={CATALOGUE: f"{data_dir}/{PREVIOUS_CATALOGUE}.parquet"},
        ),
        "mariadb": FolderSource(
            data_dir,
            only=(
                CATALOGUE,
                "scene",
                "cop_imaging_details",
                "corner_reflector",
                "processed_files",
            ),
        ),
    }


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target` if given, otherwise a new scratch folder."""
    return target or create_scratch_folder(spark, "job")


def get_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Return the warehouse at `target` if given, otherwise a new one in a scratch folder."""
    return Warehouse(spark, resolve_target_folder(spark, target))


def get_mart_store(spark: SparkSession, target: str | None) -> Store:
    """Return the warehouse's store for the fact table and its aggregates."""
    return get_warehouse(spark, target).mart


def get_staging_store(spark: SparkSession, target: str | None) -> Store:
    """Return the warehouse's store for staged source tables."""
    return get_warehouse(spark, target).staging
