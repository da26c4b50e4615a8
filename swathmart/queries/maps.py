"""Jobs for the map: footprints, grids and calibration sites."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from swathmart.model import COMPLETED
from swathmart.operators import footprints, grids, outlines, reflectors
from swathmart.operators.footprints import BoundingBox
from swathmart.operators.search import apply_search
from swathmart.queries.inputs import read_source_fact, tables
from swathmart.sources.tables import read_table

L0_COMPLETED_FILTERS = {"l0_status": COMPLETED}
DATE_LINE_VIEWPORT = BoundingBox(south=-65, north=65, west=165, east=195)


def map_polygons(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, str] = L0_COMPLETED_FILTERS,
) -> DataFrame:
    """Select one footprint polygon for each observation that matches the search filters."""
    return footprints.map_polygons(
        apply_search(read_source_fact(spark, data_dir), filters)
    )


def map_ring_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each observation's polygon into vertices, adjusted for antimeridian crossings."""
    return footprints.explode_vertices(
        footprints.map_polygons(read_source_fact(spark, data_dir))
    )


def map_viewport_search(
    spark: SparkSession, data_dir: str, window: BoundingBox = DATE_LINE_VIEWPORT
) -> DataFrame:
    """Find the scenes whose footprint bounding box intersects a map viewport."""
    return footprints.filter_scenes_in_window(
        read_table(spark, data_dir, "scene"), window
    )


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample scenes deterministically per grid cell, so the map renders at any data volume."""
    return grids.sample_scenes_per_cell(read_table(spark, data_dir, "scene"))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scene coverage and completed products on a one-degree grid."""
    return grids.build_coverage_grid(read_table(spark, data_dir, "scene"))


def failure_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with a high failure rate into connected regions."""
    return grids.find_failure_regions(read_table(spark, data_dir, "scene"))


def reflector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each calibration reflector, the scenes whose footprint contains it."""
    return reflectors.compute_reflector_coverage(
        *tables(spark, data_dir, "corner_reflector", "scene")
    )


def reflector_pass_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the observation for each predicted reflector pass imaged the site."""
    return reflectors.check_passes(
        *tables(spark, data_dir, "corner_reflector", "scene")
    )


def planned_footprint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag planned outlines that have invalid geometry or don't match their bounding boxes."""
    return outlines.validate_outlines(
        read_table(spark, data_dir, "cop_imaging_details")
    )


def planned_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each planned outline, the scenes of its observation that are centred inside it."""
    return outlines.compute_planned_coverage(
        *tables(spark, data_dir, "cop_imaging_details", "scene")
    )
