"""Scene aggregations on global grids whose size is independent of data volume."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathmart.functions import geo
from swathmart.functions.text import has_status
from swathmart.model import COMPLETED, CORE_PRODUCTS, FAILED, product_column
from swathmart.operators.components import connected_components
from swathmart.sources.scratch import materialize

CELL_COLUMNS = ["cell_lat", "cell_lon"]


def _assign_grid_cells(scenes: DataFrame, cell_degrees: int) -> DataFrame:
    valid_scenes = scenes.where(geo.all_coordinates_in_range([geo.SCENE_CENTRE]))
    return valid_scenes.withColumns(geo.grid_cell(geo.SCENE_CENTRE, cell_degrees))


def build_coverage_grid(scenes: DataFrame, cell_degrees: int = 1) -> DataFrame:
    """Count scenes, observations, cycles and scenes with all core products completed, per cell."""
    completion_checks = (
        has_status(product_column(p, "gen_status"), COMPLETED) for p in CORE_PRODUCTS
    )
    cells = (
        _assign_grid_cells(scenes, cell_degrees)
        .withColumn("ready", reduce(and_, completion_checks))
        .groupBy(*CELL_COLUMNS)
    )
    return cells.agg(
        F.count("*").alias("scenes"),
        F.count_distinct("observation_id").alias("observations"),
        F.count_distinct("cycle_number").alias("cycles"),
        F.count_if("ready").alias("ready_scenes"),
        F.max("scene_start_time").alias("last_imaged"),
    )


def sample_scenes_per_cell(
    scenes: DataFrame, sample_size: int = 5, cell_degrees: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` scenes per cell and add the cell's total scene count.

    The scenes with the lowest id hashes are selected, so the sample is independent of row order and
    partitioning. Spark applies the limit within each task before the shuffle.
    """
    scene_cells = _assign_grid_cells(scenes, cell_degrees).select(
        "id", "observation_id", *CELL_COLUMNS
    )
    sample_window = Window.partitionBy(*CELL_COLUMNS).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled = scene_cells.withColumn("draw", F.row_number().over(sample_window)).where(
        F.col("draw") <= sample_size
    )
    cell_counts = scene_cells.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("cell_scenes")
    )
    return sampled.join(cell_counts, CELL_COLUMNS).select(
        "id", "observation_id", *CELL_COLUMNS, "cell_scenes"
    )


def _cell_id(lat: Column, lon: Column) -> Column:
    return lat * 360 + geo.wrap_longitude(lon)


def find_failure_regions(
    scenes: DataFrame, cell_degrees: int = 3, max_scenes_per_failure: int = 6
) -> DataFrame:
    """Group cells with an RSLC failure rate of at least `1 / max_scenes_per_failure` into regions.

    Cells that share an edge are connected, including across the date line. A region is identified
    by its southernmost, then westernmost cell.
    """
    is_failed = has_status(product_column("RSLC", "gen_status"), FAILED)
    lat, lon = map(F.col, CELL_COLUMNS)
    failing_cells = (
        _assign_grid_cells(scenes, cell_degrees)
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("*").alias("scenes"), F.count_if(is_failed).alias("failed_scenes"))
        .where(F.col("failed_scenes") * max_scenes_per_failure >= F.col("scenes"))
        .withColumn("node", _cell_id(lat, lon))
    )
    failing_cells = materialize(failing_cells, "bad-cells")

    neighbour_ids = F.array(
        _cell_id(lat + cell_degrees, lon), _cell_id(lat, lon + cell_degrees)
    )
    candidate_edges = failing_cells.select(
        F.col("node").alias("origin"), F.explode(neighbour_ids).alias("node")
    )
    components = connected_components(
        candidate_edges.join(failing_cells, "node", "left_semi")
    )

    region_window = Window.partitionBy(F.coalesce("component", "node"))
    min_cell = F.min(F.struct(*CELL_COLUMNS)).over(region_window)
    return failing_cells.join(components, "node", "left").select(
        *CELL_COLUMNS,
        "scenes",
        "failed_scenes",
        min_cell["cell_lat"].alias("region_lat"),
        min_cell["cell_lon"].alias("region_lon"),
        F.count("*").over(region_window).alias("region_cells"),
    )
