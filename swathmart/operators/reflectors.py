"""Compute scene coverage of calibration reflectors and verify their predicted passes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions import geo
from swathmart.functions.expressions import aliased_exprs, with_columns_evaluated_once
from swathmart.functions.geo import SCENE_OUTLINE, Point
from swathmart.functions.text import observation_id
from swathmart.model import COMPLETED, product_column
from swathmart.operators.footprints import add_bounding_boxes
from swathmart.operators.joins import lookup_join
from swathmart.sources.scratch import materialize

# Grid cell size for the spatial join of footprints to sites. Most footprints span one or two cells.
_CELL_DEGREES = 10
_LONGITUDE_CELL_COUNT = 360 // _CELL_DEGREES

# Sites are occasionally resurveyed, so the latest prediction has the most accurate position.
_LATEST_POSITION_AGGS = {
    "site_lon": "double(max_by(longitude, id))",
    "site_lat": "double(max_by(latitude, id))",
}


def compute_reflector_coverage(passes: DataFrame, scenes: DataFrame) -> DataFrame:
    """Summarize the scenes whose footprint contains each reflector, across all observations.

    An equi-join on grid cells selects the candidate pairs for the exact point-in-polygon test.
    """
    sites = materialize(
        passes.groupBy("cr_name").agg(*aliased_exprs(**_LATEST_POSITION_AGGS)), "sites"
    )
    site_cells = sites.withColumns(
        {
            "row": _grid_cell_index("site_lat"),
            "column": F.pmod(_grid_cell_index("site_lon"), _LONGITUDE_CELL_COUNT),
        }
    )
    last_grid_column = F.least(
        _grid_cell_index("east"), _grid_cell_index("west") + _LONGITUDE_CELL_COUNT - 1
    )
    scene_cells = (
        add_bounding_boxes(scenes)
        .withColumn(
            "row",
            F.explode(F.sequence(_grid_cell_index("south"), _grid_cell_index("north"))),
        )
        .withColumn(
            "column", F.explode(F.sequence(_grid_cell_index("west"), last_grid_column))
        )
        .withColumn("column", F.pmod("column", _LONGITUDE_CELL_COUNT))
    )
    candidates = lookup_join(
        scene_cells, site_cells, ["row", "column"], spread_by=["id"]
    )
    covering_scenes = _with_coverage_flag(
        candidates.where("site_lat BETWEEN south AND north")
    ).where("covers")
    counts = covering_scenes.groupBy("cr_name").agg(
        *aliased_exprs(
            scenes="count(*)",
            cycles="count(DISTINCT cycle_number)",
            ready_scenes=f"count_if(lower({product_column('RSLC', 'gen_status')}) = '{COMPLETED}')",
            last_imaged="max(scene_start_time)",
        )
    )
    return sites.select("cr_name").join(counts, "cr_name", "left").fillna(0)


def check_passes(passes: DataFrame, scenes: DataFrame) -> DataFrame:
    """Check whether each observation predicted to pass over a reflector actually imaged it.

    The `outcome` is `imaged`, `missed`, or `no_scenes` if the observation has no valid footprint.
    """
    predicted_passes = passes.groupBy("cr_name", observation_id())
    predicted_passes = predicted_passes.agg(
        *aliased_exprs(predictions="count(*)", **_LATEST_POSITION_AGGS)
    )
    pairs = lookup_join(
        add_bounding_boxes(scenes),
        materialize(predicted_passes, "passes"),
        ["observation_id"],
        "right",
        spread_by=["id"],
    )
    outcome = (
        F.when(F.col("covering_scenes") > 0, "imaged")
        .when(F.col("scenes") > 0, "missed")
        .otherwise("no_scenes")
    )
    return (
        _with_coverage_flag(pairs)
        .groupBy("cr_name", "observation_id", "predictions")
        .agg(*aliased_exprs(scenes="count(id)", covering_scenes="count_if(covers)"))
        .withColumn("outcome", outcome)
    )


def _grid_cell_index(degrees: str) -> Column:
    return F.expr(f"floor(double({degrees}) / {_CELL_DEGREES})")


def _with_coverage_flag(pairs: DataFrame) -> DataFrame:
    """Add a `covers` flag to scene-site pairs, where the scenes come from `add_bounding_boxes`.

    Corners are whole numbers in microdegrees, so sites exactly on an edge are detected reliably.
    """
    scaled = with_columns_evaluated_once(
        pairs,
        x=geo.unwrap_longitude("site_lon", SCENE_OUTLINE[0].lon) * 1e6,
        y=F.col("site_lat") * 1e6,
        **{
            f"micro_{name}": F.expr(f"rint(double({name}) * 1e6)")
            for name in geo.CORNER_COLUMNS
        },
    )
    ring = [Point(f"micro_{lon}", f"micro_{lat}") for lon, lat in SCENE_OUTLINE]
    return scaled.withColumn("covers", geo.ring_covers(ring, Point("x", "y")))
