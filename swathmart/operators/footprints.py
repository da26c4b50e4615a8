"""Scene footprints: map polygons and bounding box filters."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.functions import geo
from swathmart.functions.expressions import aliased_exprs, with_columns_evaluated_once
from swathmart.functions.geo import SCENE_OUTLINE
from swathmart.operators.fact import Fact


class BoundingBox(NamedTuple):
    """A box in degrees. To cross the date line, `east` may exceed 180 or be less than `west`."""

    south: float
    north: float
    west: float
    east: float


def map_polygons(fact: Fact) -> DataFrame:
    """Return the first polygon of each observation, ordered by track, frame and WKT string."""
    outline_sql = "min(struct(track, frame, wkt_polygon)) FILTER (WHERE has_polygon)"
    outlines = fact.first_outlines().tally(outline=outline_sql)
    grouped = outlines.where("outline IS NOT NULL").groupBy("observation_id")
    return grouped.agg(*aliased_exprs(wkt_polygon="min(outline).wkt_polygon"))


def explode_vertices(polygons: DataFrame) -> DataFrame:
    """Explode each `wkt_polygon` into one row per vertex, adjusting longitudes at the date line.

    A vertex more than 180 degrees from the previous one is shifted by 360. `map_lon` applies only
    the vertex's own shift; `unwrapped_lon` applies the cumulative shift for a continuous outline.
    """
    coords = F.col("numbers")
    parsed = polygons.withColumn(
        "numbers", geo.parse_wkt_coordinates("wkt_polygon", geo.DEGREES)
    )
    shifts = F.transform(
        F.sequence(F.lit(0), F.size(coords) - 2, F.lit(2)),
        lambda i: geo.date_line_shift(F.get(coords, i) - F.get(coords, i - 2)),
    )
    vertices = parsed.withColumn("shifts", shifts).select(
        "*", F.posexplode_outer("shifts").alias("vertex", "shift")
    )
    vertex = F.col("vertex")
    lon = F.get(coords, vertex * 2)
    lat = F.get(coords, vertex * 2 + 1)
    cumulative_shift = F.aggregate(
        F.slice("shifts", 1, vertex + 1), F.lit(0), lambda acc, x: acc + x
    )
    return vertices.where(vertex.isNotNull()).select(
        *(name for name in polygons.columns if name != "wkt_polygon"),
        (vertex + 1).alias("vertex_no"),
        lon.cast("double").alias("lon"),
        lat.cast("double").alias("lat"),
        (lon + F.col("shift")).cast("double").alias("map_lon"),
        (lon + cumulative_shift).cast("double").alias("unwrapped_lon"),
    )


def add_bounding_boxes(scenes: DataFrame) -> DataFrame:
    """Keep scenes with valid corners, unwrap longitudes around corner 1 and add bounding boxes."""
    lons, lats = zip(*SCENE_OUTLINE, strict=True)
    unwrapped_lons = {
        lon: geo.unwrap_longitude(lon, lons[0]).cast(geo.DEGREES) for lon in lons[1:]
    }
    return with_columns_evaluated_once(
        scenes.where(geo.all_coordinates_in_range(SCENE_OUTLINE)).withColumns(
            unwrapped_lons
        ),
        south=F.least(*lats),
        north=F.greatest(*lats),
        west=F.least(*lons),
        east=F.greatest(*lons),
    )


def filter_scenes_in_window(scenes: DataFrame, window: BoundingBox) -> DataFrame:
    """Return scenes whose bounding box overlaps or touches `window`, with longitudes modulo 360."""
    east = window.east + 360 if window.east < window.west else window.east
    overlaps = (
        (F.col("west") <= east + offset) & (F.col("east") >= window.west + offset)
        for offset in (-360, 0, 360)
    )
    return (
        add_bounding_boxes(scenes)
        .where((F.col("south") <= window.north) & (F.col("north") >= window.south))
        .where(reduce(or_, overlaps))
        .select("id", "observation_id", "track", "frame", *BoundingBox._fields)
    )
