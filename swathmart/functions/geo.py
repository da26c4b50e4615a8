"""Geospatial expressions for footprints and grid cells in the longitude-latitude plane."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DEGREES = "decimal(10,6)"


class Point(NamedTuple):
    """A point defined by its longitude and latitude columns."""

    lon: str
    lat: str


SCENE_CENTRE = Point("scene_center_lon", "scene_center_lat")

# Scene corners in polygon ring order.
SCENE_OUTLINE = tuple(Point(f"corner{n}_lon", f"corner{n}_lat") for n in (1, 3, 4, 2))
CORNER_COLUMNS = tuple(name for corner in SCENE_OUTLINE for name in corner)


def all_coordinates_not_null(points: Sequence[Point]) -> Column:
    """Return whether all coordinates are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for point in points for name in point)
    )


def all_coordinates_in_range(points: Sequence[Point]) -> Column:
    """Return false if any coordinate is out of range, else null if any is null, else true."""
    conditions = (
        f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180"
        for lon, lat in points
    )
    return F.expr(" AND ".join(conditions))


def to_wkt_polygon(points: Sequence[Point]) -> Column:
    """Build a closed WKT polygon from the points, or null if any coordinate is null."""
    vertices = (
        f"string({lon}), ' ', string({lat})" for lon, lat in (*points, points[0])
    )
    ring = ", ',', ".join(vertices)
    return F.expr(f"concat('POLYGON((', {ring}, '))')")


def parse_wkt_coordinates(wkt: str, numeric_type: str) -> Column:
    """Parse a well-formed WKT polygon into a flat array: [lon, lat, lon, lat, ...]."""
    return F.expr(
        f"CAST(split(btrim({wkt}, 'POLYGON() '), '[ ,]+') AS ARRAY<{numeric_type}>)"
    )


def date_line_shift(step: Column) -> Column:
    """Return the offset (-360, 0 or 360) that brings a longitude delta into [-180, 180]."""
    return F.when(step > 180, -360).when(step < -180, 360).otherwise(0)


def unwrap_longitude(lon: str, ref_lon: str) -> Column:
    """Shift `lon` by 360 degrees if the antimeridian lies between it and `ref_lon`."""
    return F.expr(
        f"CASE WHEN abs({lon} - {ref_lon}) <= 180 THEN {lon}"
        f" WHEN {lon} > {ref_lon} THEN {lon} - 360 ELSE {lon} + 360 END"
    )


def wrap_longitude(lon: Column) -> Column:
    """Normalize a longitude to the range [-180, 180)."""
    return F.pmod(lon + 180, F.lit(360)) - 180


def grid_cell(point: Point, degrees: int) -> dict[str, Column]:
    """Return `cell_lat` and `cell_lon`, the south-west corner of the point's grid cell.

    The north pole belongs to the top row of cells, and longitude 180 is treated as -180.
    """
    if degrees <= 0 or 90 % degrees:
        raise ValueError(f"the cell size must divide 90 degrees, not be {degrees}")
    lon, lat = (
        F.expr(f"int(floor(double({name}) / {degrees})) * {degrees}") for name in point
    )
    return {
        "cell_lat": F.least(lat, F.lit(90 - degrees)),
        "cell_lon": wrap_longitude(lon),
    }


def ring_covers(ring: Sequence[Point], point: Point) -> Column:
    """Return whether the point is on the ring's boundary or inside it by the even-odd rule."""
    x, y = point
    on_edge_checks, crossings = [], []
    for (ax, ay), (bx, by) in zip(ring, (*ring[1:], ring[0]), strict=True):
        cross_product = f"({bx} - {ax}) * ({y} - {ay}) - ({by} - {ay}) * ({x} - {ax})"
        in_bbox = (
            f"({x} - {ax}) * ({x} - {bx}) <= 0 AND ({y} - {ay}) * ({y} - {by}) <= 0"
        )
        on_edge_checks.append(f"{cross_product} = 0 AND {in_bbox}")
        crossings.append(
            f"int(({ay} > {y}) != ({by} > {y}) AND ({cross_product} > 0) = ({by} > {ay}))"
        )
    return F.expr(f"({' + '.join(crossings)}) % 2 = 1 OR {' OR '.join(on_edge_checks)}")
