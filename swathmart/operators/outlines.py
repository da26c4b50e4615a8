"""Validate planned ground outlines and check whether imaged scenes fall inside them."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions import geo
from swathmart.functions.expressions import aliased_exprs, with_columns_evaluated_once
from swathmart.functions.text import observation_id
from swathmart.operators.footprints import BoundingBox
from swathmart.operators.joins import salted_join

# Possessive quantifiers make the match iterative, so a long outline can't overflow the stack.
_NUMBER_PATTERN = r"-?+[0-9]++(?:\.[0-9]++)?+"
_POINT_PATTERN = rf" *+{_NUMBER_PATTERN} ++{_NUMBER_PATTERN} *+"
_WKT_POLYGON_PATTERN = (
    rf"\APOLYGON *+\( *+\({_POINT_PATTERN}(?:,{_POINT_PATTERN})*+\) *+\) *+\z"
)

# Outlines are parsed as doubles, so allow for rounding error in a delta of exactly 180 degrees.
_MAX_LONGITUDE_DELTA = 180 + 1e-9

_MICRODEGREES_PER_DEGREE = 1_000_000


def validate_outlines(details: DataFrame) -> DataFrame:
    """Check that each planned outline is a closed WKT polygon within its planned bounding box.

    `ring_state` is `missing`, `malformed`, `open` or `ok`. `box_state` is `missing`, `malformed`,
    or, for a valid ring, `contains` or `misses`. Invalid values never fail the job.
    """
    lon_deltas = "zip_with(lons, slice(lons, 2, points), (here, following) -> abs(following - here))"
    state_columns = aliased_exprs(
        crosses_180=f"nvl2(lons, zeroifnull(array_max({lon_deltas})) > {_MAX_LONGITUDE_DELTA}D, NULL)",
        box_state="""CASE
            WHEN bounds_json IS NULL THEN 'missing'
            WHEN box IS NULL THEN 'malformed'
            WHEN ring_state != 'ok' THEN NULL
            WHEN array_min(lats) >= box.south AND array_max(lats) <= box.north
                AND array_min(lons) >= box.west AND array_max(lons) <= box.east THEN 'contains'
            ELSE 'misses'
        END""",
    )
    with_bbox = with_columns_evaluated_once(
        _with_rings(details), box=_parse_planned_bbox(F.col("bounds_json"))
    )
    return with_bbox.select("id", "ring_state", "points", *state_columns)


def compute_planned_coverage(details: DataFrame, scenes: DataFrame) -> DataFrame:
    """For each valid outline, count its observation's geolocated scenes and those centred in it.

    Uses ray casting: a centre is inside if a ray due north crosses the outline an odd number of
    times. This works across the antimeridian, but not for an outline that encloses a pole.
    """
    coordinates_in_range = (
        "forall(lons, x -> abs(x) <= 180) AND forall(lats, y -> abs(y) <= 90)"
    )
    points = "zip_with(lons, lats, (x, y) -> struct({} AS x, {} AS y))".format(
        *map(_to_microdegrees, "xy")
    )
    rings = _with_rings(details).where(f"ring_state = 'ok' AND {coordinates_in_range}")
    rings = rings.select("id", observation_id(), *aliased_exprs(ring=points))

    x, y = map(_to_microdegrees, geo.SCENE_CENTRE)
    centres = scenes.where(geo.all_coordinates_in_range([geo.SCENE_CENTRE]))
    centres = centres.select("observation_id", *aliased_exprs(scene_id="id", x=x, y=y))

    pairs = salted_join(
        centres, rings, ["observation_id"], "right", spread_by=["scene_id"]
    )
    crossings = F.filter(
        "ring", lambda point, i: _edge_crosses_north_ray(point, F.get("ring", i + 1))
    )
    return pairs.groupBy("id", "observation_id").agg(
        F.count("scene_id").alias("scenes"),
        F.count_if(F.size(crossings) % 2 == 1).alias("scenes_inside"),
    )


def _with_rings(details: DataFrame) -> DataFrame:
    """Add `ring_state` and, for well-formed WKT, `lons`, `lats` and the vertex count `points`."""
    is_well_formed = F.col("geometry_wkt").rlike(_WKT_POLYGON_PATTERN)
    coordinates = F.when(
        is_well_formed, geo.parse_wkt_coordinates("geometry_wkt", "double")
    )
    return with_columns_evaluated_once(details, numbers=coordinates).select(
        "*",
        *aliased_exprs(
            lons="filter(numbers, (number, at) -> at % 2 = 0)",
            lats="filter(numbers, (number, at) -> at % 2 = 1)",
            points="int(array_size(numbers) div 2)",
            ring_state="""CASE
                WHEN geometry_wkt IS NULL THEN 'missing'
                WHEN numbers IS NULL THEN 'malformed'
                WHEN size(numbers) >= 8 AND slice(numbers, 1, 2) = slice(numbers, -2, 2) THEN 'ok'
                ELSE 'open'
            END""",
        ),
    )


def _parse_planned_bbox(bounds_json: Column) -> Column:
    """Parse a JSON bounding box, returning null unless it is one object with all four bounds."""
    # Wrap the object in an array so that trailing text is a parse error instead of being ignored.
    schema = (
        f"array<struct<{', '.join(f'{side}: double' for side in BoundingBox._fields)}>>"
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    boxes = F.from_json(
        F.concat(F.lit("["), bounds_json, F.lit("]")), schema, strict_options
    )
    box = F.get(boxes, 0)
    has_all_bounds = reduce(
        and_, (box[side].isNotNull() for side in BoundingBox._fields)
    )
    return F.when(
        bounds_json.rlike(r"\}\s*\z") & (F.size(boxes) == 1) & has_all_bounds, box
    )


def _to_microdegrees(degrees: str) -> str:
    """Return SQL that converts degrees to integer microdegrees, for exact orientation tests."""
    return f"bigint(rint(double({degrees}) * {_MICRODEGREES_PER_DEGREE}))"


def _edge_crosses_north_ray(start: Column, end: Column) -> Column:
    """Check whether an edge, along its shorter longitude span, passes due north of (`x`, `y`)."""

    def lon_offset_from_start(x: Column) -> Column:
        half_turn = 180 * _MICRODEGREES_PER_DEGREE
        return F.pmod(x - start["x"] + half_turn, F.lit(2 * half_turn)) - half_turn

    edge_dx = lon_offset_from_start(end["x"])
    point_dx = lon_offset_from_start(F.col("x"))
    cross_product = (end["y"] - start["y"]) * point_dx - (
        F.col("y") - start["y"]
    ) * edge_dx
    return ((point_dx >= 0) != (point_dx >= edge_dx)) & (
        F.signum(cross_product) == F.signum(edge_dx)
    )
