from swathmart.operators import footprints, grids, outlines, reflectors
from swathmart.operators.footprints import BoundingBox
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_footprint, frame, make_scene


def make_centred_scene(
    observation_id: str, lon: float, lat: float, status: str = "Completed"
) -> dict:
    return make_scene(
        observation_id, status=status, scene_center_lon=lon, scene_center_lat=lat
    )


def test_explode_vertices_computes_shifted_and_unwrapped_longitudes(spark):
    polygon = "POLYGON((-179 0,179 1,178 2,-178 3))"
    vertices_df = footprints.explode_vertices(
        create_small_dataframe(spark, [(polygon,), (None,)], "wkt_polygon string")
    )
    assert collect_sorted_rows(
        vertices_df, "vertex_no", "lat", "map_lon", "unwrapped_lon"
    ) == [
        (1, 0, -179, -179),
        (2, 1, -181, -181),
        (3, 2, 178, -182),
        (4, 3, 182, -178),
    ]


def test_antimeridian_bounding_box_accepts_wrapped_or_unwrapped_longitude(spark):
    west_lons = {"touching": -165, "across": 179, "outside": -164.999999}
    scenes = [
        make_scene(obs_id, **make_footprint(west, 0, -160, 1))
        for obs_id, west in west_lons.items()
    ]
    for east in (195, -165):
        result_df = footprints.filter_scenes_in_window(
            frame(spark, "scene", scenes), BoundingBox(-5, 5, 165, east)
        )
        assert collect_sorted_rows(result_df, "observation_id") == [
            ("across",),
            ("touching",),
        ]


def test_failure_regions_connect_across_edges_and_antimeridian_but_not_diagonally(
    spark,
):
    failed_scenes = [
        make_centred_scene("1", *point, "Failed")
        for point in ((178, 1), (-179, 1), (-176, 4))
    ]
    regions_df = grids.find_failure_regions(
        frame(spark, "scene", [*failed_scenes, make_centred_scene("1", -176, 1)])
    )
    assert collect_sorted_rows(
        regions_df, "cell_lon", "region_lon", "region_cells"
    ) == [
        (-180, -180, 2),
        (-177, -177, 1),
        (177, -180, 2),
    ]


def test_pass_outcome_uses_latest_position_and_same_observation_scenes(spark):
    predictions = [
        ("oid_1", 0.0),
        ("oid_1", -180.0),
        ("oid_2", -180.0),
        ("oid_3", -180.0),
    ]
    passes = [
        {
            "id": n,
            "cr_name": "site",
            "refobs_id": refobs_id,
            "longitude": lon,
            "latitude": 1.0,
        }
        for n, (refobs_id, lon) in enumerate(predictions)
    ]
    scenes = [
        make_scene("1", **make_footprint(179, 0, -179, 1)),
        make_scene("2", **make_footprint(0, 0, 1, 1)),
    ]
    result_df = reflectors.check_passes(
        frame(spark, "corner_reflector", passes), frame(spark, "scene", scenes)
    )
    assert collect_sorted_rows(
        result_df, "observation_id", "predictions", "outcome"
    ) == [
        ("1", 2, "imaged"),
        ("2", 1, "missed"),
        ("3", 1, "no_scenes"),
    ]


def test_point_in_polygon_handles_concave_polygon_across_antimeridian(spark):
    concave_wkt = "POLYGON((170 0,-170 0,-170 10,180 2,170 10,170 0))"
    plan_df = frame(
        spark, "cop_imaging_details", [{"refobs_id": "1", "geometry_wkt": concave_wkt}]
    )
    inside = [(171, 5), (-171, 5), (180, 1)]
    outside = [(180, 5), (0, 1), (171, -1)]
    scenes_df = frame(
        spark, "scene", [make_centred_scene("1", *point) for point in inside + outside]
    )
    assert collect_sorted_rows(
        outlines.compute_planned_coverage(plan_df, scenes_df), "scenes", "scenes_inside"
    ) == [(6, 3)]
