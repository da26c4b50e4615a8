from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swathmart.functions import geo, text, times
from swathmart.functions.expressions import with_columns_evaluated_once
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import at, get_physical_plan, collect_sorted_rows


def evaluate_expression(spark, expression, inputs, input_type="string") -> dict:
    """Evaluate an expression over column `x` and return a mapping of input to result."""
    input_df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"x {input_type}"
    )
    return dict(input_df.select("x", expression).collect())


def test_observation_id_removes_all_oid_substrings(spark):
    expected = {
        "oid_1": "1",
        "oid_oid_2": "2",
        "x_oid_3": "x_3",
        "OID_4": "OID_4",
        None: None,
    }
    assert evaluate_expression(spark, text.observation_id("x"), expected) == expected


def test_parse_time_accepts_only_valid_complete_timestamps(spark):
    expected = {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2024-02-29T00:00:00.000001": at("2024-02-29 00:00:00.000001"),
        **dict.fromkeys(
            ["2025-02-29 00:00:00", "2025-01-01", "2025-01-01 10:00", "N/A", ""]
        ),
        **dict.fromkeys(
            ["0000-00-00 00:00:00", "2025-01-01 10:00:00\n", "2025-1-1 10:00:00"]
        ),
    }
    assert evaluate_expression(spark, times.parse_time("x"), expected) == expected


def test_parse_integer_does_not_trim_round_or_overflow(spark):
    expected = {
        "+7": 7,
        "-32768": -32768,
        **dict.fromkeys(["32768", " 7", "7.0", "", "٧"]),
    }
    assert (
        evaluate_expression(spark, text.parse_integer("x", "smallint"), expected)
        == expected
    )


def test_iso_timestamp_has_six_fractional_digits_or_none(spark):
    expected = {
        at("2025-01-02 03:04:00"): "2025-01-02T03:04:00",
        at("2025-01-02 03:04:05.12"): "2025-01-02T03:04:05.120000",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, times.format_iso_timestamp(F.col("x")), expected, "timestamp_ntz"
        )
        == expected
    )


def test_week_labels_use_iso_year(spark):
    days = [(at(day).date(),) for day in ("2020-12-31", "2021-01-03", "2024-12-30")]
    periods_df = create_small_dataframe(spark, days, "day date").select(
        times.explode_periods(["weekly"], label="day")
    )
    assert [row.label for row in periods_df.collect()] == [
        "2020-53",
        "2020-53",
        "2025-01",
    ]


def test_normalizes_numbers_case_and_whitespace_in_error_messages(spark):
    expected = {" Block 12\t \nÜBER\t3x ": "block # über #x", "a\xa0b": "a\xa0b"}
    assert (
        evaluate_expression(spark, text.normalize_error_message("x"), expected)
        == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\N{EM SPACE}\n a b\xa0\x85": "a b",
        "\N{IDEOGRAPHIC SPACE}": "",
        None: None,
    }
    assert evaluate_expression(spark, text.strip("x"), expected) == expected


def test_grid_cell_floors_coordinates_and_handles_pole_and_antimeridian(spark):
    points = [
        (Decimal(lon), Decimal(lat))
        for lon, lat in [("-0.5", "2.999999"), ("180", "90")]
    ]
    points_df = create_small_dataframe(
        spark, points, f"lon {geo.DEGREES}, lat {geo.DEGREES}"
    )
    cells_df = points_df.withColumns(geo.grid_cell(geo.Point("lon", "lat"), 3))
    assert collect_sorted_rows(cells_df, "cell_lat", "cell_lon") == [
        (0, -3),
        (87, -180),
    ]


def test_grid_cell_size_must_evenly_divide_coordinate_range():
    with pytest.raises(ValueError, match="must divide"):
        geo.grid_cell(geo.SCENE_CENTRE, 7)


def test_expensive_expression_is_not_inlined_into_filters(spark):
    hashed_df = with_columns_evaluated_once(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(hashed_df.where("digest > '1' AND digest < 'e'")).count(
            "md5("
        )
        == 1
    )
