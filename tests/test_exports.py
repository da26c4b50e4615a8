import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from swathmart.operators.summaries import compute_summary_counts
from swathmart.queries import dashboard
from swathmart.sources import exports
from tests.support.compare import run_sql
from tests.support.tables import make_source_fact, make_observation, make_scene


def to_client_value(value):
    if isinstance(value, datetime):
        return value.isoformat()
    return float(value) if isinstance(value, Decimal) else value


def test_scenes_round_trip_through_json_lines(spark, awkward_dir):
    source = run_sql(
        f"SELECT {', '.join(dashboard.SCENE_EXPORT_COLUMNS)} FROM scene", awkward_dir
    )
    expected = [
        {name: to_client_value(value) for name, value in row.items()}
        for row in source.sort_by("id").to_pylist()
    ]
    exported = dashboard.scene_json_export(spark, awkward_dir).toArrow().sort_by("id")

    assert [json.loads(line) for line in exported["json_line"].to_pylist()] == expected
    assert exported.drop_columns("json_line").to_pylist() == expected


def test_json_export_converts_nested_types(spark):
    nested_df = spark.sql("""
        SELECT
            array(1.50) AS `a.list`,
            map('k', DATE '2025-01-02') AS pairs,
            struct(TIMESTAMP_NTZ '2025-01-02 03:04:05.6' AS at, NULL AS nothing) AS record
    """)
    assert json.loads(exports.to_json_lines(nested_df).first().json_line) == {
        "a.list": [1.5],
        "pairs": {"k": "2025-01-02"},
        "record": {"at": "2025-01-02T03:04:05.600000", "nothing": None},
    }


def test_summary_csv_is_named_by_date_and_never_overwritten(spark, tmp_path):
    summary_df = compute_summary_counts(
        make_source_fact(spark, [make_observation("1")], [make_scene("1")])
    )
    path = Path(exports.export_summary_csv(summary_df, str(tmp_path), date(2026, 7, 1)))

    assert path.name == "analytics-2026-07-01.csv"
    assert path.read_text().splitlines()[:2] == [
        '"Metric","Value"',
        '"L0 Completed Count","8"',
    ]
    second_path = Path(
        exports.export_summary_csv(summary_df, str(tmp_path), date(2026, 7, 1))
    )
    assert sorted(tmp_path.glob(f"*/{path.name}")) == [path, second_path]
