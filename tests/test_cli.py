import json
from pathlib import Path

import pytest

from swathmart.cli import main
from tests.support.tables import (
    make_footprint,
    make_observation,
    make_scene,
    write_parquet_tables,
)


def counting_model(prompt: str) -> str:
    """A made-up language model."""
    return "SELECT count(*) AS n FROM analytic_table"


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    return write_parquet_tables(
        tmp_path_factory.mktemp("dump"),
        cop_observation=[
            make_observation("oid_1"),
            make_observation("oid_2", "2024-12-30"),
        ],
        scene=[make_scene("1", cycle_number=4, **make_footprint(0, 0, 1, 1))],
    )


@pytest.fixture(scope="module")
def target(spark, dump, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["load", folder, "--source", f"mariadb={dump}"]) == 0
    return folder


@pytest.fixture
def printed(spark, capsys):
    def run(*arguments) -> list[dict]:
        capsys.readouterr()
        assert main([str(argument) for argument in arguments]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


@pytest.mark.parametrize(
    ("arguments", "column", "expected"),
    [
        (["status"], "rows_processed", [9]),
        (
            ["search", "cmd_start=2025-01-01", "cycle=4"],
            "row_no",
            [1, 2, 3, 4, 5, 6, 7, 8],
        ),
        (["summary", "ob_id=2"], "dpgs_failed_count", [1]),
        (["outcomes", "--period", "unheard of"], "label", ["All Time"]),
        (["volumes", "--period", "weekly"], "label", ["2025-01", "2025-09"]),
        (["volumes", "--period", "yearly"], "answered_from", ["cache", "cache"]),
        (["map"], "observation_id", ["1"]),
        (["view", "mv_cycle_summary"], "l0_completed", [8]),
        (["sql", "SELECT max(count) AS most FROM rc_cache"], "most", [8]),
        (["ask", "How many rows?", "--model", f"{__name__}:counting_model"], "n", [9]),
        (["backfill", "2020-01-01", "2021-01-01"], "rewritten_months", [[]]),
        (["archive", "2024"], "archived_years", [[]]),
    ],
)
def test_commands_on_a_loaded_warehouse(printed, target, arguments, column, expected):
    command, *rest = arguments
    assert [row[column] for row in printed(command, target, *rest)] == expected


def test_a_bad_request_ends_with_a_message_and_an_exit_code(target, tmp_path, capsys):
    assert main(["search", target, "cycle=seven"]) == 1
    assert main(["sql", target, "SELECT * FROM scene"]) == 1
    assert main(["map", str(tmp_path)]) == 1
    errors = capsys.readouterr().err
    assert all(
        part in errors for part in ("cycle_no", "bad_table: scene", "is published")
    )


def test_a_job_writes_its_rows_to_the_output_folder(spark, printed, dump, tmp_path):
    printed("job", "unit_status_pivot", dump, "--output", tmp_path / "units")
    assert spark.read.parquet(str(tmp_path / "units")).count() == 2


def test_a_stream_takes_what_has_arrived_and_stops(printed, dump, tmp_path):
    inbox = write_parquet_tables(
        tmp_path / "inbox", cop_observation=[make_observation("oid_1")]
    )
    options = ["--inbox", inbox, "--table", Path(dump) / "scene.parquet"]
    (day,) = printed("stream", tmp_path / "target", "daily_rollup", *options)
    assert day == {
        "start_day": "2025-03-01",
        "rc_id": "131",
        "observation_rows": 1,
        "fact_rows": 8,
    }
