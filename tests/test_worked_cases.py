"""Test jobs on small inputs against hand-calculated results."""

from datetime import date

import pytest

from swathmart.queries import aggregates, audits, production
from tests.support.compare import at, collect_sorted_rows
from tests.support.tables import make_observation, make_scene, write_parquet_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *args, **tables):
        return collect_sorted_rows(
            job(spark, write_parquet_tables(tmp_path, **tables), *args)
        )

    return run_job


def make_product_run(
    workorder_id, revision=0, status=0, start=None, end=None, node="n1"
) -> dict:
    return {
        "workorder_id": workorder_id,
        "revision_number": revision,
        "status": status,
        "start_time": start and f"2025-01-01 {start}",
        "end_time": end and f"2025-01-01T{end}",
        "nodename": node,
    }


def test_node_peak_load_does_not_count_back_to_back_attempts_as_concurrent(run):
    product_runs = [
        make_product_run("a", start="10:00:00", end="10:00:10"),
        make_product_run("a", start="10:00:00.0", end="10:00:10"),
        make_product_run("b", start="10:00:10", end="10:00:30"),
        make_product_run("c", start="10:00:20", end="10:00:40.5"),
        make_product_run("backwards", start="10:00:25", end="10:00:21"),
    ]
    expected = ("n1", 3, 2, at("2025-01-01 10:00:20"), 50.5, 40.5)
    assert run(production.node_peak_load, product_run=product_runs) == [expected]


def test_plan_file_coverage_assigns_shared_observations_to_latest_file(run):
    validity_ranges = {1: ("2025-01-01", "2025-01-04"), 2: ("2025-01-03", "2025-01-06")}
    validity_ranges[3] = (None, "2025-02-01")
    columns = (
        "id",
        "valid_from_ref_datetime",
        "valid_until_ref_datetime",
        "processed_at",
    )
    files = [
        dict(zip(columns, (file_id, *bounds, "2025-01-01"), strict=True))
        for file_id, bounds in validity_ranges.items()
    ]
    observations = [
        make_observation(day, ref_start_datetime=f"2025-01-0{day}") for day in "1346"
    ]
    actual = run(
        audits.plan_file_coverage, processed_files=files, cop_observation=observations
    )
    assert actual == [(1, 4, 2, 2, 1), (2, 0, 0, 2, 2), (3, 0, 0, 0, 0)]


def test_plan_reconcile_compares_latest_version_with_catalogue(run):
    start = "2025-03-01 10:00:00"
    columns = ("introduced_in", "cmd_ssar_start_datetime", "ssar_config_id")
    versions = [
        ("a", "v1", start, "9"),
        ("a", "v2", start, "131"),
        ("b", "v1", start, " 131"),
    ]
    versions += [("d", "v1", "0000-00-00", None)]
    plan = [dict(zip(("refobs_id", *columns), row, strict=True)) for row in versions]
    catalogue = [make_observation(refobs_id) for refobs_id in "abc"]
    assert run(
        audits.plan_reconcile, observation_plan=plan, cop_observation=catalogue
    ) == [
        ("a", "same", at(start), at(start), "131", "131"),
        ("b", "differs", at(start), at(start), " 131", "131"),
        ("c", "catalogue_only", None, at(start), None, "131"),
        ("d", "plan_only", None, None, None, None),
    ]


def test_status_cube_distinguishes_subtotals_from_null_values(run):
    catalogue = [
        make_observation("1"),
        make_observation("2", "2024-01-01", ssar_config_id=None),
    ]
    scenes = [
        make_scene("1"),
        make_scene("1", 1, 2, "Failed", producegcov_gen_status="COMPLETED"),
    ]
    cube = run(aggregates.status_cube, cop_observation=catalogue, scene=scenes)
    assert len(cube) == 4 * 9 + 3 * 2 + 1
    assert [
        row for row in cube if row[0] >= 5 and row[3] in (None, "GCOV", "RSLC")
    ] == [
        (5, None, None, None, 1, 0, 1),
        (5, None, "131", None, 16, 9, 1),
        (6, None, None, None, 1, 0, 1),
        (6, None, None, "GCOV", 2, 2, 1),
        (6, None, None, "RSLC", 2, 1, 1),
        (7, None, None, None, 17, 9, 2),
    ]


def test_fact_stale_report_flags_changes_before_watermark(run):
    etl_runs = [{"id": 1, "status": "SUCCESS", "last_processed_time": "2026-01-01"}]
    previous = [
        make_observation(refobs_id) for refobs_id in ("changed", "deleted", "same")
    ]
    current = [
        make_observation("changed", lob_status="completed"),
        make_observation("same"),
    ]
    current += [
        make_observation("entered late"),
        make_observation("fresh", "2026-02-01"),
    ]
    dumps = {"cop_observation": current, "cop_observation_prev": previous}
    assert run(
        audits.fact_stale_report,
        scene=[make_scene("changed")],
        etl_runs=etl_runs,
        **dumps,
    ) == [
        ("changed", "changed", 8, 8, 8, 8),
        ("deleted", "left_over", 1, 0, 1, 0),
        ("entered late", "missing", 0, 1, 0, 1),
    ]


def test_scene_is_paired_with_latest_completed_earlier_pass(run):
    scenes = [
        make_scene("a", id=1, cycle_number=1, scene_start_time="2025-01-01"),
        make_scene("b", id=2, cycle_number=1),
        make_scene("c", status="Failed", id=3, cycle_number=2),
        make_scene("d", id=4, cycle_number=5),
        make_scene("e", frame=2, id=5, cycle_number=6),
        make_scene("f", id=6),
    ]
    actual = [
        (row[0], *row[4:]) for row in run(production.repeat_pass_pairs, scene=scenes)
    ]
    assert actual == [
        (1, None, None),
        (2, None, None),
        (3, 1, 1),
        (4, 1, 4),
        (5, None, None),
    ]


def test_frame_gaps_are_detected_only_within_a_strip(run):
    scenes = [
        make_scene("a", 1, frame_number) for frame_number in (3, 4, 4, 7, 9, None)
    ] + [make_scene("a", 2, 20)]
    assert run(audits.frame_gaps, scene=scenes) == [
        ("a", 1, 5, 6, 2),
        ("a", 1, 8, 8, 1),
    ]


def test_work_order_reconcile_uses_latest_revision_and_first_scene_reference(run):
    product_runs = [
        make_product_run("a", 0, 7),
        make_product_run("a", 1, None),
        make_product_run("a", 1, 0),
        make_product_run("b", 0, 0),
    ]
    product_runs += [make_product_run("b", 1, None), make_product_run("c", 0, 3)]
    scenes = [
        make_scene(
            "1", id=1, producerslc_workorder_id="a", producegcov_workorder_id="a"
        ),
        make_scene("1", status="Failed", id=2, producegcov_workorder_id="a"),
        make_scene(
            "1", id=3, producerifg_workorder_id="b", producerifg_lworkorder_id="c"
        ),
    ]
    assert run(
        production.work_order_reconcile, product_run=product_runs, scene=scenes
    ) == [
        ("a", 1, 2, "done", 1, "GCOV", "Completed", "agree"),
        ("b", 1, 2, "running", 3, "RIFG", "Completed", "conflict"),
        ("c", 0, 1, "failed", None, None, None, "unknown_order"),
    ]


def test_retry_outcomes_count_only_next_revision_of_failed_attempt(run):
    product_runs = [
        make_product_run("a", 0, 7, end="10:00:00"),
        make_product_run("a", 1, 7, start="10:01:00", end="10:02:00"),
        make_product_run("a", 2, 0, start="10:05:00"),
        make_product_run("b", 0, 7),
        make_product_run("c", 0, 9),
        make_product_run("c", 2, 0),
    ]
    expected = [(7, 3, 2, 1, 1, 1, 120.0), (9, 1, 0, 0, 0, 0, None)]
    assert run(production.retry_outcomes, product_run=product_runs) == expected


def test_volume_forecast_extrapolates_linear_trend_and_clamps_at_zero(run):
    rising = [
        make_observation("r", f"2024-07-{day:02}") for day in (1, 8, 14, 15, 16, 21, 22)
    ]
    falling = [make_observation("f", "2024-07-07 23:59", ssar_config_id=None)]
    actual = run(
        production.volume_forecast,
        date(2024, 7, 1),
        3,
        cop_observation=rising + falling,
    )
    weeks = [date(2024, 7, 22), date(2024, 7, 29), date(2024, 8, 5), date(2024, 8, 12)]
    assert actual[:4] == [(None, week, 0, 1) for week in weeks]
    assert actual[4:] == [
        ("131", week, pytest.approx(4 + n), 6) for n, week in enumerate(weeks)
    ]
