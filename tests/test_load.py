import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swathmart.model import CACHE_TABLE, FACT_TABLE
from swathmart.operators import rollups, runs
from swathmart.operators.paging import Cursor
from swathmart.plans.archive import archive_years
from swathmart.plans.dashboard import Dashboard
from swathmart.plans.fact_table import DAYS_TABLE
from swathmart.plans.lease import AlreadyRunning, exclusive_run
from swathmart.plans.load import (
    LoadFailed,
    LoadOptions,
    Mode,
    Warehouse,
    run_backfill,
    run_load,
)
from swathmart.plans.views import VIEWS
from swathmart.queries import loads
from swathmart.queries.sql import expand_includes, statement
from swathmart.sources.tables import FolderSource
from tests.support.compare import assert_same_rows, at, collect_sorted_rows, run_sql
from tests.support.tables import (
    frame,
    make_observation,
    make_scene,
    write_parquet_tables,
)

WITHOUT_VIEWS = LoadOptions(views={})

FIRST_DUMP = [
    make_observation("old", "2024-05-01"),
    make_observation("recent", "2025-03-01 10:00"),
]
SECOND_DUMP = [
    make_observation(
        "old", "2024-05-01", lob_status="Changed", modified_date="2025-04-01"
    ),
    make_observation(
        "recent", "2025-03-01 10:00", lob_status="Changed", modified_date="2024-01-01"
    ),
    make_observation("new", "2025-04-01", modified_date="2025-04-01"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def dumps(tmp_path):
    def make_sources(name, observations):
        links = [{"sess_id": "ssid_1", "refobs_id": "old"}]
        dump_dir = write_parquet_tables(
            tmp_path / name,
            cop_observation=observations,
            scene=[make_scene("old")],
            session_observation=links,
        )
        return {"mariadb": FolderSource(dump_dir)}

    return make_sources("first", FIRST_DUMP), make_sources("second", SECOND_DUMP)


def read_statuses(warehouse) -> dict:
    return dict(
        collect_sorted_rows(
            warehouse.mart.read(FACT_TABLE), "observation_id", "l0_status"
        )
    )


def count_cached_rows(warehouse) -> int:
    yearly_df = warehouse.mart.read(CACHE_TABLE).where("period_type = 'yearly'")
    return yearly_df.agg(F.sum("count")).first()[0]


def test_full_load_publishes_all_tables_and_logs_both_phases(
    spark, awkward_dir, warehouse
):
    staged, completed = sorted(
        loads.etl_full_run(spark, awkward_dir, warehouse.root).collect()
    )

    stats_sql = """
        WITH staged AS (SELECT DISTINCT staged_table, row_count FROM {{raw_load}})
        SELECT (SELECT sum(row_count) FROM staged), count(*), max(cmd_ssar_start_datetime)
        FROM {{fact_build}}
    """
    source_count, fact_count, max_start = (
        run_sql(expand_includes(stats_sql), awkward_dir).to_pylist()[0].values()
    )
    assert staged[:3] + staged[5:] == (
        1,
        "SUCCESS",
        "RAW_LOAD",
        None,
        source_count,
        None,
    )
    assert completed[:3] + completed[5:] == (
        2,
        "SUCCESS",
        "COMPLETE",
        max_start,
        fact_count,
        None,
    )
    assert (
        completed.start_time
        == staged.start_time
        <= staged.end_time
        <= completed.end_time
    )

    snapshot = warehouse.mart.live()
    assert set(snapshot.tables) == {FACT_TABLE, DAYS_TABLE, CACHE_TABLE, *VIEWS}
    expected_cache = run_sql(statement("cache_cells"), awkward_dir)
    assert_same_rows(snapshot.read(CACHE_TABLE).drop("updated_at"), expected_cache)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (Mode.FULL, {"old": "Changed", "recent": "Changed", "new": "Completed"}),
        (Mode.MERGE, {"old": "Completed", "recent": "Changed", "new": "Completed"}),
        (Mode.WINDOW, {"recent": "Changed", "new": "Completed"}),
        (Mode.MODIFIED, {"old": "Changed", "recent": "Completed", "new": "Completed"}),
    ],
)
def test_second_load_applies_changes_according_to_mode(
    warehouse, dumps, mode, expected
):
    for sources in dumps:
        report = run_load(warehouse, sources, replace(WITHOUT_VIEWS, mode=mode))

    assert read_statuses(warehouse) == expected
    assert count_cached_rows(warehouse) == report.fact.rows
    assert runs.get_next_watermark(warehouse.log.read()) == at("2025-03-31 23:55")


def test_failed_loads_preserve_last_published_fact(spark, warehouse, dumps, tmp_path):
    def failing_check(draft):
        raise ValueError(f"made-up objection to {draft.read(FACT_TABLE).count()} rows")

    first_sources, second_sources = dumps
    run_load(warehouse, first_sources, WITHOUT_VIEWS)
    with pytest.raises(LoadFailed, match="RAW_LOAD"):
        run_load(
            warehouse,
            {"mariadb": FolderSource(str(tmp_path / "nowhere"))},
            WITHOUT_VIEWS,
        )
    with pytest.raises(LoadFailed, match="TRANSFORM"):
        run_load(
            warehouse, second_sources, replace(WITHOUT_VIEWS, checks=[failing_check])
        )

    assert read_statuses(warehouse) == {"old": "Completed", "recent": "Completed"}
    assert count_cached_rows(warehouse) == 9
    assert len(list(Path(warehouse.mart.root).glob(f"data/{FACT_TABLE}/*"))) == 1
    assert warehouse.status().first().error == "made-up objection to 10 rows"

    run_load(Warehouse(spark, warehouse.root), second_sources, WITHOUT_VIEWS)
    assert count_cached_rows(warehouse) == 10
    assert collect_sorted_rows(warehouse.log.read(), "id", "status", "phase")[2:] == [
        (3, "FAILED", "RAW_LOAD"),
        (4, "SUCCESS", "RAW_LOAD"),
        (5, "FAILED", "TRANSFORM"),
        (6, "SUCCESS", "RAW_LOAD"),
        (7, "SUCCESS", "COMPLETE"),
    ]


def test_dashboard_snapshot_is_isolated_from_later_loads(warehouse, dumps):
    run_load(warehouse, dumps[0], WITHOUT_VIEWS)
    old_dashboard = Dashboard(warehouse)
    run_load(warehouse, dumps[1], WITHOUT_VIEWS)

    cursor = Cursor(at("2025-03-01 10:00"), "recent", None, None, None)
    for dashboard, status in (
        (old_dashboard, "Completed"),
        (Dashboard(warehouse), "Changed"),
    ):
        page_df = dashboard.search_after(cursor, size=1)
        assert collect_sorted_rows(page_df, "refobs_id", "l0_status") == [
            ("old", status)
        ]


def test_views_expose_live_tables_archive_and_run_log(spark, warehouse, dumps):
    run_load(warehouse, dumps[0], WITHOUT_VIEWS)
    archive_years(warehouse.mart, warehouse.archive, 2025)
    session = spark.newSession()
    Warehouse(session, warehouse.root).create_views()

    expected = {
        "analytic_table": 1,
        "analytic_history": 9,
        "rc_cache": 3,
        "etl_runs": 2,
    }
    assert {name: session.table(name).count() for name in expected} == expected


def test_job_writes_warehouse_to_target_path(spark, dumps, warehouse):
    for sources in dumps:
        loads.fact_build(spark, sources["mariadb"].folder, target=warehouse.root)

    chart_df = Dashboard(warehouse).volume_chart("yearly")
    assert chart_df.collect() == [("2024", 8, "fact"), ("2025", 2, "fact")]


def test_imported_run_log_resumes_id_sequence_and_watermark(spark, warehouse):
    history = [
        {
            "id": 41,
            "status": "SUCCESS",
            "last_processed_time": "2025-01-01 00:05:00.000001",
        }
    ]
    warehouse.log.adopt(frame(spark, "etl_runs", history))
    warehouse.log.succeeded("RAW_LOAD", at("2025-02-01"), rows=1)

    log_df = warehouse.log.read()
    assert collect_sorted_rows(log_df, "id") == [(41,), (42,)]
    assert runs.get_next_watermark(log_df) == at("2025-01-01 00:00:00.000001")
    assert runs.get_next_watermark(log_df, strict=True) == at("1999-12-31 23:55")
    with pytest.raises(ValueError, match="empty log"):
        warehouse.log.adopt(log_df)


def test_view_failure_does_not_block_load_or_other_views(warehouse, dumps):
    views = {
        "broken": lambda fact: fact.tally("no_such_column"),
        "fine": rollups.cycle_summary,
    }
    report = run_load(warehouse, dumps[0], LoadOptions(views=views, with_cache=False))

    assert list(report.failed_views) == ["broken"]
    assert set(warehouse.mart.live().tables) == {FACT_TABLE, DAYS_TABLE, "fine"}


def test_backfill_reloads_date_range_from_staging_with_sessions(warehouse, dumps):
    options = replace(
        WITHOUT_VIEWS, mode=Mode.MERGE, session_table="session_observation_mariadb"
    )
    for sources in dumps:
        run_load(warehouse, sources, options)

    assert run_backfill(warehouse, date(2024, 1, 1), date(2025, 1, 1), options) == [
        202405
    ]
    backfilled_df = warehouse.mart.read(FACT_TABLE).where("observation_id = 'old'")
    assert (
        collect_sorted_rows(backfilled_df, "sess_id", "l0_status")
        == [("ssid_1", "Changed")] * 8
    )


def test_rejects_concurrent_load(warehouse, dumps):
    with warehouse.exclusive(), pytest.raises(AlreadyRunning):
        run_load(warehouse, dumps[0])
    assert warehouse.status().first().status == runs.NEVER_RUN


def test_lease_is_renewed_during_run_and_released_on_exit(spark, tmp_path):
    (tmp_path / f"crashed-{time.time() - 1}").touch()
    with exclusive_run(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunning), exclusive_run(spark, str(tmp_path)):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass
