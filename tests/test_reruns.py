"""Idempotency tests: run every job that writes to a target twice against the same target."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from swathmart.model import CACHE_TABLE, FACT_TABLE
from swathmart.plans.load import LoadOptions, Warehouse, run_load
from swathmart.queries import aggregates, loads
from swathmart.queries.registry import JOBS
from swathmart.sources.exports import to_json_lines
from swathmart.sources.store import VersionExpiredError
from swathmart.sources.tables import FolderSource
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import make_observation, write_parquet_tables

JOBS_WITH_TARGET = [
    name for name, job in JOBS.items() if "target" in inspect.signature(job).parameters
]


def read_live_tables(warehouse: Warehouse) -> dict:
    """Read the live tables, dropping write timestamps and binary sketches, which may vary by run."""
    live_tables = {}
    for version in (warehouse.staging.live(), warehouse.mart.live()):
        for name in version.tables:
            df = version.read(name)
            sketch_columns = [
                column for column, dtype in df.dtypes if dtype == "binary"
            ]
            live_tables[name] = to_json_lines(
                df.drop("updated_at", "computed_at", *sketch_columns)
            ).toArrow()
    return live_tables


@pytest.fixture(scope="module")
def reruns(request, spark, awkward_dir, tmp_path_factory):
    """Map each selected job to a future of its live tables after the first and second runs."""

    def run_twice(name, target):
        snapshots = []
        for _ in range(2):
            JOBS[name](spark, awkward_dir, target=target)
            snapshots.append(read_live_tables(Warehouse(spark, target)))
        return snapshots

    selected_tests = (
        test for test in request.session.items if "reruns" in test.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_twice, name, str(tmp_path_factory.mktemp(name)))
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_TARGET)
def test_job_is_idempotent(reruns, name):
    first_run, second_run = reruns[name].result()
    assert first_run.keys() == second_run.keys()
    for table_name in first_run:
        assert_same_rows(second_run[table_name], first_run[table_name])


def test_jobs_use_existing_warehouse_state(spark, tmp_path):
    def make_snapshot(status):
        start_dates = {"outside": "2025-03-01", "inside": "2026-01-01"}
        return [
            make_observation(name, start, lob_status=status)
            for name, start in start_dates.items()
        ]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    initial_dir = write_parquet_tables(
        tmp_path / "loaded", cop_observation=make_snapshot("Loaded"), scene=[]
    )
    run_load(warehouse, {"mariadb": FolderSource(initial_dir)}, LoadOptions(views={}))
    snapshots = {
        "cop_observation": make_snapshot("Current"),
        "cop_observation_prev": make_snapshot("Previous"),
    }
    data_dir = write_parquet_tables(
        tmp_path / "data", scene=[], etl_runs=[], **snapshots
    )

    loads.fact_backfill(spark, data_dir, target=warehouse.root)
    aggregates.rc_stats(spark, data_dir, target=warehouse.root)
    with pytest.raises(ValueError, match="holds dump None"):
        aggregates.rc_cache_incremental(spark, data_dir, target=warehouse.root)
    version = warehouse.mart.live()
    statuses = collect_sorted_rows(
        version.read(FACT_TABLE), "observation_id", "l0_status"
    )
    assert statuses == [("inside", "Current"), ("outside", "Loaded")]
    assert version.read(CACHE_TABLE).where("period_type = 'yearly'").count() == 2

    loads.fact_window_replace(spark, data_dir, target=warehouse.root)
    assert (
        collect_sorted_rows(warehouse.mart.read(FACT_TABLE), "l0_status")
        == [("Current",)] * 2
    )
    with pytest.raises(VersionExpiredError):
        warehouse.mart.version(version.number)
