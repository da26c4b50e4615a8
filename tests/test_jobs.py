"""Check each job's schema, and its rows against reference SQL if available, on three datasets."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from swathmart.operators import joins
from swathmart.queries.registry import JOBS
from swathmart.queries.sql import statement, statement_names
from tests.support.compare import assert_same_rows, get_physical_plan, run_sql
from tests.support.sessions import create_no_broadcast_session

# Jobs whose reference SQL covers only some columns: job -> (statement name, excluded columns).
PARTIAL_SQL_REFERENCES = {
    "rc_cache_build": ("cache_cells", ["updated_at"]),
    "mv_summary_counts": ("overall_summary", ["computed_at"]),
}
SQL_REFERENCES = {
    name: (name, []) for name in JOBS if name in statement_names()
} | PARTIAL_SQL_REFERENCES
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("job_columns.toml").read_text()
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(request, spark, samples, awkward_dir, empty_dir):
    """Run the selected jobs concurrently and yield the data directory and a future per job.

    The edge-case ("awkward") dataset exercises the large-data code paths: broadcast joins are
    disabled and hot keys are salted.
    """
    data_dirs = {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[request.param]
    session = (
        create_no_broadcast_session(spark) if request.param == "awkward" else spark
    )
    tests = request.session.items
    cases = (test.callspec.params for test in tests if test.module is request.module)
    selected_jobs = dict.fromkeys(
        case["name"] for case in cases if case["runs"] == request.param
    )

    def run_job(name):
        result_df = JOBS[name](session, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df), result_df.dtypes

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "awkward":
            patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    statement_name, excluded_columns = SQL_REFERENCES[name]
    actual, plan, _ = futures[name].result()

    assert_same_rows(
        actual.drop_columns(excluded_columns),
        run_sql(statement(statement_name), data_dir),
    )
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", JOBS)
def test_job_has_expected_schema(runs, name):
    *_, dtypes = runs[1][name].result()
    assert ", ".join(map(" ".join, dtypes)) == " ".join(EXPECTED_COLUMNS[name].split())
