import pytest

from swathmart.plans.parallel import MAX_CONCURRENT_JOBS, run_in_parallel


def test_returns_results_keyed_by_item(spark):
    sizes = range(MAX_CONCURRENT_JOBS + 2)
    assert run_in_parallel(spark, sizes, lambda size: spark.range(size).count()) == {
        n: n for n in sizes
    }


def test_first_failure_cancels_running_jobs(spark):
    completed_results = []

    def run_job(item):
        if item == "broken":
            raise OSError("made-up failure")
        completed_results.append(
            spark.range(10**11).selectExpr("max(hash(id))").first()
        )

    with pytest.raises(OSError, match="made-up"):
        run_in_parallel(spark, ["long", "broken"], run_job)
    assert not completed_results
