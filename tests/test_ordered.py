import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from swathmart.operators import ordered
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import collect_sorted_rows

RNG = random.Random(1)
VALUES = {
    "many": sorted(RNG.choice([7, RNG.randrange(-50, 500)]) for _ in range(300)),
    "one": [4],
}


@pytest.fixture
def values(spark):
    rows = [(key, value) for key, group in VALUES.items() for value in reversed(group)]
    return create_small_dataframe(spark, rows, "key string, value int")


def test_running_sum_accumulates_across_ranges(values):
    ranged_df = ordered.split_into_ranges(values, ["key", "value"])
    result_df = ordered.running_sum(
        ranged_df,
        {"total": F.col("value")},
        order=["value"],
        block="range_no",
        keys=["key"],
    )
    expected = [
        (key, total) for key, group in VALUES.items() for total in accumulate(group)
    ]
    assert collect_sorted_rows(result_df, "key", "total") == sorted(expected)


def test_select_rows_by_position_handles_duplicates(values):
    result_df = ordered.select_rows_by_position(
        values, ["value"], F.lit(150), F.lit(200), ["key"]
    )
    assert (
        collect_sorted_rows(result_df, "position", "value")
        == list(enumerate(VALUES["many"], 1))[149:200]
    )


def test_top_n_returns_first_rows_per_key(values):
    result_df = ordered.top_n_per_key(values, ["value"], 2, ["key"])
    lowest, second_lowest = VALUES["many"][:2]
    assert collect_sorted_rows(result_df) == [
        ("many", lowest, 1),
        ("many", second_lowest, 2),
        ("one", 4, 1),
    ]


def test_percentiles_are_exact_values(values):
    result_df = ordered.exact_percentiles(
        values, "key", "value", [1, 50, 99], bucket_width=20
    )
    sample = VALUES["many"]
    assert collect_sorted_rows(result_df) == [
        ("many", sample[2], sample[149], sample[296]),
        ("one", 4, 4, 4),
    ]
