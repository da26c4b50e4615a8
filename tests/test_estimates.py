"""Check that approximation and sampling jobs stay within their error bounds of exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from swathmart.model import FACT_COLUMNS
from swathmart.operators import grids, sketches
from swathmart.queries import aggregates, audits, maps, production
from swathmart.queries.sql import expand_includes, statement
from swathmart.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, samples, awkward_dir, empty_dir):
    data_dirs = {
        "sample": str(samples / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def run_exact_query(sql, data_dir) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_includes(sql), data_dir).to_pylist()
    ]


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_period_distinct_counts_are_within_tolerance(spark, data_dir):
    actual = aggregates.approx_period_distincts(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (period, label): (row_count, *map(about, distinct_counts))
        for period, label, row_count, *distinct_counts in run_exact_query(
            statement("exact_period_distincts"), data_dir
        )
    }


def test_column_statistics(spark, data_dir):
    stats_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS n, count(*) - count({name}) AS nulls,"
        f" min({name})::VARCHAR, max({name})::VARCHAR, count(DISTINCT {name}) FROM fact"
        for name in FACT_COLUMNS
    )
    expected = run_exact_query(
        "WITH fact AS MATERIALIZED {{fact_build}} " + stats_sql, data_dir
    )
    actual = collect_sorted_rows(aggregates.fact_column_stats(spark, data_dir))
    assert actual == [(*row[:-1], about(row[-1])) for row in sorted(expected)]


def test_run_time_quantiles_are_within_rank_error(spark, data_dir):
    groups = {
        row[:2]: row[2]
        for row in run_exact_query(statement("sorted_run_times"), data_dir)
    }
    actual = production.approx_run_time_quantiles(spark, data_dir).collect()

    assert {row[:2]: row.runs for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        durations = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert min_rank <= (quantile + 0.01) * row.runs + 1
            assert max_rank >= (quantile - 0.01) * row.runs - 1


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    scenes = run_sql(
        "SELECT observation_id, master_wid, track, cycle_number FROM scene", data_dir
    )
    total_rows = scenes.num_rows
    exact_counts = Counter(
        (name, str(value))
        for name, values in scenes.to_pydict().items()
        for value in values
        if value is not None
    )
    actual = {
        row[:2]: row for row in audits.approx_heavy_keys(spark, data_dir).collect()
    }

    assert {
        key for key, row_count in exact_counts.items() if row_count >= 0.01 * total_rows
    } <= actual.keys()
    for key, row in actual.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(row.estimated_rows - exact_counts[key]) <= 0.005 * total_rows
        assert row.total_rows == total_rows


def test_detects_threshold_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS k"
    )
    assert collect_sorted_rows(
        sketches.find_heavy_hitters(keys_df, ["k"]), "key_value"
    ) == [("-1",)]


def test_map_sample_is_uniform_and_deterministic(spark, data_dir):
    ids_by_cell = defaultdict(list)
    cells_sql = (
        "SELECT id, floor(lat / 10) * 10, floor(lon / 10) * 10 FROM {{located_scenes}}"
    )
    for scene_id, *cell in sorted(run_exact_query(cells_sql, data_dir)):
        ids_by_cell[tuple(cell)].append(scene_id)
    sample_df = maps.map_sample(spark, data_dir)
    sampled = [
        (row, ids_by_cell[row.cell_lat, row.cell_lon]) for row in sample_df.collect()
    ]

    assert len({row.id for row, _ in sampled}) == sum(
        min(5, len(ids)) for ids in ids_by_cell.values()
    )
    assert all(row.cell_scenes == len(ids) for row, ids in sampled)
    rank_bias = sum((ids.index(row.id) + 0.5) / len(ids) - 0.5 for row, ids in sampled)
    assert abs(rank_bias) <= 1.5 * math.sqrt(len(sampled))
    repartitioned_df = read_table(spark, data_dir, "scene").repartition(5, "parsed_at")
    assert_same_rows(grids.sample_scenes_per_cell(repartitioned_df), sample_df)
