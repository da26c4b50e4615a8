import random
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from swathmart.operators.components import connected_components
from swathmart.operators.downlinks import find_downlink_groups
from swathmart.operators.joins import salt_counts
from swathmart.queries import production
from swathmart.queries.inputs import tables
from swathmart.sources.scratch import Scratch
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import get_plan_lines, collect_sorted_rows, run_sql


def merge_overlapping_groups(groups) -> list[set]:
    """Merge groups that share a member (brute-force reference implementation)."""
    merged = []
    for group in map(set, groups):
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def expected_downlink_groups(data_dir) -> list[tuple]:
    linked_ids = run_sql(
        """
        WITH ids AS (SELECT replace(refobs_id, 'oid_', '') AS id, datatake_id FROM cop_observation)
        SELECT [id] AS members FROM ids
        UNION ALL SELECT list(id) FROM ids WHERE datatake_id IS NOT NULL GROUP BY datatake_id
        UNION ALL SELECT list(id) FROM ids
        JOIN session_observation ON id = replace(refobs_id, 'oid_', '')
        WHERE sess_id IS NOT NULL GROUP BY sess_id
        """,
        data_dir,
    )
    groups = merge_overlapping_groups(linked_ids["members"].to_pylist())
    return sorted(
        (member, min(group), len(group)) for group in groups for member in group
    )


def test_chains_hubs_and_random_edges_match_brute_force(salting_spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(30)] + [(100, n) for n in range(101, 160)]
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(25)] + [
        (5, 5),
        (1, 0),
    ]
    result_df = connected_components(
        create_small_dataframe(salting_spark, edges, "a int, b int")
    )

    components = defaultdict(list)
    for node, component in collect_sorted_rows(result_df):
        components[component].append(node)
    assert sorted(components.values()) == sorted(
        map(sorted, merge_overlapping_groups(edges))
    )


def test_long_chains_are_fully_contracted(spark):
    edges_df = spark.range(5000).where("id != 2999").selectExpr("id", "id + 1")
    result_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in result_df.collect()) == [(0, 3000), (3000, 2001)]


def test_query_plan_does_not_grow_across_iterations(spark, monkeypatch):
    scan_counts, original_table = [], Scratch.table

    def table_spy(scratch, rows, label):
        scan_counts.append(len(get_plan_lines(rows, "Location")))
        return original_table(scratch, rows, label)

    monkeypatch.setattr(Scratch, "table", table_spy)
    result_df = connected_components(spark.range(150).selectExpr("id", "id + 1"))
    assert [
        row["count"] for row in result_df.groupBy("component").count().collect()
    ] == [151]
    # One scan for the edges, plus one for the component labels of each endpoint.
    assert max(scan_counts) == 3


@pytest.mark.parametrize(("spokes", "samplings"), [(100, 0), (40_000, 1)])
def test_skew_sampling_runs_once_and_only_for_large_graphs(spark, spokes, samplings):
    star_df = spark.range(1, spokes + 1).selectExpr("0L", "id")
    chain_df = spark.range(spokes, spokes + 2).selectExpr("id", "id + 1")
    with patch(
        "swathmart.operators.components.salt_counts", wraps=salt_counts
    ) as salt_counts_spy:
        with patch("swathmart.operators.joins.salt_counts", salt_counts_spy):
            result_df = connected_components(star_df.union(chain_df))
    assert [
        row["count"] for row in result_df.groupBy("component").count().collect()
    ] == [spokes + 3]
    assert salt_counts_spy.call_count == samplings


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(spark.range(3).select("id", "id")).isEmpty()


def test_downlink_groups_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.01")
    result_df = production.downlink_groups(spark, data_dir)
    assert collect_sorted_rows(result_df) == expected_downlink_groups(data_dir)


def test_downlink_groups_with_edge_case_ids_match_brute_force(
    salting_spark, awkward_dir
):
    source_dfs = tables(
        salting_spark, awkward_dir, "cop_observation", "session_observation"
    )
    result_df = find_downlink_groups(*source_dfs)
    assert collect_sorted_rows(result_df) == expected_downlink_groups(awkward_dir)
