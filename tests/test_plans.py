"""Tests for the work that expensive jobs do before their first shuffle."""

from collections import Counter

from pyspark.sql import functions as F

from swathmart.operators import fact, joins, rollups
from swathmart.queries import maps, production
from swathmart.queries.inputs import read_source_fact
from tests.support.compare import get_physical_plan
from tests.support.tables import make_source_fact, make_observation, make_scene


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in execution order."""
    return [
        line.split()[1]
        for line in get_physical_plan(df).splitlines()
        if line.startswith("(")
    ]


def test_unlogged_orders_are_filtered_before_shuffle(salting_spark, awkward_dir):
    plan = get_physical_plan(
        production.work_order_reconcile(salting_spark, awkward_dir)
    )
    tree = plan.partition("\n\n")[0]
    assert (
        "Exchange" not in tree[tree.index("BroadcastHashJoin") : tree.index("Generate")]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    filtered_rows = joins.apply_bloom_filter(
        df, df.where("id % 10 = 0"), "id"
    ).collect()
    assert (
        sum(row.id % 10 == 0 for row in filtered_rows)
        == 10_000
        >= len(filtered_rows) - 10
    )


def test_polygon_wkt_is_built_after_window_group_limit(spark, awkward_dir):
    plan = get_physical_plan(maps.map_polygons(spark, awkward_dir)).partition("\n\n")[2]
    assert plan.index("WindowGroupLimit") < plan.index("POLYGON")


def test_statuses_are_aggregated_before_products_are_unpivoted(spark, awkward_dir):
    operators = get_plan_operators(
        rollups.product_status_summary(read_source_fact(spark, awkward_dir))
    )
    assert operators.index("HashAggregate") < operators.index("Generate")


def test_fact_is_partitioned_evenly_without_range_sampling(spark, monkeypatch):
    monkeypatch.setattr(fact, "_ROWS_PER_TASK", (800, 800))
    observations = [
        make_observation(str(day), f"2025-01-{day}") for day in range(10, 30)
    ]
    scenes = [
        make_scene(str(day))
        for day in range(10, 30)
        for _ in range(400 if day == 15 else 20)
    ]
    clustered_df = make_source_fact(spark, observations, scenes).clustered_rows()
    assert "rangepartitioning" not in get_physical_plan(clustered_df)
    partition_sizes = Counter(
        row[0] for row in clustered_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 2 * partition_sizes.total() / 8


def count_rows_per_partition(spark, scenes_per_day: dict[int, int]) -> Counter:
    observations = [
        make_observation(str(day), f"2025-01-{day}") for day in scenes_per_day
    ]
    scenes = [
        make_scene(str(day), id=n)
        for day, count in scenes_per_day.items()
        for n in range(count)
    ]
    clustered_df = make_source_fact(spark, observations, scenes).clustered_rows()
    return Counter(
        row[0] for row in clustered_df.select(F.spark_partition_id()).collect()
    )


def test_skewed_day_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(fact, "_ROWS_PER_TASK", (8_001, 8_001))
    partition_sizes = count_rows_per_partition(
        spark, {10: 900, 11: 1_900, 12: 600, 13: 600}
    )
    assert (len(partition_sizes), partition_sizes.total()) == (4, 32_000)
    assert max(partition_sizes.values()) <= 1.1 * 8_000


def test_large_fact_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(fact, "_ROWS_PER_TASK", (800, 8))
    assert len(count_rows_per_partition(spark, {10: 100 * cores + 1})) == 2 * cores
