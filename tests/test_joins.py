import pytest
from pyspark.sql import functions as F

from swathmart.operators import joins
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def join_inputs(spark):
    skewed_rows = [("hot", n) for n in range(90)] + [
        ("hot and alone", n) for n in range(30)
    ]
    skewed_rows += [("a", 1), ("alone", 2), (None, 3)]
    lookup_rows = [("hot", "x"), ("hot", "y"), ("a", "z"), ("lonely", "w"), (None, "v")]
    return (
        create_small_dataframe(spark, skewed_rows, "k string, n int"),
        create_small_dataframe(spark, lookup_rows, "k string, v string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "right"])
@pytest.mark.parametrize("session", ["spark", "salting_spark"])
def test_join_strategy_does_not_change_result(request, session, how):
    skewed_df, lookup_df = join_inputs(request.getfixturevalue(session))
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["k"], how, spread_by=["n"])

    assert ("salt" in get_physical_plan(joined_df)) == (session == "salting_spark")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))


def test_salted_join_balances_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS k", "id")
    joined_df = joins.salted_join(
        skewed_df, session.range(300_000).toDF("k"), ["k"], spread_by=["id"]
    )

    partition_sizes = [
        size
        for (size,) in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_broadcast_eligibility_depends_on_size_in_bytes(spark):
    wide_df = spark.range(100).selectExpr("repeat('x', 1 << 20) AS text", "id")
    assert joins.fits_broadcast(wide_df.where("id < 3"))
    assert not joins.fits_broadcast(wide_df)


def test_join_key_range_is_pushed_down_to_scan(spark, awkward_dir):
    scenes_df = spark.read.parquet(f"{awkward_dir}/scene.parquet")
    ids_df = create_small_dataframe(
        spark, [("20241",), ("20243",)], "observation_id string"
    )
    plan = get_physical_plan(
        joins.lookup_join(scenes_df, ids_df, ["observation_id"], spread_by=["id"])
    )
    assert (
        "GreaterThanOrEqual(observation_id,20241), LessThanOrEqual(observation_id,20243)"
        in plan
    )


def test_salted_join_rejects_mismatched_key_types(salting_spark):
    skewed_df = salting_spark.range(50).selectExpr("1 AS k", "id")
    with pytest.raises(TypeError, match="same type"):
        joins.salted_join(
            skewed_df, salting_spark.range(2).toDF("k"), ["k"], spread_by=["id"]
        )


def test_lookup_join_matches_all_binary_keys(spark):
    keys_df = spark.range(20).selectExpr("unhex(md5(string(id))) AS key")
    assert joins.lookup_join(keys_df, keys_df, ["key"]).count() == 20
