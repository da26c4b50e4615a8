from bisect import bisect_left
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from swathmart.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
)
from tests.support.compare import get_physical_plan


def compute_shard_loads(rows) -> Counter:
    loads = Counter(row.shard for row in rows)
    expected_slots = sorted(
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    )
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return loads


def test_shard_sizes_differ_by_at_most_one_with_hot_key(salting_spark):
    rows = EDGE_CASE_ROWS + [(n, "hot" if n % 3 else str(n)) for n in range(400)]
    sharded_df = assign_shards(
        make_corpus(salting_spark, rows).withColumn("slot", F.lit(-1)), "text", 8
    )
    assert (
        sorted(compute_shard_loads(sharded_df.collect()).values())
        == [52] * 5 + [53] * 3
    )
    assert count_rows_by_value(sharded_df, "doc_id", "text") == Counter(rows)
    assert_columns_preserved(sharded_df)
    assert not any(
        operator in get_physical_plan(sharded_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_hash_ring_assignment_skips_only_full_shards(spark):
    keys_df = spark.range(2000).withColumn("at", F.xxhash64("id"))
    rows = assign_shards(keys_df, "id", 5, slack=0.02).collect()
    loads = compute_shard_loads(rows)
    ring = build_hash_ring(5, 128)
    assert max(loads.values()) == 408
    for row in rows:
        ring_index = bisect_left(ring, (row.at,))
        while (shard := ring[ring_index % len(ring)][1]) != row.shard:
            assert loads[shard] == 408
            ring_index += 1


def test_adding_shard_reassigns_few_rows(spark):
    sharded_dfs = (
        assign_shards(spark.range(5000), "id", num_shards) for num_shards in (8, 9)
    )
    before, after = (dict(df.drop("slot").collect()) for df in sharded_dfs)
    assert sum(before[n] != after[n] for n in before) < 0.2 * len(before)


def test_duplicate_keys_are_colocated_regardless_of_row_order(spark):
    rows = [(n, f"copy {n % 40}" if n < 160 else str(n)) for n in range(4000)]
    input_dfs = (
        make_corpus(spark, ordered_rows) for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        assign_shards(df, "text", 4, virtual_nodes=16) for df in input_dfs
    )
    assert count_rows_by_value(forward_df) == count_rows_by_value(reversed_df)
    shards_by_text = defaultdict(set)
    for row in forward_df.collect():
        shards_by_text[row.text].add(row.shard)
    assert max(map(len, shards_by_text.values())) == 1


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharded_df = assign_shards(spark.range(30), "id", 3)
    write_shards(sharded_df, str(tmp_path / "out"))
    assert count_rows_by_value(
        spark.read.parquet(str(tmp_path / "out")), *sharded_df.columns
    ) == count_rows_by_value(sharded_df)
    assert len(list(tmp_path.glob("out/shard=*"))) == 3


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_corpus(spark, []), "text", 8).isEmpty()
