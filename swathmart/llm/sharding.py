"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup, Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A key maps to the shard of the next node
clockwise, and overflows to subsequent nodes if that shard is full. Loads therefore stay bounded
regardless of key skew, and changing the number of shards moves few rows.

All keys on the arc before a node follow the same probe sequence, so overflow is planned from
per-arc row counts, and rows are joined to the plan by their rank within the arc.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.llm.allotment import array_literal, join_allocation_plan
from swathmart.llm.corpus import row_struct
from swathmart.operators.joins import lookup_join
from swathmart.operators.ordered import running_sum, split_into_ranges
from swathmart.sources.scratch import Scratch


class ShardAllocation(NamedTuple):
    """An assignment of `rows` rows from arc `kind` to consecutive slots in a shard."""

    kind: int
    first_rank: int
    rows: int
    shard: int
    first_slot: int


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return (position, shard) per virtual node, clockwise. Each shard is hashed independently."""
    nodes = (
        (f"{shard}/{node}", shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    return sorted(
        (
            int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), signed=True),
            shard,
        )
        for name, shard in nodes
    )


def assign_shards(
    df: DataFrame,
    key: Column | str,
    num_shards: int,
    *,
    slack: float = 0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when shards are added.

    Rows with the same `key`, including null, are colocated as far as capacity allows: single-row
    keys overflow first, and a key too large for one shard overflows into the next ones. Duplicate
    rows each get a slot. The result is independent of input order. All columns are preserved, but
    existing `shard` and `slot` columns are overwritten.
    """
    if min(num_shards, virtual_nodes) < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    positions, owners = zip(*build_hash_ring(num_shards, virtual_nodes), strict=True)
    order = ["arc", F.desc_nulls_last("count"), "position", "draw"]
    with Scratch(df.sparkSession) as scratch:
        hashed = df.select(
            F.xxhash64(key).alias("position"), row_struct(df, "shard", "slot")
        )
        salt = F.xxhash64(F.col("row").cast("string"))
        hashed = scratch.table(
            hashed.withColumns({"arc": _find_arc_index(positions), "draw": salt}),
            "ring",
        )
        key_counts = scratch.table(
            hashed.groupBy("position").count().where("count > 1"), "groups"
        )
        with_counts = lookup_join(
            hashed, key_counts, ["position"], "left", spread_by=["draw"]
        )
        partitioned = split_into_ranges(with_counts, order).withColumnRenamed(
            "arc", "kind"
        )

    loads = dict(partitioned.groupBy("kind").count().collect())
    plan = plan_shard_allocations(
        loads, owners, _compute_shard_capacities(sum(loads.values()), num_shards, slack)
    )
    increment = {"rank": F.lit(1)}
    ranked = running_sum(
        partitioned, increment, order=order[1:], block="range_no", keys=["kind"]
    )
    assigned = join_allocation_plan(
        ranked.withColumn("rank", F.col("rank") - 1), plan, ShardAllocation
    )
    return assigned.selectExpr(
        "row.*", "int(shard) AS shard", "first_slot + nth AS slot"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` with each file sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def plan_shard_allocations(
    loads: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> list[ShardAllocation]:
    """Allocate each arc's rows by probing virtual nodes clockwise for shards with free capacity.

    An oversubscribed shard splits its remaining capacity evenly among the requesting arcs.
    """
    plan, free_slots, pending = [], list(capacities), dict(loads)
    for hops in range(len(owners)):
        requests = defaultdict(list)
        for arc, num_rows in pending.items():
            requests[owners[(arc + hops) % len(owners)]].append((num_rows, arc))
        for shard, arcs in requests.items():
            for i, (num_rows, arc) in enumerate(sorted(arcs)):
                if allocated := min(num_rows, free_slots[shard] // (len(arcs) - i)):
                    first_slot = capacities[shard] - free_slots[shard]
                    plan.append(
                        ShardAllocation(
                            arc, loads[arc] - num_rows, allocated, shard, first_slot
                        )
                    )
                    free_slots[shard] -= allocated
                    pending[arc] -= allocated
        pending = {arc: num_rows for arc, num_rows in pending.items() if num_rows}
    return plan


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _find_arc_index(positions: Sequence[int]) -> Column:
    """Binary search for the index of the first virtual node at or after the `position` column."""
    ring = array_literal(positions, "long")
    strides = F.lit([1 << bit for bit in reversed(range(len(positions).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        is_before = F.get(ring, index + stride - 1) < F.col("position")
        return F.when(is_before, index + stride).otherwise(index)

    return (F.aggregate(strides, F.lit(0), advance) % len(positions)).cast("long")
