"""Apply a small allocation plan to any number of rows with a broadcast join.

Packing and sharding both build their plans from counts alone, over a bounded number of row groups.
Each plan entry allocates a range of rows of one `kind`, starting at `first_rank`. Rows are matched
to their entry by kind and rank.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array from one literal, which is much faster to plan than one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def join_allocation_plan(
    ranked_df: DataFrame, plan: Sequence[NamedTuple], entry_type: type[NamedTuple]
) -> DataFrame:
    """Join rows to plan entries by `kind` and zero-based `rank`, adding the entry offset as `nth`.

    `entry_type` must have only integer fields, including `kind`, `first_rank` and `rows`.
    """
    plan_df = ranked_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(array_literal(plan, "array<long>")).alias("line")
    )
    plan_df = plan_df.select(
        *(F.col("line")[i].alias(name) for i, name in enumerate(entry_type._fields))
    )
    joined_df = ranked_df.join(F.broadcast(plan_df), "kind").withColumn(
        "nth", F.expr("rank - first_rank")
    )
    return joined_df.where((F.col("nth") >= 0) & (F.col("nth") < F.col("rows")))
