"""Bounded-size sketches for approximate distinct counts, column statistics and heavy hitters."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.text import quoted
from swathmart.functions.times import day_of, explode_periods
from swathmart.model import FACT_COLUMNS, PRODUCTS, START
from swathmart.operators.fact import Fact

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

_SKETCH_COLUMNS = {
    "observations": ("observation_id",),
    "datatakes": ("datatake_id",),
    "units": ("observation_id", "track", "frame"),
}

_MERGE_GROUPS = 512


def _distinct_sketch_sql(*columns: str) -> str:
    """Return SQL for an HLL sketch of `columns`, skipping rows where the first column is null.

    Values are hashed first to support any type and to count empty strings, which the sketch would
    otherwise ignore.
    """
    hash_sql = f"nvl2({columns[0]}, xxhash64({', '.join(columns)}), NULL)"
    return f"hll_sketch_agg({hash_sql}, {SKETCH_BITS})"


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group input partitions for two-stage aggregation, so no single task merges every sketch."""
    return df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def build_daily_sketches(fact: Fact) -> DataFrame:
    """Compute exact `fact_rows` and observation, datatake and unit sketches per start day."""
    sketch_exprs = {
        name: _distinct_sketch_sql(*columns)
        for name, columns in _SKETCH_COLUMNS.items()
    }
    grouped_by_day = fact.scene_rows().groupBy(day_of(START).alias("start_day"))
    return grouped_by_day.agg(
        *aliased_exprs(fact_rows="sum(fact_rows)", **sketch_exprs)
    )


def estimate_period_distincts(
    daily_sketches: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Merge the output of `build_daily_sketches` into approximate distinct counts per period.

    A value that appears on multiple days of a period is counted once.
    """
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in _SKETCH_COLUMNS
    }
    labeled_sketches = daily_sketches.select(
        "*", explode_periods(periods, label="start_day")
    )
    return labeled_sketches.groupBy("period_type", "label").agg(
        *aliased_exprs(fact_rows="sum(fact_rows)", **estimate_exprs)
    )


def column_stats(fact: Fact) -> DataFrame:
    """Compute the null count, min, max and approximate distinct count of each fact column.

    Only product columns vary across a scene's eight rows, so the others use one row per scene.
    """
    rows = fact.rows()
    product_columns = [name for name in FACT_COLUMNS if name.startswith("product_")]
    scene_columns = [name for name in FACT_COLUMNS if name not in product_columns]
    scenes = rows.where(f"product_name IS NULL OR product_name = '{PRODUCTS[0]}'")
    scene_stats = _compute_column_stats(
        scenes, scene_columns, weight=f"nvl2(product_name, {len(PRODUCTS)}, 1)"
    )
    return scene_stats.unionByName(
        _compute_column_stats(rows, product_columns, weight="1")
    )


def _compute_column_stats(
    df: DataFrame, columns: Sequence[str], weight: str
) -> DataFrame:
    partial_agg_exprs = {name: f"""struct(
            sum(nvl2({name}, 0, weight)) AS nulls,
            min({name}) AS low,
            max({name}) AS high,
            {_distinct_sketch_sql(name)} AS sketch
        )""" for name in columns}
    final_agg_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            zeroifnull(sum(weight)) AS row_count,
            zeroifnull(sum({name}.nulls)) AS null_count,
            string(min({name}.low)) AS min_value,
            string(max({name}.high)) AS max_value,
            hll_sketch_estimate(hll_union_agg({name}.sketch, true)) AS distinct_estimate
        )""" for name in columns)
    return (
        _group_for_partial_merge(df.withColumn("weight", F.expr(weight)))
        .agg(*aliased_exprs(weight="sum(weight)", **partial_agg_exprs))
        .agg(*aliased_exprs(stats=f"array({final_agg_sql})"))
        .select(F.inline("stats"))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find each column's skewed keys: values that occur in at least `share` of the rows.

    Builds a frequent-items sketch per column in one pass. The error is guaranteed to stay below a
    tenth of `share`, so no heavy hitter is missed and no value below half of `share` is reported.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    sketch_exprs = {
        f"sketch_{i}": f"approx_top_k_accumulate({quoted(name)}, {max_items_tracked})"
        for i, name in enumerate(columns)
    }
    top_k_sql = ", ".join(
        f"CAST(approx_top_k_estimate(approx_top_k_combine({sketch}, {max_items_tracked}), {top_k})"
        " AS ARRAY<STRUCT<key_value: STRING, estimated_rows: BIGINT>>)"
        for sketch in sketch_exprs
    )
    top_k_by_column = F.explode(F.map_from_arrays(F.lit(list(columns)), "tops"))
    return (
        _group_for_partial_merge(df.select(*map(quoted, columns)))
        .agg(*aliased_exprs(total_rows="count(*)", **sketch_exprs))
        # Unlike a global aggregate, grouping by a constant yields no row if there are no sketches.
        .groupBy(F.lit("all"))
        .agg(*aliased_exprs(total_rows="sum(total_rows)", tops=f"array({top_k_sql})"))
        .select(top_k_by_column.alias("column_name", "top"), "total_rows")
        .select("column_name", F.inline("top"), "total_rows")
        .where(
            f"key_value IS NOT NULL AND estimated_rows >= {0.75 * share}D * total_rows"
        )
    )
