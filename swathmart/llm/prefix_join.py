"""Sort-merge range join between keys and their matching prefixes.

In byte order, the keys matching a prefix form an interval, and any two intervals are nested or
disjoint. Keys and interval boundaries are sorted together and swept once: a prefix is pushed onto
a stack when its interval opens and popped when it closes. Stack level d is the last prefix pushed
at depth d, which is a running maximum, so the sweep parallelizes across range partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.llm.corpus import row_struct
from swathmart.operators.ordered import running_max, running_sum, split_into_ranges
from swathmart.sources.scratch import materialize

_OPEN, _KEY, _CLOSE = range(3)

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def join_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a `prefixes` column listing all prefixes that match the non-null `key`, shortest first.

    The `prefixes` input must have a single non-null string column. Either side can be arbitrarily
    large. To handle skew, equal keys are salted across ranges using their other columns.
    """
    bounds = f"named_struct('at', at, 'kind', {_OPEN}), named_struct('at', beyond, 'kind', {_CLOSE})"
    intervals = (
        prefixes.toDF("prefix")
        .distinct()
        .withColumn("at", F.col("prefix").cast("binary"))
    )
    intervals = intervals.withColumn(
        "beyond", F.concat("at", F.lit(_UPPER_BOUND_SENTINEL))
    )
    keys = df.select(
        F.col("key").cast("binary").alias("at"),
        F.lit(_KEY).alias("kind"),
        F.xxhash64(*df.columns).alias("draw"),
        row_struct(df),
    )
    order = ["at", "kind", "draw"]
    boundaries = intervals.selectExpr(f"inline(array({bounds}))")
    events = split_into_ranges(
        keys.unionByName(boundaries, allowMissingColumns=True), order
    )

    is_key = F.col("kind") == _KEY
    is_open = F.col("kind") == _OPEN
    depth_delta = {"depth": F.when(is_open, 1).otherwise(-1)}
    boundaries = running_sum(
        events.where(~is_key), depth_delta, order=order, block="range_no"
    )
    boundaries = materialize(boundaries, "prefix-borders")
    max_depth = boundaries.agg(F.max("depth")).first()[0] or 1

    levels = {
        f"level{depth}": F.when(is_open & (F.col("depth") == depth), F.col("at"))
        for depth in range(1, max_depth + 1)
    }
    last_boundary = {"border": F.when(~is_key, F.struct("at", "kind", "depth"))}
    events = events.where(is_key).unionByName(boundaries, allowMissingColumns=True)
    sweep_state = running_max(
        events, levels | last_boundary, order=order, block="range_no"
    )
    stack = F.slice(F.array(*levels), 1, F.zeroifnull("border.depth").cast("int"))
    return sweep_state.where(is_key).select(
        "row.*", stack.cast("array<string>").alias("prefixes")
    )
