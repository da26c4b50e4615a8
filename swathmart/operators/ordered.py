"""Running totals, row positions and percentiles over more rows than one task can sort.

A plain window shuffles all rows of a key to one task. These operators split the sort order into
blocks, process the blocks in parallel, and pass only one summary row per block through a window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swathmart.operators.joins import lookup_join
from swathmart.session import default_settings
from swathmart.sources.scratch import materialize

SortOrder = Sequence[Column | str]
Values = Mapping[str, Column]
Materializer = Callable[[DataFrame, str], DataFrame]

_SLICES_PER_BUCKET = 8192


def window_through_current_row(keys: SortOrder, order: SortOrder) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def window_before_current_row(keys: SortOrder, order: SortOrder) -> WindowSpec:
    """Return a window from the start of the partition up to, but excluding, the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def split_into_ranges(
    df: DataFrame, order: SortOrder, store: Materializer = materialize
) -> DataFrame:
    """Range-partition by `order` into blocks of about equal size, numbered in `range_no`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "range_no", F.spark_partition_id()
    )
    return store(partitioned, "ranges")


def running_sum(
    df: DataFrame,
    values: Values,
    *,
    order: SortOrder,
    block: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each of `values`, in `order` within each non-null key.

    `block` must name a non-null column that is non-decreasing in `order`.
    """

    def add_offset(block_sum: Column, offset: Column) -> Column:
        return block_sum + F.zeroifnull(offset)

    return _running_aggregate(df, values, F.sum, add_offset, order, block, keys)


def running_max(
    df: DataFrame,
    values: Values,
    *,
    order: SortOrder,
    block: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running maximum of each of `values`, ignoring nulls. See `running_sum`."""
    return _running_aggregate(df, values, F.max, F.greatest, order, block, keys)


def _running_aggregate(
    df: DataFrame,
    values: Values,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    order: SortOrder,
    block: str,
    keys: Sequence[str],
) -> DataFrame:
    block_key = [*keys, block]
    totals = (aggregate(value).alias(name) for name, value in values.items())
    prefix_window = window_before_current_row(keys, [block])
    prefix_totals = {
        f"{name}_before": aggregate(name).over(prefix_window) for name in values
    }
    blocks = (
        df.groupBy(*block_key).agg(*totals).withColumns(prefix_totals).drop(*values)
    )
    block_window = window_through_current_row(block_key, order)
    return (
        df.withColumns(
            {
                name: aggregate(value).over(block_window)
                for name, value in values.items()
            }
        )
        .join(blocks, block_key)
        .withColumns(
            {name: combine(F.col(name), F.col(f"{name}_before")) for name in values}
        )
        .select(*df.columns, *values)
    )


def top_n_per_key(
    df: DataFrame, order: SortOrder, n: int, keys: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows per key in `order`, with a 1-based `position` column.

    Each task shuffles only its own top rows. Spark applies this window group limit only up to a
    threshold, which is raised while the result is materialized.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("position", position).where(F.col("position") <= int(n))
    settings = {"spark.sql.optimizer.windowGroupLimitThreshold": str(n)}
    with default_settings(df.sparkSession, settings):
        return materialize(top_rows, "first-rows")


def select_rows_by_position(
    df: DataFrame,
    order: SortOrder,
    first: Column,
    last: Column,
    keys: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Return rows `first` through `last` per key in `order`, with a 1-based `position` column.

    Duplicate rows are collapsed into one row with a count before the sort, so they can't skew it.
    """
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    partitioned = split_into_ranges(deduplicated, [*keys, *order], store)
    copies = F.col("copies")
    cumulative = running_sum(
        partitioned, {"through": copies}, order=order, block="range_no", keys=keys
    )
    low = F.greatest(F.col("through") - copies + 1, first)
    high = F.least("through", last)
    positions = F.explode(F.sequence(low, high)).alias("position")
    return cumulative.where(low <= high).select(positions, *df.columns)


def exact_percentiles(
    df: DataFrame, key: str, value: str, percentiles: Sequence[int], bucket_width: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles per non-null key, as `p<percent>` columns.

    Each is the k-th smallest of n values, where k = ceil(n * percent / 100). A histogram locates
    the bucket containing each k-th value. Only those buckets are sorted, in narrow slices to avoid
    skew when one holds a large share of the values.
    """
    bucketed = df.where(F.col(value).isNotNull()).select(
        key, value, F.floor(F.col(value).cast("double") / bucket_width).alias("bucket")
    )
    histogram = bucketed.groupBy(key, "bucket").count()
    cumulative = histogram.withColumns(
        {
            "below": F.sum("count").over(window_through_current_row([key], ["bucket"]))
            - F.col("count"),
            "total": F.sum("count").over(Window.partitionBy(key)),
        }
    )
    target_buckets = (
        cumulative.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank", F.expr("(total * percent + 99) div 100 - below"))
        .where(F.col("rank").between(1, F.col("count")))
        .select(key, "bucket", "percent", "rank")
    )
    target_buckets = materialize(target_buckets, "percentile-buckets")
    candidates = lookup_join(
        bucketed, target_buckets, ["bucket", key], spread_by=[value]
    )
    slice_id = F.floor(
        F.col(value).cast("double") * (_SLICES_PER_BUCKET / bucket_width)
    )
    value_counts = (
        candidates.groupBy(key, "percent", "rank", value)
        .count()
        .withColumn("slice", slice_id)
    )
    at_or_above_rank = running_sum(
        value_counts,
        {"through": F.col("count")},
        order=[value],
        block="slice",
        keys=[key, "percent"],
    ).where("through >= rank")
    return at_or_above_rank.groupBy(key).agg(
        *(
            F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}")
            for p in percentiles
        )
    )
