"""Small, exact rollups of the fact table, stored alongside it and queried in its place."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.times import explode_periods, timestamp_literal, utc_now
from swathmart.model import (
    COMPLETED,
    PRODUCTS,
    START,
    START_YEAR,
    presence_column,
    status_column,
)
from swathmart.operators.fact import Fact
from swathmart.operators.summaries import with_previous_seen_days

CACHE_PERIODS = ("monthly", "weekly", "yearly")
CACHE_KEY = ["period_type", "period_label", "rc_id"]

# Status comparisons are case-sensitive in the summary views, unlike in the dashboard's counts.
_IS_COMPLETED = "= 'Completed'"
_IS_NOT_COMPLETED = "!= 'Completed'"


def cache_cells(
    daily_counts: DataFrame, periods: Sequence[str] = CACHE_PERIODS
) -> DataFrame:
    """Roll up `Fact.daily_rows` into a `count` per period and radar configuration."""
    labels = explode_periods(periods, period_label="start_day")
    labeled_counts = daily_counts.withColumnRenamed("ssar_config_id", "rc_id").select(
        "*", labels
    )
    return labeled_counts.groupBy(*CACHE_KEY).agg(
        *aliased_exprs(count="sum(fact_rows)")
    )


def rc_cache(
    fact: Fact, periods: Sequence[str] = CACHE_PERIODS, now: datetime | None = None
) -> DataFrame:
    """Build the volume chart cache: fact row counts per period and radar configuration ("RC id")."""
    return build_rc_cache_from_daily_counts(
        fact.daily_rows("ssar_config_id"), periods, now
    )


def build_rc_cache_from_daily_counts(
    daily_counts: DataFrame,
    periods: Sequence[str] = CACHE_PERIODS,
    now: datetime | None = None,
) -> DataFrame:
    """Build the same cache as `rc_cache` from row counts per day and configuration."""
    return cache_cells(daily_counts, periods).withColumn(
        "updated_at", timestamp_literal(now or utc_now())
    )


class VolumeChart:
    """Serves cached row counts per period, reading the fact table only for uncached period types."""

    def __init__(self, fact: Fact, cache: DataFrame | None):
        self._fact = fact
        self._cached: dict[str, DataFrame] = {}
        if cache is not None:
            supported_rows = cache.where(F.col("period_type").isin(*CACHE_PERIODS))
            for (period,) in supported_rows.select("period_type").distinct().collect():
                self._cached[period] = cache.where(F.col("period_type") == period)

    def answer(self, requested_period: str) -> DataFrame:
        """Return the `count` per `label`, with its source in `answered_from`.

        Unknown period types default to monthly.
        """
        period = requested_period if requested_period in CACHE_PERIODS else "monthly"
        is_cached = period in self._cached
        period_counts = (
            self._cached[period] if is_cached else rc_cache(self._fact, [period])
        )
        agg_exprs = aliased_exprs(
            count="sum(count)", answered_from="'cache'" if is_cached else "'fact'"
        )
        return period_counts.groupBy(*aliased_exprs(label="period_label")).agg(
            *agg_exprs
        )


def _count_rows_sql(condition: str) -> str:
    return f"zeroifnull(sum(IF({condition}, fact_rows, 0)))"


def _count_products_sql(comparison: str) -> str:
    return f"sum({' + '.join(f'IF({status_column(p)} {comparison}, 1, 0)' for p in PRODUCTS)})"


def overall_summary(fact: Fact, now: datetime | None = None) -> DataFrame:
    """Return one row with distinct ID counts and row counts by level-0 and product outcome."""
    grouped_counts = fact.tally(
        "datatake_id",
        "ssar_config_id",
        "sess_id",
        "l0_status",
        completed=_count_products_sql(_IS_COMPLETED),
        otherwise=_count_products_sql(_IS_NOT_COMPLETED),
    )
    count_exprs = aliased_exprs(
        observation_count="count(DISTINCT observation_id)",
        datatake_count="count(DISTINCT datatake_id)",
        rc_count="count(DISTINCT ssar_config_id)",
        session_count="count(DISTINCT sess_id)",
        l0_success_count=_count_rows_sql(f"l0_status {_IS_COMPLETED}"),
        l0_failed_count=_count_rows_sql(f"l0_status {_IS_NOT_COMPLETED}"),
        dpgs_success_count="zeroifnull(sum(completed))",
        dpgs_failed_count="zeroifnull(sum(otherwise))",
    )
    return grouped_counts.agg(
        *count_exprs, timestamp_literal(now or utc_now()).alias("computed_at")
    )


def product_status_summary(fact: Fact) -> DataFrame:
    """Count rows and distinct observations per product and status, without normalizing statuses."""
    count_exprs = {f"rows_{p}": f"count_if({presence_column(p)})" for p in PRODUCTS}
    grouped_counts = fact.where("track", F.isnotnull).tally(
        *map(status_column, PRODUCTS), **count_exprs
    )
    stack_args = ", ".join(f"'{p}', {status_column(p)}, rows_{p}" for p in PRODUCTS)
    unpivoted = grouped_counts.selectExpr(
        "observation_id",
        f"stack({len(PRODUCTS)}, {stack_args}) AS (product_name, product_status, n)",
    )
    agg_exprs = aliased_exprs(
        count="sum(n)", unique_observations="count(DISTINCT observation_id)"
    )
    return (
        unpivoted.where("n > 0")
        .groupBy("product_name", "product_status")
        .agg(*agg_exprs)
    )


def cycle_summary(fact: Fact) -> DataFrame:
    """Summarize observations, datatakes, level-0 completions and start time range per orbit cycle."""
    grouped_counts = fact.where("cycle_no", F.isnotnull).tally(
        "cycle_no", "datatake_id", "l0_status", START
    )
    return grouped_counts.groupBy("cycle_no").agg(
        *aliased_exprs(
            observations="count(DISTINCT observation_id)",
            datatakes="count(DISTINCT datatake_id)",
            l0_completed=_count_rows_sql(f"l0_status {_IS_COMPLETED}"),
            cycle_start=f"min({START})",
            cycle_end=f"max({START})",
        )
    )


def _aggregate_product_counts(
    fact: Fact, group_columns: Sequence[str], predicate_sql: Callable[[str], str]
) -> tuple[DataFrame, dict[str, str]]:
    """Count each product's rows (`rows_<product>`) and predicate matches (`hits_<product>`).

    Returns the grouped counts and the sum expressions needed to roll them up further.
    """
    count_exprs = {f"rows_{p}": f"count_if({presence_column(p)})" for p in PRODUCTS}
    count_exprs |= {
        f"hits_{p}": f"count_if({presence_column(p)} AND {predicate_sql(p)})"
        for p in PRODUCTS
    }
    sum_exprs = {
        name: f"zeroifnull(sum({name}))" for name in ("fact_rows", *count_exprs)
    }
    return fact.tally(*group_columns, **count_exprs), sum_exprs


def _scope_count_exprs() -> dict[str, tuple[str, str]]:
    """Map each scope (`ALL`, each product, `AUDIT`) to its row count and match count expressions.

    The expressions apply to the output of `_aggregate_product_counts`.
    """
    product_columns = {p: (f"rows_{p}", f"hits_{p}") for p in PRODUCTS}
    product_rows_sql, hits_sql = (
        " + ".join(terms) for terms in zip(*product_columns.values(), strict=True)
    )
    audit_rows_sql = f"fact_rows - zeroifnull({product_rows_sql})"
    return {
        "ALL": ("fact_rows", hits_sql),
        **product_columns,
        "AUDIT": (audit_rows_sql, "0L"),
    }


def _explode_scopes(**extra_columns: Callable[[str], str]) -> Column:
    """Unpivot counts into one row per `scope`, with `scope_rows`, `hits` and any `extra_columns`."""
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{scope}'",
                rows_sql,
                hits_sql,
                *(build_sql(scope) for build_sql in extra_columns.values()),
            ]
        )
        for scope, (rows_sql, hits_sql) in _scope_count_exprs().items()
    )
    aliases = ", ".join(["scope", "scope_rows", "hits", *extra_columns])
    return F.expr(f"stack({len(_scope_count_exprs())}, {stack_args}) AS ({aliases})")


def status_cube(fact: Fact) -> DataFrame:
    """Count rows, completed rows and observations over a cube of year, configuration and product.

    `rolled_up` is a bitmask of the omitted dimensions: 4 for year, 2 for configuration and 1 for
    product. Products stay in wide format until pre-aggregation has made the data small enough to cube.
    """
    grouped_counts, sum_exprs = _aggregate_product_counts(
        fact,
        [START, "ssar_config_id"],
        lambda p: f"lower({status_column(p)}) = '{COMPLETED}'",
    )
    # Whether the row is its ID's first occurrence in each grouping set, indexed by `grouping_id`.
    first_seen_conditions = (
        "year(config_seen) IS DISTINCT FROM year(start_day)",
        "year(id_seen) IS DISTINCT FROM year(start_day)",
        "config_seen IS NULL",
        "id_seen IS NULL",
    )
    first_seen_mask = " + ".join(
        f"IF({cond}, {1 << level}, 0)"
        for level, cond in enumerate(first_seen_conditions)
    )
    id_count_exprs = {
        f"ids_{scope}": f"count_if({rows_sql} > 0)"
        for scope, (rows_sql, _) in _scope_count_exprs().items()
    }
    scope_counts = (
        with_previous_seen_days(grouped_counts)
        .groupBy(
            "ssar_config_id",
            *aliased_exprs(start_year="year(start_day)", first_in=first_seen_mask),
        )
        .agg(*aliased_exprs(**sum_exprs, **id_count_exprs))
        .select("*", _explode_scopes(ids="ids_{}".format))
        .where("scope_rows > 0")
    )
    grouping_sets = (
        [START_YEAR, "ssar_config_id"],
        [START_YEAR],
        ["ssar_config_id"],
        [],
    )
    cube = scope_counts.groupingSets(
        [["scope", *keys] for keys in grouping_sets], "scope", *grouping_sets[0]
    ).agg(
        *aliased_exprs(
            level="int(grouping_id())",
            fact_rows="sum(scope_rows)",
            completed_rows="sum(hits)",
            observations="sum(ids * getbit(first_in, int(grouping_id())))",
        )
    )
    return cube.selectExpr(
        "2 * level + int(scope = 'ALL') AS rolled_up",
        *grouping_sets[0],
        "IF(scope IN ('ALL', 'AUDIT'), NULL, scope) AS product_name",
        "fact_rows",
        "completed_rows",
        "observations",
    )


def load_check(fact: Fact) -> DataFrame:
    """Compute post-load metrics for `ALL` rows, each product and the `AUDIT` rows.

    The `ALL` row is returned even for an empty fact table. Its `last_start` is the next high-water mark.
    """
    grouped_counts, sum_exprs = _aggregate_product_counts(
        fact, [START], lambda _: "has_polygon"
    )
    return (
        grouped_counts.groupBy("observation_id")
        .agg(
            *aliased_exprs(
                **sum_exprs, first_start=f"min({START})", last_start=f"max({START})"
            )
        )
        .select(_explode_scopes(), "first_start", "last_start")
        .where("scope_rows > 0")
        .unionByName(fact.spark.sql("SELECT 'ALL' AS scope"), allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            *aliased_exprs(
                fact_rows="zeroifnull(sum(scope_rows))",
                observations="count(scope_rows)",
                polygon_rows="zeroifnull(sum(hits))",
                first_start="min(first_start)",
                last_start="max(last_start)",
            )
        )
    )
