"""Jobs that build, store and serve aggregates of the fact table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.model import CACHE_TABLE
from swathmart.operators import rollups, sketches
from swathmart.plans import fact_table, views
from swathmart.plans.views import Dump
from swathmart.queries.inputs import (
    CATALOGUE,
    PREVIOUS_CATALOGUE,
    get_mart_store,
    read_source_fact,
    tables,
)
from swathmart.sources.tables import read_table

_PARTIAL_CACHE = f"{CACHE_TABLE}_partial"


def _refresh_view(
    spark: SparkSession, data_dir: str, view: str, target: str | None
) -> DataFrame:
    return get_mart_store(spark, target).replace(
        view, views.VIEWS[view](read_source_fact(spark, data_dir))
    )


def rc_cache_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the chart cache: fact row counts by month, ISO week and year per configuration."""
    observations, scenes = tables(spark, data_dir, CATALOGUE, "scene")
    return views.rebuild_cache(
        get_mart_store(spark, target), Dump(CATALOGUE, observations), scenes
    )


def rc_cache_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the cache to the current dump, and return old and new counts per key.

    A missing cache is first seeded from the previous dump. A cache that a load built from its
    fact table is rejected and left unchanged.
    """
    store = get_mart_store(spark, target)
    scenes = read_table(spark, data_dir, "scene")
    previous, current = (
        Dump(name, read_table(spark, data_dir, name))
        for name in (PREVIOUS_CATALOGUE, CATALOGUE)
    )
    if CACHE_TABLE not in store.live():
        views.rebuild_cache(store, previous, scenes)
    old_df = store.read(CACHE_TABLE).withColumnRenamed("count", "old_count")
    new_df = views.update_cache_incrementally(store, previous, current, scenes)
    combined_df = old_df.unionByName(
        new_df.withColumnRenamed("count", "new_count"), allowMissingColumns=True
    )
    return combined_df.groupBy(*rollups.CACHE_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("old_count", "new_count"))
    )


def rc_stats(
    spark: SparkSession,
    data_dir: str,
    requested: Sequence[str] = ("monthly", "weekly", "yearly", "hourly"),
    cached: Sequence[str] = ("monthly", "weekly"),
    target: str | None = None,
) -> DataFrame:
    """Cache some period types, then serve the volume chart, using the fact table on a miss."""
    fact = read_source_fact(spark, data_dir)
    cache = get_mart_store(spark, target).replace(
        _PARTIAL_CACHE, rollups.rc_cache(fact, cached)
    )
    chart = rollups.VolumeChart(fact, cache)
    chart_dfs = (
        chart.answer(period).select(F.lit(period).alias("requested"), "*")
        for period in requested
    )
    return reduce(DataFrame.unionByName, chart_dfs)


def mv_summary_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the materialized one-row summary of the whole fact table."""
    return _refresh_view(spark, data_dir, "mv_summary_counts", target)


def mv_product_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the materialized summary of the fact table by product and status."""
    return _refresh_view(spark, data_dir, "mv_product_status", target)


def mv_cycle_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the materialized summary of the fact table by orbit cycle."""
    return _refresh_view(spark, data_dir, "mv_cycle_summary", target)


def fact_column_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table together with its column statistics, and return the statistics."""
    with get_mart_store(spark, target).publish() as draft:
        fact_table.write_fact(draft, read_source_fact(spark, data_dir))
        stats = sketches.column_stats(fact_table.read_fact(draft))
        return draft.replace(fact_table.STATS_TABLE, stats)


def fact_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact row count, observation count and time range, overall and per product."""
    return rollups.load_check(read_source_fact(spark, data_dir))


def status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product completion by year, configuration and product, with all subtotals."""
    return rollups.status_cube(read_source_fact(spark, data_dir))


def approx_period_distincts(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = ("weekly", "monthly", "yearly", "till_now"),
    target: str | None = None,
) -> DataFrame:
    """Store one sketch per start day, and merge them to estimate distinct counts per period."""
    daily_sketches = sketches.build_daily_sketches(read_source_fact(spark, data_dir))
    stored_sketches = get_mart_store(spark, target).replace(
        "daily_sketches", daily_sketches
    )
    return sketches.estimate_period_distincts(stored_sketches, periods)
