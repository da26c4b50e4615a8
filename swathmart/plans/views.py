"""Refresh materialized views after a load, and maintain the chart cache between loads."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.functions.times import timestamp_literal, utc_now
from swathmart.model import CACHE_TABLE
from swathmart.operators import rollups
from swathmart.operators.changes import compute_cache_deltas
from swathmart.operators.fact import Fact, SourceFact
from swathmart.operators.sketches import column_stats
from swathmart.plans.fact_table import CACHED_DUMP, STATS_TABLE, read_fact
from swathmart.plans.parallel import run_in_parallel
from swathmart.sources.store import Store

Views = Mapping[str, Callable[[Fact], DataFrame]]

VIEWS: Views = {
    STATS_TABLE: column_stats,
    "mv_summary_counts": rollups.overall_summary,
    "mv_product_status": rollups.product_status_summary,
    "mv_cycle_summary": rollups.cycle_summary,
}

log = logging.getLogger(__name__)


class Dump(NamedTuple):
    """A uniquely named dump of the observation catalogue."""

    name: str
    observations: DataFrame


def refresh_views(mart: Store, views: Views = VIEWS) -> dict[str, str]:
    """Recompute the views from the live fact table, and return any errors by view name.

    A failed view keeps its previous rows and doesn't stop the others. Readers are never blocked.
    """
    with mart.publish() as draft:

        def refresh(name: str) -> str | None:
            try:
                draft.replace(name, views[name](read_fact(draft.base)))
            except Exception as error:
                log.warning("view %s was not refreshed: %s", name, error)
                return str(error)
            return None

        errors = run_in_parallel(mart.spark, views, refresh)
    return {name: error for name, error in errors.items() if error is not None}


def rebuild_cache(store: Store, dump: Dump, scenes: DataFrame) -> DataFrame:
    """Publish the chart cache for one dump, as the baseline for `update_cache_incrementally`."""
    with store.publish() as draft:
        draft.notes[CACHED_DUMP] = dump.name
        cache = rollups.rc_cache(SourceFact.of(dump.observations, scenes))
        return draft.replace(CACHE_TABLE, cache)


def update_cache_incrementally(
    store: Store, old: Dump, new: Dump, scenes: DataFrame
) -> DataFrame:
    """Apply the count deltas between two dumps to the stored cache.

    The dump's name is published with the cache, which makes the update idempotent.
    """
    with store.publish() as draft:
        cached_dump_name = draft.notes.get(CACHED_DUMP)
        if cached_dump_name == new.name:
            return draft.read(CACHE_TABLE)
        if cached_dump_name != old.name:
            raise ValueError(
                f"the cache holds dump {cached_dump_name!r}, not {old.name!r}"
            )
        deltas = compute_cache_deltas(old.observations, new.observations, scenes)
        merged_counts = (
            deltas.unionByName(draft.read(CACHE_TABLE).select(*deltas.columns))
            .groupBy(*rollups.CACHE_KEY)
            .agg(
                F.sum("count").alias("count"),
                timestamp_literal(utc_now()).alias("updated_at"),
            )
        )
        draft.notes[CACHED_DUMP] = new.name
        return draft.replace(CACHE_TABLE, merged_counts.where(F.col("count") != 0))
