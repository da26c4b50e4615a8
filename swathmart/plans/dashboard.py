"""Monitoring dashboard queries, served from a single published version."""

from datetime import date
from functools import cached_property, lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swathmart.model import CACHE_TABLE, FACT_TABLE, PAGE_SIZE
from swathmart.operators import day_counts, footprints, paging, rollups, summaries
from swathmart.operators.search import (
    Filters,
    apply_search,
    apply_parsed_search,
    parse_search,
)
from swathmart.plans.assistant import Assistant, LanguageModel
from swathmart.plans.fact_table import read_daily_counts, read_fact
from swathmart.plans.load import Warehouse
from swathmart.plans.sql_gateway import TIMEOUT_SECONDS, Answer, SqlGateway
from swathmart.sources.exports import export_summary_csv
from swathmart.sources.store import Store

# Maximum number of searches whose match counts are cached for pagination.
_SEARCH_CACHE_SIZE = 256


class Dashboard:
    """Serves consistent snapshot reads from the version that was live when it was created.

    Create a new instance to pick up a later load. See `operators.search` for supported `filters`.
    """

    def __init__(
        self, warehouse: Warehouse, sql_timeout_seconds: float = TIMEOUT_SECONDS
    ):
        self._sql_timeout_seconds = sql_timeout_seconds
        self._warehouse = warehouse
        self._version = warehouse.mart.live()
        self.fact = read_fact(self._version)
        self._days = read_daily_counts(self._version)
        self._matches = lru_cache(_SEARCH_CACHE_SIZE)(self._count_matches)

    def search(
        self, filters: Filters | None = None, page: int = 1, size: int = PAGE_SIZE
    ) -> paging.Page:
        """Return one page of matching rows, with the total row and page counts."""
        criteria = parse_search(filters)
        filtered_fact = apply_parsed_search(self.fact, criteria)
        return paging.get_page_by_number(
            filtered_fact, page, size, self._matches(**criteria)
        )

    def search_after(
        self,
        cursor: paging.Cursor,
        filters: Filters | None = None,
        size: int = PAGE_SIZE,
    ) -> DataFrame:
        """Return the next page of matching rows after `cursor`."""
        criteria = parse_search(filters)
        return paging.get_page_after_cursor(
            apply_parsed_search(self.fact, criteria),
            cursor,
            size,
            self._matches(**criteria),
        )

    def summary(self, filters: Filters | None = None) -> DataFrame:
        """Return the eight summary counts for a search."""
        return summaries.compute_summary_counts(apply_search(self.fact, filters))

    def export_summary(self, folder: str, filters: Filters | None = None) -> str:
        """Write a search's summary as a CSV file and return its path."""
        return export_summary_csv(self.summary(filters), folder)

    def outcome_chart(self, period: str = "till_now") -> DataFrame:
        """Return level-0 and product outcome counts per period, sorted by label."""
        return _sort_by_label(
            summaries.period_charts(self.fact, [period]).drop("period_type")
        )

    def volume_chart(self, period: str = "monthly") -> DataFrame:
        """Return fact row counts per period, sorted by label, using the cache when available."""
        return _sort_by_label(self._volumes.answer(period))

    def polygons(self, filters: Filters | None = None) -> DataFrame:
        """Return one footprint per matching observation."""
        return footprints.map_polygons(apply_search(self.fact, filters))

    def view(self, name: str) -> DataFrame:
        """Read one of the materialized views in `plans.views.VIEWS`."""
        return self._version.read(name)

    def sql(self, query: str) -> Answer:
        """Run an untrusted SQL query against the fact and cache tables."""
        return self.gateway.run(query)

    def ask(self, question: str, model: LanguageModel) -> Answer:
        """Generate SQL for a question with a language model and run it."""
        return Assistant(self.gateway, model).ask(question)

    @cached_property
    def gateway(self) -> SqlGateway:
        """The gateway for ad-hoc SQL over this version."""
        timeout = self._sql_timeout_seconds
        return SqlGateway(
            self._warehouse.spark, self._open_tables, timeout_seconds=timeout
        )

    @cached_property
    def _volumes(self) -> rollups.VolumeChart:
        cache_df = (
            self._version.read(CACHE_TABLE) if CACHE_TABLE in self._version else None
        )
        return rollups.VolumeChart(self.fact, cache_df)

    def _count_matches(self, **criteria: Any) -> dict[date, int]:
        return day_counts.count_matches_per_day(self.fact, self._days, criteria)

    def _open_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        version = Store(spark, self._version.root).version(self._version.number)
        cache_tables = (
            {CACHE_TABLE: version.read(CACHE_TABLE)} if CACHE_TABLE in version else {}
        )
        return {FACT_TABLE: read_fact(version).rows(), **cache_tables}


def _sort_by_label(chart_df: DataFrame) -> DataFrame:
    """Sort by label in one partition. At most one row per day is too few for a distributed sort."""
    return chart_df.coalesce(1).sortWithinPartitions("label")
