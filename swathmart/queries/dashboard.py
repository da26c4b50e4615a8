"""Jobs that serve the dashboard's searches, summaries and charts.

See `operators.search` for the supported `filters`; pass `{}` to disable filtering.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.functions.times import PERIODS, day_of
from swathmart.model import COMPLETED, PAGE_SIZE, START
from swathmart.operators import paging, summaries
from swathmart.operators.fact import session_links
from swathmart.operators.paging import Cursor
from swathmart.operators.search import apply_search, filter_sessions
from swathmart.operators.search_log import SearchLog
from swathmart.plans.dashboard import Dashboard
from swathmart.plans.load import FactInputs, LoadOptions, transform
from swathmart.queries import inputs
from swathmart.queries.inputs import (
    STANDING_OBSERVATION,
    resolve_target_folder,
    read_source_fact,
)
from swathmart.sources import exports
from swathmart.sources.tables import read_table

# Default search parameters for the jobs below.
COMPLETED_ORDER_FILTERS = {
    "cmd_start": "2025-01-01T00:00",
    "cmd_end": "2026-06-30T23:59",
    "l0_status": COMPLETED,
    "wo_id": "MW2*",
}
SINCE_2025_FILTERS = {"cmd_start": "2025-01-01", "cmd_end": "2026-06-30T00:00"}
STANDING_OBSERVATION_CURSOR = Cursor(
    datetime(2025, 3, 10, 4, 12, 30), STANDING_OBSERVATION, "ROFF", 90, 1000
)

SCENE_EXPORT_COLUMNS = (
    "id",
    "observation_id",
    "track",
    "frame",
    "parsed_at",
    "scene_start_time",
    "scene_center_lat",
    "scene_center_lon",
    "producerslc_error_msg",
)


def search_page(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, str] = COMPLETED_ORDER_FILTERS,
    page: int = 3,
) -> DataFrame:
    """Return one sorted page of the filtered fact table, with total row and page counts."""
    result_page = paging.get_page_by_number(
        apply_search(read_source_fact(spark, data_dir), filters), page
    )
    totals = {
        "total_rows": result_page.total_rows,
        "total_pages": result_page.total_pages,
    }
    return result_page.rows.withColumns(
        {name: F.lit(n).cast("long") for name, n in totals.items()}
    )


def search_keyset_page(
    spark: SparkSession,
    data_dir: str,
    cursor: Cursor = STANDING_OBSERVATION_CURSOR,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch the search page after a cursor, at any offset, using keyset pagination."""
    fact = read_source_fact(spark, data_dir)
    # Each observation has at least one row, so catalogue counts are enough to prune days.
    min_rows_by_day = dict(fact.catalogue.groupBy(day_of(START)).count().collect())
    return paging.get_page_after_cursor(fact, cursor, size, min_rows_by_day)


def search_page_index(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """List the starting position of every page of the sorted, unfiltered fact table."""
    return paging.page_index(read_source_fact(spark, data_dir), size)


def adhoc_rifg_completed(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """List the latest interferogram (RIFG) rows whose level-0 processing is completed."""
    completed = apply_search(
        read_source_fact(spark, data_dir), {"l0_status": COMPLETED}
    )
    return paging.get_latest_product_rows(completed, "RIFG", limit)


def summary_counts(
    spark: SparkSession, data_dir: str, filters: Mapping[str, str] = SINCE_2025_FILTERS
) -> DataFrame:
    """Compute the eight summary counts for a search."""
    return summaries.compute_summary_counts(
        apply_search(read_source_fact(spark, data_dir), filters)
    )


def summary_csv_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the unfiltered summary as a CSV file, and return the file's lines."""
    summary = summaries.compute_summary_counts(read_source_fact(spark, data_dir))
    path = exports.export_summary_csv(summary, resolve_target_folder(spark, target))
    return exports.read_numbered_lines(spark, path)


def scene_json_export(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SCENE_EXPORT_COLUMNS,
    target: str | None = None,
) -> DataFrame:
    """Export all scenes as JSON Lines, and return each line with its field values."""
    scenes = read_table(spark, data_dir, "scene").select(*columns)
    return exports.export_json_lines(
        scenes, f"{resolve_target_folder(spark, target)}/scenes"
    )


def period_charts(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Aggregate level-0 and product outcomes for all time and by day, ISO week, month and year."""
    return summaries.period_charts(read_source_fact(spark, data_dir), periods)


def unit_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the core product statuses into columns for each observation, track and frame."""
    return summaries.unit_statuses(read_source_fact(spark, data_dir))


def daily_completion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion per day and over the trailing orbit cycle, plus a running open count."""
    return summaries.daily_completion_trend(read_source_fact(spark, data_dir))


def fact_session_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the fact table's session column from the session-observation bridge table."""
    links = read_table(spark, data_dir, "session_observation")
    return read_source_fact(spark, data_dir).with_sessions(links).rows()


def session_summary(
    spark: SparkSession, data_dir: str, session: str = " 2025*"
) -> DataFrame:
    """Summarize the data downlinked in each session that matches a pattern."""
    links = session_links(read_table(spark, data_dir, "session_observation"))
    matching_links = filter_sessions(links, session)
    return summaries.summarize_sessions(
        read_source_fact(spark, data_dir), matching_links
    )


def session_search_summary(
    spark: SparkSession,
    data_dir: str,
    session: str = "2025*",
    target: str | None = None,
) -> DataFrame:
    """Publish the fact table with its sessions, then query it to summarize a session search."""
    warehouse = inputs.get_warehouse(spark, target)
    sources = inputs.tables(
        spark, data_dir, inputs.CATALOGUE, "scene", "session_observation"
    )
    transform(warehouse, FactInputs(*sources), LoadOptions(with_cache=False, views={}))
    return Dashboard(warehouse).summary({"session_id": session})


def _read_search_log(spark: SparkSession, data_dir: str) -> SearchLog:
    return SearchLog(
        read_source_fact(spark, data_dir), read_table(spark, data_dir, "search_request")
    )


def search_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching rows and pages of every logged search, and flag the invalid ones."""
    return _read_search_log(spark, data_dir).counts()


def search_request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the summary of every logged search."""
    return _read_search_log(spark, data_dir).summaries()


def search_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the requested result page of every logged search."""
    return _read_search_log(spark, data_dir).pages()
