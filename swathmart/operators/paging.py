"""Paginate the fact table in search order: start descending, then id, product, track and frame.

Start time is the leading sort key, so a page covers a short time range. Each operator first finds
that range from row counts, then builds full rows only within it.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swathmart.functions.times import timestamp_literal
from swathmart.model import END, PAGE_SIZE, PRODUCTS, START, presence_column
from swathmart.operators.fact import Fact
from swathmart.operators.ordered import (
    select_rows_by_position,
    running_sum,
    split_into_ranges,
    window_through_current_row,
)
from swathmart.sources.scratch import Scratch

CURSOR_COLUMNS = (START, "observation_id", "product_name", "track", "frame")

# Output columns that follow the observation id.
_DISPLAY_COLUMNS = (
    "ssar_config_id",
    "sess_id",
    "datatake_id",
    START,
    END,
    "dump_orbit",
    "track",
    "frame",
    "l0_status",
    "masterwork_order_id",
    "cycle_no",
    "scene_no",
    "crid_id",
    "wkt_polygon",
    "product_workorder_id",
    "product_name",
    "product_status",
)

# Sort on every displayed column so that no row is repeated or skipped between pages.
_ORDER_COLUMNS = tuple(
    dict.fromkeys((*CURSOR_COLUMNS, "product_workorder_id", *_DISPLAY_COLUMNS))
)

# Maximum offset for a top-k query. Larger offsets fall back to a distributed sort.
MAX_SKIPPED_ROWS = 10_000

_PAGES_PER_BATCH = 10_000


class Page(NamedTuple):
    """One page of search results, with the total row and page counts."""

    rows: DataFrame
    number: int
    total_rows: int
    total_pages: int


class Cursor(NamedTuple):
    """A keyset pagination cursor, usually the sort key of the last row returned."""

    start: datetime
    observation_id: str
    product_name: str | None
    track: int | None
    frame: int | None


def search_sort_keys(columns: Sequence[str]) -> list[Column]:
    """Return sort keys for `columns`: start descending, the others ascending, nulls last."""
    return [
        F.desc(name) if name == START else F.asc_nulls_last(name) for name in columns
    ]


def get_page_by_number(
    fact: Fact,
    page: int = 1,
    size: int = PAGE_SIZE,
    per_day: Mapping[date, int] | None = None,
) -> Page:
    """Return a page by its 1-based number. Numbers below 1 return the first page.

    Pass a precomputed `fact.rows_per_day()` as `per_day` to read only the days the page covers.
    """
    page = max(page, 1)
    offset = (page - 1) * size
    total_rows, rows_before, days = 0, 0, []
    for day, row_count in _get_daily_counts_desc(fact, per_day):
        if total_rows + row_count <= offset:
            rows_before += row_count
        elif total_rows < offset + size:
            days.append(day)
        total_rows += row_count

    rows = _slice(fact.on_days(days).rows(), offset - rows_before if days else 0, size)
    return Page(
        _select_display_columns(rows, offset),
        page,
        total_rows,
        max(1, -(-total_rows // size)),
    )


def get_page_after_cursor(
    fact: Fact,
    cursor: Cursor,
    size: int = PAGE_SIZE,
    per_day: Mapping[date, int] | None = None,
) -> DataFrame:
    """Return the `size` rows after the cursor. The cost is independent of the cursor's offset.

    `per_day` works as in `get_page_by_number`, but lower bounds on the counts are sufficient.
    """
    days, older_row_count = [cursor.start.date()], 0
    for day, row_count in _get_daily_counts_desc(fact, per_day):
        if day < days[0] and older_row_count < size:
            days.append(day)
            older_row_count += row_count
    return _select_display_columns(
        _slice(fact.on_days(days).rows().where(_is_after_cursor(cursor)), 0, size), 0
    )


def _get_daily_counts_desc(
    fact: Fact, per_day: Mapping[date, int] | None
) -> list[tuple[date, int]]:
    return sorted(
        (fact.rows_per_day() if per_day is None else per_day).items(), reverse=True
    )


def _is_after_cursor(cursor: Cursor) -> Column:
    is_after = F.lit(False)
    for name, value in reversed(list(zip(CURSOR_COLUMNS[1:], cursor[1:], strict=True))):
        column = F.col(name)
        is_after &= column.eqNullSafe(value)
        if value is not None:
            is_after |= column.isNull() | (column > value)
    start = timestamp_literal(cursor.start)
    return (F.col(START) < start) | ((F.col(START) == start) & is_after)


def _slice(rows: DataFrame, offset: int, size: int) -> DataFrame:
    """Skip `offset` rows in search order and return the next `size`, with a 1-based `position`."""
    sort_keys = search_sort_keys(_ORDER_COLUMNS)
    rows = rows.select(*_ORDER_COLUMNS)
    if offset > MAX_SKIPPED_ROWS:
        with Scratch(rows.sparkSession) as scratch:
            selected = select_rows_by_position(
                rows,
                sort_keys,
                F.lit(offset + 1),
                F.lit(offset + size),
                store=scratch.table,
            )
            page = rows.sparkSession.createDataFrame(
                selected.toArrow(), selected.schema
            )
        return page.withColumn("position", F.col("position") - offset)
    # The limit produces a single partition, so the generated ids are consecutive from zero.
    top_rows = (
        rows.orderBy(*sort_keys)
        .offset(offset)
        .limit(size)
        .sortWithinPartitions(*sort_keys)
    )
    return top_rows.withColumn("position", F.expr("monotonically_increasing_id() + 1"))


def _select_display_columns(rows: DataFrame, offset: int) -> DataFrame:
    row_no = f"bigint(position) + {offset} AS row_no"
    return rows.selectExpr(row_no, "observation_id AS refobs_id", *_DISPLAY_COLUMNS)


def get_latest_product_rows(fact: Fact, product: str, limit: int) -> DataFrame:
    """Return the id, product, level-0 status and start of a product's latest `limit` rows.

    An observation's rows are identical in these columns, so they are counted and then replicated.
    """
    if product not in PRODUCTS:
        raise ValueError(f"{product!r} is not a product")
    sort_keys = search_sort_keys((START, "observation_id", "l0_status"))
    counts = fact.tally(
        START, "l0_status", copies=f"count_if({presence_column(product)})"
    )
    latest = counts.where(F.col("copies") > 0).orderBy(*sort_keys).limit(limit)
    product_names = F.array_repeat(
        F.lit(product), F.least("copies", F.lit(limit)).cast("int")
    )
    rows = latest.select(
        "observation_id",
        F.explode(product_names).alias("product_name"),
        "l0_status",
        START,
    )
    return rows.orderBy(*sort_keys).limit(limit)


def page_index(fact: Fact, size: int = PAGE_SIZE) -> DataFrame:
    """Return the cursor columns of each page's first row, for random access to any page.

    Sorts units (observation, track, frame) instead of fact rows, which are eight times as many.
    In search order, an observation lists its units once per product and then its audit rows, so a
    row's offset can be derived from its unit's offset.
    """
    units, total_rows = _compute_unit_offsets(fact)
    product_count = len(PRODUCTS)
    has_track = F.col("track").isNotNull()
    product_names = F.when(has_track, F.lit(sorted(PRODUCTS)))
    row_ranges = units.select(
        "*", F.posexplode_outer(product_names).alias("product_no", "product_name")
    )

    offset_in_observation = F.expr(
        f"(product_no * product_rows + after - observation_after) div {product_count}"
    )
    offset = F.when(
        has_track, F.col("observation_after") + offset_in_observation
    ).otherwise(F.col("after"))
    length = F.when(has_track, F.expr(f"fact_rows div {product_count}")).otherwise(
        F.col("fact_rows")
    )
    row_ranges = row_ranges.select(
        *CURSOR_COLUMNS, offset.alias("after"), length.alias("length")
    )

    first_page = F.expr(f"(after + {size - 1}) div {size} + 1")
    last_page = F.expr(f"(after + length - 1) div {size} + 1")
    # A heavily duplicated unit spans many pages, so generate the page numbers in batches.
    batch_starts = F.explode(F.sequence(first_page, last_page, F.lit(_PAGES_PER_BATCH)))
    batch_start = F.col("batch")
    page_numbers = F.explode(
        F.sequence(batch_start, F.least(batch_start + _PAGES_PER_BATCH - 1, last_page))
    )
    pages = (
        row_ranges.where(first_page <= last_page)
        .withColumn("batch", batch_starts)
        .repartition(batch_start)
        .select(page_numbers.alias("page_no"), *CURSOR_COLUMNS)
    )
    remaining_rows = total_rows - (F.col("page_no") - 1) * size
    return pages.withColumn(
        "rows_on_page", F.least(remaining_rows, F.lit(size)).cast("int")
    )


def _compute_unit_offsets(fact: Fact) -> tuple[DataFrame, Column]:
    """Return the units with their offsets in search order, and the fact table's row count.

    `after` counts the rows of all earlier units, `observation_after` those of all earlier
    observations, and `product_rows` those of the unit's observation that have a product. Each
    observation is split into one segment per range, so a large one is spread across many tasks.
    """
    observation_keys = [START, "observation_id"]
    segment_keys = ["range_no", *observation_keys]
    units = fact.scene_rows().groupBy(*observation_keys, "track", "frame")
    units = split_into_ranges(
        units.agg(F.sum("fact_rows").alias("fact_rows")),
        search_sort_keys((*observation_keys, "track", "frame")),
    )

    segments = units.groupBy(*segment_keys).agg(
        F.sum("fact_rows").alias("rows"),
        F.sum(F.when(F.col("track").isNotNull(), F.col("fact_rows"))).alias(
            "product_rows"
        ),
    )
    segments = running_sum(
        segments,
        {"through": F.col("rows")},
        order=search_sort_keys(observation_keys),
        block="range_no",
    )
    segment_offset = F.col("through") - F.col("rows")
    observation_window = Window.partitionBy(*observation_keys)
    segments = segments.select(
        *segment_keys,
        segment_offset.alias("piece_after"),
        F.min(segment_offset).over(observation_window).alias("observation_after"),
        F.sum("product_rows").over(observation_window).alias("product_rows"),
    )

    segment_running_total = F.sum("fact_rows").over(
        window_through_current_row(segment_keys, search_sort_keys(("track", "frame")))
    )
    unit_offset = F.col("piece_after") + segment_running_total - F.col("fact_rows")
    units_with_offsets = units.join(segments, segment_keys).withColumn(
        "after", unit_offset
    )
    return units_with_offsets, units.agg(F.sum("fact_rows")).scalar()
