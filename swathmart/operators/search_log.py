"""Batch evaluation of a table of logged searches in one job.

A log has `request_id`, one string column per filter, and `page_no`. Searches are deduplicated,
expanded to the start months they can match, and joined to the fact table on month. The number of
fact table scans is therefore independent of the number of searches.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.times import day_of, month_number
from swathmart.model import END, PAGE_SIZE, START
from swathmart.operators.fact import Fact, count_units
from swathmart.operators.joins import lookup_join
from swathmart.operators.ordered import (
    window_before_current_row,
    top_n_per_key,
    select_rows_by_position,
)
from swathmart.operators.paging import (
    CURSOR_COLUMNS,
    MAX_SKIPPED_ROWS,
    search_sort_keys,
)
from swathmart.operators.search import (
    FILTERS,
    OBSERVATION_FILTERS,
    SCENE_FILTERS,
    with_parsed_search,
)
from swathmart.operators.summaries import (
    SUMMARY_INPUTS,
    ZERO_IF_EMPTY,
    mark_repeated_ids,
    summarize,
)
from swathmart.sources.scratch import materialize

_FILTER_COLUMNS = [
    spec.column for spec in FILTERS.values() if spec.column != "observation_id"
]
_PATTERN_FILTERS = [name for name, spec in FILTERS.items() if spec.test is F.like]
_PAGE_COLUMNS = (*CURSOR_COLUMNS, "product_workorder_id", "product_status")
_SCENE_KEY = ("observation_id", "track", "frame", "scene_no")


class SearchLog:
    """A parsed and deduplicated search log, prepared for evaluation against one fact table."""

    def __init__(self, fact: Fact, requests: DataFrame):
        self._fact = fact
        parsed = with_parsed_search(requests).selectExpr(
            "request_id",
            "greatest(bigint(page_no), 1) AS page",
            "IF(invalid = '', search, NULL) AS search",
        )
        parsed = materialize(parsed, "searches")
        distinct_searches = (
            parsed.dropna()
            .groupBy("search")
            .agg(*aliased_exprs(search_id="min(request_id)"))
        )
        self._requests = parsed.join(distinct_searches, "search", "left")
        self._by_month = materialize(
            self._file_by_month(distinct_searches), "searches-by-month"
        )

    def counts(self, size: int = PAGE_SIZE) -> DataFrame:
        """Return a `valid` flag per request, with `total_rows` and `total_pages` for valid ones."""
        match_counts = (
            self._matching_tally()
            .groupBy("search_id")
            .agg(*aliased_exprs(found="sum(fact_rows)"))
        )
        return self._requests.join(match_counts, "search_id", "left").select(
            "request_id",
            *aliased_exprs(
                valid="search_id IS NOT NULL",
                total_rows="nvl2(search_id, zeroifnull(found), NULL)",
                total_pages=f"nvl2(search_id, greatest((found + {size - 1}) div {size}, 1), NULL)",
            ),
        )

    def summaries(self) -> DataFrame:
        """Return the dashboard summary for each valid request.

        Searches without scene filters match whole observations, so they use pre-aggregated totals.
        Only searches with scene filters need unit counts recomputed from the matching scenes.
        """
        has_scene_filter = F.expr(
            " OR ".join(f"wanted_{name} IS NOT NULL" for name in SCENE_FILTERS)
        )
        totals = mark_repeated_ids(self._fact.unit_totals(START, END, *SUMMARY_INPUTS))
        observation_totals = _join_matching_searches(
            totals,
            self._by_month.where(~has_scene_filter),
            ["observation_id"],
            OBSERVATION_FILTERS,
        )
        scenes_with_track = self._fact.where("track", F.isnotnull).scene_rows()
        recomputed_totals = count_units(
            _join_matching_searches(
                scenes_with_track, self._by_month.where(has_scene_filter), _SCENE_KEY
            ),
            ["search_id", "observation_id", *SUMMARY_INPUTS],
        ).withColumnRenamed("observation_id", "repeated_id")
        summaries = summarize(
            recomputed_totals.unionByName(
                observation_totals.select(*recomputed_totals.columns)
            ),
            ["search_id"],
        )
        valid_requests = self._requests.select("search_id", "request_id").dropna()
        return (
            valid_requests.join(summaries, "search_id", "left")
            .drop("search_id")
            .fillna(0, ZERO_IF_EMPTY)
        )

    def pages(self, size: int = PAGE_SIZE) -> DataFrame:
        """Return the requested page for each valid request, with row numbers in `row_no`.

        Cumulative daily counts determine which days a page spans, so only those days are sorted.
        """
        later_days_window = window_before_current_row(
            ["search_id"], [F.desc("start_day")]
        )
        daily_counts = (
            self._matching_tally()
            .groupBy("search_id", day_of(START).alias("start_day"))
            .agg(*aliased_exprs(fact_rows="sum(fact_rows)"))
            .withColumn(
                "after", F.zeroifnull(F.sum("fact_rows").over(later_days_window))
            )
        )
        offset = F.expr(f"(page - 1) * {size} - after")
        page_days = (
            self._requests.select("search_id", "search", "page")
            .distinct()
            .join(daily_counts, "search_id")
            .where((offset < F.col("fact_rows")) & (offset + size > 0))
            .select("search_id", "page", "start_day", "after", *_filter_value_columns())
        )
        page_days = materialize(page_days, "page-days")
        start_days, max_offset = page_days.agg(
            F.collect_set("start_day"), F.zeroifnull(F.max(offset))
        ).first()

        partition_keys = ["search_id", "page", "after"]
        sort_keys = search_sort_keys(_PAGE_COLUMNS)
        rows = (
            self._fact.on_days(start_days).rows().withColumn("start_day", day_of(START))
        )
        rows = lookup_join(
            rows, page_days, ["start_day"], spread_by=[*_PAGE_COLUMNS, "scene_no"]
        )
        rows = rows.where(_matches_filters(FILTERS)).select(
            *partition_keys, *_PAGE_COLUMNS
        )
        if max_offset > MAX_SKIPPED_ROWS:
            rows = select_rows_by_position(
                rows, sort_keys, offset + 1, offset + size, partition_keys
            )
        else:
            rows = top_n_per_key(rows, sort_keys, max_offset + size, partition_keys)
            rows = rows.where(F.col("position").between(offset + 1, offset + size))
        return self._requests.join(rows, ["search_id", "page"]).selectExpr(
            "request_id", "after + position AS row_no", *_PAGE_COLUMNS
        )

    def _matching_tally(self) -> DataFrame:
        spread_by = [
            "observation_id",
            *(spec.column for spec in SCENE_FILTERS.values()),
        ]
        return _join_matching_searches(
            self._fact.tally(*_FILTER_COLUMNS), self._by_month, spread_by
        )

    def _file_by_month(self, searches: DataFrame) -> DataFrame:
        """Expand each search to one row per fact table month that its time filters can match."""
        months = self._fact.tally(START, END).groupBy(
            month_number(START).alias("month")
        )
        months = months.agg(
            *aliased_exprs(last_start=f"max({START})", first_end=f"min({END})")
        )
        month_bounds = months.agg(F.collect_list(F.struct(*months.columns))).scalar()
        return (
            searches.withColumn("calendar", month_bounds)
            .select("*", F.inline("calendar"))
            .where("search.cmd_start IS NULL OR last_start >= search.cmd_start")
            .where("search.cmd_end IS NULL OR first_end <= search.cmd_end")
            .select("search_id", "month", *_filter_value_columns())
        )


def _join_matching_searches(
    rows: DataFrame,
    searches_by_month: DataFrame,
    spread_by: Sequence[str],
    filter_names: Iterable[str] = FILTERS,
) -> DataFrame:
    rows_with_month = rows.withColumn("month", month_number(START))
    return lookup_join(
        rows_with_month, searches_by_month, ["month"], spread_by=spread_by
    ).where(_matches_filters(filter_names))


def _filter_value_columns() -> list[Column]:
    """Flatten `search` into one column per filter, plus each pattern's literal prefix and suffix."""
    exprs = {f"wanted_{name}": f"search.{name}" for name in FILTERS}
    for name in _PATTERN_FILTERS:
        exprs[f"{name}_prefix"] = rf"regexp_extract(search.{name}, r'\A[^%_\\]*', 0)"
        exprs[f"{name}_suffix"] = rf"regexp_extract(search.{name}, r'[^%_\\]*\z', 0)"
        exprs[f"{name}_has_one_run"] = rf"search.{name} RLIKE r'\A[^%_\\]*%[^%_\\]*\z'"
    return aliased_exprs(**exprs)


def _matches_filters(filter_names: Iterable[str]) -> Column:
    """Combine the named filters into one predicate, using the columns from `_filter_value_columns`."""
    predicates = []
    for name in filter_names:
        spec = FILTERS[name]
        filter_value = F.expr(f"wanted_{name}")
        predicate = (
            _matches_pattern(name)
            if name in _PATTERN_FILTERS
            else spec.test(F.expr(spec.column), filter_value)
        )
        predicates.append(F.isnull(filter_value) | predicate)
    return reduce(and_, predicates)


def _matches_pattern(name: str) -> Column:
    """Build a `LIKE` predicate that short-circuits on prefix and suffix checks where possible.

    Spark recompiles non-literal patterns for every row, which is slow.
    """
    column = FILTERS[name].column
    pattern = f"wanted_{name}"
    return F.expr(f"""
        CASE
            WHEN NOT (startswith({column}, {name}_prefix) AND endswith({column}, {name}_suffix))
                THEN false
            WHEN {name}_has_one_run THEN octet_length({column}) >= octet_length({pattern}) - 1
            WHEN {name}_prefix = {pattern} THEN {column} = {pattern}
            ELSE {column} LIKE {pattern}
        END
    """)
