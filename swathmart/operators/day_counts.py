"""Fact row counts by start day, radar configuration and level-0 status.

This aggregate grows with the date range rather than the data volume. It is stored with every
version of the fact table and answers count-only queries without scanning the table.
"""

from collections.abc import Mapping
from datetime import date, time
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.model import START
from swathmart.operators.fact import Fact
from swathmart.operators.search import FILTERS, apply_parsed_search

_GROUP_BY_COLUMNS = ("ssar_config_id", "l0_status")


def count_days(fact: Fact) -> DataFrame:
    """Aggregate `fact_rows` and `last_start` by `start_day`, configuration and status."""
    grouped = fact.tally(START, *_GROUP_BY_COLUMNS).groupBy(
        *aliased_exprs(start_day=f"date({START})"), *_GROUP_BY_COLUMNS
    )
    return grouped.agg(
        *aliased_exprs(fact_rows="sum(fact_rows)", last_start=f"max({START})")
    )


def rows_per_day(counts: DataFrame) -> dict[date, int]:
    """Compute the equivalent of `Fact.rows_per_day` from rows of `count_days`."""
    return dict(counts.groupBy("start_day").sum("fact_rows").collect())


def count_matches_per_day(
    fact: Fact, counts: DataFrame, search: Mapping[str, Any]
) -> dict[date, int]:
    """Count rows matching a parsed search per day, reading `fact` only if `counts` is too coarse."""
    if any(FILTERS[name].column not in (START, *_GROUP_BY_COLUMNS) for name in search):
        return apply_parsed_search(fact, search).rows_per_day()
    partial_day_counts = {}
    for name, value in search.items():
        column = FILTERS[name].column
        predicate = FILTERS[name].test
        if column != START:
            counts = counts.where(predicate(F.col(column), F.lit(value)))
        elif value.time() == time.min:
            counts = counts.where(F.col("start_day") >= value.date())
        else:
            counts = counts.where(F.col("start_day") > value.date())
            partial_day_counts = (
                apply_parsed_search(fact, search).on_days([value.date()]).rows_per_day()
            )
    return partial_day_counts | rows_per_day(counts)
