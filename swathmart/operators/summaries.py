"""Outcome aggregations for the dashboard: overall, per period, per session and per unit.

Level-0 metrics count fact rows. Product ("dpgs") metrics count units (observation, track, frame).
A unit succeeds if the maximum lowercased status of each core product is `completed`. The
dashboard's `observation_count` also counts units, and `rc_count` counts distinct (unit, radar
configuration) pairs.

The aggregations build on `Fact.unit_totals`, which has one row per catalogue row. Only the few IDs
with multiple spellings in the catalogue have duplicate rows, so per-ID window partitions are tiny.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.outcomes import outcome_mask, succeeded
from swathmart.functions.times import PERIODS, day_of, explode_periods
from swathmart.model import (
    COMPLETED,
    CORE_PRODUCTS,
    NOT_COMPLETED,
    START,
    status_column,
)
from swathmart.operators.fact import Fact
from swathmart.operators.joins import salted_join

# Observation columns that `build_outcome_charts` and `summarize` require in `Fact.unit_totals`.
CHART_INPUTS = (START, "ssar_config_id", "l0_status")
SUMMARY_INPUTS = ("ssar_config_id", "l0_status", "sess_id", "datatake_id")

# Summary counts that default to 0 on empty input. The level-0 counts stay null.
ZERO_IF_EMPTY = [
    "observation_count",
    "session_count",
    "datatake_count",
    "rc_count",
    "dpgs_success_count",
    "dpgs_failed_count",
]

ORBIT_CYCLE_DAYS = 12

_L0_COUNT_AGGS = {
    "l0_success_count": f"sum(IF(lower(l0_status) = '{COMPLETED}', fact_rows, 0))",
    "l0_failed_count": f"sum(IF(lower(l0_status) = '{NOT_COMPLETED}', fact_rows, 0))",
}
_L0_SUM_AGGS = {name: f"sum({name})" for name in _L0_COUNT_AGGS}


def with_previous_seen_days(totals_df: DataFrame) -> DataFrame:
    """Add `start_day` and its lagged values, `id_seen` and `config_seen`.

    `id_seen` is the day of the previous row with the same observation ID, if any. `config_seen`
    also requires the same radar configuration. A row is the first for its ID in a period if and
    only if `id_seen` is not in that period, so distinct counts for any period reduce to sums.
    """
    id_window = Window.partitionBy("observation_id").orderBy("start_day")
    config_window = Window.partitionBy("observation_id", "ssar_config_id").orderBy(
        "start_day"
    )
    return (
        totals_df.withColumn("start_day", day_of(START))
        .withColumn("id_seen", F.lag("start_day").over(id_window))
        .withColumn("config_seen", F.lag("start_day").over(config_window))
    )


def build_outcome_charts(totals_df: DataFrame, periods: Iterable[str]) -> DataFrame:
    """Aggregate unit totals by `period_type` and `label`. Requires the `CHART_INPUTS` columns."""
    daily_totals = with_previous_seen_days(totals_df).groupBy(
        "start_day", "id_seen", "config_seen"
    )
    daily_totals = daily_totals.agg(
        *aliased_exprs(
            **_L0_COUNT_AGGS,
            units="sum(units)",
            succeeded_units="sum(succeeded_units)",
            configured_units="sum(nvl2(ssar_config_id, units, 0))",
        )
    )
    labels = explode_periods(
        periods, label="start_day", id_in="id_seen", config_in="config_seen"
    )
    return (
        daily_totals.select("*", labels)
        .groupBy("period_type", "label")
        .agg(
            *aliased_exprs(
                **_L0_SUM_AGGS,
                dpgs_success_count="sum(IF(id_in = label, 0, succeeded_units))",
                dpgs_failed_count="sum(IF(id_in = label, 0, units - succeeded_units))",
                rc_count="sum(IF(config_in = label, 0, configured_units))",
                observation_count="sum(IF(id_in = label, 0, units))",
            )
        )
    )


def period_charts(fact: Fact, periods: Sequence[str] = PERIODS) -> DataFrame:
    """Build the outcome charts for `fact`. Unknown period types fall back to `till_now`."""
    valid_periods = dict.fromkeys(
        period if period in PERIODS else "till_now" for period in periods
    )
    return build_outcome_charts(fact.unit_totals(*CHART_INPUTS), valid_periods)


def mark_repeated_ids(totals_df: DataFrame) -> DataFrame:
    """Add `repeated_id`: the observation ID if it is duplicated, otherwise null."""
    is_duplicate = "count(*) OVER (PARTITION BY observation_id) > 1"
    return totals_df.withColumn(
        "repeated_id", F.expr(f"IF({is_duplicate}, observation_id, NULL)")
    )


def summarize(totals_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the eight summary counts, grouped by `keys`, in a single pass over unit totals.

    Requires `repeated_id` and the `SUMMARY_INPUTS` columns. Rows that share a `repeated_id` carry
    the same unit counts, which are counted only once. All other rows are summed before any shuffle.
    """
    deduped_unit_aggs = {
        name: f"IF(repeated_id IS NULL, sum({name}), max({name}))"
        for name in ("units", "succeeded_units")
    }
    outcome_aggs = {
        name: f"IF(grouping(repeated_id) = 0, {agg_expr}, NULL)"
        for name, agg_expr in (deduped_unit_aggs | _L0_COUNT_AGGS).items()
    }
    grouping_sets = [["repeated_id", "ssar_config_id"], ["sess_id"], ["datatake_id"]]
    grouped_df = totals_df.groupingSets(
        [[*keys, *columns] for columns in grouping_sets],
        *keys,
        *(name for columns in grouping_sets for name in columns),
    ).agg(*aliased_exprs(**outcome_aggs))
    per_id_df = grouped_df.groupBy(*keys, "repeated_id").agg(
        *aliased_exprs(
            **deduped_unit_aggs,
            **_L0_SUM_AGGS,
            sessions="count(sess_id)",
            datatakes="count(datatake_id)",
            configured_units="sum(nvl2(ssar_config_id, units, 0))",
        )
    )
    summary_aggs = aliased_exprs(
        observation_count="sum(units)",
        session_count="sum(sessions)",
        datatake_count="sum(datatakes)",
        rc_count="sum(configured_units)",
        **_L0_SUM_AGGS,
        dpgs_success_count="sum(succeeded_units)",
        dpgs_failed_count="sum(units - succeeded_units)",
    )
    return per_id_df.groupBy(*keys).agg(*summary_aggs).fillna(0, ZERO_IF_EMPTY)


def compute_summary_counts(fact: Fact) -> DataFrame:
    """Return a single row with the eight counts shown above the search results."""
    return summarize(mark_repeated_ids(fact.unit_totals(*SUMMARY_INPUTS)))


def unit_statuses(fact: Fact) -> DataFrame:
    """Return one row per unit, with a status column per core product and a `succeeded` flag."""
    status_aggs = {
        name: f"max(lower({name}))" for name in map(status_column, CORE_PRODUCTS)
    }
    units_df = (
        fact.scene_rows()
        .groupBy("observation_id", "track", "frame")
        .agg(*aliased_exprs(**status_aggs))
    )
    return units_df.withColumn("succeeded", succeeded(outcome_mask()))


def summarize_sessions(fact: Fact, links_df: DataFrame) -> DataFrame:
    """Aggregate observations per downlink session, using the output of `session_links`.

    An observation linked to multiple sessions is counted in full for each.
    """
    is_first = F.expr(
        f"row_number() OVER (PARTITION BY observation_id ORDER BY {START}) = 1"
    )
    totals_df = fact.unit_totals(START, "datatake_id").withColumn("is_first", is_first)
    joined_df = salted_join(
        links_df.distinct(),
        totals_df,
        ["observation_id"],
        spread_by=["sess_id"],
        sample_from=links_df,
    )
    return joined_df.groupBy("sess_id").agg(
        *aliased_exprs(
            observations="count_if(is_first)",
            datatakes="count(DISTINCT datatake_id)",
            units="sum(IF(is_first, units, 0))",
            succeeded_units="sum(IF(is_first, succeeded_units, 0))",
            first_start=f"min({START})",
            last_start=f"max({START})",
        )
    )


def daily_completion_trend(fact: Fact) -> DataFrame:
    """Return daily unit and success counts, rolling orbit-cycle totals and the cumulative backlog.

    The unpartitioned windows process one row per calendar day, regardless of the fact table size.
    """
    daily_df = (
        fact.unit_totals(START)
        .groupBy(day_of(START).alias("start_day"), "observation_id")
        .agg(*aliased_exprs(units="max(units)", succeeded="max(succeeded_units)"))
        .groupBy("start_day")
        .agg(*aliased_exprs(units="sum(units)", succeeded="sum(succeeded)"))
    )
    cumulative_window = Window.orderBy(F.unix_date("start_day"))
    cycle_window = cumulative_window.rangeBetween(1 - ORBIT_CYCLE_DAYS, 0)
    cycle_units = F.sum("units").over(cycle_window)
    cycle_succeeded = F.sum("succeeded").over(cycle_window)
    return daily_df.withColumns(
        {
            "units_12d": cycle_units,
            "succeeded_12d": cycle_succeeded,
            "success_rate_12d": cycle_succeeded / cycle_units,
            "open_total": F.expr("sum(units - succeeded)").over(cumulative_window),
        }
    )
