"""Registry of streaming jobs, keyed by name."""

from types import ModuleType
from typing import NamedTuple

from swathmart.streaming import (
    catalogue_upsert,
    daily_rollup,
    fact_append,
    late_scenes,
    monthly_chart,
    overdue,
    session_links,
    sql_guard,
    work_orders,
)


class StreamSpec(NamedTuple):
    """A job module exposing `start(spark, *inboxes, target, *tables)` and `read(spark, target)`."""

    module: ModuleType
    inboxes: tuple[str, ...]
    tables: tuple[str, ...] = ()


STREAMS = {
    "catalogue_upsert": StreamSpec(catalogue_upsert, ("dumps",)),
    "daily_rollup": StreamSpec(daily_rollup, ("observations",), ("scenes",)),
    "fact_append": StreamSpec(fact_append, ("scenes",), ("observations",)),
    "late_scenes": StreamSpec(late_scenes, ("scenes",)),
    "monthly_chart": StreamSpec(monthly_chart, ("scenes",), ("observations",)),
    "overdue": StreamSpec(overdue, ("observations", "scenes")),
    "session_links": StreamSpec(session_links, ("links",)),
    "sql_guard": StreamSpec(sql_guard, ("requests",)),
    "work_orders": StreamSpec(work_orders, ("runs",)),
}
