"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swathmart.queries import (
    aggregates,
    assistant,
    audits,
    dashboard,
    loads,
    maps,
    production,
)

Job = Callable[[SparkSession, str], DataFrame]


def _needs_only_a_data_folder(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


JOBS: dict[str, Job] = {
    name: job
    for module in (loads, aggregates, dashboard, maps, production, audits, assistant)
    for name, job in inspect.getmembers(module, _needs_only_a_data_folder)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
