"""End-to-end load: stage the sources, publish the fact table and rollups, and log each phase."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from swathmart.functions.times import utc_now
from swathmart.model import CACHE_TABLE, EARLIEST_START, FACT_TABLE
from swathmart.operators.fact import SourceFact
from swathmart.operators.runs import get_next_watermark, get_run_status
from swathmart.plans import fact_table
from swathmart.plans.archive import read_full_history
from swathmart.plans.fact_table import FactSize
from swathmart.plans.lease import exclusive_run
from swathmart.plans.raw_load import stage_sources
from swathmart.plans.run_log import RunLog
from swathmart.plans.views import VIEWS, Views, refresh_views
from swathmart.sources.store import Draft, Store, Version
from swathmart.sources.tables import Source

# Phase names in the run log. The transform phase is logged as `COMPLETE` if it succeeds.
RAW_LOAD = "RAW_LOAD"
TRANSFORM = "TRANSFORM"
COMPLETE = "COMPLETE"


class Mode(StrEnum):
    """Strategy for updating the fact table."""

    FULL = "full"
    """Rebuild the entire table."""
    MERGE = "merge"
    """Reload rows starting at or after the logged watermark, and retain earlier history."""
    WINDOW = "window"
    """Keep only rows starting at or after the logged watermark."""
    MODIFIED = "modified"
    """Upsert the observations that changed since the last load in this mode."""


class Warehouse:
    """The staging, mart and archive stores and the run log under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = Store(spark, f"{root}/staging")
        self.mart = Store(spark, f"{root}/mart")
        self.archive = Store(spark, f"{root}/archive")
        self.log = RunLog(spark, f"{root}/run_log")

    def status(self) -> DataFrame:
        """Return a single row with the status of the latest load."""
        return get_run_status(self.log.read())

    def create_views(self) -> None:
        """Register the currently published mart tables as temporary views in the Spark session.

        Also registers `etl_runs` and `analytic_history`, which includes the archived years.
        """
        live_version = self.mart.live()
        views = {name: live_version.read(name) for name in live_version.tables}
        views["analytic_history"] = read_full_history(live_version, self.archive)
        views["etl_runs"] = self.log.read()
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def retire(self) -> list[str]:
        """Expire versions that the last two loads don't need, including drafts from crashed runs.

        Returns the obsolete directories written by other runs, which are left in place.
        """
        # Each load publishes two mart versions: the fact table with its cache, then the views.
        return self.staging.retire(keep=2) + self.mart.retire(keep=4)

    def exclusive(self) -> AbstractContextManager[None]:
        """Hold the lease for a block. Raises `AlreadyRunning` if another load is active."""
        return exclusive_run(self.spark, f"{self.root}/leases")


class FactInputs(NamedTuple):
    """Input tables for building the fact table. Without session links, `sess_id` is null."""

    observations: DataFrame
    scenes: DataFrame
    links: DataFrame | None = None

    def fact(self, since: datetime = EARLIEST_START) -> SourceFact:
        """Build a `SourceFact` from the observations starting at or after `since`."""
        fact = SourceFact.of(self.observations, self.scenes, since)
        return fact if self.links is None else fact.with_sessions(self.links)


@dataclass(frozen=True)
class LoadOptions:
    """Load configuration: mode, input tables, validation checks, cache and views.

    Each of `checks` is called with the new version before it is published, and can abort the
    publish by raising an exception.
    """

    mode: Mode = Mode.FULL
    observation_table: str = "cop_observation_mariadb"
    scene_table: str = "scene_mariadb"
    session_table: str | None = None
    checks: Sequence[Callable[[Version], None]] = ()
    with_cache: bool = True
    views: Views = field(default_factory=lambda: VIEWS)

    def inputs(self, staging_version: Version) -> FactInputs:
        """Read the configured input tables from staging."""
        links_df = (
            staging_version.read(self.session_table) if self.session_table else None
        )
        return FactInputs(
            staging_version.read(self.observation_table),
            staging_version.read(self.scene_table),
            links_df,
        )


class LoadReport(NamedTuple):
    """Result of a successful load. `obsolete_folders` are no longer needed and may be deleted."""

    staged_rows: dict[str, int]
    fact: FactSize
    failed_views: dict[str, str]
    obsolete_folders: list[str]


class LoadFailed(RuntimeError):
    """Raised when a load phase fails.

    The failure is recorded in the run log, and readers still see the last good fact table.
    """


def run_load(
    warehouse: Warehouse,
    sources: Mapping[str, Source],
    options: LoadOptions | None = None,
) -> LoadReport:
    """Stage and transform `sources`, which is keyed by each source's staging table suffix.

    The transform phase is skipped if staging fails. All state needed from earlier loads is
    persisted, so rerunning is enough to recover from a failure or crash.
    """
    options = options or LoadOptions()
    with warehouse.exclusive():
        started = utc_now()
        with _log_phase_failure(warehouse.log, RAW_LOAD, started):
            staged_rows = stage_sources(warehouse.staging, sources)
        warehouse.log.succeeded(RAW_LOAD, started, sum(staged_rows.values()))

        with _log_phase_failure(warehouse.log, TRANSFORM, started):
            inputs = options.inputs(warehouse.staging.live())
        size, failed_views = transform(warehouse, inputs, options, started)
        obsolete_folders = warehouse.retire()
    return LoadReport(staged_rows, size, failed_views, obsolete_folders)


def run_backfill(
    warehouse: Warehouse, since: date, before: date, options: LoadOptions | None = None
) -> list[int]:
    """Backfill a start time range from the staged tables, and return the rewritten months."""
    options = options or LoadOptions()
    with warehouse.exclusive():
        fact = options.inputs(warehouse.staging.live()).fact()
        with warehouse.mart.publish() as draft:
            affected_months = fact_table.reload_time_range(draft, fact, since, before)
        if affected_months:
            refresh_views(warehouse.mart, options.views)
    return affected_months


def transform(
    warehouse: Warehouse,
    inputs: FactInputs,
    options: LoadOptions,
    started: datetime | None = None,
) -> tuple[FactSize, dict[str, str]]:
    """Publish the fact table and cache atomically, refresh the views and log the new watermark.

    This is the second load phase. Returns the fact table size and the errors of any failed views.
    """
    started = started or utc_now()
    with _log_phase_failure(warehouse.log, TRANSFORM, started):
        with warehouse.mart.publish() as draft:
            _write_fact(draft, inputs, options.mode, warehouse.log)
            if options.with_cache and CACHE_TABLE not in draft:
                fact_table.write_cache(draft)
            size = fact_table.get_fact_size(draft)
            for check in options.checks:
                check(draft)
        failed_views = refresh_views(warehouse.mart, options.views)
    warehouse.log.succeeded(
        COMPLETE, started, size.rows, mark=size.last_start or started
    )
    return size, failed_views


def _write_fact(draft: Draft, inputs: FactInputs, mode: Mode, log: RunLog) -> None:
    match mode:
        case Mode.MERGE if FACT_TABLE in draft:
            fact_table.reload_time_range(
                draft, inputs.fact(), since=get_next_watermark(log.read())
            )
        case Mode.WINDOW:
            fact_table.write_fact(
                draft, inputs.fact(since=get_next_watermark(log.read()))
            )
        case Mode.MODIFIED:
            fact_table.merge_modified(
                draft, inputs.fact(), inputs.observations, inputs.scenes
            )
        case _:
            fact_table.write_fact(draft, inputs.fact())


@contextmanager
def _log_phase_failure(log: RunLog, phase: str, started: datetime) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.failed(phase, started, str(error))
        raise LoadFailed(f"{phase} failed: {error}") from error
