"""The command line: load a warehouse, query it, and run the ready-made and streaming jobs.

The first rows are printed as JSON lines. With `--output`, all are written as Parquet.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from swathmart.operators.search import FILTERS, InvalidSearch
from swathmart.plans import archive, load
from swathmart.plans.dashboard import Dashboard
from swathmart.plans.lease import AlreadyRunning
from swathmart.plans.load import LoadFailed, LoadOptions, Mode, Warehouse
from swathmart.plans.sql_gateway import TIMEOUT_SECONDS, Answer
from swathmart.plans.views import VIEWS, refresh_views
from swathmart.queries.registry import JOBS
from swathmart.session import get_session
from swathmart.sources.exports import to_json_lines
from swathmart.sources.jdbc import JdbcSource
from swathmart.sources.store import NotPublished
from swathmart.sources.tables import FolderSource
from swathmart.streaming.registry import STREAMS
from swathmart.streaming.runner import Pace

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


class CommandFailed(RuntimeError):
    """A command can't do what it was asked to."""


def _build_load_options(args: Namespace, mode: Mode = Mode.FULL) -> LoadOptions:
    return LoadOptions(
        mode, args.observation_table, args.scene_table, args.session_table
    )


def _create_dashboard(spark: SparkSession, args: Namespace) -> Dashboard:
    return Dashboard(
        Warehouse(spark, args.target), getattr(args, "timeout", TIMEOUT_SECONDS)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Stage the sources, publish the fact and refresh its rollups."""
    jdbc = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    database = partial(JdbcSource, split_by=dict(args.split_by))
    sources = {
        name: (
            database(at, jdbc.get(name, {}))
            if at.startswith("jdbc:")
            else FolderSource(at)
        )
        for name, at in args.source
    }
    report = load.run_load(
        Warehouse(spark, args.target), sources, _build_load_options(args, args.mode)
    )
    print(json.dumps(report._asdict() | {"fact": report.fact._asdict()}, default=str))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload one span of starts from the staged tables."""
    warehouse = Warehouse(spark, args.target)
    months = load.run_backfill(
        warehouse, args.since, args.before, _build_load_options(args)
    )
    print(json.dumps({"rewritten_months": months}))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move the years before a given one to the archive."""
    warehouse = Warehouse(spark, args.target)
    with warehouse.exclusive():
        if years := archive.archive_years(
            warehouse.mart, warehouse.archive, args.before_year
        ):
            refresh_views(warehouse.mart)
    print(json.dumps({"archived_years": years}))


def _status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how the latest load went."""
    return Warehouse(spark, args.target).status()


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one page of a search."""
    page = _create_dashboard(spark, args).search(dict(args.filters), args.page)
    log.info(
        "page %d of %d, %d rows in all", page.number, page.total_pages, page.total_rows
    )
    return page.rows


def _summary(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show a search's summary counts, or export them as CSV."""
    dashboard = _create_dashboard(spark, args)
    if not args.csv:
        return dashboard.summary(dict(args.filters))
    print(dashboard.export_summary(args.csv, dict(args.filters)))
    return None


def _outcomes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Chart level-0 and product outcomes per period."""
    return _create_dashboard(spark, args).outcome_chart(args.period)


def _volumes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Chart fact rows per period."""
    return _create_dashboard(spark, args).volume_chart(args.period)


def _map(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one footprint per observation of a search."""
    return _create_dashboard(spark, args).polygons(dict(args.filters))


def _view(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored summary view."""
    return _create_dashboard(spark, args).view(args.name)


def _print_query_result(answer: Answer) -> None:
    log.info("statement: %s", answer.sql)
    if answer.reason:
        raise CommandFailed(f"{answer.outcome}: {answer.reason}")
    for row in answer.rows:
        print(row)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only statement over the fact and the chart cache."""
    _print_query_result(_create_dashboard(spark, args).sql(args.statement))


def _ask(spark: SparkSession, args: Namespace) -> None:
    """Have a language model write the statement for a question, and run it."""
    _print_query_result(
        _create_dashboard(spark, args).ask(
            args.question, pkgutil.resolve_name(args.model)
        )
    )


def _job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job over a folder of source tables."""
    return JOBS[args.name](spark, args.data_dir)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job until it has caught up, or with --every until it is stopped."""
    job = STREAMS[args.name]
    if (len(args.inbox), len(args.table)) != (len(job.inboxes), len(job.tables)):
        raise CommandFailed(
            f"{args.name} takes the inboxes {job.inboxes}, the tables {job.tables}"
        )
    tables = [spark.read.parquet(path) for path in args.table]
    pace = Pace(args.every, args.max_files)
    job.module.start(
        spark, *args.inbox, args.target, *tables, pace=pace
    ).awaitTermination()
    return job.module.read(spark, args.target)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("swathmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, on_target: bool = True, **options: object) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, **options
        )
        command.set_defaults(run=run)
        if on_target:
            command.add_argument("target", help="the folder of the warehouse or stream")
        command.add_argument("--output", help="a new folder to write the rows to")
        command.add_argument(
            "--limit", type=int, default=1000, help="the most rows to print"
        )
        command.add_argument(
            "--conf",
            type=_assignment,
            action="append",
            default=[],
            help="a Spark setting",
        )
        return command

    loading, backfilling = add(_load), add(_backfill)
    loading.add_argument(
        "--source",
        type=_assignment,
        action="append",
        required=True,
        help="NAME=FOLDER or NAME=JDBC_URL; its tables are staged as <table>_<NAME>",
    )
    loading.add_argument(
        "--jdbc-options", type=Path, help="a JSON file of options per source"
    )
    loading.add_argument(
        "--split-by",
        type=_assignment,
        action="append",
        default=[],
        help="TABLE=COLUMN, to read a database table without an integer key in parallel",
    )
    loading.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.MERGE)
    backfilling.add_argument("since", type=date.fromisoformat)
    backfilling.add_argument("before", type=date.fromisoformat)
    for command in (loading, backfilling):
        command.add_argument(
            "--observation-table", default=LoadOptions.observation_table
        )
        command.add_argument("--scene-table", default=LoadOptions.scene_table)
        command.add_argument(
            "--session-table", help="staged links to fill sess_id from"
        )
    add(_archive).add_argument("before_year", type=int)
    add(_status)

    searching, summing = add(_search), add(_summary)
    searching.add_argument("--page", type=int, default=1)
    summing.add_argument("--csv", metavar="FOLDER")
    for command in (searching, summing, add(_map)):
        filters = f"NAME=VALUE, for any of {', '.join(FILTERS)}"
        command.add_argument("filters", type=_assignment, nargs="*", help=filters)
    add(_outcomes).add_argument("--period", default="till_now")
    add(_volumes).add_argument("--period", default="monthly")
    add(_view).add_argument("name", choices=VIEWS)

    running, asking = add(_sql), add(_ask)
    running.add_argument("statement")
    asking.add_argument("question")
    asking.add_argument(
        "--model", required=True, help="MODULE:FUNCTION, from prompt to reply"
    )
    for command in (running, asking):
        command.add_argument(
            "--timeout", type=float, default=TIMEOUT_SECONDS, metavar="SECONDS"
        )

    jobs = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    listing = {"epilog": "\n".join(["jobs:", *jobs])}
    job = add(
        _job, False, formatter_class=argparse.RawDescriptionHelpFormatter, **listing
    )
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument(
        "data_dir", help="a folder with one <table>.parquet per source table"
    )

    stream = add(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", action="append", required=True, help="where files arrive"
    )
    stream.add_argument(
        "--table", action="append", default=[], help="a static Parquet table"
    )
    stream.add_argument("--every", metavar="INTERVAL", help="such as '1 minute'")
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swathmart").setLevel(logging.INFO)
    # A bad statement is reported in one line; this logger would add its whole plan and stack.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    try:
        rows = args.run(get_session(dict(args.conf)), args)
    except (
        AlreadyRunning,
        CommandFailed,
        InvalidSearch,
        LoadFailed,
        NotPublished,
    ) as error:
        print(f"swathmart: {error}", file=sys.stderr)
        return 1
    if rows is not None and args.output:
        rows.write.parquet(args.output)
    elif rows is not None:
        lines = to_json_lines(rows).take(args.limit + 1)
        for row in lines[: args.limit]:
            print(row.json_line)
        if len(lines) > args.limit:
            log.warning(
                "there are more than %d rows; --output writes them all", args.limit
            )
    return 0
