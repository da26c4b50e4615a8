"""Read-only execution of untrusted ad-hoc SQL against an allowlist of tables.

Each statement goes through four safeguards. Its text must satisfy `operators.sql_rules`. It is
analyzed in an isolated session that can't read files by path, call Java methods or substitute
variables. Its analyzed plan may read only the exposed tables, which catches what the text rules
miss, such as comma joins and quoted identifiers. Finally, resource limits apply: no Cartesian
products, a maximum row size, and a timeout.

The dialect is Spark SQL, plus four PostgreSQL constructs: double-quoted identifiers, the
`public.` schema, `::text`, and `to_char` with date templates such as `YYYY-MM`.
"""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from swathmart.operators import sql_rules
from swathmart.plans.parallel import run_in_parallel
from swathmart.sources.exports import to_json_lines
from swathmart.sources.tables import create_small_dataframe

MAX_ROWS = 500
MAX_ROW_BYTES = 64 << 10
TIMEOUT_SECONDS = 130.0

_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
_INHERITED_SETTINGS = (
    "spark.sql.session.timeZone",
    "spark.sql.shuffle.partitions",
    "spark.sql.autoBroadcastJoinThreshold",
)
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# Calls that expose input files or the current user. Some are keywords, which can't be unregistered.
_SENSITIVE_CALL_PATTERN = re.compile(r"\b(input_file_\w+|(current_|session_)?user)\(\)")

# PostgreSQL date template fields, mapped to their zero-padded width and `date_part` field.
_TEMPLATE_FIELDS = {
    "IYYY": (4, "YEAROFWEEK"),
    "YYYY": (4, "YEAR"),
    "IW": (2, "WEEK"),
    "MM": (2, "MONTH"),
    "DD": (2, "DAY"),
    "HH24": (2, "HOUR"),
    "MI": (2, "MINUTE"),
    "SS": (2, "SECOND"),
}

# Logical plan leaf nodes that read no stored data.
_SAFE_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "CTERelationRef",
}

# Matches a string literal (preserved), a `::text` cast (`::string` in Spark), or a table's schema
# qualifier (removed, since temp views have none).
_POSTGRES_SYNTAX_PATTERN = re.compile(
    r"(?P<literal>'(?:[^'\\]|\\.)*')|(?P<cast>::\s*text\b)"
    rf"|\b{sql_rules.SCHEMA}\.(?=(?:{'|'.join(sql_rules.ALLOWED_TABLES)})\b)",
    re.IGNORECASE | re.DOTALL,
)

# Catalyst extractors that match joins the planner can execute on join keys.
_EQUI_JOIN_EXTRACTORS = ("ExtractEquiJoinKeys", "ExtractSingleColumnNullAwareAntiJoin")


class Answer(NamedTuple):
    """A statement's result: `ok` with rows as JSON objects, or `refused`/`error` with a reason."""

    outcome: str
    sql: str
    rows: list[str]
    reason: str | None = None


class _NotAllowedError(Exception):
    pass


class SqlGateway:
    """Runs statements against the tables that `open_tables` opens in a restricted session.

    A statement returns at most `max_rows` rows of up to `MAX_ROW_BYTES` each, and is cancelled
    after `timeout_seconds`. A task detects cancellation only when it next reads input; on a
    cluster, `spark.task.reaper.killTimeout` handles unresponsive tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
        max_rows: int = MAX_ROWS,
        timeout_seconds: float = TIMEOUT_SECONDS,
    ):
        self._session = _create_restricted_session(spark)
        self._max_rows = max_rows
        self._timeout_seconds = timeout_seconds
        self.tables = dict(open_tables(self._session))
        for name, table in self.tables.items():
            table.createTempView(name)

    def run(self, text: str | None) -> Answer:
        """Clean, validate and run one statement. Invalid SQL returns a reason and doesn't raise."""
        return self.run_all([text])[0]

    def run_all(self, statements: Iterable[str | None]) -> list[Answer]:
        """Run statements concurrently and independently, and return results in input order."""
        statements_df = create_small_dataframe(
            self._session, enumerate(statements), "number int, raw_sql string"
        )
        audited_df = sql_rules.audit_sql(statements_df).select(
            "number", "clean_sql", "verdict", "detail"
        )
        audits = [tuple(row)[1:] for row in sorted(audited_df.collect())]
        answers = run_in_parallel(
            self._session, set(audits), lambda found: self._answer(*found)
        )
        return [answers[audit] for audit in audits]

    def _answer(self, sql: str, verdict: str, detail: str | None) -> Answer:
        if verdict != sql_rules.ACCEPTED:
            return Answer(
                "refused", sql, [], ": ".join(filter(None, (verdict, detail)))
            )
        try:
            result = self._session.sql(
                _POSTGRES_SYNTAX_PATTERN.sub(_to_spark_syntax, sql)
            )
            self._check_reach(result._jdf.queryExecution().analyzed())
            self._check_joins(result._jdf.queryExecution().optimizedPlan())
            size_check_expr = (
                f"IF(octet_length(json_line) <= {MAX_ROW_BYTES}, json_line,"
                f" raise_error('a row is larger than {MAX_ROW_BYTES} bytes')) AS json_line"
            )
            with _time_limit(self._session, self._timeout_seconds):
                rows = (
                    to_json_lines(result)
                    .selectExpr(size_check_expr)
                    .take(self._max_rows)
                )
        except (PySparkException, Py4JJavaError, _NotAllowedError) as error:
            return Answer("error", sql, [], _summarize_error(error))
        return Answer("ok", sql, [row.json_line for row in rows])

    def _check_reach(self, plan: JavaObject) -> None:
        node_name = plan.nodeName()
        if node_name == "View":
            name = plan.desc().identifier().unquotedString()
            if not (plan.isTempView() and name in self.tables):
                raise _NotAllowedError(f"the view {name} is out of reach")
            return
        is_leaf = plan.children().isEmpty()
        if node_name == "ScriptTransformation" or (
            is_leaf and node_name not in _SAFE_LEAF_NODES
        ):
            raise _NotAllowedError(
                f"a statement may only read {' and '.join(self.tables)}"
            )
        if call := _SENSITIVE_CALL_PATTERN.search(plan.expressions().mkString(" ")):
            raise _NotAllowedError(f"{call[0]} is not available")
        for child in _iter_child_plans(plan):
            self._check_reach(child)

    def _check_joins(self, plan: JavaObject) -> None:
        if plan.nodeName() == "Join":
            planning = self._session._jvm.org.apache.spark.sql.catalyst.planning
            has_join_key = any(
                getattr(planning, name).unapply(plan).isDefined()
                for name in _EQUI_JOIN_EXTRACTORS
            )
            row_bounds = (side.maxRows() for side in (plan.left(), plan.right()))
            if not (
                has_join_key
                or any(bound.isDefined() and bound.get() <= 1 for bound in row_bounds)
            ):
                raise _NotAllowedError(
                    "a join needs an equality, unless one side is a single row"
                )
        for child in _iter_child_plans(plan):
            self._check_joins(child)


def _iter_child_plans(plan: JavaObject) -> Iterator[JavaObject]:
    for plans in (plan.children(), plan.subqueries()):
        yield from map(plans.apply, range(plans.size()))


def _to_spark_syntax(found: re.Match) -> str:
    return found["literal"] or ("::string" if found["cast"] else "")


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


@contextmanager
def _time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """On timeout, cancel the block's running Spark jobs and any that it submits afterwards."""
    context = spark.sparkContext
    tag = uuid4().hex
    done = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        while not done.wait(wait_seconds):
            context.cancelJobsWithTag(tag)
            wait_seconds = 1

    context.addJobTag(tag)
    threading.Thread(
        target=cancel_on_timeout, name="sql-time-limit", daemon=True
    ).start()
    try:
        yield
    finally:
        done.set()
        context.removeJobTag(tag)


def _create_restricted_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    inherited_settings = {name: spark.conf.get(name) for name in _INHERITED_SETTINGS}
    for name, value in (inherited_settings | _SETTINGS).items():
        session.conf.set(name, value)

    # SQL has no statement that drops a built-in function. This affects the new session only.
    registry = session._jsparkSession.sessionState().functionRegistry()
    identifier = getattr(spark._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier")
    for name in (*_REFLECTION_FUNCTIONS, "to_char"):
        registry.dropFunction(identifier(name))
    session.sql(_to_char_definition())
    return session


def _to_char_definition() -> str:
    """Return DDL for a case-insensitive `to_char` that rejects fields not in `_TEMPLATE_FIELDS`."""
    format_expr = "upper(template)"
    for field, (digits, part) in _TEMPLATE_FIELDS.items():
        format_expr = f"replace({format_expr}, '{field}', lpad(int(date_part('{part}', at)), {digits}, '0'))"
    return f"""
        CREATE TEMPORARY FUNCTION to_char(at TIMESTAMP_NTZ, template STRING) RETURNS STRING
        RETURN IF(
            regexp_replace(upper(template), '{"|".join(_TEMPLATE_FIELDS)}', '') RLIKE '[A-Z]',
            raise_error('to_char knows only {", ".join(_TEMPLATE_FIELDS)}'),
            {format_expr}
        )
    """
