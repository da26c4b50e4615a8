"""Query assistant jobs: run untrusted SQL and analyze the request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swathmart.model import CACHE_TABLE, FACT_TABLE
from swathmart.operators import sql_rules
from swathmart.operators.rollups import rc_cache
from swathmart.plans.sql_gateway import SqlGateway
from swathmart.queries.inputs import read_source_fact
from swathmart.sources.scratch import create_scratch_folder
from swathmart.sources.store import Store
from swathmart.sources.tables import read_table, create_small_dataframe

_ANSWER_SCHEMA = (
    "statement_no int, row_no int, outcome string, row_json string, reason string"
)


def _gateway(spark: SparkSession, data_dir: str) -> SqlGateway:
    folder = create_scratch_folder(spark, "cache")

    def open_tables(session: SparkSession) -> dict[str, DataFrame]:
        fact = read_source_fact(session, data_dir)
        cache = Store(session, folder).replace(CACHE_TABLE, rc_cache(fact))
        return {FACT_TABLE: fact.rows(), CACHE_TABLE: cache}

    return SqlGateway(spark, open_tables)


def run_statements(
    spark: SparkSession, data_dir: str, statements: Sequence[str]
) -> DataFrame:
    """Run ad-hoc statements read-only, and return their rows as JSON objects, up to the row limit.

    A refused or failed statement produces a single row, numbered 0, with the reason.
    """
    rows = []
    for statement_no, answer in enumerate(
        _gateway(spark, data_dir).run_all(statements), 1
    ):
        numbered_rows = [(0, None)] if answer.reason else enumerate(answer.rows, 1)
        rows += [
            (statement_no, row_no, answer.outcome, row, answer.reason)
            for row_no, row in numbered_rows
        ]
    return create_small_dataframe(spark, rows, _ANSWER_SCHEMA)


def frequent_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each question was asked, and the assistant's most frequent SQL response.

    That response is validated against the read-only rules. No logged SQL is executed.
    """
    return sql_rules.build_question_report(read_table(spark, data_dir, "sql_request"))
