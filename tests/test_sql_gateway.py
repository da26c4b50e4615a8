"""Tests for the gateway that runs untrusted SQL. All statements and model responses are synthetic."""

import pytest

from swathmart.model import CACHE_TABLE, FACT_TABLE
from swathmart.plans.assistant import Assistant
from swathmart.plans.sql_gateway import SqlGateway
from swathmart.queries.assistant import frequent_question_answers
from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_parquet_tables


def open_tables(session):
    fact_df = session.range(600).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2024-12-30 13:04:05.9' + make_dt_interval(int(id % 3)) AS start",
    )
    return {
        FACT_TABLE: fact_df,
        CACHE_TABLE: session.sql("SELECT 1.50 AS count, NULL AS rc_id"),
    }


@pytest.fixture(scope="module")
def gateway(spark):
    return SqlGateway(spark, open_tables)


def test_returns_ordered_json_rows_up_to_row_limit(gateway):
    result = gateway.run(
        '```sql\nSELECT "id" FROM Public.analytic_table ORDER BY id DESC;\n```'
    )
    assert result.rows == [f'{{"id":{n}}}' for n in range(599, 99, -1)]


def test_preserves_values_and_string_literals(gateway):
    result = gateway.run(
        "SELECT *, 'public.rc_cache ${env:HOME}' AS count FROM rc_cache"
    )
    assert result.rows == [
        '{"count":1.5,"rc_id":null,"count":"public.rc_cache ${env:HOME}"}'
    ]


def test_supports_postgres_date_format_patterns(gateway):
    monthly_result, iso_week_result, unsupported_result = gateway.run_all(
        [
            "SELECT TO_CHAR(start, 'YYYY-MM') AS m, count(*) AS n FROM analytic_table"
            " GROUP BY m ORDER BY m",
            "SELECT to_char(start, 'IYYY-iw dd HH24:MI:SS') t FROM analytic_table WHERE id = 0",
            "SELECT to_char(start, 'Mon YYYY') FROM analytic_table",
        ]
    )
    assert monthly_result.rows == ['{"m":"2024-12","n":400}', '{"m":"2025-01","n":200}']
    assert iso_week_result.rows == ['{"t":"2025-01 30 13:04:05"}']
    assert "to_char knows only" in unsupported_result.reason


def test_rejected_statements_report_reason_without_aborting_batch(gateway):
    expected_reasons = {
        None: "empty",
        "DELETE FROM rc_cache": "not_select",
        "SELECT 1; DROP TABLE rc_cache; INSERT INTO x": "blocked_word: insert",
        "SELECT * FROM scene JOIN Raw.Runs": "bad_table: raw.runs,scene",
        "SELECT 'CANNOT_ANSWER'": "cannot_answer",
        "SELECT 1 AS last_update": None,
    }
    assert [result.reason for result in gateway.run_all(expected_reasons)] == list(
        expected_reasons.values()
    )


def test_only_exposed_tables_are_accessible(spark, gateway, tmp_path):
    spark.range(1).createOrReplaceTempView("private_view")
    spark.range(1).createOrReplaceGlobalTempView("shared_view")
    spark.range(1).write.saveAsTable("stored_table", path=str(tmp_path / "table"))
    unsafe_queries = [
        "SELECT * FROM rc_cache, private_view",
        "SELECT * FROM rc_cache, global_temp.shared_view",
        'SELECT * FROM "stored_table"',
        "SELECT (SELECT max(id) FROM `stored_table`)",
        "SELECT * FROM rc_cache, IDENTIFIER('stored' || '_table')",
        "SELECT * FROM (WITH t AS (TABLE stored_table) TABLE t)",
        f"SELECT * FROM rc_cache, parquet.`{tmp_path}/table`",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT java_method('java.lang.System', 'getenv', 'HOME')",
        f"SELECT TRANSFORM(count) USING 'touch {tmp_path}/ran' FROM rc_cache",
        "SELECT 1; SET spark.sql.runSQLOnFiles = true",
    ]
    try:
        outcomes = [result.outcome for result in gateway.run_all(unsafe_queries)]
    finally:
        spark.sql("DROP TABLE stored_table")
    assert dict(zip(unsafe_queries, outcomes, strict=True)) == dict.fromkeys(
        unsafe_queries, "error"
    )
    assert not (tmp_path / "ran").exists()
    assert spark.sql("SELECT reflect('java.lang.Math', 'abs', -1)").first()[0] == "1"


def test_expensive_and_introspection_queries_return_error_with_reason(gateway):
    expected_reasons = {
        "SELECT count(*) FROM analytic_table a, analytic_table b": "equality",
        "SELECT count(*) FROM analytic_table a JOIN analytic_table b ON a.id < b.id": "equality",
        "SELECT (SELECT max(a.id * b.id) FROM analytic_table a, analytic_table b)": "equality",
        "SELECT collect_list(repeat(string(start), 9)) FROM analytic_table": "larger than",
        "SELECT input_file_name() FROM analytic_table": "not available",
        "SELECT id FROM analytic_table WHERE current_user = 'root'": "not available",
        "SELECT upper(user())": "not available",
    }
    for reason, result in zip(
        expected_reasons.values(), gateway.run_all(expected_reasons), strict=True
    ):
        assert (result.outcome, reason in result.reason) == ("error", True), result


def test_allows_equi_joins_and_single_row_joins(gateway):
    expected_counts = {
        "a JOIN analytic_table b USING (id)": 600,
        "a, (SELECT max(id) AS top FROM analytic_table) WHERE id < top": 599,
        "WHERE id NOT IN (SELECT nullif(id + 1, 0) FROM analytic_table)": 1,
        "WHERE id::TEXT LIKE '59_'": 10,
    }
    results = gateway.run_all(
        f"SELECT count(*) AS n FROM analytic_table {clause}"
        for clause in expected_counts
    )
    assert [result.rows for result in results] == [
        [f'{{"n":{n}}}'] for n in expected_counts.values()
    ]


def test_runtime_failure_is_returned_as_error_result(gateway):
    result = gateway.run("SELECT 1 / (id - 5) FROM analytic_table")
    assert (result.outcome, "DIVIDE_BY_ZERO" in result.reason) == ("error", True)


def test_query_is_cancelled_on_timeout(spark):
    timeout_gateway = SqlGateway(
        spark, lambda session: {FACT_TABLE: session.range(10**13)}, timeout_seconds=1
    )
    result = timeout_gateway.run("SELECT max(hash(id)) FROM analytic_table")
    assert (result.outcome, "cancelled" in result.reason) == ("error", True)


def test_prompt_includes_schema_and_generated_sql_is_validated(gateway):
    prompts = []
    responses = ["SELECT count(*) AS n FROM analytic_table", "DROP TABLE rc_cache"]

    def fake_model(prompt):
        prompts.append(prompt)
        return responses.pop(0)

    assistant = Assistant(gateway, fake_model)
    assert assistant.ask("How many {rows}?").rows == ['{"n":600}']
    assert assistant.ask("Tidy up").outcome == "refused"
    assert "Table analytic_table(id bigint, start timestamp_ntz)" in prompts[0]
    assert "How many {rows}?" in prompts[0]


def test_reports_most_frequent_response_for_every_question(spark, tmp_path):
    count_sql = "SELECT count(*) AS n FROM analytic_table"
    request_log = [
        ("Rows?", count_sql),
        ("Rows?", f"```{count_sql}```"),
        ("Rows?", "?"),
        ("Runs?", "no"),
    ]
    request_log += [(f"Topic {n}?", "SELECT * FROM scene") for n in range(10, 60)]
    requests = [
        {
            "request_id": n,
            "asked_at": "2025-01-01",
            "question": question,
            "raw_sql": response,
        }
        for n, (question, response) in enumerate(request_log)
    ]
    report_df = frequent_question_answers(
        spark, write_parquet_tables(tmp_path, sql_request=requests)
    )

    assert collect_sorted_rows(report_df) == [
        ("Rows?", 3, count_sql, "ok", None),
        ("Runs?", 1, "no", "not_select", None),
        *(
            (f"Topic {n}?", 1, "SELECT * FROM scene", "bad_table", "scene")
            for n in range(10, 60)
        ),
    ]
