"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return conn.sql(sql).to_arrow_table()


def _count_rows_by_value(table: pa.Table, columns: list[str]) -> Counter:
    def normalize_values(column: pa.ChunkedArray) -> list:
        values = column.to_pylist()
        if pa.types.is_floating(column.type):
            return [value and round(float(f"{value:.10g}"), 9) for value in values]
        return values

    return Counter(
        zip(*(normalize_values(table[name]) for name in columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, including duplicate counts, ignoring order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_counts, expected_counts = (
        _count_rows_by_value(table, actual.column_names) for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not (
        unexpected or missing
    ), f"{actual.column_names}\n{unexpected=}\n{missing=}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including filter and schema details."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def get_plan_lines(df: DataFrame, prefix: str) -> list[str]:
    return [
        line for line in get_physical_plan(df).splitlines() if line.startswith(prefix)
    ]
