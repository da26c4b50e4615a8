"""Helpers for writing wide projections and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if downstream filters reference them.

    Spark inlines a regular column's expression into every filter on it. A generator prevents this.
    """
    return rows.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )
