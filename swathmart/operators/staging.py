"""Cleaning and type casting of source tables for the staging layer."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from swathmart.functions.text import cast_if_matches, parse_integer, quoted
from swathmart.functions.times import DATE_PATTERN, parse_time

# Sentinel that MySQL and MariaDB use for a missing date.
ZERO_DATE = "0000-00-00"

# MySQL base type to Spark type. All other types, including `time` and `json`, map to string.
SPARK_TYPES = {
    "tinyint": "smallint",
    "smallint": "smallint",
    "mediumint": "int",
    "int": "int",
    "year": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "decimal": "decimal",
    "bit": "boolean",
    "blob": "binary",
    "mediumblob": "binary",
    "longblob": "binary",
    "date": "date",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
}

_MAX_DECIMAL_DIGITS = 38


def to_spark_type(declared_type: str) -> str:
    """Map a declared source type to a Spark type, using the base name before any `(`.

    Decimals keep their precision and scale. Those exceeding Spark's maximum precision map to
    string to avoid losing digits.
    """
    base_type, _, type_args = declared_type.lower().partition("(")
    spark_type = SPARK_TYPES.get(base_type.strip(), "string")
    if spark_type == "decimal" and (
        precision_and_scale := re.findall("[0-9]+", type_args)
    ):
        is_supported = int(precision_and_scale[0]) <= _MAX_DECIMAL_DIGITS
        return f"decimal({','.join(precision_and_scale)})" if is_supported else "string"
    return spark_type


def nullify_zero_dates(df: DataFrame) -> DataFrame:
    """Replace strings that start with the zero date with null, leaving other values unchanged."""
    columns = ((quoted(name), column_type) for name, column_type in df.dtypes)
    return df.selectExpr(
        *(
            (
                f"IF(startswith({name}, '{ZERO_DATE}'), NULL, {name}) AS {name}"
                if column_type == "string"
                else name
            )
            for name, column_type in columns
        )
    )


def _strict_cast(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column without trimming, truncating or completing integer, date or timestamp strings."""
    if source_type == "string":
        if target_type in ("smallint", "int", "bigint"):
            return parse_integer(column, target_type)
        if target_type == "timestamp_ntz":
            return parse_time(column)
        if target_type == "date":
            return cast_if_matches(column, DATE_PATTERN, "date")
    return F.col(column).try_cast(target_type)


def cast_to_declared(
    df: DataFrame,
    declared_types: Mapping[str, str],
    failure_metrics: Observation | None = None,
) -> DataFrame:
    """Nullify zero dates, then cast each declared column to the type given by `to_spark_type`.

    Values that fail to cast become null. `failure_metrics` records the failure count per declared
    column on the first action on the result.
    """
    if missing_columns := declared_types.keys() - set(df.columns):
        raise ValueError(
            f"declared columns that the table lacks: {', '.join(sorted(missing_columns))}"
        )
    cast_exprs = {
        name: _strict_cast(
            quoted(name), source_type, to_spark_type(declared_types[name])
        )
        for name, source_type in df.dtypes
        if name in declared_types and to_spark_type(declared_types[name]) != source_type
    }
    cleaned = nullify_zero_dates(df)
    if failure_metrics is None:
        return cleaned.withColumns(cast_exprs)
    non_null_flags = {
        f"had value {name}": F.isnotnull(quoted(name)) for name in declared_types
    }
    failure_counts = (
        F.expr(f"count_if({quoted(flag)} AND {quoted(name)} IS NULL) AS {quoted(name)}")
        for flag, name in zip(non_null_flags, declared_types, strict=True)
    )
    return (
        cleaned.withColumns(cast_exprs | non_null_flags)
        .observe(failure_metrics, *failure_counts)
        .drop(*non_null_flags)
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its `column_name`, the total `row_count` and its `null_count`."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
    )
    counts_by_column = F.explode(F.map_from_arrays(F.lit(df.columns), "filled"))
    return counts.select(
        counts_by_column.alias("column_name", "values"), "row_count"
    ).select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("values")).alias("null_count"),
    )
