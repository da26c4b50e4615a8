"""Client exports: any table as JSON Lines, and the dashboard summary as CSV."""

import csv
import io
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from swathmart.functions.times import format_iso_timestamp, utc_now
from swathmart.sources.files import Files, new_run_path

# Maps each metric label in the summary export to its source column.
SUMMARY_METRICS = {
    "L0 Completed Count": "l0_success_count",
    "L0 Failed Count": "l0_failed_count",
    "RC ID Count": "rc_count",
    "Session Count": "session_count",
    "Observation Count": "observation_count",
    "DataTake Count": "datatake_count",
}


def _to_json_value(value: Column, value_type: DataType) -> Column:
    match value_type:
        case TimestampNTZType() | TimestampType():
            return format_iso_timestamp(value)
        case DateType():
            return value.cast("string")
        case DecimalType():
            return value.cast("double")
        case ArrayType():
            return F.transform(
                value, lambda item: _to_json_value(item, value_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, v: _to_json_value(v, value_type.valueType)
            )
        case StructType():
            fields = (
                _to_json_value(value[f.name], f.dataType).alias(f.name)
                for f in value_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _to_json_struct(df: DataFrame) -> DataFrame:
    """Pack columns into a `row` struct, with ISO timestamps and dates, and decimals as doubles."""
    # Select columns by position, because an ad-hoc query may return duplicate column names.
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    values = (
        _to_json_value(positional_df[i], field.dataType).alias(field.name)
        for i, field in enumerate(df.schema)
    )
    return positional_df.select(F.struct(*values).alias("row"))


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the `json_line` column, including null fields."""
    json_line = F.to_json("row", {"ignoreNullFields": "false"})
    return _to_json_struct(df).select(json_line.alias("json_line"))


def export_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write UTF-8 JSON Lines to a new subfolder, then read back the lines and parsed columns."""
    folder = new_run_path(folder)
    to_json_lines(df).write.text(folder)
    lines_df = df.sparkSession.read.text(folder).toDF("json_line")
    parsed_row = F.from_json("json_line", _to_json_struct(df).schema["row"].dataType)
    return lines_df.withColumn("row", parsed_row).select("row.*", "json_line")


def export_summary_csv(
    summary_df: DataFrame, folder: str, day: date | None = None
) -> str:
    """Write the one-row summary as `analytics-<day>.csv` in a new subfolder; return its path."""
    counts = summary_df.first()
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n")
    writer.writerow(("Metric", "Value"))
    writer.writerows(
        (label, counts[column] or 0) for label, column in SUMMARY_METRICS.items()
    )
    path = f"{new_run_path(folder)}/analytics-{day or utc_now().date()}.csv"
    Files(summary_df.sparkSession, folder).create_text(path, buffer.getvalue())
    return path


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a small text file into `line_no` (1-based) and `line` columns."""
    lines = F.split(F.rtrim("value", F.lit("\n")), "\n")
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(lines).alias("at", "line")
    )
    return lines_df.select((F.col("at") + 1).alias("line_no"), "line")
