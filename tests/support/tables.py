"""Test data builders for source tables. Each row is a dict; omitted columns default to null."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swathmart.model import PRODUCTS, product_column
from swathmart.operators.fact import SourceFact
from swathmart.queries.loads import PLAN_TYPES
from swathmart.sources import schemas

_TIMESTAMP_TYPE = "timestamp_ntz"

SCHEMAS = {
    "cop_observation": schemas.OBSERVATION,
    "cop_observation_prev": schemas.OBSERVATION,
    "scene": schemas.SCENE,
    "session_observation": schemas.SESSION_LINK,
    "product_run": schemas.PRODUCT_RUN,
    "sql_request": schemas.SQL_REQUEST,
    "observation_plan": dict.fromkeys(PLAN_TYPES, "string"),
    "cop_imaging_details": {
        "id": "bigint",
        **dict.fromkeys(("refobs_id", "geometry_wkt", "bounds_json"), "string"),
    },
    "corner_reflector": {
        "id": "bigint",
        **dict.fromkeys(("cr_name", "refobs_id"), "string"),
        **dict.fromkeys(("latitude", "longitude"), "float"),
    },
    "processed_files": {
        "id": "bigint",
        "valid_from_ref_datetime": _TIMESTAMP_TYPE,
        "valid_until_ref_datetime": _TIMESTAMP_TYPE,
        "processed_at": _TIMESTAMP_TYPE,
    },
    "etl_runs": {
        "id": "bigint",
        **dict.fromkeys(("status", "phase"), "string"),
        **dict.fromkeys(
            ("start_time", "end_time", "last_processed_time"), _TIMESTAMP_TYPE
        ),
        "rows_processed": "int",
        "error_message": "string",
    },
    "search_request": {
        "request_id": "bigint",
        **dict.fromkeys(("cmd_start", "cmd_end", "ob_id", "session_id"), "string"),
        **dict.fromkeys(("rc_id", "l0_status", "cycle_no", "wo_id"), "string"),
        "page_no": "int",
    },
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "decimal(10,6)": pa.decimal128(10, 6),
    _TIMESTAMP_TYPE: pa.timestamp("us"),
}

_id_counter = count(1)


def make_observation(
    refobs_id: str, start: str | None = "2025-03-01 10:00:00", **columns
) -> dict:
    return {
        "id": next(_id_counter),
        "file_id": 1,
        "refobs_id": refobs_id,
        "cmd_ssar_start_datetime": start,
        "cmd_ssar_end_datetime": start,
        "ssar_config_id": "131",
        "lob_status": "Completed",
        "modified_date": "2025-01-01",
        **columns,
    }


def make_scene(
    observation_id: str,
    track: int | None = 1,
    frame: int | None = 1,
    status: str | None = "Completed",
    **columns,
) -> dict:
    return {
        "id": next(_id_counter),
        "observation_id": observation_id,
        "parsed_at": "2024-12-01",
        "track": track,
        "frame": frame,
        **{product_column(product, "gen_status"): status for product in PRODUCTS},
        **columns,
    }


def make_footprint(west: float, south: float, east: float, north: float) -> dict:
    """Return the corner coordinate columns for an axis-aligned scene footprint."""
    corners = ((west, south), (east, south), (west, north), (east, north))
    return {
        f"corner{number}_{axis}": degrees
        for number, corner in enumerate(corners, 1)
        for axis, degrees in zip(("lon", "lat"), corner, strict=True)
    }


def _cast_value(value: object, column_type: str) -> object:
    if column_type == _TIMESTAMP_TYPE and isinstance(value, str):
        return datetime.fromisoformat(value)
    if column_type.startswith("decimal") and value is not None:
        return Decimal(str(value))
    return value


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    rows, schema = list(rows), SCHEMAS[name]
    if unknown_columns := {column for row in rows for column in row} - schema.keys():
        raise KeyError(f"{name} has no columns {unknown_columns}")
    return pa.table(
        {
            column: pa.array(
                [_cast_value(row.get(column), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in schema.items()
        }
    )


def frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.to_ddl(SCHEMAS[name])
    )


def make_source_fact(
    spark: SparkSession, observations: list[dict], scenes: list[dict]
) -> SourceFact:
    observations_df = frame(spark, "cop_observation", observations)
    return SourceFact.of(observations_df, frame(spark, "scene", scenes))


def write_parquet_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table to `<name>.parquet` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
