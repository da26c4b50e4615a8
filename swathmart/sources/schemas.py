"""Declared schemas of the source tables that feed the fact table and the streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.functions.geo import CORNER_COLUMNS, DEGREES
from swathmart.model import PRODUCTS, product_column

Schema = dict[str, str]

OBSERVATION: Schema = {
    "id": "bigint",
    "file_id": "bigint",
    "refobs_id": "string",
    "obs_type": "string",
    "priority": "string",
    "ref_start_datetime": "timestamp_ntz",
    "ref_end_datetime": "timestamp_ntz",
    "lsar_config_id": "string",
    "cmd_lsar_start_datetime": "timestamp_ntz",
    "cmd_lsar_end_datetime": "timestamp_ntz",
    "ssar_config_id": "string",
    "cmd_ssar_start_datetime": "timestamp_ntz",
    "cmd_ssar_end_datetime": "timestamp_ntz",
    "datatake_id": "string",
    "lob_status": "string",
    "adif_status": "string",
    "num_scenes": "int",
    "img_cal_type": "string",
    "dumping_orbit": "int",
    "imaging_orbit": "int",
    "strip_number": "int",
    "modified_date": "timestamp_ntz",
}

# Per-product columns of the scene table. Fields prefixed with `l` refer to the L band.
_PRODUCT_FIELDS: Schema = {
    "flag": "int",
    "workorder_id": "string",
    "gen_status": "string",
    "error_msg": "string",
    "lworkorder_id": "string",
    "lgen_status": "string",
    "lerror_msg": "string",
}

SCENE: Schema = {
    "id": "bigint",
    "observation_id": "string",
    "file_path": "string",
    "parsed_at": "timestamp_ntz",
    "record_type_hdr": "string",
    "dumping_orbit_num": "int",
    "imaging_orbit_num": "int",
    "imaging_node": "string",
    "transmit_polarization": "string",
    "receive_polarization": "string",
    "baq_mode": "string",
    "num_records_in_scene": "int",
    "track": "int",
    "frame": "int",
    "cycle_number": "int",
    **{f"corner{n}_{axis}": DEGREES for n in (1, 2, 3, 4) for axis in ("lat", "lon")},
    "scene_center_lat": DEGREES,
    "scene_center_lon": DEGREES,
    "scene_start_time": "timestamp_ntz",
    "scene_end_time": "timestamp_ntz",
    "orbit_fidelty": "string",
    "orbit_fidelty_prod": "string",
    "crid_id": "string",
    "scene_no": "string",
    "master_wid": "string",
    "gen_time": "timestamp_ntz",
    "lgen_time": "timestamp_ntz",
    **{
        product_column(product, field): field_type
        for product in PRODUCTS
        for field, field_type in _PRODUCT_FIELDS.items()
    },
}

SESSION_LINK: Schema = {"sess_id": "string", "refobs_id": "string"}

PRODUCT_RUN: Schema = {
    "workorder_id": "string",
    "start_time": "string",
    "end_time": "string",
    "status": "int",
    "status_str": "string",
    "revision_number": "int",
    "message": "string",
    "bdh_status": "string",
    "nodename": "string",
    "sat_id": "string",
    "prod_start_time": "string",
    "prod_end_time": "string",
    "prod_name": "string",
    "otsid": "string",
}

SQL_REQUEST: Schema = {
    "request_id": "bigint",
    "asked_at": "timestamp_ntz",
    "question": "string",
    "raw_sql": "string",
}


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema containing only the named columns."""
    return {name: schema[name] for name in names}


# Scene columns used to build the fact table.
SCENE_IN_FACT = select_fields(
    SCENE,
    *("id", "observation_id", "track", "frame", "cycle_number"),
    *("master_wid", "scene_no", "crid_id", *CORNER_COLUMNS),
    *(
        product_column(p, field)
        for p in PRODUCTS
        for field in ("workorder_id", "gen_status")
    ),
)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {column_type}" for name, column_type in schema.items())


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns listed in `schema` to their declared types.

    Missing columns are not added, so a job that needs one fails at analysis time rather than
    running on nulls.
    """
    casts = {
        name: F.col(name).cast(schema[name.lower()])
        for name, actual_type in df.dtypes
        if schema.get(name.lower(), actual_type) != actual_type
    }
    return df.withColumns(casts) if casts else df
