"""Shared data mart definitions: products, fact table columns and load constants.

An observation is one imaging command. It is split into scenes by orbit track and frame, and each
scene may be processed into eight products. A unit is a distinct (observation, track, frame).
"""

from datetime import datetime, timedelta

# The radar products, and the three that must be complete for a unit to count as a success.
PRODUCTS = ("RIFG", "RUNW", "GCOV", "GSLC", "RSLC", "GOFF", "GUNW", "ROFF")
CORE_PRODUCTS = ("RSLC", "GSLC", "GCOV")

# Lowercase status values.
COMPLETED = "completed"
NOT_COMPLETED = "not completed"
FAILED = "failed"

# The watermark before the first load, and the lookback applied to each load's watermark.
INITIAL_WATERMARK = datetime(2000, 1, 1)
WATERMARK_OVERLAP = timedelta(minutes=5)
EARLIEST_START = INITIAL_WATERMARK - WATERMARK_OVERLAP

PAGE_SIZE = 50

START = "cmd_ssar_start_datetime"
END = "cmd_ssar_end_datetime"

# Partition columns of the fact table. The month is an integer in `YYYYMM` format.
START_YEAR = "start_year"
START_MONTH = "start_month"

FACT_COLUMNS = (
    "observation_id",
    "obs_key",
    "sess_id",
    START,
    END,
    "ssar_config_id",
    "datatake_id",
    "l0_status",
    "dump_orbit",
    "track",
    "frame",
    "masterwork_order_id",
    "cycle_no",
    "scene_no",
    "crid_id",
    "wkt_polygon",
    "product_name",
    "product_workorder_id",
    "product_status",
)

# Names of the published tables that ad-hoc SQL may read.
FACT_TABLE = "analytic_table"
CACHE_TABLE = "rc_cache"


def product_column(product: str, field: str) -> str:
    """Return the scene table's column name for a product field, e.g. `producerslc_gen_status`."""
    return f"produce{product.lower()}_{field}"


def status_column(product: str) -> str:
    """Return the name of a product's status column in wide format."""
    return f"{product.lower()}_status"


def presence_column(product: str) -> str:
    """Return the name of the column that flags whether a wide-format row includes the product."""
    return f"has_{product.lower()}"
