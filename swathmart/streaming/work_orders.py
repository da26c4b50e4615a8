"""Track each work order's current state from a processing log with out-of-order and duplicate rows.

The state consists of minima, maxima and a bitmap of seen revisions, so duplicates and arrival order
do not affect it. There is one state row per work order and block of 64 revisions. A typical work
order needs a single row, and row size does not grow with its history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.times import parse_time
from swathmart.operators.processing import (
    decode_revision,
    encode_progress,
    decode_run_state,
)
from swathmart.sources import schemas
from swathmart.sources.store import Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches
from swathmart.streaming.tables import KeyedTable

INPUT_SCHEMA = schemas.select_fields(
    schemas.PRODUCT_RUN,
    "workorder_id",
    "revision_number",
    "status",
    "start_time",
    "end_time",
)


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("workorder_id", "block").agg(
        *aliased_exprs(
            revisions="bit_or(revisions)",
            progress="max(progress)",
            first_start="min(first_start)",
            last_end="max(last_end)",
        )
    )


_STATES = KeyedTable("work_orders", _merge_states)


def start(
    spark: SparkSession, inbox: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Track work orders from the log rows in `inbox`. Each batch upserts the states it changed."""
    runs = pace.read(spark, inbox, INPUT_SCHEMA).where("workorder_id IS NOT NULL")
    state_updates = runs.withColumns(
        {
            "block": F.expr("shiftright(revision_number, 6)"),
            "revisions": F.expr("shiftleft(1L, revision_number & 63)"),
            "progress": encode_progress(),
            "first_start": parse_time("start_time"),
            "last_end": parse_time("end_time"),
        }
    )
    return publish_batches(
        _merge_states(state_updates), target, _STATES.update, pace, "update"
    )


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per work order, as of the latest batch."""
    orders = _STATES.read(Store(spark, target).live()).groupBy("workorder_id")
    return orders.agg(
        decode_revision(F.max("progress")),
        *aliased_exprs(attempts="sum(bit_count(revisions))"),
        decode_run_state(F.max("progress")),
        *aliased_exprs(first_start="min(first_start)", last_end="max(last_end)"),
    )
