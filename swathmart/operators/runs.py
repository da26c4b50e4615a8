"""Run log queries for the latest load status and the next incremental load's watermark."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.times import (
    interval_literal,
    timestamp_literal,
    format_whole_seconds,
)
from swathmart.model import INITIAL_WATERMARK, WATERMARK_OVERLAP
from swathmart.operators.ordered import running_max

SUCCESS = "SUCCESS"
FAILURE = "FAILED"
NEVER_RUN = "NEVER_RUN"

# Log timestamps are stored in UTC and displayed in Indian Standard Time.
DISPLAY_OFFSET = timedelta(hours=5, minutes=30)

_ID_BLOCK_BITS = 16


def get_run_status(
    runs: DataFrame, utc_offset: timedelta = DISPLAY_OFFSET
) -> DataFrame:
    """Return one row for the dashboard header: the latest log entry, or `NEVER_RUN` if none exists."""
    entry = F.struct(
        "status",
        "phase",
        format_whole_seconds(
            F.coalesce("end_time", "start_time") + interval_literal(utc_offset)
        ).alias("shown"),
        "rows_processed",
        "error_message",
    )
    latest_entry = F.col("newest")
    return runs.agg(F.max_by(entry, "id").alias("newest")).select(
        F.when(latest_entry.isNull(), NEVER_RUN)
        .otherwise(latest_entry["status"])
        .alias("status"),
        latest_entry["phase"].alias("phase"),
        latest_entry["shown"].alias("display_time"),
        latest_entry["rows_processed"].alias("rows_processed"),
        latest_entry["error_message"].alias("error"),
    )


def _watermark_candidate(strict: bool) -> Column:
    """Return an (`id`, `mark`) struct for entries eligible to set the watermark, otherwise null."""
    is_eligible = F.col("status") == SUCCESS
    if not strict:
        is_eligible &= F.col("last_processed_time").isNotNull()
    return F.when(
        is_eligible, F.struct("id", F.col("last_processed_time").alias("mark"))
    )


def _watermark_from_entry(entry: Column) -> Column:
    return F.coalesce(
        entry["mark"], timestamp_literal(INITIAL_WATERMARK)
    ) - interval_literal(WATERMARK_OVERLAP)


def get_next_watermark(runs: DataFrame, strict: bool = False) -> datetime:
    """Return the next incremental load's start: the latest successful watermark minus the overlap.

    With `strict`, the latest successful entry is used even if it has no watermark. Successful raw
    loads record no watermark, so strict mode usually results in a full reload.
    """
    return runs.agg(_watermark_from_entry(F.max(_watermark_candidate(strict)))).first()[
        0
    ]


def compute_watermark_history(runs: DataFrame) -> DataFrame:
    """Compute the default and strict results of `get_next_watermark` as of each log entry."""
    entries = runs.withColumn("block", F.shiftright("id", _ID_BLOCK_BITS))
    candidates = {
        "marked": _watermark_candidate(strict=False),
        "successful": _watermark_candidate(strict=True),
    }
    return running_max(entries, candidates, order=["id"], block="block").select(
        "id",
        _watermark_from_entry(F.col("marked")).alias("watermark"),
        F.col("marked.id").alias("mark_run_id"),
        _watermark_from_entry(F.col("successful")).alias("strict_watermark"),
    )
