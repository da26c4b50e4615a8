"""Apply a watermark to incoming scenes and route late ones to a separate partition.

Spark's built-in watermark would silently drop late rows, so this job tracks its own. The watermark
is committed with each batch, so it survives restarts and a replayed batch is classified the same way.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.times import timestamp_literal
from swathmart.model import WATERMARK_OVERLAP
from swathmart.sources import schemas
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches
from swathmart.streaming.tables import AppendOnlyTable

INPUT_SCHEMA = schemas.SCENE

_SCENES = AppendOnlyTable("scenes", ["timeliness"])
_LEDGER = AppendOnlyTable("ledger")
_LATEST_START = "latest_start"
_TIMELINESS_COUNT_EXPRS = {
    f"{kind}_rows": f"count_if(timeliness = '{kind}')"
    for kind in ("on_time", "late", "undated")
}


def start(
    spark: SparkSession,
    inbox: str,
    target: str,
    lateness: timedelta = WATERMARK_OVERLAP,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write the scenes in `inbox` to on-time, late and undated partitions.

    A scene is late if it starts more than `lateness` before the latest start of earlier batches.
    """

    def process_batch(draft: Draft, scenes: DataFrame) -> None:
        saved_start = draft.notes.get(_LATEST_START)
        latest_start = saved_start and datetime.fromisoformat(saved_start)
        watermark = timestamp_literal(latest_start and latest_start - lateness)
        timeliness = (
            F.when(F.isnull("scene_start_time"), "undated")
            .when(F.col("scene_start_time") < watermark, "late")
            .otherwise("on_time")
        )
        classified = scenes.withColumn("timeliness", timeliness)
        batch_stats = _SCENES.add(draft, classified).agg(
            watermark.alias("watermark"),
            F.greatest(
                F.max("scene_start_time"), timestamp_literal(latest_start)
            ).alias(_LATEST_START),
            *aliased_exprs(
                first_arrival="min(parsed_at)",
                scenes="count(*)",
                **_TIMELINESS_COUNT_EXPRS,
            ),
        )
        if latest_start := _LEDGER.add(draft, batch_stats).first()[_LATEST_START]:
            draft.notes[_LATEST_START] = latest_start.isoformat()

    return publish_batches(
        pace.read(spark, inbox, INPUT_SCHEMA), target, process_batch, pace
    )


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return the arrival quarter, watermark and row counts of each non-empty batch."""
    ledger = Store(spark, target).read(_LEDGER.name).where("scenes > 0")
    quarter = "format_string('%04d-Q%d', year(first_arrival), quarter(first_arrival))"
    return ledger.select(
        *aliased_exprs(batch=quarter), "watermark", *_TIMELINESS_COUNT_EXPRS
    )


def read_on_time(spark: SparkSession, target: str) -> DataFrame:
    """Return the scenes that arrived on time."""
    scenes = Store(spark, target).read(_SCENES.name)
    return scenes.where("timeliness = 'on_time'").drop("timeliness")


def read_late_or_undated(spark: SparkSession, target: str) -> DataFrame:
    """Return the scenes whose `timeliness` is `late` or `undated`."""
    return Store(spark, target).read(_SCENES.name).where("timeliness != 'on_time'")
