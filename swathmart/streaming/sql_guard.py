"""Validate generated SQL as it is logged. Statements are treated as data and never executed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.functions.times import day_of
from swathmart.operators import sql_rules
from swathmart.sources import schemas
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_stream,
    publish_batches,
)
from swathmart.streaming.tables import AppendOnlyTable, KeyedTable

INPUT_SCHEMA = schemas.SQL_REQUEST

_TEXTS = AppendOnlyTable("texts", ["route"])


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("asked_day", "verdict").agg(
        F.sum("requests").alias("requests"),
        F.min("first_asked_at").alias("first_asked_at"),
        F.max("last_asked_at").alias("last_asked_at"),
    )


_DAILY_COUNTS = KeyedTable("daily_verdicts", _aggregate_daily_counts, max_parts=1)


def start(
    spark: SparkSession, inbox: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Store each request in `inbox` once, as accepted or refused, and count verdicts by day."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        stored_requests = _TEXTS.add(draft, batch)
        counts = stored_requests.select(
            day_of("asked_at").alias("asked_day"),
            "verdict",
            F.lit(1).alias("requests"),
            F.col("asked_at").alias("first_asked_at"),
            F.col("asked_at").alias("last_asked_at"),
        )
        _DAILY_COUNTS.update(draft, _aggregate_daily_counts(counts))

    requests = deduplicate_stream(pace.read(spark, inbox, INPUT_SCHEMA), ["request_id"])
    route = F.when(F.col("verdict") == sql_rules.ACCEPTED, "accepted").otherwise(
        "refused"
    )
    audited = sql_rules.audit_sql(requests).drop("raw_sql").withColumn("route", route)
    return publish_batches(audited, target, process_batch, pace)


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return request counts by day and verdict, as of the latest batch."""
    return _DAILY_COUNTS.read(Store(spark, target).live())


def read_requests(spark: SparkSession, target: str, route: str) -> DataFrame:
    """Return the `accepted` or `refused` requests, with their verdicts and details."""
    return (
        Store(spark, target)
        .read(_TEXTS.name)
        .where(F.col("route") == route)
        .drop("route")
    )
