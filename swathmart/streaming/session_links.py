"""Deduplicate a stream of session links into a table of distinct pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.operators.fact import session_links
from swathmart.sources import schemas
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, deduplicate_stream

INPUT_SCHEMA = schemas.SESSION_LINK

_LINK_KEYS = ["sess_id", "observation_id"]
_STORED_SCHEMA = INPUT_SCHEMA | {"observation_id": "string", "route": "string"}


def start(
    spark: SparkSession, inbox: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each new link in `inbox` once, and route rows with a null ID to a `rejected` partition.

    The source has no event time to watermark on, so every link stays in Spark's state. Spark's
    file sink logs the files each batch wrote, so output from a failed batch is never read.
    """
    stream = pace.read(spark, inbox, INPUT_SCHEMA)
    links = deduplicate_stream(session_links(stream), _LINK_KEYS).withColumn(
        "route", F.lit("links")
    )
    rejected = stream.where(F.col("sess_id").isNull() | F.col("refobs_id").isNull())
    routed = links.unionByName(
        rejected.withColumn("route", F.lit("rejected")), allowMissingColumns=True
    )
    writer = routed.writeStream.format("parquet").partitionBy("route")
    return pace.start(spark, writer.option("path", f"{target}/rows"), target)


def read(spark: SparkSession, target: str) -> DataFrame:
    """Return the distinct (`sess_id`, `observation_id`) pairs written so far."""
    return _read_route(spark, target, "links").select(*_LINK_KEYS)


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """Return the unmodified input rows that were rejected for a null ID."""
    return _read_route(spark, target, "rejected").select(*INPUT_SCHEMA)


def _read_route(spark: SparkSession, target: str, route: str) -> DataFrame:
    rows = spark.read.schema(schemas.to_ddl(_STORED_SCHEMA)).parquet(f"{target}/rows")
    return rows.where(F.col("route") == route)
