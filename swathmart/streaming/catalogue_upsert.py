"""Upsert successive dumps into one catalogue table. Older rows never overwrite newer ones.

Each dump's files arrive under a `dump=<number>-<name>` folder; later dumps have higher numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swathmart.sources import schemas
from swathmart.sources.store import Draft, Store
from swathmart.streaming.runner import AVAILABLE_NOW, Pace, publish_batches
from swathmart.streaming.tables import KeyedTable

FEED_SCHEMA = schemas.OBSERVATION

_DUMP_FOLDER_PATTERN = "/dump=([0-9]+)-([^/]+)/"


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the last modified record per `refobs_id`, breaking ties by highest `dump_no`, `id`."""
    ordering_key = F.struct("modified_date", "dump_no", "id")
    latest_record = F.max_by(F.struct(*rows.columns), ordering_key).alias("winner")
    return rows.groupBy("refobs_id").agg(latest_record).select("winner.*")


_CATALOGUE_TABLE = KeyedTable("catalogue", _get_latest_records)


def start(
    spark: SparkSession, inbox: str, target: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert catalogue rows from `inbox`, allowing out-of-order arrival. Nothing is deleted."""
    path = F.col("_metadata.file_path")
    invalid_path_error = F.raise_error(
        F.concat(F.lit("not below a dump folder: "), path)
    )
    dump_no = F.when(
        path.rlike(_DUMP_FOLDER_PATTERN),
        F.regexp_extract(path, _DUMP_FOLDER_PATTERN, 1),
    )
    stream_df = pace.read(spark, inbox, FEED_SCHEMA).withColumns(
        {
            "dump_no": dump_no.otherwise(invalid_path_error).cast("long"),
            "from_dump": F.regexp_extract(path, _DUMP_FOLDER_PATTERN, 2),
        }
    )

    def upsert(draft: Draft, batch_df: DataFrame) -> None:
        _CATALOGUE_TABLE.update(draft, _get_latest_records(batch_df))

    return publish_batches(stream_df, target, upsert, pace)


def read(spark: SparkSession, target: str) -> DataFrame:
    """Read the current catalogue with all its columns; `from_dump` is each row's source dump."""
    return _CATALOGUE_TABLE.read(Store(spark, target).live()).drop("dump_no")
