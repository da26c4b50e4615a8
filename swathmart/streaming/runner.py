"""Shared streaming utilities: file sources and exactly-once batch publishing.

A job stores its checkpoint and tables under one target directory. Each batch becomes one version
of the store there, so readers see only complete batches. A job's input schema (`INPUT_SCHEMA` or
`FEED_SCHEMA`) declares the columns it reads from the files in its inbox.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swathmart.session import default_settings, is_local
from swathmart.sources.schemas import Schema, to_ddl
from swathmart.sources.store import Draft, Store

# Number of versions to retain, so queries that started several batches ago can still read theirs.
KEPT_VERSIONS = 32

# Lateness is unbounded in every source, so state must be able to grow beyond the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_ID = "batch_id"
_DEDUP_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limit for a streaming query.

    `every` is an interval such as `1 minute`. If unset, the job processes available data and stops.
    """

    every: str | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, inbox: str, schema: Schema) -> DataFrame:
        """Stream Parquet files from `inbox` recursively. Files must be placed there atomically."""
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(inbox)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, target: str
    ) -> StreamingQuery:
        """Start a query with this trigger, resuming from the checkpoint under `target`."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if is_local(spark):
            # Every batch commits every state partition, and there are 200 by default.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{target}/checkpoint"
            )


AVAILABLE_NOW = Pace()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in a file stream, no matter how late its duplicates arrive.

    Spark shuffles all rows with the same key to one task. Deduplicating on a salted key first
    spreads a heavily duplicated key across the cluster.
    """
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    salted = stream.withColumn(
        "salt", F.pmod(position_hash, F.lit(_DEDUP_SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*keys, "salt"]).drop("salt").dropDuplicates(list(keys))
    )


def publish_batches(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[Draft, DataFrame], None],
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each batch to a draft with `process_batch`, then publishes it.

    The batch ID is committed with the rows, which makes writes idempotent: a batch that Spark
    replays after a restart is detected and not applied again.
    """
    store = Store(stream.sparkSession, target)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with store.publish() as draft:
            last_batch_id = draft.notes.get(_BATCH_ID, -1)
            if batch_id not in (last_batch_id, last_batch_id + 1):
                raise RuntimeError(
                    f"the checkpoint in {target} doesn't belong to its tables"
                )
            if batch_id == last_batch_id:
                # Spark's state store only advances if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
                return
            process_batch(draft, batch)
            draft.notes[_BATCH_ID] = batch_id
        if draft.number % KEPT_VERSIONS == 0:
            store.retire(keep=KEPT_VERSIONS)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    return pace.start(stream.sparkSession, writer, target)
