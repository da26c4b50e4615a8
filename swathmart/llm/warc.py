"""Read and write web archives as seekable Zstandard bundles with deduplicated payloads.

An archive is a folder. `bundles/` holds the `.warc.zst` files (see `seekable`), and the `index/`
table maps each record ID to its bundle, frame and offset within that frame.

Tasks write bundles under unique names, and Spark commits the index. Orphaned bundles from failed or
retried tasks are not in the index, so they are not part of the archive. The folder must be on
storage that Arrow can access from the executors: a shared file system, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from swathmart.llm.corpus import text_or_empty
from swathmart.llm.seekable import FrameReader, FrameWriter
from swathmart.llm.warc_records import (
    RESPONSE,
    WarcRecord,
    parse_record,
    serialize_record,
)
from swathmart.llm.workers import BLOCK_BYTES, Batches, block_slices, map_batches
from swathmart.operators.joins import lookup_join, salted_join
from swathmart.sources.files import Files
from swathmart.sources.scratch import Scratch

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(WarcRecord._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)
_INDEX_BATCH_ROWS = 10_000

# Consecutive frames assigned to the same task, and the target total record bytes per task.
_FRAMES_PER_READ = 4
_TASK_BYTES = 256 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive.

    The payload is `html` encoded as UTF-8, or empty if it is null. Among pages with an identical
    payload of at least `min_revisit_bytes`, the one with the smallest `page_id` is written as a
    response and the others as revisits of it. Rows tied on that ID are all responses, and null IDs
    sort last. Duplicate rows produce duplicate records with the same record ID. A null `page_id`
    or `url` is omitted from the header. Other columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn("record_id", _record_id("page_id", "url", "content"))

    with Scratch(spark) as scratch:
        eligible = df.where(F.length("payload") >= min_revisit_bytes)
        originals = scratch.table(_find_original_records(eligible), "originals")
        joined = lookup_join(
            df, originals, ["content"], "left", spread_by=["record_id"]
        )
        original_id = F.when(
            ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("original_id")
        )
        records = joined.withColumn("original_id", original_id).drop(
            "content", "first_id"
        )
        Files(spark, folder).make_folder(f"{folder}/bundles")
        write_partition = partial(
            _write_bundles,
            folder=Files(spark, folder).qualified(folder),
            date=date,
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
        )
        map_batches(
            records, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read the archive's records with the fields of `WarcRecord`, verifying each payload digest.

    If `entries` (a subset of `read_index`) is given, only the frames containing them are read.
    """
    entries = read_index(spark, folder) if entries is None else entries
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    locations = entries.repartition(
        num_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    locations = locations.select("bundle", "frame", "offset", "length")
    read_partition = partial(
        _read_bundles, folder=Files(spark, folder).qualified(folder)
    )
    locations = locations.sortWithinPartitions(*locations.columns)
    return map_batches(locations, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, whose `page_id` is added as `refers_to`."""
    responses = records.where(F.col("record_type") == RESPONSE).dropDuplicates(
        ["record_id"]
    )
    originals = responses.select(
        F.col("record_id").alias("source_id"),
        F.struct("page_id", *columns).alias("source"),
    )
    with_source_id = records.drop(*columns).withColumn(
        "source_id", F.coalesce("original_id", "record_id")
    )
    joined = salted_join(
        with_source_id, originals, ["source_id"], "left", spread_by=["record_id"]
    )
    refers_to = F.when(F.col("record_type") != RESPONSE, F.col("source.page_id"))
    resolved = joined.withColumns({name: F.col("source")[name] for name in columns})
    return resolved.select(*records.columns, refers_to.alias("refers_to"))


def _record_id(*columns: str) -> Column:
    """Derive a deterministic version 8 UUID from `columns`, so task retries produce the same ID."""
    hex_digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _find_original_records(df: DataFrame) -> DataFrame:
    """For each duplicated `content` hash, return the page and record that store its payload."""
    first_record = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id")).alias(
        "first"
    )
    duplicates = (
        df.groupBy("content")
        .agg(first_record, F.count("*").alias("rows"))
        .where("rows > 1")
    )
    return duplicates.selectExpr(
        "content", "first.page_id AS first_id", "first.record_id AS original_id"
    )


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    # Arrow uses the s3 URI scheme, whereas Hadoop uses s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{folder}/bundles"))


def _write_bundles(batches: Batches, **settings) -> Batches:
    pages = (
        page
        for batch in batches
        for row_slice in block_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for entries in batched(
        _write_pages_to_bundles(pages, **settings), _INDEX_BATCH_ROWS
    ):
        yield _to_record_batch(entries, _INDEX_SCHEMA)


def _write_pages_to_bundles(
    pages: Iterator[dict], folder: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[tuple]:
    """Write pages to bundles, rolling over at `bundle_bytes`, and yield each page's index entry."""
    filesystem, path = _resolve_bundle_folder(folder)
    for first_page in pages:
        bundle_name = f"{uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as file:
            writer = FrameWriter(file, frame_bytes)
            for page in chain([first_page], pages):
                record = serialize_record(**page, date=date)
                yield page["record_id"], page["page_id"], bundle_name, *writer.add(
                    record
                ), len(record)
                if writer.written >= bundle_bytes:
                    break
            writer.finish()


def _read_bundles(batches: Batches, folder: str) -> Batches:
    filesystem, path = _resolve_bundle_folder(folder)
    entries = (
        tuple(entry.values()) for batch in batches for entry in batch.to_pylist()
    )
    records, buffered_bytes = [], 0
    for bundle_name, bundle_entries in groupby(entries, itemgetter(0)):
        with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
            reader = FrameReader(file)
            for _, frame, offset, length in bundle_entries:
                records.append(parse_record(reader.record(frame, offset, length)))
                if (buffered_bytes := buffered_bytes + length) >= BLOCK_BYTES:
                    yield _to_record_batch(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    if records:
        yield _to_record_batch(records, _RECORD_SCHEMA)


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )
