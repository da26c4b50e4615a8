"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are materialized there as tables, so they survive executor loss.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swathmart.session import default_settings, is_local
from swathmart.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ROWS_PER_FILE = 20_000
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="swathmart-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/swathmart-{label}-{uuid4().hex}"
    files = Files(spark, folder)
    files.make_folder(folder)
    files.remove_at_exit(folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for a job's intermediate tables, which are deleted on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a multi-step job needs
    disk space for its largest step rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}
        self._max_files: int | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def expect(self, rows: int) -> None:
        """Cap the number of files in subsequent tables based on the expected row count."""
        self._max_files = max(
            rows // _ROWS_PER_FILE, self._spark.sparkContext.defaultParallelism
        )

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        """Write `rows` to a scratch table and read it back."""
        folder = create_scratch_folder(self._spark, label)
        if self._max_files:
            rows = rows.coalesce(self._max_files)
        with default_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(f"{folder}/rows", compression="zstd")
        table = self._spark.read.schema(rows.schema).parquet(f"{folder}/rows")
        self._folders[table] = folder
        return table

    def result(self, rows: DataFrame, label: str) -> DataFrame:
        """Like `table`, but retain the result beyond this context, until the application exits."""
        table = self.table(rows, label)
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables, which must belong to this context."""
        for folder in map(self._folders.pop, tables):
            Files(self._spark, folder).remove(folder)
