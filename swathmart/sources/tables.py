"""File-based source tables and small DataFrames built from in-memory values."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swathmart.operators.staging import cast_to_declared
from swathmart.sources.files import Files

# Reader options per format. Text formats are read as strings and cast only to declared types.
_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "mode": "FAILFAST",
    },
}

TYPES_FILE = "_types.json"


class Source(Protocol):
    """A database or database dump whose tables are discovered at load time."""

    def table_names(self, spark: SparkSession) -> list[str]:
        """List the tables currently in the source."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a full table with its current schema."""


@dataclass(frozen=True)
class FolderSource:
    """A folder with one `<name>.<format>` file or folder per table: Parquet, ORC, JSON or CSV.

    `only` selects this source's tables in a shared folder. `paths` overrides the path of tables
    stored elsewhere or under another name. An optional `TYPES_FILE` in the folder provides the
    database's declared column types, as `{"table": {"column": "int(11)"}}`.

    `options` are passed to Spark's readers. Each CSV file is read by one task because values may
    contain newlines. If none do, `{"multiLine": "false"}` makes large files splittable.
    """

    folder: str
    only: Sequence[str] | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def table_names(self, spark: SparkSession) -> list[str]:
        entries = (
            entry.rpartition(".")
            for entry in Files(spark, self.folder).names(self.folder)
        )
        available = {name for name, _, fmt in entries if name and fmt in _FORMATS} | {
            *self.paths
        }
        requested = available if self.only is None else {*self.only, *self.paths}
        if missing := requested - available:
            raise FileNotFoundError(f"{self.folder} lacks {', '.join(sorted(missing))}")
        if not requested:
            raise FileNotFoundError(f"{self.folder} holds no tables")
        return sorted(requested)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        files = Files(spark, self.folder)
        types_path = f"{self.folder}/{TYPES_FILE}"
        path = self.paths.get(name) or self._locate(files, name)
        fmt = path.rpartition(".")[2]
        df = spark.read.load(path, fmt, **{**_FORMATS[fmt], **self.options})
        declared_types = (
            json.loads(files.read_text(types_path)) if files.exists(types_path) else {}
        )
        return (
            cast_to_declared(df, declared_types[name]) if name in declared_types else df
        )

    def _locate(self, files: Files, name: str) -> str:
        paths = list(
            filter(files.exists, (f"{self.folder}/{name}.{fmt}" for fmt in _FORMATS))
        )
        if len(paths) != 1:
            raise ValueError(f"{self.folder} must hold {name} in exactly one format")
        return paths[0]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` using the schema stored in its files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a log entry, via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
