"""Versioned Parquet store with atomic multi-table commits.

A store lives under one root folder. Each write goes to a new, immutable folder under
`data/<table>`. The manifest `versions/<number>.json` lists each table's folders, and the highest
number is the live version. Creating the manifest publishes the version atomically, so readers
never see a partial update and any earlier failure leaves the previous version live. Unchanged
folders, or individual files within them, are shared between versions.

`retired/<number>.json` expires all versions before that number and lists the obsolete data left
by those versions and by abandoned drafts. A store instance deletes only data it wrote itself.
"""

import json
import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swathmart.session import WRITE_SETTINGS, default_settings
from swathmart.sources.files import Files

# Write folders use partition-style names so that Spark reads all of a table's writes in one scan.
_WRITE_COLUMN = "store_write"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"data/[^/]+/{_WRITE_COLUMN}=(?P<version>[0-9]+)-[0-9a-f]+"
)

log = logging.getLogger(__name__)


class NotPublished(LookupError):
    """The requested table does not exist in this version."""


class VersionExpiredError(LookupError):
    """The requested version has expired and can no longer be read."""


class PublishConflictError(RuntimeError):
    """A concurrent writer published first, so the draft's base version is stale."""


class Table(NamedTuple):
    """A table's manifest entry, listing a folder per write and partition, or its remaining files."""

    schema: str
    split_by: list[str]
    folders: list[str]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2].partition("/")[0]


def _with_parents(folders: set[str]) -> set[str]:
    return folders | {
        str(parent) for folder in folders for parent in PurePosixPath(folder).parents
    }


class Version:
    """A consistent snapshot of a store's tables and metadata, such as a load's next watermark."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        number: int,
        tables: dict[str, Table],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read the table as of this version."""
        return self._read(name, self._table(name))

    def split_values(self, name: str) -> set[str]:
        """Return the values present in the table's innermost partition column, as strings."""
        return {_parse_partition_value(folder) for folder in self._table(name).folders}

    def written_after(self, name: str, number: int) -> list[str]:
        """Return the table's folders written after version `number`."""
        folders = self._table(name).folders
        return [
            f
            for f in folders
            if int(_WRITE_FOLDER_PATTERN.match(f)["version"]) > number
        ]

    def folders(self) -> set[str]:
        """Return all data folders referenced by this version, relative to the store root."""
        return {folder for table in self.tables.values() for folder in table.folders}

    def _table(self, name: str) -> Table:
        if name not in self:
            raise NotPublished(f"no table {name!r} is published in {self.root}")
        return self.tables[name]

    def _read(self, name: str, table: Table) -> DataFrame:
        schema = StructType.fromJson(json.loads(table.schema))
        paths = [f"{self.root}/{folder}" for folder in table.folders]
        if not (table.split_by and paths):
            return self.spark.read.schema(schema).parquet(*paths)
        reader = self.spark.read.option("basePath", f"{self.root}/data/{name}")
        reader = reader.schema(schema.add(_WRITE_COLUMN, "string"))
        return reader.parquet(*paths).drop(_WRITE_COLUMN)


class Draft(Version):
    """An uncommitted version that is not yet visible to readers."""

    def __init__(self, base: Version):
        super().__init__(
            base.spark, base.root, base.number + 1, {**base.tables}, {**base.notes}
        )
        self.base = base
        self.written: list[str] = []
        self.taken_out: set[str] = set()

    def replace(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema with `df`, and return the stored rows."""
        self.tables[name] = self._write(name, df, split_by, options or {})
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append `df` to the table, creating it if needed. Return only the newly stored rows."""
        appended = self._write(name, df, split_by, options or {})
        existing_folders = self.tables[name].folders if name in self else []
        self.tables[name] = appended._replace(
            folders=existing_folders + appended.folders
        )
        return self._read(name, appended)

    def drop_splits(self, name: str, values: Iterable[object]) -> None:
        """Drop partitions by value (see `split_values`). This is a metadata-only operation."""
        dropped = {str(value) for value in values}
        table = self._table(name)
        retained = [
            folder
            for folder in table.folders
            if _parse_partition_value(folder) not in dropped
        ]
        self.tables[name] = table._replace(folders=retained)

    def take_out(self, name: str, paths: Iterable[str]) -> DataFrame:
        """Remove the given folders or files from the table and return their rows.

        File paths use Spark's `_metadata.file_path` format. This is a metadata-only operation.
        """
        table = self._table(name)
        prefix = f"data/{name}/{_WRITE_COLUMN}="
        removed_paths = {prefix + unquote(path).rpartition(prefix)[2] for path in paths}
        folders_to_expand = {
            path.rpartition("/")[0] for path in removed_paths
        }.intersection(table.folders)
        data_paths = [
            folder for folder in table.folders if folder not in folders_to_expand
        ]
        data_paths += self._subfolders(sorted(folders_to_expand))
        self.tables[name] = table._replace(
            folders=[p for p in data_paths if p not in removed_paths]
        )
        self.taken_out |= removed_paths
        return self._read(name, table._replace(folders=sorted(removed_paths)))

    def drop(self, name: str) -> None:
        """Drop the table from this version if it exists. This is a metadata-only operation."""
        self.tables.pop(name, None)

    def _write(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str],
        options: Mapping[str, str],
    ) -> Table:
        if not re.fullmatch(r"\w[\w $.-]*", name):
            raise ValueError(f"{name!r} can't be the name of a stored table")
        folder = f"data/{name}/{_WRITE_COLUMN}={self.number}-{uuid4().hex}"
        self.written.append(folder)
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            df.write.options(**options).partitionBy(*split_by).parquet(
                f"{self.root}/{folder}"
            )
        folders = [folder]
        for _ in split_by:
            folders = self._subfolders(folders)
        return Table(df.schema.json(), list(split_by), folders)

    def _subfolders(self, folders: list[str]) -> list[str]:
        files = Files(self.spark, self.root)
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in files.names(f"{self.root}/{folder}")
        ]


class Store:
    """A versioned table store under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = Files(spark, root)
        self._newest_seen = 0
        self._own_folders: set[str] = set()

    def live(self) -> Version:
        """Return the latest version, or the empty version 0 if nothing has been published."""
        # Versions are contiguous, so exponential search finds the latest without a full listing.
        latest, step = self._newest_seen, 1
        while step:
            if self._files.exists(self._manifest(latest + step)):
                latest += step
                step *= 2
            else:
                step //= 2
        self._newest_seen = latest
        return self._load(latest)

    def version(self, number: int) -> Version:
        """Load a version by number, raising `VersionExpiredError` if it has expired."""
        if number < self._oldest_kept():
            raise VersionExpiredError(f"version {number} of {self.root} is retired")
        return self._load(number)

    def read(self, name: str) -> DataFrame:
        """Read the table from the live version."""
        return self.live().read(name)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next version. Commit any changes on exit, or roll back on error."""
        draft = Draft(self.live())
        try:
            yield draft
        except BaseException:
            self._remove(draft.written)
            raise
        if (draft.tables, draft.notes) != (draft.base.tables, draft.base.notes):
            self._commit(draft)

    def replace(
        self, name: str, df: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish a version that creates or overwrites one table, and return the stored rows."""
        with self.publish() as draft:
            return draft.replace(name, df, split_by)

    def retire(self, keep: int = 2) -> list[str]:
        """Expire all but the latest `keep` versions, along with previously abandoned drafts.

        Obsolete data written by this instance is deleted. Obsolete paths from other runs are
        recorded for external storage cleanup and returned. Retaining two versions lets queries
        that started before the last publish finish.
        """
        latest = self.live().number
        unreferenced = self._own_folders - _with_parents(self._folders(latest, keep))
        self._remove(unreferenced)
        self._own_folders -= unreferenced
        obsolete = self.obsolete_folders(keep)
        oldest_retained = max(latest - keep + 1, 1)
        if oldest_retained > self._oldest_kept():
            marker_path = f"{self.root}/retired/{oldest_retained:010d}.json"
            self._files.create_text(
                marker_path, json.dumps({"obsolete_folders": obsolete}, indent=1)
            )
        return obsolete

    def obsolete_folders(self, keep: int = 2) -> list[str]:
        """List folders from any run that are not referenced by the latest `keep` versions.

        Folders written by other runs are never deleted here; they are left to external cleanup.
        """
        latest = self.live().number
        referenced = self._folders(latest, keep)
        referenced_with_parents = _with_parents(referenced)

        def find_obsolete(parent: str) -> Iterator[str]:
            for name in self._files.names(f"{self.root}/{parent}"):
                folder = f"{parent}/{name}"
                write_match = _WRITE_FOLDER_PATTERN.match(folder)
                if folder in referenced or (
                    write_match and int(write_match["version"]) > latest
                ):
                    continue
                if write_match and folder not in referenced_with_parents:
                    yield f"{self.root}/{folder}"
                elif write_match or parent == "data":
                    yield from find_obsolete(folder)

        return list(find_obsolete("data"))

    def _load(self, number: int) -> Version:
        if number == 0:
            return Version(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._files.read_text(self._manifest(number)))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Version(self.spark, self.root, number, tables, manifest["notes"])

    def _oldest_kept(self) -> int:
        markers = self._files.names(f"{self.root}/retired")
        return int(markers[-1].removesuffix(".json")) if markers else 0

    def _folders(self, latest: int, keep: int) -> set[str]:
        if keep < 1:
            raise ValueError("the live version must be kept")
        versions = map(self._load, range(max(latest - keep, 0) + 1, latest + 1))
        return {folder for version in versions for folder in version.folders()}

    def _commit(self, draft: Draft) -> None:
        tables = {name: table._asdict() for name, table in draft.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": draft.notes}, indent=1)
        try:
            self._files.create_text(self._manifest(draft.number), manifest)
        except FileExistsError:
            self._remove(draft.written)
            raise PublishConflictError(
                f"{self.root} already has a version {draft.number}"
            ) from None
        written = tuple(draft.written)
        self._own_folders.update(
            written, (f for f in draft.folders() if f.startswith(written))
        )
        own_files = [
            f for f in draft.taken_out if f.rpartition("/")[0] in self._own_folders
        ]
        self._own_folders.update(own_files)
        log.info("published version %d of %s", draft.number, self.root)

    def _remove(self, own_folders: Iterable[str]) -> None:
        for folder in own_folders:
            self._files.remove(f"{self.root}/{folder}")

    def _manifest(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"
