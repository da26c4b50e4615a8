"""Audit log for loads, with one entry per finished phase.

Each entry is a small JSON file named after its ID. Writing one does not require a Spark job, so
failures are recorded even when the cluster itself is down.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swathmart.functions.times import utc_now
from swathmart.operators.runs import FAILURE, SUCCESS
from swathmart.sources.files import Files

_SCHEMA = (
    "id bigint, status string, phase string, start_time timestamp_ntz, end_time timestamp_ntz,"
    " last_processed_time timestamp_ntz, rows_processed bigint, error_message string"
)


class RunLog:
    """A run log stored under one directory. Entry IDs increase monotonically; times are UTC."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark, folder)
        self._entries = f"{folder}/entries"
        self._history = f"{folder}/history"

    def read(self) -> DataFrame:
        """Read all entries, including any imported history."""
        paths = [self._entries] if self._files.exists(self._entries) else []
        entries_df = self._spark.read.schema(_SCHEMA).json(paths, mode="FAILFAST")
        if not self._files.exists(self._history):
            return entries_df
        return self._spark.read.schema(_SCHEMA).parquet(self._history).union(entries_df)

    def is_empty(self) -> bool:
        """Return True if the log has no entries and no imported history."""
        return not (
            self._files.names(self._entries) or self._files.exists(self._history)
        )

    def adopt(self, history_df: DataFrame) -> None:
        """Import another log's entries into this empty log, so loads resume from its watermark."""
        if not self.is_empty():
            raise ValueError("only an empty log can adopt a history")
        history_df.to(StructType.fromDDL(_SCHEMA)).write.parquet(self._history)

    def succeeded(
        self, phase: str, started: datetime, rows: int, mark: datetime | None = None
    ) -> None:
        """Record a successful phase and its high-water mark, if any."""
        self._append(
            SUCCESS, phase, started, rows_processed=rows, last_processed_time=mark
        )

    def failed(self, phase: str, started: datetime, error: str) -> None:
        """Record a failed phase and its error message."""
        self._append(FAILURE, phase, started, error_message=error)

    def _append(
        self, status: str, phase: str, started: datetime, **details: object
    ) -> None:
        entry_id = self._last_id() + 1
        entry = {
            "id": entry_id,
            "status": status,
            "phase": phase,
            "start_time": started,
            "end_time": max(started, utc_now()),
            **details,
        }
        line = json.dumps(entry, default=datetime.isoformat)
        self._files.create_text(f"{self._entries}/{entry_id:019d}.json", f"{line}\n")

    def _last_id(self) -> int:
        if file_names := self._files.names(self._entries):
            return int(file_names[-1].removesuffix(".json"))
        if self._files.exists(self._history):
            return self.read().agg(F.greatest(F.max("id"), F.lit(0))).first()[0]
        return 0
