"""Streaming tables that append one part per batch and use compaction to keep the part count low.

Compaction is tiered. With `max_parts` set to 16, every 16th version compacts the parts of the last
16 versions, every 256th those of the last 256, and so on. After n batches, a table has about
16 * log16(n) parts and each row has been rewritten about log16(n) times.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from swathmart.sources.store import Draft, Version

MAX_PARTS = 16


def pop_parts_to_compact(
    draft: Draft, name: str, max_parts: int | None = None
) -> DataFrame | None:
    """Remove any parts due for compaction from the draft and return their rows, or None."""
    fan_in, version_span = max_parts or MAX_PARTS, 1
    while draft.number % (version_span * fan_in) == 0:
        version_span *= fan_in
    parts = (
        draft.written_after(name, draft.number - version_span) if name in draft else []
    )
    return draft.take_out(name, parts) if parts else None


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, partitioned by the `split_by` columns."""

    name: str
    split_by: Sequence[str] = ()

    def add(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Append a batch and return only its rows, as stored."""
        if (to_compact := pop_parts_to_compact(draft, self.name)) is not None:
            draft.append(
                self.name, to_compact.hint("rebalance", *self.split_by), self.split_by
            )
        return draft.append(self.name, rows, self.split_by)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    Rewriting a large table for every small batch would cause heavy write amplification. Instead, a
    batch appends only its own rows, and `fold` merges rows by key on compaction or read. With
    `max_parts` set to 1, every batch rewrites the table, which suits small tables.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    max_parts: int | None = None

    def update(self, draft: Draft, rows: DataFrame) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        if self.max_parts == 1:
            to_compact = draft.read(self.name) if self.name in draft else None
            draft.drop(self.name)
        else:
            to_compact = pop_parts_to_compact(draft, self.name, self.max_parts)
        draft.append(
            self.name,
            rows if to_compact is None else self.fold(rows.unionByName(to_compact)),
        )

    def read(self, version: Version) -> DataFrame:
        """Read the table at `version`, merged to one row per key."""
        rows = version.read(self.name)
        return self.fold(rows) if len(version.tables[self.name].folders) > 1 else rows
