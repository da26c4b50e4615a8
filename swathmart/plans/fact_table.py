"""Write the fact table to a draft, as a full overwrite or an incremental merge.

The table is partitioned by start year and month and sorted by start time, so time filters prune
partitions and skip most files. Bloom filters provide data skipping for ID lookups. A merge rewrites
only the files with deleted rows and recomputes counts only for the affected days; the new version
shares the rest with the previous one. Nothing is visible until the caller's draft is published.
"""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathmart.functions.times import day_of, is_on_days, month_number, month_of
from swathmart.model import (
    CACHE_TABLE,
    FACT_TABLE,
    WATERMARK_OVERLAP,
    START,
    START_MONTH,
    START_YEAR,
)
from swathmart.operators.changes import get_changed_ids
from swathmart.operators.day_counts import count_days, rows_per_day
from swathmart.operators.fact import SourceFact, StoredFact, starts_within
from swathmart.operators.joins import fits_broadcast, lookup_join, salted_join
from swathmart.operators.rollups import build_rc_cache_from_daily_counts
from swathmart.sources.scratch import Scratch
from swathmart.sources.store import Draft, Version

DAYS_TABLE = f"{FACT_TABLE}_days"
STATS_TABLE = f"{FACT_TABLE}_stats"

# Version metadata keys: the first unarchived year, the watermark for merges by modification time,
# and the catalogue dump the cache was built from, if it wasn't built from the fact table.
FIRST_LIVE_YEAR = "first_live_year"
MODIFIED_WATERMARK = "modified_mark"
CACHED_DUMP = "cached_dump"

# Each Parquet page spans nearly the full range of these columns, so min/max statistics would not
# help with data skipping.
_UNORDERED_COLUMNS = (
    "ssar_config_id",
    "l0_status",
    "scene_no",
    "wkt_polygon",
    "product_name",
    "product_status",
)

PARQUET_OPTIONS = {
    "maxRecordsPerFile": "20000000",
    "parquet.bloom.filter.enabled#observation_id": "true",
    "parquet.bloom.filter.enabled#obs_key": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in _UNORDERED_COLUMNS
    },
}

log = logging.getLogger(__name__)


class FactSize(NamedTuple):
    """The fact table's row count and latest start time (the next load's high-water mark)."""

    rows: int
    last_start: datetime | None


def read_fact(version: Version) -> StoredFact:
    """Read the fact table from a version or draft."""
    return StoredFact(version.read(FACT_TABLE))


def read_daily_counts(version: Version) -> DataFrame:
    """Read a version's daily counts, or compute them with `count_days` if they were not stored."""
    return (
        version.read(DAYS_TABLE)
        if DAYS_TABLE in version
        else count_days(read_fact(version))
    )


def get_fact_size(version: Version) -> FactSize:
    """Return the row count and latest start time of the fact table in a version or draft."""
    totals_df = read_daily_counts(version).selectExpr(
        "zeroifnull(sum(fact_rows))", "max(last_start)"
    )
    size = FactSize(*totals_df.first())
    log.info("the fact has %d rows and ends at %s", *size)
    return size


def write_fact(draft: Draft, fact: SourceFact) -> None:
    """Overwrite the fact table in the draft."""
    draft.drop(FACT_TABLE)
    draft.notes.pop(MODIFIED_WATERMARK, None)
    fact = _exclude_archived_years(draft, fact)
    daily_counts_df = draft.replace(DAYS_TABLE, count_days(fact))
    append_rows(draft, fact.clustered_rows(per_day=rows_per_day(daily_counts_df)))
    follow_fact(draft)


def reload_time_range(
    draft: Draft, source_fact: SourceFact, since: date, before: date | None = None
) -> list[int]:
    """Reload rows with a start time in [`since`, `before`) and return the affected months.

    Without `before` this is an incremental load from a watermark; with it, a backfill. Existing
    rows outside the range are retained unless their observation has moved into it. The operation
    is idempotent.
    """
    updates = _exclude_archived_years(draft, source_fact.starting(since, before))
    ids = updates.catalogue.select("observation_id")
    return _replace_rows(
        draft, updates, ids, expired=starts_within(F.col(START), since, before)
    )


def merge_modified(
    draft: Draft, source_fact: SourceFact, observations: DataFrame, scenes: DataFrame
) -> None:
    """Upsert the observations that were modified or gained a scene since the stored watermark.

    `source_fact` is built from `observations` and `scenes`. Unlike a merge by start time, this
    picks up late-arriving changes to old observations. Falls back to a full rebuild if there is no
    stored watermark. The next watermark is published atomically with the fact table.
    """
    watermarks = [modified_mark(observations)]
    if MODIFIED_WATERMARK in draft.notes:
        watermarks.append(datetime.fromisoformat(draft.notes[MODIFIED_WATERMARK]))
        with Scratch(draft.spark) as scratch:
            changed_ids_df = scratch.table(
                get_changed_ids(observations, scenes, watermarks[-1]), "touched"
            )
            updates = _exclude_archived_years(
                draft, source_fact.of_observations(changed_ids_df)
            )
            _replace_rows(draft, updates, changed_ids_df, expired=F.lit(False))
    else:
        write_fact(draft, source_fact)
    if any(watermarks):
        draft.notes[MODIFIED_WATERMARK] = max(filter(None, watermarks)).isoformat()


def modified_mark(observations: DataFrame) -> datetime | None:
    """Return the watermark from which this dump may be missing changes, or None if it is empty."""
    max_modified = observations.agg(F.max("modified_date")).first()[0]
    return max_modified and max_modified - WATERMARK_OVERLAP


def append_rows(draft: Draft, rows: DataFrame) -> None:
    """Append rows clustered by start time to the fact table, partitioned by year and month."""
    output_df = rows.withColumns(
        {START_YEAR: F.year(START), START_MONTH: month_number(START)}
    )
    draft.append(FACT_TABLE, output_df, [START_YEAR, START_MONTH], PARQUET_OPTIONS)


def follow_fact(draft: Draft) -> None:
    """Drop the statistics and rebuild the chart cache, if any, after the fact table changes.

    This prevents stale statistics or a stale cache from being published.
    """
    draft.drop(STATS_TABLE)
    if CACHE_TABLE in draft:
        write_cache(draft)


def write_cache(draft: Draft) -> None:
    """Build the chart cache from the daily counts of the draft's fact table."""
    draft.notes.pop(CACHED_DUMP, None)
    draft.replace(
        CACHE_TABLE, build_rc_cache_from_daily_counts(read_daily_counts(draft))
    )


def _exclude_archived_years(draft: Draft, fact: SourceFact) -> SourceFact:
    """Filter out archived years, which are immutable and never reloaded into the live table."""
    first_live_year = draft.notes.get(FIRST_LIVE_YEAR)
    return fact.starting(since=date(first_live_year, 1, 1)) if first_live_year else fact


def _replace_rows(
    draft: Draft, updates: SourceFact, ids: DataFrame, expired: Column
) -> list[int]:
    """Replace the rows matching `expired` or `ids` with `updates`. Returns the affected months."""
    day_col = day_of(START).alias("day")
    file_col = F.col("_metadata.file_path").alias("file")
    target_df = draft.read(FACT_TABLE)
    daily_counts_df = read_daily_counts(draft)
    with Scratch(draft.spark) as scratch:
        unexpired_df = (
            target_df.where(~expired)
            .select("observation_id", day_col, file_col)
            .distinct()
        )
        matched_df = lookup_join(unexpired_df, ids, ["observation_id"], "left_semi")
        matched_df = scratch.table(matched_df, "displaced")
        deletes_df = (
            target_df.where(expired)
            .select(day_col, file_col)
            .union(matched_df.select("day", "file"))
        )
        changes_df = deletes_df.unionByName(
            updates.catalogue.select(day_col), allowMissingColumns=True
        )
        affected_days, affected_files = changes_df.agg(
            F.collect_set("day"), F.collect_set("file")
        ).first()
        if not affected_days:
            return []
        rewrite_df = draft.take_out(FACT_TABLE, affected_files).where(~expired)
        retained_df = StoredFact(
            _exclude_ids(rewrite_df, matched_df.select("observation_id"))
        ).rows()
        append_rows(draft, retained_df.unionByName(updates.clustered_rows()))

    new_counts_df = count_days(read_fact(draft).on_days(affected_days))
    draft.replace(
        DAYS_TABLE,
        daily_counts_df.where(~is_on_days("start_day", affected_days)).union(
            new_counts_df
        ),
    )
    follow_fact(draft)
    log.info(
        "rewrote %d files and recounted %d days",
        len(affected_files),
        len(affected_days),
    )
    return sorted(set(map(month_of, affected_days)))


def _exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join stored rows against `ids`, broadcasting small ID sets to avoid a shuffle."""
    if fits_broadcast(ids):
        return rows.join(F.broadcast(ids), "observation_id", "left_anti")
    # Salt by the row index within the file, so even exact duplicates spread across partitions.
    indexed_df = rows.withColumn("place", F.col("_metadata.row_index"))
    retained_df = salted_join(
        indexed_df, ids, ["observation_id"], "left_anti", spread_by=["place"]
    )
    sort_cols = [START, "observation_id", "obs_key", "place"]
    return retained_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
