"""Move old years of the fact table to an archive store while keeping the full history queryable.

The live store records its first year in the version metadata, and that value alone determines which
tier serves a given year. It is published atomically with the removal of the archived years, after
the copy has been verified. An interrupted run therefore never loses or duplicates rows, and a rerun
completes it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.model import FACT_COLUMNS, FACT_TABLE, START_YEAR
from swathmart.plans.fact_table import (
    DAYS_TABLE,
    FIRST_LIVE_YEAR,
    append_rows,
    follow_fact,
    read_daily_counts,
)
from swathmart.sources.store import Store, Version


class ArchiveMismatchError(RuntimeError):
    """Raised when the archived copy does not match the live rows, which are left in place."""


def archive_years(mart: Store, archive: Store, before_year: int) -> list[int]:
    """Move the years before `before_year` to the archive, and return those that had rows."""
    with mart.publish() as mart_draft:
        months = [
            m
            for m in map(int, mart_draft.split_values(FACT_TABLE))
            if m // 100 < before_year
        ]
        years = sorted({month // 100 for month in months})
        if not years:
            return []
        should_archive = F.col(START_YEAR).isin(years)
        to_archive_df = mart_draft.read(FACT_TABLE).where(should_archive)

        with archive.publish() as archive_draft:
            if FACT_TABLE in archive_draft:
                archive_draft.drop_splits(FACT_TABLE, months)
            append_rows(archive_draft, to_archive_df)
            _verify_archive(
                to_archive_df, archive_draft.read(FACT_TABLE).where(should_archive)
            )

        mart_draft.drop_splits(FACT_TABLE, months)
        mart_draft.replace(
            DAYS_TABLE,
            read_daily_counts(mart_draft).where(F.year("start_day") >= before_year),
        )
        mart_draft.notes[FIRST_LIVE_YEAR] = before_year
        follow_fact(mart_draft)
    return years


def read_full_history(version: Version, archive: Store) -> DataFrame:
    """Union a version's live and archived fact rows, with a `tier` column for each row's source."""
    live_df = version.read(FACT_TABLE).withColumn("tier", F.lit("live"))
    if FIRST_LIVE_YEAR not in version.notes:
        return live_df
    archived_df = archive.read(FACT_TABLE).where(
        F.col(START_YEAR) < version.notes[FIRST_LIVE_YEAR]
    )
    return live_df.unionByName(archived_df.withColumn("tier", F.lit("archive")))


def _verify_archive(source_df: DataFrame, archived_df: DataFrame) -> None:
    """Check that the row count and an order-independent checksum match for every year."""
    signed_df = source_df.withColumn("sign", F.lit(1)).unionByName(
        archived_df.withColumn("sign", F.lit(-1))
    )
    row_hash = F.xxhash64(*FACT_COLUMNS).cast("decimal(20,0)")
    diff_df = signed_df.groupBy(START_YEAR).agg(
        F.sum("sign").alias("rows"), F.sum(row_hash * F.col("sign")).alias("checksum")
    )
    mismatch = diff_df.where((F.col("rows") != 0) | (F.col("checksum") != 0)).first()
    if mismatch:
        raise ArchiveMismatchError(
            f"the copy of {mismatch[START_YEAR]} differs from the live rows"
        )
