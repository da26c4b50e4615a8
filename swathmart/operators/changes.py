"""Detect changes between catalogue snapshots and between versions of the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.text import observation_id, quoted
from swathmart.functions.times import day_of, timestamp_literal
from swathmart.model import START
from swathmart.operators.fact import (
    project_observations,
    count_rows_per_observation,
    project_scenes,
)
from swathmart.operators.joins import lookup_join
from swathmart.operators.rollups import cache_cells
from swathmart.sources.scratch import materialize

_STALE_COUNTS = {
    "merged_rows": "sum(merged)",
    "rebuilt_rows": "sum(rebuilt)",
    "only_merged": "sum(greatest(merged - rebuilt, 0))",
    "only_rebuilt": "sum(greatest(rebuilt - merged, 0))",
}


def diff_snapshots(old: DataFrame, new: DataFrame, key: str = "refobs_id") -> DataFrame:
    """Return one row per key that differs between two snapshots. The key must be unique in each.

    `change` is `insert`, `update` or `delete`, and `changed_columns` lists the columns that differ
    in an update. The `old` and `new` structs hold the full row from each side, or null if absent.
    """
    row_struct = F.struct(*map(quoted, new.columns))
    changed_columns = (
        F.when(F.expr(f"old.{quoted(name)} IS DISTINCT FROM new.{quoted(name)}"), name)
        for name in sorted(new.columns)
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        old.select(key, row_struct.alias("old"))
        .join(new.select(key, row_struct.alias("new")), key, "full")
        .where("old IS DISTINCT FROM new")
        .select(
            key,
            change_type.alias("change"),
            F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            "old",
            "new",
        )
    )


def apply_snapshot_changes(
    old: DataFrame, changes: DataFrame, key: str = "refobs_id"
) -> DataFrame:
    """Rebuild the new snapshot by applying the output of `diff_snapshots` to the old one."""
    upserts = changes.where("change != 'delete'").select("new.*")
    return upserts.unionByName(old.join(changes, key, "left_anti"))


def get_changed_ids(
    observations: DataFrame, scenes: DataFrame, watermark: datetime
) -> DataFrame:
    """Return distinct observation IDs with a catalogue change or new scene at or after `watermark`."""
    modified = observations.where(
        F.col("modified_date") >= timestamp_literal(watermark)
    )
    ids_with_new_scenes = scenes.where(
        F.col("parsed_at") >= timestamp_literal(watermark)
    ).select("observation_id")
    return ids_with_new_scenes.union(modified.select(observation_id())).distinct()


def compute_cache_deltas(
    old: DataFrame, new: DataFrame, scenes: DataFrame
) -> DataFrame:
    """Compute the delta for each chart cache entry when the catalogue changes from `old` to `new`.

    Catalogue rows with the same ID, start day and configuration on both sides cancel out. Scenes
    are counted only for the remaining rows.
    """
    signed = project_observations(new).withColumn("sign", F.lit(1))
    signed = signed.unionByName(project_observations(old).withColumn("sign", F.lit(-1)))
    deltas = signed.groupBy(
        "observation_id", day_of(START).alias("start_day"), "ssar_config_id"
    )
    deltas = materialize(
        deltas.agg(*aliased_exprs(sign="sum(sign)")).where("sign != 0"), "moved"
    )
    affected_scenes = lookup_join(
        project_scenes(scenes),
        deltas.select("observation_id"),
        ["observation_id"],
        "left_semi",
        spread_by=["scene_id"],
    )
    with_row_counts = deltas.join(
        count_rows_per_observation(affected_scenes), "observation_id", "left"
    )
    return cache_cells(
        with_row_counts.withColumn("fact_rows", F.expr("nvl(fact_rows, 1) * sign"))
    )


def find_stale_observations(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find observations whose rows differ between two tables, compared as multisets of full rows.

    `kind` is `missing` if `merged` lacks the ID, `left_over` if `rebuilt` lacks it, and `changed`
    otherwise.
    """
    combined = merged.withColumn("is_merged", F.lit(True))
    combined = combined.unionByName(rebuilt.withColumn("is_merged", F.lit(False)))
    kind_sql = (
        "CASE 0 WHEN sum(merged) THEN 'missing' WHEN sum(rebuilt) THEN 'left_over'"
    )
    return (
        combined.groupBy(*merged.columns)
        .agg(
            *aliased_exprs(
                merged="count_if(is_merged)", rebuilt="count_if(NOT is_merged)"
            )
        )
        .groupBy("observation_id")
        .agg(*aliased_exprs(kind=f"{kind_sql} ELSE 'changed' END", **_STALE_COUNTS))
        .where("only_merged + only_rebuilt > 0")
    )


def find_stale_after_merge(
    previous: DataFrame, current: DataFrame, scenes: DataFrame, watermark: datetime
) -> DataFrame:
    """Find observations left stale by a merge at start-time `watermark`, versus a full rebuild.

    Both fact tables have the same scenes, so they can differ only in their catalogue rows. These
    are compared with `find_stale_observations`, and the counts are multiplied by the number of
    fact rows per catalogue row.
    """
    in_merge_window = F.col(START) >= timestamp_literal(watermark)
    rebuilt = project_observations(current)
    upserts = rebuilt.where(in_merge_window)
    retained = (
        project_observations(previous)
        .where(~in_merge_window)
        .join(upserts, "observation_id", "left_anti")
    )
    stale = find_stale_observations(retained.unionByName(upserts), rebuilt)
    with_row_counts = stale.join(
        count_rows_per_observation(project_scenes(scenes)), "observation_id", "left"
    )
    scaled_counts = {name: f"{name} * nvl(fact_rows, 1)" for name in _STALE_COUNTS}
    return with_row_counts.select(
        "observation_id", "kind", *aliased_exprs(**scaled_counts)
    )
