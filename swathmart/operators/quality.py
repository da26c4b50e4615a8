"""Data quality checks to run on the source tables before building the fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swathmart.functions import geo
from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.text import observation_id
from swathmart.operators.joins import lookup_join, salted_join
from swathmart.sources.scratch import materialize

# Group each strip's frames into blocks of 2^12 frame numbers to bound the group size.
_FRAME_BLOCK_BITS = 12


def _catalogue_ids(observations: DataFrame) -> DataFrame:
    return observations.select(observation_id())


def flag_scenes(scenes: DataFrame, observations: DataFrame) -> DataFrame:
    """Add `problems`: issues that would drop or distort a scene in the fact table; empty if none.

    Duplicate units and units of unknown observations are found on a narrow projection and
    materialized. There are usually few enough to flag the wide scene rows without a shuffle.
    """
    unit_keys = ["observation_id", "track", "frame"]
    units = salted_join(
        scenes.groupBy(*unit_keys).agg(
            *aliased_exprs(newest_id="max(id)", copies="count(*)")
        ),
        _catalogue_ids(observations).distinct().withColumn("known", F.lit(True)),
        ["observation_id"],
        "left",
        spread_by=["track", "frame"],
        sample_from=scenes,
    )
    flagged_units = units.where("copies > 1 OR known IS NULL").select(
        F.struct(*unit_keys).alias("unit"),
        "newest_id",
        F.isnull("known").alias("uncatalogued"),
    )
    keyed_scenes = scenes.withColumn("unit", F.struct(*unit_keys))
    flagged_units = materialize(flagged_units, "suspect-units")
    joined = lookup_join(
        keyed_scenes, flagged_units, ["unit"], "left", spread_by=["id"]
    )

    problem_conditions = {
        "unknown_observation": F.col("uncatalogued"),
        "no_track": F.isnull("track"),
        "no_frame": F.isnull("frame"),
        "missing_corner": ~geo.all_coordinates_not_null(geo.SCENE_OUTLINE),
        "corner_range": ~geo.all_coordinates_in_range(geo.SCENE_OUTLINE),
        "time_order": F.expr("scene_end_time < scene_start_time"),
        "repeated_unit": F.expr("id < newest_id"),
    }
    problem_labels = (
        F.when(condition, name) for name, condition in problem_conditions.items()
    )
    return joined.select(
        *scenes.columns, F.concat_ws(",", *problem_labels).alias("problems")
    )


def count_problems(quarantined: DataFrame) -> DataFrame:
    """Count the quarantined scenes with each `problem`."""
    problems = quarantined.select(F.explode(F.split("problems", ",")).alias("problem"))
    return problems.groupBy("problem").agg(F.count("*").alias("scenes"))


def check_referential_integrity(
    observations: DataFrame, ids_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each table's observation ids against the catalogue before using them as join keys.

    `ids_by_table` maps each table name to a single-column DataFrame of ids. All tables are counted
    per id in a single shuffle.
    """
    tables = [_catalogue_ids(observations), *ids_by_table.values()]
    tagged_ids = (
        ids.toDF("id").withColumn("table_no", F.lit(i)) for i, ids in enumerate(tables)
    )
    counts_by_id = (
        reduce(DataFrame.unionByName, tagged_ids)
        .groupBy("id")
        .agg(
            *aliased_exprs(
                **{f"rows_{i}": f"count_if(table_no = {i})" for i in range(len(tables))}
            )
        )
        .selectExpr("*", "nvl2(id, rows_0, NULL) AS catalogued")
    )
    report_structs = ", ".join(f"""struct(
            zeroifnull(sum(rows_{i})) AS total_rows,
            zeroifnull(sum(IF(id IS NULL, rows_{i}, 0))) AS null_rows,
            zeroifnull(sum(IF(catalogued = 0, rows_{i}, 0))) AS orphan_rows,
            count_if(catalogued = 0 AND rows_{i} > 0) AS orphan_ids,
            zeroifnull(sum(IF(catalogued > 1, rows_{i}, 0))) AS ambiguous_rows,
            count_if(catalogued > 0 AND rows_{i} = 0) AS unreferenced_ids
        )""" for i in range(1, len(tables)))
    table_reports = F.explode(F.map_from_arrays(F.lit(list(ids_by_table)), "reports"))
    return (
        counts_by_id.agg(*aliased_exprs(reports=f"array({report_structs})"))
        .select(table_reports.alias("table_name", "report"))
        .select("table_name", "report.*")
    )


def reconcile_scene_counts(observations: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return catalogue rows that have no scenes or whose scene count doesn't match `num_scenes`."""
    has_track_and_frame = F.col("track").isNotNull() & F.col("frame").isNotNull()
    actual_counts = (
        scenes.groupBy("observation_id", "track", "frame")
        .count()
        .groupBy("observation_id")
        .agg(
            F.sum("count").alias("scene_rows"),
            F.count_if(has_track_and_frame).alias("framed_scenes"),
        )
    )
    declared_count = F.col("num_scenes")
    state = (
        F.when(F.col("scene_rows") == 0, "no_scenes")
        .when(declared_count.isNull(), "undeclared")
        .when(F.col("framed_scenes") < declared_count, "short")
        .when(F.col("framed_scenes") > declared_count, "surplus")
    )
    return (
        observations.withColumn("observation_id", observation_id())
        .join(actual_counts, "observation_id", "left")
        .select("refobs_id", "lob_status", "num_scenes", "scene_rows", "framed_scenes")
        .fillna(0, ["scene_rows", "framed_scenes"])
        .withColumn("state", state)
        .where(F.col("state").isNotNull())
    )


def find_frame_gaps(scenes: DataFrame) -> DataFrame:
    """Find ranges of missing frame numbers within each strip (observation and track).

    Gaps are detected within blocks of frame numbers and then between adjacent blocks, so a very
    long strip is spread across many tasks.
    """
    strip_keys = ["observation_id", "track"]
    blocks = (
        scenes.where(F.col("track").isNotNull() & F.col("frame").isNotNull())
        .groupBy(*strip_keys, F.shiftright("frame", _FRAME_BLOCK_BITS).alias("block"))
        .agg(F.sort_array(F.collect_set("frame")).alias("frames"))
    )
    within_blocks = blocks.select(
        *strip_keys, "frames", F.posexplode_outer("frames").alias("at", "frame")
    )
    within_blocks = within_blocks.select(
        *strip_keys, F.get("frames", F.col("at") - 1).alias("previous"), "frame"
    )
    previous_block_max = F.lag(F.array_max("frames")).over(
        Window.partitionBy(*strip_keys).orderBy("block")
    )
    between_blocks = blocks.select(
        *strip_keys,
        previous_block_max.alias("previous"),
        F.array_min("frames").alias("frame"),
    )
    gap_size = F.col("frame").cast("long") - F.col("previous") - 1
    return (
        within_blocks.unionByName(between_blocks)
        .where(gap_size > 0)
        .select(
            *strip_keys,
            (F.col("previous") + 1).alias("first_missing"),
            (F.col("frame") - 1).alias("last_missing"),
            gap_size.alias("missing_frames"),
        )
    )
