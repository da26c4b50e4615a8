"""The fact table: every observation joined to its scenes, with one row per product.

A scene with a track produces eight rows, one per product. A scene without a track, or an
observation without scenes, produces a single audit row that is null from `track` onward.

Fact rows are wide and repeat most values eight times, so most operators avoid them and query a
`Fact` at the coarsest grain they need. `SourceFact` derives each grain from the source tables,
aggregating scenes before the join; `StoredFact` derives it from a published table. Operators are
written against the shared interface and return the same result for both.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swathmart.functions import geo
from swathmart.functions.expressions import aliased_exprs
from swathmart.functions.outcomes import outcome_mask, succeeded
from swathmart.functions.text import observation_id
from swathmart.functions.times import (
    day_of,
    is_on_days,
    month_number,
    month_of,
    timestamp_literal,
)
from swathmart.model import (
    EARLIEST_START,
    END,
    FACT_COLUMNS,
    PRODUCTS,
    START,
    START_MONTH,
    START_YEAR,
    presence_column,
    product_column,
    status_column,
)
from swathmart.operators.joins import lookup_join, salted_join
from swathmart.sources import schemas

# An observation without scenes has one audit row, which counts as one unsuccessful unit.
NO_SCENE_TOTALS = {"fact_rows": 1, "units": 1, "succeeded_units": 0}

# Maximum and minimum fact rows written per task. Within these bounds, cores get equal shares.
_ROWS_PER_TASK = (8_000_000, 20_000)

_ORDER_COLUMNS = [product_column(product, "workorder_id") for product in PRODUCTS]
_STATUS_COLUMNS = [status_column(product) for product in PRODUCTS]


class Fact(ABC):
    """Interface to the fact table or a filtered subset of it.

    The rows of an observation id are always the cross product of its catalogue rows and its scenes.
    Loads preserve this invariant by replacing all rows of an id, and filters by each testing a
    single observation or scene column.
    """

    @property
    @abstractmethod
    def spark(self) -> SparkSession:
        """The Spark session used to read the fact table."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return `FACT_COLUMNS`, with one row per product."""

    @abstractmethod
    def scene_rows(self) -> DataFrame:
        """Return the fact table with products pivoted into columns.

        Besides the observation and scene columns, each row has `fact_rows` (the number of fact rows
        it represents), `has_polygon`, and `<product>_status` and `has_<product>` for each product.
        """

    @abstractmethod
    def tally(self, *columns: str, **aggregates: str) -> DataFrame:
        """Return partial aggregates by `observation_id` and `columns`, for further aggregation.

        Each row has `fact_rows` and the named SQL aggregates over the scene columns of
        `scene_rows`. Grouping keys are not necessarily unique, and an audit row's aggregates may be
        null.
        """

    @abstractmethod
    def unit_totals(self, *columns: str) -> DataFrame:
        """Return `fact_rows`, `units` and `succeeded_units` by id and observation `columns`.

        If an id has several rows, `fact_rows` is additive but the unit counts repeat on each row.
        """

    @abstractmethod
    def daily_rows(self, *columns: str) -> DataFrame:
        """Return `fact_rows` by `start_day` and the given observation columns."""

    @abstractmethod
    def where(self, column: str, predicate: Callable[[Column], Column]) -> Self:
        """Filter on an observation or scene column. `predicate` must reject nulls."""

    def rows_per_day(self) -> dict[date, int]:
        """Collect row counts by start day. The result has one entry per day at any data volume."""
        return dict(self.daily_rows().collect())

    def first_outlines(self) -> Self:
        """Return a subset with at least each observation's polygons of lowest track and frame."""
        return self.where("track", F.isnotnull)

    def starting(self, since: date | None = None, before: date | None = None) -> Self:
        """Filter to rows that start at or after `since` and before `before`."""
        return self.where(START, lambda start: starts_within(start, since, before))

    def on_days(self, days: Sequence[date]) -> Self:
        """Filter to rows that start on any of the given days."""
        if not days:
            return self.where(START, lambda _: F.lit(False))
        # A timestamp range can be pushed down to Parquet, but a filter on the derived date can't.
        bounds = timestamp_literal(min(days)), timestamp_literal(
            datetime.combine(max(days), datetime.max.time())
        )
        return self.where(
            START, lambda start: start.between(*bounds) & is_on_days(START, days)
        )


def starts_within(start: Column, since: date | None, before: date | None) -> Column:
    """Build a predicate for `since <= start < before`. Either bound may be None."""
    condition = start >= timestamp_literal(since) if since else start.isNotNull()
    return condition & (start < timestamp_literal(before)) if before else condition


def count_units(scene_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `fact_rows`, `units` and `succeeded_units` by `keys`.

    `keys` must include the observation id.
    """
    units = scene_rows.groupBy(*keys, "track", "frame").agg(
        *aliased_exprs(fact_rows="sum(fact_rows)"),
        F.bit_or(outcome_mask()).alias("outcome"),
    )
    return units.groupBy(*keys).agg(
        *aliased_exprs(fact_rows="sum(fact_rows)", units="count(*)"),
        F.count_if(succeeded(F.col("outcome"))).alias("succeeded_units"),
    )


def _aggregate_totals(
    scene_rows: DataFrame, keys: Sequence[str], aggregates: dict[str, str]
) -> DataFrame:
    grouped = scene_rows.groupBy("observation_id", *keys)
    return grouped.agg(*aliased_exprs(fact_rows="sum(fact_rows)", **aggregates))


def project_observations(
    observations: DataFrame, since: datetime = EARLIEST_START
) -> DataFrame:
    """Select the fact table's observation columns for rows that start at or after `since`."""
    typed = schemas.cast_to_schema(observations, schemas.OBSERVATION)
    return typed.where(F.col(START) >= timestamp_literal(since)).select(
        observation_id(),
        START,
        "ssar_config_id",
        "datatake_id",
        *aliased_exprs(
            sess_id="string(NULL)",
            cmd_ssar_end_datetime=f"string({END})",
            l0_status="lob_status",
            dump_orbit="dumping_orbit",
        ),
    )


def project_scenes(scenes: DataFrame) -> DataFrame:
    """Select the fact table's scene columns, in a compact form for shuffling.

    A scene without a track exposes only its frame, and only as part of `obs_key`.
    """
    track_dependent_columns = {
        "masterwork_order_id": "master_wid",
        "cycle_no": "cycle_number",
        **{
            name: name for name in ("frame", "scene_no", "crid_id", *geo.CORNER_COLUMNS)
        },
        **{status_column(p): product_column(p, "gen_status") for p in PRODUCTS},
    }
    return schemas.cast_to_schema(scenes, schemas.SCENE).selectExpr(
        "id AS scene_id",
        "observation_id",
        "track",
        "frame AS key_frame",
        f"IF(track IS NULL, 1, {len(PRODUCTS)}) AS fact_rows",
        *(
            f"IF(track IS NULL, NULL, {source}) AS {name}"
            for name, source in track_dependent_columns.items()
        ),
        *_ORDER_COLUMNS,
    )


def _add_derived_columns(scenes: DataFrame) -> DataFrame:
    """Add columns derived from the `project_scenes` columns, which are null if no scene matched."""
    frame_track_sql = "nvl(string(key_frame), ''), nvl(string(track), '')"
    return scenes.withColumns(
        {
            "obs_key": F.expr(f"concat_ws('_', observation_id, {frame_track_sql})"),
            "wkt_polygon": geo.to_wkt_polygon(geo.SCENE_OUTLINE),
            "has_polygon": geo.all_coordinates_not_null(geo.SCENE_OUTLINE),
            "fact_rows": F.expr("nvl(fact_rows, 1)"),
            **dict.fromkeys(map(presence_column, PRODUCTS), F.isnotnull("track")),
        }
    )


def unpivot_products(scene_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot `SourceFact.scene_rows` into fact rows in one pass, keeping any `extra_columns`.

    Only the product names are exploded. Selecting each product's values by position afterwards lets
    Spark prune the work order or status columns when a query doesn't use them.
    """
    product_literals = ", ".join(f"'{product}'" for product in PRODUCTS)
    exploded = scene_rows.selectExpr(
        "*",
        f"posexplode_outer(IF(track IS NULL, NULL, array({product_literals}))) AS (at, product_name)",
    )
    product_exprs = {
        "product_workorder_id": f"elt(at + 1, {', '.join(_ORDER_COLUMNS)})",
        "product_status": f"elt(at + 1, {', '.join(_STATUS_COLUMNS)})",
    }
    columns = (
        f"{product_exprs[name]} AS {name}" if name in product_exprs else name
        for name in FACT_COLUMNS
    )
    return exploded.selectExpr(*extra_columns, *columns)


def count_rows_per_observation(scenes: DataFrame) -> DataFrame:
    """Count `fact_rows` per catalogue row for each observation id in `project_scenes` output."""
    return _aggregate_totals(scenes, [], {})


def session_links(links: DataFrame) -> DataFrame:
    """Return the non-null (`sess_id`, `observation_id`) pairs in `links`, including duplicates."""
    return links.select("sess_id", observation_id()).dropna()


def _scene_partition_id(
    rows_per_day: Mapping[date, int], num_partitions: int
) -> Column:
    """Assign scenes to evenly sized partitions, by range across days and by hash within a day."""
    total_rows, day_ranges = 0, {}
    for day, row_count in sorted(rows_per_day.items()):
        day_ranges[day] = [total_rows, row_count]
        total_rows += row_count
    # Key the map by month to keep lookups short, then index an array by day of month.
    ranges_by_month = {month_of(day): [None] * 31 for day in day_ranges}
    for day, day_range in day_ranges.items():
        ranges_by_month[month_of(day)][day.day - 1] = day_range
    range_lookup = F.from_json(
        F.lit(json.dumps(ranges_by_month)), "map<string, array<array<long>>>"
    )
    day_range = range_lookup.cast("map<int, array<array<long>>>")[month_number(START)][
        F.day(START) - 1
    ]
    row_offset = day_range[0] + F.pmod(
        F.xxhash64("observation_id", "scene_id"), day_range[1]
    )
    return (row_offset * num_partitions / max(total_rows, 1)).cast("int")


@dataclass(frozen=True)
class SourceFact(Fact):
    """A fact table derived from the source tables. Create it with `SourceFact.of`."""

    catalogue: DataFrame
    scenes: DataFrame
    keeps_sceneless: bool = True

    @classmethod
    def of(
        cls,
        observations: DataFrame,
        scenes: DataFrame,
        since: datetime = EARLIEST_START,
    ) -> Self:
        """Build from an observation catalogue and a scene table, excluding starts before `since`."""
        return cls(project_observations(observations, since), project_scenes(scenes))

    def with_sessions(self, links: DataFrame) -> Self:
        """Populate `sess_id`, repeating each row per session and keeping rows without a session."""
        pairs = session_links(links)
        joined = salted_join(
            pairs.distinct(),
            self.catalogue.drop("sess_id"),
            ["observation_id"],
            "right",
            spread_by=["sess_id"],
            sample_from=pairs,
        )
        return replace(self, catalogue=joined)

    def of_observations(self, ids: DataFrame) -> Self:
        """Filter to rows whose `observation_id` is in `ids`."""
        return replace(
            self, catalogue=self.catalogue.join(ids, "observation_id", "left_semi")
        )

    def without_sceneless(self) -> Self:
        """Exclude observations that have no scenes."""
        return replace(self, keeps_sceneless=False)

    @property
    def spark(self) -> SparkSession:
        return self.catalogue.sparkSession

    def rows(self) -> DataFrame:
        return unpivot_products(self.scene_rows())

    def clustered_rows(
        self, *extra_columns: str, per_day: Mapping[date, int] | None = None
    ) -> DataFrame:
        """Return `rows` in balanced partitions of consecutive days, each sorted by start and id.

        Partition boundaries come from `rows_per_day`, which the caller may supply as `per_day`, so
        the join isn't rerun for sampling. Rows are shuffled and sorted before the unpivot.
        """
        per_day = self.rows_per_day() if per_day is None else per_day
        min_partitions, max_partitions = (
            sum(per_day.values()) // limit + 1 for limit in _ROWS_PER_TASK
        )
        cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(math.ceil(min_partitions / cores) * cores, max_partitions)
        partition_id = _scene_partition_id(per_day, num_partitions)
        partitioned = self._join_many(self.scenes, ["scene_id"]).repartitionById(
            num_partitions, partition_id
        )
        ordered = partitioned.sortWithinPartitions(START, "observation_id")
        return unpivot_products(_add_derived_columns(ordered), *extra_columns)

    def first_outlines(self) -> Self:
        # Each task shuffles only its lowest-ranked scenes, before any WKT polygon is built.
        scene_rank = F.rank().over(
            Window.partitionBy("observation_id").orderBy("track", "frame")
        )
        ranked = self.scenes.where(
            geo.all_coordinates_not_null(geo.SCENE_OUTLINE)
        ).withColumn("rank", scene_rank)
        return replace(
            self, scenes=ranked.where("rank = 1").drop("rank"), keeps_sceneless=False
        )

    def scene_rows(self) -> DataFrame:
        return _add_derived_columns(self._join_many(self.scenes, ["scene_id"]))

    def tally(self, *columns: str, **aggregates: str) -> DataFrame:
        scene_columns = [name for name in columns if name not in self.catalogue.columns]
        totals = _aggregate_totals(
            _add_derived_columns(self.scenes), scene_columns, aggregates
        )
        if scene_columns:
            joined = self._join_many(totals, scene_columns).fillna({"fact_rows": 1})
        else:
            joined = self._join_one(totals)
        return joined.select("observation_id", *columns, "fact_rows", *aggregates)

    def unit_totals(self, *columns: str) -> DataFrame:
        joined = self._join_one(count_units(self.scenes, ["observation_id"]))
        return joined.select("observation_id", *columns, *NO_SCENE_TOTALS)

    def daily_rows(self, *columns: str) -> DataFrame:
        grouped = self.tally(START, *columns).groupBy(
            day_of(START).alias("start_day"), *columns
        )
        return grouped.agg(*aliased_exprs(fact_rows="sum(fact_rows)"))

    def where(self, column: str, predicate: Callable[[Column], Column]) -> Self:
        condition = predicate(F.col(column))
        if column in self.catalogue.columns:
            return replace(self, catalogue=self.catalogue.where(condition))
        return replace(self, scenes=self.scenes.where(condition), keeps_sceneless=False)

    def _join_one(self, totals: DataFrame) -> DataFrame:
        """Join the catalogue to scene totals that have one row per observation."""
        how = "left" if self.keeps_sceneless else "inner"
        defaults = {
            name: n for name, n in NO_SCENE_TOTALS.items() if name in totals.columns
        }
        return self.catalogue.join(totals, "observation_id", how).fillna(defaults)

    def _join_many(self, scenes: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Join the catalogue to scene rows, which may be heavily skewed by observation."""
        return lookup_join(
            scenes,
            self.catalogue,
            ["observation_id"],
            "right" if self.keeps_sceneless else "inner",
            spread_by=spread_by,
            sample_from=self.scenes,
        )


@dataclass(frozen=True)
class StoredFact(Fact):
    """A stored fact table. If partitioned by year and month, start filters prune partitions."""

    table: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.table.sparkSession

    def rows(self) -> DataFrame:
        return self.table.select(*FACT_COLUMNS)

    def scene_rows(self) -> DataFrame:
        return self.table.selectExpr(
            "*",
            "1 AS fact_rows",
            "wkt_polygon IS NOT NULL AS has_polygon",
            *(f"product_name = '{p}' AS {presence_column(p)}" for p in PRODUCTS),
            *(
                f"IF(product_name = '{p}', product_status, NULL) AS {status_column(p)}"
                for p in PRODUCTS
            ),
        )

    def tally(self, *columns: str, **aggregates: str) -> DataFrame:
        return _aggregate_totals(self.scene_rows(), columns, aggregates)

    def unit_totals(self, *columns: str) -> DataFrame:
        return count_units(self.scene_rows(), ["observation_id", *columns])

    def daily_rows(self, *columns: str) -> DataFrame:
        grouped = self.table.groupBy(day_of(START).alias("start_day"), *columns)
        return grouped.agg(*aliased_exprs(fact_rows="count(*)"))

    def where(self, column: str, predicate: Callable[[Column], Column]) -> Self:
        return replace(self, table=self.table.where(predicate(F.col(column))))

    def starting(self, since: date | None = None, before: date | None = None) -> Self:
        first = since or date.min
        last = _last_instant_before(before) if before else date.max
        return (
            super()
            .starting(since, before)
            ._in_folders(
                f"{START_YEAR} BETWEEN {first.year} AND {last.year}"
                f" AND {START_MONTH} BETWEEN {month_of(first)} AND {month_of(last)}"
            )
        )

    def on_days(self, days: Sequence[date]) -> Self:
        months = sorted({month_of(day) for day in days})
        return super().on_days(days)._in_folders(F.col(START_MONTH).isin(months))

    def _in_folders(self, condition: Column | str) -> Self:
        """Apply an explicit partition filter, since Spark can't infer one from the start time."""
        is_partitioned = START_MONTH in self.table.columns
        return (
            replace(self, table=self.table.where(condition)) if is_partitioned else self
        )


def _last_instant_before(cutoff: date) -> datetime:
    return datetime.fromisoformat(cutoff.isoformat()) - timedelta(microseconds=1)
