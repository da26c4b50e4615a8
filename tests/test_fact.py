from datetime import date

import pytest
from pyspark.sql import functions as F

from swathmart.model import FACT_COLUMNS, PRODUCTS, START
from swathmart.operators import footprints, paging, rollups, sketches, summaries
from swathmart.operators.fact import SourceFact
from swathmart.operators.search import apply_search
from swathmart.operators.search_log import SearchLog
from swathmart.plans import fact_table
from swathmart.queries.inputs import read_source_fact
from swathmart.queries.sql import statement
from swathmart.sources.store import Store
from swathmart.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    at,
    get_plan_lines,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import (
    make_source_fact,
    make_footprint,
    frame,
    make_observation,
    make_scene,
)

NOW = at("2026-07-01")


def test_scene_with_track_produces_one_row_per_product(spark):
    observation = make_observation(
        "oid_1", cmd_ssar_end_datetime="2025-03-01 10:00:07.120"
    )
    scene = make_scene(
        "1", 12, 34, producegoff_gen_status=None, **make_footprint(0, -1.5, 2, 3)
    )
    fact_df = make_source_fact(spark, [observation], [scene]).rows()

    assert fact_df.columns == list(FACT_COLUMNS)
    assert dict(collect_sorted_rows(fact_df, "product_name", "product_status")) == {
        product: None if product == "GOFF" else "Completed" for product in PRODUCTS
    }
    assert set(
        collect_sorted_rows(fact_df, "obs_key", "cmd_ssar_end_datetime", "wkt_polygon")
    ) == {
        (
            "1_34_12",
            "2025-03-01 10:00:07.12",
            "POLYGON((0.000000 -1.500000,0.000000 3.000000,2.000000 3.000000,"
            "2.000000 -1.500000,0.000000 -1.500000))",
        )
    }


def test_missing_scene_or_null_track_produces_one_audit_row(spark):
    observations = [make_observation("oid_1"), make_observation("oid_2")]
    null_track_scene = make_scene(
        "1", None, 5, master_wid="MW", **make_footprint(0, 0, 1, 1)
    )
    fact_df = make_source_fact(
        spark, observations, [null_track_scene, make_scene("uncatalogued")]
    ).rows()

    scene_columns = FACT_COLUMNS[FACT_COLUMNS.index("track") :]
    nulls = (None,) * len(scene_columns)
    assert collect_sorted_rows(fact_df, "obs_key", *scene_columns) == [
        ("1_5_", *nulls),
        ("2__", *nulls),
    ]


def test_filters_out_observations_with_invalid_start_time(spark):
    start_times = {"a": None, "b": "1999-12-31 23:54:59", "c": "1999-12-31 23:55:00"}
    fact = make_source_fact(
        spark, [make_observation(*pair) for pair in start_times.items()], []
    )
    assert collect_sorted_rows(fact.rows(), "observation_id") == [("c",)]


def test_missing_source_column_fails_fast(spark):
    scenes_df = frame(spark, "scene", []).drop("master_wid")
    with pytest.raises(Exception, match="master_wid"):
        SourceFact.of(frame(spark, "cop_observation", []), scenes_df)


def test_normalizes_source_column_case_and_types(spark):
    scenes_df = frame(
        spark,
        "scene",
        [make_scene("1", master_wid="MW", **make_footprint(0.5, 0, 1, 1))],
    )
    scenes_df = scenes_df.withColumn(
        "corner1_lon", scenes_df["corner1_lon"].cast("double")
    )
    observations_df = frame(spark, "cop_observation", [make_observation("1")])
    row = (
        SourceFact.of(
            observations_df, scenes_df.toDF(*map(str.upper, scenes_df.columns))
        )
        .rows()
        .first()
    )

    assert list(row.asDict()) == list(FACT_COLUMNS)
    assert row.masterwork_order_id == "MW"
    assert row.wkt_polygon.startswith("POLYGON((0.500000 0.000000,")


def test_unit_outcome_uses_max_status(spark):
    scenes = [
        *(make_scene("1", 1, 1, status) for status in ("completed", "Not Completed")),
        *(
            make_scene("1", 1, None, status)
            for status in ("COMPLETED", "Aborted", None)
        ),
    ]
    fact = make_source_fact(
        spark,
        [make_observation("oid_1"), make_observation("1", ssar_config_id="148")],
        scenes,
    )

    assert collect_sorted_rows(
        summaries.unit_statuses(fact), "frame", "rslc_status", "succeeded"
    ) == [
        (None, "completed", True),
        (1, "not completed", False),
    ]
    assert summaries.compute_summary_counts(fact).first().asDict() == {
        "observation_count": 2,
        "session_count": 0,
        "datatake_count": 0,
        "rc_count": 4,
        "l0_success_count": 80,
        "l0_failed_count": 0,
        "dpgs_success_count": 1,
        "dpgs_failed_count": 1,
    }


def test_linked_sessions_can_be_searched_and_counted(spark):
    pairs = [("ssid_1", "oid_1"), ("ssid_1", "1"), ("ssid_12", "1"), ("SSID_1", "2")]
    links_df = frame(
        spark, "session_observation", [{"sess_id": s, "refobs_id": o} for s, o in pairs]
    )
    fact = make_source_fact(
        spark, [make_observation(obs_id) for obs_id in "123"], []
    ).with_sessions(links_df)

    assert collect_sorted_rows(fact.rows(), "observation_id", "sess_id") == [
        ("1", "ssid_1"),
        ("1", "ssid_12"),
        ("2", "SSID_1"),
        ("3", None),
    ]
    summary_df = summaries.compute_summary_counts(
        apply_search(fact, {"Session_id": " 1*"})
    )
    assert collect_sorted_rows(summary_df, "session_count", "observation_count") == [
        (2, 1)
    ]


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    return read_source_fact(spark, awkward_dir)


@pytest.fixture(scope="module")
def stored(spark, source, tmp_path_factory):
    with Store(spark, str(tmp_path_factory.mktemp("mart"))).publish() as draft:
        fact_table.write_fact(draft, source)
    return fact_table.read_fact(draft)


OPERATORS = {
    "summary": lambda fact: summaries.compute_summary_counts(
        apply_search(fact, {"wo_id": "MW2*"})
    ),
    "charts": summaries.period_charts,
    "units": summaries.unit_statuses,
    "trend": summaries.daily_completion_trend,
    "cache": lambda fact: rollups.rc_cache(fact, now=NOW),
    "overall": lambda fact: rollups.overall_summary(fact, NOW),
    "products": rollups.product_status_summary,
    "cycles": rollups.cycle_summary,
    "cube": rollups.status_cube,
    "load_check": rollups.load_check,
    "polygons": footprints.map_polygons,
    "page": lambda fact: paging.get_page_by_number(fact, 7).rows,
    "page_index": paging.page_index,
    "newest": lambda fact: paging.get_latest_product_rows(fact, "GCOV", 30),
    "distincts": lambda fact: sketches.estimate_period_distincts(
        sketches.build_daily_sketches(fact), ["yearly"]
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_results_match_for_source_and_stored_fact(source, stored, operator):
    assert_same_rows(operator(stored), operator(source))


@pytest.mark.parametrize("answers", ["counts", "summaries", "pages"])
def test_search_log_on_stored_fact_matches_reference_sql(
    spark, awkward_dir, stored, answers
):
    search_log = SearchLog(stored, read_table(spark, awkward_dir, "search_request"))
    expected = run_sql(statement(f"search_request_{answers}"), awkward_dir)
    assert_same_rows(getattr(search_log, answers)(), expected)


def test_start_date_filter_prunes_partitions(source, stored):
    date_range = (date(2025, 3, 10), date(2026, 1, 1))
    filtered_df = stored.starting(*date_range).rows()

    (partition_filters,) = get_plan_lines(filtered_df, "PartitionFilters")
    assert all(
        bound in partition_filters for bound in (">= 202503", "<= 202512", "<= 2025)")
    )
    assert_same_rows(filtered_df, source.starting(*date_range).rows())


def test_stored_files_are_sorted_by_start_time(stored, tmp_path):
    files = [path.removeprefix("file://") for path in stored.table.inputFiles()]
    out_of_order_sql = f"""
        FROM read_parquet({files}, filename = true, file_row_number = true)
        QUALIFY {START} < lag({START}) OVER (PARTITION BY filename ORDER BY file_row_number)
    """
    assert run_sql(out_of_order_sql, tmp_path).num_rows == 0


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_point_lookups_by_id_and_key_use_data_skipping(spark, samples, tmp_path):
    with Store(spark, str(tmp_path)).publish() as draft:
        fact_table.write_fact(draft, read_source_fact(spark, str(samples / "sf0.1")))
    fact = fact_table.read_fact(draft)
    target_row = fact.starting(date(2025, 8, 1), date(2025, 9, 1)).rows().first()

    for column in ("observation_id", "obs_key"):
        filtered_df = fact.rows().where(F.col(column) == target_row[column])
        assert 0 < count_scanned_rows(filtered_df) < fact.table.count() / 10


def test_period_charts_prune_unused_scene_columns(source):
    scans = get_plan_lines(summaries.period_charts(source), "ReadSchema")
    (scene_scan,) = (scan for scan in scans if "track" in scan)
    assert scene_scan.count(",") + 1 == len(["observation_id", "track", "frame"]) + 3
