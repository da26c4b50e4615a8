import pytest

from swathmart.operators import paging, search_log
from swathmart.operators.paging import Cursor
from swathmart.operators.search import (
    FILTERS,
    InvalidSearch,
    apply_search,
    parse_search,
    with_parsed_search,
)
from swathmart.plans import fact_table
from swathmart.plans.dashboard import Dashboard
from swathmart.plans.load import Warehouse
from swathmart.queries import dashboard
from swathmart.queries.inputs import read_source_fact
from swathmart.queries.sql import statement
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import (
    assert_same_rows,
    at,
    get_plan_lines,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import make_source_fact, make_observation, make_scene


@pytest.fixture(scope="module")
def fact(spark):
    observations = [
        make_observation("oid_a_1", "2024-12-31 00:00:00"),
        make_observation("oid_aX1", "2025-01-01 10:00:00", lob_status="NOT completed"),
        make_observation("oid_b%", "2025-01-01 10:00:00", ssar_config_id=" 131"),
    ]
    scenes = [
        make_scene("a_1", cycle_number=5, master_wid="MW1"),
        *(make_scene("aX1", 1, frame) for frame in (2, 2, None)),
        make_scene("aX1", None),
    ]
    return make_source_fact(spark, observations, scenes)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"page": "2", "Rc_id": "", "wo_id": None}, {"a_1", "aX1", "b%"}),
        ({"cmd_start": "2025-01-01T10:00"}, {"aX1", "b%"}),
        ({"cmd_end": "2024-12-31"}, set()),
        ({"cmd_end": "2025-01-01T10:00"}, {"a_1"}),
        ({"Ob_id": " a_* "}, {"a_1", "aX1"}),
        ({"ob_id": "\\a\\_1"}, {"a_1"}),
        ({"ob_id": "*\\%"}, {"b%"}),
        ({"rc_id": " 131"}, {"a_1", "aX1"}),
        # A simulated SQL injection attempt is treated as a literal and matches no rows.
        ({"rc_id": "131' OR '1'='1"}, set()),
        ({"L0_status": " Not Completed "}, {"aX1"}),
        ({"cycle": "05"}, {"a_1"}),
        ({"WO_id": "MW*", "cmd_start": "2024-12-31"}, {"a_1"}),
        ({"session_id": "\\"}, set()),
    ],
)
def test_filters(fact, filters, expected):
    result_df = apply_search(fact, filters).tally()
    assert {row.observation_id for row in result_df.collect()} == expected


@pytest.mark.parametrize(
    "filters",
    [{"cmd_start": "2025-02-30"}, {"cycle_no": "seven"}, {"ob_id": "ends in \\"}],
)
def test_invalid_filter_error_includes_filter_name(filters):
    with pytest.raises(InvalidSearch, match=next(iter(filters))):
        parse_search(filters)


def test_single_and_batch_search_parsing_match(spark):
    raw_values = [
        "2025-01-31",
        "2025-01-31T23:59",
        "2025-01-31 23:59:59",
        "2025-02-30",
        "0000-01-01",
    ]
    raw_values += [
        " 2025-01-31",
        "+7",
        "-0",
        "2147483648",
        "1_0",
        "٣",
        " ",
        " Ä* ",
        "SSID_1\\",
    ]
    raw_values += ["ssid_ssid_", "a\\\\", "\\\\\\", "\\a\\_\\*%", "\\\n"]
    requests_df = create_small_dataframe(
        spark, [[value] for value in raw_values], "text string"
    )
    requests_df = requests_df.withColumns(dict.fromkeys(FILTERS, requests_df.text))
    for row in with_parsed_search(requests_df).collect():
        for name in FILTERS:
            if name in row.invalid:
                with pytest.raises(InvalidSearch):
                    parse_search({name: row.text})
            else:
                assert parse_search({name: row.text}) == {name: row.search[name]}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a dashboard with four observations per month, two on each of two days."""
    observations = [
        make_observation(
            f"{month}{day}{hour}",
            f"2025-0{month}-0{day} {hour}:00",
            ssar_config_id=hour,
        )
        for month in "123456"
        for day in "12"
        for hour in ("08", "20")
    ]
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("search")))
    with warehouse.mart.publish() as draft:
        fact_table.write_fact(
            draft, make_source_fact(spark, observations, [make_scene("3120")])
        )
    return Dashboard(warehouse)


@pytest.mark.parametrize(
    "filters",
    [
        {"rc_id": "20", "cmd_start": "2025-03-01", "l0_status": "COMPLETED"},
        {"cmd_start": "2025-03-01T12:00"},
        {"ob_id": "3*"},
    ],
)
def test_pagination_with_precomputed_counts_matches_direct_pagination(stored, filters):
    actual_page = stored.search(filters, page=2, size=6)
    expected_page = paging.get_page_by_number(
        apply_search(stored.fact, filters), page=2, size=6
    )
    assert actual_page[1:] == expected_page[1:]
    assert_same_rows(actual_page.rows, expected_page.rows)


def test_cursor_pagination_prunes_month_partitions(stored):
    page_df = stored.search_after(
        Cursor(at("2025-05-01 20:00"), "5120", None, None, None), size=3
    )
    assert collect_sorted_rows(page_df, "row_no", "refobs_id") == [
        (1, "5108"),
        (2, "4220"),
        (3, "4208"),
    ]
    (partition_filters,) = get_plan_lines(page_df, "PartitionFilters")
    assert "IN (202504,202505)" in partition_filters


def test_filters_are_pushed_down_to_scan(spark, awkward_dir):
    filters = {"rc_id": "131 ", "cmd_start": "2025-01-01"}
    plan = get_physical_plan(
        apply_search(read_source_fact(spark, awkward_dir), filters).catalogue
    )
    assert "EqualTo(ssar_config_id,131)" in plan
    assert "GreaterThanOrEqual(cmd_ssar_start_datetime,2025-01-01T00:00)" in plan


def test_pagination_by_number_cursor_and_index_is_consistent(fact):
    single_page = paging.get_page_by_number(fact, size=100)
    rows = sorted(single_page.rows.collect())
    assert (len(rows), single_page.total_rows, single_page.total_pages) == (34, 34, 1)

    pages = [paging.get_page_by_number(fact, number, size=24) for number in (0, 2, 3)]
    assert [sorted(page.rows.collect()) for page in pages] == [rows[:24], rows[24:], []]

    cursors = [
        Cursor(r.cmd_ssar_start_datetime, r.refobs_id, r.product_name, r.track, r.frame)
        for r in rows
    ]
    for offset in (2, 3, 25):
        next_rows = sorted(
            paging.get_page_after_cursor(fact, cursors[offset - 1], size=4).collect()
        )
        assert [row[1:] for row in next_rows] == [row[1:] for row in rows[offset:][:4]]

    assert collect_sorted_rows(paging.page_index(fact, size=24)) == [
        (1, *cursors[0], 24),
        (2, *cursors[24], 10),
    ]


@pytest.mark.parametrize("job", [dashboard.search_page, dashboard.search_request_pages])
def test_deep_pagination_with_distributed_sort_matches_reference_sql(
    spark, awkward_dir, monkeypatch, job
):
    for module in (paging, search_log):
        monkeypatch.setattr(module, "MAX_SKIPPED_ROWS", -1)
    assert_same_rows(
        job(spark, awkward_dir), run_sql(statement(job.__name__), awkward_dir)
    )
