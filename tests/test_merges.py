import pyarrow.parquet as pq
import pytest

from swathmart.model import CACHE_TABLE, FACT_COLUMNS, FACT_TABLE
from swathmart.operators import changes, rollups
from swathmart.operators.day_counts import count_days
from swathmart.operators.fact import SourceFact
from swathmart.plans import archive, fact_table, views
from swathmart.plans.views import Dump
from swathmart.queries.inputs import tables
from swathmart.queries.sql import statement
from swathmart.sources.store import Store
from tests.support.compare import (
    assert_same_rows,
    at,
    get_plan_lines,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import make_source_fact, frame, make_observation, make_scene

START_DATES = {
    "a": "2023-06-01",
    "b": "2024-02-01",
    "c": "2024-07-01",
    "d": "2025-01-15",
}


def make_fact_from_starts(spark, start_dates):
    return make_source_fact(
        spark,
        [make_observation(*pair) for pair in start_dates.items()],
        [make_scene("b")],
    )


@pytest.fixture
def mart(spark, tmp_path):
    store = Store(spark, str(tmp_path / "mart"))
    with store.publish() as draft:
        fact_table.write_fact(draft, make_fact_from_starts(spark, START_DATES))
    return store


@pytest.fixture
def cold(spark, tmp_path):
    return Store(spark, str(tmp_path / "archive"))


def test_column_without_statistics_can_be_filtered(spark, mart):
    fact_df = mart.read(FACT_TABLE)
    columns = (
        pq.read_metadata(fact_df.inputFiles()[0]).row_group(0).to_dict()["columns"]
    )
    columns_with_stats = {
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    }
    assert {
        "observation_id",
        "obs_key",
        "cmd_ssar_start_datetime",
    } <= columns_with_stats
    assert "l0_status" not in columns_with_stats
    filtered_df = fact_df.where("l0_status = 'Completed'").select(*FACT_COLUMNS)
    assert_same_rows(filtered_df, make_fact_from_starts(spark, START_DATES).rows())


def test_reload_rewrites_only_changed_partitions_and_is_idempotent(spark, mart):
    original_paths = set(mart.live().tables[FACT_TABLE].folders)
    current_fact = make_fact_from_starts(
        spark, {"a": START_DATES["a"], "b": "2025-02-01", "c": START_DATES["c"]}
    )

    for expected_months in ([202402, 202501, 202502], [202502]):
        with mart.publish() as draft:
            assert (
                fact_table.reload_time_range(draft, current_fact, at("2025-01-01"))
                == expected_months
            )
        assert_same_rows(fact_table.read_fact(mart.live()).rows(), current_fact.rows())
    unchanged_paths = original_paths.intersection(
        mart.live().tables[FACT_TABLE].folders
    )
    assert {path.rpartition("=")[2] for path in unchanged_paths} == {"202306", "202407"}


def test_merging_one_observation_rewrites_one_file_and_recounts_one_day(
    spark, tmp_path, monkeypatch
):
    def merge(observations):
        source_dfs = frame(spark, "cop_observation", observations), frame(
            spark, "scene", []
        )
        with store.publish() as draft:
            fact_table.merge_modified(draft, SourceFact.of(*source_dfs), *source_dfs)
            fact_table.write_cache(draft)
        return SourceFact.of(*source_dfs), set(store.read(FACT_TABLE).inputFiles())

    def spy_count_days(fact):
        partition_filters.append(get_plan_lines(fact.table, "PartitionFilters"))
        return count_days(fact)

    monkeypatch.setitem(fact_table.PARQUET_OPTIONS, "maxRecordsPerFile", "1")
    store = Store(spark, str(tmp_path))
    partition_filters = []
    days = ("2024-01-01", "2024-01-02", "2024-02-01", "2024-02-02")
    old_records = [
        make_observation(day, day, modified_date="2024-09-01") for day in days
    ]
    latest_record = make_observation("newest")
    _, old_files = merge([*old_records, latest_record])
    monkeypatch.setattr(fact_table, "count_days", spy_count_days)
    updated_record = old_records[0] | {
        "ssar_config_id": "7",
        "modified_date": "2025-02-01",
    }
    current_fact, new_files = merge(
        [
            updated_record,
            *old_records[1:],
            latest_record | {"modified_date": "2024-09-01"},
        ]
    )

    assert (
        len(old_files - new_files),
        len(old_files & new_files),
        len(new_files - old_files),
    ) == (1, 4, 1)
    assert "= 202401" in str(partition_filters)
    assert_same_rows(fact_table.read_fact(store.live()).rows(), current_fact.rows())
    assert_same_rows(
        fact_table.read_daily_counts(store.live()), count_days(current_fact)
    )
    cache_dfs = store.read(CACHE_TABLE), rollups.rc_cache(current_fact)
    assert_same_rows(*(df.drop("updated_at") for df in cache_dfs))


def test_archiving_recovers_from_failure_and_is_idempotent(
    spark, mart, cold, monkeypatch
):
    def read_history():
        return archive.read_full_history(mart.live(), cold)

    def fail_after_copy(draft):
        raise OSError("made-up stop after the copy was published")

    expected = make_fact_from_starts(spark, START_DATES).rows().toArrow()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(archive, "follow_fact", fail_after_copy)
        archive.archive_years(mart, cold, 2025)
    assert_same_rows(read_history().select(*FACT_COLUMNS), expected)

    assert archive.archive_years(mart, cold, 2025) == [2023, 2024]
    assert archive.archive_years(mart, cold, 2025) == []
    with mart.publish() as draft:
        fact_table.write_fact(draft, make_fact_from_starts(spark, START_DATES))
    assert_same_rows(read_history().select(*FACT_COLUMNS), expected)
    assert collect_sorted_rows(
        read_history().where("tier = 'live'"), "observation_id"
    ) == [("d",)]


def test_archive_mismatch_leaves_both_stores_unchanged(mart, cold, monkeypatch):
    def append_corrupted_rows(draft, df):
        fact_table.append_rows(draft, df.replace("Completed", "made-up corruption"))

    monkeypatch.setattr(archive, "append_rows", append_corrupted_rows)
    with pytest.raises(archive.ArchiveMismatchError):
        archive.archive_years(mart, cold, 2025)
    assert (mart.live().number, cold.live().number) == (1, 0)


def test_applying_snapshot_diff_reproduces_new_snapshot(spark, awkward_dir):
    old_df, new_df = tables(
        spark, awkward_dir, "cop_observation_prev", "cop_observation"
    )
    assert_same_rows(
        changes.apply_snapshot_changes(old_df, changes.diff_snapshots(old_df, new_df)),
        new_df,
    )
    assert changes.diff_snapshots(new_df, new_df).isEmpty()


def test_incremental_cache_update_matches_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    *snapshot_dfs, scenes_df = tables(
        spark, awkward_dir, "cop_observation_prev", "cop_observation", "scene"
    )
    old_dump, new_dump = map(Dump, ("old", "new"), snapshot_dfs)
    views.rebuild_cache(store, old_dump, scenes_df)
    for _ in range(2):
        views.update_cache_incrementally(store, old_dump, new_dump, scenes_df)

    expected = run_sql(statement("cache_cells"), awkward_dir)
    assert_same_rows(store.read(CACHE_TABLE).drop("updated_at"), expected)
    with pytest.raises(ValueError, match="holds dump 'new'"):
        views.update_cache_incrementally(
            store, old_dump, Dump("newer", new_dump.observations), scenes_df
        )


def test_cached_period_does_not_read_fact_table(spark):
    cache_df = rollups.rc_cache(make_fact_from_starts(spark, START_DATES), ["yearly"])
    chart_df = rollups.VolumeChart(fact=None, cache=cache_df).answer("yearly")
    assert collect_sorted_rows(chart_df, "label", "count") == [
        ("2023", 1),
        ("2024", 9),
        ("2025", 1),
    ]
