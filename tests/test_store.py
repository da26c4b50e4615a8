import json
from pathlib import Path

import pytest

from swathmart.sources.scratch import SHARED_FOLDER_SETTING, Scratch, materialize
from swathmart.sources.store import (
    Draft,
    NotPublished,
    PublishConflictError,
    VersionExpiredError,
    Store,
)
from swathmart.sources.tables import create_small_dataframe
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def make_numbers_df(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "n int")


def list_write_paths(store) -> list[Path]:
    return list(Path(store.root).glob("data/*/*"))


def test_draft_tables_are_published_atomically(spark, store):
    store.replace("a", make_numbers_df(spark, 1))
    with store.publish() as draft:
        draft.replace("a", make_numbers_df(spark, 2))
        draft.replace("b", make_numbers_df(spark, 3))
        assert collect_sorted_rows(store.read("a")) == [(1,)]
        with pytest.raises(NotPublished):
            store.read("b")

    assert (
        collect_sorted_rows(store.read("a")),
        collect_sorted_rows(store.read("b")),
    ) == ([(2,)], [(3,)])
    assert collect_sorted_rows(store.version(1).read("a")) == [(1,)]


def test_failed_write_rolls_back_without_orphan_files(spark, store):
    store.replace("a", make_numbers_df(spark, 1))
    original_paths = list_write_paths(store)
    with pytest.raises(Exception, match="made-up"), store.publish() as draft:
        draft.replace("b", make_numbers_df(spark, 2))
        draft.replace(
            "a",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('made-up')) AS n"),
        )

    assert store.live().number == 1
    assert [
        path for path in list_write_paths(store) if any(path.glob("*.parquet"))
    ] == original_paths


def test_second_concurrent_publish_raises_conflict(spark, store):
    with pytest.raises(PublishConflictError), store.publish() as draft:
        draft.replace("a", make_numbers_df(spark, 1))
        Store(spark, store.root).replace("a", make_numbers_df(spark, 2))
    assert collect_sorted_rows(store.read("a")) == [(2,)]
    assert len(list_write_paths(store)) == 1


def test_live_returns_latest_version(spark, store):
    for version_number in range(1, 12):
        with store.publish() as draft:
            draft.notes["number"] = version_number
        assert Store(spark, store.root).live().notes == {"number": version_number}


def test_retire_deletes_only_partitions_unreferenced_by_retained_versions(spark, store):
    store.replace("a", spark.range(4).selectExpr("id", "id % 2 AS half"), ["half"])
    with store.publish() as draft:
        draft.drop_splits("a", [0])
        draft.append("a", spark.range(8, 9).selectExpr("id", "0L AS half"), ["half"])

    store.retire(keep=2)
    assert store.version(1).read("a").count() == 4
    assert [Path(path).name for path in store.obsolete_folders(keep=1)] == ["half=0"]
    store.retire(keep=1)
    assert collect_sorted_rows(store.read("a")) == [(1, 1), (3, 1), (8, 0)]
    assert len(list(Path(store.root).glob("data/a/*/half=*"))) == 2


def test_obsolete_data_from_another_run_is_reported_but_not_deleted(spark, store):
    Store(spark, store.root).replace("a", make_numbers_df(spark, 1))
    (other_run_path,) = list_write_paths(store)
    store.replace("a", make_numbers_df(spark, 2))

    store.retire(keep=1)
    with store.publish() as draft:
        draft.replace("a", make_numbers_df(spark, 3))
        assert store.obsolete_folders(keep=1) == [str(other_run_path)]
    assert other_run_path.exists()


def test_later_run_retires_replaced_version_and_abandoned_draft(spark, store):
    Store(spark, store.root).replace("a", make_numbers_df(spark, 1))
    Draft(store.live()).replace("a", make_numbers_df(spark, 2))
    obsolete_paths = sorted(map(str, list_write_paths(store)))
    (Path(store.root) / "data/a/notes.txt").write_text("someone else's file")
    store.replace("a", make_numbers_df(spark, 3))

    assert store.retire(keep=1) == obsolete_paths
    (record_path,) = Path(store.root).glob("retired/*.json")
    assert json.loads(record_path.read_text()) == {"obsolete_folders": obsolete_paths}
    with pytest.raises(VersionExpiredError):
        Store(spark, store.root).version(1)
    assert collect_sorted_rows(store.read("a")) == [(3,)]


def test_individual_files_can_be_removed_and_retired(spark, tmp_path):
    store = Store(spark, str(tmp_path / "with space"))
    df = store.replace(
        "a b", spark.range(0, 6, 1, 3).selectExpr("id", "0 AS one"), ["one"]
    )
    with store.publish() as draft:
        (file_path,) = df.where("id = 2").select("_metadata.file_path").first()
        assert collect_sorted_rows(draft.take_out("a b", [file_path]), "id") == [
            (2,),
            (3,),
        ]

    assert store.retire(keep=1) == []
    assert collect_sorted_rows(store.read("a b")) == [(0, 0), (1, 0), (4, 0), (5, 0)]
    assert store.live().split_values("a b") == {"0"}


def test_rejects_path_traversal_in_table_name(spark, store):
    with pytest.raises(ValueError, match="name"):
        store.replace("../elsewhere", make_numbers_df(spark, 1))


def test_scratch_tables_are_written_to_shared_folder(spark):
    (path,) = materialize(make_numbers_df(spark, 1), "test").inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in path


def test_scratch_context_deletes_intermediate_tables_and_keeps_result(spark):
    with Scratch(spark) as scratch:
        intermediate_df = scratch.table(make_numbers_df(spark, 1), "test")
        result_df = scratch.result(intermediate_df, "test")
    (path,) = intermediate_df.inputFiles()
    assert not Path(path.removeprefix("file:")).exists()
    assert collect_sorted_rows(result_df) == [(1,)]
