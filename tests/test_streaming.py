"""Test each streaming job over several micro-batches, simulating a crash and restart between them."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from swathmart.operators import summaries
from swathmart.sources.store import Store
from swathmart.streaming import (
    catalogue_upsert,
    daily_rollup,
    fact_append,
    late_scenes,
    monthly_chart,
    overdue,
    runner,
    session_links,
    sql_guard,
    tables,
    work_orders,
)
from swathmart.streaming.runner import Pace
from swathmart.streaming.tables import AppendOnlyTable, KeyedTable
from tests.support.compare import assert_same_rows, at, collect_sorted_rows
from tests.support.tables import (
    make_source_fact,
    frame,
    make_observation,
    make_scene,
    write_parquet_tables,
)


@pytest.fixture(autouse=True)
def early_merges(monkeypatch):
    """Compact parts every second version so that even these short streams exercise compaction."""
    monkeypatch.setattr(tables, "MAX_PARTS", 2)


class StreamHarness:
    """Run a streaming job with one input directory per source table."""

    def __init__(
        self, spark, folder: Path, job, source_tables: list[str], *static_inputs
    ):
        self.target = str(folder / "target")
        self._spark = spark
        self._folder = folder
        self._job = job
        self._deliveries = 0
        self._arguments = [
            *(write_parquet_tables(folder / name) for name in source_tables),
            self.target,
            *static_inputs,
        ]

    def deliver(self, subdir: str = "", **tables):
        """Write input files, run the job with a forced replay of its previous batch, and return its output."""
        for name, rows in tables.items():
            write_parquet_tables(
                self._folder / name / str(self._deliveries) / subdir, **{name: rows}
            )
        # Without the commit file, Spark treats the batch as having failed after writing its output.
        for commit_file in Path(self.target).glob(
            f"checkpoint/commits/*{self._deliveries - 1}*"
        ):
            commit_file.unlink()
        self._deliveries += 1
        self._job.start(self._spark, *self._arguments).awaitTermination()
        return self._job.read(self._spark, self.target)


def test_daily_rollup_counts_late_rows_by_event_date(spark, tmp_path):
    scenes_df = frame(spark, "scene", [make_scene("1"), make_scene("1", None)])
    stream = StreamHarness(
        spark, tmp_path, daily_rollup, ["cop_observation"], scenes_df
    )
    stream.deliver(
        cop_observation=[make_observation("oid_1"), make_observation("2", "2026-01-01")]
    )
    rollup_df = stream.deliver(
        cop_observation=[make_observation("3"), make_observation("4", None)]
    )

    assert collect_sorted_rows(rollup_df) == [
        (at("2025-03-01").date(), "131", 2, 10),
        (at("2026-01-01").date(), "131", 1, 1),
    ]


def test_fact_append_adds_each_scene_once(spark, tmp_path):
    observations = [
        make_observation("oid_1"),
        make_observation("1", "2026-01-01"),
        make_observation("2"),
    ]
    scenes = [
        make_scene("1"),
        make_scene("1"),
        make_scene("1", None),
        make_scene("unknown"),
    ]
    catalogue_df = frame(spark, "cop_observation", observations)
    stream = StreamHarness(spark, tmp_path, fact_append, ["scene"], catalogue_df)
    stream.deliver(scene=scenes[:1])
    fact_df = stream.deliver(scene=scenes[1:])

    assert_same_rows(
        fact_df.drop("scene_id"),
        make_source_fact(spark, observations[:2], scenes).rows(),
    )


def test_monthly_chart_updates_previous_counts(spark, tmp_path):
    observations = [
        make_observation("oid_1"),
        make_observation("1", "2025-03-20"),
        make_observation("2"),
    ]
    batches = [
        [make_scene("1", 1, 1), make_scene("1", 1, None, producegslc_gen_status=None)],
        [
            make_scene("1", 1, 1, "Failed"),
            make_scene("1", 1, None),
            make_scene("2", None),
        ],
    ]
    catalogue_df = frame(spark, "cop_observation", observations)
    stream = StreamHarness(spark, tmp_path, monthly_chart, ["scene"], catalogue_df)
    cumulative_scenes = []
    for scenes in batches:
        cumulative_scenes += scenes
        expected_df = summaries.period_charts(
            make_source_fact(spark, observations, cumulative_scenes), ["monthly"]
        )
        assert_same_rows(stream.deliver(scene=scenes), expected_df.drop("period_type"))


def test_catalogue_upsert_does_not_overwrite_newer_rows(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, catalogue_upsert, ["cop_observation"])
    later_dump = [make_observation("tie", lob_status=None), make_observation("stale")]
    earlier_dump = [make_observation(refobs_id) for refobs_id in ("tie", "deleted")]
    earlier_dump.append(make_observation("stale", modified_date="2026-01-01"))
    stream.deliver("dump=10-later", cop_observation=later_dump)
    catalogue_df = stream.deliver("dump=9-earlier", cop_observation=earlier_dump)

    assert collect_sorted_rows(
        catalogue_df, "refobs_id", "lob_status", "from_dump"
    ) == [
        ("deleted", "Completed", "earlier"),
        ("stale", "Completed", "earlier"),
        ("tie", None, "later"),
    ]


def test_late_scenes_are_quarantined_by_persisted_watermark(spark, tmp_path):
    def make_batch(parsed_at, **start_times):
        return [
            make_scene(name, parsed_at=parsed_at, scene_start_time=start_times[name])
            for name in start_times
        ]

    stream = StreamHarness(spark, tmp_path, late_scenes, ["scene"])
    stream.deliver(
        scene=make_batch("2025-03-31", first="2025-03-30 10:05", ancient="1970-01-01")
    )
    second_batch = make_batch(
        "2025-04-01", just="2025-03-30 10:00", late="2025-03-30 09:59", undated=None
    )

    assert collect_sorted_rows(stream.deliver(scene=second_batch)) == [
        ("2025-Q1", None, 2, 0, 0),
        ("2025-Q2", at("2025-03-30 10:00"), 1, 1, 1),
    ]
    assert late_scenes.read_on_time(spark, stream.target).count() == 3
    quarantined_df = late_scenes.read_late_or_undated(spark, stream.target)
    assert collect_sorted_rows(quarantined_df, "observation_id", "timeliness") == [
        ("late",) * 2,
        ("undated",) * 2,
    ]


def test_session_links_are_deduplicated_across_batches(spark, tmp_path):
    def make_links(*pairs):
        return [
            {"sess_id": session_id, "refobs_id": refobs_id}
            for session_id, refobs_id in pairs
        ]

    stream = StreamHarness(spark, tmp_path, session_links, ["session_observation"])
    stream.deliver(
        session_observation=make_links(("s", "oid_7"), ("s", "oid_7"), (None, "7"))
    )
    links_df = stream.deliver(
        session_observation=make_links(("s", "7"), ("S", "7"), (None, "7"))
    )

    assert collect_sorted_rows(links_df) == [("S", "7"), ("s", "7")]
    assert (
        collect_sorted_rows(session_links.read_rejected(spark, stream.target))
        == [(None, "7")] * 2
    )


def test_late_row_from_older_attempt_does_not_change_work_order_state(spark, tmp_path):
    def make_run(revision, status, **timestamps):
        return {
            "workorder_id": "w",
            "revision_number": revision,
            "status": status,
            **timestamps,
        }

    stream = StreamHarness(spark, tmp_path, work_orders, ["product_run"])
    stream.deliver(
        product_run=[
            make_run(1, 9, end_time="2025-01-02T00:00:00"),
            {"revision_number": 0},
        ]
    )
    late_rows = [
        make_run(0, 0, start_time="2025-01-01 00:00:00", end_time="N/A"),
        make_run(1, None),
        make_run(1, 9),
    ]

    assert collect_sorted_rows(stream.deliver(product_run=late_rows)) == [
        ("w", 1, 2, "failed", at("2025-01-01"), at("2025-01-02"))
    ]


def test_overdue_counts_scenes_arriving_before_or_after_their_observation(
    spark, tmp_path
):
    start = "2025-03-01 10:00"
    deadline = "2025-03-03 10:00"
    stream = StreamHarness(spark, tmp_path, overdue, ["cop_observation", "scene"])
    stream.deliver(
        cop_observation=[
            make_observation("oid_1", start),
            make_observation("oid_3", start),
        ],
        scene=[
            make_scene("2", parsed_at=start),
            make_scene("3", parsed_at="2025-03-01 09:59"),
        ],
    )
    overdue_status_df = stream.deliver(
        cop_observation=[
            make_observation("oid_2", start),
            make_observation("undated", None),
        ],
        scene=[
            make_scene(observation_id, parsed_at=deadline) for observation_id in "122"
        ]
        + [make_scene("3", parsed_at=f"{deadline}:01")],
    )

    assert collect_sorted_rows(overdue_status_df.drop("cmd_ssar_start_datetime")) == [
        ("oid_1", 1, at(deadline), False),
        ("oid_2", 3, at(start), False),
        ("oid_3", 0, None, True),
    ]


def record_join_row_counts(monkeypatch, job) -> list[tuple[int, int]]:
    """Record the large-side and output row counts of each `lookup_join` call in a job."""
    row_counts, original_join = [], job.lookup_join

    def join_and_count(large_df, *args, **kwargs):
        joined_df = original_join(large_df, *args, **kwargs)
        row_counts.append((large_df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr(job, "lookup_join", join_and_count)
    return row_counts


def test_overdue_joins_new_observation_only_to_arrivals_in_its_date_range(
    spark, tmp_path, monkeypatch
):
    arrival_dates = [
        "2025-01-05",
        "2025-03-01",
        "2025-03-02",
        "2025-03-20",
        "2025-06-01",
    ]
    stream = StreamHarness(spark, tmp_path, overdue, ["cop_observation", "scene"])
    stream.deliver(scene=[make_scene("1", parsed_at=day) for day in arrival_dates])
    row_counts = record_join_row_counts(monkeypatch, overdue)
    overdue_status_df = stream.deliver(
        cop_observation=[make_observation("1"), make_observation("0", "1970-01-01")]
    )

    assert collect_sorted_rows(overdue_status_df, "refobs_id", "scenes_in_time") == [
        ("0", 0),
        ("1", 1),
    ]
    assert row_counts == [(2, 2), (0, 0)]


def test_monthly_chart_joins_new_scene_only_to_rows_of_its_unit(
    spark, tmp_path, monkeypatch
):
    catalogue_df = frame(
        spark,
        "cop_observation",
        [make_observation("1"), make_observation("2", "2024-01-01")],
    )
    stream = StreamHarness(spark, tmp_path, monthly_chart, ["scene"], catalogue_df)
    stream.deliver(
        scene=[
            make_scene(observation_id, 1, frame_number)
            for observation_id in "12"
            for frame_number in range(20)
        ]
    )
    row_counts = record_join_row_counts(monkeypatch, monthly_chart)
    chart_df = stream.deliver(scene=[make_scene("1", 1, 7, "Failed")])

    assert collect_sorted_rows(chart_df, "label", "dpgs_success_count") == [
        ("2024-01", 20),
        ("2025-03", 19),
    ]
    assert row_counts == [(20, 1), (1, 1)]


def test_sql_guard_routes_and_counts_each_request_once(spark, tmp_path):
    # Synthetic requests.
    valid_request, blocked_request, later_request = (
        {"request_id": n, "asked_at": f"2025-01-01 0{n}:00", "raw_sql": raw_sql}
        for n, raw_sql in enumerate(
            ["SELECT 1", "SELECT 1; DROP TABLE t", "```select 2```"]
        )
    )
    stream = StreamHarness(spark, tmp_path, sql_guard, ["sql_request"])
    stream.deliver(sql_request=[later_request, blocked_request, blocked_request])
    counts_df = stream.deliver(sql_request=[valid_request, later_request])

    assert collect_sorted_rows(counts_df, "verdict", "requests", "first_asked_at") == [
        ("blocked_word", 1, at("2025-01-01 01:00")),
        ("ok", 2, at("2025-01-01 00:00")),
    ]
    assert collect_sorted_rows(
        sql_guard.read_requests(spark, stream.target, "refused"), "detail"
    ) == [("drop",)]
    assert sql_guard.read_requests(spark, stream.target, "accepted").count() == 2


def test_long_running_stream_expires_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "KEPT_VERSIONS", 2)
    for refobs_id in "abcd":
        write_parquet_tables(
            tmp_path / "inbox" / refobs_id,
            cop_observation=[make_observation(refobs_id)],
        )
    input_dir = str(tmp_path / "inbox")
    target_dir = tmp_path / "target"
    scenes_df = frame(spark, "scene", [])
    daily_rollup.start(
        spark, input_dir, str(target_dir), scenes_df, Pace(max_files=1)
    ).awaitTermination()

    assert collect_sorted_rows(
        daily_rollup.read(spark, str(target_dir)), "observation_rows"
    ) == [(4,)]
    assert len(list(target_dir.glob("data/*/*"))) == 2


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, late_scenes, ["scene"])
    with Store(spark, stream.target).publish() as draft:
        draft.notes["batch_id"] = 7
    with pytest.raises(StreamingQueryException, match="doesn't belong"):
        stream.deliver(scene=[make_scene("1")])


def test_keyed_table_compaction_preserves_aggregates(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = KeyedTable(
        "t", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), max_parts=2
    )
    for batch_id in range(4):
        with store.publish() as draft:
            table.update(
                draft, spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS n")
            )
        assert len(draft.tables["t"].folders) <= 2
    assert collect_sorted_rows(table.read(store.live())) == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 1),
    ]


def test_append_only_table_keeps_at_most_two_parts_per_set_bit_of_version(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    table = AppendOnlyTable("t", ["kind"])
    for batch_id in range(9):
        with store.publish() as draft:
            appended_df = table.add(
                draft,
                spark.range(batch_id, batch_id + 1).selectExpr("id", "'a' AS kind"),
            )
        assert collect_sorted_rows(appended_df, "id") == [(batch_id,)]
        assert len(draft.tables["t"].folders) <= 2 * draft.number.bit_count()
    assert collect_sorted_rows(store.read("t"), "id") == [
        (batch_id,) for batch_id in range(9)
    ]
