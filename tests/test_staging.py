from dataclasses import replace
from decimal import Decimal
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from swathmart.operators.staging import to_spark_type
from swathmart.plans import raw_load
from swathmart.queries.inputs import tables
from swathmart.sources.jdbc import JdbcSource
from swathmart.sources.store import Store
from swathmart.sources.tables import TYPES_FILE, FolderSource, create_small_dataframe
from tests.support.compare import assert_same_rows, at, collect_sorted_rows
from tests.support.tables import write_parquet_tables


@pytest.fixture
def staging(spark, tmp_path):
    return Store(spark, str(tmp_path / "staging"))


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        ("BIGINT(20)", "bigint"),
        ("tinyint(1)", "smallint"),
        ("datetime(6)", "timestamp_ntz"),
        ("decimal(10, 6)", "decimal(10,6)"),
        ("decimal(65,2)", "string"),
        ("int unsigned", "string"),
        ("enum('a','b')", "string"),
    ],
)
def test_maps_declared_types_to_spark_types(declared, expected):
    assert to_spark_type(declared) == expected


def test_staging_discovers_tables_and_nulls_only_zero_dates(staging, tmp_path):
    links = [{"sess_id": text} for text in ("0000-00-00 x", " 0000-00-00", "a", "a")]
    source_dir = write_parquet_tables(
        tmp_path / "dump", session_observation=links, sql_request=[]
    )

    for _ in range(2):
        assert raw_load.stage_sources(staging, {"east": FolderSource(source_dir)}) == {
            "east": 4
        }
    assert set(staging.live().tables) == {
        "session_observation_east",
        "sql_request_east",
    }
    staged_df = staging.read("session_observation_east")
    assert collect_sorted_rows(staged_df, "sess_id") == [
        (None,),
        (" 0000-00-00",),
        ("a",),
        ("a",),
    ]


def test_staged_files_have_statistics_and_no_dictionary_encoding(staging, tmp_path):
    source_dir = write_parquet_tables(
        tmp_path / "dump", session_observation=[{"sess_id": "a"}] * 100
    )
    raw_load.stage_sources(staging, {"east": FolderSource(source_dir)})

    (path,) = staging.read("session_observation_east").inputFiles()
    column = pq.read_metadata(path).row_group(0).column(0)
    assert not column.has_dictionary_page
    assert (column.num_values, column.statistics.min, column.statistics.max) == (
        100,
        "a",
        "a",
    )


def test_text_dumps_are_cast_using_types_file(spark, staging, tmp_path):
    source_dir = tmp_path / "dump"
    spark.range(1).write.orc(str(source_dir / "counts.orc"))
    (source_dir / "links.json").write_text('{"id": 7, "rc_id": "0131"}\n')
    (source_dir / "notes.csv").write_text(
        'id,note\n1,"two\nlines, ""quoted"""\nx,\\N\n3,""\n'
    )
    (source_dir / TYPES_FILE).write_text('{"notes": {"id": "int(11)"}}')

    assert raw_load.stage_sources(staging, {"east": FolderSource(str(source_dir))}) == {
        "east": 5
    }
    assert collect_sorted_rows(staging.read("links_east")) == [("7", "0131")]
    notes = collect_sorted_rows(staging.read("notes_east"))
    assert notes == [(None, None), (1, 'two\nlines, "quoted"'), (3, "")]


def test_unreadable_table_aborts_load_and_stages_nothing(staging, tmp_path):
    source_dir = write_parquet_tables(tmp_path / "dump", session_observation=[{}])
    (tmp_path / "dump" / "broken.parquet").write_text(
        "made-up junk in place of Parquet"
    )

    with pytest.raises(raw_load.StagingError, match="table broken of source east"):
        raw_load.stage_sources(staging, {"east": FolderSource(source_dir)})
    assert not staging.live().tables


def test_cast_failures_are_counted_per_column(spark, staging):
    rows = [
        ("1", "2025-01-01", "1.50", "x"),
        ("1.5", "0000-00-00", "many", None),
        ("",) * 4,
    ]
    raw_df = create_small_dataframe(
        spark, rows, "`a.b` string, day string, price string, note string"
    )
    declared_types = {
        "a.b": "int(11)",
        "day": "date",
        "price": "decimal(4,2)",
        "note": "json",
    }

    cast_failure_counts = raw_load.stage_typed(staging, "t", raw_df, declared_types)

    assert cast_failure_counts == {"a.b": 2, "day": 1, "price": 2, "note": 0}
    assert collect_sorted_rows(staging.read("t").toDF("n", "day", "price", "note")) == [
        (None, None, None, None),
        (None, None, None, ""),
        (1, at("2025-01-01").date(), Decimal("1.50"), "x"),
    ]


def test_every_scene_is_accepted_or_quarantined_unmodified(spark, staging, awkward_dir):
    scenes_df, observations_df = tables(spark, awkward_dir, "scene", "cop_observation")
    counts = raw_load.validate_and_stage_scenes(staging, scenes_df, observations_df)

    accepted_df = raw_load.read_accepted_scenes(staging.live())
    quarantined_df = raw_load.read_quarantined_scenes(staging.live())
    assert not accepted_df.isEmpty()
    assert_same_rows(
        accepted_df.unionByName(quarantined_df.drop("problems")), scenes_df
    )
    assert counts["no_track"] == scenes_df.where("track IS NULL").count()


class FakeDatabase:
    """Fake Spark session and JDBC reader, so tests do not need a running database."""

    def __init__(self, spark, options=None, table_reads=None):
        self._spark, self._options = spark, options or {}
        self.table_reads = [] if table_reads is None else table_reads

    @property
    def read(self):
        return self

    def format(self, name):
        return self.options(format=name)

    def option(self, name, value):
        return self.options(**{name: value})

    def options(self, **options):
        return FakeDatabase(self._spark, self._options | options, self.table_reads)

    def jdbc(self, url, table, predicates):
        self.table_reads.append(predicates)
        return reduce(DataFrame.union, map(self._spark.table(table).where, predicates))

    def load(self):
        if "dbtable" in self._options:
            self.table_reads.append(self._options)
            return self._spark.table(self._options["dbtable"])
        sql = self._options["query"].replace("information_schema.", "information_")
        return self._spark.sql(
            sql.replace("DATABASE()", "'ours'").replace("AS CHAR", "AS STRING")
        )


def test_jdbc_read_is_partitioned_and_uses_declared_types(spark):
    session = spark.newSession()
    views = {
        "strip(id, seen)": "(3, '2025-01-01 10:00:00'), (9, '0000-00-00 00:00:00')",
        "information_tables(table_schema, table_name)": "('ours', 'strip'), ('other', 'secret')",
        "information_columns(table_schema, table_name, column_name, column_type, data_type,"
        " column_key)": "('ours', 'strip', 'id', 'bigint(20)', 'bigint', 'PRI'),"
        " ('ours', 'strip', 'seen', 'datetime', 'datetime', '')",
    }
    for view, rows in views.items():
        session.sql(f"CREATE TEMPORARY VIEW {view} AS VALUES {rows}")
    database = FakeDatabase(session)
    # The URL and password are dummy values.
    source = JdbcSource(
        "jdbc:mysql://example.invalid/ours", {"password": "made-up"}, connections=4
    )

    assert source.table_names(database) == ["strip"]
    range_partitioned_df = source.read(database, "strip")
    assert range_partitioned_df.dtypes == [("id", "bigint"), ("seen", "timestamp_ntz")]
    assert collect_sorted_rows(range_partitioned_df) == [
        (3, at("2025-01-01 10:00")),
        (9, None),
    ]
    expected_options = {
        "partitionColumn": "`id`",
        "lowerBound": "3",
        "upperBound": "9",
        "numPartitions": "4",
    }
    assert expected_options.items() <= database.table_reads[0].items()
    assert "made-up" not in repr(source)

    hash_partitioned_df = replace(source, split_by={"strip": "seen"}).read(
        database, "strip"
    )
    assert collect_sorted_rows(hash_partitioned_df) == collect_sorted_rows(
        range_partitioned_df
    )
    assert len(database.table_reads[1]) == 4


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "counts.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(1000)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    df = FolderSource(str(tmp_path), options={"multiLine": "false"}).read(
        session, "counts"
    )
    assert df.count() == 1000
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
