"""JDBC source for a live MySQL or MariaDB database. The driver jar must be on Spark's classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from swathmart.functions.text import quoted
from swathmart.operators.staging import cast_to_declared

_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "useCursorFetch": "true",
    "zeroDateTimeBehavior": "convertToNull",
    "tinyInt1isBit": "false",
    "yearIsDateType": "false",
    "preferTimestampNTZ": "true",
}

_INTEGER_TYPES = {"tinyint", "smallint", "mediumint", "int", "bigint"}

_TABLES_SQL = "SELECT table_name AS name FROM information_schema.tables WHERE table_schema = DATABASE()"
_COLUMNS_SQL = (
    "SELECT table_name AS owner, column_name AS name, CAST(column_type AS CHAR) AS declared,"
    " CAST(data_type AS CHAR) AS base_type, CAST(column_key AS CHAR) AS key_kind"
    " FROM information_schema.columns WHERE table_schema = DATABASE()"
)


@dataclass(frozen=True)
class JdbcSource:
    """Source for all tables in the database at `url`.

    A table with an integer primary key is read in parallel as `connections` range partitions. For
    other tables, `split_by` can specify a column of any type to hash-partition the read into the
    same number of partitions. `options` are passed to Spark's JDBC reader; they contain the
    credentials and are excluded from `repr`.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    split_by: Mapping[str, str] = field(default_factory=dict)

    def table_names(self, spark: SparkSession) -> list[str]:
        return sorted(table.name for table in self._query(spark, _TABLES_SQL).collect())

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        columns_df = self._query(spark, _COLUMNS_SQL)
        columns = columns_df.where(columns_df["owner"] == name).collect()
        if name in self.split_by:
            partition_expr = f"COALESCE(CRC32({quoted(self.split_by[name])}), 0) % {self.connections}"
            predicates = [f"{partition_expr} = {i}" for i in range(self.connections)]
            df = self._reader(spark).jdbc(self.url, quoted(name), predicates=predicates)
        else:
            reader = self._reader(spark).options(
                **self._key_ranges(spark, name, columns)
            )
            df = reader.option("dbtable", quoted(name)).load()
        return cast_to_declared(
            df, {column.name: column.declared for column in columns}
        )

    def _key_ranges(
        self, spark: SparkSession, table: str, columns: list[Row]
    ) -> dict[str, str]:
        keys = [
            c.name
            for c in columns
            if c.key_kind == "PRI" and c.base_type in _INTEGER_TYPES
        ]
        if not keys:
            return {}
        key = quoted(keys[0])
        bounds_sql = (
            f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {quoted(table)}"
        )
        lower_bound, upper_bound = self._query(spark, bounds_sql).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": key,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }

    def _query(self, spark: SparkSession, sql: str) -> DataFrame:
        return self._reader(spark).option("query", sql).load()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {**_DEFAULT_OPTIONS, **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**options)
