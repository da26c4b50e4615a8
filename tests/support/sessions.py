"""Spark session factories for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from swathmart.session import get_session


def create_local_session(folder: Path) -> SparkSession:
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run each plan once on a few rows, so the C2 JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session
