"""Spark session configuration. The library accepts any session and reverts settings it changes."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Defaults for the library's writes, applied unless the session sets them explicitly.
WRITE_SETTINGS = {
    # With one open writer per output partition, a task can skip sorting before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Whole-stage codegen on very wide projections would exceed the JVM's JIT method size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use a shuffled hash join if one side's partitions are all small, to skip sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}

SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single load has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Number of active `default_settings` contexts using each (session, setting) pair.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_counts_lock = threading.Lock()


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("swathmart").config(map=settings).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the tuning settings that the session has not set explicitly.

    Contexts may overlap across threads. Settings are reference-counted and unset only when the
    last context exits, because a write planned with a setting can't execute without it.
    """
    session_id = spark._jsparkSession.hashCode()
    with _ref_counts_lock:
        managed_keys = [
            k
            for k in settings
            if _setting_ref_counts[session_id, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[session_id, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[session_id, key] -= 1
                if not _setting_ref_counts[session_id, key]:
                    del _setting_ref_counts[session_id, key]
                    spark.conf.unset(key)
