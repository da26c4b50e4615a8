from contextlib import ExitStack

from swathmart.session import default_settings

EXPLICIT_CONFIG_KEY = "spark.sql.shuffle.partitions"
UNSET_CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    with default_settings(spark, {EXPLICIT_CONFIG_KEY: "3", UNSET_CONFIG_KEY: "5"}):
        assert (
            spark.conf.get(EXPLICIT_CONFIG_KEY),
            spark.conf.get(UNSET_CONFIG_KEY),
        ) == ("8", "5")
    assert (
        spark.conf.get(EXPLICIT_CONFIG_KEY),
        spark.conf.get(UNSET_CONFIG_KEY, None),
    ) == ("8", None)


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with default_settings(spark, {UNSET_CONFIG_KEY: "5"}):
            stack.enter_context(default_settings(spark, {UNSET_CONFIG_KEY: "5"}))
        assert spark.conf.get(UNSET_CONFIG_KEY) == "5"
    assert spark.conf.get(UNSET_CONFIG_KEY, None) is None
