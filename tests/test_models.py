import json
from pathlib import Path

import numpy as np
import pytest

from swathmart.models import error_groups, failures
from swathmart.queries import production
from swathmart.queries.sql import expand_includes
from swathmart.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    get_plan_lines,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import frame, make_scene

LABELS_SQL = """
    SELECT id, (lower(producerslc_gen_status) = 'failed')::INTEGER AS label
    FROM scene
    WHERE lower(producerslc_gen_status) IN ('failed', 'completed')
        AND scene_start_time {} '2026-01-01'
"""
LATER_ORDERS_SQL = """
    SELECT workorder_id, (epoch_us(ended) - epoch_us(started)) / 1e6 AS actual_seconds
    FROM {{parsed_runs}}
    WHERE status = 0 AND ended > started AND workorder_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workorder_id ORDER BY started DESC, ended DESC) = 1
        AND started >= '2026-01-01'
"""


def read_report(folder: Path) -> dict:
    (report_path,) = folder.glob("run-*/quality.json")
    return json.loads(report_path.read_text())


def test_failure_model_beats_base_rate_on_holdout_scenes(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.1")
    predictions = production.product_failure_model(
        spark, data_dir, target=str(tmp_path)
    ).toArrow()
    assert_same_rows(
        predictions.select(["id", "label"]), run_sql(LABELS_SQL.format(">="), data_dir)
    )

    labels = predictions["label"].to_numpy()
    probabilities = predictions["failure_probability"].to_numpy()
    roc_auc = (
        np.sign(probabilities[labels == 1, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    base_rate = run_sql(LABELS_SQL.format("<"), data_dir)["label"].to_numpy().mean()
    assert roc_auc >= 0.70
    assert np.mean((probabilities - labels) ** 2) < np.mean((base_rate - labels) ** 2)
    assert read_report(tmp_path)["area_under_roc"] == pytest.approx(roc_auc, abs=0.005)


def test_failure_scoring_has_no_target_leakage(spark, awkward_dir, tmp_path):
    examples_df = failures.build_examples(read_table(spark, awkward_dir, "scene"))
    failures.train(examples_df, str(tmp_path))
    flipped_labels_df = examples_df.withColumn("label", 1 - examples_df["label"])

    score_dfs = [
        failures.score(df, str(tmp_path)).drop("label")
        for df in (examples_df, flipped_labels_df)
    ]
    assert_same_rows(*score_dfs)
    (read_schema,) = get_plan_lines(score_dfs[0], "ReadSchema")
    assert read_schema.count("produce") == 1
    assert "gen_time" not in read_schema and "orbit_fidelty_prod" not in read_schema


def test_run_time_model_meets_error_threshold_on_holdout_orders(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.01")
    predictions = production.run_time_model(
        spark, data_dir, target=str(tmp_path)
    ).toArrow()
    holdout_orders = run_sql(expand_includes(LATER_ORDERS_SQL), data_dir)
    assert_same_rows(predictions.drop_columns("predicted_seconds"), holdout_orders)

    ratio = (
        predictions["predicted_seconds"].to_numpy()
        / predictions["actual_seconds"].to_numpy()
    )
    median_relative_error = np.median(abs(ratio - 1))
    assert median_relative_error <= 0.22
    assert read_report(tmp_path)["median_relative_error"] == pytest.approx(
        median_relative_error, abs=0.005
    )


def test_models_return_defaults_without_training_data(spark, awkward_dir):
    cutoff = production.TRAINING_CUTOFF.replace(year=1900)
    probabilities_df = production.product_failure_model(spark, awkward_dir, cutoff)
    run_times_df = production.run_time_model(spark, awkward_dir, cutoff)
    assert set(collect_sorted_rows(probabilities_df, "failure_probability")) == {(0.5,)}
    assert set(collect_sorted_rows(run_times_df, "predicted_seconds")) == {(3600.0,)}


def test_messages_with_same_cause_are_grouped(spark):
    # Synthetic messages grouped by cause. The first in each group is the most frequent.
    messages_by_cause = [
        [
            "Error: disk full on /data3",
            "disk FULL on /data12, giving up",
            "Error: disk full on /d",
        ],
        ["Error: orbit file 17 not found", "orbit file not found\n  at load (line 3)"],
        ["Error: Zeitüberschreitung nach 30 s"],
        ["404"],
    ]
    messages = [
        text for variants in messages_by_cause for text in (variants[0], *variants)
    ]
    scenes_df = frame(
        spark,
        "scene",
        [make_scene("1", producegcov_lerror_msg=text) for text in messages],
    )
    runs = [
        {"status": 1, "message": messages_by_cause[1][0]},
        {"status": 0, "message": "finished"},
    ]
    patterns_df = error_groups.count_message_patterns(
        scenes_df, frame(spark, "product_run", runs)
    )

    assert collect_sorted_rows(
        error_groups.count_groups(error_groups.group_patterns(patterns_df))
    ) == [
        ("#", 1, 2, 2, 0),
        ("error: disk full on /data#", 3, 4, 4, 0),
        ("error: orbit file # not found", 2, 4, 3, 1),
        ("error: zeitüberschreitung nach # s", 1, 2, 2, 0),
    ]


def test_every_failure_message_is_counted_in_one_group(spark, samples):
    data_dir = str(samples / "sf0.01")
    message_count_sql = r"""
        SELECT count(*) FROM (
            SELECT unnest([*COLUMNS('error_msg')]) AS message FROM scene
            UNION ALL SELECT message FROM product_run WHERE status IS DISTINCT FROM 0
        ) WHERE regexp_matches(message, '\S')
    """
    groups = production.error_message_groups(spark, data_dir).collect()
    assert [sum(group.messages for group in groups)] == run_sql(
        message_count_sql, data_dir
    )[0].to_pylist()
    assert 1 < len(groups) < sum(group.patterns for group in groups)
