import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swathmart.llm import quality
from swathmart.llm.ngram_features import NUM_FEATURES, extract_ngram_features
from swathmart.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
    generate_text,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately corrupted text: all caps, repeated words or menu-style separators."""
    text = generate_text(seed, 30)
    template = ("{0}!!", "{0} {0} {0} {0}", "{0} |")[seed % 3]
    words = (text if seed % 3 else text.upper()).split()
    return " ".join(map(template.format, words))


def generate_example_text(seed: int) -> str:
    return (
        generate_low_quality_text(seed)
        if seed % 4 == 0
        else generate_text(seed, 20 + seed % 50)
    )


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


LABEL_ROWS = [(n, int(n % 4 != 0)) for n in range(200)]


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus(spark, [(n, generate_example_text(n)) for n in range(300)])


@pytest.fixture(scope="module")
def model(spark, docs):
    return quality.fit(docs, make_labels(spark, LABEL_ROWS))


def test_classifies_held_out_documents(spark, model):
    holdout_df = make_corpus(
        spark, [(n, generate_example_text(n)) for n in range(1000, 1200)]
    )
    retained_ids = {
        row.doc_id for row in quality.filter_by_quality(holdout_df, model).collect()
    }
    assert retained_ids == {n for n in range(1000, 1200) if n % 4}


def test_scores_all_edge_case_rows(spark, model):
    scored_df = quality.score(
        make_corpus(spark, EDGE_CASE_ROWS).withColumn("score", F.lit("stale")), model
    )
    assert count_rows_by_value(scored_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    for row in scored_df.collect():
        assert row.score == model.scores(pa.array([row.text or ""]))[0]
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5)
    assert_columns_preserved(scored_df)


def test_fit_ignores_invalid_and_duplicate_labels(spark, docs, model):
    invalid_labels = [(None, 1), (250, None), (251, 7), (252, 0), (252, 1), (999, 0)]
    refit_model = quality.fit(
        docs, make_labels(spark, invalid_labels + LABEL_ROWS[::-1] + LABEL_ROWS[:9])
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_sampling_affects_weights_but_not_log_count_ratios(spark, docs, model):
    sampled_model = quality.fit(docs, make_labels(spark, LABEL_ROWS), sample_rows=40)
    assert np.array_equal(sampled_model.ratios, model.ratios)
    assert 0 < np.count_nonzero(sampled_model.weights) < np.count_nonzero(model.weights)


def test_log_count_ratios_match_direct_computation(model):
    texts_by_class = (
        [generate_example_text(n) for n, label in LABEL_ROWS if label == target]
        for target in (0, 1)
    )
    features_by_class = (
        extract_ngram_features(pa.array(texts)).columns for texts in texts_by_class
    )
    counts = np.array(
        [np.bincount(columns, minlength=NUM_FEATURES) for columns in features_by_class]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = counts / totals + 2 / totals.sum()
    assert np.array_equal(
        model.ratios, np.log(positive_freqs / negative_freqs).astype(np.float32)
    )


def test_small_fit_peak_memory_is_under_twice_model_size(spark, docs, model):
    tracemalloc.start()
    try:
        quality.fit(docs, make_labels(spark, LABEL_ROWS))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * (model.ratios.nbytes + model.weights.nbytes)


@pytest.mark.parametrize(
    ("marks", "predicted"), [([], 1), ([(1, 0), (6, 0)], 0), ([(6, 1)], 1)]
)
def test_fewer_than_two_classes_yield_constant_model(spark, marks, predicted):
    edge_case_df = make_corpus(spark, EDGE_CASE_ROWS)
    scored_df = quality.score(
        edge_case_df, quality.fit(edge_case_df, make_labels(spark, marks))
    )
    assert count_rows_by_value(scored_df, "predicted") == {
        (predicted,): len(EDGE_CASE_ROWS)
    }


def test_fit_learns_from_edge_case_rows(spark):
    labels_df = make_labels(spark, [(n, int(n > 3)) for n in range(13)])
    fitted_model = quality.fit(make_corpus(spark, EDGE_CASE_ROWS), labels_df)
    empty_score, nonempty_score = fitted_model.scores(pa.array(["", "one"]))
    assert nonempty_score > max(empty_score, 0.5)


def test_coordinate_descent_finds_maximum_margin():
    columns = [np.array([0])] * 3
    values = [np.array([x], np.float32) for x in (-2, 2, 9)]
    weights, bias = quality.dual_coordinate_descent(
        columns, values, np.array([-1, 1, 1]), cost=10
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_corpus(spark, [])
    assert quality.score(
        empty_df, quality.fit(empty_df, make_labels(spark, LABEL_ROWS))
    ).isEmpty()
