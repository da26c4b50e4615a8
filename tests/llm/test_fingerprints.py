from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from swathmart.llm import fingerprints as sampling
from swathmart.llm.fingerprints import compute_fingerprints, estimate_similarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
    generate_text,
    split_words,
)
from tests.support.compare import get_physical_plan


def generalised_jaccard(text_a: str, text_b: str) -> float:
    a = Counter(split_words(text_a))
    b = Counter(split_words(text_b))
    return (a & b).total() / (a | b).total()


def test_fingerprints_match_only_for_identical_bags_of_words(spark):
    fingerprints = compute_fingerprints(
        make_corpus(spark, EDGE_CASE_ROWS).withColumn("copy", F.col("text"))
    )
    rows = fingerprints.collect()
    assert Counter((row.doc_id, row["copy"]) for row in rows) == Counter(EDGE_CASE_ROWS)
    pairs = {(tuple(sorted(split_words(row["copy"]))), row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(row.fingerprint) for row in rows} == {512}
    assert_columns_preserved(fingerprints)
    assert not any(
        keyword in get_physical_plan(fingerprints) for keyword in ("Python", "Arrow")
    )


def test_sample_collision_rate_matches_generalised_jaccard(spark):
    pair_factories = {
        "weights only": lambda n: (
            f"a{n} " * 10 + f"b{n}",
            f"a{n} " * 3 + f"b{n} " * 4,
        ),
        "half the words": lambda n: (
            generate_text(n, 200),
            generate_text(n, 100) + " " + generate_text(n + 999, 100),
        ),
        "twice the text": lambda n: (
            generate_text(n, 50),
            f"{generate_text(n, 50)} " * 2,
        ),
        "nothing": lambda n: (f"a{n} b{n}", f"c{n}"),
    }
    pairs = [make_pair(n) for make_pair in pair_factories.values() for n in range(100)]
    rows = [(n, text) for n, pair in enumerate(pairs) for text in pair]
    fingerprints = compute_fingerprints(make_corpus(spark, rows))
    similarity = estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    actual = dict(fingerprints.groupBy("doc_id").agg(similarity).collect())
    for start, scenario in zip(range(0, len(pairs), 100), pair_factories, strict=True):
        expected = mean(
            generalised_jaccard(*pair) for pair in pairs[start : start + 100]
        )
        assert mean(actual[start + n] for n in range(100)) == pytest.approx(
            expected, abs=0.02
        ), scenario


def test_word_pruning_does_not_change_fingerprints(spark, monkeypatch):
    docs = make_corpus(
        spark,
        [(n, generate_text(n, 40 * n, vocabulary=10 + 30 * n)) for n in range(40)],
    )
    with_pruning = count_rows_by_value(compute_fingerprints(docs, 16))
    monkeypatch.setattr(sampling, "_HOPELESS_BID", 10**9)
    assert count_rows_by_value(compute_fingerprints(docs, 16)) == with_pruning


def test_empty_corpus_returns_no_rows(spark):
    assert compute_fingerprints(make_corpus(spark, [])).isEmpty()
