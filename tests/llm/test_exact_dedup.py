from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from swathmart.llm import exact_dedup
from swathmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
    generate_text,
)
from tests.support.compare import get_physical_plan

ROWS = EDGE_CASE_ROWS + [(100 + n, generate_text(n % 3 and n, 10)) for n in range(300)]


def brute_force_exact_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    return expected


def test_duplicate_groups_match_brute_force(spark):
    assert count_rows_by_value(
        find_exact_duplicates(make_corpus(spark, ROWS), salts=3)
    ) == brute_force_exact_dedup(ROWS)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda: F.lit("the same"))
    actual = find_exact_duplicates(make_corpus(spark, ROWS)).drop("text_sha256")
    assert count_rows_by_value(actual) == Counter(
        row[:4] for row in brute_force_exact_dedup(ROWS).elements()
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    deduplicated = drop_exact_duplicates(make_corpus(spark, ROWS))
    expected = {(row[0], row[4]) for row in brute_force_exact_dedup(ROWS) if row[3]}
    assert count_rows_by_value(
        deduplicated.selectExpr("doc_id", "sha2(nvl(text, ''), 256)")
    ) == Counter(expected)
    assert_columns_preserved(deduplicated)


def test_salted_groups_reuse_shuffle_exchange(salting_spark, samples):
    groups = find_exact_duplicates(
        salting_spark.read.parquet(str(samples / "sf0.001/documents.parquet"))
    )
    groups.collect()
    assert "ReusedExchange" in get_physical_plan(groups)


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
