from collections import Counter

import pytest

from swathmart.llm import exchange
from swathmart.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
    generate_text,
    split_words,
)

# With a vocabulary of two or three words, n-grams of every tested length repeat by chance.
REPETITIVE_ROWS = [
    (100 + n, generate_text(n, 30 + n, vocabulary=2 + n % 2)) for n in range(60)
]


def brute_force_substring_dedup(rows, window) -> Counter:
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(get_ngrams(text), doc_id))
    expected = Counter()
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else get_ngrams(text)
        starts = [
            i for i, ngram in enumerate(ngrams) if min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = tuple(
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        )
        expected[
            doc_id,
            len(retained_words) + len(removed_indices),
            len(removed_indices),
            retained_words,
        ] += 1
    return expected


def outcome(df) -> Counter:
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in rows
    )


@pytest.mark.parametrize(
    ("window", "first_length", "passes"), [(13, 4, 2), (8, 1, 1), (3, 4, 3)]
)
def test_edge_case_rows_match_brute_force(spark, window, first_length, passes):
    docs_df = make_corpus(spark, EDGE_CASE_ROWS + REPETITIVE_ROWS)
    deduped_df = remove_duplicate_substrings(
        docs_df, window, first_length=first_length, passes=passes
    )
    assert outcome(deduped_df) == brute_force_substring_dedup(
        EDGE_CASE_ROWS + REPETITIVE_ROWS, window
    )
    assert_columns_preserved(deduped_df)


def test_multi_hop_exchange_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_ROWS", 150)
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    rows = REPETITIVE_ROWS + [
        (n, f"{generate_text(n, 5)} {generate_text(99, 20)}") for n in range(90)
    ]
    assert outcome(
        remove_duplicate_substrings(make_corpus(spark, rows))
    ) == brute_force_substring_dedup(rows, 13)


def test_removes_only_duplicate_spans_and_their_trailing_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " Keep\tthis.\na  b c\nAnd this.\n"),
        (3, "a b"),
        (4, None),
    ]
    deduped_df = remove_duplicate_substrings(make_corpus(spark, rows), 3).selectExpr(
        "text", "string(removed_spans)"
    )
    assert count_rows_by_value(deduped_df) == Counter(
        [
            ("a b c", "[]"),
            (" Keep\tthis.\nAnd this.\n", "[{2, 5}]"),
            ("a b", "[]"),
            (None, "[]"),
        ]
    )


def test_prefix_doubling_stops_when_no_candidates_remain(spark):
    rows = [(n, generate_text(n, 2000)) for n in range(5)]
    assert count_rows_by_value(
        remove_duplicate_substrings(make_corpus(spark, rows), 2**30), "doc_id", "text"
    ) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()
