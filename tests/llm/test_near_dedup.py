from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swathmart.llm import hyperminhash, near_dedup
from swathmart.llm.near_dedup import drop_near_duplicates, near_groups
from swathmart.llm.near_links import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
    mutate_text,
    generate_text,
    split_words,
)

# Copies with 1-6 edits straddle the similarity threshold, against both the original and each other.
NEAR_DUPLICATE_ROWS = [
    (
        1000 - 40 * cluster - n,
        mutate_text(generate_text(20 + cluster, 120), 40 * cluster + n, 1 + n % 6),
    )
    for cluster in range(3)
    for n in range(40)
]
# These two documents share 17 of 20 three-word shingles (Jaccard similarity of exactly 0.85).
THRESHOLD_ROWS = [(2000, generate_text(30, 22)), (2001, generate_text(30, 19))]


def brute_force_near_dedup(rows, shingle_size: int, threshold_pct: int) -> Counter:
    def get_shingles(text):
        words = [word.lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    expected = Counter()
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        member_ids = [
            rows[n][0] for n, other_group in enumerate(groups) if other_group == group
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected[doc_id, len(shingles), min_id, doc_id == min_id] += 1
    return expected


def test_groups_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS + THRESHOLD_ROWS
    groups_df = near_groups(make_corpus(spark, rows), SimilarityConfig(3, 0.85))
    assert count_rows_by_value(groups_df) == brute_force_near_dedup(rows, 3, 85)


def test_tiling_finds_all_links_without_leaders(salting_spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LEADERS_TRIED", 0)
    monkeypatch.setattr(near_dedup, "SLICE_BYTES", 20_000)
    groups_df = near_groups(make_corpus(salting_spark, NEAR_DUPLICATE_ROWS))
    assert count_rows_by_value(groups_df) == brute_force_near_dedup(
        NEAR_DUPLICATE_ROWS, 5, 80
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, mutate_text(text, 0, 1)),
        (5, generate_text(2, 200)),
        (6, None),
        (7, ""),
    ]
    deduped_df = drop_near_duplicates(make_corpus(spark, rows))
    assert count_rows_by_value(deduped_df, "doc_id", "text") == Counter(
        [rows[0], *rows[3:]]
    )
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_sketches_estimate_jaccard_similarity(size):
    texts = [" ".join(map(str, range(start, start + size))) for start in (0, size // 4)]
    sizes, registers = hyperminhash.compute_sketches(pa.array(texts), 1)
    assert sizes.tolist() == [size, size]
    assert hyperminhash.estimate_jaccard(*registers, *sizes) == pytest.approx(
        0.6, abs=0.06
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    texts = [
        " ".join(f"{doc_id}-{word}" for word in range(1500)) for doc_id in range(200)
    ]
    _, registers = hyperminhash.compute_sketches(pa.array(texts), 1)
    collisions = [
        np.count_nonzero((a == b) & (a != 0)) for a, b in combinations(registers, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        hyperminhash.expected_collisions(1500, 1500), rel=0.1
    )
