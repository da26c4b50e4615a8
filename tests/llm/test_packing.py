import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swathmart.llm.configurations import solve_fractional_packing
from swathmart.llm.packing import tokenize_and_split, assemble_sequences, pack
from swathmart.llm.packing_plan import plan_packing
from swathmart.llm.tokens import serialize_token_ids, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    generate_text,
)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Check (sequence, offset, length) triples for gaps, overlaps and overflow; count sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, groups=256, small_share=0.25) -> int:
    plan = plan_packing(histogram, capacity, groups, small_share)
    pieces = [(entry, i) for entry in plan for i in range(entry.rows)]
    ranks = sorted((entry.kind, entry.first_rank + i) for entry, i in pieces)
    assert ranks == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    placements = (
        (
            entry.first_sequence + i // entry.each,
            entry.offset + i % entry.each * entry.kind,
            entry.kind,
        )
        for entry, i in pieces
    )
    return validate_and_count_sequences(placements, capacity)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 50)),
    st.integers(1, 40),
    st.floats(0, 1),
)
def test_plan_places_each_piece_exactly_once(histogram, groups, small_share):
    count_planned_sequences(histogram, 64, groups, small_share)


def test_configuration_packing_beats_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_planned_sequences(histogram, 100, small_share=1) == 1100
    assert count_planned_sequences(histogram, 100, groups=10, small_share=0.2) == 900


def test_solver_minimizes_bin_count():
    solution = solve_fractional_packing(
        np.array([7, 5, 3]), np.array([100, 200, 100]), 10
    )
    assert {tuple(items): bins for items, bins in solution} == {
        (0, 2, 0): 100,
        (1, 0, 1): 100,
    }


def test_lognormal_lengths_pack_close_to_lower_bound():
    rng = random.Random(0)
    lengths = [
        min(math.ceil(rng.lognormvariate(6.3, 1.1)), 4096) for _ in range(30_000)
    ]
    assert (
        count_planned_sequences(Counter(lengths), 4096) <= 1.003 * sum(lengths) / 4096
    )


def test_packed_sequences_preserve_document_token_ids(spark):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n)) for n in range(20, 90)]
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 256):
            expected[
                doc_id,
                start // 256,
                start,
                serialize_token_ids(*ids[start : start + 256]),
            ] += 1

    packed_df = pack(
        tokenize_and_split(make_corpus(spark, rows), tokenizer_path, 256, end_id=1), 256
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert validate_and_count_sequences(
        ((p.sequence_id, p.offset, p.length) for p in pieces), 256
    ) == len(sequences)
    actual_ids = (
        bytes(sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)])
        for p in pieces
    )
    assert (
        Counter((*p[:3], ids) for p, ids in zip(pieces, actual_ids, strict=True))
        == expected
    )


def test_pack_preserves_extra_columns(spark):
    pieces_df = make_corpus(spark, [(1, "same")] * 5).withColumns(
        {"length": F.lit(3), "offset": F.lit(-1)}
    )
    packed_df = pack(pieces_df, 7)
    assert (
        validate_and_count_sequences(
            packed_df.select("sequence_id", "offset", "length").collect(), 7
        )
        == 3
    )
    assert_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack(spark.range(1).withColumn("length", F.lit(length).cast("int")), 8)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_and_split(
        make_corpus(spark, []), get_tokenizer_path("word_bpe_49k.json"), 8, end_id=1
    )
    assert pack(pieces_df, 8).isEmpty()
