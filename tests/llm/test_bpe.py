from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swathmart.llm import bpe
from swathmart.llm.chunking import TokenSplicer, find_chunk_bounds
from swathmart.llm.tokens import CachingEncoder, serialize_token_ids, get_tokenizer_path
from swathmart.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003'.,!<|>_1aZé東🙂\u0301ΣİßÀÿ×"]
TEXT_FRAGMENTS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def byte_level() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> CachingEncoder:
    return CachingEncoder(
        Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def splicer(byte_level) -> TokenSplicer:
    return TokenSplicer(CachingEncoder(Path(byte_level).read_text(encoding="utf-8")))


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS)
def test_caching_encoder_matches_reference_tokenizer(encoder, text):
    assert encoder.is_byte_level or encoder.is_word_level
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == serialize_token_ids(*expected)
    assert encoder.encode_all(pa.array(["skipped", text, ""])[1:]) == [
        serialize_token_ids(*expected),
        b"",
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, st.sets(st.integers(0, 60), max_size=8))
def test_splicing_matches_full_encoding_for_any_chunk_boundaries(
    splicer, text, split_offsets
):
    data = text.encode()
    bounds = sorted(
        {0, len(data), *(len(text[:offset].encode()) for offset in split_offsets)}
    )
    chunks = [
        (start, stop, splicer.encode(data[start:stop]))
        for start, stop in pairwise(bounds)
    ]
    for cached_chunks in (chunks, chunks[1::2]):
        assert splicer.assemble(data, cached_chunks) == splicer.encode(data)


@pytest.mark.parametrize(("space", "share"), [(" ", 0.2), ("", 1)])
def test_splicing_reencodes_only_boundaries_or_full_text_once(
    splicer, monkeypatch, space, share
):
    text = generate_text(1, 5000).replace(" ", f"я{space}")
    data = text.encode()
    encode = splicer.encode
    reencoded_sizes = []
    bounds = zip(*find_chunk_bounds(pa.array([text]), 512)[1:], strict=True)
    chunks = [(start, stop, encode(data[start:stop])) for start, stop in bounds]
    monkeypatch.setattr(
        splicer,
        "encode",
        lambda part: reencoded_sizes.append(len(part)) or encode(part),
    )
    assert splicer.assemble(data, chunks) == encode(data)
    assert sum(reencoded_sizes) <= share * len(data)


def test_chunk_boundaries_are_content_defined():
    texts = [generate_text(1, 3000), f"{generate_text(2, 77)} {generate_text(1, 3000)}"]
    chunks = [set(), set()]
    for row, start, stop in zip(*find_chunk_bounds(pa.array(texts), 256), strict=True):
        chunks[row].add(texts[row][start:stop])
    assert len(chunks[0]) > 30
    assert len(chunks[0] - chunks[1]) <= 2


@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_encode_matches_reference_tokenizer(salting_spark, byte_level, chunk_bytes):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_text(n, n)}東{generate_text(7, 300)}{n}")
        for n in range(40)
    ]
    tokenizer = Tokenizer.from_file(byte_level)
    expected = [
        (doc_id, tuple(tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in rows
    ]
    docs = make_corpus(salting_spark, rows)
    actual = bpe.encode(
        docs, byte_level, round_trip=True, chunk_bytes=chunk_bytes
    ).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in actual) == Counter(
        expected
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, byte_level):
    id_lists = [[], [50256, 99999, 13], [447], [447, 447, 247, 64], list(range(50257))]
    df = create_small_dataframe(
        spark, enumerate([*id_lists, None]), "n int, ids array<int>"
    )
    actual = [row.text for row in bpe.decode(df, byte_level).orderBy("n").collect()]
    assert actual == [
        *Tokenizer.from_file(byte_level).decode_batch(id_lists, False),
        "",
    ]


def test_empty_corpus_returns_no_rows(spark, byte_level):
    assert bpe.encode(make_corpus(spark, []), byte_level).isEmpty()
