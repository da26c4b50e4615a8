"""Test the corpus jobs on the sample tables against reference SQL or Python implementations."""

from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from swathmart.llm import jobs
from swathmart.llm.sql import statement
from swathmart.llm.tokens import serialize_token_ids, get_tokenizer_path
from tests.llm import test_near_dedup, test_packing, test_sharding
from tests.llm.corpora import count_rows_by_value
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple]:
    return read_rows(data_dir, "documents", "doc_id", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tokenize_documents(documents, tokenizer_name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in documents
    }


@pytest.mark.parametrize(
    "job", [jobs.url_verdicts, jobs.exact_copies, jobs.repeated_passages]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(statement(job.__name__), data_dir))


def test_quality_classifier_predicts_held_out_labels(spark, data_dir, documents):
    scores = {
        row.doc_id: row
        for row in jobs.compute_quality_scores(spark, data_dir).collect()
    }
    assert {doc_id: row.held_out for doc_id, row in scores.items()} == {
        doc_id: crc32(str(doc_id).encode()) % 3 == 1 for doc_id, _ in documents
    }
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    labels = [(doc_id, label) for doc_id, label in labels if scores[doc_id].held_out]
    for target_label in (0, 1):
        correct = [
            scores[doc_id].predicted == label
            for doc_id, label in labels
            if label == target_label
        ]
        assert sum(correct) >= 0.95 * len(correct) > 0


def test_archived_pages_preserve_payloads(spark, data_dir):
    payloads = {
        page_id: html.encode()
        for page_id, html in read_rows(data_dir, "pages", "page_id", "html")
    }
    expected = [
        (page_id, len(p), b32encode(sha1(p).digest()).decode())
        for page_id, p in payloads.items()
    ]
    actual = jobs.archive_pages(spark, data_dir)
    assert count_rows_by_value(
        actual, "page_id", "payload_bytes", "payload_digest"
    ) == Counter(expected)


def test_tokens_match_reference_tokenizer(spark, data_dir, documents):
    token_ids = tokenize_documents(documents, "byte_bpe_50k.json")
    expected = Counter(
        (
            doc_id,
            len(token_ids[doc_id]),
            digest(",".join(map(str, token_ids[doc_id]))),
            digest(text),
        )
        for doc_id, text in documents
    )
    assert (
        count_rows_by_value(jobs.compute_token_round_trips(spark, data_dir)) == expected
    )


def test_near_duplicates_match_brute_force(spark, data_dir, documents):
    expected = test_near_dedup.brute_force_near_dedup(documents, 3, 85)
    assert count_rows_by_value(jobs.find_near_duplicates(spark, data_dir)) == expected


def test_layout_packs_all_tokens_with_near_minimal_sequence_count(
    spark, data_dir, documents
):
    expected = Counter()
    for doc_id, token_ids in tokenize_documents(documents, "word_bpe_49k.json").items():
        for start in range(0, len(token_ids) + 1, 4096):
            segment = [*token_ids, 1][start : start + 4096]
            expected[
                doc_id,
                start // 4096,
                start,
                len(segment),
                crc32(serialize_token_ids(*segment)),
            ] += 1
    segments = jobs.build_sequence_layout(spark, data_dir).collect()
    assert Counter(segment[:5] for segment in segments) == expected
    num_sequences = test_packing.validate_and_count_sequences(
        ((s.sequence_id, s.offset, s.length) for s in segments), 4096
    )
    assert num_sequences <= sum(segment.length for segment in segments) / 4096 + 2


def test_shards_are_balanced(spark, data_dir, documents):
    rows = jobs.build_shard_manifest(spark, data_dir).collect()
    expected = Counter(
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in documents
    )
    assert Counter(row[:3] for row in rows) == expected
    loads = test_sharding.compute_shard_loads(rows)
    assert sorted(loads) == list(range(8))
    assert max(loads.values()) - min(loads.values()) <= 1
