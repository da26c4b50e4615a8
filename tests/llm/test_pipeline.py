from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from swathmart.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    count_rows_by_value,
    mutate_text,
    generate_text,
)
from tests.llm.test_quality import generate_low_quality_text

SHARED_PASSAGE = generate_text(900, 60)
CLEAN_DOCS = {n: generate_text(n, 80) for n in range(100, 140)}
LOW_QUALITY_DOCS = {n: generate_low_quality_text(n) for n in range(140, 160)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[100],
    201: generate_text(901, 300),
    202: mutate_text(generate_text(901, 300), 0, 2),
    203: f"{generate_text(902, 80)}\n{SHARED_PASSAGE}",
    204: f"{generate_text(903, 80)}\n{SHARED_PASSAGE} w1 w2",
    205: SHARED_PASSAGE,
}
DOCUMENTS = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
EXPECTED_RETAINED_IDS = (CLEAN_DOCS.keys() | INJECTED_DOCS.keys()) - {100, 202, 205}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = list(DOCUMENTS.values())
    documents = {
        "doc_id": list(DOCUMENTS),
        "text": texts,
        "n_chars": list(map(len, texts)),
    }
    labels = {
        "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
        "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
    }
    for name, columns in (("documents", documents), ("labels", labels)):
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_packs_only_clean_deduplicated_documents(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(piece.doc_id for piece in pieces) == sorted(EXPECTED_RETAINED_IDS)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    edge_case_df = make_corpus(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    assert stage(spark, edge_case_df.limit(0), data_dir).isEmpty()
    result_df = materialize(stage(spark, edge_case_df, data_dir), name)
    if stage is corpus_pipeline.pack_sequences:
        assert count_rows_by_value(
            result_df.where("piece = 0"), "doc_id"
        ) == count_rows_by_value(edge_case_df, "doc_id")
    else:
        assert result_df.dtypes == edge_case_df.dtypes
        assert result_df.where("NOT n_chars <=> length(text)").isEmpty()
        assert count_rows_by_value(result_df, "doc_id") <= count_rows_by_value(
            edge_case_df, "doc_id"
        )
        assert_columns_preserved(result_df)


def test_removes_repeated_passage_and_preserves_other_text(spark, data_dir):
    docs_df = make_corpus(
        spark, [(n, INJECTED_DOCS[n]) for n in (203, 204, 205)] + [(206, None)]
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_dir)
    expected = [
        (203, INJECTED_DOCS[203]),
        (204, f"{generate_text(903, 80)}\nw1 w2"),
        (206, None),
    ]
    assert count_rows_by_value(deduped_df, "doc_id", "text") == Counter(expected)
