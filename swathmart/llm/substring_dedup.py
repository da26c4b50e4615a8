"""Deduplicate substrings across documents using prefix doubling.

A window of words can occur in two documents only if both its halves do, so only the initial short
windows are read from the texts. Each subsequent level merges two adjacent duplicate windows into
one twice as long, with a key derived from theirs (Karp, Miller and Rosenberg, STOC 1972). At the
last level, the halves overlap as needed to give the target length. Doubling stops there, or as soon
as no candidates remain.

Candidates are compared by 64-bit keys, and target-length windows by the keys of both halves.
"""

import re
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.llm import shared_keys
from swathmart.llm.arrays import mix64, run_starts
from swathmart.llm.corpus import select_id_and_text, row_struct
from swathmart.llm.exchange import PACK_SCHEMA, Exchange
from swathmart.llm.shared_keys import LEAD, OWNER, PLACE
from swathmart.llm.words import Words
from swathmart.llm.workers import (
    Batches,
    map_batches,
    initialize_workers,
    iter_text_blocks,
)
from swathmart.operators.joins import lookup_join
from swathmart.sources.scratch import Scratch

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_DOCUMENT_SPANS_SCHEMA = f"doc_id long, tag long, spans {_SPANS_TYPE}"

# A window's `PLACE` packs the text's tag into the high bits and the word index into the low bits.
# The tag distinguishes texts that share a doc_id.
_WORD_BITS = 32
_BYTES_PER_WORD = 6


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, *, first_length: int = 4, passes: int = 2
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    A window is `window` consecutive words, matched on the original texts. All rows and columns are
    returned with the deduplicated `text`, followed by `n_words` (before removal), `n_removed` and
    `removed_spans` (zero-based word indices, `stop` exclusive). These overwrite columns of the same
    name. Words are removed with their trailing whitespace; all other characters are preserved.

    Null texts and texts shorter than the window are unchanged. Rows that share a doc_id are
    deduplicated independently, not against each other. Rows with a null doc_id are not compared.

    Doubling starts at `first_length` words. That level contains every window in the corpus, so its
    keys are hash-partitioned over `passes` passes: more passes use less disk but scan the texts
    more often. Neither parameter affects the result.
    """
    if min(window, first_length, passes) < 1:
        raise ValueError("window, first_length and passes must be positive")
    initialize_workers(docs.sparkSession)
    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    num_bytes, has_duplicate_ids = texts.selectExpr(
        "zeroifnull(sum(octet_length(text)))", "count(DISTINCT doc_id) < count(*)"
    ).first()
    tag = (F.hash("text") if has_duplicate_ids else F.lit(0)).cast("long").alias("tag")
    length = min(first_length, window)
    spans = _find_duplicate_spans(
        texts.select("*", tag), num_bytes / _BYTES_PER_WORD, window, length, passes
    )

    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), tag, row_struct(docs)
    )
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a downstream filter.
    remove_udf = F.arrow_udf(
        _remove_spans_from_texts, "n_words long, text string"
    ).asNondeterministic()
    deduplicated = remove_udf("row.text", "spans")
    removed = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    n_removed = F.aggregate(
        removed, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("n_words", F.col("cut.n_words"))
        .withField("n_removed", n_removed)
        .withField("removed_spans", removed)
    )
    joined = lookup_join(
        keyed_docs, spans, ["doc_id", "tag"], "left", spread_by=["row.text"]
    )
    return (
        joined.withColumn("cut", deduplicated).select(row.alias("row")).select("row.*")
    )


def _find_duplicate_spans(
    texts: DataFrame, num_words: float, window: int, length: int, passes: int
) -> DataFrame:
    """Return the spans to remove from each affected document, as `_DOCUMENT_SPANS_SCHEMA` rows."""
    spark = texts.sparkSession
    exchange, first_exchange = (
        Exchange.sized_for(spark, n) for n in (num_words, num_words / passes)
    )

    with Scratch(spark) as scratch:

        def find_duplicates(candidates: DataFrame, upstream: Exchange) -> DataFrame:
            partition = partial(
                _partition_by_document, is_last=length == window, exchange=exchange
            )
            return scratch.table(
                upstream.receive(candidates, partition, PACK_SCHEMA), "windows"
            )

        emit = partial(
            _emit_initial_windows, length=length, passes=passes, exchange=first_exchange
        )
        pass_dfs = (
            map_batches(texts, partial(emit, share=share), PACK_SCHEMA)
            for share in range(passes)
        )
        level_dfs = [
            find_duplicates(candidates, first_exchange) for candidates in pass_dfs
        ]
        duplicates = reduce(DataFrame.union, level_dfs)
        while length < window and not duplicates.isEmpty():
            step = min(length, window - length)
            length += step
            extend = partial(
                _extend_windows, step=step, is_last=length == window, exchange=exchange
            )
            duplicates = find_duplicates(
                exchange.receive(duplicates, extend, PACK_SCHEMA), exchange
            )
            scratch.release(*level_dfs)
            level_dfs = [duplicates]
        merge = partial(_merge_windows_into_spans, window=window)
        return scratch.result(
            exchange.receive(duplicates, merge, _DOCUMENT_SPANS_SCHEMA), "spans"
        )


def _emit_initial_windows(
    batches: Batches, length: int, share: int, passes: int, exchange: Exchange
) -> Batches:
    """Yield the windows whose keys belong to pass number `share`, partitioned by key."""
    for block in iter_text_blocks(batches):
        words = Words(block["text"])
        keys = words.grams(length)
        selected = np.flatnonzero(
            (words.remaining >= length) & (keys % np.uint64(passes) == share)
        )
        rows = words.rows[selected]
        positions = (block["tag"].to_numpy()[rows] << _WORD_BITS) + words.places[
            selected
        ]
        windows = shared_keys.build_occurrences(
            block["doc_id"].to_numpy()[rows], positions, keys[selected]
        )
        yield shared_keys.partition_by_key(windows, exchange)


def _partition_by_document(
    candidates: np.ndarray, is_last: bool, exchange: Exchange
) -> pa.RecordBatch:
    """Partition shared windows by document. At the last level, emit only positions to remove."""
    windows = shared_keys.filter_shared_keys(candidates)
    if is_last:
        windows = windows[windows[:, LEAD] != 0, :LEAD]
    else:
        windows[:, LEAD] = 0
    return exchange.send(windows, windows[:, OWNER] + (windows[:, PLACE] >> _WORD_BITS))


def _sort_and_deduplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Sort windows by document and position, dropping copies that come from duplicate rows."""
    order = np.lexsort((windows[:, PLACE], windows[:, OWNER]))
    return windows[order[run_starts(windows[order, OWNER], windows[order, PLACE])]]


def _extend_windows(
    windows: np.ndarray, step: int, is_last: bool, exchange: Exchange
) -> pa.RecordBatch:
    """Extend windows by `step` words, keeping candidates whose subwindows are all duplicates."""
    doc_ids, positions, _, keys = _sort_and_deduplicate_windows(windows).T
    is_contiguous = (doc_ids[:-step] == doc_ids[step:]) & (
        positions[:-step] + step == positions[step:]
    )
    starts = np.flatnonzero(is_contiguous)
    left = keys[starts].view(np.uint64)
    right = keys[starts + step].view(np.uint64)
    combined_keys = (mix64(left) + right, right) if is_last else (mix64(left) + right,)
    extended = shared_keys.build_occurrences(
        doc_ids[starts], positions[starts], *combined_keys
    )
    return shared_keys.partition_by_key(extended, exchange)


def _merge_windows_into_spans(windows: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent windows into spans."""
    windows = _sort_and_deduplicate_windows(windows)
    doc_ids = windows[:, OWNER]
    tags, word_indices = np.divmod(windows[:, PLACE], 1 << _WORD_BITS)
    span_starts = run_starts(
        doc_ids, tags, np.cumsum(np.diff(word_indices, prepend=0) > window)
    )
    stops = np.maximum.reduceat(word_indices, span_starts) + window
    spans = pa.StructArray.from_arrays(
        [word_indices[span_starts], stops], ["start", "stop"]
    )
    doc_ids = doc_ids[span_starts]
    tags = tags[span_starts]
    doc_starts = run_starts(doc_ids, tags)
    doc_spans = pa.ListArray.from_arrays(
        np.append(doc_starts, len(spans)).astype(np.int32), spans
    )
    return pa.record_batch(
        {"doc_id": doc_ids[doc_starts], "tag": tags[doc_starts], "spans": doc_spans}
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text's original word count and its deduplicated text (null if no spans)."""
    word_counts, deduplicated = [], []
    for text, text_spans in zip(
        texts.cast(pa.large_binary()), spans.to_pylist(), strict=True
    ):
        text = text.as_py() or b""
        word_counts.append(len(text.split()))
        deduplicated.append(text_spans and _remove_word_spans(text, text_spans))
    columns = [
        pa.array(word_counts, pa.int64()),
        pa.array(deduplicated, pa.binary()).view(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "text"])


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    words = re.findall(rb"\S+\s*", text)
    parts = [text[: len(text) - len(text.lstrip())]]
    cursor = 0
    for span in spans:
        parts += words[cursor : span["start"]]
        cursor = span["stop"]
    return b"".join(parts + words[cursor:])
