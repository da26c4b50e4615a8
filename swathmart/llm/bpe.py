"""BPE encoding and decoding, reusing the token ids of duplicate chunks.

Texts are split into content-defined chunks. A chunk that occurs more than once in the corpus is
encoded once, by the task that holds its first occurrence, and its token ids are joined to the other
occurrences. The remaining text is then encoded in place, and chunk boundaries are re-tokenized
(see `chunking`).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.llm.arrays import flat_bytes
from swathmart.llm.chunking import find_chunk_bounds, splicer_of
from swathmart.llm.corpus import select_id_and_text
from swathmart.llm.tokens import (
    ID_BYTES,
    CachingEncoder,
    encoder_of,
    broadcast_tokenizer,
)
from swathmart.llm.workers import (
    Batches,
    map_batches,
    initialize_workers,
    iter_text_blocks,
)
from swathmart.operators.joins import salted_join
from swathmart.sources.scratch import Scratch

CHUNK_BYTES = 512

# Documents are keyed by id and text hash, since doc_id may be duplicated or null.
_CHUNK_SCHEMA = "source_id long, source_hash long, span long, high long, low long"
_SOURCE = ["source_id", "source_hash"]
_DIGEST = ["high", "low"]

# A span packs a chunk's start offset into the high 32 bits and its stop offset into the low 32.
_SPAN_BASE = 1 << 32

_COMPRESSED_BLOCK_BYTES = 512 << 10


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    round_trip: bool = False,
    chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Encode each row's text with a byte-level tokenizer, returning `doc_id` and token `ids`.

    No special tokens, truncation or padding are applied. With `round_trip`, a `decoded` column
    holds the decoded text. Null or empty text yields no ids. Rows with a duplicate or null doc_id
    are encoded normally, and other columns are ignored. `chunk_bytes` sets the mean chunk size and
    does not affect the result.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts_df = select_id_and_text(docs).withColumns(
        {"source_id": F.coalesce("doc_id", F.lit(0)), "source_hash": F.xxhash64("text")}
    )
    compressed_df = map_batches(
        texts_df, _compress, texts_df.schema.toDDL().replace("STRING", "BINARY")
    )

    with Scratch(docs.sparkSession) as scratch:
        chunked_df = map_batches(
            texts_df, partial(_chunk_batches, mean_bytes=chunk_bytes), _CHUNK_SCHEMA
        )
        chunks_df = scratch.table(chunked_df, "chunks")
        first_occurrences_df = scratch.table(
            _find_first_occurrences(chunks_df), "shared-chunks"
        )
        encoded_df = map_batches(
            compressed_df.join(first_occurrences_df, _SOURCE).dropDuplicates(_SOURCE),
            partial(_encode_chunks, definition=definition),
            "high long, low long, ids binary",
        )
        encoded_df = scratch.table(encoded_df, "chunk-ids")
        matched_df = salted_join(chunks_df, encoded_df, _DIGEST, spread_by=_SOURCE)
        doc_chunks = matched_df.dropDuplicates([*_SOURCE, "span"]).groupBy(*_SOURCE)
        doc_chunks = doc_chunks.agg(
            F.sort_array(F.collect_list(F.struct("span", "ids"))).alias("chunks")
        )
        doc_chunks = scratch.result(doc_chunks, "known-chunks")

    assemble = partial(
        _assemble_token_ids, definition=definition, round_trip=round_trip
    )
    schema = "doc_id long, ids array<int>" + ", decoded string" * round_trip
    return map_batches(
        compressed_df.join(doc_chunks, _SOURCE, "left"), assemble, schema
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `ids` column into `text`, including special tokens.

    Null ids decode to an empty string, and invalid UTF-8 bytes become U+FFFD.
    """
    initialize_workers(df.sparkSession)
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, encoder_of(definition.value))

    return df.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


def _find_first_occurrences(chunks_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each duplicated chunk, grouped by source document."""
    first_occurrence = F.min(F.struct(*_SOURCE, "span")).alias("first")
    counts_df = chunks_df.groupBy(*_DIGEST).agg(
        first_occurrence, F.count("*").alias("occurrences")
    )
    duplicates_df = counts_df.where("occurrences > 1").select("first.*", *_DIGEST)
    return duplicates_df.groupBy(*_SOURCE).agg(
        F.collect_list(F.struct("span", *_DIGEST)).alias("chunks")
    )


def _compress(batches: Batches) -> Batches:
    """Compress text with Zstandard, whose output is a third smaller than the shuffle codec's."""
    compress = zstandard.ZstdCompressor().compress
    for block in iter_text_blocks(batches):
        compressed = pa.array(
            [compress(text.as_buffer()) for text in block["text"]], pa.binary()
        )
        yield block.set_column(block.schema.get_field_index("text"), "text", compressed)


def _chunk_batches(batches: Batches, mean_bytes: int) -> Batches:
    for block in iter_text_blocks(batches):
        data, offsets = flat_bytes(block["text"])
        row_indices, starts, stops = find_chunk_bounds(block["text"], mean_bytes)
        abs_starts, abs_stops = (
            (offsets[row_indices] + bounds).tolist() for bounds in (starts, stops)
        )
        chunks = (
            data[start:stop] for start, stop in zip(abs_starts, abs_stops, strict=True)
        )
        digests = b"".join(map(xxhash.xxh3_128_digest, chunks))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        source_keys = block.select(_SOURCE).take(row_indices)
        columns = [*source_keys.columns, starts * _SPAN_BASE + stops, high, low]
        yield pa.record_batch(columns, [*_SOURCE, "span", *_DIGEST])


def _pair_texts_with_chunks(block: pa.RecordBatch) -> list[tuple[bytes, list[dict]]]:
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    chunks = (doc_chunks or [] for doc_chunks in block["chunks"].to_pylist())
    return list(zip(texts, chunks, strict=True))


def _encode_chunks(batches: Batches, definition: Broadcast) -> Batches:
    splicer = splicer_of(definition.value)
    for block in iter_text_blocks(batches, _COMPRESSED_BLOCK_BYTES):
        ids = [
            splicer.encode(text[slice(*divmod(chunk["span"], _SPAN_BASE))])
            for text, chunks in _pair_texts_with_chunks(block)
            for chunk in chunks
        ]
        digests = map(block["chunks"].flatten().field, _DIGEST)
        yield pa.record_batch([*digests, pa.array(ids, pa.binary())], [*_DIGEST, "ids"])


def _assemble_token_ids(
    batches: Batches, definition: Broadcast, round_trip: bool
) -> Batches:
    splicer = splicer_of(definition.value)
    for block in iter_text_blocks(batches, _COMPRESSED_BLOCK_BYTES):
        packed_ids = [
            splicer.assemble(
                text, ((*divmod(c["span"], _SPAN_BASE), c["ids"]) for c in chunks)
            )
            for text, chunks in _pair_texts_with_chunks(block)
        ]
        data, offsets = flat_bytes(pa.array(packed_ids, pa.large_binary()))
        ids = pa.ListArray.from_arrays(
            (offsets // ID_BYTES).astype(np.int32), data.view("<i4")
        )
        columns = {"doc_id": block["doc_id"], "ids": ids}
        if round_trip:
            columns["decoded"] = _decode_token_ids(ids, encoder_of(definition.value))
        yield pa.record_batch(columns)


def _decode_token_ids(ids: pa.ListArray, encoder: CachingEncoder) -> pa.Array:
    return encoder.decode(ids.fill_null(pa.scalar([], ids.type)))
