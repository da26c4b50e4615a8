"""Sequence packing: split tokenised documents into pieces and bin-pack them into sequences."""

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathmart.llm.allotment import join_allocation_plan
from swathmart.llm.corpus import select_id_and_text, row_struct
from swathmart.llm.packing_plan import Placement, plan_packing
from swathmart.llm.tokens import (
    ID_BYTES,
    serialize_token_ids,
    encoder_of,
    broadcast_tokenizer,
)
from swathmart.llm.workers import BLOCK_BYTES, Batches, map_batches, iter_text_blocks
from swathmart.operators.ordered import running_sum
from swathmart.sources.scratch import Scratch

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pieces of equal length are ranked in this many blocks to avoid skew from very common lengths.
_BLOCKS_PER_LENGTH = 1024


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). A null or empty text yields one piece containing only
    `end_id`. Rows with a duplicate or null doc_id each yield their own pieces. Other columns are
    ignored.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tokenize = partial(
        _tokenize_and_split_batches,
        definition=definition,
        capacity=capacity,
        end=serialize_token_ids(end_id),
    )
    return map_batches(select_id_and_text(docs), tokenize, _PIECE_SCHEMA)


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    num_groups: int = 256,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both starting at 0 without gaps.

    Only `length` is read, and it must be between 1 and `capacity`. Other columns are passed
    through, except that existing `sequence_id` and `offset` columns are replaced. Pieces of equal
    length are interchangeable. Lengths above `small_fraction` of the capacity are rounded into
    `num_groups` groups, which wastes about `1 / (2 * num_groups)` of the space; see `packing_plan`.

    Only the length histogram, at most `capacity` rows, is collected to the driver for planning.
    """
    indexed = pieces.select(
        F.col("length").cast("long").alias("kind"),
        F.monotonically_increasing_id().alias("number"),
        row_struct(pieces, "sequence_id", "offset"),
    )
    with Scratch(pieces.sparkSession) as scratch:
        materialized = scratch.result(indexed, "pieces")
    valid_length = F.when(F.col("kind").between(1, capacity), F.col("kind"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_packing(histogram, capacity, num_groups, small_fraction)

    blocks = materialized.withColumn(
        "block", F.pmod(F.xxhash64("number"), _BLOCKS_PER_LENGTH)
    )
    ranked = running_sum(
        blocks, {"rank": F.lit(1)}, order=["number"], block="block", keys=["kind"]
    )
    return join_allocation_plan(
        ranked.withColumn("rank", F.col("rank") - 1), plan, Placement
    ).selectExpr(
        "row.*",
        "first_sequence + nth div each AS sequence_id",
        "offset + nth % each * kind AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` in offset order per `sequence_id`, and collect `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _tokenize_and_split_batches(
    batches: Batches, definition: Broadcast, capacity: int, end: bytes
) -> Batches:
    encoder = encoder_of(definition.value)
    piece_bytes = capacity * ID_BYTES
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        pieces = []
        for row, token_ids in enumerate(encoder.encode_all(block["text"])):
            ids = token_ids + end
            for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                pieces.append((row, piece_index, ids[start : start + piece_bytes]))
        rows, piece_indices, ids = zip(*pieces, strict=True)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(pa.array(rows)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": [index * capacity for index in piece_indices],
                "length": [len(piece_ids) // ID_BYTES for piece_ids in ids],
                "ids": pa.array(ids, pa.binary()),
            }
        )
