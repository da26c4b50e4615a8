"""A shuffle for integer matrices whose records are too numerous and too small to be Spark rows.

The rows that one block sends to one bucket are serialised as a single compressed pack. Each block
produces at most `FAN_OUT` packs, which keeps them large. With more buckets than that, the shuffle
takes multiple hops through intermediate buckets of the same size. Each hop narrows the destination
range, like one pass of a radix sort.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from swathmart.llm.arrays import mix64, run_starts
from swathmart.llm.workers import map_groups

PACK_SCHEMA = "bucket long, width long, rows binary"

BUCKET_ROWS = 500_000
FAN_OUT = 512


@dataclass(frozen=True)
class Exchange:
    """A shuffle plan: the bucket count and the size of a row's destination range after each hop."""

    buckets: int
    spans: tuple[int, ...]

    @classmethod
    def sized_for(cls, spark: SparkSession, rows: float) -> Self:
        """Create an exchange with enough buckets to fit each in worker memory and use all cores."""
        num_buckets = max(
            math.ceil(rows / BUCKET_ROWS), 4 * spark.sparkContext.defaultParallelism
        )
        num_hops = max(math.ceil(math.log(num_buckets, FAN_OUT)), 1)
        fan_out = math.ceil(num_buckets ** (1 / num_hops))
        return cls(
            num_buckets, tuple(fan_out**hop for hop in reversed(range(num_hops)))
        )

    def send(self, rows: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """Hash-partition a block's int64 rows by `keys` into a `PACK_SCHEMA` batch."""
        destinations = (mix64(keys.view(np.uint64)) % np.uint64(self.buckets)).view(
            np.int64
        )
        return _pack_columns(np.vstack([rows.T, destinations]), self.spans[0])

    def receive(
        self,
        packs: DataFrame,
        func: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle `packs` to their destination buckets and apply `func` to each bucket's rows."""
        for span in self.spans[1:]:
            packs = map_groups(
                packs, ["bucket"], partial(_repack, span=span), PACK_SCHEMA
            )

        def process_bucket(bucket: pa.Table) -> pa.RecordBatch:
            return func(_unpack_columns(bucket)[:-1].T)

        return map_groups(packs, ["bucket"], process_bucket, schema)


def _repack(packs: pa.Table, span: int) -> pa.RecordBatch:
    return _pack_columns(_unpack_columns(packs), span)


def _pack_columns(columns: np.ndarray, span: int) -> pa.RecordBatch:
    """Build one pack per range of `span` destinations. The last column holds the destinations."""
    # Derive the intermediate bucket from the block's content so task retries are deterministic.
    bucket_offset = int(mix64(columns[0].view(np.uint64)).sum()) % span
    buckets = columns[-1] - columns[-1] % span + bucket_offset
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = run_starts(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = np.split(columns.take(order, axis=1), starts, axis=1)[1:]
    payloads = pa.array(
        [compress(_encode_byte_planes(part)) for part in parts], pa.binary()
    )
    widths = np.full(len(starts), len(columns))
    return pa.record_batch(
        {"bucket": buckets[starts], "width": widths, "rows": payloads}
    )


def _encode_byte_planes(columns: np.ndarray) -> bytes:
    """XOR-delta encode each column, then group its bytes by position (byte shuffle)."""
    deltas = columns.copy(order="C")
    deltas[:, 1:] ^= columns[:, :-1]
    return (
        deltas.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _unpack_columns(packs: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    width = packs["width"][0].as_py()
    parts = []
    for payload in packs["rows"]:
        planes = np.frombuffer(decompress(payload.as_buffer()), np.uint8).reshape(
            width, 8, -1
        )
        deltas = np.stack(list(planes.transpose(1, 0, 2)), axis=-1).view(np.int64)
        parts.append(np.bitwise_xor.accumulate(deltas[..., 0], axis=1))
    return np.concatenate(parts, axis=1)
