"""Run this package's vectorized code in Spark's Python workers on blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from swathmart.sources.files import Files
from swathmart.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

# Vectorized code needs about 30 times a block's text size in working memory.
BLOCK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_initialized_contexts: WeakSet[SparkContext] = WeakSet()
_init_lock = Lock()


def initialize_workers(spark: SparkSession) -> None:
    """Distribute the package to workers once per application and limit the Arrow batch size.

    Several copies of each batch (64 MB by default) are held outside the executor's heap. Evaluation
    is lazy, so the lower limit remains set on the session. An explicitly configured limit is kept.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)
    package = Path(__file__).parents[1]
    with _init_lock:
        # A package imported from an archive was already distributed to workers via `--py-files`.
        if spark.sparkContext not in _initialized_contexts and package.is_dir():
            path = f"{create_scratch_folder(spark, 'code')}/{package.name}-workers.zip"
            Files(spark, path).create(path, _zip_package(package))
            spark.sparkContext.addPyFile(path)
            _initialized_contexts.add(spark.sparkContext)


def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    initialize_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must ensure groups are small."""
    initialize_workers(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(group)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split rows into slices of at most `block_bytes` of text, not counting each slice's last row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the size of their `text`. Individual texts are never split."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]
