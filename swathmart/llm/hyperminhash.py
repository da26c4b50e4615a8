"""HyperMinHash sketches of word shingles (Yu and Weber, "MinHash in LogLog space", TKDE 2022).

Each shingle is hashed into one of `NUM_BUCKETS` buckets. A bucket's register stores its minimum
hash as a 16-bit float: the leading-zero count and the `MANTISSA_BITS` bits after the first set bit.
A zero register marks an empty bucket.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swathmart.llm.arrays import runs_to_binary, flat_bytes, mix64, run_starts
from swathmart.llm.words import Words

BUCKET_BITS = 9
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_VALUE_BITS = 53


def compute_sketches(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and row of registers, after ASCII lowercasing."""
    words = Words(pc.ascii_lower(texts))
    is_shingle = (words.remaining >= shingle_words) | (words.places == 0)
    hashes = words.grams(shingle_words)[is_shingle]
    rows = words.rows[is_shingle]
    for text_hashes in np.split(hashes, run_starts(rows)[1:]):
        text_hashes.sort()
    shingle_counts = np.bincount(rows[run_starts(rows, hashes)], minlength=len(texts))

    register_indices = rows * NUM_BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = run_starts(register_indices)
    values = (
        hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    )
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(texts) * NUM_BUCKETS, np.uint16)
    registers[register_indices[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return shingle_counts, registers.reshape(-1, NUM_BUCKETS)


def to_binary(registers: np.ndarray) -> pa.Array:
    """Serialise each row of registers as one binary value."""
    return runs_to_binary(registers, np.arange(len(registers)))


def from_binary(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialise the output of `to_binary` into rows of registers."""
    return flat_bytes(sketches)[0].view(np.uint16).reshape(-1, NUM_BUCKETS)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets `miss_rate` at `similarity`, or 1 if none does."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (NUM_BUCKETS // w) <= miss_rate),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` registers in every sketch. Sketches must be non-empty.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its own
    fixed random probe order. This keeps the register match rate equal to the similarity even for
    small sets.
    """
    probe_order, probe_ranks = _densification_order()
    densified = np.empty_like(registers)
    bucket_indices = np.arange(NUM_BUCKETS)
    for sketch, dense_sketch in zip(registers, densified, strict=True):
        dense_sketch[:] = sketch[
            probe_order[probe_ranks[sketch != 0].min(axis=0), bucket_indices]
        ]
    num_bands = NUM_BUCKETS // width
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + densified[:, offset : num_bands * width : width])
    return keys


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of non-empty sketches, correcting for expected collisions."""
    num_occupied = np.count_nonzero(registers | other_registers, axis=-1)
    num_matches = num_occupied - np.count_nonzero(registers != other_registers, axis=-1)
    collisions = expected_collisions(sizes, other_sizes)
    return (num_matches - collisions) / (num_occupied - collisions)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching non-empty registers for disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponential, with rate equal to the set's shingles per
    bucket. The product of the two densities is integrated over each power-of-two interval and
    multiplied by that interval's mantissa step.
    """
    rate = np.asarray(sizes) / NUM_BUCKETS
    other_rate = np.asarray(other_sizes) / NUM_BUCKETS
    bounds = 0.5 ** np.arange(32)
    interval_probs = np.diff(np.exp(-np.multiply.outer(rate + other_rate, bounds)))
    expected_step = (interval_probs * bounds[1:]).sum(axis=-1) / (1 << MANTISSA_BITS)
    return NUM_BUCKETS * expected_step * rate * other_rate / (rate + other_rate)


@cache
def _densification_order() -> tuple[np.ndarray, np.ndarray]:
    """Return the probe order and its inverse, one column per bucket. Each probes itself first."""
    sort_keys = mix64(np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    )
    np.fill_diagonal(sort_keys, 0)
    probe_order = np.argsort(sort_keys, axis=0)
    return probe_order, np.argsort(probe_order, axis=0).astype(np.int16)
