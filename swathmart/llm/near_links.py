"""Near-duplicate verification: filter candidates by sketch, then check exact Jaccard similarity."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from swathmart.llm import hyperminhash
from swathmart.llm.workers import Batches

EDGE_SCHEMA = "a long, b long"

# Skip exact verification only if a pair's estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 7


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have Jaccard similarity >= `threshold`.

    ASCII letters are lowercased. A text with fewer than `shingle_words` words forms one shingle,
    and a text without words matches nothing. LSH bands are sized so the false negative rate is at
    most `miss_rate` at the threshold; the rate falls steeply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @cached_property
    def band_width(self) -> int:
        """Number of registers per LSH band."""
        return hyperminhash.band_width(self.threshold, self.miss_rate)

    @cached_property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity at which a pair needs exact verification."""
        std_error = math.sqrt(
            self.threshold * (1 - self.threshold) / hyperminhash.NUM_BUCKETS
        )
        return self.threshold - _STANDARD_ERRORS * (
            std_error + 1 / hyperminhash.NUM_BUCKETS
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches(self, numerator, denominator):
        """Check whether `numerator / denominator` meets the threshold, using integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def shingles(self, text: pa.Scalar) -> set[bytes]:
        """Return the full shingle set of a text with at least one word."""
        words = text.as_buffer().to_pybytes().lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = len(left & right)
        return self.reaches(
            intersection_size, len(left) + len(right) - intersection_size
        )


def verify_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Verify candidate pairs (structs `a` and `b`) and yield matches as `EDGE_SCHEMA` batches."""
    for batch in batches:
        a, b = batch["a"], batch["b"]
        estimates = hyperminhash.estimate_jaccard(
            *(hyperminhash.from_binary(side.field("registers")) for side in (a, b)),
            *(side.field("n_shingles").to_numpy() for side in (a, b)),
        )
        is_match = estimates >= similarity.lowest_estimate
        texts = a.field("text"), b.field("text")
        for row in np.flatnonzero(is_match):
            is_match[row] = similarity.links(
                *(similarity.shingles(side[row]) for side in texts)
            )
        yield pa.record_batch({"a": a.field("node"), "b": b.field("node")}).filter(
            is_match
        )


def verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Return a spanning forest (`EDGE_SCHEMA`) of the components connected by a tile's matches.

    Each query row (`asks`) is compared with the target rows (`answers`) not yet connected to it.
    """
    registers = hyperminhash.from_binary(tile["registers"])
    band_keys = hyperminhash.compute_band_keys(registers, similarity.band_width)
    sizes = tile["n_shingles"].to_numpy()
    texts = tile["text"]
    components, is_target = (
        tile[name].to_numpy().copy() for name in ("component", "answers")
    )
    get_shingles = cache(lambda row: similarity.shingles(texts[row]))
    edges = []
    for row in np.flatnonzero(tile["asks"]).tolist():
        is_target[row] = False
        passes_size_filter = similarity.reaches(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        candidates = np.flatnonzero(
            is_target & passes_size_filter & (components != components[row])
        )
        candidates = candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)]
        if not len(candidates):
            continue
        sketches = registers[row], registers[candidates]
        estimates = hyperminhash.estimate_jaccard(
            *sketches, sizes[row], sizes[candidates]
        )
        for candidate in candidates[estimates >= similarity.lowest_estimate].tolist():
            src, dst = components[row], components[candidate]
            if src != dst and similarity.links(
                get_shingles(row), get_shingles(candidate)
            ):
                edges.append((src, dst))
                components[components == dst] = src
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})
