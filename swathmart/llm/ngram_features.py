"""Hashed binary n-gram features of whole texts, for linear classifiers.

There are two feature groups: words and word shapes. A shape encodes the character classes of a
word's first and last bytes, and whether it repeats the previous word. Shapes let a model recognise
capitalisation, symbols and repetition in out-of-vocabulary words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from swathmart.llm.arrays import mix64, run_starts
from swathmart.llm.words import Words

WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3)

# Word n-gram feature indices start at 0, followed by the shape n-gram indices.
NUM_WORD_FEATURES = 1 << 20
NUM_SHAPE_FEATURES = 1 << 16
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES

_FEATURE_INDEX_BITS = NUM_FEATURES.bit_length()

# Byte classes: lowercase, uppercase, digit and non-ASCII. Every other byte is its own class.
_BYTE_CLASSES = np.minimum(np.arange(256), 128).astype(np.uint64)
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASSES[list(_members.encode())] = ord(_members[0])


class SparseBinaryMatrix(NamedTuple):
    """A binary matrix in coordinate (COO) format, with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray

    def scaled(self, ratios: np.ndarray) -> np.ndarray:
        """Scale entries by their column's ratio, then L2-normalise each feature group per text."""
        values = ratios[self.columns].astype(np.float64)
        group_ids = 2 * self.rows + (self.columns >= NUM_WORD_FEATURES)
        return (
            values
            / np.sqrt(np.maximum(np.bincount(group_ids, values**2), 1e-12))[group_ids]
        )


def extract_ngram_features(texts: pa.Array) -> SparseBinaryMatrix:
    """Return the distinct hashed word and shape n-grams of each text."""
    words = Words(texts)
    is_repeat = (words.places > 0) & (words.hashes == np.roll(words.hashes, 1))
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    shapes = mix64(first_class << np.uint64(9) | last_class << np.uint64(1) | is_repeat)

    row_bits = words.rows << _FEATURE_INDEX_BITS
    coords = [
        row_bits + (words.grams(n).view(np.int64) & NUM_WORD_FEATURES - 1)
        for n in WORD_NGRAM_SIZES
    ]
    for n in SHAPE_NGRAM_SIZES:
        shape_columns = words.grams(n, shapes).view(np.int64) & NUM_SHAPE_FEATURES - 1
        coords.append(row_bits + NUM_WORD_FEATURES + shape_columns)
    coords = np.concatenate(coords)
    coords.sort()
    coords = coords[run_starts(coords)]
    return SparseBinaryMatrix(
        coords >> _FEATURE_INDEX_BITS, coords & (1 << _FEATURE_INDEX_BITS) - 1
    )
