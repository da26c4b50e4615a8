"""Vectorized word tokenization and hashing for a block of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from swathmart.llm.arrays import GOLDEN_GAMMA, flat_bytes, mix64, positions_in_runs

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A block's words in order, with `starts` and `ends` offsets into `data` and `counts` per text."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = flat_bytes(texts)
        is_word_byte = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.counts = np.diff(np.searchsorted(self.starts, offsets))

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return positions_in_runs(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.places

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = 8 * positions_in_runs(chunk_counts)
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)
        values = uint64_windows[np.repeat(self.starts, chunk_counts) + chunk_offsets]
        values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        values += remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        return np.add.reduceat(mix64(values), chunk_counts.cumsum() - chunk_counts)

    def grams(self, length: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of `length` words starting at each word, truncated at the end of its text.

        Pass custom `hashes` to build n-grams over another property of the words.
        """
        hashes = self.hashes if hashes is None else hashes
        ngram_hashes = mix64(hashes)
        for offset in range(1, length):
            ngram_hashes[:-offset] += hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
            ngram_hashes = mix64(ngram_hashes)
        return ngram_hashes
