"""Content-defined chunking, and splicing of independently tokenized chunks."""

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from swathmart.functions.text import WHITE_SPACE
from swathmart.llm.arrays import flat_bytes, mix64
from swathmart.llm.tokens import ID_BYTES, CachingEncoder, encoder_of

# Window size of the Gear rolling hash, which shifts and adds a pseudorandom value for each byte.
_HASH_WINDOW_BYTES = 16
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)

# An anchor is a space or line feed not preceded by whitespace. A byte-level tokenizer always starts
# a token there, and text on one side of an anchor cannot affect the tokens on the other.
_ANCHOR = rb".(?=[ \n])" + b"".join(
    b"(?<!%s)" % space.encode() for space in WHITE_SPACE
)
_NEXT_ANCHOR = re.compile(_ANCHOR, re.DOTALL)
_LAST_ANCHOR = re.compile(b".*" + _ANCHOR, re.DOTALL)


def find_chunk_bounds(
    texts: pa.Array, mean_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's row index and its start and stop byte offsets within that row's text.

    A chunk ends where the rolling hash is at or below a threshold, so a passage is split the same
    way at any position. Cut points too close to the previous candidate are skipped, and UTF-8
    characters are never split.
    """
    data, offsets = flat_bytes(texts)
    hashes, window_size = _BYTE_HASHES[data], 1
    while window_size < _HASH_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    cut_points = (
        np.flatnonzero(hashes[:-1] <= (1 << _HASH_WINDOW_BYTES) // (mean_bytes + 1)) + 1
    )
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    text_starts = offsets[np.searchsorted(offsets, cut_points, "right") - 1]
    has_full_window = cut_points - text_starts >= _HASH_WINDOW_BYTES
    cut_points = cut_points[has_full_window]
    text_starts = text_starts[has_full_window]
    previous_cuts = np.maximum(np.append(0, cut_points)[:-1], text_starts)
    bounds = np.union1d(
        cut_points[cut_points - previous_cuts > mean_bytes // 8], offsets
    )
    row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    return (
        row_indices,
        bounds[:-1] - offsets[row_indices],
        bounds[1:] - offsets[row_indices],
    )


class TokenSplicer:
    """Reconstructs a text's exact token ids from encoded chunks, for a byte-level tokenizer."""

    def __init__(self, encoder: CachingEncoder):
        if not encoder.is_byte_level:
            raise ValueError(
                "chunks can be reused only with a plain byte-level BPE tokenizer"
            )
        self._encoder = encoder
        self._widths = [len(token) for token in encoder.token_bytes.to_pylist()]
        for token_id, token in encoder.tokenizer.get_added_tokens_decoder().items():
            self._widths[token_id] = len(token.content.encode())

    def encode(self, text: bytes) -> bytes:
        """Encode a UTF-8 segment in isolation and return its packed token ids."""
        return self._encoder.encode(text.decode())

    def assemble(
        self, text: bytes, encoded_chunks: Iterable[tuple[int, int, bytes]]
    ) -> bytes:
        """Encode `text`, reusing the ordered (start, stop, ids) chunks that cover parts of it."""
        ids, offset = bytearray(), 0
        for start, stop, chunk_ids in encoded_chunks:
            # A chunk without an anchor would be fully re-tokenized during splicing anyway.
            if not _NEXT_ANCHOR.search(text, start, stop):
                continue
            if offset < start:
                self._append(ids, self.encode(text[offset:start]), text, offset, start)
            self._append(ids, chunk_ids, text, start, stop)
            offset = stop
        if offset < len(text):
            self._append(ids, self.encode(text[offset:]), text, offset, len(text))
        return bytes(ids)

    def _append(
        self, ids: bytearray, new_ids: bytes, text: bytes, boundary: int, stop: int
    ) -> None:
        """Append `new_ids` to `ids` in place, re-tokenizing around the boundary.

        `ids` is the exact encoding of `text[:boundary]`, and `new_ids` encodes
        `text[boundary:stop]` in isolation. The re-tokenized window grows from anchor to anchor
        until it matches the existing tokens at both ends.
        """
        if not ids:
            ids += new_ids
            return
        left = right = boundary
        while True:
            left = anchor.end() if (anchor := _LAST_ANCHOR.match(text, 0, left)) else 0
            right = (
                anchor.end()
                if (anchor := _NEXT_ANCHOR.search(text, right, stop))
                else stop
            )
            window_ids = self.encode(text[left:right])
            prefix_end = len(ids) - self._span(ids, boundary - left, step=-1)
            suffix_start = self._span(new_ids, right - boundary, step=1)
            left_matches = left == 0 or window_ids.startswith(
                ids[prefix_end : prefix_end + ID_BYTES]
            )
            right_matches = right == stop or window_ids.endswith(
                new_ids[suffix_start - ID_BYTES : suffix_start]
            )
            if left_matches and right_matches:
                ids[prefix_end:] = window_ids + new_ids[suffix_start:]
                return

    def _span(self, ids: bytes | bytearray, text_bytes: int, step: int) -> int:
        """Return the byte size of the leading (step 1) or trailing (-1) ids covering `text_bytes`."""
        count = 0
        with memoryview(ids).cast("I") as tokens:
            while text_bytes > 0:
                text_bytes -= self._widths[tokens[count if step > 0 else ~count]]
                count += 1
        return count * ID_BYTES


@lru_cache(maxsize=1)
def splicer_of(definition: str) -> TokenSplicer:
    """Return the splicer for a tokenizer definition, cached per worker."""
    return TokenSplicer(encoder_of(definition))
