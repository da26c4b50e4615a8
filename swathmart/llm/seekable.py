"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any Zstandard tool can decompress the whole file. The seek table allows random access to frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable frame that holds the seek table, and for the table's footer.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1

_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Buffers whole records and flushes them as a frame once the buffer reaches `frame_bytes`."""

    def __init__(self, file: BinaryIO, frame_bytes: int):
        self.written = 0
        self._file, self._frame_bytes = file, frame_bytes
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and append the seek table."""
        self._end_frame()
        table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _FOOTER_MAGIC
        )
        self._file.write(_HEADER.pack(_TABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compress(self._pending)
            self._file.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self.written += len(frame)
            self._pending.clear()


class FrameReader:
    """Reads records by frame index and offset, caching the most recently decompressed frame."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        file.seek(0, 2)
        table_end = file.tell() - _FOOTER.size
        footer = (
            self._read(table_end, _FOOTER.size)
            if table_end >= 0
            else bytes(_FOOTER.size)
        )
        num_frames, flags, magic = _FOOTER.unpack(footer)
        if (flags, magic) != (0, _FOOTER_MAGIC):
            raise ValueError("the file doesn't end with a seek table")
        entries = self._read(
            table_end - num_frames * _ENTRY.size, num_frames * _ENTRY.size
        )
        self._starts = [0, *accumulate(size for size, _ in _ENTRY.iter_unpack(entries))]
        self._number, self._content = None, b""

    def record(self, frame: int, offset: int, length: int) -> bytes:
        """Read `length` bytes starting at `offset` in the decompressed frame."""
        if frame != self._number:
            start, stop = self._starts[frame : frame + 2]
            self._number, self._content = frame, self._decompress(
                self._read(start, stop - start)
            )
        return self._content[offset : offset + length]

    def _read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)
