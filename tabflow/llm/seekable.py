"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially; the seek table enables random access by frame.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from tabflow.llm.arrays import lengths_to_offsets
from tabflow.llm.files import NewFile

# Magic numbers defined by the format, for the seek table's skippable frame and for the file footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Appends checksummed frames to a file, then writes the seek table on ``finish``."""

    def __init__(self, file: NewFile, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write ``content`` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack("<II", SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - _FOOTER.size
        self.n_frames, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        table_bytes = self.n_frames * _ENTRY.size
        entries = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), "<u4"
        )
        self._starts = lengths_to_offsets(entries[::2]).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
