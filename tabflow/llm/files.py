"""Binary file I/O for tasks that share a directory.

Files are published only once complete, under a name that includes a content hash. A retried or
speculative task therefore writes either an identical file or one with a different name, and never
corrupts a file referenced by a committed index.
"""

import uuid

import pyarrow as pa
import xxhash
from pyarrow import fs


class NewFile:
    """Writer for a content-addressed file. ``name`` is set when the ``with`` block exits successfully."""

    def __init__(self, folder_uri: str, stem: str, suffix: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._stem, self._suffix = stem, suffix
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._hash = xxhash.xxh3_64()
        self.size = 0
        self.name: str | None = None

    def __enter__(self) -> "NewFile":
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(self._draft, compression=None)
        return self

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self._hash.update(content)
        self.size += len(content)

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._stream.close()
        if exc_type:
            self._system.delete_file(self._draft)
            return
        self.name = f"{self._stem}-{self._hash.hexdigest()}{self._suffix}"
        self._system.move(self._draft, f"{self._folder}/{self.name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{name}")
