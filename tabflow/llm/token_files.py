"""Store a corpus as a single stream of token ids, in files of patched frame-of-reference (PFOR) blocks.

A dataset is a folder containing ``tokens/*.pfor`` and a Parquet table ``manifest``, which records each file's
offset in the stream and is committed last. Documents never span files. The file layout is little-endian:

1. the blocks (see :mod:`tabflow.llm.pfor`), with the last one padded by repeating its final token id;
2. the byte offset of each block and of the end of the last block, as 64-bit integers;
3. the document table: each document's id, id validity flag and token count;
4. the trailer: block count, document count and magic bytes.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tabflow.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    weighted_ranges,
)
from tabflow.llm.files import NewFile, open_file
from tabflow.llm.frames import select_id_and_text, prepare_executors, store
from tabflow.llm.pfor import BLOCK, decode_blocks, encode_blocks
from tabflow.llm.tokens import ID_TYPE, EncodedBatch, Encoding
from tabflow.runtime.session import parallelism
from tabflow.runtime.storage import qualified_uri, scratch_scope

MAGIC = b"PFORIDS1"
_TRAILER = struct.Struct("<QQ8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, n_docs bigint, n_bytes bigint"
)
# Number of token ids encoded or decoded at a time, sized to keep the working set in the CPU cache.
_CHUNK_TOKENS = 512 * BLOCK


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    percentile: float = 0.9,
    file_bytes: int = 256 << 20,
    task_docs: int = 1 << 17,
) -> DataFrame:
    """Tokenize whole texts, write them to a new dataset in ascending document id order and return its manifest.

    Each block is packed at the bit width that fits ``percentile`` of its values. Each task handles at most about
    ``task_docs`` documents, regardless of input size, and rolls over to a new file on reaching ``file_bytes``.

    A null or empty text is encoded as just the end token. Rows with a null id come first. Rows with duplicate
    ids are all written, ordered by text hash. Empty input produces a dataset with no token files.
    Other columns are ignored.
    """
    if not 0 < percentile <= 1:
        raise ValueError("percentile lies above 0 and up to 1")
    spark = docs.sparkSession
    tokens_uri = qualified_uri(spark, f"{folder}/tokens")

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        chunks = encoding.encode(batches)
        for file_index, first_chunk in enumerate(chunks):
            with NewFile(
                tokens_uri, f"part-{partition_id:07}-{file_index:05}", ".pfor"
            ) as file:
                lengths = _write_token_file(
                    file, chain([first_chunk], chunks), percentile, file_bytes
                )
            entry = [[file.name], [int(lengths.sum())], [len(lengths)], [file.size]]
            yield pa.record_batch(entry, ["file", "n_tokens", "n_docs", "n_bytes"])

    sort_keys = ["doc_id", xxhash64("text")]
    n_tasks = max(parallelism(spark), math.ceil(docs.count() / task_docs))
    partitioned = select_id_and_text(docs, id_col, text_col).repartitionByRange(
        n_tasks, *sort_keys
    )
    files = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, "file string, n_tokens bigint, n_docs bigint, n_bytes bigint"
    )
    # File names sort in stream order, and this unpartitioned window processes only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    with scratch_scope(spark):
        manifest = store(files).select(
            "file", start.alias("start"), "n_tokens", "n_docs", "n_bytes"
        )
        return store(manifest, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each file's name, ``start`` offset in the stream, ``n_tokens``, ``n_docs`` and ``n_bytes``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""
    prepare_executors(spark)
    tokens_uri = qualified_uri(spark, f"{folder}/tokens")

    def read_partition(batches: Batches) -> Batches:
        for token_file, file_start in _open_files(tokens_uri, batches):
            doc_offsets = lengths_to_offsets(token_file.documents["n_tokens"])
            for rows in weighted_ranges(
                token_file.documents["n_tokens"], _CHUNK_TOKENS
            ):
                documents = token_file.documents[rows]
                offsets = doc_offsets[rows.start : rows.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": file_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(
                            token_file.read(offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    }
                )

    files = read_manifest(spark, folder).repartition(parallelism(spark))
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the token range ``[start, stop)`` as rows of ``start`` and ``ids``, skipping blocks outside it."""
    prepare_executors(spark)
    tokens_uri = qualified_uri(spark, f"{folder}/tokens")

    def read_partition(batches: Batches) -> Batches:
        for token_file, file_start in _open_files(tokens_uri, batches):
            end = min(stop - file_start, int(token_file.documents["n_tokens"].sum()))
            for offset in range(max(start - file_start, 0), end, _CHUNK_TOKENS):
                ids = token_file.read(offset, min(offset + _CHUNK_TOKENS, end))
                yield pa.record_batch(
                    {"start": [file_start + offset], "ids": [ids.tobytes()]}
                )

    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    files = (
        read_manifest(spark, folder).filter(overlaps).repartition(parallelism(spark))
    )
    return files.mapInArrow(read_partition, "start bigint, ids binary")


class TokenFile:
    """Provides random access to a file's token ids using its block offset index."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        n_blocks, n_docs, magic = _TRAILER.unpack(
            file.read_at(_TRAILER.size, trailer_offset)
        )
        if magic != MAGIC:
            raise ValueError("the file does not end like a token file")
        index_bytes = 8 * (n_blocks + 1)
        table_bytes = n_docs * _DOCUMENT_DTYPE.itemsize
        footer = file.read_at(
            index_bytes + table_bytes, trailer_offset - index_bytes - table_bytes
        )
        self._file = file
        self._block_starts = np.frombuffer(footer, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(footer, _DOCUMENT_DTYPE, n_docs, index_bytes)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of this file."""
        block_starts = self._block_starts[start // BLOCK : -(-stop // BLOCK) + 1]
        data = np.frombuffer(
            self._file.read_at(block_starts[-1] - block_starts[0], block_starts[0]),
            np.uint8,
        )
        return decode_blocks(data, block_starts[:-1] - block_starts[0])[
            start % BLOCK :
        ][: stop - start]


def _open_files(tokens_uri: str, manifest: Batches) -> Iterator[tuple[TokenFile, int]]:
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        with open_file(tokens_uri, entry["file"]) as file:
            yield TokenFile(file), entry["start"]


def _write_token_file(
    file: NewFile, chunks: Iterable[EncodedBatch], percentile: float, file_bytes: int
) -> np.ndarray:
    """Write chunks until the file reaches ``file_bytes``, then the footer. Return each document's token count."""
    block_sizes = []
    doc_tables = []
    pending = np.empty(0, ID_TYPE)

    def write_blocks(ids: np.ndarray) -> None:
        for offset in range(0, len(ids), _CHUNK_TOKENS):
            data, sizes = encode_blocks(
                ids[offset : offset + _CHUNK_TOKENS], percentile
            )
            file.write(data.tobytes())
            block_sizes.append(sizes)

    for doc_ids, ids, offsets in chunks:
        fields = [
            doc_ids.fill_null(0).to_numpy(),
            np.array(doc_ids.is_valid()),
            np.diff(offsets),
        ]
        doc_tables.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        ids = np.concatenate([pending, ids])
        full_blocks, pending = np.split(ids, [len(ids) - len(ids) % BLOCK])
        write_blocks(full_blocks)
        if file.size >= file_bytes:
            break
    if len(pending):
        write_blocks(np.pad(pending, (0, BLOCK - len(pending)), "edge"))
    block_starts = lengths_to_offsets(np.concatenate(block_sizes))
    documents = np.concatenate(doc_tables)
    file.write(block_starts.astype("<i8").tobytes() + documents.tobytes())
    file.write(_TRAILER.pack(len(block_starts) - 1, len(documents), MAGIC))
    return documents["n_tokens"]
