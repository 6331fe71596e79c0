"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet table ``index``. Records are grouped
into independent frames, which compresses nearly as well as a single stream. The index maps each record
id to its bundle, frame and offset within the frame, so fetching a record decompresses only one frame.
Spark commits the index last, and readers ignore any bundle that it does not reference.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tabflow.functions.names import column
from tabflow.llm.arrays import Batches, text_slices
from tabflow.llm.files import NewFile, open_file
from tabflow.llm.frames import (
    broadcast_if_small,
    prepare_executors,
    store,
    sanitize_text,
)
from tabflow.llm.seekable import FrameReader, FrameWriter
from tabflow.runtime.session import parallelism
from tabflow.runtime.storage import qualified_uri, scratch_scope

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


class _Record(NamedTuple):
    record_id: str
    page_id: int | None
    content: bytes


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 19,
    bundle_frames: int = 512,
    level: int = 3,
) -> DataFrame:
    """Write one record per page to a new archive and return the archive's index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a ``response``, and the others become ``revisit`` records that reference it and omit the payload.

    Null HTML becomes an empty payload. A null or empty URL is written as ``about:invalid``; whitespace and
    control characters in a URL are percent-encoded. A page with a null id is archived but never referenced.
    Duplicate rows are all written, under the same record id. A page larger than ``frame_bytes`` is not
    split. Empty input produces an archive with no bundles. Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_executors(spark)
    hashed_df = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("text"),
    ).withColumn("content_key", unhex(sha2("text", 256)))
    originals_df = (
        hashed_df.where(length("text") >= min_revisit_bytes)
        .groupBy("content_key")
        .agg(F.min("page_id").alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    bundles_uri = qualified_uri(spark, f"{folder}/bundles")

    def write_partition(batches: Batches) -> Batches:
        records = (
            _format_record(captured_at, **row)
            for chunk in text_slices(batches)
            for row in chunk.to_pylist()
        )
        frames = _group_into_frames(records, frame_bytes)
        for bundle_index, first_frame in enumerate(frames):
            file = NewFile(
                bundles_uri,
                f"part-{TaskContext.get().partitionId():05}-{bundle_index:03}",
                ".warc.zst",
            )
            yield from _write_bundle(
                file, chain([first_frame], islice(frames, bundle_frames - 1)), level
            )

    with scratch_scope(spark):
        joined_df = hashed_df.join(
            broadcast_if_small(store(originals_df), row_bytes=64), "content_key", "left"
        )
        joined_df = joined_df.select(
            "page_id", "url", "text", refers_to.alias("refers_to")
        )
        return store(
            joined_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
            f"{folder}/index",
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every record in an archive, verifying each payload against its digest.

    Returns ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload``. A revisit record has the digest and size of the omitted payload.
    """
    prepare_executors(spark)
    bundles_df = (
        read_index(spark, folder)
        .select("bundle")
        .distinct()
        .repartition(parallelism(spark))
    )
    scan = partial(_scan_bundles, qualified_uri(spark, f"{folder}/bundles"))
    return bundles_df.mapInArrow(scan, from_arrow_schema(_RECORD_SCHEMA))


def fetch_records(keys_df: DataFrame, folder: str, by: str = "record_id") -> DataFrame:
    """Fetch the records whose ``record_id`` or ``page_id`` is in ``keys_df``, reading only their frames."""
    spark = keys_df.sparkSession
    prepare_executors(spark)
    locations_df = read_index(spark, folder).join(keys_df.select(by), by, "left_semi")
    sorted_df = locations_df.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    fetch = partial(_read_records_at_offsets, qualified_uri(spark, f"{folder}/bundles"))
    return sorted_df.select("bundle", "frame", "offset").mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )


def _group_into_frames(
    records: Iterable[_Record], frame_bytes: int
) -> Iterator[list[_Record]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        size += len(record.content)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    file: NewFile, frames: Iterable[list[_Record]], level: int
) -> Batches:
    """Write frames and their seek table, then yield the index rows once the final file name is known."""
    index_batches = []
    with file:
        writer = FrameWriter(file, level)
        for records in frames:
            frame_index, offset, index_rows = (
                writer.add(b"".join(record.content for record in records)),
                0,
                [],
            )
            for record_id, page_id, content in records:
                index_rows.append(
                    (record_id, page_id, None, frame_index, offset, len(content))
                )
                offset += len(content)
            index_batches.append(pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA))
        writer.finish()
    for batch in index_batches:
        yield batch.set_column(
            _INDEX_SCHEMA.get_field_index("bundle"),
            "bundle",
            pa.repeat(file.name, len(batch)),
        )


def _scan_bundles(bundles_uri: str, batches: Batches) -> Batches:
    for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
        with open_file(bundles_uri, name) as file:
            reader = FrameReader(file)
            for frame in map(reader.read, range(reader.n_frames)):
                offset, records = 0, []
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_records_at_offsets(bundles_uri: str, batches: Batches) -> Batches:
    locations = (location for batch in batches for location in batch.to_pylist())
    for name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with open_file(bundles_uri, name) as file:
            reader = FrameReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.read(frame_index)
                records = [
                    _parse_record(frame, location["offset"])[0]
                    for location in frame_locations
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _format_record(
    captured_at: str, page_id: int | None, url: str, text: bytes, refers_to: int | None
) -> _Record:
    digest = _payload_digest(text)
    record_id = _record_id(page_id, digest)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(text)
    )
    block += _BLANK_LINE + (text if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url
        )
        or NO_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_record_id(refers_to, digest)}>"
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _Record(
        record_id,
        page_id,
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
    )


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` in a frame and return it with the offset of the next record."""
    fields, block_start = _parse_header(frame, offset)
    http_fields, payload_start = _parse_header(frame, block_start)
    block_end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        frame[payload_start:block_end] if fields["WARC-Type"] == "response" else None
    )
    if payload is not None and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if payload is None else None,
        "payload_digest": digest,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if payload is None else len(payload)
        ),
        "payload": payload,
    }
    return record, block_end + len(_BLANK_LINE)


def _parse_header(frame: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Parse the header fields after a status line and return them with the offset of the body."""
    end = frame.index(_BLANK_LINE, offset)
    lines = frame[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}:{digest}").urn
