"""Tests for reading and writing WARC archives. All pages and the corrupted archive are synthetic."""

import base64
import hashlib
import struct

import pytest
import zstandard
from pyspark.errors import PySparkException

from tabflow.llm import queries
from tabflow.llm.files import NewFile
from tabflow.llm.warc import fetch_records, read_warc, write_warc
from tests.llm.corpora import ZipfTextGenerator
from tests.support import ordered, read_frame, rows

SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def pages():
    text_gen = ZipfTextGenerator(9)
    html_with_warc_header = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é</p>"
    bodies = [
        text_gen.text(100_000),
        html_with_warc_header,
        *(text_gen.text(n) for n in range(1, 200)),
    ]
    return [(n, f"http://example.org/{n}", html) for n, html in enumerate(bodies)]


@pytest.fixture(scope="module")
def archive(table, pages, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("web archive")
    return warc_dir, write_warc(
        table(SCHEMA, pages).coalesce(2),
        str(warc_dir),
        frame_bytes=8000,
        bundle_frames=6,
    )


def test_pages_round_trip(spark, pages, archive):
    records_df = read_warc(spark, str(archive[0]))
    assert rows(records_df.selectExpr("page_id", "url", "string(payload)")) == pages


def test_bundles_are_valid_zstandard_and_index_offsets_locate_records(archive):
    warc_dir = archive[0]
    index = archive[1].toPandas()
    assert index.bundle.nunique() > 2
    assert sorted(set(index.bundle)) == sorted(
        path.name for path in warc_dir.glob("bundles/*")
    )
    for name, entries in index.groupby("bundle"):
        content = (warc_dir / "bundles" / name).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", content[-9:])
        frame_sizes = [
            size
            for _, size in struct.iter_unpack("<II", content[-9 - 8 * n_frames : -9])
        ]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert (magic, sum(frame_sizes)) == (0x8F92EAB1, len(decompressed))
        for entry in entries.itertuples():
            record = decompressed[sum(frame_sizes[: entry.frame]) + entry.offset :][
                : entry.length
            ]
            assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            assert f"WARC-Record-ID: <{entry.record_id}>".encode() in record
            assert record.endswith(b"\r\n\r\n")


def test_fetches_individual_records_by_id(pages, archive):
    records_df = fetch_records(
        archive[1].where("page_id IN (1, 2, 150)"), str(archive[0])
    )
    assert rows(records_df.selectExpr("page_id", "url", "string(payload)")) == [
        pages[1],
        pages[2],
        pages[150],
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_handles_revisit_records_and_edge_case_rows(
    spark, table, tmp_path, min_revisit_bytes
):
    page_rows = [
        (5, "a b\r\n", "same"),
        (3, None, "same"),
        (3, None, "same"),
        (None, "u", "same"),
    ]
    page_rows += [(8, "u", None), (9, "u", "")]
    write_warc(
        table(SCHEMA, page_rows).selectExpr("*", "1 AS text"),
        str(tmp_path),
        min_revisit_bytes=min_revisit_bytes,
    )
    records_df = read_warc(spark, str(tmp_path)).drop("record_id", "payload_digest")
    assert rows(records_df) == [
        (None, "u", "revisit", 3, 4, None),
        *[(3, "about:invalid", "response", None, 4, b"same")] * 2,
        (5, "a%20b%0D%0A", "revisit", 3, 4, None),
        (8, "u", "response", None, 0, b""),
        (
            (9, "u", "response", None, 0, b"")
            if min_revisit_bytes
            else (9, "u", "revisit", 8, 0, None)
        ),
    ]


def test_empty_table(spark, table, tmp_path):
    assert (
        write_warc(table(SCHEMA, []), str(tmp_path)).count()
        == read_warc(spark, str(tmp_path)).count()
        == 0
    )


def test_reading_corrupted_archive_raises(spark, table, pages, tmp_path):
    write_warc(table(SCHEMA, pages[-1:]), str(tmp_path))
    (bundle,) = tmp_path.glob("bundles/*")
    content = bytearray(bundle.read_bytes())
    content[len(content) // 2] ^= 1
    bundle.write_bytes(content)
    with pytest.raises(PySparkException, match="Zstd"):
        read_warc(spark, str(tmp_path)).collect()


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError, match="lost"), NewFile(
        tmp_path.as_uri(), "part", ".bin"
    ) as file:
        file.write(b"half")
        raise OSError("lost")
    for _ in range(2):
        with NewFile(tmp_path.as_uri(), "part", ".bin") as file:
            file.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        (file.name, b"whole")
    ]


def test_query_returns_metadata_for_every_page(spark, medium):
    pages = read_frame(medium, "pages").sort_values("page_id")
    expected = []
    seen = {}
    for page_id, payload in zip(pages.page_id, map(str.encode, pages.html)):
        type_info = (
            ("response", None)
            if seen.setdefault(payload, page_id) == page_id
            else ("revisit", seen[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_info,
            )
        )
    assert rows(queries.archived_pages(spark, medium)) == ordered(expected)
