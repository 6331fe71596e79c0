import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from tabflow.llm import queries, tokens
from tabflow.llm.arrays import lengths_to_offsets
from tabflow.llm.pfor import BLOCK, HEADER, decode_blocks, encode_blocks
from tabflow.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tabflow.llm.tokens import Encoding, WordEncoder
from tests.llm.corpora import ZipfTextGenerator, encode_token_bytes, load_tokenizer
from tests.support import read_frame, rows

SCHEMA = "doc_id bigint, text string"


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=300),
    st.sampled_from([0.01, 0.5, 0.9, 1.0]),
)
def test_blocks_round_trip(values, percentile):
    values = np.pad(np.array(values, np.uint32), (0, -len(values) % BLOCK), "edge")
    data, sizes = encode_blocks(values, percentile)
    assert np.array_equal(decode_blocks(data, lengths_to_offsets(sizes)[:-1]), values)


def test_outliers_are_stored_as_pfor_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK) % 4
    values[5] = 1000 + (0x0102 << 2)
    data, _ = encode_blocks(values)
    assert data[: HEADER.itemsize].view(HEADER).tolist() == [(1000, 2, 1, 2)]
    assert data[HEADER.itemsize :].tolist() == [
        0b11100100,
        0b11100000,
        *[0b11100100] * 30,
        5,
        0x02,
        0x01,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    tokenizer = load_tokenizer(name)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\0..,,'!1Σİé\u0301\x85\xa0\u2003\u2028\u3000\u1680日😀"
    ]
    fragments += ["s", "The", "'ll", "<|endoftext|>"]
    encoder = WordEncoder(tokenizer, max_bytes=20_000)
    assert encoder.cuts_words
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(700)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [encode_token_bytes(tokenizer, text) for text in texts]
        assert [part.tobytes() for part in np.split(ids, offsets[1:-1])] == expected


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer)
    assert not encoder.cuts_words
    assert encoder.encode(pa.array(["one, two."]))[0].tobytes() == encode_token_bytes(
        tokenizer, "one, two."
    )


def test_files_store_edge_case_documents_in_id_order_and_support_range_reads(
    spark, table, tmp_path
):
    text_gen = ZipfTextGenerator(10)
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    long_doc = " word" * (tokens._CHUNK_BYTES // 5)
    docs = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, long_doc),
        (2, "twice"),
        (2, "twice"),
    ]
    docs += [(2**40 + n, text_gen.text(n)) for n in range(100)]
    shuffled_df = table(SCHEMA, text_gen.random.sample(docs, len(docs))).selectExpr(
        "*", "1 AS file", "2 AS start"
    )
    encoding = Encoding.from_file(spark, "byte_bpe_50k.json", end_id=7)
    manifest_df = write_token_files(shuffled_df, str(tmp_path), encoding, file_bytes=1)
    assert manifest_df.filter("file LIKE '%-00001-%'").count()

    encoded_docs = [encode_token_bytes(tokenizer, text, 7) for _, text in docs]
    offsets = lengths_to_offsets([len(ids) // 4 for ids in encoded_docs]).tolist()
    expected = [
        (doc[0], start, len(ids) // 4, ids)
        for doc, start, ids in zip(docs, offsets, encoded_docs)
    ]
    assert rows(read_token_files(spark, str(tmp_path))) == expected
    range_start = offsets[4] - 70_001
    range_end = offsets[-30] + 3
    range_rows = rows(read_token_range(spark, str(tmp_path), range_start, range_end))
    assert (
        b"".join(part for _, part in range_rows)
        == b"".join(encoded_docs)[4 * range_start : 4 * range_end]
    )


def test_write_parallelism_scales_with_table_size(spark, tmp_path):
    docs_df = spark.range(1200).selectExpr("id AS doc_id", "'word' AS text")
    write_token_files(
        docs_df,
        str(tmp_path),
        Encoding.from_file(spark, "byte_bpe_50k.json", 2),
        task_docs=50,
    )
    assert len(list(tmp_path.glob("tokens/*.pfor"))) >= 24
    assert rows(read_token_files(spark, str(tmp_path)).select("doc_id", "start")) == [
        (n, 2 * n) for n in range(1200)
    ]


def test_empty_table(spark, table, tmp_path):
    write_token_files(
        table(SCHEMA, []),
        str(tmp_path),
        Encoding.from_file(spark, "byte_bpe_50k.json", 2),
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_matches_tokenizer(spark, medium):
    docs = read_frame(medium, "documents").sort_values("doc_id")
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    encoded_docs = [encode_token_bytes(tokenizer, text, 2) for text in docs.text]
    lengths = [len(ids) // 4 for ids in encoded_docs]
    expected = zip(
        docs.doc_id, lengths_to_offsets(lengths), lengths, map(zlib.crc32, encoded_docs)
    )
    assert rows(queries.stored_token_ids(spark, medium)) == list(expected)
