import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import queries, run_index
from tabflow.llm.repeats import RepeatRemoval
from tabflow.llm.run_index import RunLengthIndex, build_suffix_array
from tests.llm.corpora import ZipfTextGenerator
from tests.support import read_frame, rows

SCHEMA = "doc_id bigint, text string"


def brute_force_remove_repeats(docs, min_bytes=50):
    """Remove byte windows seen in earlier documents; return the removed spans and remaining bytes by ID."""
    seen_windows, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        seen_windows.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def collect_marked_repeats(remover, docs_df):
    return {
        r.doc_id: (list(map(tuple, r.repeats)), bytes(r.kept))
        for r in remover.mark(docs_df).collect()
    }


def repetitive_strings(seed):
    rng = random.Random(seed)
    strings = {bytes(rng.choices(b"\0aab", k=rng.randint(1, 40))) for _ in range(60)}
    return sorted(
        strings | {b"a" * 90, b"a" * 91, b"ab" * 45},
        key=lambda string: hash((seed, len(string))),
    )


@pytest.mark.parametrize("position_bits", [21, 4])
def test_suffix_array_is_sorted(monkeypatch, position_bits):
    monkeypatch.setattr(run_index, "_POSITION_BITS", position_bits)
    text = RunLengthIndex(pa.array(repetitive_strings(0))).text
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:].tobytes()
    )


@pytest.mark.parametrize("seed", range(4))
def test_matching_statistics_equal_longest_common_prefix_with_previous_suffix(seed):
    index = RunLengthIndex(pa.array(repetitive_strings(seed)))
    text, (lengths, sources) = index.text.tobytes(), index.matching_statistics()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    for previous, start in zip(suffix_array, suffix_array[1:]):
        if text[start]:
            common_prefix = os.path.commonprefix([text[previous:], text[start:]]).split(
                b"\0"
            )[0]
            assert (lengths[start], sources[start]) == (len(common_prefix), previous)


def test_repetitive_text_has_few_bwt_runs():
    passage = ZipfTextGenerator().text(200).encode()
    index = RunLengthIndex(pa.array([passage + b"%d" % i for i in range(50)]))
    bwt = index.text[build_suffix_array(index.text) - 1]
    assert np.array_equal(np.repeat(index.run_symbols, index.run_lengths), bwt)
    assert len(index.run_end_samples) < len(index.text) / 30


@pytest.mark.parametrize(
    ("min_bytes", "bucket_fragments"), [(50, 16_384), (50, 16), (9, 400)]
)
def test_matches_brute_force_with_high_frequency_passage(
    table, min_bytes, bucket_fragments
):
    text_gen = ZipfTextGenerator(1)
    frequent_passage = text_gen.text(30)
    passages = [text_gen.text(text_gen.random.randint(5, 60)) for _ in range(12)]
    texts = []
    for i in range(150):
        parts = [
            text_gen.text(20),
            text_gen.edited(text_gen.random.choice(passages), i % 3),
            text_gen.text(4),
        ]
        texts.append(
            " ".join(
                parts + [frequent_passage[i % 7 :]] * (i % 2) + [text_gen.text(i % 5)]
            )
        )
    texts += [texts[3]] * 40 + [
        None,
        "",
        "short",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "日本語" * 30,
        "本語日" * 9,
    ]
    ids = text_gen.random.sample(range(-(2**62), 2**62, 2**40), len(texts))
    docs = list(zip(ids, texts))
    remover = RepeatRemoval(min_bytes, bucket_fragments)
    assert collect_marked_repeats(
        remover, table(SCHEMA, docs).repartition(5)
    ) == brute_force_remove_repeats(docs, min_bytes)


def test_long_and_periodic_texts(table):
    text_gen = ZipfTextGenerator(2)
    long_doc = text_gen.text(120_000)
    docs = [
        (1, long_doc),
        (2, "ab " * 200_000),
        (3, "a" * 300_000),
        (4, "b" + "a" * 70_000 + " ab" * 90_000),
    ]
    docs += [
        (5, text_gen.edited(long_doc, 500)),
        (6, long_doc[:30]),
        (7, long_doc[30:60]),
    ]
    assert collect_marked_repeats(
        RepeatRemoval(), table(SCHEMA, docs)
    ) == brute_force_remove_repeats(docs)


def test_remove_preserves_columns_character_boundaries_and_edge_case_rows(table):
    passage = ZipfTextGenerator(3).text(20)
    docs = [
        (1, f"é{passage}ä", "a"),
        (2, f"start ©{passage}ö end", "b"),
        (3, f" {passage}\n", "c"),
        (4, None, None),
        (5, "one", "d"),
        (5, "two", "e"),
        (None, passage, "f"),
    ]
    cleaned_df = RepeatRemoval().remove(
        table("doc_id bigint, text string, mark string", docs)
    )
    assert cleaned_df.columns == ["doc_id", "text", "mark"]
    assert rows(cleaned_df) == [
        docs[6],
        docs[0],
        (2, "start  end", "b"),
        docs[3],
        docs[5],
    ]


def test_empty_table_with_column_name_collisions(table):
    result_df = RepeatRemoval().mark(
        table("doc_id bigint, text string, kept int, repeats int", [])
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "kept", "repeats"],
        0,
    )


def test_query_matches_brute_force(spark, medium):
    docs = read_frame(medium, "documents")
    expected = brute_force_remove_repeats(zip(docs.doc_id, docs.text))
    assert rows(queries.repeated_passages(spark, medium)) == sorted(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, text in zip(docs.doc_id, docs.text)
        for spans, cleaned in [expected[doc_id]]
    )
