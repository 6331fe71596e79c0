import subprocess
import sys
import zlib
from itertools import combinations, product
from textwrap import dedent

import numpy as np
import pytest

from tabflow.llm import queries
from tabflow.llm.cutting_stock import (
    find_best_patterns,
    plan_cuts,
    plan_patterns,
    quantize_lengths,
    solve_relaxation,
)
from tabflow.llm.packing import build_sequences, pack_documents, place_pieces
from tests.llm.corpora import ZipfTextGenerator, encode_token_bytes, load_tokenizer
from tests.support import read_frame, rows

SCHEMA = "doc_id bigint, text string"


def enumerate_packing_patterns(sizes, capacity):
    counts = np.array(list(product(*(range(capacity // size + 1) for size in sizes))))[
        1:
    ]
    return counts[counts @ sizes <= capacity]


def assert_valid_layout(chunks, capacity):
    chunks = chunks.sort_values(["sequence_id", "offset"])
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (chunks.offset == end_offsets - chunks.length).all()
    assert end_offsets.max() <= capacity
    assert list(chunks.sequence_id.unique()) == list(
        range(chunks.sequence_id.nunique())
    )


@pytest.mark.parametrize("seed", range(6))
def test_knapsack_and_lp_relaxation_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(range(6, 22), 3, replace=False))
    demand = rng.integers(10**5, 10**6, 3)
    patterns = enumerate_packing_patterns(sizes, 37)
    prices = rng.normal(1, 1, 3)
    for largest_idx, best_pattern in enumerate(find_best_patterns(sizes, prices, 37)):
        candidates = patterns[
            (patterns[:, largest_idx] > 0) & ~patterns[:, largest_idx + 1 :].any(axis=1)
        ]
        assert best_pattern @ sizes <= 37
        assert best_pattern @ prices == pytest.approx((candidates @ prices).max())
    bases = [
        np.transpose(basis)
        for basis in combinations(patterns, 3)
        if abs(np.linalg.det(basis)) > 0.5
    ]
    basic_solutions = [np.linalg.solve(basis, demand) for basis in bases]
    optimum = min(solution.sum() for solution in basic_solutions if solution.min() >= 0)
    assert solve_relaxation(sizes, demand, 37)[1].sum() == pytest.approx(
        optimum, rel=2e-4
    )


@pytest.mark.parametrize("scale", [1000, 10**10])
def test_patterns_beat_first_fit_decreasing_on_its_worst_case(scale):
    # First-fit decreasing needs 11 sequences where the optimum is 9.
    sizes = np.array([23, 26, 27, 51])
    demand = scale * np.array([12, 6, 6, 6])
    plan = plan_patterns(sizes, demand, 100)
    assert list(sum(pattern * count for pattern, count in plan)) == list(demand)
    assert sum(count for _, count in plan) <= 9 * scale + 1


def test_planning_does_not_hang_after_fork(request):
    script = """
        import os
        import numpy as np
        from tabflow.llm.cutting_stock import plan_patterns

        for n_sizes in (107, 220):
            os.wait() if os.fork() else os._exit(0)
            plan_patterns(np.arange(n_sizes) + 1, np.full(n_sizes, 50), 256)
    """
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=request.config.rootpath,
        check=True,
        timeout=60,
    )


def test_placement_of_skewed_lengths_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 700, 1 + id * id % 1500) AS length"
    chunks_df = spark.range(9000).selectExpr("id AS doc_id", "0 AS start", length_expr)
    packed_df = place_pieces(chunks_df)
    layout = packed_df.toPandas()
    assert_valid_layout(layout, 2048)
    assert rows(place_pieces(chunks_df.repartition(3))) == rows(packed_df)
    lower_bound = solve_relaxation(*np.unique(layout.length, return_counts=True), 2048)[
        1
    ].sum()
    assert layout.sequence_id.nunique() < 1.01 * lower_bound


@pytest.mark.parametrize(
    "lengths",
    [[130], [420], [700], [1025], [1100], [1900], [690, 1400], range(1030, 1500, 7)],
)
def test_hard_to_pack_lengths_are_split_to_reduce_padding(lengths):
    quantized_sizes = quantize_lengths(2048, 7)
    splits = plan_cuts(dict.fromkeys(lengths, 10**6), quantized_sizes, max_padding=0.01)
    assert all(
        sum(chunk_lengths) == length and min(chunk_lengths) > 0
        for length, chunk_lengths in splits.items()
    )
    sizes, counts = np.unique(
        quantized_sizes[np.concatenate(list(splits.values()))], return_counts=True
    )
    n_sequences = sum(count for _, count in plan_patterns(sizes, counts * 10**6, 2048))
    assert sum(lengths) * 10**6 > 0.975 * 2048 * n_sequences


def test_lengths_that_pack_well_are_not_split():
    histogram = {1100: 500, 940: 500, 2048: 70, 3: 1}
    assert plan_cuts(histogram, quantize_lengths(2048, 7), 0.01) == {
        length: [length] for length in histogram
    }


def test_hard_to_pack_duplicates_have_low_padding_and_preserve_all_tokens(spark, table):
    text_gen = ZipfTextGenerator(15, ["a", "the", "of", "in", "on"])
    tokenizer = load_tokenizer("word_bpe_49k.json")
    docs = list(
        enumerate(
            [*[text_gen.text(1099)] * 300, *(text_gen.text(n % 90) for n in range(600))]
        )
    )
    layout = (
        pack_documents(table(SCHEMA, docs), queries.packing_encoding(spark))
        .toPandas()
        .sort_values("start")
    )
    assert_valid_layout(layout, 2048)
    # Without splitting, the duplicates would need 300 sequences at 58% utilization.
    assert layout.length.sum() > 0.975 * 2048 * layout.sequence_id.nunique()
    assert (
        layout.start == layout.groupby("doc_id").length.cumsum() - layout.length
    ).all()
    assert (layout.ids.map(len) == 4 * layout.length).all()
    reconstructed = {
        doc_id: b"".join(chunks.ids) for doc_id, chunks in layout.groupby("doc_id")
    }
    assert reconstructed == {
        doc_id: encode_token_bytes(tokenizer, text, 1) for doc_id, text in docs
    }


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark, table):
    text_gen = ZipfTextGenerator(11)
    tokenizer = load_tokenizer("word_bpe_49k.json")
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, text_gen.text(20_000)),
    ]
    docs += [(6, "twice"), (6, "twice"), *((n, text_gen.text(n)) for n in range(7, 40))]
    name_collision_df = table(SCHEMA, docs).selectExpr("*", "1 AS ids")
    packed_df = pack_documents(
        name_collision_df, queries.packing_encoding(spark), capacity=64
    )
    assert_valid_layout(packed_df.toPandas(), 64)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, pad_id=9, capacity=64).collect()
    }
    assert all(
        row.ids[4 * row.n_tokens :] == b"\x09\0\0\0" * (64 - row.n_tokens)
        for row in sequences.values()
    )
    reconstructed = dict.fromkeys(dict(docs), b"")
    for chunk in packed_df.orderBy("start").collect():
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id].ids[
            4 * chunk.offset :
        ][: 4 * chunk.length]
    assert reconstructed == {
        doc[0]: encode_token_bytes(tokenizer, doc[1], 1) * docs.count(doc)
        for doc in docs
    }


def test_empty_table(spark, table):
    assert (
        pack_documents(table(SCHEMA, []), queries.packing_encoding(spark)).count() == 0
    )


def test_query_matches_tokenizer_with_low_padding(spark, medium):
    docs = read_frame(medium, "documents")
    tokenizer = load_tokenizer("word_bpe_49k.json")
    expected = []
    for doc_id, ids in (
        (doc_id, encode_token_bytes(tokenizer, text, 1))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ):
        chunks = (
            (start, ids[4 * start :][:8192]) for start in range(0, len(ids) // 4, 2048)
        )
        expected += [
            (doc_id, start, len(chunk) // 4, zlib.crc32(chunk), len(ids) // 4)
            for start, chunk in chunks
        ]
    layout = queries.packed_pieces(spark, medium).toPandas()
    assert sorted(layout.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    assert_valid_layout(layout, 2048)
    assert layout.length.sum() > 0.985 * 2048 * layout.sequence_id.nunique()
