import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tabflow.llm import queries
from tabflow.llm.components import connected_components, find_local_roots
from tabflow.llm.jaccard import Banding, JaccardJoin
from tests.llm.corpora import ZipfTextGenerator
from tests.support import assert_same_rows, read_frame, rows

SCHEMA = "doc_id bigint, text string"


def brute_force_similar_pairs(docs, n=5, threshold=0.8):
    ngrams = {}
    for doc_id, text in docs:
        if words := (text or "").lower().split():
            ngrams[doc_id] = {
                tuple(words[start : start + n])
                for start in range(max(len(words) - n + 1, 1))
            }
    pairs = (
        (a, b, len(ngrams[a] & ngrams[b])) for a, b in combinations(sorted(ngrams), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(ngrams[a]) + len(ngrams[b]) - overlap))
        for a, b, overlap in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted([roots[a], roots[b]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_clusters(docs):
    edges = brute_force_similar_pairs(docs)
    degree = Counter(node for edge in edges for node in edge[:2])
    return sorted(
        (node, root, degree[node])
        for node, root in find_component_roots(dict(docs), edges).items()
    )


@pytest.fixture(scope="module")
def corpus():
    text_gen = ZipfTextGenerator(4)
    base = text_gen.text(150)
    words = text_gen.text(14).split()
    texts = [text_gen.edited(base, i % 4) for i in range(90)] + [
        text_gen.text(60) for _ in range(40)
    ]
    chain = [text_gen.text(200)]
    for _ in range(30):
        chain.append(text_gen.edited(chain[-1], 3))
    long_doc = text_gen.text(60_000)
    # Sharing 8 of 10 n-grams is exactly at the similarity threshold; 7 of 10 is below it.
    texts += [
        *chain,
        *(" ".join(words[:size]) for size in (14, 12)),
        " ".join(words[3:]),
        long_doc,
        long_doc + " more",
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        *[text_gen.text(30)] * 80,
    ]
    return list(
        zip(text_gen.random.sample(range(-(10**12), 10**12), len(texts)), texts)
    )


def test_selects_most_selective_banding_for_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 128)
    assert banding == (24, 5)
    assert banding.recall_at(0.8) >= 0.9999 > Banding(23, 5).recall_at(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


@pytest.mark.parametrize("block_docs", [512, 6])
def test_clusters_match_brute_force_for_any_block_size(table, corpus, block_docs):
    assert rows(
        JaccardJoin(block_docs=block_docs).classes(table(SCHEMA, corpus))
    ) == brute_force_clusters(corpus)


def test_pairs_and_members_cover_all_similar_pairs(table, corpus):
    pairs_df, members_df = JaccardJoin(n=3, threshold=0.7, block_docs=16).pairs(
        table(SCHEMA, corpus)
    )
    edges = brute_force_similar_pairs(corpus, 3, 0.7)
    representative = find_component_roots(
        dict(corpus), [edge for edge in edges if edge[2] == 1]
    )
    assert dict(rows(members_df)) == representative
    assert_same_rows(
        rows(pairs_df),
        [edge for edge in edges if all(representative[n] == n for n in edge[:2])],
    )


def test_deduplication_handles_edge_case_rows_and_column_name_collisions(table):
    text = ZipfTextGenerator(5).text(80)
    docs = [
        (7, text, 1),
        (3, text + " tail", 2),
        (None, text, 3),
        (9, "a", 4),
        (9, "b", 5),
        (2, None, None),
    ]
    deduped_df = JaccardJoin().keep_one_per_class(
        table("id bigint, body string, class_id int", docs * 2), "id", "body"
    )
    assert rows(deduped_df) == [docs[2], docs[2], docs[5], docs[1], docs[4]]


@pytest.fixture
def n_visits(monkeypatch):
    """Record the number of tile assignments for documents 0 to 399 in each verification pass."""
    counts, original_verify = [], JaccardJoin._verify

    def verify_spy(join, texts_df, assignments_df, *args):
        counts.append(assignments_df.filter("doc_id BETWEEN 0 AND 399").count())
        return original_verify(join, texts_df, assignments_df, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return counts


def test_deduplicates_large_cluster_without_verifying_all_tiles(
    table, corpus, n_visits
):
    text_gen = ZipfTextGenerator(13)
    base = text_gen.text(120)
    docs = corpus + [(n, text_gen.edited(base, 1)) for n in range(400)]
    deduped_df = JaccardJoin(block_docs=8).keep_one_per_class(table(SCHEMA, docs))
    assert {row.doc_id for row in deduped_df.collect()} == {
        class_id for _, class_id, _ in brute_force_clusters(docs)
    }
    # Verifying every tile of the cluster's 50 blocks would take 50 assignments per document.
    assert sum(n_visits) < 5 * 400


def test_counts_edges_in_dense_cluster_without_tiling(table, n_visits):
    text_gen = ZipfTextGenerator(14)
    base = text_gen.text(150)
    cluster_texts = [text_gen.edited(base, 1) for _ in range(400)]
    # Each of these matches only part of the cluster, or none of it.
    borderline_texts = [
        text_gen.edited(base, n_edits) for n_edits in (3, 3, 3, 4, 4, 6)
    ]
    docs = list(
        enumerate(
            [
                *cluster_texts,
                *cluster_texts[:30],
                *borderline_texts,
                borderline_texts[0],
            ]
        )
    )
    assert rows(
        JaccardJoin(block_docs=8).classes(table(SCHEMA, docs))
    ) == brute_force_clusters(docs)
    assert sum(n_visits) < 3 * 400


def test_empty_table(table):
    assert JaccardJoin().classes(table(SCHEMA, [])).count() == 0


def test_connected_components_of_shuffled_path_and_star_graphs(table):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (95, 94),
        (95, 94),
    ]
    expected = find_component_roots(range(100), edges)
    components_df = connected_components(
        table("node bigint, root bigint", [(max(e), min(e)) for e in edges])
    )
    assert rows(components_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert find_local_roots(*np.transpose(edges), 100).tolist() == list(
        expected.values()
    )


def test_connected_components_deduplicates_star_edges(table):
    assert rows(
        connected_components(table("node bigint, root bigint", [(2, 1), (2, 1)]))
    ) == [(2, 1)]


def test_query_matches_brute_force(spark, medium):
    docs = read_frame(medium, "documents")
    assert rows(queries.near_duplicate_classes(spark, medium)) == brute_force_clusters(
        list(zip(docs.doc_id, docs.text))
    )
