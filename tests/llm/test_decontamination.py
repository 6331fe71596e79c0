import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import latent, queries
from tabflow.llm.decontamination import BenchmarkItem, Decontamination
from tabflow.llm.latent import (
    FocusSet,
    LatentSpace,
    Passages,
    TermWeights,
    fit_spaces,
    gram_products,
    hashes_to_term_ids,
)
from tests.llm.corpora import ZipfTextGenerator, vocabulary
from tests.support import read_frame, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"
ITEM_SCHEMA = "item_id bigint, text string, answer string"


def term_counts(texts, terms):
    """Build the reference passage-term matrix one passage at a time, using binary term frequencies."""
    counts = []
    for text in texts:
        term_ids = hashes_to_term_ids(Passages(pa.array([text])).words)
        for start in range(0, max(len(term_ids) - 16, min(len(term_ids), 1)), 16):
            counts.append((term_ids[start : start + 32, None] == terms).any(axis=0))
    return np.array(counts, float)


def test_term_weights_and_latent_space_match_dense_svd(table):
    generators = [
        ZipfTextGenerator(topic, [f"{topic}w{n}" for n in range(12)])
        for topic in range(5)
    ]
    texts = [
        "",
        *(
            generator.text(n_words)
            for generator in generators
            for n_words in (7, 32, 33, 100)
        ),
    ]
    terms = np.union1d(Passages(pa.array(texts)).blocks, [0])
    corpus = table("text string", texts)
    counts = term_counts(texts, terms)
    weights = TermWeights.fit(corpus)
    assert weights.n_passages == len(counts)
    assert np.allclose(
        weights.idf[terms[1:]],
        np.log((len(counts) + 2) / ((counts > 0).sum(axis=0)[1:] + 1)),
    )

    matrix = counts * weights.idf[terms]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    [space] = fit_spaces(
        corpus,
        weights,
        [FocusSet(Passages(pa.array(texts)), terms, corpus_weight=1.0)],
        rank=5,
    )
    assert np.allclose(
        gram_products([space], corpus)[0], matrix.T @ matrix @ space.basis, atol=1e-4
    )
    assert np.allclose(
        space.embed(Passages(pa.array(texts))), matrix @ space.basis, atol=1e-5
    )
    assert np.allclose(
        np.linalg.norm(matrix @ space.basis, axis=0),
        np.linalg.svd(matrix).S[:5],
        rtol=1e-3,
    )


def test_products_over_common_and_rare_terms_match_dense_reference():
    texts = [ZipfTextGenerator(14).text(2000), "", "word word word"]
    passages = Passages(pa.array(texts))
    rng = np.random.default_rng(0)
    terms = np.union1d(passages.blocks, [0])
    idf = rng.uniform(1, 9, latent.N_TERMS).astype(np.float32)
    idf[0] = 0
    space = LatentSpace(idf, terms, rng.normal(size=(len(terms), 4)))
    matrix = term_counts(texts, terms)
    matrix *= idf[terms]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert np.allclose(space.embed(passages), matrix @ space.basis, atol=1e-5)
    assert np.allclose(
        space.gram_product(passages, passages.norms(idf)),
        matrix.T @ matrix @ space.basis,
        atol=1e-4,
    )


def test_latent_space_includes_common_benchmark_terms(table, monkeypatch):
    generator = ZipfTextGenerator(15)
    vocabularies = []
    item = f"{generator.text(30)} unheard"

    def spy_gram_products(spaces, texts):
        vocabularies.extend(set(space.terms.tolist()) for space in spaces)
        return gram_products(spaces, texts)

    monkeypatch.setattr(latent, "gram_products", spy_gram_products)
    docs = table(DOCUMENT_SCHEMA, [(n, generator.text(200)) for n in range(50)])
    assert (
        Decontamination()
        .find_leaks(docs, table(ITEM_SCHEMA, [(1, item, None)]))
        .count()
        == 0
    )
    assert vocabularies == [
        {0, *hashes_to_term_ids(Passages(pa.array([item])).words).tolist()}
    ]


@pytest.mark.parametrize("seed", range(5))
def test_common_subsequence_matches_dynamic_programming(seed):
    words, region = np.random.default_rng(seed).integers(9, size=(2, 70)).tolist()
    lcs = np.zeros((71, 71), int)
    for i, word in enumerate(words):
        for j, region_word in enumerate(region):
            lcs[i + 1, j + 1] = (
                lcs[i, j] + 1
                if word == region_word
                else max(lcs[i, j + 1], lcs[i + 1, j])
            )
    matched = BenchmarkItem(1, words, np.ones(70), ()).common_subsequence(region)
    assert matched.tolist() == np.diff(lcs[:, -1]).tolist()


@pytest.mark.parametrize(
    ("panel_passages", "n_unleaked"), [(1024, 0), (1024, 250), (70, 0)]
)
def test_detects_injected_leaks_without_false_positives(
    table, panel_passages, n_unleaked
):
    generator = ZipfTextGenerator(6)
    items = [
        (n, generator.text(generator.random.randint(15, 60)), f"answer{n} is right")
        for n in range(60)
    ]
    items[3:6] = [(n, generator.text(60), f"answer{n} is right") for n in range(3, 6)]

    def replace_words(text, step):
        return " ".join(
            f"new{n}" if n % step == 0 else word for n, word in enumerate(text.split())
        )

    injected = {
        0: items[0][1],
        1: items[1][1].upper().replace(" ", ",\n"),
        2: replace_words(items[2][1], 4),
        3: " ".join(items[3][1].split()[20:36]),
        4: f"{replace_words(items[4][1], 2)} {items[4][2]}",
    }
    negatives = [
        replace_words(items[5][1], 2),
        " ".join(reversed(items[3][1].split())),
        items[7][2],
    ]
    texts = [
        f"{generator.text(n * 7)} {part} {generator.text(40)}"
        for n, part in enumerate([*injected.values(), *negatives])
    ]
    texts += [
        f"{generator.text(70_000)} {items[8][1]}",
        *(generator.text(200) for _ in range(200)),
    ]
    hot_item_docs = [
        (1000 + n, f"{generator.text(n)} {items[9][1]}") for n in range(100)
    ]
    items += [(-1 - n, generator.text(60), None) for n in range(n_unleaked)]
    detector = Decontamination(panel_passages=panel_passages)
    leaks = detector.find_leaks(
        table(DOCUMENT_SCHEMA, [*enumerate(texts), *hot_item_docs]),
        table(ITEM_SCHEMA, items),
        answer_col="answer",
    )
    detected = {(leak.doc_id, leak.item_id): leak for leak in leaks.collect()}
    assert set(detected) == {(n, n) for n in [*injected, 8]} | {
        (doc_id, 9) for doc_id, _ in hot_item_docs
    }
    assert detected[0, 0].coverage == detected[1, 1].coverage == 1
    assert [detected[n, n].is_verbatim for n in injected] == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert [detected[n, n].has_answer for n in injected] == [
        False,
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "search",
    [Decontamination(), Decontamination(min_cosine=9.0)],
    ids=["default", "no_cosine"],
)
def test_detects_verbatim_quotes_at_every_offset(table, search):
    generator = ZipfTextGenerator(10)
    common_generator = ZipfTextGenerator(11, vocabulary()[:40])
    words = (
        [f"rare{n}" for n in range(20)]
        + common_generator.words(20)
        + [f"rare{n}" for n in range(20, 40)]
    )
    items = {0: " ".join(words)} | {n: common_generator.text(n) for n in range(5, 14)}
    quotes = [(0, " ".join(words[n : n + 13])) for n in range(len(words) - 12)] + list(
        items.items()
    )[1:]
    injected = [
        (n, f"{generator.text(offset)} {quote} {generator.text(offset % 3 * 20)}")
        for n, quote in quotes
        for offset in range(33)
    ]
    # Neither a 12-word overlap nor one that spans a document boundary counts as a verbatim match.
    texts = [text for _, text in injected] + [
        " ".join(words[:12]),
        " ".join(words[12:24]),
    ]
    items |= {-1 - n: generator.text(80) for n in range(150)}
    leaks = search.find_leaks(
        table(DOCUMENT_SCHEMA, enumerate(texts)),
        table(ITEM_SCHEMA, [(*item, None) for item in items.items()]),
    )
    detected = set(rows(leaks.select("doc_id", "item_id")))
    assert [
        doc_id for doc_id, (n, _) in enumerate(injected) if (doc_id, n) not in detected
    ] == []
    assert max(detected)[0] < len(injected)


@pytest.mark.parametrize("is_reworded", [False, True])
def test_detects_widely_leaked_item_next_to_repeated_words(table, is_reworded):
    generator = ZipfTextGenerator(13)
    rare_words = vocabulary()[1000:]
    item = generator.words(15)
    leak = [*item[:7], "changed", *item[8:]] if is_reworded else item
    texts = [
        [rare_words[n]] * 100 if n % 10 == 0 else generator.words(100)
        for n in range(900)
    ]
    for n in range(0, 900, 3):
        texts[n][n % 97 : n % 97] = leak
    items = [
        (0, " ".join(item), None),
        *((n, generator.text(40), None) for n in range(1, 40)),
    ]
    leaks = Decontamination().find_leaks(
        table(DOCUMENT_SCHEMA, enumerate(map(" ".join, texts))),
        table(ITEM_SCHEMA, items),
    )
    assert rows(leaks.select("doc_id", "item_id")) == [(n, 0) for n in range(0, 900, 3)]


def test_panels_share_scans_without_changing_the_result(table, monkeypatch):
    generator = ZipfTextGenerator(9)
    spaces_per_scan = []
    items = [(n, generator.text(30), None) for n in range(45)]
    docs = table(
        DOCUMENT_SCHEMA,
        [
            (n, f"{generator.text(n)} {generator.edited(text, 3)} {generator.text(50)}")
            for n, text, _ in items
        ],
    )

    def spy_gram_products(spaces, texts):
        spaces_per_scan.append(len(spaces))
        return gram_products(spaces, texts)

    monkeypatch.setattr(latent, "gram_products", spy_gram_products)
    shared_scan_leaks = rows(
        Decontamination(panel_passages=15).find_leaks(docs, table(ITEM_SCHEMA, items))
    )
    separate_scan_leaks = rows(
        Decontamination(panel_passages=15, scan_terms=1).find_leaks(
            docs, table(ITEM_SCHEMA, items)
        )
    )
    assert spaces_per_scan == [3, 1, 1, 1]
    assert shared_scan_leaks == separate_scan_leaks
    assert [(leak[0], leak[2]) for leak in shared_scan_leaks] == [
        (n, n) for n in range(45)
    ]


def test_drop_leaks_filters_by_text_with_null_or_duplicate_ids(table):
    item = ZipfTextGenerator(7).text(30)
    items = table(
        ITEM_SCHEMA,
        [
            (None, item, None),
            (None, item, None),
            (2, None, None),
            (3, "too short", None),
        ],
    )
    clean_rows = [
        (None, "too short", 0),
        (1, "other words", 0),
        (1, "other words", 0),
        (2, None, None),
        (3, "", 0),
    ]
    docs = table(
        "doc_id bigint, text string, text_hash int",
        [*clean_rows, (None, item, 0), (1, item, 0)],
    )
    assert rows(Decontamination().drop_leaks(docs, items)) == clean_rows


def test_handles_empty_tables(table):
    text = ZipfTextGenerator(8).text(30)
    assert (
        Decontamination()
        .drop_leaks(table(DOCUMENT_SCHEMA, [(1, text)]), table(ITEM_SCHEMA, []))
        .count()
        == 1
    )
    assert (
        Decontamination()
        .find_leaks(table(DOCUMENT_SCHEMA, []), table(ITEM_SCHEMA, [(1, text, None)]))
        .count()
        == 0
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(spark, medium):
    docs = read_frame(medium, "documents")
    items = read_frame(medium, "benchmark")
    expected = sorted(
        (i, any(item in text for item in items.text))
        for i, text in zip(docs.doc_id, docs.text)
    )
    assert (
        rows(queries.benchmark_leaks(spark, medium).select("doc_id", "contaminated"))
        == expected
    )
