import numpy as np
import pytest

from tabflow.models.embeddings import CategoryEmbeddings
from tabflow.models.factor_search import top_k_unseen_items
from tabflow.models.factorization import als_recommend
from tabflow.models.skip_gram import context_pairs, sequence_embeddings
from tests.support import assert_same_rows, pairwise_auc, rows, values


@pytest.mark.parametrize("slab_items", [2, 16, 1000])
def test_pruned_search_returns_exact_top_k_unseen_items(table, slab_items):
    rng = np.random.default_rng(0)
    user_factors = np.vstack([rng.integers(-3, 4, (30, 3)), [[0, 0, 0]]]).astype(float)
    item_factors = rng.integers(0, 3, (70, 3)) * rng.choice([0.25, 1, 8], (70, 1))
    seen = {(user, int(item)) for user in range(3, 31) for item in rng.choice(70, 9)}
    seen |= {(0, item) for item in range(70)} | {(1, item) for item in range(2, 70)}

    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        ranked = sorted(
            (-score, item)
            for item, score in enumerate(scores)
            if (user, item) not in seen
        )
        expected += [
            (user, item, -score, rank)
            for rank, (score, item) in enumerate(ranked[:4], 1)
        ]
    actual = top_k_unseen_items(
        table(
            "user bigint, factors array<float>", list(enumerate(user_factors.tolist()))
        ),
        table(
            "item bigint, factors array<float>", list(enumerate(item_factors.tolist()))
        ),
        table("user bigint, item bigint", list(seen)),
        4,
        slab_items,
    )
    assert_same_rows(rows(actual), expected)


def test_als_returns_no_recommendations_without_valid_interactions(table):
    assert als_recommend(table("u bigint, i bigint", [(1, None)]), "u", "i").isEmpty()


def test_chunking_long_sequences_preserves_context_pairs(table):
    taps = [("long", step, step) for step in range(95)] + [
        ("short", 0, 100),
        ("short", 1, 101),
    ]
    events = table("ip string, at int, app int", taps[::-1])
    window_pairs = [
        *((a, a + offset) for offset in (1, 2, 3) for a in range(95 - offset)),
        (100, 101),
    ]
    expected = [(*pair, 1) for a, b in window_pairs for pair in ((a, b), (b, a))]
    assert rows(
        context_pairs(events, "ip", "app", "at", context=3, part_tokens=20)
    ) == sorted(expected)


def test_cooccurring_tokens_have_similar_embeddings_regardless_of_partitioning(
    table, settings
):
    apps = np.random.default_rng(0).integers(0, 5, 600) + np.arange(600) // 30 % 2 * 5
    events = table(
        "ip int, at int, app int",
        [(step // 30, step, int(app)) for step, app in enumerate(apps)],
    )
    embeddings = values(
        sequence_embeddings(events, "ip", "app", "at", epochs=8), "embedding", "app"
    )
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        values(
            sequence_embeddings(events, "ip", "app", "at", epochs=8), "embedding", "app"
        )
        == embeddings
    )
    similarity = np.corrcoef(embeddings)
    assert (
        min(similarity[:5, :5].min(), similarity[5:, 5:].min())
        > similarity[:5, 5:].max()
    )


def test_rare_tokens_have_no_embedding(table):
    assert sequence_embeddings(
        table("ip int, at int, app int", [(1, 1, 1)]), "ip", "app", "at"
    ).isEmpty()


def test_categories_with_same_label_effect_have_similar_embeddings(table):
    rng = np.random.default_rng(0)
    gene, noise = rng.integers(0, 4, (2, 3000))
    label = (rng.random(3000) < np.where(gene % 2, 0.85, 0.15)).astype(int)
    records = list(zip(gene.tolist(), noise.tolist(), label.tolist()))
    train = table("gene int, noise int, y int", records[:2000])
    embeddings = CategoryEmbeddings.fit(
        train, ["gene", "noise"], "y", width=3, iterations=15
    ).vectors["gene"]
    vectors = np.array([embeddings[f"={value}"] for value in range(4)])
    # The direction from category 0 to category 1 also separates categories 2 and 3 in the held-out rows.
    held_out = (np.arange(3000) >= 2000) & (gene >= 2)
    assert (
        pairwise_auc(
            (vectors @ (vectors[1] - vectors[0]))[gene[held_out]], label[held_out]
        )
        > 0.8
    )
