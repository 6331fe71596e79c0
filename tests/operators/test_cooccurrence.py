import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from tabflow.operators import tiles
from tabflow.operators.cooccurrence import top_neighbours
from tests.support import assert_same_rows, rows


def brute_force_neighbours(groups: list[set[int]], k: int, cosine: bool) -> list[tuple]:
    support = Counter(item for group in groups for item in group)
    cooccurrences = defaultdict(Counter)
    for group in groups:
        for item, neighbour in permutations(group, 2):
            cooccurrences[item][neighbour] += 1
    expected = []
    for item, counts in cooccurrences.items():
        ranking_scores = {
            j: Fraction(n * n, support[j]) if cosine else n for j, n in counts.items()
        }
        for rank, j in enumerate(
            sorted(counts, key=lambda j: (-ranking_scores[j], j))[:k], 1
        ):
            scores = (
                [counts[j] / math.sqrt(support[item] * support[j])] if cosine else []
            )
            expected.append((item, j, counts[j], *scores, rank))
    return expected


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize(
    ("max_narrow", "crowded"),
    [(1000, 0), (5, math.inf), (4, 0)],
    ids=["all narrow", "as rows", "as matrices"],
)
def test_neighbours_match_brute_force_for_each_counting_strategy(
    table, monkeypatch, max_narrow, crowded, cosine
):
    monkeypatch.setattr("tabflow.operators.cooccurrence.CROWDED", crowded)
    monkeypatch.setattr("tabflow.operators.tiles.MATRIX_SIDE", 20)
    monkeypatch.setattr("tabflow.operators.tiles.STRIP_ITEMS", 20)
    monkeypatch.setattr("tabflow.operators.tiles.MATRIX_GROUPS", 30)
    rng = random.Random(max_narrow)
    groups = [set(rng.sample(range(400), size)) for size in (300, 280, 90, 12)]
    groups += [
        set(rng.choices(range(330, 430), k=rng.randint(1, 7))) for _ in range(150)
    ]
    basket_items = [
        (basket_id, item) for basket_id, group in enumerate(groups) for item in group
    ]
    df = table("basket int, item int", [*basket_items, *basket_items[::9], (0, None)])
    actual = top_neighbours(df, [col("basket")], "item", 4, cosine, max_narrow)
    assert_same_rows(rows(actual), brute_force_neighbours(groups, 4, cosine))


def test_wide_groups_are_multiplied_in_bounded_shards(table, monkeypatch):
    multiply = tiles._multiply
    max_groups = 1.2 * tiles.MATRIX_GROUPS

    def multiply_with_size_check(shard):
        if len(shard) > max_groups:
            raise OverflowError(f"one product covers {len(shard)} groups")
        return multiply(shard)

    monkeypatch.setattr(tiles, "_multiply", multiply_with_size_check)
    monkeypatch.setattr("tabflow.operators.cooccurrence.shared_groups", None)
    rng = random.Random(0)
    groups = [set(rng.sample(range(300), rng.randint(20, 30))) for _ in range(5000)]
    df = table(
        "basket int, item int",
        [(basket_id, item) for basket_id, group in enumerate(groups) for item in group],
    )
    actual = top_neighbours(df, [col("basket")], "item", 5, cosine=True, max_narrow=21)
    assert_same_rows(rows(actual), brute_force_neighbours(groups, 5, cosine=True))


def test_large_group_is_not_expanded_into_all_pairs(spark):
    # Enumerating this basket's ten billion item pairs would not finish.
    large_basket = spark.range(100_000).selectExpr("0 AS basket", "id AS item")
    small_basket = spark.range(99_998, 100_000).selectExpr("1 AS basket", "id AS item")
    actual = top_neighbours(
        large_basket.union(small_basket), [col("basket")], "item", 2
    )
    assert rows(actual.filter("item IN (0, 500, 99999)").drop("rank_no")) == [
        (0, 1, 1),
        (0, 2, 1),
        (500, 0, 1),
        (500, 1, 1),
        (99_999, 0, 1),
        (99_999, 99_998, 2),
    ]
