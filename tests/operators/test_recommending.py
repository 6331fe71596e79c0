import random
from collections import Counter

import pytest

from tabflow.operators import popularity
from tabflow.operators.cooccurrence import recommend_from_neighbours
from tests.support import get_physical_plan, rows

_RNG = random.Random(0)
SEEN = {
    user: _RNG.sample(range(30), size)
    for user, size in enumerate([1, 2, 3, 5, 8, 20, 28, 30])
}
SALES = {item: _RNG.randint(1, 6) for item in range(25)}
NEIGHBOURS = [
    (item, neighbour, _RNG.randint(1, 3))
    for item in range(25)
    for neighbour in _RNG.sample(range(30), 4)
]


def expected_recommendations(user: int, scores: dict[int, int]) -> list[tuple]:
    unseen = sorted(
        (-score, item) for item, score in scores.items() if item not in SEEN[user]
    )
    return [
        (user, item, -score, rank) for rank, (score, item) in enumerate(unseen[:3], 1)
    ]


@pytest.fixture
def seen(table):
    return table(
        "u bigint, i bigint",
        [(user, item) for user, items in SEEN.items() for item in items] * 2,
    )


@pytest.fixture
def links(table):
    return table("i bigint, neighbour_id bigint, n_together bigint", NEIGHBOURS)


@pytest.fixture
def sales(table):
    return table("i bigint, score bigint", list(SALES.items()))


@pytest.mark.parametrize("head_items", [1, 6, 256])
def test_most_popular_unseen_is_exact_for_any_head_size(seen, sales, head_items):
    result_df = popularity.most_popular_unseen(seen, sales, "u", "i", 3, head_items)
    assert rows(result_df) == sorted(
        row for user in SEEN for row in expected_recommendations(user, SALES)
    )


def test_most_popular_unseen_skips_full_sort_when_head_items_suffice(
    seen, sales, monkeypatch
):
    monkeypatch.setattr(
        popularity,
        "with_group_position",
        lambda *_: pytest.fail("all pairs were sorted"),
    )
    assert not popularity.most_popular_unseen(seen, sales, "u", "i", 3).isEmpty()


@pytest.mark.parametrize("max_light", [0, 10, 1000])
def test_neighbour_recommendations_are_exact_for_light_and_heavy_users(
    seen, links, max_light
):
    expected = []
    for user, items in SEEN.items():
        expected += expected_recommendations(
            user,
            sum(
                (
                    Counter({neighbour: n})
                    for item, neighbour, n in NEIGHBOURS
                    if item in items
                ),
                Counter(),
            ),
        )
    assert rows(
        recommend_from_neighbours(seen, links, "u", "i", 3, max_light)
    ) == sorted(expected)


def test_light_user_candidates_are_aggregated_without_shuffle(seen, links):
    result_df = recommend_from_neighbours(seen, links, "u", "i", 3)
    result_df.collect()
    plan_lines = (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].splitlines()
    )
    assert not any(
        "Exchange" in parent and "partial_sum" in child
        for parent, child in zip(plan_lines, plan_lines[1:])
    )
