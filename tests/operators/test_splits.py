import numpy as np
import pytest

from tabflow.operators.splits import kfold, stratified_holdout, stratified_kfold
from tests.support import get_physical_plan, rows, values


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(0, 20_003, 1, 4).selectExpr("id", "int(id % 4 = 0) AS y")


@pytest.mark.parametrize(
    ("sizes", "held"), [((80, 20), (8, 6)), ((25, 15), (2, 4)), ((4, 5), (0, 2))]
)
def test_holdout_counts_round_half_to_even(table, sizes, held):
    df = table(
        "id int, y int", list(enumerate([0] * sizes[0] + [1] * sizes[1] + [None, 2]))
    )
    split_rows = rows(stratified_holdout(df, "y", {1: 0.3, 0: 0.1}, "id"))
    assert len(split_rows) == sum(sizes)
    assert (
        tuple(
            sum(held_out for _, y, held_out in split_rows if y == label)
            for label in (0, 1)
        )
        == held
    )


def test_holdout_is_uniform_over_ids_and_deterministic_per_seed(labelled):
    def get_holdout_ids(df, seed):
        return values(
            stratified_holdout(df, "y", {1: 0.3, 0: 0.1}, "id", seed).filter(
                "held_out"
            ),
            "id",
            "id",
        )

    holdout_ids = get_holdout_ids(labelled, 70)
    assert (
        holdout_ids
        == get_holdout_ids(labelled.repartition(7), 70)
        != get_holdout_ids(labelled, 71)
    )
    assert np.histogram(holdout_ids, 5)[0] == pytest.approx([600] * 5, rel=0.15)


@pytest.mark.parametrize(
    ("n", "sizes"), [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (0, [])]
)
def test_kfold_assigns_remainder_to_first_folds(table, n, sizes):
    df = table("id bigint", [5**power for power in reversed(range(n))])
    assert values(kfold(df, "id"), "fold", "id") == [
        i for i, size in enumerate(sizes) for _ in range(size)
    ]


def test_kfold_supports_string_keys(table):
    assert values(
        kfold(table("id string", list("gfedcba")), "id", 3), "fold", "id"
    ) == [0, 0, 0, 1, 1, 2, 2]


def test_stratified_folds_are_balanced_randomized_and_deterministic(labelled):
    fold_rows = rows(stratified_kfold(labelled, "y", "id"))
    assert fold_rows == rows(stratified_kfold(labelled.repartition(3), "y", "id"))
    label, fold = np.array(fold_rows).T[1:]
    assert list(np.bincount(fold[label == 1])) == [1001, 1000, 1000, 1000, 1000]
    assert list(np.bincount(fold[label == 0])) == [3001, 3001, 3000, 3000, 3000]
    assert np.bincount(np.diff(fold[label == 0]) % 5) == pytest.approx(
        [3000] * 5, rel=0.1
    )


def test_splits_do_not_trigger_shuffle(labelled):
    kfold_dfs = [kfold(labelled, "id"), stratified_kfold(labelled, "y", "id")]
    for split_df in [
        *kfold_dfs,
        stratified_holdout(labelled, "y", {0: 0.5, 1: 0.5}, "id"),
    ]:
        assert "Exchange" not in get_physical_plan(split_df)
