from dataclasses import replace

import numpy as np
import pytest

from tabflow.models import binned
from tabflow.models.base import aggregate_weighted_rows
from tabflow.models.boosting import GradientBoosting, early_stopping, learning_curve
from tabflow.models.trees import TreeEnsemble, score_probability
from tabflow.operators.vectors import assemble_features
from tests.support import pairwise_auc, rows, values

SMALL_LEARNER = GradientBoosting(rounds=6, rate=0.1, max_leaves=6, min_leaf_rows=30)


def same_trees(first: TreeEnsemble, second: TreeEnsemble) -> bool:
    pairs = zip(first.trees, second.trees, strict=True)
    return all(
        np.array_equal(a, b) for tree_a, tree_b in pairs for a, b in zip(tree_a, tree_b)
    )


def brute_force_leaves(x, target, weights, learner) -> list[np.ndarray]:
    """Grow one tree by exhaustive split search and return a boolean row mask for each leaf."""
    split_masks = [column <= value for column in x.T for value in np.unique(column)]

    def node_score(mask):
        return max(abs(target[mask].sum()) - learner.l1, 0) ** 2 / (
            weights[mask].sum() + learner.l2
        )

    def make_leaf(mask, depth):
        splits = [
            (mask & split, mask & ~split)
            for split in split_masks
            if depth != learner.max_depth
        ]
        min_weight = learner.min_child_weight or learner.min_leaf_rows
        splits = [
            pair
            for pair in splits
            if min(weights[child].sum() for child in pair) >= min_weight
        ]
        best = max(splits, key=lambda pair: sum(map(node_score, pair)), default=())
        return {
            "gain": sum(map(node_score, best)) - node_score(mask),
            "rows": mask,
            "sides": best,
            "depth": depth,
        }

    leaves = [make_leaf(weights > 0, 0)]
    while len(leaves) != learner.max_leaves and leaves[-1]["gain"] > learner.min_gain:
        parent = leaves.pop()
        leaves += [make_leaf(child, parent["depth"] + 1) for child in parent["sides"]]
        leaves.sort(key=lambda leaf: leaf["gain"])
    return [leaf["rows"] for leaf in leaves]


@pytest.fixture(scope="module")
def model(continuous):
    return SMALL_LEARNER.fit(continuous.df)


@pytest.mark.parametrize(
    "learner",
    [
        GradientBoosting(rounds=8, rate=0.01, max_leaves=9),
        GradientBoosting(rounds=8, rate=0.08, max_leaves=5),
        GradientBoosting(rounds=8, rate=0.1, max_depth=3),
        GradientBoosting(
            rounds=8, rate=0.5, max_depth=3, min_child_weight=2, l2=1, min_gain=1
        ),
        GradientBoosting(rounds=8, rate=0.3, max_leaves=7, positive_weight=3, l1=2),
        GradientBoosting(rounds=120, rate=0.01, max_leaves=12, max_fit_rows=100),
    ],
    ids=[
        "rate 0.01",
        "rate 0.08",
        "rate 0.1",
        "second order",
        "weighted and penalised",
        "bounded",
    ],
)
def test_multi_block_boosting_matches_brute_force(coded, learner, monkeypatch):
    monkeypatch.setattr(binned, "BLOCK_ROWS", 30)
    weight = np.where(coded.y == 1, learner.positive_weight, 1.0)
    margin = np.full(
        len(coded.y), np.log(weight[coded.y == 1].sum() / weight[coded.y == 0].sum())
    )
    for _ in range(learner.rounds):
        prob = 1 / (1 + np.exp(-margin))
        residual = weight * (coded.y - prob)
        hessian = weight * prob * (1 - prob)
        split_weights = hessian if learner.min_child_weight else np.ones(len(prob))
        for leaf in brute_force_leaves(coded.x, residual, split_weights, learner):
            thresholded_sum = np.sign(residual[leaf].sum()) * max(
                abs(residual[leaf].sum()) - learner.l1, 0
            )
            margin[leaf] += (
                learner.rate * thresholded_sum / (hessian[leaf].sum() + learner.l2)
            )
    assert coded.scores(learner.fit(coded.df)) == pytest.approx(
        1 / (1 + np.exp(-margin)), abs=1e-5
    )


def test_multi_block_fit_matches_single_block_fit(continuous, model, monkeypatch):
    monkeypatch.setattr(binned, "BLOCK_ROWS", 140)
    assert same_trees(SMALL_LEARNER.fit(continuous.df), model)


def test_fit_within_max_fit_rows_matches_distributed_fit(coded, monkeypatch):
    monkeypatch.setattr(binned, "BLOCK_ROWS", 30)
    monkeypatch.setattr(binned, "CHECKPOINT_EVERY", 1)
    learner = replace(SMALL_LEARNER, rounds=3, row_share=0.8, feature_share=0.7)
    assert same_trees(
        replace(learner, max_fit_rows=72).fit(aggregate_weighted_rows(coded.df)),
        learner.fit(coded.df),
    )


@pytest.mark.parametrize(
    ("bounds", "in_one_task"),
    [
        ({"max_fit_rows": 100}, False),
        ({"max_task_vectors": 71}, False),
        ({"max_task_vectors": 72}, True),
    ],
)
def test_fits_in_single_task_only_within_max_task_vectors(
    coded, monkeypatch, bounds, in_one_task
):
    learner = replace(SMALL_LEARNER, rounds=2, max_leaves=3, row_share=0.8)
    calls = []
    expected = learner.fit_folds(coded.df, "fold", 3)
    side_by_side = binned.BinnedRows.side_by_side

    def spy_side_by_side(*args):
        calls.append(args)
        return side_by_side(*args)

    monkeypatch.setattr(binned.BinnedRows, "side_by_side", spy_side_by_side)
    assert all(
        map(
            same_trees,
            replace(learner, **bounds).fit_folds(coded.df, "fold", 3),
            expected,
        )
    )
    assert bool(calls) == in_one_task


def test_aggregating_histograms_on_executors_gives_same_models(coded, monkeypatch):
    monkeypatch.setattr(binned, "BLOCK_ROWS", 30)
    learner = replace(SMALL_LEARNER, rounds=2, max_leaves=3)
    expected = learner.fit_folds(coded.df, "fold", 3)
    monkeypatch.setattr(binned, "LARGE_SUMMARY_BYTES", 0)
    assert all(map(same_trees, learner.fit_folds(coded.df, "fold", 3), expected))


def test_downsamples_to_approximately_max_rows(continuous):
    sampled = binned.BinnedRows.of(continuous.df, 255, max_rows=300)
    assert sampled.classes[0].n_rows == pytest.approx(300, abs=50)
    assert sampled.classes[0].n_pos / sampled.classes[0].n_rows == pytest.approx(
        continuous.y.mean(), abs=0.1
    )


@pytest.mark.parametrize("max_fit_rows", [None, 100])
def test_fit_folds_matches_separate_fits(coded, max_fit_rows):
    learner = replace(SMALL_LEARNER, rounds=2, row_share=0.8, max_fit_rows=max_fit_rows)
    for fold, fold_model in enumerate(learner.fit_folds(coded.df, "fold", 3)):
        assert same_trees(fold_model, learner.fit(coded.df.filter(f"fold != {fold}")))


def test_cache_eviction_between_passes_does_not_change_model(
    spark, continuous, monkeypatch
):
    learner = replace(SMALL_LEARNER, rounds=5, max_leaves=2, row_share=0.8)
    expected = learner.fit(continuous.df)
    add_trees = binned.ClusterBlocks.add_trees

    def unpersist_and_add_trees(blocks, trees):
        for cached in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached.unpersist(True)
        add_trees(blocks, trees)

    monkeypatch.setattr(binned, "CHECKPOINT_EVERY", 2)
    monkeypatch.setattr(binned.ClusterBlocks, "add_trees", unpersist_and_add_trees)
    assert same_trees(learner.fit(continuous.df), expected)


def test_scaling_weights_to_billions_does_not_change_trees(coded):
    learner = GradientBoosting(rounds=2, max_depth=2, min_leaf_rows=1)
    weighted_df = aggregate_weighted_rows(coded.df)
    scaled_df = weighted_df.withColumn("weight", weighted_df.weight * 2**30)
    assert same_trees(learner.fit(scaled_df), learner.fit(weighted_df))


def test_sampling_depends_on_seed_not_partitioning(continuous):
    learner = replace(SMALL_LEARNER, rounds=2, row_share=0.8, feature_share=0.6)
    baseline = learner.fit(continuous.df)
    assert same_trees(learner.fit(continuous.df.repartition(5)), baseline)
    assert not same_trees(replace(learner, seed=1).fit(continuous.df), baseline)
    assert all(len(set(tree.feature[~tree.is_leaf])) <= 3 for tree in baseline.trees)


def test_leaf_values_fit_residuals_of_earlier_trees(continuous, model):
    columns = np.ascontiguousarray(continuous.x.T)
    margin = np.full(len(continuous.y), model.bias)
    for tree in model.trees:
        prob = 1 / (1 + np.exp(-margin))
        leaf_ids = tree.route(columns)
        assert 2 <= tree.is_leaf.sum() <= SMALL_LEARNER.max_leaves
        for leaf in np.flatnonzero(tree.is_leaf):
            in_leaf = leaf_ids == leaf
            newton_step = (continuous.y - prob)[in_leaf].sum() / (prob * (1 - prob))[
                in_leaf
            ].sum()
            assert in_leaf.sum() >= SMALL_LEARNER.min_leaf_rows
            assert tree.value[leaf] == pytest.approx(
                SMALL_LEARNER.rate * newton_step, abs=1e-6
            )
        margin += tree.value[leaf_ids]


def test_learning_curve_reports_auc_after_each_round(continuous, model):
    curve = dict(rows(learning_curve(model, continuous.df)))
    assert list(curve) == [1, 2, 3, 4, 5, 6]
    for n_trees in (2, 6):
        probs = values(score_probability(model, continuous.df, n_trees), "prob", "id")
        assert curve[n_trees] == pytest.approx(pairwise_auc(probs, continuous.y))


def test_early_stopping_evaluates_each_tree_on_holdout_once(continuous, monkeypatch):
    learner = GradientBoosting(rounds=30, rate=0.5, max_leaves=3)
    sizes = []
    staged = TreeEnsemble.staged_margins
    train = continuous.df.filter("fold > 0")
    holdout = continuous.df.filter("fold = 0")
    with monkeypatch.context() as patch:
        patch.setattr(
            TreeEnsemble,
            "staged_margins",
            lambda m, *args: sizes.append(len(m.trees)) or staged(m, *args),
        )
        aucs = values(
            learner.fit_with_holdout(train, holdout, patience=3).curve,
            "auc",
            "round_no",
        )
    assert len(sizes) > 1
    assert sum(sizes) == len(aucs)
    full_model = replace(learner, rounds=len(aucs), max_fit_rows=1500).fit(train)
    assert aucs == values(learning_curve(full_model, holdout), "auc", "round_no")


def test_early_stopping_ignores_improvement_after_patience_is_exhausted(table):
    curve = table(
        "round_no int, auc double", list(enumerate([0.6, 0.7, 0.7, 0.65, 0.9], 1))
    )
    expected = [
        (1, 0.6, 0.6, False),
        (2, 0.7, 0.7, True),
        (3, 0.7, 0.7, False),
        (4, 0.65, 0.7, False),
    ]
    assert rows(early_stopping(curve, patience=2)) == expected
    assert rows(early_stopping(curve, patience=3))[-1] == (5, 0.9, 0.9, True)


@pytest.mark.parametrize("held", ["label = 1", "false"])
def test_early_stopping_selects_first_round_when_holdout_lacks_a_class(
    continuous, held
):
    result = replace(SMALL_LEARNER, rounds=50).fit_with_holdout(
        continuous.df, continuous.df.filter(held), 2
    )
    assert len(result.model.trees) == 1
    assert values(result.curve, "is_best", "round_no") == [True, False, False]


def test_importance_counts_splits(spark, model):
    ranked = sorted(rows(model.feature_importance(spark)), key=lambda row: row[3])
    assert ranked[0][0] == "x0"
    assert sum(row[1] for row in ranked) == model.n_leaves - len(model.trees)


def test_single_class_gives_trees_without_splits(spark, coded):
    model = SMALL_LEARNER.fit(coded.df.filter("label = 0"))
    assert set(values(model.feature_importance(spark), "importance")) == {0}
    assert coded.scores(model).max() < 0.01


def test_rejects_invalid_input(table, coded, model):
    with pytest.raises(ValueError, match="other features"):
        model.transform(
            assemble_features(table("x1 int, x0 int", [(1, 2)]), ["x1", "x0"])
        )
    for train in (coded.df.limit(0), coded.df.withColumn("label", coded.df.label - 1)):
        with pytest.raises(ValueError, match="labelled 0 or 1"):
            SMALL_LEARNER.fit(train)
