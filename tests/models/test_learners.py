from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, expr, lit, when

from tabflow.models import binned
from tabflow.models.adaboost import AdaBoost
from tabflow.models.base import aggregate_weighted_rows, transform_distinct
from tabflow.models.boosting import GradientBoosting
from tabflow.models.forests import ExtraTrees, RandomForest
from tabflow.models.mllib import MLlibLearner
from tabflow.models.stacking import out_of_fold, stack_predict
from tests.support import pairwise_auc, rows, values


@dataclass(frozen=True)
class HeldOutFoldLearner:
    """Stub learner whose model scores every row with the index of its held-out fold."""

    unseen: int = -1

    def fit(self, train):
        return HeldOutFoldLearner(3 - sum(set(values(train, "fold"))))

    def transform(self, df):
        return df.withColumns(
            {"score": lit(float(self.unseen)), "predicted": lit(self.unseen % 2)}
        )


def test_mllib_fit_on_weighted_rows_matches_fit_on_raw_rows(coded):
    learner = MLlibLearner(LogisticRegression())
    scores = coded.scores(learner.fit(aggregate_weighted_rows(coded.df)))
    assert scores == pytest.approx(coded.scores(learner.fit(coded.df)), abs=1e-3)
    assert pairwise_auc(scores, coded.y) > 0.8


def test_extra_trees_use_all_rows_and_random_thresholds(coded):
    model = ExtraTrees(
        n_trees=60, max_depth=3, min_leaf_rows=25, features_per_node=1
    ).fit(coded.df)
    assert coded.scores(model).mean() == pytest.approx(coded.y.mean())
    assert {tree.cut[0] for tree in model.trees if tree.feature[0] == 0} == {
        0.5,
        1.5,
        2.5,
        3.5,
        4.5,
    }
    columns = np.ascontiguousarray(coded.x.T)
    for tree in model.trees:
        assert tree.depth <= 3
        assert np.bincount(tree.route(columns))[tree.is_leaf].min() >= 25


def test_extra_trees_are_independent_of_block_size(coded, monkeypatch):
    learner = ExtraTrees(n_trees=5, max_depth=3, features_per_node=2)
    expected = coded.scores(learner.fit(coded.df))
    monkeypatch.setattr(binned, "BLOCK_ROWS", 30)
    assert list(coded.scores(learner.fit(coded.df))) == list(expected)


def test_random_forest_fits_all_folds_in_one_pass_per_level(coded, monkeypatch):
    learner = RandomForest(n_trees=12, max_depth=3)
    passes = []
    next_level = RandomForest._next_level
    expected = coded.scores(learner.fit(coded.df.filter("fold != 1")))
    monkeypatch.setattr(
        RandomForest,
        "_next_level",
        lambda *args: passes.append(len(args[2])) or next_level(*args),
    )
    assert list(coded.scores(learner.fit_folds(coded.df, "fold", 3)[1])) == list(
        expected
    )
    assert (len(passes), passes[0]) == (3, 36)


def test_random_forest_trees_use_different_bootstrap_samples(coded):
    model = RandomForest(n_trees=200, max_depth=1).fit(coded.df)
    positive_rates = np.array([tree.value[0] * 200 for tree in model.trees])
    assert positive_rates.std() == pytest.approx(
        coded.y.std() / np.sqrt(len(coded.y)), rel=0.2
    )


def test_adaboost_matches_explicit_reweighting(coded):
    weight, margin = np.ones(len(coded.y)), np.zeros(len(coded.y))

    def positive_rate(mask):
        return np.average(coded.y[mask], weights=weight[mask])

    def impurity(split):
        return sum(
            weight[mask].sum() * positive_rate(mask) * (1 - positive_rate(mask))
            for mask in (split, ~split)
        )

    for _ in range(12):
        split = min(
            (
                column <= value
                for column in coded.x.T
                for value in np.unique(column)[:-1]
            ),
            key=impurity,
        )
        prob = np.where(split, positive_rate(split), positive_rate(~split))
        score = 0.95 * np.log(prob / (1 - prob)) / 2
        weight, margin = weight * np.exp(-(2 * coded.y - 1) * score), margin + score
    assert coded.scores(AdaBoost(rounds=12, rate=0.95).fit(coded.df)) == pytest.approx(
        margin, abs=1e-5
    )


def test_adaboost_margins_are_finite_on_separable_data(sample):
    separable = sample(np.arange(8)[:, None], np.arange(8) > 3)
    margins = separable.scores(AdaBoost(rounds=575, max_fit_rows=8).fit(separable.df))
    assert np.isfinite(margins).all()
    assert list(margins > 0) == list(separable.y)


def test_transform_distinct_matches_transform(coded):
    model = AdaBoost(rounds=3).fit(coded.df)
    assert rows(transform_distinct(model, coded.df)) == rows(model.transform(coded.df))


def test_each_row_is_predicted_by_model_that_held_out_its_fold(coded):
    train_test_df = coded.df.withColumn("fold", when(col("id") >= 30, col("fold")))
    stacked = out_of_fold(HeldOutFoldLearner(), train_test_df, k=3)
    assert rows(stacked.groupBy("fold", "out_of_fold").count()) == [
        (None, 1 / 3, 30),
        (0, 0, 290),
        (1, 1, 290),
        (2, 0, 290),
    ]


def test_out_of_fold_predictions_do_not_leak_labels(coded):
    flipped = coded.df.withColumn("label", expr("if(fold = 1, 1 - label, label)"))
    before, after = (
        out_of_fold(RandomForest(n_trees=3), df, k=3) for df in (coded.df, flipped)
    )
    for fold, unchanged in ((1, True), (2, False)):
        preds_before, preds_after = (
            values(df.filter(f"fold = {fold}"), "out_of_fold", "id")
            for df in (before, after)
        )
        assert (preds_before == preds_after) == unchanged


def test_meta_learner_splits_base_predictions_at_midpoint(table):
    train = [(i, 0, i % 2, float(i % 2)) for i in range(100)]
    test = [(100, None, None, 0.4), (101, None, None, 0.6)]
    stacked = table("id int, fold int, label int, vote double", train + test)
    predicted = stack_predict(
        GradientBoosting(rounds=5, max_depth=1), stacked, ["vote"]
    )
    assert values(predicted, "predicted", "id") == [0, 1]
