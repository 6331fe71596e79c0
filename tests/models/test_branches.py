import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from tabflow.models import binned
from tabflow.models.adaboost import AdaBoost
from tabflow.models.boosting import GradientBoosting
from tests.models.test_boosting import same_trees

DEEP_LEARNER = GradientBoosting(
    rounds=2, max_leaves=60, min_leaf_rows=5, feature_share=0.8
)


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record the pickled size, in bytes, of each ``RDD.collect`` result."""
    sizes, collect = [], RDD.collect

    def spy_collect(rdd):
        results = collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


def test_wide_table_histograms_are_not_collected_to_driver(
    sample, collected, monkeypatch
):
    x = np.random.default_rng(0).normal(size=(900, 60))
    wide_dataset = sample(x, (x[:, :9].sum(axis=1) > 0).astype(int))
    monkeypatch.setattr(binned, "BLOCK_ROWS", 200)
    DEEP_LEARNER.fit_folds(wide_dataset.df, "fold", 3)
    histogram_bytes = 48 * 255 * 16
    assert 0 < sum(collected) < histogram_bytes


@pytest.mark.parametrize(
    "learner",
    [
        DEEP_LEARNER,
        replace(DEEP_LEARNER, min_leaf_rows=1, max_leaves=110),
        replace(DEEP_LEARNER, max_leaves=None, max_depth=5, positive_weight=3, l1=0.5),
        AdaBoost(rounds=3),
    ],
    ids=["leaf limit", "tied gains", "depth limit", "stumps"],
)
def test_merged_subtrees_match_single_block_tree(continuous, learner, monkeypatch):
    expected = learner.fit(continuous.df)
    monkeypatch.setattr(binned, "BLOCK_ROWS", 200)
    assert same_trees(learner.fit(continuous.df), expected)


def test_collected_bytes_do_not_grow_with_block_count(
    continuous, collected, monkeypatch
):
    totals = []
    for block_rows in (500, 50):
        collected.clear()
        monkeypatch.setattr(binned, "BLOCK_ROWS", block_rows)
        DEEP_LEARNER.fit(continuous.df)
        assert max(collected) <= binned.LARGE_SUMMARY_BYTES
        totals.append(sum(collected))
    assert totals[1] <= totals[0]
