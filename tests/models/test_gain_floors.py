import math
from dataclasses import replace

import numpy as np
import pytest

from tabflow.models import binned, branches
from tabflow.models.boosting import GradientBoosting
from tabflow.operators.vectors import assemble_features
from tests.models.test_boosting import same_trees

LOW_RATE_LEARNER = GradientBoosting(rounds=2, rate=0.01, max_leaves=20, min_leaf_rows=2)


def test_subtree_splits_sent_to_driver_stay_below_max_leaves(sample, monkeypatch):
    rng = np.random.default_rng(0)
    split_counts = []
    graft = branches.Trunk.graft
    x = rng.normal(size=(6000, 4))
    train = sample(x, (x.sum(axis=1) + rng.normal(0, 1, 6000) > 0).astype(int)).df
    expected = LOW_RATE_LEARNER.fit(train)

    def spy_graft(trunk, hessians, subtrees):
        split_counts.append(
            [int((~subtree.is_leaf).sum()) for subtree in subtrees.values()]
        )
        graft(trunk, hessians, subtrees)

    monkeypatch.setattr(binned, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(branches, "BRANCH_BYTES", 20_000)
    monkeypatch.setattr(branches.Trunk, "graft", spy_graft)
    assert same_trees(LOW_RATE_LEARNER.fit(train), expected)
    assert len(split_counts) == LOW_RATE_LEARNER.rounds
    assert len(split_counts[-1]) > 8
    assert sum(split_counts[-1]) < LOW_RATE_LEARNER.max_leaves


@pytest.mark.parametrize("share", [1.3, 1000])
def test_folds_with_too_high_gain_floor_are_retried_and_give_same_trees(
    continuous, share, monkeypatch
):
    expected = LOW_RATE_LEARNER.fit_folds(continuous.df, "fold", 3)
    get_floor = branches.GainFloors.of
    attempted_folds = []
    add_branches = branches._add_branches

    def spy_add_branches(blocks, trunks, *args):
        attempted_folds.append(sorted(trunks))
        add_branches(blocks, trunks, *args)

    monkeypatch.setattr(binned, "BLOCK_ROWS", 100)
    monkeypatch.setattr(branches, "FLOOR_SHARE", share)
    monkeypatch.setattr(
        branches.GainFloors,
        "of",
        lambda floors, fit: get_floor(floors, fit) if fit else 0.0,
    )
    monkeypatch.setattr(branches, "_add_branches", spy_add_branches)
    assert all(
        map(same_trees, LOW_RATE_LEARNER.fit_folds(continuous.df, "fold", 3), expected)
    )
    assert attempted_folds == [[0, 1, 2], [0, 1, 2], [1, 2]]
