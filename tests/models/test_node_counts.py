import numpy as np
import pytest

from tabflow.models import branches
from tabflow.models.base import fit_folds
from tabflow.models.growth import (
    Growth,
    HistogramBuilder,
    TreeParams,
    round_to_fixed_point,
)


@pytest.mark.parametrize("n_rows", [0, 300, 30_000])
@pytest.mark.parametrize("n_features", [None, 7])
def test_joint_and_per_feature_histograms_give_same_tree(n_rows, n_features):
    rng = np.random.default_rng(0)
    n_bins = np.array([4, 256, 1, 16, 3, 255, 16, 2, 70, 4])
    bins = rng.integers(0, n_bins[:, None], (len(n_bins), n_rows)).astype(np.uint8)
    weight = rng.integers(1, 4, n_rows)
    stats = np.array(
        [
            weight
            * round_to_fixed_point(
                rng.normal(size=n_rows) + (bins / n_bins[:, None]).sum(axis=0)
            ),
            weight,
        ]
    )
    params = TreeParams(max_leaves=40, min_leaf_mass=5, features_per_tree=n_features)
    reference = Growth(3, n_bins, params)
    histogram_builder = HistogramBuilder(bins, *stats)
    while reference.request:
        reference.advance(histogram_builder.histograms(reference.request))
    actual = branches.Branch(3, n_bins, params).grow([(bins, stats)]).result()
    assert all(map(np.array_equal, actual, reference.result()))
