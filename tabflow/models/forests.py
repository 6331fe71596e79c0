"""Random forests and extra trees. All trees in all folds are grown together, in one distributed pass per level.

In each pass, a task builds histograms from its blocks for a subset of the trees. The histograms are shuffled by tree,
and the reducers select the splits.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from tabflow.models.binned import BinnedRows, Block, ClusterBlocks
from tabflow.models.bins import MAX_BINS, FeatureBins
from tabflow.models.growth import MASS, TARGET, Growth, HistogramBuilder, TreeParams
from tabflow.models.trees import Tree, TreeEnsemble

# Builders for unfinished trees, keyed by (fit index, tree index).
_Growths = dict[tuple[int, int], Growth]


@dataclass(frozen=True)
class _Forest:
    """Base class for forests. Each node considers ``features_per_node`` features, by default sqrt(n_features)."""

    n_trees: int = 100
    max_depth: int = 5
    min_leaf_rows: int = 1
    features_per_node: int | None = None
    max_bins: int = MAX_BINS
    seed: int = 0

    bootstrap: ClassVar[bool]
    random_cuts: ClassVar[bool]

    def fit(self, train: DataFrame) -> TreeEnsemble:
        """Fit a forest that scores each row by the positive rate in its leaf, averaged over trees."""
        return self.fit_folds(train, None, 1)[0]

    def fit_folds(
        self, train: DataFrame, fold_col: str | None, k: int
    ) -> list[TreeEnsemble]:
        """Fit one forest per fold on the remaining folds. All fits share bins and passes over the data."""
        binned = BinnedRows.of(train, self.max_bins, fold_col, k)
        tree_params = TreeParams(
            max_depth=self.max_depth,
            min_leaf_mass=self.min_leaf_rows,
            features_per_node=self.features_per_node
            or math.isqrt(len(binned.bins.names)),
            random_cuts=self.random_cuts,
            seed=self.seed,
        )
        tree_indices = range(self.n_trees)
        builders = {
            (fit, i): Growth(i, binned.bins.widths, tree_params)
            for fit, i in product(range(k), tree_indices)
        }
        with binned.distributed() as blocks:
            while active_builders := {
                key: builder for key, builder in builders.items() if builder.request
            }:
                builders |= self._next_level(blocks, active_builders)
        return [
            _average_trees(
                binned.bins, [builders[fit, i].result() for i in tree_indices]
            )
            for fit in range(k)
        ]

    def _next_level(self, blocks: ClusterBlocks, builders: _Growths) -> _Growths:
        sc = blocks.rdd.context
        bins = blocks.bins
        n_partitions = blocks.rdd.getNumPartitions()
        n_groups = min(self.n_trees, math.ceil(sc.defaultParallelism / n_partitions))

        def build_histograms(index: int, partition: Iterable[Block]) -> Iterator:
            for block, tree_index in (
                (b, i)
                for b in partition
                for i in range(index // n_partitions, self.n_trees, n_groups)
            ):
                if request := requests.get((block.fit, tree_index)):
                    weights = self._drawn(block, tree_index)
                    yield (block.fit, tree_index), HistogramBuilder(
                        block.bins, weights * block.label, weights
                    ).histograms(request)

        requests = {key: builder.request for key, builder in builders.items()}
        partial_histograms = sc.union([blocks.rdd] * n_groups).mapPartitionsWithIndex(
            build_histograms
        )
        histograms = partial_histograms.reduceByKey(
            np.add, min(len(builders), sc.defaultParallelism)
        )
        return histograms.map(
            lambda kv: (kv[0], builders[kv[0]].advance(kv[1], bins))
        ).collectAsMap()

    def _drawn(self, block: Block, tree_index: int) -> np.ndarray:
        if not self.bootstrap:
            return block.weight
        return np.random.default_rng([self.seed, 0, tree_index, block.number]).poisson(
            block.weight
        )


class RandomForest(_Forest):
    """Random forest with Gini splits (Breiman 2001). Bootstrap samples are drawn as per-row Poisson counts."""

    bootstrap = True
    random_cuts = False


class ExtraTrees(_Forest):
    """Extremely randomised trees, fitted on all rows (Geurts et al. 2006).

    Each node draws one uniformly random threshold per candidate feature and splits on the best.
    """

    bootstrap = False
    random_cuts = True


def _average_trees(bins: FeatureBins, trees: list[Tree]) -> TreeEnsemble:
    # A bootstrap sample can be empty on very small datasets.
    trees = [tree for tree in trees if tree.value[MASS, 0] > 0]
    scaled_trees = [
        tree._replace(value=tree.value[TARGET] / tree.value[MASS] / len(trees))
        for tree in trees
    ]
    return TreeEnsemble(bins.unbin(scaled_trees), bins.names, output="probability")
