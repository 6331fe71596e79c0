"""Base class for sequential tree ensembles, where each tree depends on the previous one."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabflow.models.binned import BinnedRows, Blocks, ClassCounts
from tabflow.models.bins import MAX_BINS, FeatureBins
from tabflow.models.trees import Tree, TreeEnsemble


@dataclass(frozen=True, kw_only=True)
class SequentialLearner(ABC):
    """Trains trees sequentially, by default on all rows with one or a few distributed passes per tree.

    ``max_fit_rows`` limits only the training rows: if there are more distinct binned vectors than this, training
    uses a random sample of about that many rows. Bins are still computed from all rows.

    Thousands of passes over a few dozen aggregated rows are dominated by scheduling overhead. For such data,
    set ``max_task_vectors``: each fit with at most that many distinct vectors then runs all of its passes
    in a single task. The resulting model is identical.
    """

    max_bins: int = MAX_BINS
    max_fit_rows: int | None = None
    max_task_vectors: int = 0

    def fit(self, train: DataFrame) -> TreeEnsemble:
        return self.fit_folds(train, None, 1)[0]

    def fit_folds(
        self, train: DataFrame, fold_col: str | None, k: int
    ) -> list[TreeEnsemble]:
        """Fit one model per held-out fold. All fits share the same bins and data passes."""
        binned = BinnedRows.of(train, self.max_bins, fold_col, k, self.max_fit_rows)
        if binned.n_vectors <= self.max_task_vectors:
            trees = binned.side_by_side(self._all_rounds)
        else:
            with binned.distributed() as blocks:
                trees = self._all_rounds(blocks)
        return [
            self._model(binned.bins, binned.classes[fold], trees[fold])
            for fold in range(k)
        ]

    def _all_rounds(self, blocks: Blocks) -> dict[int, list[Tree]]:
        rounds = list(self._rounds(blocks))
        return {fold: [trees[fold] for trees in rounds] for fold in blocks.classes}

    @abstractmethod
    def _rounds(self, blocks: Blocks) -> Iterator[dict[int, Tree]]:
        """Yield each training round's trees, keyed by fold."""

    @abstractmethod
    def _model(
        self, bins: FeatureBins, class_counts: ClassCounts, trees: Sequence[Tree]
    ) -> TreeEnsemble:
        """Build the ensemble from one fold's trees."""
