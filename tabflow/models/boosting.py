"""Gradient-boosted trees with logistic loss (Friedman 2001, 2002; Chen and Guestrin 2016).

MLlib's booster has no leaf limit, second-order updates or early stopping on AUC. Here each round fits
the residuals of all previous rounds, splitting best-first by gain, and sets leaf values with a Newton step.
"""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, lit, when

from tabflow.models.binned import BinnedRows, Block, Blocks, ClassCounts
from tabflow.models.bins import FeatureBins
from tabflow.models.branches import GainFloors, grow_round
from tabflow.models.growth import (
    TARGET,
    TreeParams,
    round_to_fixed_point,
    soft_threshold,
)
from tabflow.models.sequential import SequentialLearner
from tabflow.models.trees import Tree, TreeEnsemble
from tabflow.operators.metrics import roc_auc
from tabflow.runtime.session import literal_table, submit
from tabflow.runtime.storage import delete_owned_folder, materialize, scratch_folder

# Clip Newton steps on the log-odds, which overshoot badly when predicted probabilities are near 0 or 1.
MAX_STEP = 10.0


class EarlyStoppingResult(NamedTuple):
    """A model truncated to its best round, and the holdout learning curve used to select that round."""

    model: TreeEnsemble
    curve: DataFrame


@dataclass(frozen=True)
class GradientBoosting(SequentialLearner):
    """Gradient-boosted trees, with subsampling if ``row_share`` or ``feature_share`` is below 1.

    Rows are resampled every ``redraw_every`` rounds and features for every tree. Splits fit the
    residuals by least squares and require at least ``min_leaf_rows`` rows per child. If ``min_child_weight``
    is set, splits are second-order instead and require at least that Hessian sum per child.
    ``positive_weight`` multiplies the loss of positive rows; ``l1`` and ``l2`` regularise leaf values.
    """

    rounds: int = 100
    rate: float = 0.1
    max_leaves: int | None = None
    max_depth: int | None = None
    min_leaf_rows: int = 20
    min_child_weight: float | None = None
    min_gain: float = 0.0
    positive_weight: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    redraw_every: int = 1
    feature_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.rounds < 1 or self.rate <= 0:
            raise ValueError("boosting needs at least one round and a positive rate")
        if not (self.max_leaves or self.max_depth):
            raise ValueError(
                "set max_leaves or max_depth, or the trees would grow with the table"
            )
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError("row_share and feature_share lie above 0 and up to 1")
        if self.positive_weight <= 0 or min(self.l1, self.l2, self.min_gain) < 0:
            raise ValueError(
                "positive_weight is positive; penalties and min_gain are not negative"
            )

    def fit_with_holdout(
        self, train: DataFrame, holdout: DataFrame, patience: int = 15
    ) -> EarlyStoppingResult:
        """Fit the model, stopping after ``patience`` rounds without improvement in exact holdout AUC.

        Holdout margins are updated incrementally, so each tree scores the holdout once. If the holdout lacks
        a class, AUC is undefined and no round improves on the first. Training is always distributed.

        During evaluation, up to ``patience`` more trees are grown speculatively. They are discarded if training stops.
        """
        binned = BinnedRows.of(train, self.max_bins, max_rows=self.max_fit_rows)
        model = self._model(binned.bins, binned.classes[0], [])
        holdout = holdout.select(
            "features", "label", array(lit(model.bias)).alias("margins")
        )
        spark, trees, aucs, best_round, scratch_paths = (
            train.sparkSession,
            [],
            [],
            1,
            [],
        )

        def evaluate(new_trees: list[Tree]) -> list[float | None]:
            nonlocal holdout
            margins = replace(model, trees=new_trees).staged_margins(
                holdout, element_at("margins", -1)
            )
            scratch_paths.append(scratch_folder(spark, "holdout"))
            holdout = materialize(
                holdout.withColumn("margins", margins), scratch_paths[-1]
            )
            if len(scratch_paths) > 1:
                delete_owned_folder(spark, scratch_paths.pop(0))
            round_aucs = dict(_auc_by_round(holdout).collect())
            return [round_aucs.get(i + 1) for i in range(len(new_trees))]

        with binned.distributed() as blocks, ThreadPoolExecutor(1) as pool:
            tree_iter = (
                binned.bins.unbin(round_trees.values())[0]
                for round_trees in self._rounds(blocks)
            )
            # Score the holdout only once there are enough trees for early stopping to trigger.
            while len(aucs) < (
                target_rounds := min(best_round + patience, self.rounds)
            ):
                trees += islice(tree_iter, max(target_rounds - len(trees), 0))
                eval_future = submit(
                    spark, pool, evaluate, trees[len(aucs) : target_rounds]
                )
                while not eval_future.done() and len(trees) < min(
                    target_rounds + patience, self.rounds
                ):
                    trees.append(next(tree_iter))
                aucs += eval_future.result()
                best_round = _best_round(aucs, patience)
        curve = literal_table(spark, enumerate(aucs, 1), "round_no int, auc double")
        return EarlyStoppingResult(
            replace(model, trees=trees[:best_round]), early_stopping(curve, patience)
        )

    def _rounds(self, blocks: Blocks) -> Iterator[dict[int, Tree]]:
        tree_params = TreeParams(
            max_depth=self.max_depth,
            max_leaves=self.max_leaves,
            min_leaf_mass=self.min_child_weight or self.min_leaf_rows,
            min_gain=self.min_gain,
            l1=self.l1,
            l2=self.l2,
            features_per_tree=max(
                1, round(self.feature_share * len(blocks.bins.names))
            ),
            seed=self.seed,
        )
        biases = {
            fit: self._prior_log_odds(class_counts)
            for fit, class_counts in blocks.classes.items()
        }
        first_order = not self.min_child_weight
        floors = GainFloors()
        for round_index in range(self.rounds):
            contributions = partial(self._contributions, biases, round_index)
            raw_trees = grow_round(
                blocks, round_index, tree_params, contributions, first_order, floors
            )
            trees = {fit: self._newton_step(tree) for fit, tree in raw_trees.items()}
            blocks.add_trees(trees)
            yield trees

    def _model(
        self, bins: FeatureBins, classes: ClassCounts, trees: Sequence[Tree]
    ) -> TreeEnsemble:
        return TreeEnsemble(
            bins.unbin(trees), bins.names, self._prior_log_odds(classes)
        )

    def _prior_log_odds(self, counts: ClassCounts) -> float:
        return math.log(
            self.positive_weight
            * max(counts.n_pos, 0.5)
            / max(counts.n_rows - counts.n_pos, 0.5)
        )

    def _newton_step(self, tree: Tree) -> Tree:
        hessian = tree.value[-1]
        step = soft_threshold(tree.value[TARGET], self.l1) / np.maximum(
            hessian + self.l2, 1e-9
        )
        return tree._replace(
            value=self.rate * step.clip(-MAX_STEP, MAX_STEP) * tree.is_leaf
        )

    def _contributions(
        self, biases: dict[int, float], round_index: int, block: Block
    ) -> list[np.ndarray]:
        """Return per-row statistics. The last is the Hessian, which is also the mass for second-order splits."""
        sample_counts, (residual, hessian) = self._bag(
            block, round_index
        ), self._derivatives(biases, block)
        count_stats = [] if self.min_child_weight else [sample_counts]
        return [sample_counts * residual, *count_stats, sample_counts * hessian]

    def _derivatives(self, biases: dict[int, float], block: Block) -> np.ndarray:
        """Return the residual (negative gradient) and Hessian for each row."""
        prob = 0.5 + 0.5 * np.tanh((biases[block.fit] + block.margin) / 2)
        weight = 1 + (self.positive_weight - 1.0) * block.label
        return round_to_fixed_point(
            weight * np.array([block.label - prob, prob * (1 - prob)])
        )

    def _bag(self, block: Block, round_index: int) -> np.ndarray:
        """Return, for each weighted block row, how many of its source rows are sampled in this round."""
        if self.row_share == 1:
            return block.weight
        rng = np.random.default_rng(
            [self.seed, 0, round_index // self.redraw_every, block.number]
        )
        sample_counts = (
            rng.random(len(block.weight), np.float32) < self.row_share
        ).astype(np.int64)
        merged_rows = np.flatnonzero(block.weight > 1)
        sample_counts[merged_rows] = rng.binomial(
            block.weight[merged_rows], self.row_share
        )
        return sample_counts


def learning_curve(model: TreeEnsemble, holdout: DataFrame) -> DataFrame:
    """Return the exact holdout AUC after each boosting round."""
    margins = model.staged_margins(holdout, lit(model.bias))
    return _auc_by_round(materialize(holdout.select("label", margins.alias("margins"))))


def _auc_by_round(scored: DataFrame) -> DataFrame:
    return roc_auc(scored, "margins", "label").select(
        (col("stage") + 1).alias("round_no"), "auc"
    )


def early_stopping(curve: DataFrame, patience: int = 15) -> DataFrame:
    """Truncate a learning curve at the early stopping round, and add ``best_auc`` and ``is_best``.

    A round is an improvement only if its AUC strictly exceeds all earlier ones. The curve has one row per round.
    """
    running_window = Window.orderBy("round_no")
    previous_best = F.max("auc").over(
        running_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    improved_round = when(
        (col("round_no") == 1) | (col("auc") > previous_best), col("round_no")
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        curve.withColumn("_improved", improved_round)
        .withColumn("_idle", col("round_no") - F.max("_improved").over(running_window))
        .withColumn("_stop", when(col("_idle") >= patience, col("round_no")))
        .withColumn("_stop", F.min("_stop").over(running_window))
        .filter(col("_stop").isNull() | (col("_stop") == col("round_no")))
        .select(
            "round_no",
            "auc",
            F.max("auc").over(running_window).alias("best_auc"),
            (col("round_no") == F.max("_improved").over(full_window)).alias("is_best"),
        )
    )


def _best_round(aucs: Sequence[float | None], patience: int) -> int:
    best_round = 1
    for round_no, auc in enumerate(aucs, 1):
        if (
            round_no - best_round <= patience
            and auc is not None
            and auc > aucs[best_round - 1]
        ):
            best_round = round_no
    return best_round
