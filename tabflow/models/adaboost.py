"""Real AdaBoost with decision stumps (Friedman, Hastie and Tibshirani 2000)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from tabflow.models.binned import Block, Blocks, ClassCounts
from tabflow.models.bins import FeatureBins
from tabflow.models.branches import grow_round
from tabflow.models.growth import TreeParams, round_to_fixed_point
from tabflow.models.sequential import SequentialLearner
from tabflow.models.trees import Tree, TreeEnsemble

# Clip each leaf's weighted positive rate this far from 0 and 1 to keep its score finite.
SHARE_LIMIT = 1e-6


@dataclass(frozen=True)
class AdaBoost(SequentialLearner):
    """Fits one stump per round using weighted Gini impurity. Each leaf's score is half its log-odds.

    The model's score is the margin: the sum of all rounds' scores, times the learning rate. Each sample
    weight is ``exp(-y * margin)``, so the margins are the only state carried between rounds.
    """

    rounds: int = 50
    rate: float = 1.0

    def _rounds(self, blocks: Blocks) -> Iterator[dict[int, Tree]]:
        log_mean_weight = dict.fromkeys(blocks.classes, 0.0)
        for round_index in range(self.rounds):
            stumps = grow_round(
                blocks,
                round_index,
                TreeParams(max_depth=1),
                partial(_contributions, log_mean_weight),
            )
            for fit, stump in stumps.items():
                pos_weight, total_weight = stump.value
                pos_rate = np.clip(
                    pos_weight / total_weight, SHARE_LIMIT, 1 - SHARE_LIMIT
                )
                score = self.rate * np.log(pos_rate / (1 - pos_rate)) / 2
                # Derive the next round's total weight from the leaf sums to normalize the mean weight to 1.
                next_weight = pos_weight * np.exp(-score) + (
                    total_weight - pos_weight
                ) * np.exp(score)
                log_mean_weight[fit] += math.log(
                    next_weight[stump.is_leaf].sum() / blocks.classes[fit].n_rows
                )
                stumps[fit] = stump._replace(value=score)
            blocks.add_trees(stumps)
            yield stumps

    def _model(
        self, bins: FeatureBins, classes: ClassCounts, trees: Sequence[Tree]
    ) -> TreeEnsemble:
        return TreeEnsemble(bins.unbin(trees), bins.names, output="margin")


def _contributions(
    log_mean_weight: dict[int, float], block: Block
) -> tuple[np.ndarray, np.ndarray]:
    signed_margin = np.where(block.label == 1, block.margin, -block.margin)
    sample_weight = round_to_fixed_point(
        block.weight * np.exp(-signed_margin - log_mean_weight[block.fit])
    )
    return sample_weight * block.label, sample_weight
