"""Level-wise, histogram-based decision tree training.

A :class:`Growth` requests histograms for a set of nodes. Each data block computes partial histograms, and
their sum is used to split those nodes.

Random forests, AdaBoost and gradient boosting differ only in the per-row statistics: a *target* and a
*mass* (weight). Split gain is the increase in ``target ** 2 / mass`` summed over nodes. This corresponds to
the decrease in Gini impurity when the targets are labels, and in squared error when they are residuals.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabflow.models.bins import FeatureBins
from tabflow.models.trees import Tree

TARGET, MASS = range(2)
# Approximate cells per batch for histogram building and split search, sized to fit the CPU cache.
_STEP_CELLS = 32_768
# Maximum cells in a multi-feature joint histogram, and roughly the row count at which using one is faster.
_JOINT_CELLS = 4096


@dataclass(frozen=True)
class TreeParams:
    """Tree size limits and split constraints. ``random_cuts`` requires ``features_per_node``."""

    max_depth: int | None = None
    max_leaves: int | None = None
    min_leaf_mass: float = 1e-9
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    features_per_tree: int | None = None
    features_per_node: int | None = None
    random_cuts: bool = False
    seed: int = 0


class HistogramRequest(NamedTuple):
    """The tree nodes and features to compute histograms for.

    ``features`` has one row per feature, and either one column per node or a single shared column.
    ``starts[i]`` is the offset of the i-th feature's bins in the flattened histogram.
    """

    tree: Tree
    nodes: np.ndarray
    features: np.ndarray
    starts: np.ndarray


class HistogramBuilder:
    """Builds one tree's histograms from a block of rows, tracking each row's node as the tree grows."""

    def __init__(self, bins: np.ndarray, target: np.ndarray, mass: np.ndarray):
        self._bins = bins
        self._terms = pack_as_complex(target, mass)
        self._counts = mass > 0
        self._node = np.zeros(len(mass), np.intp)
        self._depth = 0

    def reached(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf in the current tree."""
        self._node, self._depth = (
            tree.descend(self._bins, self._node, tree.depth - self._depth),
            tree.depth,
        )
        return self._node

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        """Return the target and mass sums, indexed by statistic, node and cell."""
        tree, nodes, features, starts = request
        node_to_slot = np.full(len(tree.left), -1)
        node_to_slot[nodes] = np.arange(len(nodes))
        slots = node_to_slot.take(self.reached(tree))
        rows = np.flatnonzero((slots >= 0) & self._counts)
        slots = slots[rows]
        batch_size = min(
            len(features), 1 + _STEP_CELLS // (len(rows) + 16 * len(nodes))
        )
        stats = np.tile(self._terms.take(rows), batch_size)
        offsets = slots * starts[-1]
        sums = np.zeros(len(nodes) * starts[-1], complex)
        for first in range(0, len(features), batch_size):
            batch = features[first : first + batch_size]
            bins = (
                self._bins[batch[:, slots], rows]
                if batch.shape[1] > 1
                else self._shared_bins(batch[:, 0], rows)
            )
            cells = offsets + bins if len(nodes) > 1 else bins.astype(np.intp)
            if len(batch) > 1:
                cells += starts[first : first + len(batch), None] - starts[first]
            np.add.at(sums[starts[first] :], cells.ravel(), stats[: cells.size])
        return np.array([sums.real, sums.imag]).reshape(2, len(nodes), -1)

    def _shared_bins(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the bins of ``rows`` for sorted ``features``. Contiguous features are sliced to avoid a full copy."""
        first, last = features[0], features[-1]
        selected = (
            self._bins[first : last + 1]
            if last - first < len(features)
            else self._bins[features]
        )
        return selected.take(rows, axis=1, mode="wrap")


class NodeHistogramCounter:
    """Computes histograms one node at a time, with the i-th feature's bins at offset ``starts[i]``.

    For large nodes, a bundle of features is aggregated into a joint histogram in one pass, then marginalised.
    """

    def __init__(self, starts: np.ndarray):
        self._starts = starts
        self._widths = np.diff(starts).tolist()
        self._bundles = []
        remaining = deque(np.argsort(self._widths).tolist())
        while remaining:
            bundle = [remaining.pop()]
            while (
                remaining
                and math.prod(
                    self._widths[feature] for feature in [remaining[0], *bundle]
                )
                <= _JOINT_CELLS
            ):
                bundle.insert(0, remaining.popleft())
            self._bundles.append(bundle)

    def histogram(self, bins: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Return sums by statistic and cell, given a node's per-feature bins and :func:`pack_as_complex` output."""
        sums = np.zeros(self._starts[-1], complex)
        batch_size = 1 + _STEP_CELLS // (len(stats) + 1)
        if len(stats) >= _JOINT_CELLS:
            for bundle in self._bundles:
                self._count_jointly(sums, bundle, bins, stats)
        else:
            for first in range(0, len(bins), batch_size):
                cells = (
                    bins[first : first + batch_size]
                    + self._starts[:-1][first : first + batch_size, None]
                )
                np.add.at(
                    sums, cells.ravel(), stats[None].repeat(len(cells), axis=0).ravel()
                )
        return sums.view(float).reshape(-1, 2).T

    def _count_jointly(
        self, sums: np.ndarray, bundle: list[int], bins: np.ndarray, stats: np.ndarray
    ) -> None:
        cells = bins[bundle[0]].astype(np.uint16)
        for feature in bundle[1:]:
            cells *= self._widths[feature]
            cells += bins[feature]
        joint = np.zeros(
            math.prod(self._widths[feature] for feature in bundle), complex
        )
        np.add.at(joint, cells.astype(np.intp), stats)
        for feature in bundle:
            table = joint.reshape(self._widths[feature], -1)
            sums[self._starts[feature] : self._starts[feature + 1]], joint = table.sum(
                axis=1
            ), table.sum(axis=0)


class LocalHistogramBuilder:
    """A :class:`HistogramBuilder` variant for single-task training, where all nodes use the ``root`` features.

    Each leaf stores indices into the row arrays, so a level reads only the rows of the nodes being split.
    Computing a node's histogram copies its rows into new arrays, improving cache locality for its descendants.
    """

    def __init__(
        self,
        bins: np.ndarray,
        target: np.ndarray,
        mass: np.ndarray,
        root: HistogramRequest,
    ):
        features = root.features[:, 0]
        rows = np.arange(len(mass))
        self._counter = NodeHistogramCounter(root.starts)
        self._n_rows = len(rows)
        self._place_of = {
            feature: index for index, feature in enumerate(features.tolist())
        }
        self._leaves = {
            0: (
                (
                    bins if len(features) == len(bins) else bins[features],
                    pack_as_complex(target, mass),
                    rows,
                ),
                rows,
            )
        }

    def reached(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf in the current tree."""
        self._descend(tree)
        leaf_ids = np.empty(self._n_rows, np.intp)
        for node, ((_, _, rows), indices) in self._leaves.items():
            leaf_ids[rows.take(indices)] = node
        return leaf_ids

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        """Return the target and mass sums, indexed by statistic, node and cell."""
        self._descend(request.tree)
        sums = np.empty((2, len(request.nodes), request.starts[-1]))
        for slot, node in enumerate(request.nodes.tolist()):
            arrays, indices = self._leaves[node]
            if node:
                arrays = [array.take(indices, axis=-1, mode="wrap") for array in arrays]
                self._leaves[node] = arrays, np.arange(len(indices))
            sums[:, slot] = self._counter.histogram(*arrays[:2])
        return sums

    def _descend(self, tree: Tree) -> None:
        """Partition the rows of any newly split nodes between their children."""
        left_children = tree.left.tolist()
        for node in [node for node in self._leaves if left_children[node] != node]:
            arrays, indices = self._leaves.pop(node)
            goes_right = arrays[0][self._place_of[tree.feature[node]]].take(
                indices, mode="wrap"
            ) > int(tree.cut[node])
            self._leaves[left_children[node]] = arrays, indices.compress(~goes_right)
            self._leaves[left_children[node] + 1] = arrays, indices.compress(goes_right)


class Growth:
    """Training state for one tree. The tree's ``value`` has two rows: per-node target and mass sums.

    With ``max_leaves``, the result matches best-first (leaf-wise) growth. To take only one pass per level,
    every split that could belong to that tree is applied, and the extra splits are pruned at the end.
    """

    def __init__(self, tree_index: int, widths: np.ndarray, params: TreeParams):
        self._number = tree_index
        self._widths = widths
        self._rules = params
        self._tree = Tree(
            np.zeros(1, int), np.full(1, np.inf), np.zeros(1, int), np.zeros((2, 1)), 0
        )
        self._gains = np.full(1, -np.inf)
        self._parent_sums = []
        self.request: HistogramRequest | None = self._draw_request(np.zeros(1, int))

    def advance(
        self, histograms: np.ndarray, bins: FeatureBins | None = None
    ) -> "Growth":
        """Split the requested nodes using their histograms, and prepare the next request, if any.

        ``bins`` is required only with ``random_cuts``.
        """
        request, params = self.request, self._rules
        cumulative = [accumulate_histograms(histograms, request.starts)]
        nodes = request.nodes
        if self._parent_sums:
            cumulative.append(np.empty_like(histograms))
            for slot, parent_hist in enumerate(self._parent_sums):
                np.subtract(
                    parent_hist, histograms[:, slot], out=cumulative[1][:, slot]
                )
            nodes = np.concatenate([nodes, np.where(nodes % 2, nodes + 1, nodes - 1)])
        cut_mask = (
            self._random_cuts(bins, histograms[MASS]) if params.random_cuts else None
        )
        self.request, self._parent_sums = None, []
        split_result = self._apply(
            request,
            nodes,
            (find_best_splits(hist, cut_mask, params) for hist in cumulative),
        )
        if not split_result:
            return self
        split_mask, children, masses, is_splittable = split_result
        if is_splittable.any() and params.features_per_node:
            self.request = self._draw_request(children[is_splittable])
        elif is_splittable.any():
            # Histogram subtraction: compute only the smaller child, and derive its sibling from the parent.
            active_pairs = is_splittable.any(axis=1)
            parents = zip(
                *np.divmod(np.flatnonzero(split_mask)[active_pairs], len(request.nodes))
            )
            self._parent_sums = [cumulative[side][:, slot] for side, slot in parents]
            smaller_children = children[active_pairs, 0] + masses[active_pairs].argmin(
                axis=1
            )
            self.request = request._replace(tree=self._tree, nodes=smaller_children)
        return self

    def result(self) -> Tree:
        tree, is_internal = self._tree, self._deserving()
        if 2 * is_internal.sum() + 1 == len(is_internal):
            return tree
        reachable = np.zeros(len(is_internal), bool)
        level = np.zeros(1, int)
        depth = -1
        while len(level):
            reachable[level], depth = True, depth + 1
            level = (tree.left[level[is_internal[level]], None] + [0, 1]).ravel()
        left = (np.cumsum(reachable) - 1)[
            np.where(is_internal, tree.left, np.arange(len(is_internal)))
        ]
        cut = np.where(is_internal, tree.cut, np.inf)
        return Tree(
            (tree.feature * is_internal)[reachable],
            cut[reachable],
            left[reachable],
            tree.value[:, reachable],
            depth,
        )

    def _apply(
        self, request: HistogramRequest, nodes: np.ndarray, best_splits: Iterable[tuple]
    ) -> tuple[np.ndarray, ...] | None:
        """Apply the splits that satisfy ``min_gain`` and ``max_leaves``, or return None if there are none.

        Returns a mask of the split nodes, their child pairs, the child masses, and a mask of splittable children.
        """
        gain, cell, left, total = map(np.hstack, zip(*best_splits))
        self._tree.value[:, nodes], self._gains[nodes] = total, gain
        split_mask = self._deserving()[nodes]
        params = self._rules
        if not split_mask.any():
            return None
        feature_slot = request.starts.searchsorted(cell[split_mask], "right") - 1
        feature = request.features[
            feature_slot, np.flatnonzero(split_mask) % request.features.shape[1]
        ]
        sums = np.stack([left, total - left], axis=2)[:, split_mask]
        children = self._split(
            nodes[split_mask],
            feature,
            cell[split_mask] - request.starts[feature_slot],
            sums,
        )
        is_splittable = (sums[MASS] >= 2 * params.min_leaf_mass) & (
            self._tree.depth != params.max_depth
        )
        return split_mask, children, sums[MASS], is_splittable

    def _deserving(self) -> np.ndarray:
        """Return a mask of the nodes that best-first growth would split, given the gains computed so far."""
        eligible = self._gains > self._rules.min_gain
        max_leaves = self._rules.max_leaves
        if max_leaves is None or eligible.sum() < max_leaves:
            return eligible
        neg_gains = (-self._gains).tolist()
        left_children = self._tree.left.tolist()
        selected = np.zeros_like(eligible)
        leaf_heap = [(neg_gains[0], 0)]
        for _ in range(max_leaves - 1):
            node = heapq.heappop(leaf_heap)[1]
            selected[node], left = True, left_children[node]
            if left != node:
                heapq.heappush(leaf_heap, (neg_gains[left], left))
                heapq.heappush(leaf_heap, (neg_gains[left + 1], left + 1))
        return selected

    def _split(
        self,
        parents: np.ndarray,
        feature: np.ndarray,
        cut: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Add a level to the tree, and return the two children of each parent."""
        old = self._tree
        children = np.arange(len(old.left), len(old.left) + 2 * len(parents))
        new_nodes = (
            np.zeros_like(children),
            np.full(len(children), np.inf),
            children,
            sums.reshape(2, -1),
        )
        self._tree = tree = Tree(
            *(np.concatenate(pair, axis=-1) for pair in zip(old, new_nodes)),
            old.depth + 1,
        )
        tree.feature[parents], tree.cut[parents], tree.left[parents] = (
            feature,
            cut,
            children[::2],
        )
        self._gains = np.concatenate([self._gains, -new_nodes[1]])
        return children.reshape(-1, 2)

    def _draw_request(self, nodes: np.ndarray) -> HistogramRequest:
        params, widths = self._rules, self._widths
        random_keys = self._generator(1).random((len(widths), len(nodes)))
        features = np.sort(
            random_keys.argsort(axis=0)[
                : params.features_per_node or params.features_per_tree
            ],
            axis=0,
        )
        widths = (
            np.full(len(features), widths.max())
            if params.features_per_node
            else widths[features[:, 0]]
        )
        return HistogramRequest(
            self._tree, nodes, features, np.append(0, np.cumsum(widths))
        )

    def _random_cuts(
        self, bins: FeatureBins, cumulative_mass: np.ndarray
    ) -> np.ndarray:
        """Return a mask of one cut per node and feature, sampled uniformly from the node's value range."""
        features = self.request.features.T
        mass = cumulative_mass.reshape(*features.shape, -1)
        cells = np.arange(mass.shape[-1])
        values = np.array(
            [lower_edges.take(cells, mode="clip") for lower_edges in bins.lows]
        )[features]
        low = np.where(mass > 0, values, values[..., -1:]).min(axis=-1)
        high = np.where(mass == mass[..., -1:], values, np.inf).min(axis=-1)
        fractions = self._generator(2).random(features.shape)
        cut = low * (1 - fractions) + high * fractions
        return (cells == (values <= cut[..., None]).sum(-1, keepdims=True) - 1).reshape(
            cumulative_mass.shape
        )

    def _generator(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng(
            [self._rules.seed, stream_id, self._number, self._tree.depth]
        )


def round_to_fixed_point(values: np.ndarray, bits: int = 24) -> np.ndarray:
    """Round to multiples of ``2 ** -bits`` so that sums are exact and independent of task order."""
    return np.rint(values * 2.0**bits) * 2.0**-bits


def pack_as_complex(target: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Pack target and mass as real and imaginary parts so that both can be summed in one pass."""
    packed = np.empty(len(mass), complex)
    packed.real, packed.imag = target, mass
    return packed


def soft_threshold(target: np.ndarray, l1: float) -> np.ndarray:
    """Shrink target sums towards zero by the L1 penalty."""
    return target - target.clip(-l1, l1) if l1 else target


def accumulate_histograms(histograms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Convert histograms to per-feature cumulative sums, in place."""
    # Each feature's cells sum to the node total, so subtracting it resets the cumulative sum at feature boundaries.
    histograms[:, :, starts[1:-1]] -= histograms[:, :, : starts[1]].sum(
        axis=2, keepdims=True
    )
    return np.cumsum(histograms, axis=2, out=histograms)


def find_best_splits(
    cumulative: np.ndarray, cut_mask: np.ndarray | None, params: TreeParams
) -> tuple[np.ndarray, ...]:
    """Return each node's best gain, the first cell with that gain, the left child's sums, and the node totals."""

    def compute_score(sums: np.ndarray) -> np.ndarray:
        score = np.square(soft_threshold(sums[TARGET], params.l1))
        score /= sums[MASS] + max(params.l2, 1e-100)
        return score

    _, n_nodes, n_cells = cumulative.shape
    best_score = np.zeros(n_nodes)
    best_cell = np.zeros(n_nodes, int)
    batch_size = 1 + _STEP_CELLS // (2 * n_cells)
    splittable_nodes = np.flatnonzero(
        cumulative[MASS, :, -1] >= 2 * params.min_leaf_mass
    )
    for batch in (
        slice(first, first + batch_size)
        for first in set(splittable_nodes // batch_size * batch_size)
    ):
        left = cumulative[:, batch]
        right = cumulative[:, batch, -1:] - cumulative[:, batch]
        feasible = (left[MASS] >= params.min_leaf_mass) & (
            right[MASS] >= params.min_leaf_mass
        )
        split_scores = compute_score(left)
        split_scores += compute_score(right)
        split_scores *= feasible if cut_mask is None else feasible & cut_mask[batch]
        best_score[batch], best_cell[batch] = split_scores.max(
            axis=1
        ), split_scores.argmax(axis=1)
    # The tolerance prevents floating-point error from producing a positive gain in a pure node.
    gain = best_score - compute_score(cumulative[:, :, -1]) * (1 + 1e-12)
    return (
        gain,
        best_cell,
        cumulative[:, np.arange(n_nodes), best_cell],
        cumulative[:, :, -1],
    )
