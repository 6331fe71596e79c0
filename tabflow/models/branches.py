"""Grow a round's trees in a few passes, regardless of depth (Panda et al. 2009).

Large nodes form the *trunk*: their histograms are aggregated over all blocks, one level per pass. For a small node,
the histograms of its descendants would be larger than its rows, so a final pass shuffles rows by small node and
grows each subtree (*branch*) within one task. The driver collects the splits; the tree matches level-wise growth.

Unconstrained, each branch would use the whole tree's leaf budget, and the number of branches grows with row count.
Branches therefore only split above a gain threshold (*floor*), derived from the lowest gains in recent trees.
If the tree turns out to need a lower-gain split, its branches are regrown with a lower floor.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import replace

import numpy as np

from tabflow.models.binned import Block, Blocks, ClusterBlocks
from tabflow.models.growth import (
    MASS,
    Growth,
    NodeHistogramCounter,
    LocalHistogramBuilder,
    TreeParams,
    find_best_splits,
    pack_as_complex,
    accumulate_histograms,
)
from tabflow.models.trees import Tree

# Maximum size of one branch's rows, in bytes.
BRANCH_BYTES = 1 << 25
# Bytes for a row's three statistics, in addition to one byte per feature.
_TERM_BYTES = 24
# The gain floor is FLOOR_SHARE times the lowest gain in a fit's last FLOOR_TREES trees.
FLOOR_SHARE = 0.8
FLOOR_TREES = 10

# (fit index, node index)
_Key = tuple[int, int]
# A batch of rows: (bins by feature, contributions by statistic).
_Rows = tuple[np.ndarray, np.ndarray]


class GainFloors:
    """Track a per-fit gain threshold that all splits in the next tree are likely to exceed."""

    def __init__(self):
        self._lowest_gains = defaultdict(lambda: deque(maxlen=FLOOR_TREES))

    def of(self, fit: int) -> float:
        return FLOOR_SHARE * min(self._lowest_gains[fit], default=0.0)

    def record(self, fit: int, lowest_gain: float) -> None:
        self._lowest_gains[fit].append(lowest_gain)


def grow_round(
    blocks: Blocks,
    round_index: int,
    rules: TreeParams,
    contributions: Callable,
    first_order: bool = False,
    floors: GainFloors | None = None,
) -> dict[int, Tree]:
    """Grow one tree per fit, sharing passes over the data. ``contributions`` returns a block's targets and masses.

    If ``first_order``, masses are row counts, and Hessians are the third statistic and the third row of ``value``.
    Otherwise mass does not bound a node's row count, so the whole tree is grown level by level.
    ``floors`` is reused across rounds. It is only an optimisation and never changes the resulting trees.
    """
    widths = blocks.bins.widths
    if blocks.fits_lie_together:

        def grow_local_tree(local_blocks: list[Block]) -> Tree:
            batches = [
                _select_contributing_rows(block, contributions)
                for block in local_blocks
            ]
            return Branch(round_index, widths, rules).grow(batches).result()

        return blocks.per_fit(grow_local_tree)

    task_rows = BRANCH_BYTES // ((rules.features_per_tree or len(widths)) + _TERM_BYTES)
    max_branch_rows = min(task_rows, blocks.rows_worth_a_pass)
    trunks = {
        fit: Trunk(round_index, widths, rules, max_branch_rows if first_order else 0)
        for fit in blocks.classes
    }
    while any(trunk.request for trunk in trunks.values()):
        _next_level(blocks, trunks, rules, contributions)
    if first_order:
        trunks = _grow_branches(
            blocks, trunks, contributions, task_rows, floors or GainFloors()
        )
    return {fit: trunk.result() for fit, trunk in trunks.items()}


class Branch(Growth):
    """A tree or subtree grown locally from the rows in a single task."""

    def grow(self, batches: list[_Rows]) -> "Branch":
        bins, stats = (np.hstack(arrays) for arrays in zip(*batches))
        builder = LocalHistogramBuilder(bins, *stats[:2], self.request)
        while self.request:
            self.advance(builder.histograms(self.request))
        tree = self._tree
        extra_sums = [
            _node_sums(tree, builder.reached(tree), stat) for stat in stats[2:]
        ]
        self._tree = tree._replace(value=np.vstack([tree.value, *extra_sums]))
        return self

    def with_gains(self) -> Tree:
        """Return the final tree with node gains appended as the last row of ``value``."""
        self._tree = self._tree._replace(
            value=np.vstack([self._tree.value, self._gains])
        )
        return self.result()


class Trunk(Growth):
    """The upper levels of a tree. Nodes with mass up to ``max_branch_mass`` are deferred to the branch pass."""

    def __init__(
        self,
        tree_index: int,
        widths: np.ndarray,
        rules: TreeParams,
        max_branch_mass: int,
    ):
        super().__init__(tree_index, widths, rules)
        self.features = self.request.features[:, 0]
        self._limit = max_branch_mass
        self._depths = {}

    @property
    def tree(self) -> Tree:
        return self._tree

    def extend(self, splits: list[tuple[np.ndarray, ...]]) -> None:
        """Apply the best splits to the last requested nodes, and request histograms for their large children."""
        request, self.request = self.request, None
        if applied := self._apply(request, request.nodes, splits):
            _, children, masses, is_splittable = applied
            is_large = is_splittable & (masses > self._limit)
            self._depths |= dict.fromkeys(
                children[is_splittable & ~is_large].tolist(), self._tree.depth
            )
            if is_large.any():
                self.request = request._replace(
                    tree=self._tree, nodes=children[is_large]
                )

    def waiting(self, floor: float) -> dict[int, TreeParams]:
        """Return subtree parameters for each splittable deferred node, adjusted for its depth and the gain floor."""
        rules = self._rules
        left_children = set(self._tree.left[self._deserving()].tolist())
        return {
            node: replace(
                rules,
                max_depth=rules.max_depth and rules.max_depth - depth,
                max_leaves=rules.max_leaves and rules.max_leaves - depth,
                min_gain=max(rules.min_gain, floor),
                features_per_tree=None,
            )
            for node, depth in self._depths.items()
            if (node - 1) | 1 in left_children
        }

    def graft(self, hessians: np.ndarray, branches: dict[int, Tree]) -> None:
        """Replace deferred nodes with their subtrees. The leaf limit then applies to the combined tree."""
        trunk = self._tree._replace(
            value=np.vstack([self._tree.value, hessians, self._gains])
        )
        parts = [trunk[:4]]
        n_nodes = len(trunk.left)
        depth = trunk.depth
        for node, branch in branches.items():
            node_ids = np.append(node, n_nodes + np.arange(len(branch.left) - 1))
            arrays = (
                self.features[branch.feature],
                branch.cut,
                node_ids[branch.left],
                branch.value,
            )
            for trunk_array, array in zip(trunk, arrays):
                trunk_array[..., node] = array[..., 0]
            parts.append([array[..., 1:] for array in arrays])
            n_nodes = n_nodes + len(node_ids) - 1
            depth = max(depth, self._depths[node] + branch.depth)
        feature, cut, left, value = map(np.hstack, zip(*parts))
        self._tree, self._gains = Tree(feature, cut, left, value[:-1], depth), value[-1]

    def is_held_back(self, floor: float) -> bool:
        """Return whether the leaf budget allows a split with gain at or below ``floor``."""
        return bool((self._gains[self._deserving()] <= floor).any())

    def lowest_gain(self) -> float:
        """Return a lower bound on the final tree's split gains, or 0 if the leaf limit has not been reached."""
        gains = self._gains[self._deserving()]
        return (
            float(min(gains, default=0.0))
            if len(gains) + 1 == self._rules.max_leaves
            else 0.0
        )

    def result(self) -> Tree:
        """Return the tree in :class:`Growth` node order, so tie-breaking and leaf ids do not depend on partitioning."""
        tree = self._tree
        is_internal = ~self._tree.is_leaf
        level = np.zeros(1, int)
        levels = [level]
        while len(siblings := tree.left[level[is_internal[level]], None] + [0, 1]):
            levels.append(siblings.ravel())
            smaller = tree.value[MASS, siblings].argmin(axis=1)
            level = np.concatenate([siblings[:, 0] + smaller, siblings[:, 1] - smaller])
        order = np.concatenate(levels)
        arrays = (
            tree.feature * is_internal,
            tree.cut,
            order.argsort()[tree.left],
            tree.value,
        )
        self._tree, self._gains = (
            Tree(*(array[..., order] for array in arrays), tree.depth),
            self._gains[order],
        )
        return super().result()


def _next_level(
    blocks: ClusterBlocks,
    trunks: dict[int, Trunk],
    rules: TreeParams,
    contributions: Callable,
) -> None:
    requests = {fit: trunk.request for fit, trunk in trunks.items() if trunk.request}

    def build_histograms(block: Block) -> Iterator[tuple[_Key, np.ndarray]]:
        if request := requests.get(block.fit):
            counter = NodeHistogramCounter(request.starts)
            leaf_ids = request.tree.route(block.bins)
            bins = block.bins[request.features[:, 0]]
            stats = pack_as_complex(*contributions(block)[:2])
            for node in request.nodes.tolist():
                # Unsampled rows contribute zeros. At the root, including them is faster than filtering them out.
                rows = (
                    np.flatnonzero((leaf_ids == node) & (stats.imag > 0))
                    if node
                    else None
                )
                node_data = (
                    (bins.take(rows, axis=1, mode="wrap"), stats.take(rows))
                    if node
                    else (bins, stats)
                )
                yield (block.fit, node), counter.histogram(*node_data)[:, None]

    def find_splits(key: _Key, histogram: np.ndarray) -> tuple[np.ndarray, ...]:
        return find_best_splits(
            accumulate_histograms(histogram.copy(), requests[key[0]].starts),
            None,
            rules,
        )

    n_cells = max(
        len(request.nodes) * request.starts[-1] for request in requests.values()
    )
    splits = blocks.sum(build_histograms, find_splits, n_bytes=16 * int(n_cells))
    for fit, request in requests.items():
        trunks[fit].extend([splits[fit, node] for node in request.nodes.tolist()])


def _grow_branches(
    blocks: ClusterBlocks,
    trunks: dict[int, Trunk],
    contributions: Callable,
    task_rows: int,
    floors: GainFloors,
) -> dict[int, Trunk]:
    """Grow the deferred subtrees, retrying fits whose gain floor was too high.

    The first attempt determines a safe floor, so at most one retry is needed.
    """
    results, pending_floors = {}, {fit: floors.of(fit) for fit in trunks}
    while pending_floors:
        results |= {fit: deepcopy(trunks[fit]) for fit in pending_floors}
        _add_branches(
            blocks,
            {fit: results[fit] for fit in pending_floors},
            contributions,
            task_rows,
            pending_floors,
        )
        retry_fits = [
            fit
            for fit, floor in pending_floors.items()
            if results[fit].is_held_back(floor)
        ]
        pending_floors = {fit: results[fit].lowest_gain() / 2 for fit in retry_fits}
    for fit, trunk in results.items():
        floors.record(fit, trunk.lowest_gain())
    return results


def _add_branches(
    blocks: ClusterBlocks,
    trunks: dict[int, Trunk],
    contributions: Callable,
    task_rows: int,
    floors: dict[int, float],
) -> None:
    """Shuffle rows by deferred node, grow each subtree and attach it to its trunk.

    The root is never deferred, so its key is reused to aggregate the trunk's Hessians.
    """
    widths = blocks.bins.widths
    plans = {
        fit: (trunk.tree, trunk.features, trunk.waiting(floors[fit]))
        for fit, trunk in trunks.items()
    }

    def partition_by_node(block: Block) -> Iterator[tuple[_Key, _Rows | np.ndarray]]:
        if block.fit not in plans:
            return
        (tree, features, deferred), stats = plans[block.fit], np.array(
            contributions(block), float
        )
        leaf_ids = tree.route(block.bins)
        bins = block.bins[features]
        yield (block.fit, 0), _node_sums(tree, leaf_ids, stats[2])
        leaf_ids = leaf_ids * (stats[MASS] > 0)
        stats = _downcast_if_lossless(stats)
        for node in deferred:
            if len(rows := np.flatnonzero(leaf_ids == node)):
                yield (block.fit, node), (
                    bins.take(rows, axis=1, mode="wrap"),
                    stats.take(rows, axis=1, mode="wrap"),
                )

    def reduce_node(key: _Key, parts: list) -> Tree | np.ndarray:
        (_, features, deferred), node = plans[key[0]], key[1]
        return (
            Branch(0, widths[features], deferred[node]).grow(parts).with_gains()
            if node
            else sum(parts)
        )

    loads = {
        (fit, n): tree.value[MASS, n] / task_rows
        for fit, (tree, _, nodes) in plans.items()
        for n in nodes
    }
    results = blocks.regroup(
        partition_by_node, reduce_node, loads | {(fit, 0): 0.0 for fit in plans}
    )
    for fit, (_, _, deferred) in plans.items():
        trunks[fit].graft(
            results[fit, 0], {node: results[fit, node] for node in deferred}
        )


def _select_contributing_rows(block: Block, contributions: Callable) -> _Rows:
    stats = np.array(contributions(block), float)
    rows = np.flatnonzero(stats[MASS] > 0)
    return block.bins.take(rows, axis=1), stats.take(rows, axis=1)


def _node_sums(tree: Tree, leaf_ids: np.ndarray, stat: np.ndarray) -> np.ndarray:
    """Sum a per-row statistic for each node, given each row's leaf id."""
    sums = np.bincount(leaf_ids, stat, len(tree.left)).tolist()
    left_children = tree.left.tolist()
    for node in np.flatnonzero(~tree.is_leaf)[::-1].tolist():
        sums[node] = sums[left_children[node]] + sums[left_children[node] + 1]
    return np.array(sums, float)


def _downcast_if_lossless(values: np.ndarray) -> np.ndarray:
    """Cast the values to float32 if no precision is lost."""
    downcast = values.astype(np.float32)
    return downcast if np.array_equal(downcast, values) else values
