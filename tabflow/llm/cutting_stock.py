"""Solve the cutting-stock problem on a size histogram by column generation (Gilmore and Gomory 1961).

A *pattern* gives the number of chunks of each size in one sequence. The linear program chooses how often
to use each pattern so that all chunks fit into the fewest sequences. The LP's size depends only on the
number of distinct sizes, not on the number of chunks.
"""

from collections import Counter

import numpy as np

# Column generation stops within this relative optimality gap, or within half a sequence of the optimum.
GAP = 1e-4
# Iteration limit, since convergence slows near the optimum. Reaching it adds padding but never drops a chunk.
MAX_ROUNDS = 50
# Number of recent rounds whose patterns stay in the simplex column pool.
_POOL_ROUNDS = 4
# Maximum rounds of splitting high-padding sizes. Reaching this limit also leaves some extra padding.
_CUT_ROUNDS = 12
_EPSILON = 1e-7


def quantize_lengths(capacity: int, length_bits: int) -> np.ndarray:
    """Round each length from 0 to ``capacity`` up to ``length_bits`` significant bits."""
    steps = np.array(
        [
            1 << max((length - 1).bit_length() - length_bits, 0)
            for length in range(capacity + 1)
        ]
    )
    return np.minimum(-(-np.arange(capacity + 1) // steps) * steps, capacity)


def plan_cuts(
    histogram: dict[int, int], quantized: np.ndarray, max_padding: float
) -> dict[int, list[int]]:
    """Plan how to split each length to keep the padding fraction approximately within ``max_padding``.

    Unsplit chunks can pack poorly: a 2,048-token sequence fits only one 1,100-token chunk. The LP's dual
    prices identify sizes that consume more capacity than they fill. The worst are shortened until one more fits
    per sequence, and the remainders fill gaps. ``quantized`` is the output of :func:`quantize_lengths`.
    """
    capacity = len(quantized) - 1
    splits = {length: [length] for length in histogram}

    def split_part(part: int) -> list[int]:
        max_size = capacity // (capacity // quantized[part] + 1)
        head = int(quantized[quantized <= max_size].max())
        return [head, part - head]

    for _ in range(_CUT_ROUNDS if histogram else 0):
        demand = Counter()
        for length, count in histogram.items():
            for part in splits[length]:
                demand[quantized[part]] += count
        to_split = _find_high_padding_sizes(
            *np.transpose(sorted(demand.items())), capacity, max_padding
        )
        if not to_split:
            break
        for length, parts in splits.items():
            splits[length] = [
                subpart
                for part in parts
                for subpart in (
                    split_part(part) if quantized[part] in to_split else [part]
                )
            ]
    return splits


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, count) pairs that exactly satisfy the ``demand`` for each size.

    The LP solution is rounded down. The remainder, less than one sequence per size, is packed
    with first-fit decreasing. ``sizes`` must be sorted in ascending order.
    """
    patterns, amounts = solve_relaxation(sizes, demand, capacity)
    plan, remaining = [], demand.copy()

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        in_pattern = pattern > 0
        count = min(
            max_count, int((remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if count:
            plan.append((pattern, count))
            remaining[in_pattern] -= count * pattern[in_pattern]

    for pattern, amount in zip(patterns, amounts):
        apply_pattern(pattern, int(amount + _EPSILON))
    while remaining.any():
        apply_pattern(_first_fit(sizes, remaining, capacity), int(remaining.max()))
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the basis patterns (one per row) and their fractional counts.

    Each round computes dual prices from the basis, solves the knapsack pricing subproblem, and uses
    the revised simplex method to pivot in patterns with negative reduced cost.
    """
    # Perturb the demand to prevent the simplex method from cycling among degenerate bases.
    perturbed = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    basis = _build_initial_basis(sizes, perturbed, capacity)
    lower_bound = perturbed @ sizes / capacity
    columns = basis
    inverse = _refine_inverse(basis)
    for _ in range(MAX_ROUNDS):
        amounts = (inverse @ perturbed).clip(min=0)
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, amounts.sum() / (candidates @ prices).max())
        if amounts.sum() - lower_bound <= max(GAP * lower_bound, 0.5):
            break
        columns = np.concatenate([candidates, columns])[: _POOL_ROUNDS * len(sizes)]
        _pivot_columns(columns, basis, inverse, amounts)
        inverse = _refine_inverse(basis, inverse)
    return basis.astype(np.int64), (inverse @ demand).clip(min=0)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the highest-value pattern whose largest chunk has that size.

    Solves an unbounded knapsack by dynamic programming over the remaining capacity, one size at a time.
    """
    best_value = np.zeros(capacity + 1)
    patterns = np.eye(len(sizes))
    # Indexed by (largest allowed size, capacity): a size index in the optimal packing, or -1 if it is empty.
    backpointers = np.full((len(sizes), capacity + 1), -1, np.int32)
    for size_idx, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        backpointers[size_idx] = backpointers[max(size_idx - 1, 0)]
        # Binary decomposition: adding 1, 2, 4, ... copies at a time covers every possible count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            backpointers[size_idx, size:][
                candidate_value > best_value[size:]
            ] = size_idx
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    active = np.arange(len(sizes))
    free_space = capacity - sizes
    while len(active := active[backpointers[active, free_space[active]] >= 0]):
        added = backpointers[active, free_space[active]]
        patterns[active, added] += 1
        free_space[active] -= sizes[added]
    return patterns


def _find_high_padding_sizes(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, max_padding: float
) -> set[int]:
    """Return the fewest sizes causing half of the padding, or none if it is within ``max_padding`` or one sequence."""
    min_sequences = sizes @ demand / capacity
    max_sequences = max(min_sequences / (1 - max_padding), min_sequences + 1)
    if (
        _refine_inverse(_build_initial_basis(sizes, demand.astype(float), capacity))
        @ demand
    ).sum() <= max_sequences:
        return set()
    patterns, amounts = solve_relaxation(sizes, demand, capacity)
    if amounts.sum() <= max_sequences:
        return set()
    prices = _refine_inverse(patterns).sum(axis=0)
    padding = (demand * (prices * capacity - sizes)).clip(min=0)
    order = np.argsort(-padding, kind="stable")
    return set(
        sizes[
            order[: 1 + np.searchsorted(padding[order].cumsum(), padding.sum() / 2)]
        ].tolist()
    ) - {1}


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a greedy basis. Using each pattern fractionally until it exhausts a size ensures linear independence."""
    remaining, basis = demand.copy(), []
    for _ in sizes:
        pattern = _first_fit(sizes, np.where(remaining > 0, capacity, 0), capacity)
        support = np.flatnonzero(pattern)
        ratios = remaining[support] / pattern[support]
        remaining[support] = (
            remaining[support] - ratios.min() * pattern[support]
        ).clip(min=1e-12)
        remaining[support[ratios.argmin()]] = 0
        basis.append(pattern)
    return np.array(basis, float)


def _refine_inverse(
    basis: np.ndarray, estimate: np.ndarray | None = None
) -> np.ndarray:
    """Compute the inverse of ``basis.T`` by refining ``estimate`` with one Newton step.

    Avoids LU factorization, which can deadlock in OpenBLAS 0.3.30 after a fork. Starting Spark forks the process.
    """
    estimate = np.linalg.pinv(basis.T) if estimate is None else estimate
    return estimate + estimate @ (np.eye(len(basis)) - basis.T @ estimate)


def _pivot_columns(
    columns: np.ndarray, basis: np.ndarray, inverse: np.ndarray, amounts: np.ndarray
) -> None:
    """Pivot in place while any column has a negative reduced cost."""
    for _ in range(len(columns)):
        column_values = columns @ inverse.sum(axis=0)
        if column_values.max() <= 1 + _EPSILON:
            return
        entering = columns[column_values.argmax()]
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            (amounts[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step = amounts[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
        amounts -= step * direction
        basis[leaving], inverse[leaving], amounts[leaving] = entering, pivot_row, step


def _first_fit(sizes: np.ndarray, demand: np.ndarray, free_space: int) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for size_idx in np.flatnonzero(demand)[::-1]:
        if sizes[size_idx] <= free_space:
            pattern[size_idx] = min(demand[size_idx], free_space // sizes[size_idx])
            free_space -= pattern[size_idx] * sizes[size_idx]
    return pattern
