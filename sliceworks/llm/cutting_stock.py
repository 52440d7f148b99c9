"""Cutting-stock solver that packs a length histogram into few sequences (Gilmore and Gomory, 1961).

A pattern gives the number of items from each length bucket that share one sequence. Runtime depends on the
sequence length and the number of buckets, not on the number of documents.
"""

from __future__ import annotations

import numpy as np

# Stop once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 400
_PIVOTS_PER_PRICING = 64
_EPSILON = 1e-7


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ascending lengths into at most ``max_buckets`` buckets and return their widths and item counts.

    Each item takes up the longest length in its bucket, so each step merges the bucket that wastes the least
    space by joining the next one.
    """
    widths, demand = lengths.copy(), counts.copy()
    while len(widths) > max_buckets:
        merge_idx = (demand[:-1] * np.diff(widths)).argmin()
        demand[merge_idx + 1] += demand[merge_idx]
        widths = np.delete(widths, merge_idx)
        demand = np.delete(demand, merge_idx)
    return widths, demand


def cutting_plan(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, count)`` pairs that provide exactly one slot for every item.

    The fractional solution is rounded down, then up where enough items remain. The residual demand, which
    needs fewer sequences than there are buckets, is packed longest first.
    """
    patterns, uses = solve_lp_relaxation(widths, demand, capacity)
    remaining, plan = demand.copy(), []

    def add_pattern(pattern: np.ndarray, max_uses: float) -> None:
        n_uses = int(
            min(max_uses, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if n_uses:
            remaining[:] -= n_uses * pattern
            plan.append((pattern, n_uses))

    for pattern, n_uses in zip(patterns, uses):
        add_pattern(pattern, n_uses)
    for pattern in patterns[np.argsort(-(uses % 1), kind="stable")]:
        if pattern @ widths >= (demand @ widths) / uses.sum():
            add_pattern(pattern, 1)
    while remaining.any():
        add_pattern(_fill_longest_first(widths, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation using the revised simplex method with column generation.

    Returns the patterns, one per row, and their fractional use counts. Every intermediate basis is feasible.
    """
    basis, uses = _greedy_basis(widths, demand, capacity)
    inverse = _invert_matrix(basis.T)
    lower_bound = max((demand @ widths) / capacity, 1)
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = inverse.sum(axis=0)
        columns = _find_best_patterns(widths, dual_prices, capacity).astype(float)
        lower_bound = max(lower_bound, uses.sum() / (columns @ dual_prices).max())
        if uses.sum() <= max(lower_bound * (1 + _OPTIMALITY_GAP), np.ceil(lower_bound)):
            break
        norms = np.linalg.norm(columns, axis=1)
        for _ in range(_PIVOTS_PER_PRICING):
            gains = (columns @ inverse.sum(axis=0) - 1) / norms
            if gains.max() <= _EPSILON:
                break
            _pivot(basis, inverse, uses, columns[gains.argmax()])
    return basis, uses


def _greedy_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis. Each pattern exhausts one bucket, so the patterns are linearly independent."""
    # Perturb the demand so that the simplex method doesn't stall on degenerate pivots.
    remaining = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
    basis = np.zeros((len(demand), len(demand)), np.int64)
    uses = np.zeros(len(demand))
    is_active = np.ones(len(demand), bool)
    for row in range(len(demand)):
        basis[row] = _fill_longest_first(
            widths, np.maximum(remaining.astype(np.int64), 1) * is_active, capacity
        )
        ratios = np.divide(
            remaining,
            basis[row],
            out=np.full(len(remaining), np.inf),
            where=basis[row] > 0,
        )
        uses[row], is_active[ratios.argmin()] = ratios.min(), False
        remaining = np.maximum(remaining - uses[row] * basis[row], 0)
    return basis, uses


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix safely after a fork, such as the one PySpark uses to launch its JVM.

    Forking stops the OpenBLAS thread pool, and version 0.3.30 deadlocks if an inversion has to restart it. As a
    workaround, first run a matrix multiplication large enough to restart the pool.
    """
    np.matmul(np.eye(256), np.eye(256))
    return np.linalg.inv(matrix)


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, uses: np.ndarray, entering: np.ndarray
) -> None:
    direction = inverse @ entering
    ratios = np.divide(
        uses, direction, out=np.full(len(uses), np.inf), where=direction > _EPSILON
    )
    leaving = ratios.argmin()
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    np.maximum(uses - ratios[leaving] * direction, 0, out=uses)
    basis[leaving], inverse[leaving], uses[leaving] = (
        entering,
        pivot_row,
        ratios[leaving],
    )


def _find_best_patterns(
    widths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each bucket by solving an unbounded knapsack for all capacities."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item, (width, price) in enumerate(zip(widths.tolist(), dual_prices.tolist())):
        # Binary splitting: adding 1, 2, 4, ... copies at a time covers any item count.
        while width <= capacity and price > best_value[width]:
            candidate_value = best_value[:-width] + price
            last_added[width:][candidate_value > best_value[width:]] = item
            np.maximum(best_value[width:], candidate_value, out=best_value[width:])
            width, price = 2 * width, 2 * price
    patterns = np.eye(len(widths), dtype=np.int64)
    free_capacity = capacity - widths
    while len(active_rows := np.flatnonzero(last_added[free_capacity] >= 0)):
        items = last_added[free_capacity[active_rows]]
        patterns[active_rows, items] += 1
        free_capacity[active_rows] -= widths[items]
    return patterns


def _fill_longest_first(
    widths: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for item in np.flatnonzero(remaining)[::-1]:
        pattern[item] = min(remaining[item], free_capacity // widths[item])
        free_capacity -= pattern[item] * widths[item]
    return pattern
