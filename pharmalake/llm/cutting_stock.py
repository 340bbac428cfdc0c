"""Solve the cutting-stock problem over a size histogram using Gilmore-Gomory column generation.

A pattern gives the number of items of each size in one bin. The linear program (LP) minimizes the number of bins
needed to meet the demand, and a knapsack subproblem over its dual prices generates improving patterns. Index `i`
of a demand or pattern vector refers to size `i + 1`, and the bin capacity equals the largest size, so the cost
depends on the capacity rather than the number of items.
"""

import numpy as np

EPSILON = 1e-9


def find_best_patterns(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern containing each size, using dynamic programming over remaining capacity."""
    capacity = len(prices)
    best_values = np.zeros(capacity)
    best_patterns = np.zeros((capacity, capacity))
    for space in range(1, capacity):
        candidate_values = prices[:space] + best_values[space - 1 :: -1]
        item = candidate_values.argmax()
        best_values[space], best_patterns[space] = (
            candidate_values[item],
            best_patterns[space - 1 - item],
        )
        best_patterns[space, item] += prices[item] > 0
    return best_patterns[::-1] + np.eye(capacity)


def _build_greedy_pattern(supply: np.ndarray) -> np.ndarray:
    """Build a pattern by greedily taking the largest items that fit, limited by `supply`."""
    pattern = np.zeros(len(supply), np.int64)
    free_space = len(supply)
    for item in np.flatnonzero(supply)[::-1].tolist():
        if item < free_space:
            pattern[item] = min(supply[item], free_space // (item + 1))
            free_space -= int(pattern[item]) * (item + 1)
    return pattern


def _build_initial_basis(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an initial basis of greedy patterns and their fractional bin counts.

    Each pattern is used until one of its sizes is exhausted, giving one linearly independent pattern per size.
    """
    patterns = []
    bin_counts = []
    remaining = demand.copy()
    while remaining.any():
        pattern = _build_greedy_pattern(len(remaining) * (remaining > 0))
        items = np.flatnonzero(pattern)
        ratios = remaining[items] / pattern[items]
        remaining[items] = (ratios - ratios.min()) * pattern[items]
        patterns.append(pattern)
        bin_counts.append(ratios.min())
    return np.array(patterns, float).reshape(-1, len(demand)), np.array(bin_counts)


def _invert_initial_basis(basis: np.ndarray) -> np.ndarray:
    """Invert the initial basis (one row per size) by substitution, in the order the sizes were exhausted.

    Avoid `np.linalg.inv`: OpenBLAS can deadlock in it after the process forks, which happens when Spark starts.
    """
    inverse = np.zeros(basis.shape)
    for col, row in enumerate(
        np.argsort([np.flatnonzero(counts)[-1] for counts in basis])
    ):
        prev_cols = np.flatnonzero(basis[row, :col])
        inverse[col, row] = 1
        inverse[col] = (
            inverse[col] - basis[row, prev_cols] @ inverse[prev_cols]
        ) / basis[row, col]
    return inverse


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand, using the revised simplex method.

    Stops once the dual bound proves that the total bin count is within the relative optimality `gap`.
    """
    capacity = len(demand)
    active_items = np.flatnonzero(demand)
    # Perturb the demand to avoid degenerate ties, which could make the simplex method cycle.
    demand = demand + (demand > 0) * np.random.default_rng(0).uniform(
        1e-4, 1e-3, capacity
    ) * max(1, demand.max() / 1e6)
    basis, bin_counts = _build_initial_basis(demand)
    inverse = _invert_initial_basis(basis[:, active_items].T)
    lower_bound = demand @ np.arange(1, capacity + 1) / capacity
    prices = np.zeros(capacity)

    while bin_counts.sum() > lower_bound * (1 + gap):
        duals = inverse.sum(axis=0)
        prices[active_items] = np.maximum(duals, 0)
        candidates = find_best_patterns(prices)[active_items]
        columns = candidates[:, active_items]
        lower_bound = max(lower_bound, demand @ prices / (candidates @ prices).max())
        while (
            values := columns @ duals
        ).max() > 1 + gap / 2 and bin_counts.sum() > lower_bound * (1 + gap):
            entering = values.argmax()
            nonzero = np.flatnonzero(columns[entering])
            direction = inverse[:, nonzero] @ columns[entering, nonzero]
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(bin_counts), np.inf),
                where=direction > EPSILON,
            )
            leaving = ratios.argmin()
            pivot_row = inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > EPSILON)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            duals -= (values[entering] - 1) * pivot_row
            inverse[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                ratios[leaving],
                candidates[entering],
            )
    return basis.astype(np.int64), bin_counts


def plan_bins(demand: np.ndarray, gap: float = 5e-4) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts that meet the demand exactly.

    The LP solution is rounded down. The remainder, less than one bin per pattern, is packed greedily, largest first.
    """
    plan, remaining = [], demand.astype(np.int64)

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        items = np.flatnonzero(pattern)
        count = int(min(max_bins, *(remaining[items] // pattern[items])))
        if count:
            plan.append((pattern, count))
            remaining[items] -= count * pattern[items]

    for pattern, bin_count in zip(*solve_lp_relaxation(demand, gap)):
        allocate_bins(pattern, bin_count)
    while remaining.any():
        allocate_bins(_build_greedy_pattern(remaining), np.inf)
    return plan
