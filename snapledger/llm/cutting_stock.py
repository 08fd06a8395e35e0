"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of item sizes, so the runtime depends on the bin capacity rather than the number of items.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-8
_MAX_PRICING_ITERATIONS = 5000


@dataclass(frozen=True)
class Patterns:
    """Bin packing patterns. Pattern j is used for `uses[j]` bins, each with `counts[i, j]` items of the i-th size."""

    counts: np.ndarray
    uses: np.ndarray


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Patterns:
    """Find an integer solution packing exactly `demand[i]` items of `sizes[i]`. Sizes must be strictly increasing.

    Rounding down the LP relaxation leaves at most one bin's worth of items per size, packed by first-fit decreasing.
    """
    relaxed = solve_relaxation(sizes, demand, capacity)
    remaining = demand.astype(np.int64)
    bin_counts = []
    for pattern, fractional_count in zip(relaxed.counts.T, relaxed.uses):
        in_pattern = pattern > 0
        bin_counts.append(
            min(
                int(fractional_count + 1e-6),
                (remaining[in_pattern] // pattern[in_pattern]).min(),
            )
        )
        remaining = remaining - bin_counts[-1] * pattern
    extra_bins = _first_fit_decreasing(sizes, remaining, capacity)
    all_counts = np.array(bin_counts + [1] * len(extra_bins), np.int64)
    return Patterns(
        np.column_stack([relaxed.counts, *extra_bins])[:, all_counts > 0],
        all_counts[all_counts > 0],
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4
) -> Patterns:
    """Solve the LP relaxation for fractional bin counts that meet demand, within a relative optimality gap of `gap`.

    Uses the revised simplex method, generating candidate columns by solving knapsack problems at the dual prices.
    Every basis is feasible, so if the solver stalls it can still return a valid but suboptimal solution.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inv @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ITERATIONS):
        duals = basis_inv.sum(axis=0)
        columns = solve_knapsacks(sizes, duals, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (columns @ duals).max())
        if bin_counts.sum() <= lower_bound * (1 + gap + _TOLERANCE):
            break
        for _ in columns:
            gains = columns @ duals - 1
            entering = gains.argmax()
            if gains[entering] <= _TOLERANCE:
                break
            direction = basis_inv @ columns[entering]
            candidate_rows = np.flatnonzero(direction > _TOLERANCE)
            leaving = candidate_rows[
                np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
            ]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            duals = duals - gains[entering] * pivot_row
            basis_inv -= np.outer(direction, pivot_row)
            bin_counts[leaving], basis_inv[leaving], basis[:, leaving] = (
                step,
                pivot_row,
                columns[entering],
            )
    return Patterns(basis, bin_counts)


def solve_knapsacks(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Return item counts by size, where row i is the highest-value pattern that includes an item of the i-th size."""
    # best_values[capacity + space] is the maximum value that fits in `space`; the -inf padding excludes oversized items.
    best_values = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity)])
    patterns = np.zeros((capacity, len(sizes)))
    residual_capacities = capacity - sizes
    for space in range(1, capacity):
        candidate_values = best_values[space:].take(residual_capacities) + values
        item = candidate_values.argmax()
        if candidate_values[item] > 0:
            best_values[capacity + space], patterns[space] = (
                candidate_values[item],
                patterns[space - sizes[item]],
            )
            patterns[space, item] += 1
    return patterns[residual_capacities] + np.eye(len(sizes))


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    bins = []
    while demand.any():
        pattern = np.zeros_like(demand)
        remaining_capacity = capacity
        for item in np.flatnonzero(demand)[::-1]:
            pattern[item] = min(demand[item], remaining_capacity // sizes[item])
            remaining_capacity -= pattern[item] * sizes[item]
        demand = demand - pattern
        bins.append(pattern)
    return bins
