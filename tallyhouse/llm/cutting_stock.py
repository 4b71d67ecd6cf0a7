"""A column generation solver for the cutting-stock problem over a histogram of lengths.

A pattern is a multiset of lengths that fits within the capacity. The linear program minimizes the total number of
patterns used, subject to meeting the demand for every length exactly. Its size depends only on the capacity, not on
the number of pieces.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

EPSILON = 1e-7
COLUMNS_PER_PRICING = 16


def plan_patterns(
    demand: np.ndarray, tolerance: float = 0.0005, max_pricing_rounds: int = 200
) -> Counter[Pattern]:
    """Return a usage count for each pattern such that length n is used exactly `demand[n]` times.

    The capacity is the last index of `demand`. The fractional solution is rounded down, and the residual demand
    is packed greedily. See `solve_relaxation` for the other parameters, which affect only the amount of waste.
    """
    plan, residual = Counter(), demand.copy()
    for pattern, usage in solve_relaxation(demand, tolerance, max_pricing_rounds):
        lengths, counts = np.unique(pattern, return_counts=True)
        repeats = min(int(usage + EPSILON), int((residual[lengths] // counts).min()))
        plan[pattern] += repeats
        residual[lengths] -= repeats * counts
    while residual.any():
        pattern = _build_greedy_pattern(residual)
        lengths, counts = np.unique(pattern, return_counts=True)
        repeats = int((residual[lengths] // counts).min())
        plan[pattern] += repeats
        residual[lengths] -= repeats * counts
    return +plan


def solve_relaxation(
    demand: np.ndarray, tolerance: float, max_pricing_rounds: int
) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation by revised simplex with knapsack pricing, and return each pattern's fractional usage.

    Stops when the optimality gap is below one pattern or the relative `tolerance`, or after `max_pricing_rounds`
    rounds.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return []
    basis, basis_inverse = _greedy_basis(demand)
    solution = np.maximum(basis_inverse @ demand[lengths], 0)
    lower_bound = demand[lengths] @ (lengths / capacity)

    for _ in range(max_pricing_rounds):
        dual_prices = basis_inverse.sum(axis=0)
        best_value, patterns = price_patterns(lengths, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / best_value)
        if solution.sum() - lower_bound < max(1, tolerance * lower_bound):
            break
        for pattern in patterns:
            direction = basis_inverse[:, np.searchsorted(lengths, pattern)].sum(axis=1)
            if direction.sum() > 1 + EPSILON:
                basis[_pivot_basis(basis_inverse, solution, direction)] = pattern
    return [
        (pattern, usage)
        for pattern, usage in zip(basis, solution.tolist())
        if usage > EPSILON
    ]


def price_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Solve the unbounded knapsack pricing problem and return the optimal value and several high-value patterns."""
    values = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int64)
    num_feasible = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(lengths[0], capacity + 1):
        candidate_values = (
            dual_prices[: num_feasible[space]]
            + values[space - lengths[: num_feasible[space]]]
        )
        best_idx = candidate_values.argmax()
        if candidate_values[best_idx] > 0:
            values[space], last_length[space] = (
                candidate_values[best_idx],
                lengths[best_idx],
            )

    patterns = {}
    for first_length in lengths[
        np.argsort(-(dual_prices + values[capacity - lengths]), kind="stable")
    ].tolist():
        pattern = [first_length]
        space = capacity - first_length
        while last_length[space]:
            pattern.append(int(last_length[space]))
            space -= pattern[-1]
        patterns[tuple(sorted(pattern, reverse=True))] = None
        if len(patterns) == COLUMNS_PER_PRICING:
            break
    return values[capacity], list(patterns)


def _pivot_basis(
    basis_inverse: np.ndarray, solution: np.ndarray, direction: np.ndarray
) -> int:
    """Pivot the entering column into the basis in place and return the row index of the leaving variable."""
    eligible_rows = np.flatnonzero(direction > EPSILON)
    ratios = solution[eligible_rows] / direction[eligible_rows]
    tied_rows = eligible_rows[ratios <= ratios.min() + EPSILON]
    row = tied_rows[direction[tied_rows].argmax()]
    pivot_row = basis_inverse[row] / direction[row]
    step_size = solution[row] / direction[row]
    nonzero_rows = np.flatnonzero(np.abs(direction) > EPSILON**2)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    solution[:] = np.maximum(solution - step_size * direction, 0)
    basis_inverse[row], solution[row] = pivot_row, step_size
    return row


def _greedy_basis(demand: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Return an initial feasible basis and the inverse of its matrix.

    Each pattern exhausts one length that no later pattern uses, so the matrix is triangular and can be inverted by
    substitution.
    """
    residual = demand.astype(float)
    is_active = demand > 0
    basis = []
    exhausted_lengths = []
    while is_active.any():
        basis.append(
            _build_greedy_pattern(np.where(is_active, np.maximum(residual, 1), 0))
        )
        lengths, counts = np.unique(basis[-1], return_counts=True)
        limiting_idx = (residual[lengths] / counts).argmin()
        residual[lengths] -= (
            counts * residual[lengths[limiting_idx]] / counts[limiting_idx]
        )
        exhausted_lengths.append(lengths[limiting_idx])
        is_active[exhausted_lengths[-1]] = False

    inverse_by_length = np.zeros((len(demand), len(basis)))
    for i, length in reversed(list(enumerate(exhausted_lengths))):
        inverse_by_length[length] = -inverse_by_length[list(basis[i])].sum(axis=0)
        inverse_by_length[length, i] = 1
        inverse_by_length[length] /= basis[i].count(length)
    return basis, inverse_by_length[demand > 0].T.copy()


def _build_greedy_pattern(demand: np.ndarray) -> Pattern:
    """Build a pattern longest piece first, preferring a pair that fills the rest exactly when no single piece does."""
    demand, space, pattern = demand.copy(), len(demand) - 1, []
    while len(feasible := np.flatnonzero(demand[: space + 1] >= 1)):
        length = feasible[-1]
        if pattern and length < space:
            pair_counts = np.minimum(
                demand[feasible], demand[space - feasible] - (2 * feasible == space)
            )
            length = (
                feasible[pair_counts.argmax()] if pair_counts.max() >= 1 else length
            )
        pattern.append(int(length))
        demand[length] -= 1
        space -= length
    return tuple(sorted(pattern, reverse=True))
