"""Column generation solver for the cutting-stock linear program over a histogram of lengths.

See Gilmore and Gomory, "A linear programming approach to the cutting-stock problem" (1961). The
program has one constraint per distinct length, so it scales with the capacity, not the corpus size.
A pattern is a vector of the number of pieces of each length packed into one sequence.
"""

from collections import deque

import numpy as np

TOLERANCE = 1e-4
MAX_COLUMNS = 3000

_EPSILON = 1e-9
_MAX_STALLED_ITERATIONS = 200


def plan_patterns(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = TOLERANCE,
    max_columns: int = MAX_COLUMNS,
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, repeats) pairs that exactly meet ``demand`` for the ascending ``lengths``.

    The fractional solution is rounded down, and the few remaining pieces are packed longest first.
    Early stopping via ``tolerance`` or ``max_columns`` may add padding but never drops a piece.
    """
    basis, usage = solve_relaxation(lengths, demand, capacity, tolerance, max_columns)
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_repeats: float) -> None:
        nonzero = pattern > 0
        if repeats := int(
            min(max_repeats, (remaining[nonzero] // pattern[nonzero]).min())
        ):
            plan.append((pattern, repeats))
            remaining[nonzero] -= repeats * pattern[nonzero]

    for pattern, fractional_repeats in zip(basis, usage, strict=True):
        add_pattern(pattern, fractional_repeats + 1e-6)
    while remaining.any():
        add_pattern(_longest_first(lengths, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float,
    max_columns: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Each iteration solves a knapsack pricing problem with the current duals and pivots the best
    pattern into the basis. It stops when the gap to a proven lower bound, or the improvement over
    the last 200 columns, falls below the relative ``tolerance`` or below one sequence.

    Returns the basis (one pattern per row) and the fractional usage of each pattern.
    """
    basis, usage = _greedy_basis(lengths, demand, capacity)
    inverse = np.linalg.inv(basis.T)
    lower_bound = (lengths / capacity) @ demand
    abs_tol = max(tolerance * lower_bound, 1)
    objectives = deque([np.inf], _MAX_STALLED_ITERATIONS)
    for _ in range(max_columns):
        objectives.append(usage.sum())
        if min(objectives[-1] - lower_bound, objectives[0] - objectives[-1]) < abs_tol:
            break
        prices = inverse.sum(axis=0)
        pattern = most_valuable_pattern(lengths, prices, capacity)
        value = prices @ pattern
        if value <= 1 + _EPSILON:
            break
        lower_bound = max(lower_bound, usage.sum() / value)

        nonzero = np.flatnonzero(pattern)
        direction = inverse[:, nonzero] @ pattern[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[
            np.argmin((usage[candidates] + _EPSILON) / direction[candidates])
        ]
        step = usage[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**1.5)
        inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        usage = np.maximum(usage - step * direction, 0)
        basis[leaving], usage[leaving], inverse[leaving] = pattern, step, pivot_row
    return basis, usage


def most_valuable_pattern(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-priced pattern by solving an unbounded knapsack with dynamic programming."""
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        values = price_by_length[free_space:0:-1] + best_value[:free_space]
        remainder = values.argmax()
        best_value[free_space], last_length[free_space] = (
            values[remainder],
            free_space - remainder,
        )

    counts = np.zeros(capacity + 1, np.int64)
    free_space = capacity
    while free_space:
        # Zero-priced lengths represent padding.
        counts[last_length[free_space]] += price_by_length[last_length[free_space]] > 0
        free_space -= last_length[free_space]
    return counts[lengths]


def _greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis, triangular because each pattern exhausts one length."""
    basis = np.zeros((len(lengths), len(lengths)), np.int64)
    usage = np.zeros(len(lengths))
    remaining = demand.astype(float)
    supply = np.full(len(lengths), capacity)
    for row in range(len(lengths)):
        basis[row] = _longest_first(lengths, supply, capacity)
        nonzero = np.flatnonzero(basis[row])
        exhausted = nonzero[np.argmin(remaining[nonzero] / basis[row, nonzero])]
        usage[row] = remaining[exhausted] / basis[row, exhausted]
        remaining, supply[exhausted] = (
            np.maximum(remaining - usage[row] * basis[row], 0),
            0,
        )
    return basis, usage


def _longest_first(
    lengths: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily pack one sequence, always choosing the longest piece in ``supply`` that fits."""
    pattern = np.zeros(len(lengths), np.int64)
    free_space = capacity
    while (
        candidates := np.flatnonzero((lengths <= free_space) & (supply > pattern))
    ).size:
        longest = candidates[-1]
        pattern[longest] = min(supply[longest], free_space // lengths[longest])
        free_space -= pattern[longest] * lengths[longest]
    return pattern
