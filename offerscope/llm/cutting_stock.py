"""Solve the cutting-stock problem on a length histogram by column generation.

Follows Gilmore and Gomory (1961). A pattern specifies how many items of each length are packed into
one sequence. The linear program (LP) chooses how often to use each pattern. Its dual prices are the
item values in a knapsack subproblem, which generates new patterns. The cost depends only on the
capacity, not on the number of items.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np

from offerscope.llm.batches import lengths_to_offsets, concat_ranges

# The item lengths in one sequence, in descending order.
Pattern = tuple[int, ...]

# Column generation stops within this relative gap of the lower bound.
TOLERANCE = 1e-3

_EPSILON = 1e-7
_PRICING_PASSES = 30
_PRICING_SLACK = 0.05
_MAX_NEWTON_STEPS = 200
_CENTRING = 0.15
_UNMET_DEMAND_TOLERANCE = 0.5


def plan_patterns(demand: np.ndarray) -> Counter[Pattern]:
    """Return pattern counts that pack exactly ``demand[n]`` items of each length ``n``.

    The capacity is the last index of ``demand``. The LP solution is rounded down, then patterns are
    rounded up where the remaining demand allows. First-fit decreasing packs the few items left.
    """
    remaining = demand.astype(np.int64)
    plan: Counter[Pattern] = Counter()
    solution = solve_relaxation(demand)
    # Add a margin because the interior-point method stops just short of integer values.
    rounded_down = [(pattern, int(usage + 0.01)) for pattern, usage in solution.items()]
    increments = [
        (pattern, 1) for pattern in sorted(solution, key=lambda p: -(solution[p] % 1))
    ]
    for pattern, target_usage in rounded_down + increments:
        lengths, item_counts = np.unique(pattern, return_counts=True)
        usage = min(target_usage, int((remaining[lengths] // item_counts).min()))
        remaining[lengths] -= usage * item_counts
        plan[pattern] += usage
    return plan + first_fit_decreasing(remaining)


def solve_relaxation(
    demand: np.ndarray, tolerance: float = TOLERANCE
) -> dict[Pattern, float]:
    """Return fractional pattern counts that meet the demand with the fewest sequences.

    The initial columns are the single-length patterns and those from first-fit decreasing.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    if not len(lengths):
        return {}
    row_by_length = np.cumsum(demand > 0) - 1
    # The initial prices assume zero waste, so each length is worth its fraction of the capacity.
    values = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    patterns = {(length,) * (capacity // length) for length in lengths.tolist()}
    patterns.update(first_fit_decreasing(demand))
    lower_bound = values @ demand
    objective = math.inf
    rng = np.random.default_rng(0)
    for _ in range(_PRICING_PASSES):
        best_values = _solve_knapsack(values)
        lower_bound = max(lower_bound, values @ demand / max(best_values[-1], _EPSILON))
        if objective <= math.ceil(lower_bound - _EPSILON) * (1 + tolerance):
            break
        patterns.update(_generate_candidate_patterns(values, best_values, demand, rng))
        columns = sorted(patterns)
        master = _RestrictedMasterProblem(
            [row_by_length[list(pattern)] for pattern in columns], len(lengths)
        )
        usage, prices = master.solve(demand[lengths], tolerance / 5)
        values[lengths], objective = np.maximum(prices, 0), usage.sum()
    return dict(zip(columns, usage.tolist()))


class _RestrictedMasterProblem:
    """The LP over the current patterns, as a sparse matrix of item counts by length and pattern."""

    def __init__(self, patterns: list[np.ndarray], num_lengths: int) -> None:
        pattern_ids = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        flat_indices = pattern_ids * num_lengths + np.concatenate(patterns)
        flat_indices, self.pieces = np.unique(flat_indices, return_counts=True)
        self.columns, self.rows = np.divmod(flat_indices, num_lengths)
        self.lengths, column_sizes = num_lengths, np.bincount(self.columns)
        # Indices of all pairs of nonzero entries within each column.
        self.left = np.repeat(np.arange(len(self.rows)), column_sizes[self.columns])
        self.right = concat_ranges(
            lengths_to_offsets(column_sizes)[self.columns], column_sizes[self.columns]
        )

    def placed(self, usage: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.pieces * usage[self.columns])

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.pieces * prices[self.rows])

    def solve(self, demand: np.ndarray, gap: float) -> tuple[np.ndarray, np.ndarray]:
        """Return pattern usage and dual prices within a relative duality gap of ``gap``.

        Uses a primal-dual interior-point method, whose dual prices are stable, whereas those at
        simplex vertices oscillate between extremes. This cuts the number of pricing passes from
        hundreds to a few.
        """
        usage = np.full(self.columns[-1] + 1, float(demand.max()))
        slack = np.ones(len(usage))
        prices = np.zeros(self.lengths)
        flat_indices = self.rows[self.left] * self.lengths + self.rows[self.right]
        products = self.pieces[self.left] * self.pieces[self.right]
        for _ in range(_MAX_NEWTON_STEPS):
            primal_residual = demand - self.placed(usage)
            dual_residual = 1 - self.worth(prices) - slack
            is_feasible = np.abs(primal_residual).sum() <= max(
                _UNMET_DEMAND_TOLERANCE, _EPSILON * demand.sum()
            )
            if is_feasible and usage @ slack <= gap * usage.sum():
                break
            scaling = usage / slack
            normal_matrix = np.bincount(
                flat_indices, products * scaling[self.columns[self.left]]
            )
            normal_matrix = normal_matrix.reshape(self.lengths, self.lengths)
            normal_matrix[np.diag_indices(self.lengths)] *= 1 + 1e-12
            base_step = (
                _CENTRING * (usage @ slack) / len(usage) / slack
                - usage
                - scaling * dual_residual
            )
            price_step = np.linalg.solve(
                normal_matrix, primal_residual - self.placed(base_step)
            )
            usage_step = base_step + scaling * self.worth(price_step)
            slack_step = dual_residual - self.worth(price_step)
            usage = usage + _compute_step_size(usage, usage_step) * usage_step
            step_size = _compute_step_size(slack, slack_step)
            slack = slack + step_size * slack_step
            prices = prices + step_size * price_step
        return usage, prices


def _compute_step_size(values: np.ndarray, direction: np.ndarray) -> float:
    """Return a step size of at most 1 that keeps all values strictly positive."""
    return 1 / max(1.0, (-direction / values).max() / 0.95)


def _solve_knapsack(values: np.ndarray) -> np.ndarray:
    """Return the optimal value of the unbounded knapsack problem for every capacity."""
    best_values = np.zeros(len(values))
    for capacity in range(1, len(values)):
        best_values[capacity] = (
            values[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        ).max()
    return best_values


def _generate_candidate_patterns(
    values: np.ndarray,
    best_values: np.ndarray,
    demand: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[Pattern]:
    """Yield the best pattern, then a near-optimal one for each length that may improve the LP.

    Exactly optimal patterns would all rely on the same few lengths, whose demand is soon exhausted.
    Near ties are therefore broken by seeded random noise that favours high-demand lengths.
    """
    capacity = len(values) - 1
    log_demand = np.log(demand + _EPSILON)

    def complete_pattern(lengths: list[int], noise_scale: float) -> Pattern:
        while free_space := capacity - sum(lengths):
            scores = values[1 : free_space + 1] + best_values[free_space - 1 :: -1]
            noise = log_demand[1 : free_space + 1] + rng.gumbel(size=free_space)
            lengths.append(int((scores + noise_scale * noise).argmax()) + 1)
        # Lengths with zero demand represent padding.
        return tuple(
            sorted((length for length in lengths if demand[length]), reverse=True)
        )

    best_by_length = np.where(demand > 0, values + best_values[::-1], -1)
    yield complete_pattern([int(best_by_length.argmax())], 0)
    for first_length in np.flatnonzero(best_by_length > 1 - _EPSILON).tolist():
        yield complete_pattern(
            [first_length],
            _PRICING_SLACK * max(best_by_length[first_length] - 1, _EPSILON),
        )


def first_fit_decreasing(demand: np.ndarray) -> Counter[Pattern]:
    """Greedily pack the longest items that fit, repeating each pattern while demand allows."""
    remaining = {
        length: int(demand[length]) for length in np.flatnonzero(demand)[::-1].tolist()
    }
    plan: Counter[Pattern] = Counter()
    while remaining:
        free_space, item_counts = len(demand) - 1, Counter()
        for length, count in remaining.items():
            if length <= free_space:
                item_counts[length] = min(count, free_space // length)
                free_space -= length * item_counts[length]
        usage = min(remaining[length] // count for length, count in item_counts.items())
        plan[tuple(item_counts.elements())] += usage
        for length, count in item_counts.items():
            remaining[length] -= usage * count
            if not remaining[length]:
                del remaining[length]
    return plan
