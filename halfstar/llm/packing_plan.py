"""Bin-pack a length histogram into sequences using the configuration linear program (LP).

A configuration is a list of lengths that fit into one sequence. The LP (Gilmore and Gomory, 1961) minimizes the
fractional number of sequences whose configurations cover the histogram. It is solved with multiplicative
weights (Young, 2001): each length has a price that decays as its demand is covered, and each step adds a small
amount of the best configuration found by a knapsack over those prices. Runtime is bounded by the sequence
capacity, regardless of the number of documents.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]


class SolverSettings(NamedTuple):
    """Parameters for the multiplicative weights solver.

    An iteration covers at most a ``step`` fraction of a length's demand, or one piece if that is more. Covering
    the full demand multiplies the price by ``exp(-rate)``. A configuration is accepted if its value is within
    a relative ``tolerance`` of the best.
    """

    rate: float
    step: float
    tolerance: float


# Low decay rates keep prices nearly proportional to length and fill sequences completely. High rates are needed when
# some lengths are much harder to place than their size suggests.
SOLVER_PRESETS = (
    SolverSettings(0.001, 0.25, 0.0004),
    SolverSettings(0.05, 0.1, 0.01),
    SolverSettings(1, 0.05, 0.05),
    SolverSettings(16, 0.01, 0.1),
)
# Skip the remaining presets once a plan is within this relative gap of the lower bound.
GAP_TOLERANCE = 5e-4


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the optimal unbounded knapsack value for every capacity up to ``len(prices) - 1``."""
    best_values = np.zeros(len(prices))
    for length in np.flatnonzero(prices).tolist():
        size, value = length, prices[length]
        # Skip lengths dominated by shorter ones; try the rest in multiples of 1, 2, 4, ...
        while size < len(best_values) and value > best_values[size]:
            np.maximum(
                best_values[size:], best_values[:-size] + value, out=best_values[size:]
            )
            size, value = 2 * size, 2 * value
    return best_values


def _backtrack_configuration(
    prices: np.ndarray, best_values: np.ndarray
) -> Configuration:
    """Reconstruct a configuration from a knapsack table. It is optimal if the table was built from ``prices``."""
    lengths, free_space = [], len(prices) - 1
    while free_space:
        candidate_prices = prices[free_space:0:-1]
        remainder = int(
            (
                (candidate_prices + best_values[:free_space]) * (candidate_prices > 0)
            ).argmax()
        )
        if not candidate_prices[remainder]:
            break
        lengths.append(free_space - remainder)
        free_space = remainder
    return tuple(sorted(lengths, reverse=True))


def solve_lp_relaxation(
    demand: np.ndarray, settings: SolverSettings
) -> Counter[Configuration]:
    """Return fractional configuration counts that cover ``demand[length]`` pieces of each length."""
    remaining = {
        length: float(demand[length]) for length in np.flatnonzero(demand).tolist()
    }
    # Slightly superlinear initial prices reserve short pieces for the gaps that need them.
    prices = (demand > 0) * (np.arange(len(demand)) / len(demand)) ** (
        1 + 4 * settings.tolerance
    )
    solution = Counter()
    best_values = solve_knapsack(prices)
    while remaining:
        lengths = _backtrack_configuration(prices, best_values)
        # Prices only decrease, so a stale table is still an upper bound. Reuse it while results are within tolerance.
        if prices[[*lengths]].sum() < (1 - settings.tolerance) * best_values[-1]:
            best_values = solve_knapsack(prices)
            lengths = _backtrack_configuration(prices, best_values)
        counts = Counter(lengths)
        amount = min(
            min(remaining[length], max(1, settings.step * demand[length])) / n
            for length, n in counts.items()
        )
        solution[lengths] += amount
        for length, n in counts.items():
            remaining[length] -= amount * n
            prices[length] *= math.exp(-settings.rate * amount * n / demand[length])
            if remaining[length] < 1e-9 * demand[length]:
                prices[length] = 0
                del remaining[length]
    return solution


def _round_solution(
    solution: Counter[Configuration], demand: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Floor the counts, then round up the largest remainders while demand allows. Return the plan and unmet demand."""
    remaining = demand.copy()
    plan = Counter({lengths: int(amount) for lengths, amount in solution.items()})
    for lengths, copies in plan.items():
        np.subtract.at(remaining, [*lengths], copies)
    for lengths, fraction in (solution - plan).most_common():
        if fraction >= 0.5 and all(
            remaining[length] >= n for length, n in Counter(lengths).items()
        ):
            plan[lengths] += 1
            np.subtract.at(remaining, [*lengths], 1)
    return +plan, remaining


def _pack_best_fit(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Pack the remaining pieces using best-fit decreasing, adding new sequences as needed."""
    capacity = len(demand) - 1
    by_gap = [Counter() for _ in range(capacity + 1)]
    by_gap[capacity][()] = int(demand.sum())
    for lengths, copies in plan.items():
        by_gap[capacity - sum(lengths)][lengths] = copies
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            gap = next(gap for gap in range(length, capacity + 1) if by_gap[gap])
            lengths, copies = by_gap[gap].popitem()
            per_sequence = min(gap // length, remaining)
            n_filled = min(copies, remaining // per_sequence)
            if n_filled < copies:
                by_gap[gap][lengths] = copies - n_filled
            by_gap[gap - per_sequence * length][
                lengths + per_sequence * (length,)
            ] += n_filled
            remaining -= n_filled * per_sequence
    return Counter(
        {
            lengths: copies
            for bucket in by_gap[:capacity]
            for lengths, copies in bucket.items()
        }
    )


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``demand[length]`` pieces of each length.

    The sequence capacity is ``len(demand) - 1`` tokens, and ``demand[0]`` must be 0.
    """
    capacity = len(demand) - 1
    lower_bound = max(
        math.ceil(demand @ np.arange(capacity + 1) / capacity),
        demand[capacity // 2 + 1 :].sum(),
    )
    plans = []
    for settings in SOLVER_PRESETS:
        plans.append(
            _pack_best_fit(
                *_round_solution(solve_lp_relaxation(demand, settings), demand)
            )
        )
        if plans[-1].total() - lower_bound <= GAP_TOLERANCE * lower_bound:
            break
    return min(plans, key=Counter.total)
