"""Compute a bin-packing plan from a length histogram: which lengths share a sequence, and how often.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program minimises the number of
sequences needed to cover the histogram, allowing fractional configuration counts. The cost depends only on the
sequence length, not on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

Configuration = tuple[int, ...]

ITERATIONS = 240

# Each step covers the demand for a configuration's scarcest length once and lowers its price by about the learning
# rate. The rate decays from an initial to the final value over the first half of the iterations, while prices converge.
# A low initial rate suits lengths that can fill sequences exactly; a high one finds the prices of those that cannot.
FIRST_RATES, LAST_RATE = (0.02, 0.2), 0.002

# Stop searching once a plan wastes at most one sequence plus this fraction of its total capacity.
WASTE_TOLERANCE = 0.0002


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack problem, returning the best total price and configuration for every capacity."""
    best_values = np.zeros(len(prices))
    best_configurations = [()]
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + best_values[:capacity]
        remainder = int(candidates.argmax())
        best_values[capacity] = candidates[remainder]
        best_configurations.append(
            (capacity - remainder, *best_configurations[remainder])
            if prices[capacity - remainder]
            else best_configurations[remainder]
        )
    return best_values, best_configurations


def solve_fractional_plan(
    demand: np.ndarray, initial_rate: float, iterations: int = ITERATIONS
) -> dict[Configuration, float]:
    """Solve the linear program by multiplicative weights; ``demand[n]`` is the number of pieces of length n.

    Each length has a price, initialised to its size. In each iteration, one knapsack solve gives the highest-priced
    configuration containing each length. Those within the learning rate of the optimum are selected, and the prices of
    the lengths they cover are reduced. Once prices converge, all lengths are covered at the same rate, so the solution
    is the second half of the iterations, scaled to cover the histogram once.
    """
    lengths = np.flatnonzero(demand)
    prices = np.where(demand > 0, np.arange(len(demand)), 0.0)
    demand_counts = demand.tolist()
    amounts = defaultdict(float)
    for iteration in range(iterations):
        if iteration == iterations // 2:
            amounts.clear()
        rate = initial_rate * (LAST_RATE / initial_rate) ** min(
            1, 2 * iteration / iterations
        )
        best_values, best_configurations = _solve_knapsack(prices)
        relative_values = (prices + best_values[::-1])[lengths] / best_values[-1]
        scaled_prices = (prices / best_values[-1]).tolist()
        for length in lengths[relative_values >= 1 - rate][::-1].tolist():
            configuration = (length, *best_configurations[-1 - length])
            if sum(scaled_prices[piece] for piece in configuration) < 1 - rate:
                continue
            piece_counts = Counter(configuration)
            amount = min(
                demand_counts[piece] / count for piece, count in piece_counts.items()
            )
            amounts[tuple(sorted(configuration, reverse=True))] += amount
            for piece, count in piece_counts.items():
                scaled_prices[piece] *= math.exp(
                    -rate * amount * count / demand_counts[piece]
                )
        prices = np.array(scaled_prices)
    scale = float(lengths @ demand[lengths]) / sum(
        sum(pieces) * amount for pieces, amount in amounts.items()
    )
    return {configuration: amount * scale for configuration, amount in amounts.items()}


def _round_fractional_plan(
    fractional_plan: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], list[int]]:
    """Round down to integer sequence counts that never exceed the demand; return the plan and the remaining demand.

    Each configuration's rounding remainder is carried over to the next one with the same longest piece.
    """
    remaining_demand = demand.tolist()
    plan = Counter()
    carry = defaultdict(float)
    for configuration in sorted(
        fractional_plan, key=lambda pieces: (-pieces[0], fractional_plan[pieces])
    ):
        piece_counts = Counter(configuration)
        carry[configuration[0]] += fractional_plan[configuration]
        n_sequences = min(
            int(carry[configuration[0]]),
            *(
                remaining_demand[piece] // count
                for piece, count in piece_counts.items()
            ),
        )
        if n_sequences:
            plan[configuration] = n_sequences
            carry[configuration[0]] -= n_sequences
            for piece in configuration:
                remaining_demand[piece] -= n_sequences
    return plan, remaining_demand


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], remaining_demand: list[int]
) -> Counter[Configuration]:
    """Add the remaining pieces, longest first, to the fullest sequences they fit in, opening new ones as needed."""
    capacity = len(remaining_demand) - 1
    by_free_space: list[Counter[Configuration]] = [Counter() for _ in remaining_demand]
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)][configuration] = count
    for length in range(capacity, 0, -1):
        n_pieces = remaining_demand[length]
        while n_pieces:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if by_free_space[free_space]
                ),
                capacity,
            )
            configuration, n_available = (
                by_free_space[free_space].popitem()
                if free_space < capacity
                else ((), n_pieces)
            )
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_available, n_pieces // per_sequence)
            by_free_space[free_space - per_sequence * length][
                configuration + (length,) * per_sequence
            ] += n_filled
            if configuration and n_filled < n_available:
                by_free_space[free_space][configuration] = n_available - n_filled
            n_pieces -= n_filled * per_sequence
    return Counter(
        {
            configuration: count
            for group in by_free_space
            for configuration, count in group.items()
        }
    )


def build_packing_plan(
    demand: np.ndarray, iterations: int = ITERATIONS
) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to hold exactly ``demand[n]`` pieces of each length n.

    The sequence capacity is ``len(demand) - 1`` tokens. The linear program's solution is rounded down, and the few
    remaining pieces are packed with best-fit decreasing.
    """
    short_demand = np.append(demand[:-1], 0)
    plans = []
    lower_bound = math.ceil(demand @ np.arange(len(demand)) / (len(demand) - 1))
    for initial_rate in FIRST_RATES:
        fractional_plan = (
            solve_fractional_plan(short_demand, initial_rate, iterations)
            if short_demand.any()
            else {}
        )
        plans.append(
            _pack_best_fit_decreasing(*_round_fractional_plan(fractional_plan, demand))
        )
        if plans[-1].total() <= lower_bound * (1 + WASTE_TOLERANCE) + 1:
            break
    return min(plans, key=Counter.total)
