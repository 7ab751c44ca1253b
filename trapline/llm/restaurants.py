"""Gibbs sampling for one task's partition of a hierarchical Pitman-Yor model.

In Chinese restaurant process terms, a context is a restaurant, a word that follows it is a dish, and an occurrence is
a customer. Each table contributes one customer for its dish to the parent restaurant, whose context drops the oldest
word. Predictions depend on the seating arrangement only through the table count per dish, so a Gibbs step samples that
count directly, reseating all of a dish's customers at once. See Teh, "A Bayesian Interpretation of Interpolated
Kneser-Ney" (2006).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np

from trapline.llm.words import distinct

# Stirling numbers are tabulated up to this many customers. Larger counts use a saddle-point approximation.
STIRLING_TABLE_SIZE = 128

# Initial discount and strength of a chain, and the bounds of their uniform priors (in log space for the strength).
INITIAL_HYPERPARAMETERS = (0.8, 1.0)
DISCOUNTS = (0.01, 0.99)
LOG_STRENGTHS = (-3.0, 12.0)


def _stirling_table(discount: float, size: int) -> np.ndarray:
    """Tabulate generalized Stirling numbers: [c, t] is the total weight of all seatings of c customers at t tables."""
    weights = np.zeros((size + 1, size + 1))
    weights[0, 0], weights[1:, 1:] = 1, np.arange(size)[:, None] - discount * np.arange(
        1, size + 1
    )
    for row, prev_same_tables, prev_fewer_tables in zip(
        weights[1:, 1:], weights[:, 1:], weights[:, :-1]
    ):
        row *= prev_same_tables
        row += prev_fewer_tables
    return weights


def log_stirling_table(discount: float, size: int = STIRLING_TABLE_SIZE) -> np.ndarray:
    weights = _stirling_table(discount, size)
    return np.log(weights, out=np.full_like(weights, -np.inf), where=weights > 0)


def _sample_table_counts_approx(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
):
    """Sample table counts as the first customer's table plus a binomial with approximately matched mean and variance."""
    low = np.full(len(customers), -80.0)
    high = np.full(len(customers), 80.0)
    for _ in range(32):
        odds = np.exp(mid := (low + high) / 2)
        too_high = (
            table_weight * odds * (1 + odds) ** -discount + (1 - discount) * odds
            > customers - 1
        )
        low = np.where(too_high, low, mid)
        high = np.where(too_high, mid, high)
    # Cumulants of the customer counts at the other tables and at the first, from the generating functions' derivatives.
    other_tables = -table_weight * np.expm1(-discount * np.log1p(odds)) / discount
    growth = 1 + (1 - discount) * odds
    other_customers = table_weight * odds * (1 + odds) ** -discount
    first_variance = (1 - discount) * odds * (1 + odds)
    variance = other_customers * growth + first_variance
    third_cumulant = other_customers * (
        growth**2 + first_variance
    ) + first_variance * (1 + 2 * odds)
    mean = other_tables + other_customers * (third_cumulant / variance - growth) / (
        2 * variance
    )
    trials = np.clip(
        np.ceil(mean * other_tables * variance / other_customers**2), 1, customers - 1
    ).astype(np.int64)
    return 1 + rng.binomial(trials, np.minimum(mean / trials, 1))


def sample_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t in proportion to its Stirling number times ``table_weight ** t``."""
    tables = np.minimum(customers, 1)
    table_weight = np.maximum(table_weight, 1e-30)
    remaining = np.flatnonzero(customers > 1)
    log_stirling = log_stirling_table(discount).T.copy()
    for width in 2 ** np.arange(1, STIRLING_TABLE_SIZE.bit_length()):
        fits = customers[remaining] <= width
        batch = remaining.compress(fits)
        remaining = remaining.compress(~fits)
        weights = log_stirling[1 : width + 1].take(customers[batch], axis=1)
        weights += np.outer(np.arange(width, dtype=float), np.log(table_weight[batch]))
        weights -= weights.max(axis=0)
        cumulative = np.exp(weights, out=weights)
        # Accumulating row by row is several times faster than np.cumsum along short columns.
        for row, prev_row in zip(cumulative[1:], cumulative):
            row += prev_row
        tables[batch] += (cumulative < rng.random(len(batch)) * cumulative[-1]).sum(
            axis=0, dtype=np.uint8
        )
    if remaining.size:
        tables[remaining] = _sample_table_counts_approx(
            customers[remaining], table_weight[remaining], discount, rng
        )
    return tables


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at x + 4. The constant is omitted, as only differences are used."""
    shifted = values + 4
    correction = np.log(values * (values + 1) * (values + 2) * (values + 3))
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + 1 / (12 * shifted)
        - 1 / (360 * shifted**3)
        - correction
    )


def _slice_sample(
    log_density: Callable[[float], float],
    current: float,
    bounds: tuple,
    rng: np.random.Generator,
) -> float:
    (low, high), log_height = bounds, log_density(current) - rng.exponential()
    while (
        log_density(proposal := rng.uniform(low, high)) < log_height
        and high - low > 1e-9
    ):
        low, high = (proposal, high) if proposal < current else (low, proposal)
    return proposal


class FranchiseLevel(NamedTuple):
    """Dishes and restaurants for one context length. ``unsure`` indexes the dishes with multiple possible seatings."""

    depth: int
    dishes: slice
    restaurants: slice
    unsure: np.ndarray


class ChineseRestaurantFranchise:
    """A hierarchy of restaurants that back off to their parents and finally to ``roots``: dishes stored elsewhere.

    Each path runs from a root down to a dish, through one restaurant per level, and contributes ``path_counts``
    customers. Each level is given as its depth, the paths that reach it and their context keys at that depth. Dishes
    are indexed roots first and then level by level, independently of path order. Initially each customer has its own
    table. ``totals`` holds per-restaurant customer counts in row 0 and table counts in row 1.
    """

    def __init__(
        self,
        root_ids: np.ndarray,
        path_counts: np.ndarray,
        levels: Iterable[tuple[int, np.ndarray, np.ndarray]],
    ):
        self.roots = int(root_ids.max()) + 1
        self.dish_of = root_ids.copy()
        parents = [np.zeros(self.roots, np.int32)]
        restaurants = [np.zeros(self.roots, np.int32)]
        contexts = []
        spans = []
        num_dishes = self.roots
        num_restaurants = 0
        for depth, paths, keys in levels:
            unique_keys, key_idx = distinct(keys)
            pairs, dish_idx = distinct(self.dish_of[paths] * len(unique_keys) + key_idx)
            self.dish_of[paths] = num_dishes + dish_idx
            parents.append((pairs // len(unique_keys)).astype(np.int32))
            restaurants.append(
                num_restaurants + (pairs % len(unique_keys)).astype(np.int32)
            )
            contexts.append(unique_keys)
            spans.append(
                (
                    depth,
                    slice(num_dishes, num_dishes + len(pairs)),
                    slice(num_restaurants, num_restaurants + len(unique_keys)),
                )
            )
            num_dishes = num_dishes + len(pairs)
            num_restaurants = num_restaurants + len(unique_keys)
        self.parent, self.restaurant, self.contexts = map(
            np.concatenate, (parents, restaurants, contexts)
        )
        self.customers = np.zeros(num_dishes, np.int64)
        np.add.at(self.customers, self.dish_of, path_counts.astype(np.int64))
        for _, span, _ in reversed(spans):
            np.add.at(self.customers, self.parent[span], self.customers[span].copy())
        self.tables = self.customers.copy()
        self.levels = [
            FranchiseLevel(
                *span, span[1].start + np.flatnonzero(self.customers[span[1]] > 1)
            )
            for span in spans
        ]
        customer_totals = np.bincount(
            self.restaurant[self.roots :], self.customers[self.roots :], num_restaurants
        )
        self.totals = np.stack([customer_totals, customer_totals]).astype(np.int64)

    def to_bytes(self) -> bytes:
        """Serialize only the data. Pickling the object itself would ship its class code with every transfer."""
        return pickle.dumps(
            vars(self) | dict(levels=[*map(tuple, self.levels)]),
            pickle.HIGHEST_PROTOCOL,
        )

    @classmethod
    def from_bytes(cls, payload: bytes) -> ChineseRestaurantFranchise:
        franchise = cls.__new__(cls)
        fields = pickle.loads(payload)
        # An unpickled array has its own copy of the dtype, which makes np.add.at take a much slower path.
        arrays = {
            name: value.view(value.dtype.type)
            for name, value in fields.items()
            if isinstance(value, np.ndarray)
        }
        vars(franchise).update(
            fields | arrays,
            levels=[FranchiseLevel(*level) for level in fields["levels"]],
        )
        return franchise

    def seating(self) -> list[np.ndarray]:
        """Return the state needed to resume a chain: the table counts of each level's ``unsure`` dishes."""
        return [self.tables[level.unsure] for level in self.levels]

    def resume(self, seating: Sequence[np.ndarray | int]) -> None:
        """Restore a saved seating, capping table counts at the current customer counts."""
        for level, tables in reversed(list(zip(self.levels, seating))):
            self._reseat(level, np.minimum(tables, self.customers[level.unsure]))

    def admit(self, dishes: np.ndarray, deltas: np.ndarray) -> None:
        """Add or remove customers for the given dishes and update the restaurant ``totals`` to match."""
        np.add.at(self.customers, dishes, deltas)
        is_local = dishes >= self.roots
        np.add.at(self.totals[0], self.restaurant[dishes[is_local]], deltas[is_local])

    def _reseat(self, level: FranchiseLevel, tables: np.ndarray) -> None:
        deltas = tables - self.tables[level.unsure]
        changed = np.flatnonzero(deltas != 0)
        dishes = level.unsure[changed]
        deltas = deltas[changed]
        self.tables[dishes] += deltas
        np.add.at(self.totals[1], self.restaurant[dishes], deltas)
        self.admit(self.parent[dishes], deltas)

    def _masses(self, dishes, probs: np.ndarray, hyperparams: np.ndarray) -> np.ndarray:
        """Return the numerators of the dishes' predictive probabilities, given their parents' ``probs``."""
        discount, strength = hyperparams
        new_table_mass = strength + discount * self.totals[1, self.restaurant[dishes]]
        return (
            self.customers[dishes]
            - discount * self.tables[dishes]
            + new_table_mass * probs[self.parent[dishes]]
        )

    def predict(self, root_probs: np.ndarray, hyperparams: np.ndarray) -> np.ndarray:
        """Return each dish's predictive probability, given the discount and strength for each depth."""
        probs = np.pad(root_probs.astype(float), (0, len(self.tables) - self.roots))
        for depth, dishes, *_ in self.levels:
            normalizer = hyperparams[depth, 1] + self.totals[0, self.restaurant[dishes]]
            probs[dishes] = self._masses(dishes, probs, hyperparams[depth]) / normalizer
        return probs

    def sweep(
        self, root_probs: np.ndarray, hyperparams: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Gibbs sweep, reseating every customer from the longest contexts to the shortest.

        Two kinds of auxiliary variables make a level's dishes conditionally independent: the parents' word
        distributions, sampled from a Dirichlet with the posterior's mean and concentration, and a gamma-distributed
        rate per restaurant.
        """
        probs = np.pad(root_probs.astype(float), (0, len(self.tables) - self.roots))
        for depth, _, _, dishes in self.levels[:-1]:
            restaurants, inverse = distinct(self.restaurant[dishes])
            weights = rng.gamma(
                masses := self._masses(dishes, probs, hyperparams[depth])
            )
            residual_mass = np.maximum(
                hyperparams[depth, 1]
                + self.totals[0, restaurants]
                - np.bincount(inverse, masses),
                0,
            )
            probs[dishes] = (
                weights
                / (np.bincount(inverse, weights) + rng.gamma(residual_mass) + 1e-300)[
                    inverse
                ]
            )
        for level in reversed(self.levels):
            (discount, strength), dishes = hyperparams[level.depth], level.unsure
            restaurants, inverse = distinct(self.restaurant[dishes])
            rates = discount * rng.gamma(
                strength / discount + self.totals[1, restaurants]
            )
            table_weight = rates[inverse] * probs[self.parent[dishes]]
            self._reseat(
                level,
                sample_table_counts(
                    self.customers[dishes], table_weight, discount, rng
                ),
            )

    def draw_parameters(
        self, level: FranchiseLevel, hyperparams: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, float]:
        """Sample a level's discount and strength, using only restaurants whose dishes all fit the Stirling table."""
        dishes = level.unsure
        is_eligible = np.zeros(self.totals.shape[1], bool)
        is_eligible[level.restaurants] = self.totals[0, level.restaurants] > 1
        is_eligible[
            self.restaurant[dishes[self.customers[dishes] > STIRLING_TABLE_SIZE]]
        ] = False
        dishes = dishes[is_eligible[self.restaurant[dishes]]]
        seatings, seating_freqs = np.unique(
            self.customers[dishes] << 32 | self.tables[dishes], return_counts=True
        )
        (customers, customer_freqs), (tables, table_freqs) = (
            np.unique(row[is_eligible], return_counts=True) for row in self.totals
        )

        def restaurant_log_likelihood(discount: float, strength: float) -> float:
            ratio = strength / discount
            table_terms = (
                (tables - 1) * np.log(discount)
                + _log_gamma(ratio + tables)
                - _log_gamma(ratio + 1)
            )
            customer_terms = _log_gamma(strength + customers) - _log_gamma(strength + 1)
            return table_terms @ table_freqs - customer_terms @ customer_freqs

        def dish_log_likelihood(discount: float) -> float:
            weights = _stirling_table(discount, seatings.max(initial=0) >> 32)
            return (
                np.log(weights[seatings >> 32, seatings & 0xFFFFFFFF]) @ seating_freqs
            )

        discount, strength = hyperparams
        discount = _slice_sample(
            lambda x: restaurant_log_likelihood(x, strength) + dish_log_likelihood(x),
            discount,
            DISCOUNTS,
            rng,
        )
        log_strength = _slice_sample(
            lambda x: restaurant_log_likelihood(discount, np.exp(x)),
            np.log(strength),
            LOG_STRENGTHS,
            rng,
        )
        return discount, np.exp(log_strength)
