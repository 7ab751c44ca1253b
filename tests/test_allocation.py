"""Check joint stake allocation against a grid search and the KKT optimality conditions."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.rows import make_prediction
from tests.support import index_by_key, records
from trapline.config import Bankroll
from trapline.plans.risk import allocate_race_stakes

# (odds, win probability) for each runner, keyed by scenario.
RACES = {
    "no edge": [(2, 0.4), (3, 0.3)],
    "one small edge": [(5, 0.22), (2, 0.3)],
    "over the limit": [(5, 0.4), (8, 0.25), (2, 0.3)],
    "a hedge at a loss": [(2, 0.51), (4, 0.247), (3, 0.2)],
    "sums to more than one": [(3, 0.7), (3, 0.6), (4, 0.5)],
    "a fair book": [(2, 0.51), (4, 0.245), (4, 0.245)],
    "a sure profit": [(2.5, 0.5), (2.5, 0.5)],
    "certain": [(1.01, 1)],
}


def run_allocation(spark, data_dir: str, **options) -> dict[str, list[dict]]:
    races = defaultdict(list)
    for row in records(
        allocate_race_stakes(spark, data_dir, **options), "selection_id"
    ):
        races[row["market_id"]].append(row)
    return races


def columns(race: list[dict], *names: str) -> list[np.ndarray]:
    return [np.array([float(row[name]) for row in race]) for name in names]


def expected_log_growth(
    stakes: np.ndarray, odds: np.ndarray, probs: np.ndarray, bankroll: float
) -> np.ndarray:
    remaining = bankroll - stakes.sum(axis=-1, keepdims=True)
    return np.log((remaining + stakes * odds) / bankroll) @ probs + (
        1 - probs.sum()
    ) * np.log(remaining[..., 0] / bankroll)


@pytest.mark.parametrize(
    "bankroll", [Bankroll(), Bankroll(start=1000, max_stake_pct=40)]
)
def test_expected_growth_matches_or_beats_grid_search(spark, tables, bankroll):
    runners = [
        make_prediction(0, race, dog, *runner)
        for race in RACES
        for dog, runner in enumerate(RACES[race])
    ]
    races = run_allocation(spark, tables(predictions=runners), bankroll=bankroll)
    limit = bankroll.max_stake_pct / 100
    for race in races.values():
        stakes, odds, probs = columns(race, "stake", "runner_odds", "win_prob")
        grid = np.array(
            [
                steps
                for steps in product(range(51), repeat=len(race))
                if sum(steps) <= 50
            ]
        )
        best_growth = expected_log_growth(
            grid / 50 * limit * bankroll.start, odds, probs, bankroll.start
        ).max()
        assert race[0]["expected_growth"] == pytest.approx(
            expected_log_growth(stakes, odds, probs, bankroll.start), abs=1e-12
        )
        assert best_growth - 1e-12 <= race[0]["expected_growth"] <= best_growth + 2e-4
    fractions = {
        name: [row["stake"] / bankroll.start for row in race]
        for name, race in races.items()
    }
    assert fractions["no edge"] == [0, 0] and fractions["a hedge at a loss"][1] > 0
    assert fractions["one small edge"] == pytest.approx([(5 * 0.22 - 1) / 4, 0])
    assert fractions["a fair book"] == pytest.approx([0.02, 0, 0])


def test_sample_races_satisfy_stake_limit_and_kkt_conditions(
    spark, medium_dir, odd_dir
):
    for race in (
        *run_allocation(spark, medium_dir).values(),
        *run_allocation(spark, odd_dir).values(),
    ):
        stakes, odds, probs = columns(race, "stake", "runner_odds", "win_prob")
        assert stakes.min() >= 0 and math.isclose(
            stakes.sum(), race[0]["race_stake"], abs_tol=1e-9
        )
        assert race[0]["race_stake"] <= 10
        remaining = 200 - stakes.sum()
        marginal = probs / (remaining + stakes * odds)
        gradient = marginal * odds - marginal.sum() - (1 - probs.sum()) / remaining
        shadow_price = max(gradient.max(), 0) if math.isclose(stakes.sum(), 10) else 0
        assert gradient.max() <= shadow_price + 1e-12 and np.allclose(
            gradient[stakes > 1e-9], shadow_price, atol=1e-12
        )


def test_unpriced_runner_is_dropped_but_counts_toward_normalization(
    spark, tables, empty_dir
):
    runners = [
        make_prediction(1, "r", 1, 4, 0.5),
        make_prediction(2, "r", 2, None, 0.75),
        make_prediction(3, "r", 3, 9, None),
    ]
    assert index_by_key(
        allocate_race_stakes(spark, tables(predictions=runners)),
        "selection_id",
        "win_prob",
    ) == {1: 0.4}
    assert allocate_race_stakes(spark, empty_dir).isEmpty()
