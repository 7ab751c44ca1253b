from collections import defaultdict
from itertools import combinations

import pytest

from tests.rows import make_prediction
from tests.support import index_by_key, load, records
from trapline.plans.search import greedy_strategy_portfolio, strategy_grid_search

DIMENSIONS = ("venue", "race_grade", "field_size")


def reference_greedy_search(predictions: list[dict]) -> list[tuple]:
    remaining = {
        row["prediction_id"]: row
        for row in predictions
        if None not in (row["won"], row["runner_odds"], row["calibrated_prob"])
    }
    profit_by_id = {
        key: 10 * (row["runner_odds"] - 1) if row["won"] else -10
        for key, row in remaining.items()
    }
    portfolio, total_profit = [], 0
    while len(portfolio) < 10:
        ids_by_strategy = defaultdict(list)
        for key, row in remaining.items():
            non_null_dims = [name for name in DIMENSIONS if row[name] is not None]
            for grouping_set in [
                *combinations(non_null_dims, 1),
                *combinations(non_null_dims, 2),
            ]:
                for threshold in (20, 30, 40):
                    if row["calibrated_prob"] * 100 >= threshold:
                        ids_by_strategy[
                            threshold,
                            *(
                                (0, row[dim]) if dim in grouping_set else (1, None)
                                for dim in DIMENSIONS
                            ),
                        ].append(key)
        ranking = sorted(
            (-sum(map(profit_by_id.get, keys)), strategy)
            for strategy, keys in ids_by_strategy.items()
            if len(keys) >= 20
        )
        if not ranking or ranking[0][0] >= 0:
            break
        neg_profit, best = ranking[0]
        total_profit -= neg_profit
        portfolio.append(
            (
                len(portfolio) + 1,
                *(value for _, value in best[1:]),
                best[0],
                len(ids_by_strategy[best]),
                -neg_profit,
                total_profit,
            )
        )
        for key in ids_by_strategy[best]:
            del remaining[key]
    return portfolio


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_portfolio_matches_reference_greedy_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = [
        tuple(row.values())
        for row in records(greedy_strategy_portfolio(spark, data_dir), "round_no")
    ]
    assert actual == reference_greedy_search(load(data_dir, "predictions").to_pylist())
    assert actual or folder == "empty_dir"


def test_grid_search_accepts_custom_dimensions_thresholds_and_min_bets(
    spark, tables, caplog
):
    runners = [
        make_prediction(1, trap=1, won=True),
        make_prediction(2, selection_id=2, trap=2, probability=0.1, won=False),
    ]
    strategies_df = strategy_grid_search(
        spark,
        tables(predictions=runners),
        dimensions=["trap"],
        thresholds=[10],
        min_bets=1,
    )
    assert index_by_key(strategies_df, "trap", "dims", "bets", "profit") == {
        None: (0, 2, 55),
        1: (1, 1, 65),
    }
    assert "only 1 settled races" in caplog.text


def test_grid_search_does_not_warn_with_enough_settled_races(spark, medium_dir, caplog):
    strategy_grid_search(spark, medium_dir)
    assert "settled races" not in caplog.text
