"""Tests for matching strategies to runners."""

from tests.rows import make_prediction
from tests.support import records
from trapline.config import STANDARD_RULE
from trapline.functions.expressions import with_columns, create_literal_df
from trapline.operators.segments import (
    match_strategies,
    select_best_strategy_per_runner,
)
from trapline.sources.schemas import PREDICTIONS

STRATEGY_SCHEMA = dict(
    bet_mode="string",
    dims="int",
    segment="string",
    threshold_pct="int",
    confirmed_profit="int",
)


def test_strategies_are_matched_per_runner_group_regardless_of_runner_count(spark):
    runners = [
        make_prediction(2 * n + dog, str(n), dog, probability=(0.4, 0.25)[dog])
        for n in range(30)
        for dog in (0, 1)
    ]
    scored_df = with_columns(PREDICTIONS.of(spark, runners), runner_no="selection_id")
    strategies = [
        (mode, 0, "{}", pct, pct) for mode in ("ANY", "TOP") for pct in (20, 30, 40, 50)
    ]
    matches = match_strategies(
        scored_df, create_literal_df(spark, strategies, STRATEGY_SCHEMA), STANDARD_RULE
    )
    assert matches.strategies.count() == 2 * (3 + 1)
    bets = records(
        select_best_strategy_per_runner(matches).select(
            "selection_id", "strategies", "bet_mode", "threshold_pct"
        )
    )
    assert sorted(tuple(row.values()) for row in bets) == 30 * [
        (0, 6, "ANY", 40)
    ] + 30 * [(1, 1, "ANY", 20)]
