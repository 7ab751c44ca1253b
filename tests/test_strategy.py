from dataclasses import replace

import pytest

from tests.rows import bet, exact, make_prediction
from tests.support import index_by_key
from trapline.config import STANDARD_RULE, Band, Schedule
from trapline.plans.betting import betting_opportunities, race_decisions
from trapline.sources.schemas import FULL_BETS
from trapline.sources.store import read_table

RULE_CASES = [
    (7.5, 0.40, "A6", "MIDRANGE_PREFERRED", 10, 2.0),
    (7.5, 0.40, "D5", "MIDRANGE_STANDARD", 10, 2.0),
    (7.5, 0.40, None, "MIDRANGE_STANDARD", 10, 2.0),
    (7.5, 0.349999, "A6", "PROBABILITY_TOO_LOW", None, None),
    (5.0, 0.35, "HC", "MIDRANGE_PREFERRED", 10, 0.75),
    (10.0, 0.36, "A2", "MIDRANGE_STANDARD", 10, 2.6),
    (10.0, 0.30, "A2", "PROBABILITY_TOO_LOW", None, None),
    (12.0, 0.30, "D3", "LONGSHOT_HIGH", 5, 2.6),
    (12.0, 0.25, "D3", "LONGSHOT_MEDIUM", 5, 2.0),
    (20.0, 0.25, "A1", "LONGSHOT_MEDIUM", 5, 4.0),
    (20.01, 0.90, "A1", "ODDS_TOO_HIGH", None, None),
    (4.99, 0.90, "A1", "ODDS_TOO_LOW", None, None),
    (None, 0.90, "A1", "NO_PRICE", None, None),
    (7.5, None, "A1", "NO_PROBABILITY", None, None),
]


def test_betting_rule_boundary_values(spark, tables):
    cases = {str(i): case for i, case in enumerate(RULE_CASES)}
    data_dir = tables(
        predictions=[
            make_prediction(int(market), market, 1, *case[:2], race_grade=case[2])
            for market, case in cases.items()
        ]
    )
    assert index_by_key(race_decisions(spark, data_dir), "market_id", "decision") == {
        market: case[3] for market, case in cases.items()
    }
    bets = index_by_key(
        betting_opportunities(spark, data_dir), "market_id", "stake", "expected_value"
    )
    assert bets == {
        market: (case[4], exact(case[5])) for market, case in cases.items() if case[4]
    }


def test_tie_break_picks_first_runner_even_if_only_second_qualifies(spark, tables):
    predictions = [
        make_prediction(2, selection_id=5),
        make_prediction(1, selection_id=9, odds=2),
        make_prediction(0, probability=None),
    ]
    decisions_df = race_decisions(spark, tables(predictions=predictions))
    assert index_by_key(decisions_df, "selection_id", "decision") == {9: "ODDS_TOO_LOW"}


def test_bands_stakes_and_grades_are_configurable(spark, tables):
    rule = replace(STANDARD_RULE, midrange=Band(2, 3, 0.1, 7.5), preferred_grades=())
    bets_df = betting_opportunities(
        spark,
        tables(predictions=[make_prediction(1, odds=2.5, probability=0.1)]),
        rule=rule,
    )
    assert index_by_key(bets_df, "strategy_subtype", "stake") == {
        "MIDRANGE_STANDARD": exact(7.5)
    }


def test_rerun_does_not_duplicate_bets(spark, tables, out):
    data_dir = tables(
        predictions=[make_prediction(1)], bets=[bet("old", status="SUCCESS")]
    )
    for _ in range(2):
        betting_opportunities(spark, data_dir, out)
    stored_bets = index_by_key(
        read_table(spark, out, FULL_BETS), "bet_id", "status", "strategy_subtype"
    )
    assert stored_bets == {
        "old": ("SUCCESS", None),
        "DRY_1.10_1": ("SIMULATED", "MIDRANGE_PREFERRED"),
    }


@pytest.mark.parametrize(
    "settings, values",
    [
        (Schedule, (15, 15)),
        (Schedule, (15, -1)),
        (Band, (10, 5, 0.3, 1)),
        (Band, (5, 10, 35, 1)),
        (Band, (5, 10, 0.3, -1)),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(*values)
