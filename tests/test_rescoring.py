import logging
from datetime import datetime
from itertools import count

import pytest
from pytest import approx

from tests.rows import SIMPLE_MODELS, listing, make_prediction, snapshot
from tests.support import add_parquet_file, index_by_key, records
from trapline.models.scoring import MarketScorer
from trapline.plans.betting import process_races_scheduled
from trapline.plans.rescoring import (
    RESCORED_PREDICTIONS,
    bet_confirmed_strategies,
    rescore_predictions,
)
from trapline.sources.rules import CONFIRMED_STRATEGIES
from trapline.sources.schemas import FULL_BETS, PREDICTIONS, RACES
from trapline.sources.store import Store, read_table
from trapline.streaming.service import run_continuous_stream

SEARCH_OPTIONS = dict(dimensions=["venue"], thresholds=[25], min_bets=2)


def test_rescoring_reports_changed_picks_and_decisions(spark, tables, out, caplog):
    caplog.set_level(logging.INFO, "trapline")
    runners = [
        make_prediction(1, "same", 1, odds=7.5, probability=0.5),
        make_prediction(2, "same", 2, odds=10, probability=0.5),
        make_prediction(3, "other pick", 1, odds=2, probability=0.6),
        make_prediction(4, "other pick", 2, odds=15, probability=None),
        make_prediction(5, "unpriced", 1, odds=None, probability=0.6),
    ]
    changes_df = rescore_predictions(
        spark, tables(predictions=runners, model_trees=SIMPLE_MODELS), out
    )
    assert index_by_key(
        changes_df,
        "market_id",
        "new_selection_id",
        "new_decision",
        "pick_changed",
        "decision_changed",
    ) == {
        "same": (1, "MIDRANGE_PREFERRED", False, False),
        "other pick": (2, "LONGSHOT_MEDIUM", True, True),
        "unpriced": (None, "NO_PRICE", True, False),
    }
    saved_probs = index_by_key(
        read_table(spark, out, RESCORED_PREDICTIONS),
        "prediction_id",
        "new_calibrated_prob",
    )
    assert saved_probs == approx({1: 0.4, 2: 0.4, 3: 0.1, 4: 0.26, 5: None})
    assert "2 picks and 1 decisions would change; 1 bets before, 2 after" in caplog.text
    assert PREDICTIONS.name not in {table.name for table in Store(spark, out).tables()}


def make_season_tables() -> dict:
    """Build input tables for a season at three venues.

    In September and October, the longshot wins at Outsider and the model's pick wins at Picky.
    At Fading, the longshot wins in September but loses in October.
    """
    ids = count()
    runners = []
    start_times = [datetime(2025, 9, 30), datetime(2025, 10, 1), datetime(2025, 11, 24)]
    for venue, winners in dict(
        Outsider=(3, 3, 1), Fading=(3, 1, 3), Picky=(2, 2, 1)
    ).items():
        for race_time, winner in zip(start_times * 2, winners * 2):
            market_id = str(next(ids))
            race_fields = dict(venue=venue, race_time=race_time)
            for selection_id, odds in enumerate((2.5, 7.5, 15), start=1):
                runners.append(
                    make_prediction(
                        next(ids),
                        market_id,
                        selection_id,
                        odds,
                        None,
                        won=selection_id == winner,
                        **race_fields
                    )
                )
    venues = ["Outsider", "Fading", "Picky"]
    return dict(
        predictions=runners,
        model_trees=SIMPLE_MODELS,
        market_catalogue=[
            listing(n, venue, venue=venue) for n, venue in enumerate(venues)
        ],
        market_books=[snapshot(n, venue) for n, venue in enumerate(venues)],
    )


def test_confirmed_strategies_are_published_bet_once_and_require_same_model(
    spark, tables, out
):
    data_dir = tables(**make_season_tables())
    covered_runners = records(
        bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS),
        "market_id",
        "selection_id",
    )
    published_df = read_table(spark, out, CONFIRMED_STRATEGIES)
    assert sorted(
        published_df.select(
            "bet_mode", "segment", "searched_profit", "confirmed_profit"
        ).collect()
    ) == [
        ("ANY", '{"venue":"Outsider"}', 260, 260),
        ("ANY", '{"venue":"Picky"}', 110, 110),
        ("ANY", "{}", 630, 330),
        ("TOP", '{"venue":"Picky"}', 130, 130),
        ("TOP", "{}", 90, 90),
    ]
    assert [row["strategies"] for row in covered_runners] == [2, 1, 3, 2, 4, 2]
    assert {
        (row["bet_mode"], row["dims"], row["stake"]) for row in covered_runners
    } == {("ANY", 0, 10)}

    decisions_df = process_races_scheduled(spark, data_dir, out)
    assert set(
        index_by_key(
            decisions_df, "market_id", "decision", "stake", "bet_inserted"
        ).values()
    ) == {("CONFIRMED_STRATEGY", 20, False)}
    bets = index_by_key(
        read_table(spark, out, FULL_BETS), "bet_id", "status", "strategy_subtype"
    )
    assert len(bets) == 6 and bets["DRY_CONFIRMED_Picky_3"] == (
        "SIMULATED",
        "ANY {} from 25%",
    )
    assert read_table(spark, out, RACES).count() == 3
    with pytest.raises(ValueError, match="another model"):
        process_races_scheduled(spark, data_dir, out, scorer=MarketScorer())

    add_parquet_file(
        data_dir, "market_catalogue", [listing(8, "long"), listing(9, "short")]
    )
    add_parquet_file(
        data_dir,
        "market_books",
        [snapshot(8, "long", prices=(2, 30)), snapshot(9, "short", prices=[2])],
    )
    run_continuous_stream(spark, data_dir, out)
    bets_after_stream = index_by_key(
        read_table(spark, out, FULL_BETS), "bet_id", "status", "strategy_subtype"
    )
    assert bets_after_stream == bets | {
        "DRY_CONFIRMED_long_2": ("SIMULATED", "ANY {} from 25%")
    }


def test_places_no_bets_without_confirmed_strategy(spark, tables, out, caplog):
    assert bet_confirmed_strategies(
        spark, tables(**make_season_tables()), out
    ).isEmpty()
    assert "no strategy is confirmed" in caplog.text
    assert read_table(spark, out, FULL_BETS).isEmpty()
