"""Determine race winners and settle races, predictions and bets."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trapline.config import RESULT_DELAY_MINUTES
from trapline.operators import settlement
from trapline.operators.books import get_final_winners
from trapline.operators.joins import choose_join
from trapline.operators.settlement import (
    filter_decided,
    label_predictions,
    compute_bet_payouts,
    with_results,
)
from trapline.session import materialize
from trapline.sources.schemas import (
    BETS,
    FULL_BETS,
    FULL_PREDICTIONS,
    MARKET_BOOKS,
    RACES,
)
from trapline.sources.store import Store, read_table, upsert


def _pending_results(
    store: Store,
    data_dir: str,
    delay_minutes: int,
    predictions: DataFrame | None = None,
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return the materialized results of the pending races and a function that joins them to another DataFrame.

    If ``predictions`` is given, the results are enriched with winner details from it.
    """
    pending_races = settlement.pending_races(store.require(RACES))
    results = settlement.race_results(
        pending_races, read_table(store.spark, data_dir, MARKET_BOOKS), delay_minutes
    )
    join = choose_join(pending_races)
    enriched_results = (
        results
        if predictions is None
        else settlement.with_winner_details(results, predictions, join)
    )
    return materialize(enriched_results), partial(with_results, join=join)


def settle_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_minutes: int = RESULT_DELAY_MINUTES,
) -> DataFrame:
    """Find the winner of every pending race and upsert races, predictions and bets in a single commit.

    Returns one row per previously pending race, with its result, if any, and its settlement totals.
    """
    store = Store(spark, output_dir, data_dir)
    predictions = store.read(FULL_PREDICTIONS)
    bets = store.read(FULL_BETS)
    results, join_results = _pending_results(
        store, data_dir, delay_minutes, predictions
    )
    settled_bets = compute_bet_payouts(join_results(bets, filter_decided(results)))
    store.commit(
        upsert(RACES, join_results(store.read(RACES), filter_decided(results))),
        upsert(
            FULL_PREDICTIONS,
            label_predictions(join_results(predictions, filter_decided(results))),
        ),
        upsert(FULL_BETS, settled_bets),
    )
    return settlement.settlement_summary(results, settled_bets)


def settle_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_minutes: int = RESULT_DELAY_MINUTES,
) -> DataFrame:
    """Label every runner in the pending races as a winner or loser, and upsert only the predictions table."""
    store = Store(spark, output_dir, data_dir)
    predictions = store.read(FULL_PREDICTIONS)
    results, join_results = _pending_results(
        store, data_dir, delay_minutes, predictions
    )
    labelled_predictions = label_predictions(join_results(predictions, results))
    store.commit(upsert(FULL_PREDICTIONS, filter_decided(labelled_predictions)))
    return labelled_predictions.select(
        *FULL_PREDICTIONS.key,
        "won",
        "actual_winner_selection_id",
        "actual_winner_name",
        "actual_winner_odds",
        "result_checked_time",
    )


def settle_bets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_minutes: int = RESULT_DELAY_MINUTES,
) -> DataFrame:
    """Compute the payout and profit of the bets on pending races, and upsert only the bets table."""
    store = Store(spark, output_dir, data_dir)
    results, join_results = _pending_results(store, data_dir, delay_minutes)
    bet_payouts = compute_bet_payouts(join_results(store.read(FULL_BETS), results))
    store.commit(upsert(FULL_BETS, filter_decided(bet_payouts)))
    return bet_payouts.select(
        "bet_id",
        "market_id",
        "winner_selection_id",
        "won",
        "payout",
        "profit",
        "result_checked_time",
    )


def due_results(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2025, 12, 1),
    delay_minutes: int = RESULT_DELAY_MINUTES,
) -> DataFrame:
    """List the pending races whose result check is due at ``now``, with the total unsettled stake on each."""
    races = read_table(spark, data_dir, RACES)
    bets = read_table(spark, data_dir, BETS)
    return settlement.results_due(races, bets, now, delay_minutes)


def market_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported winner for each market, flagging dead heats and amended or missing results."""
    return get_final_winners(read_table(spark, data_dir, MARKET_BOOKS))
