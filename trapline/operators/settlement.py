"""Settle predictions and bets against race results. Races with no known winner stay pending and never count as losses."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trapline.config import RESULT_DELAY_MINUTES
from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.money import AMOUNT_TYPE, payout, total
from trapline.functions.times import minutes_interval
from trapline.operators.books import get_first_results_after_delay, get_result_snapshots
from trapline.operators.joins import lookup_join


def pending_races(races: DataFrame) -> DataFrame:
    return races.filter("winner_selection_id IS NULL")


def filter_decided(rows: DataFrame) -> DataFrame:
    """Filter results, or rows joined to them, to races with a known winner."""
    return rows.filter("winner_selection_id IS NOT NULL")


def snapshots_to_results(snapshots: DataFrame) -> DataFrame:
    """Deciding snapshots as ``market_id``, ``winner_selection_id`` and ``result_checked_time``."""
    return snapshots.selectExpr(
        "market_id", "winner_selection_id", "snapshot_ts AS result_checked_time"
    )


def race_results(
    races: DataFrame, books: DataFrame, delay_minutes: int = RESULT_DELAY_MINUTES
) -> DataFrame:
    """Return one row per race with its result columns, which are null until the market books report a winner."""
    snapshots = get_first_results_after_delay(
        get_result_snapshots(books), races, delay_minutes
    )
    return races.select("market_id").join(
        snapshots_to_results(snapshots), "market_id", "left"
    )


def with_winner_details(
    results: DataFrame, predictions: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    """Add ``winner_name`` and ``winner_odds`` from the winner's prediction, and the ``predictions_settled`` count.

    Only predictions for decided races are shuffled.
    """
    is_winner = "selection_id = winner_selection_id"
    agg_exprs = named(
        winner_name=f"max(IF({is_winner}, runner_name, NULL))",
        winner_odds=f"max(IF({is_winner}, runner_odds, NULL))",
        predictions_settled="count(*)",
    )
    runners = join(
        predictions,
        filter_decided(results).select("market_id", "winner_selection_id"),
        "market_id",
    )
    return results.join(
        runners.groupBy("market_id").agg(*agg_exprs), "market_id", "left"
    )


def with_results(
    rows: DataFrame,
    results: DataFrame,
    how: str = "inner",
    join: Callable[..., DataFrame] = lookup_join,
) -> DataFrame:
    """Join materialized results on ``market_id``, overwriting any existing columns with the same names."""
    return join(
        rows.drop(*set(results.columns) - {"market_id"}), results, "market_id", how
    )


def label_predictions(predictions: DataFrame) -> DataFrame:
    """Add the ``won`` label and actual winner columns to predictions already joined to their race results."""
    return with_columns(
        predictions,
        won="selection_id = winner_selection_id",
        actual_winner_selection_id="winner_selection_id",
        actual_winner_name="winner_name",
        actual_winner_odds="winner_odds",
    )


def compute_bet_payouts(bets: DataFrame) -> DataFrame:
    """Compute ``won``, ``payout`` and ``profit`` for bets already joined to their race results."""
    payouts_df = with_columns(
        with_columns(bets, won="selection_id = winner_selection_id"), payout=payout()
    )
    return with_columns(payouts_df, profit=f"CAST(payout - stake AS {AMOUNT_TYPE})")


def settlement_summary(results: DataFrame, settled_bets: DataFrame) -> DataFrame:
    """Summarize each result with its counts of settled predictions, settled bets and wins, and its total payout."""
    bet_totals = settled_bets.groupBy("market_id").agg(
        *named(bets="count(*)", wins="count_if(won)", paid=total("payout"))
    )
    metric_cols = dict(
        predictions_settled="predictions_settled",
        bets_settled="bets",
        bets_won="wins",
        total_payout="paid",
    )
    return results.join(bet_totals, "market_id", "left").selectExpr(
        "market_id",
        "winner_selection_id",
        "winner_name",
        "winner_odds",
        "result_checked_time",
        *(
            f"coalesce({source_col}, 0) AS {alias}"
            for alias, source_col in metric_cols.items()
        ),
    )


def results_due(
    races: DataFrame,
    bets: DataFrame,
    now: datetime,
    delay_minutes: int = RESULT_DELAY_MINUTES,
) -> DataFrame:
    """Return pending races due for a result check at ``now``, with the count and total stake of their open bets."""
    checks = with_columns(
        pending_races(races),
        check_time=col("race_time") + minutes_interval(delay_minutes),
        now=moment(now),
    )
    open_bet_totals = (
        bets.filter("won IS NULL")
        .groupBy("market_id")
        .agg(*named(bets="count(*)", stake=total("stake")))
    )
    return (
        checks.filter(col("race_time") <= moment(now) - minutes_interval(delay_minutes))
        .join(open_bet_totals, "market_id", "left")
        .selectExpr(
            "market_id",
            "session_id",
            "check_time",
            "(now - check_time) div INTERVAL 1 MINUTE AS minutes_overdue",
            "coalesce(bets, 0) AS open_bets",
            "coalesce(stake, 0) AS open_stake",
        )
    )
