"""Searches for profitable strategies, where a strategy is a race segment combined with a probability threshold."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trapline.config import (
    MIN_BETS_TO_REPORT,
    MIN_RACES_TO_SEARCH,
    THRESHOLDS_PCT,
    MIN_VIABLE_BETS,
)
from trapline.functions.expressions import with_columns
from trapline.functions.money import rounded_percent
from trapline.functions.names import distance_class
from trapline.functions.times import RACE_TIME_PARTS, month_start
from trapline.operators import luck, search
from trapline.operators.deep_search import (
    find_frequent_strategies,
    filter_improving_strategies,
)
from trapline.operators.features import with_price_features
from trapline.operators.fields import Field
from trapline.operators.search import (
    SEGMENT_COLUMNS,
    build_flat_wagers,
    build_placed_wagers,
    dimension_subsets,
    sweep,
)
from trapline.operators.strategy import select_top_runners
from trapline.sources.schemas import BETS, PREDICTIONS, RACES
from trapline.sources.store import read_table

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ("threshold_pct", "bets", "wins", "profit", "roi_pct")

CONTEXT_VARIABLES = (
    "venue",
    "race_grade",
    "distance",
    "field_size",
    "trap",
    "race_hour",
    "race_day_of_week",
    "is_weekend",
    "odds_rank",
    "num_competitive",
)

# is_weekend is derived from the day of the week, so including it would only duplicate segments.
DEEP_VARIABLES = tuple(name for name in CONTEXT_VARIABLES if name != "is_weekend")


def _warn_if_small_sample(predictions: DataFrame) -> DataFrame:
    """Log a warning if there are too few settled races, and return the predictions unchanged."""
    race_count = search.settled_races(predictions, enough=MIN_RACES_TO_SEARCH)
    if race_count < MIN_RACES_TO_SEARCH:
        log.warning(
            "only %d settled races; with fewer than %d a search mostly finds luck",
            race_count,
            MIN_RACES_TO_SEARCH,
        )
    return predictions


def _wagers_with_context(predictions: DataFrame) -> DataFrame:
    features = with_price_features(predictions, Field.checked(predictions))
    return with_columns(
        build_flat_wagers(features), odds_rank="runner_odds_rank", **RACE_TIME_PARTS
    )


def threshold_curve(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Compute the ROI of the placed bets at each probability threshold."""
    return search.aggregate_by_threshold(
        build_placed_wagers(read_table(spark, data_dir, BETS)), thresholds
    )


def strategy_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = (*SEGMENT_COLUMNS, "distance_class"),
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Backtest every threshold on every combination of the dimensions, over all logged runners at a flat stake.

    A dimension is a column of the predictions table, a component of the race time or ``distance_class``.
    Returns the profitable strategies; ``dims`` is a bitmask of the dimensions that each strategy filters on.
    """
    predictions = _warn_if_small_sample(read_table(spark, data_dir, PREDICTIONS))
    wagers = with_columns(
        build_flat_wagers(predictions),
        distance_class=distance_class("distance"),
        **RACE_TIME_PARTS,
    )
    strategies = sweep(
        wagers,
        dimensions,
        thresholds,
        dimension_subsets(dimensions, range(len(dimensions) + 1)),
        min_bets,
    )
    return strategies.filter("profit > 0").selectExpr(
        "dims", *dimensions, *OUTCOME_COLUMNS
    )


def strategy_search_from_bets(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_VIABLE_BETS,
) -> DataFrame:
    """Search the placed bets for profitable strategies that filter on one or two of venue, grade and field size."""
    bets = read_table(spark, data_dir, BETS)
    races = read_table(spark, data_dir, RACES)
    wagers = search.with_field_size(build_placed_wagers(bets), races)
    strategies = search.drop_null_segments(
        sweep(
            wagers,
            SEGMENT_COLUMNS,
            thresholds,
            dimension_subsets(SEGMENT_COLUMNS, [1, 2]),
            min_bets,
        ),
        SEGMENT_COLUMNS,
    )
    viable_strategies = with_columns(
        strategies.filter("staked > 0 AND profit > 0"),
        roi_pct=rounded_percent("profit", "staked", "decimal(18,1)"),
    )
    return viable_strategies.selectExpr(
        *SEGMENT_COLUMNS, "threshold_pct", "bets", "wins", "staked", "profit", "roi_pct"
    )


def strategy_leaderboard(
    spark: SparkSession, data_dir: str, *, top_n: int = 10
) -> DataFrame:
    """Rank the top strategies among the placed bets, one per segment, with counts of viable and strong strategies."""
    return search.build_leaderboard(
        strategy_search_from_bets(spark, data_dir), SEGMENT_COLUMNS, top_n
    ).drop("staked")


def context_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = CONTEXT_VARIABLES,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Search every pair of race, time, trap and market variables for profitable strategies at each threshold."""
    wagers = _wagers_with_context(read_table(spark, data_dir, PREDICTIONS))
    strategies = search.sweep_variable_pairs(wagers, variables, thresholds, min_bets)
    return strategies.filter("profit > 0").selectExpr(
        "variable_a", "value_a", "variable_b", "value_b", *OUTCOME_COLUMNS
    )


def deep_segment_search(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = DEEP_VARIABLES,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Search variable combinations of any size for profitable strategies in which every condition improves ROI.

    A strategy is returned only if dropping any one of its conditions lowers the profit per bet; ``parent_roi_pct`` is
    the highest ROI among those parent strategies. Variables that the strategy does not filter on are null.
    """
    wagers = _wagers_with_context(
        _warn_if_small_sample(read_table(spark, data_dir, PREDICTIONS))
    )
    strategies = filter_improving_strategies(
        find_frequent_strategies(wagers, variables, thresholds, min_bets), variables
    )
    return strategies.select(
        *variables, "threshold_pct", "depth", *OUTCOME_COLUMNS[1:], "parent_roi_pct"
    )


def strategy_luck_test(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = (*SEGMENT_COLUMNS, "distance_class"),
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
    redraws: int = luck.NUM_SIMULATIONS,
    significance: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Run a Monte Carlo significance test on the profitable grid search strategies, corrected for multiple testing.

    Each simulation samples every race's winner from the market-implied probabilities. ``p_value`` is the fraction of
    simulations in which the maximum score over all candidates reaches the strategy's observed score, so the
    family-wise error rate is controlled at ``significance``.
    """
    predictions = read_table(spark, data_dir, PREDICTIONS)
    wagers = luck.with_chances(
        build_flat_wagers(predictions).filter("runner_odds > 1"),
        Field.checked(predictions),
    )
    wagers = with_columns(
        wagers, distance_class=distance_class("distance"), **RACE_TIME_PARTS
    )
    results = luck.run_monte_carlo_test(
        wagers, dimensions, thresholds, min_bets, redraws, seed
    )
    results = with_columns(results, beats_luck=f"p_value <= {significance}D")
    counts = results.selectExpr(
        "count(*)", "count_if(profit > 0)", "count_if(profit > 0 AND beats_luck)"
    ).first()
    log.info(
        "%d candidates were tested, %d are profitable and %d of those beat luck",
        *counts,
    )
    return results.filter("profit > 0").select(
        "dims",
        *dimensions,
        "threshold_pct",
        "bets",
        "profit",
        "score",
        "p_value",
        "beats_luck",
    )


def best_threshold_per_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = tuple(range(20, 51)),
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Find the probability threshold with the highest ROI for each venue and grade."""
    segment_columns = ("venue", "race_grade")
    wagers = build_flat_wagers(read_table(spark, data_dir, PREDICTIONS))
    return search.select_best_thresholds(
        sweep(wagers, segment_columns, thresholds, min_bets=min_bets), segment_columns
    )


def odds_range_search(
    spark: SparkSession,
    data_dir: str,
    *,
    lowest_odds: int = 2,
    highest_odds: int = 30,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Backtest each race's top runner over a grid of odds ranges and thresholds."""
    wagers = build_flat_wagers(
        select_top_runners(read_table(spark, data_dir, PREDICTIONS), "won")
    )
    results = search.sweep_odds_ranges(
        wagers, lowest_odds, highest_odds, thresholds, min_bets
    )
    return results.selectExpr("min_odds", "max_odds", *OUTCOME_COLUMNS)


def walk_forward_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Validate per-venue thresholds out of sample: tune on all earlier months, then evaluate on the next month."""
    wagers = with_columns(
        build_flat_wagers(read_table(spark, data_dir, PREDICTIONS)),
        month_start=month_start("race_time"),
    )
    return search.walk_forward(wagers, ["venue"], "month_start", thresholds, min_bets)


def greedy_strategy_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10,
    thresholds: Sequence[int] = (20, 30, 40),
    min_bets: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Select strategies greedily by marginal profit, so that overlapping bets are not double-counted."""
    wagers = build_flat_wagers(read_table(spark, data_dir, PREDICTIONS))
    return search.select_greedy_portfolio(
        wagers, SEGMENT_COLUMNS, thresholds, min_bets, size
    )
