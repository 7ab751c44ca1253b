"""Data-driven strategies, each defined by a runner segment, a probability threshold and a bet mode (ANY or TOP)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from trapline.config import BettingRule
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import TOTAL_TYPE
from trapline.functions.names import distance_class
from trapline.functions.times import RACE_TIME_PARTS
from trapline.operators import search
from trapline.operators.joins import lookup_join
from trapline.operators.strategy import (
    CONFIRMED,
    band_strategy_expr,
    select_top_runners,
)
from trapline.session import materialize

# Bet columns that record how many strategies matched and which of them is the most profitable.
COVERAGE_COLUMN_TYPES = dict(
    strategies="bigint",
    bet_mode="string",
    dims="int",
    threshold_pct="int",
    confirmed_profit=TOTAL_TYPE,
)


def segment_text(fixed: Sequence[str]) -> str:
    """Return a SQL expression that serializes the fixed dimensions as a JSON object, including null values."""
    return (
        f"to_json(struct({', '.join(fixed)}), map('ignoreNullFields', 'false'))"
        if fixed
        else "'{}'"
    )


def with_segment(strategies: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add a ``segment`` column to search results, using the ``dims`` bitmask to identify the fixed dimensions."""
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}
    subsets = search.dimension_subsets(dimensions, range(len(dimensions) + 1))
    branches = " ".join(
        f"WHEN {sum(map(bits.get, fixed))} THEN {segment_text(fixed)}"
        for fixed in subsets
    )
    return with_columns(
        with_columns(strategies, dims=f"dims % {2 ** len(dimensions)}"),
        segment=f"CASE dims {branches} END",
    )


def _with_dimensions(runners: DataFrame, rule: BettingRule) -> DataFrame:
    return with_columns(
        runners,
        distance_class=distance_class("distance"),
        strategy=band_strategy_expr(rule),
        **RACE_TIME_PARTS,
    )


def expand_bet_modes(
    scored_df: DataFrame, rule: BettingRule, runner_order: str = "prediction_id"
) -> DataFrame:
    """Union all runners (``bet_mode`` ANY) with each race's top pick (TOP) and add the segment dimensions.

    The input must contain every runner in each race: an unpriced or unsettled runner can be the top pick, and
    filtering it out first would promote another runner.
    """
    picks = select_top_runners(scored_df, *scored_df.columns, runner_order=runner_order)
    expanded_df = with_columns(scored_df, bet_mode="'ANY'").unionByName(
        with_columns(picks, bet_mode="'TOP'")
    )
    return _with_dimensions(expanded_df, rule)


def confirmed_strategies(
    bets: DataFrame, dimensions: Sequence[str], thresholds: Sequence[int], min_bets: int
) -> DataFrame:
    """Return strategies that reach ``min_bets`` and are profitable in both the 'searched' and 'confirmed' periods.

    Period and bet mode are dimensions of a single sweep, so the bets are scanned only once.
    """
    base_dims = ("period", "bet_mode")
    segments = [
        (*base_dims, *fixed)
        for fixed in search.dimension_subsets(dimensions, range(len(dimensions) + 1))
    ]
    profitable_df = search.sweep(
        bets, [*base_dims, *dimensions], thresholds, segments, min_bets
    ).filter("profit > 0")
    by_strategy = with_segment(profitable_df, dimensions).groupBy(
        "bet_mode", "dims", "segment", "threshold_pct"
    )
    pivoted_df = by_strategy.pivot("period", ["searched", "confirmed"]).agg(
        *named(bets="max(bets)", profit="max(profit)")
    )
    return pivoted_df.filter("searched_bets IS NOT NULL AND confirmed_bets IS NOT NULL")


class StrategyMatches(NamedTuple):
    """Priced ``runners`` (one row per bet mode) and their matching ``strategies``, sharing the join key ``kind``."""

    runners: DataFrame
    strategies: DataFrame


def match_strategies(
    scored_df: DataFrame, strategies: DataFrame, rule: BettingRule
) -> StrategyMatches:
    """Match stored strategies to the priced runners of assembled races.

    The ``kind`` join key combines the bet mode, every dimension fixed by any strategy and the highest threshold
    reached. Hundreds of strategies may match a runner, so they are joined to distinct keys rather than to individual
    runners. Each key is looked up once per set of fixed dimensions.
    """
    strategy_specs = (
        strategies.selectExpr("json_object_keys(segment)", "threshold_pct")
        .dropna()
        .distinct()
        .collect()
    )
    fixed_sets = sorted({tuple(fixed) for fixed, _ in strategy_specs}) or [()]
    thresholds = sorted({pct for _, pct in strategy_specs}, reverse=True) or [0]
    branches = " ".join(
        f"WHEN calibrated_prob >= {pct} / 100 THEN {pct}" for pct in thresholds
    )
    key_cols = [*sorted({name for fixed in fixed_sets for name in fixed}), "reached"]
    join_key_expr = f"struct(bet_mode, struct({', '.join(key_cols)}) AS traits) AS kind"

    def filter_eligible(runners: DataFrame) -> DataFrame:
        return with_columns(runners, reached=f"CASE {branches} END").filter(
            "runner_odds IS NOT NULL AND reached IS NOT NULL"
        )

    segments_expr = (
        f"explode(array({', '.join(map(segment_text, fixed_sets))})) AS segment"
    )
    distinct_keys = (
        filter_eligible(_with_dimensions(scored_df, rule)).select(*key_cols).distinct()
    )
    matched_df = lookup_join(
        distinct_keys.selectExpr(
            f"struct({', '.join(key_cols)}) AS traits", segments_expr
        ),
        strategies,
        "segment",
    )
    matched_df = with_columns(
        matched_df.filter("traits.reached >= threshold_pct"),
        kind="struct(bet_mode, traits)",
    ).drop("traits")
    return StrategyMatches(
        filter_eligible(expand_bet_modes(scored_df, rule, "runner_no")).selectExpr(
            join_key_expr, *scored_df.columns
        ),
        matched_df,
    )


def select_best_strategy_per_runner(matches: StrategyMatches) -> DataFrame:
    """Reduce :func:`match_strategies` output to one bet decision per runner, using its most profitable strategy.

    The ``strategies`` column counts all strategies that matched the runner.
    """

    def best_row_expr(df: DataFrame) -> str:
        value_cols = ", ".join(
            name for name in df.columns if name not in ("kind", "strategies")
        )
        return f"min_by(struct({value_cols}), struct(-confirmed_profit, dims, threshold_pct, bet_mode))"

    best_per_key = matches.strategies.groupBy("kind").agg(
        *named(best=best_row_expr(matches.strategies), strategies="count(*)")
    )
    best_per_mode = lookup_join(
        matches.runners,
        materialize(best_per_key.select("kind", "best.*", "strategies")),
        "kind",
    )
    runners = best_per_mode.groupBy("market_id", "selection_id").agg(
        *named(best=best_row_expr(best_per_mode), strategies="sum(strategies)")
    )
    return with_columns(
        runners.select("best.*", "strategies"),
        win_probability="calibrated_prob",
        strategy=f"'{CONFIRMED}'",
        decision="format_string('%s %s from %d%%', bet_mode, segment, threshold_pct)",
    )


def select_matching_runners(
    scored_df: DataFrame, strategies: DataFrame, rule: BettingRule
) -> DataFrame:
    return select_best_strategy_per_runner(
        match_strategies(scored_df, strategies, rule)
    )
