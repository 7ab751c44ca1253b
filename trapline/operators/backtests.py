"""Backtest alternative betting rules against previously logged races."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, inline, lit, struct, when

from trapline.config import FLAT_STAKE, STANDARD_RULE, BettingRule, CandidateStrategy
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import payout, percent, total
from trapline.operators.joins import lookup_join
from trapline.operators.rows import union_by_name
from trapline.operators.search import build_flat_wagers, meets_threshold_expr, sweep
from trapline.operators.strategy import (
    band_stake_expr,
    apply_betting_rule,
    predicted_profit,
    qualifying_strategy_expr,
    select_top_runners,
)
from trapline.session import materialize

# Profit of a bet, computed from ``won``, ``stake`` and ``runner_odds``; null while the bet is pending.
PROFIT_EXPR = f"{payout()} - stake"


def summarise_backtest(bets: DataFrame, group_keys_df: DataFrame) -> DataFrame:
    """Aggregate simulated bets for each given group, including groups with no bets. Only settled stakes count as staked."""
    return (
        union_by_name(
            bets.select(*group_keys_df.columns, "won", "stake", "runner_odds"),
            group_keys_df,
        )
        .groupBy(*group_keys_df.columns)
        .agg(
            *named(
                bets="count(stake)",
                pending="count(stake) - count(won)",
                wins="count_if(won)",
                staked=total("stake", where="won IS NOT NULL"),
                profit=total(PROFIT_EXPR),
            )
        )
        .withColumn("roi_pct", percent("profit", "staked"))
    )


def simulate_rule_bets(picks: DataFrame, rules: Mapping[str, BettingRule]) -> DataFrame:
    """Return the bets that each rule would place on the picks, with the rule name in ``variant``."""
    rule_structs = [
        struct(
            *named(
                variant=lit(name),
                strategy=qualifying_strategy_expr(rule),
                stake=band_stake_expr(rule),
            )
        )
        for name, rule in rules.items()
    ]
    return picks.select("*", inline(array(*rule_structs))).filter(
        "strategy IS NOT NULL"
    )


def simulate_heuristic_bets(
    predictions: DataFrame, heuristics: Mapping[str, CandidateStrategy]
) -> DataFrame:
    """Return the flat-stake bets that each heuristic would place, with the heuristic name in ``strategy``."""

    def match_heuristics(top_only: bool) -> Column:
        name_exprs = [
            when(
                expr(
                    f"({heuristic.condition}) AND calibrated_prob >= {heuristic.min_probability}"
                ),
                name,
            )
            for name, heuristic in heuristics.items()
            if heuristic.top_only == top_only
        ]
        return array_compact(array(*name_exprs)).cast("array<string>")

    candidates = predictions.filter(
        f"calibrated_prob >= {min(heuristic.min_probability for heuristic in heuristics.values())}"
    )
    any_runner_df = with_columns(
        candidates, names=match_heuristics(top_only=False)
    ).select("names", "won", "runner_odds")
    top_runner_df = select_top_runners(
        with_columns(candidates, names=match_heuristics(top_only=True)), "names", "won"
    ).select(any_runner_df.columns)
    priced_df = any_runner_df.unionByName(top_runner_df).filter(
        "runner_odds IS NOT NULL"
    )
    return with_columns(priced_df, strategy="explode(names)", stake=str(FLAT_STAKE))


def compare_bet_modes(
    predictions: DataFrame, group_cols: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    """Sweep the thresholds for each ``bet_mode``: TOP bets only each race's top pick, and ANY bets every runner."""
    # Filtering on the lowest threshold first cannot promote another runner: all lower-ranked ones are dropped too.
    candidates = predictions.filter(
        meets_threshold_expr(min(thresholds), "calibrated_prob")
    )
    any_wagers = build_flat_wagers(candidates)
    # A race has a bet at a threshold if and only if its most probable wager qualifies, so these rows count races.
    race_max_probs = any_wagers.groupBy("market_id", *group_cols).agg(
        *named(probability="max(probability)")
    )
    top_wagers = build_flat_wagers(select_top_runners(candidates, "won", *group_cols))
    dfs_by_mode = dict(ANY=any_wagers, TOP=top_wagers, RACES=race_max_probs)
    wagers = union_by_name(
        *(with_columns(df, bet_mode=lit(mode)) for mode, df in dfs_by_mode.items())
    )
    race_count_expr = f"max(IF(bet_mode = 'RACES', bets, NULL)) OVER (PARTITION BY {', '.join([*group_cols, 'threshold_pct'])})"
    sweep_df = sweep(wagers, ["bet_mode", *group_cols], thresholds)
    return with_columns(
        sweep_df, races=f"IF(bet_mode = 'TOP', bets, {race_count_expr})"
    ).filter("bet_mode <> 'RACES'")


def backtest_skipped_picks(
    predictions: DataFrame, bets: DataFrame, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Simulate a flat stake on the top pick of every race without a bet, aggregated by venue and ``pass_reason``."""
    picks = select_top_runners(predictions, "venue", "race_grade", "won")
    skipped_picks = picks.join(
        bets.select("market_id").distinct(), "market_id", "left_anti"
    )
    reasons_df = with_columns(
        apply_betting_rule(skipped_picks, rule),
        pass_reason="IF(stake IS NULL, decision, 'QUALIFIED_NOT_BET')",
    )
    return (
        build_flat_wagers(reasons_df)
        .groupBy("venue", "pass_reason")
        .agg(
            *named(
                races="count(*)",
                wins="count_if(won)",
                profit=total("profit"),
                roi_pct=percent("sum(profit)", "sum(stake)"),
            )
        )
    )


def get_bet_candidates(
    predictions: DataFrame, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Return the scored runners within an odds band, with that band's ``stake`` and their ``predicted_profit``."""
    band_filter = " OR ".join(
        f"runner_odds BETWEEN {b.min_odds} AND {b.max_odds}"
        for b in rule.bands.values()
    )
    candidates = predictions.filter(f"calibrated_prob IS NOT NULL AND ({band_filter})")
    return with_columns(
        candidates, stake=band_stake_expr(rule), predicted_profit=predicted_profit(rule)
    )


def top_profit_levels(
    candidates: DataFrame, top_fraction: float, **aggregates: str
) -> DataFrame:
    """Return the distinct ``predicted_profit`` values in the top fraction, with ``profit_rank`` and a ``runners`` count.

    Ranks are derived from the candidate count per value. The values are whole cents between losing a
    stake and winning at the longest odds, about ten thousand under the standard rule, so the cost of
    the single-partition window does not grow with the number of candidates.
    """
    levels_df = candidates.groupBy("predicted_profit").agg(
        *named(runners="count(*)", **aggregates)
    )
    window_prefix = (
        "ORDER BY predicted_profit DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    ranked_df = with_columns(
        levels_df,
        profit_rank=f"sum(runners) OVER ({window_prefix} CURRENT ROW) - runners + 1",
        candidates=f"sum(runners) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
    )
    return ranked_df.filter(
        f"profit_rank = 1 OR profit_rank - 1 < {top_fraction} * (candidates - 1)"
    )


def filter_top_share(candidates: DataFrame, top_fraction: float) -> DataFrame:
    """Keep the top fraction of candidates and add ``profit_rank``. Ties are kept or dropped together."""
    levels_df = top_profit_levels(candidates, top_fraction).select(
        "predicted_profit", "profit_rank"
    )
    return lookup_join(candidates, materialize(levels_df), "predicted_profit")


def summarise_top_share(candidates: DataFrame, top_fraction: float) -> DataFrame:
    """Compute the top fraction's predicted profit cutoff and its runners' actual results in a single pass."""
    levels_df = top_profit_levels(
        candidates, top_fraction, wins="count_if(won)", profit=total(PROFIT_EXPR)
    )
    return levels_df.agg(
        *named(
            candidates="coalesce(max(candidates), 0)",
            cutoff="min(predicted_profit)",
            selected="coalesce(sum(runners), 0)",
            wins="coalesce(sum(wins), 0)",
            profit=total("profit"),
        )
    )
