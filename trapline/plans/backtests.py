"""Backtests of alternative betting rules, decision times and runner selections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from trapline.config import (
    CANDIDATE_STRATEGIES,
    RULE_VARIANTS,
    STANDARD_RULE,
    THRESHOLDS_PCT,
    TOP_SHARE,
    BettingRule,
    CandidateStrategy,
)
from trapline.functions.expressions import with_columns, create_literal_df
from trapline.models.scoring import Scorer, TreeScorer
from trapline.operators import backtests, processing
from trapline.operators.books import get_first_results_after_delay, get_result_snapshots
from trapline.operators.markets import with_cutoff
from trapline.operators.strategy import apply_betting_rule, select_top_runners
from trapline.sources.schemas import (
    BETS,
    BOOK_PRICES,
    MARKET_CATALOGUE,
    MODEL_TREES,
    PREDICTIONS,
)
from trapline.sources.store import read_table


def backtest_rule_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    variants: Mapping[str, BettingRule] = RULE_VARIANTS,
) -> DataFrame:
    """Backtest the betting rule and its variants over all logged races in a single pass."""
    picks = select_top_runners(read_table(spark, data_dir, PREDICTIONS), "won")
    report_keys = [
        (name, strategy) for name, rule in variants.items() for strategy in rule.bands
    ]
    return backtests.summarise_backtest(
        backtests.simulate_rule_bets(picks, variants),
        create_literal_df(
            spark, report_keys, dict(variant="string", strategy="string")
        ),
    )


def backtest_hunches(
    spark: SparkSession,
    data_dir: str,
    *,
    hunches: Mapping[str, CandidateStrategy] = CANDIDATE_STRATEGIES,
) -> DataFrame:
    """Backtest user-defined strategies at a flat stake, e.g. any D5 runner with a win probability of at least 30%."""
    bets = backtests.simulate_heuristic_bets(
        read_table(spark, data_dir, PREDICTIONS), hunches
    )
    return backtests.summarise_backtest(
        bets,
        create_literal_df(spark, [[name] for name in hunches], dict(strategy="string")),
    )


def backtest_any_runner(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Compare betting only on each race's top runner with betting on any qualifying runner, by grade and threshold."""
    comparison_df = backtests.compare_bet_modes(
        read_table(spark, data_dir, PREDICTIONS), ["race_grade"], thresholds
    )
    return comparison_df.selectExpr(
        "bet_mode",
        "race_grade",
        "threshold_pct",
        "bets",
        "races",
        "wins",
        "profit",
        "roi_pct",
    )


def missed_opportunities(
    spark: SparkSession, data_dir: str, *, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Report the hypothetical profit of top runners in races without a bet, by venue and skip reason."""
    return backtests.backtest_skipped_picks(
        read_table(spark, data_dir, PREDICTIONS),
        read_table(spark, data_dir, BETS),
        rule,
    )


def top_share_by_predicted_profit(
    spark: SparkSession, data_dir: str, *, share: float = TOP_SHARE
) -> DataFrame:
    """Select the top ``share`` of all bettable runners by predicted profit."""
    candidates = backtests.get_bet_candidates(read_table(spark, data_dir, PREDICTIONS))
    return backtests.filter_top_share(candidates, share).select(
        *PREDICTIONS.key, "predicted_profit", "profit_rank", "won"
    )


def approx_top_share(
    spark: SparkSession, data_dir: str, *, share: float = TOP_SHARE
) -> DataFrame:
    """Report the predicted-profit cutoff for the top ``share`` of runners and the performance of those selected."""
    return backtests.summarise_top_share(
        backtests.get_bet_candidates(read_table(spark, data_dir, PREDICTIONS)), share
    )


def feed_backtest_by_target(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[int] = (1, 2, 3),
    rule: BettingRule = STANDARD_RULE,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Replay the raw feeds from listing to settlement for each target decision time, in minutes before the race.

    All targets share a single scan of the price data.
    """
    targets = sorted(set(targets))
    scorer = scorer or TreeScorer.load(read_table(spark, data_dir, MODEL_TREES))
    books = read_table(spark, data_dir, BOOK_PRICES)
    listings = processing.get_bettable_markets(
        read_table(spark, data_dir, MARKET_CATALOGUE)
    )
    listings_with_cutoff = with_cutoff(
        with_columns(listings, target_minutes=explode(lit(targets))), "target_minutes"
    )
    scored_df = processing.score_races(
        processing.assemble_races_at_cutoff(listings_with_cutoff, books), scorer
    )
    bets = apply_betting_rule(
        processing.select_picks(scored_df, "race_grade", "race_time"), rule
    ).filter("stake IS NOT NULL")
    bets_with_results = with_columns(
        bets.join(
            get_first_results_after_delay(get_result_snapshots(books), listings),
            "market_id",
            "left",
        ),
        target_minutes="CAST((race_time - cutoff) div INTERVAL 1 MINUTE AS INT)",
        won="selection_id = winner_selection_id",
    )
    report_keys = [(target, strategy) for target in targets for strategy in rule.bands]
    return backtests.summarise_backtest(
        bets_with_results,
        create_literal_df(
            spark, report_keys, dict(target_minutes="int", strategy="string")
        ),
    )
