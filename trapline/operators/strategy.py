"""The betting rule: select each race's top runner and decide whether to bet on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from trapline.config import STANDARD_RULE, Band, BettingRule
from trapline.functions.expressions import with_columns, exact
from trapline.functions.money import AMOUNT_TYPE
from trapline.operators.rows import earliest_per_key

# The `strategy` value for bets triggered by published strategies.
CONFIRMED = "CONFIRMED"


def odds_band_expr(rule: BettingRule, build_expr: Callable[[str, Band], str]) -> str:
    """Return a CASE expression giving ``build_expr(strategy, band)`` for the band containing ``runner_odds``, or null."""
    branches = " ".join(
        f"WHEN runner_odds BETWEEN {band.min_odds} AND {band.max_odds} THEN {build_expr(strategy, band)}"
        for strategy, band in rule.bands.items()
    )
    return f"CASE {branches} END"


def band_strategy_expr(rule: BettingRule) -> str:
    """Return a SQL expression for the strategy of a runner's odds band, regardless of its probability."""
    return odds_band_expr(rule, lambda strategy, _: f"'{strategy}'")


def band_stake_expr(rule: BettingRule) -> str:
    """Return a SQL expression for the stake of a runner's odds band."""
    return f"CAST({odds_band_expr(rule, lambda _, band: str(band.stake))} AS {AMOUNT_TYPE})"


def qualifying_strategy_expr(rule: BettingRule) -> str:
    """Return a SQL expression for the strategy a pick qualifies for, or null if there is none."""
    return odds_band_expr(
        rule,
        lambda name, band: f"IF(calibrated_prob >= {band.min_probability}, '{name}', NULL)",
    )


def predicted_profit(rule: BettingRule) -> str:
    """Return a SQL expression for a runner's expected profit at its band's stake, or null outside the bands."""
    return f"CAST({band_stake_expr(rule)} * (calibrated_prob * runner_odds - 1) AS {AMOUNT_TYPE})"


def select_top_runners(
    scored_df: DataFrame,
    *columns: str,
    field: Sequence[str] = ("market_id",),
    runner_order: str = "prediction_id",
) -> DataFrame:
    """Select the given columns for the runner with the highest ``calibrated_prob`` in each ``field`` group.

    Ties go to the lowest ``runner_order``. A group with no scored runners yields a runner with a null probability.
    """
    select_cols = dict.fromkeys(
        [*field, runner_order, "calibrated_prob", "runner_odds", *columns]
    )
    order_by = ["calibrated_prob IS NULL", "-calibrated_prob", runner_order]
    return earliest_per_key(scored_df.selectExpr(*select_cols), field, order_by)


def apply_betting_rule(
    picks: DataFrame, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Add a ``decision`` to each pick, plus a ``strategy`` and ``stake`` for those that qualify as bets.

    The decision is either the bet subtype or the reason the pick was skipped.
    """
    odds = col("runner_odds")
    probability = col("calibrated_prob")
    strategy = col("strategy")
    is_preferred_grade = col("race_grade").isin(list(rule.preferred_grades))
    is_high_confidence = probability >= exact(rule.high_confidence)
    decision = (
        when(
            strategy == "MIDRANGE",
            when(is_preferred_grade, "MIDRANGE_PREFERRED").otherwise(
                "MIDRANGE_STANDARD"
            ),
        )
        .when(
            strategy == "LONGSHOT",
            when(is_high_confidence, "LONGSHOT_HIGH").otherwise("LONGSHOT_MEDIUM"),
        )
        .when(probability.isNull(), "NO_PROBABILITY")
        .when(odds.isNull(), "NO_PRICE")
        .when(expr(band_strategy_expr(rule)).isNotNull(), "PROBABILITY_TOO_LOW")
        .when(odds < exact(rule.midrange.min_odds), "ODDS_TOO_LOW")
        .otherwise("ODDS_TOO_HIGH")
    )
    classified_df = with_columns(
        picks,
        strategy=qualifying_strategy_expr(rule),
        win_probability="calibrated_prob",
    )
    return with_columns(
        classified_df,
        decision=decision,
        stake=f"IF(strategy IS NULL, NULL, {band_stake_expr(rule)})",
    )


def build_dry_run_bets(
    decisions: DataFrame, placed_time: str, series: str | None = None
) -> DataFrame:
    """Convert decisions that have a stake into simulated bets, with deterministic IDs that are stable across replays.

    Bets from a named ``series`` or a published strategy get their own ID prefix to avoid colliding with the rule's bets.
    """
    series_prefix = (
        lit(series) if series else when(col("strategy") == CONFIRMED, CONFIRMED)
    )
    return with_columns(
        decisions.filter("stake IS NOT NULL"),
        bet_id=concat_ws("_", lit("DRY"), series_prefix, "market_id", "selection_id"),
        strategy_subtype="decision",
        expected_value="CAST(win_probability * runner_odds - 1 AS DECIMAL(10,4))",
        status="'SIMULATED'",
        dry_run="true",
        placed_time=placed_time,
    )
