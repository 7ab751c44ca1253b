"""Model improvement pipeline: label results, retrain, search for strategies and publish those that pass validation."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trapline.config import MIN_BETS_TO_REPORT, Bankroll, BettingRule
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import AMOUNT_TYPE, percent
from trapline.models.recalibration import fit_logistic
from trapline.models.scoring import TreeScorer, find_missing_features
from trapline.models.training import (
    BASE_BOOSTING_PARAMS,
    CALIBRATOR_BOOSTING_PARAMS,
    WIN_FEATURES,
    fit_ensembles,
)
from trapline.operators import search
from trapline.operators.features import MODEL_FEATURES
from trapline.operators.joins import lookup_join
from trapline.operators.rows import earliest_per_key
from trapline.operators.search import SEGMENT_COLUMNS
from trapline.operators.segments import expand_bet_modes, with_segment
from trapline.plans.training import (
    IS_PRICED,
    MODEL_EVALUATION,
    build_prediction_features,
    holdout_log_losses,
)
from trapline.session import materialize
from trapline.sources.rules import load_published_rule, system_changes
from trapline.sources.schemas import BETS, MODEL_TREES, PREDICTIONS, RACES, Table
from trapline.sources.store import Store, replace

log = logging.getLogger(__name__)

STRATEGY_KEY = ("bet_mode", "strategy", *SEGMENT_COLUMNS)

STRATEGIES = Table(
    "strategies",
    STRATEGY_KEY,
    dict(
        bet_mode="string",
        strategy="string",
        venue="string",
        race_grade="string",
        field_size="int",
        threshold_pct="int",
        stake=AMOUNT_TYPE,
        verdict="string",
        tuning_bets="bigint",
        tuning_roi_pct="double",
        test_bets="bigint",
        test_roi_pct="double",
        placed_roi_pct="double",
        band_switched_off="boolean",
        models_published="boolean",
    ),
)

IS_USABLE = f"won IS NOT NULL AND {IS_PRICED}"

# Cumulative fractions of the settled runners, in chronological order, at which the training and tuning periods end.
TRAINING_END_FRACTION = 0.6
TUNING_END_FRACTION = 0.8

# At these odds, a well-calibrated model predicts probabilities far below the overconfident model's thresholds.
THRESHOLDS_PCT = (5, 8, 10, 12, 15, 18, 20, 25, 30, 35, 40, 45, 50)

# Use fractional Kelly staking, since an edge measured on historical races is usually overestimated.
KELLY_FRACTION = 0.25

# Strategies with a computed stake below this minimum have too small an edge to bet on.
MIN_STAKE = 1


def with_known_results(predictions: DataFrame, races: DataFrame) -> DataFrame:
    """Backfill ``won`` for unsettled runners whose race has a known winner."""
    joined = lookup_join(
        predictions,
        races.select("market_id", "winner_selection_id"),
        "market_id",
        "left",
    )
    return with_columns(joined, won="coalesce(won, selection_id = winner_selection_id)")


def with_periods(runners: DataFrame) -> DataFrame:
    """Add ``period``, a chronological split into 'training', 'tuning' and 'test' on day boundaries."""
    daily_counts = sorted(
        runners.filter(IS_USABLE)
        .groupBy(*named(day="CAST(race_time AS DATE)"))
        .count()
        .collect()
    )
    cumulative = list(accumulate(count for _, count in daily_counts))

    def get_end_date(fraction: float) -> date:
        return next(
            (
                day
                for (day, _), count in zip(daily_counts, cumulative)
                if count >= fraction * cumulative[-1]
            ),
            date.min,
        )

    return with_columns(
        runners,
        period=f"""CASE WHEN CAST(race_time AS DATE) <= DATE '{get_end_date(TRAINING_END_FRACTION)}' THEN 'training'
                        WHEN CAST(race_time AS DATE) <= DATE '{get_end_date(TUNING_END_FRACTION)}' THEN 'tuning'
                        ELSE 'test' END""",
    )


def retrain(runners: DataFrame) -> TreeScorer:
    """Fit both models on the training period, then rescale the calibrator with a logistic fit on the tuning period."""
    training = runners.filter("period = 'training'")
    base, calibrator = fit_ensembles(
        training,
        "won",
        WIN_FEATURES,
        [BASE_BOOSTING_PARAMS, CALIBRATOR_BOOSTING_PARAMS],
    )
    tuning = TreeScorer(base, calibrator).score(runners.filter("period = 'tuning'"))
    for correction in fit_logistic(tuning, ["period"]).collect():
        calibrator = calibrator.rescaled(correction.intercept, correction.slope)
    return TreeScorer(base, calibrator)


def evaluate_strategies(
    scored: DataFrame,
    rule: BettingRule,
    thresholds: Sequence[int],
    min_bets: int,
    bankroll: Bankroll,
) -> DataFrame:
    """Select the best threshold per odds band and segment on the tuning period, and evaluate it on the test period.

    Only strategies that are profitable in both periods get a stake: a fractional Kelly stake based on the tuning ROI
    at the band's maximum odds, capped at the bankroll's limit. The test period is only a pass/fail check.
    """
    wagers = search.build_flat_wagers(expand_bet_modes(scored, rule)).filter(
        "strategy IS NOT NULL"
    )
    dimensions = ["period", *STRATEGY_KEY]
    segments = [
        ("period", "bet_mode", "strategy", *subset)
        for subset in search.dimension_subsets(SEGMENT_COLUMNS, [0, 1])
    ]
    sweep_results = search.drop_null_segments(
        search.sweep(wagers, dimensions, thresholds, segments), dimensions
    )
    pivoted = sweep_results.groupBy(*STRATEGY_KEY, "dims", "threshold_pct").pivot(
        "period", ["tuning", "test"]
    )
    candidates = pivoted.agg(
        *named(bets="max(bets)", profit="max(profit)", roi_pct="max(roi_pct)")
    ).fillna(0, ["test_bets"])
    best = earliest_per_key(
        candidates.filter(f"tuning_bets >= {min_bets}"),
        STRATEGY_KEY,
        ["-tuning_roi_pct", "threshold_pct"],
    )
    max_odds_cases = " ".join(
        f"WHEN '{name}' THEN {band.max_odds}" for name, band in rule.bands.items()
    )
    kelly_pct = f"tuning_roi_pct / (CASE strategy {max_odds_cases} END - 1)"
    stake = f"{bankroll.start} * least({KELLY_FRACTION} * {kelly_pct}, {bankroll.max_stake_pct}) / 100"
    evaluated = with_columns(
        best,
        verdict=f"""CASE WHEN tuning_roi_pct <= 0 THEN 'UNPROFITABLE'
                         WHEN test_bets < {min_bets} THEN 'UNTESTED'
                         WHEN test_roi_pct <= 0 THEN 'FAILED_TEST'
                         WHEN {stake} < {MIN_STAKE} THEN 'MARGINAL'
                         ELSE 'CONFIRMED' END""",
    )
    return with_columns(
        evaluated, stake=f"CAST(IF(verdict = 'CONFIRMED', {stake}, 0) AS {AMOUNT_TYPE})"
    )


def load_active_scorer(store: Store) -> TreeScorer | None:
    """Load the scorer the betting jobs currently use, or return None if it is absent or needs missing features."""
    try:
        scorer = TreeScorer.load(store.read(MODEL_TREES))
    except LookupError:
        return None
    return None if find_missing_features(scorer) else scorer


def build_tuned_rule(rule: BettingRule, confirmed: DataFrame) -> BettingRule:
    """Apply the threshold and stake of each confirmed, unsegmented 'TOP' strategy to its band; disable other bands."""
    rule = rule.switched_off()
    is_unsegmented = " AND ".join(f"{name} IS NULL" for name in SEGMENT_COLUMNS)
    for row in confirmed.filter(f"bet_mode = 'TOP' AND {is_unsegmented}").collect():
        band = dataclasses.replace(
            rule.bands[row.strategy],
            min_probability=row.threshold_pct / 100,
            stake=float(row.stake),
        )
        rule = dataclasses.replace(rule, **{row.strategy.lower(): band})
    return rule


def retrain_and_reoptimize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
    bankroll: Bankroll = Bankroll(),
) -> DataFrame:
    """Run the full improvement pipeline and return every evaluated strategy with its verdict and stake.

    Settled races are split chronologically. New models are fitted on the training period, recalibration and the
    strategy search use the tuning period, and both models and strategies are evaluated on the test period.
    For comparison, ``placed_roi_pct`` is the ROI of the bets actually placed in the same odds band.

    The models are published with the confirmed strategies and a rule tuned on their scores, and the main job then
    bets those strategies. Bands without a confirmed strategy are disabled. Nothing is published unless a strategy is
    confirmed and the new calibrator has a lower test log loss than both the logged scores and the active models.
    """
    store = Store(spark, output_dir, data_dir)
    rule = load_published_rule(store)
    labelled = with_known_results(store.require(PREDICTIONS), store.require(RACES))
    runners = with_periods(materialize(build_prediction_features(labelled)))
    scorer = retrain(runners.filter(IS_USABLE))

    holdout = runners.filter("period <> 'training'")
    if active_scorer := load_active_scorer(store):
        holdout = active_scorer.score(holdout).withColumnRenamed(
            "calibrated_prob", "published_prob"
        )
    scored = materialize(
        scorer.score(holdout).drop(
            *set(MODEL_FEATURES) - {"runner_odds", "distance", *SEGMENT_COLUMNS}
        )
    )
    losses = materialize(
        holdout_log_losses(scored.filter(f"period = 'test' AND {IS_USABLE}"))
    )
    loss_by_score = {
        row.score_name: row.log_loss
        for row in losses.filter("endswith(score_name, 'calibrated')").collect()
    }
    new_loss = loss_by_score.pop("new_calibrated")

    strategies = materialize(
        evaluate_strategies(scored, rule, thresholds, min_bets, bankroll)
    )
    confirmed = strategies.filter("verdict = 'CONFIRMED'")
    enabled_bands = {
        row.strategy for row in confirmed.select("strategy").distinct().collect()
    }
    should_publish = (
        bool(enabled_bands)
        and new_loss is not None
        and new_loss < min(loss_by_score.values())
    )
    log.info(
        "log loss %s against %s; bands with a strategy: %s; published: %s",
        new_loss,
        loss_by_score,
        enabled_bands,
        should_publish,
    )

    placed_wagers = search.build_placed_wagers(store.require(BETS))
    placed_roi = placed_wagers.groupBy("strategy").agg(
        *named(placed_roi_pct=percent("sum(profit)", "sum(stake)"))
    )
    report = with_columns(
        strategies.join(placed_roi, "strategy", "left"),
        band_switched_off=lit(should_publish) & ~col("strategy").isin(*enabled_bands),
        models_published=lit(should_publish),
    )
    changes = [replace(STRATEGIES, report), replace(MODEL_EVALUATION, losses)]
    if should_publish:
        strategies_to_publish = with_columns(
            with_segment(confirmed, ["strategy", *SEGMENT_COLUMNS]),
            searched_bets="tuning_bets",
            searched_profit="tuning_profit",
            confirmed_bets="test_bets",
            confirmed_profit="test_profit",
        )
        changes += system_changes(
            scorer, build_tuned_rule(rule, confirmed), strategies_to_publish
        )
    store.commit(*changes)
    return store.read(STRATEGIES)
