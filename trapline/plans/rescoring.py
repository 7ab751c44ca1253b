"""Rescore stored races to measure the impact of new models and validate strategies against the new scores."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from trapline.config import (
    BETTING_START,
    MIN_BETS_TO_REPORT,
    FLAT_STAKE,
    THRESHOLDS_PCT,
    TRAINING_CUTOFF,
    BettingRule,
)
from trapline.functions.expressions import with_columns, exact, moment, named
from trapline.models.scoring import Scorer, TreeScorer, score_runners
from trapline.operators import luck, processing
from trapline.operators.features import MODEL_FEATURES, with_features
from trapline.operators.fields import Field
from trapline.operators.markets import with_cutoff
from trapline.operators.search import SEGMENT_COLUMNS, build_flat_wagers
from trapline.operators.segments import (
    COVERAGE_COLUMN_TYPES,
    confirmed_strategies,
    select_matching_runners,
    expand_bet_modes,
    with_segment,
)
from trapline.operators.strategy import (
    apply_betting_rule,
    build_dry_run_bets,
    select_top_runners,
)
from trapline.session import materialize
from trapline.sources.recording import Recording
from trapline.sources.rules import (
    CONFIRMED_STRATEGIES,
    load_latest_models,
    load_published_rule,
    load_published_strategies,
    system_changes,
)
from trapline.sources.schemas import (
    BOOK_PRICES,
    MARKET_CATALOGUE,
    MODEL_TREES,
    PREDICTIONS,
)
from trapline.sources.store import Store, read_table, replace

log = logging.getLogger(__name__)

DIMENSIONS = (*SEGMENT_COLUMNS, "distance_class")

# Prediction columns required by the strategy search, in addition to its dimensions.
WAGER_COLUMNS = (
    "prediction_id",
    *PREDICTIONS.key,
    "race_time",
    "distance",
    "runner_odds",
    "won",
)

RESCORED_PREDICTIONS = PREDICTIONS.renamed("rescored_predictions").with_columns(
    new_base_prob="double", new_calibrated_prob="double"
)

STRATEGY_LUCK = CONFIRMED_STRATEGIES.renamed("strategy_luck").with_columns(
    score="double", p_value="double", beats_luck="boolean"
)


def _load_scorer(store: Store, models_dir: str | None) -> TreeScorer:
    return TreeScorer.load(
        load_latest_models(store.spark, models_dir)
        if models_dir
        else store.read(MODEL_TREES)
    )


def _rescore(
    predictions: DataFrame,
    scorer: Scorer,
    kept: Sequence[str] = tuple(PREDICTIONS.columns),
) -> DataFrame:
    """Return the ``kept`` columns unchanged, plus both new probabilities (null if no runner in the race has a price)."""
    field = Field.checked(predictions)
    # Back up only the columns that features or scores overwrite, so that no others are duplicated in the shuffle.
    backup_cols = {
        name: f"stored_{name}"
        for name in kept
        if name in (*MODEL_FEATURES, "base_prob", "calibrated_prob")
    }
    features = with_features(
        with_columns(
            predictions, **{backup: name for name, backup in backup_cols.items()}
        ),
        field,
    )
    stored_cols = {name: backup_cols.get(name, name) for name in kept}
    new_prob_cols = {
        f"new_{name}": f"IF(favorite_bsp IS NULL, NULL, {name})"
        for name in ("base_prob", "calibrated_prob")
    }
    return score_runners(features, scorer, field).select(
        *named(**stored_cols, **new_prob_cols)
    )


def _market_decisions(runners: DataFrame, rule: BettingRule, prefix: str) -> DataFrame:
    """Return each market's top runner and betting decision, in columns whose names start with ``prefix``."""
    return apply_betting_rule(
        select_top_runners(runners, "selection_id", "race_grade", "base_prob"), rule
    ).selectExpr(
        "market_id",
        f"IF(win_probability IS NULL, NULL, selection_id) AS {prefix}_selection_id",
        f"IF(win_probability IS NULL, NULL, runner_odds) AS {prefix}_odds",
        f"base_prob AS {prefix}_base_prob",
        f"win_probability AS {prefix}_probability",
        f"decision AS {prefix}_decision",
    )


def rescore_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    rule: BettingRule = BettingRule(),
    scorer: Scorer | None = None,
) -> DataFrame:
    """Rescore the stored predictions and compare the old and new pick and decision for each race.

    Uses the published models, or the candidate models in ``models_dir``. Each runner's new probabilities are written
    alongside its stored ones to ``rescored_predictions``, and the change and bet counts are logged.
    """
    store = Store(spark, output_dir, data_dir)
    scorer = scorer or _load_scorer(store, models_dir)
    store.commit(
        replace(RESCORED_PREDICTIONS, _rescore(store.require(PREDICTIONS), scorer))
    )

    runners = store.read(RESCORED_PREDICTIONS)
    new_decisions = _market_decisions(
        with_columns(
            runners, base_prob="new_base_prob", calibrated_prob="new_calibrated_prob"
        ),
        rule,
        "new",
    )
    new_decisions = with_columns(
        new_decisions,
        new_decision="IF(new_probability IS NULL, 'NO_PRICE', new_decision)",
    )
    races = with_columns(
        _market_decisions(runners, rule, "old")
        .drop("old_base_prob")
        .join(new_decisions, "market_id"),
        pick_changed="NOT old_selection_id <=> new_selection_id",
        decision_changed="old_decision != new_decision",
    )
    races = materialize(races)
    is_bet = f"RLIKE '^({'|'.join(rule.bands)})'"
    conditions = (
        "pick_changed",
        "decision_changed",
        f"old_decision {is_bet}",
        f"new_decision {is_bet}",
    )
    counts = races.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()
    log.info(
        "%d picks and %d decisions would change; %d bets before, %d after", *counts
    )
    return races


def _compute_strategy_p_values(
    runners: DataFrame,
    wagers: DataFrame,
    dimensions: Sequence[str],
    thresholds: Sequence[int],
    min_bets: int,
) -> DataFrame:
    """Compute ``score`` and ``p_value``, adjusted for multiple testing, for each strategy with enough wagers."""
    win_probabilities = luck.with_chances(
        build_flat_wagers(runners).filter("runner_odds > 1"), Field.checked(runners)
    )
    simulation_input = wagers.join(
        win_probabilities.select("prediction_id", "chance", "lower", "upper"),
        "prediction_id",
    )
    test_results = luck.run_monte_carlo_test(
        simulation_input, dimensions, thresholds, min_bets, always=["bet_mode"]
    )
    return with_segment(test_results, dimensions).select(
        *CONFIRMED_STRATEGIES.key, "score", "p_value"
    )


def _confirm_and_publish(
    store: Store,
    scorer: TreeScorer,
    rule: BettingRule,
    bet_from: datetime,
    confirm_from: datetime = TRAINING_CUTOFF,
    dimensions: Sequence[str] = DIMENSIONS,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
    stake: float = FLAT_STAKE,
    significance: float | None = None,
) -> None:
    required_cols = [
        name for name in PREDICTIONS.columns if name in (*WAGER_COLUMNS, *dimensions)
    ]
    rescored = with_columns(
        _rescore(store.require(PREDICTIONS), scorer, required_cols),
        calibrated_prob="new_calibrated_prob",
    )
    runners = materialize(
        rescored.drop(*{"new_base_prob", "new_calibrated_prob"}.difference(dimensions))
    )
    wagers = build_flat_wagers(expand_bet_modes(runners, rule), stake).filter(
        col("race_time") < moment(bet_from)
    )
    period = when(col("race_time") < moment(confirm_from), "searched").otherwise(
        "confirmed"
    )
    confirmed = confirmed_strategies(
        with_columns(wagers, period=period), dimensions, thresholds, min_bets
    )
    confirmed = with_columns(confirmed, stake=exact(stake))
    significance_changes = []
    if significance is not None:
        p_values = _compute_strategy_p_values(
            runners, wagers, dimensions, thresholds, 2 * min_bets
        )
        result_cols = dict(
            beats_luck=f"coalesce(p_value <= {significance}D, false)",
            model_id=lit(scorer.model_id),
        )
        test_results = materialize(
            with_columns(
                confirmed.join(p_values, list(CONFIRMED_STRATEGIES.key), "left"),
                **result_cols,
            )
        )
        counts = test_results.selectExpr("count_if(beats_luck)", "count(*)").first()
        log.info("%d of %d confirmed strategies beat luck", *counts)
        confirmed = test_results.filter("beats_luck")
        significance_changes = [replace(STRATEGY_LUCK, test_results)]
    store.commit(*system_changes(scorer, rule, confirmed), *significance_changes)


def load_or_publish_system(
    store: Store, bet_from: datetime
) -> tuple[TreeScorer, BettingRule, DataFrame]:
    """Load the published models, rule and strategies, first confirming and publishing strategies if never done before."""
    scorer = _load_scorer(store, None)
    rule = load_published_rule(store)
    if store.find(CONFIRMED_STRATEGIES) is None:
        _confirm_and_publish(store, scorer, rule, bet_from)
    return scorer, rule, load_published_strategies(store, scorer)


def assemble_races_since(
    spark: SparkSession, folder: str, start: datetime, target_minutes: int
) -> DataFrame:
    """Assemble the win markets in ``folder``'s feeds that start at or after ``start``, each as of its cutoff."""
    catalogue = read_table(spark, folder, MARKET_CATALOGUE)
    books = read_table(spark, folder, BOOK_PRICES)
    listings = processing.get_bettable_markets(
        catalogue, wanted=col("race_time") >= moment(start)
    )
    return processing.assemble_races_at_cutoff(
        with_cutoff(listings, target_minutes), books
    )


def bet_confirmed_strategies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    confirm_from: datetime = TRAINING_CUTOFF,
    bet_from: datetime = BETTING_START,
    dimensions: Sequence[str] = DIMENSIONS,
    thresholds: Sequence[int] = THRESHOLDS_PCT,
    min_bets: int = MIN_BETS_TO_REPORT,
    stake: float = FLAT_STAKE,
    target_minutes: int = 1,
    models_dir: str | None = None,
    significance: float | None = None,
) -> DataFrame:
    """Search for strategies on the current model's scores, confirm them out of sample, publish them and simulate bets.

    A strategy must have at least ``min_bets`` bets and be profitable both before ``confirm_from`` and from then until
    ``bet_from``. Qualifying strategies are published with their model, and the main job uses them from then on. If
    ``models_dir`` is set, its candidate models are promoted and the betting rule is disabled, as it was tuned on
    different scores. Returns each matching runner in the feed's markets from ``bet_from`` onwards, with its best
    strategy. Each is stored as a simulated bet, even if its market already has other bets.

    With thousands of strategies, many are profitable in both periods by chance. If ``significance`` is set, only those
    whose p-value over both periods is at most that level are published. P-values come from rerunning the whole search
    with resampled winners. The test result for every confirmed strategy is written to ``strategy_luck``.
    """
    if significance is not None and not 0 < significance <= 1:
        raise ValueError(
            f"the significance must be above 0 and at most 1, not {significance}"
        )
    store = Store(spark, output_dir, data_dir)
    scorer = _load_scorer(store, models_dir)
    rule = load_published_rule(store)
    rule = rule.switched_off() if models_dir else rule
    search_args = (confirm_from, dimensions, thresholds, min_bets, stake, significance)
    _confirm_and_publish(store, scorer, rule, bet_from, *search_args)

    recording = Recording.of(
        store, assemble_races_since(spark, data_dir, bet_from, target_minutes), scorer
    )
    matched_runners = recording.with_standing(
        select_matching_runners(
            recording.scored, load_published_strategies(store, scorer), rule
        )
    )
    bets = recording.unless_stored(
        build_dry_run_bets(matched_runners, placed_time="cutoff")
    )
    store.commit(*recording.changes(bets, rule))
    return bets.select(
        *PREDICTIONS.key,
        "runner_odds",
        "win_probability",
        "stake",
        *COVERAGE_COLUMN_TYPES,
    )
