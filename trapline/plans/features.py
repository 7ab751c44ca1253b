"""Jobs that compute features and win probabilities for logged races."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from trapline.config import STANDARD_RULE, BettingRule
from trapline.functions.expressions import with_columns
from trapline.functions.times import RACE_TIME_PARTS
from trapline.models.scoring import (
    BASE_MODEL,
    CALIBRATOR_MODEL,
    Scorer,
    TreeScorer,
    score_runners,
)
from trapline.operators import features
from trapline.operators.fields import Field
from trapline.operators.markets import explode_runners, parse_race_records
from trapline.sources.rules import load_latest_models
from trapline.sources.schemas import (
    FULL_PREDICTIONS,
    MODEL_TREES,
    PREDICTIONS,
    RACE_RECORDS,
)
from trapline.sources.store import Store, read_table, replace

RECORD = Field(("record_id",))

# Columns of the predictions table that are derived from its logged columns.
BACKFILLED = [
    name
    for name in dict.fromkeys(
        [*RACE_TIME_PARTS, *features.MODEL_FEATURES, *features.OPTIMIZER_FEATURES]
    )
    if name not in PREDICTIONS.columns
]


def _load_runner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # Deduplication partitions the records by id, and the per-race windows reuse that partitioning.
    races = parse_race_records(read_table(spark, data_dir, RACE_RECORDS))
    return features.get_scorable_runners(explode_runners(races), RECORD)


def market_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-level odds features for each logged race: favourite, spread, compression and competitiveness."""
    races = _load_runner_features(spark, data_dir).filter("runner_no = 0")
    return races.selectExpr("record_id", "market_id", *features.MARKET_FEATURES)


def runner_odds_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged runner's odds relative to the favourite, the second favourite and the race mean."""
    return _load_runner_features(spark, data_dir).selectExpr(
        "record_id", "selection_id", *features.ODDS_FEATURES
    )


def runner_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each logged runner's features from its starting box and the race's venue, grade and time."""
    return _load_runner_features(spark, data_dir).selectExpr(
        "record_id", "selection_id", *features.CONTEXT_FEATURES
    )


def predict_races(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    base_model: str = BASE_MODEL,
    calibrator_model: str = CALIBRATOR_MODEL,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Score every runner in the logged race records with the base model and the calibrator.

    Models are loaded by name from ``data_dir``, or from ``models_dir`` if given, where candidate models take
    precedence over the active ones. Passing ``scorer`` overrides both.
    """
    if not scorer:
        trees = (
            load_latest_models(spark, models_dir)
            if models_dir
            else read_table(spark, data_dir, MODEL_TREES)
        )
        scorer = TreeScorer.load(trees, base_model, calibrator_model)
    return score_runners(
        _load_runner_features(spark, data_dir), scorer, RECORD
    ).selectExpr(
        "record_id",
        "selection_id",
        "market_id",
        "runner_name",
        "trap",
        "runner_odds AS ltp",
        "base_prob",
        "calibrated_prob",
    )


def optimizer_features(
    spark: SparkSession, data_dir: str, *, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Compute model-versus-market features and the predicted profit for each stored prediction."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    features_df = features.with_optimizer_features(
        predictions, Field.checked(predictions), "prediction_id", rule
    )
    return features_df.selectExpr(*PREDICTIONS.key, *features.OPTIMIZER_FEATURES)


def market_implied_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline win probabilities from the stored odds, normalized to sum to one per race."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    baseline_df = features.with_market_probability(
        predictions, Field.checked(predictions)
    )
    return baseline_df.select(
        *PREDICTIONS.key, "implied_prob", "book_sum", "baseline_prob"
    )


def backfill_prediction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: BettingRule = STANDARD_RULE,
) -> DataFrame:
    """Overwrite the predictions table with all feature columns backfilled, so they can be queried in plain SQL.

    Logged columns are preserved, including nulls in the race context. Returns each runner's backfilled columns.
    """
    store = Store(spark, output_dir, data_dir)
    predictions = store.require(FULL_PREDICTIONS)
    field = Field.checked(predictions)
    logged_df = with_columns(
        predictions, logged=f"struct({', '.join(PREDICTIONS.columns)})"
    )
    features_df = features.with_features(
        logged_df, dataclasses.replace(field, table_rows=predictions.count())
    )
    features_df = features.with_optimizer_features(
        features_df, field, "prediction_id", rule
    )
    restored_df = features_df.drop(*PREDICTIONS.columns).select("*", "logged.*")
    store.commit(
        replace(FULL_PREDICTIONS, with_columns(restored_df, **RACE_TIME_PARTS))
    )
    return store.read(FULL_PREDICTIONS).selectExpr(*PREDICTIONS.key, *BACKFILLED)
