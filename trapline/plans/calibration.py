"""Jobs that evaluate calibration and recalibrate the logged probabilities."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from trapline.config import TRAINING_CUTOFF
from trapline.functions.expressions import with_columns, moment
from trapline.models.recalibration import fit_isotonic, fit_logistic, grid_point
from trapline.operators.calibration import (
    MODEL_SCORES,
    compute_score_metrics,
    compute_reliability_curve,
)
from trapline.sources.schemas import PREDICTIONS, Table
from trapline.sources.store import Store, read_table, replace

ISOTONIC_MAP = Table(
    "isotonic_map", ("grid_point",), dict(grid_point="int", recalibrated_prob="double")
)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with actual win rates by probability bucket, for both models."""
    return compute_reliability_curve(read_table(spark, data_dir, PREDICTIONS))


def calibration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models and the market-implied probabilities on the same set of runners."""
    has_all_scores = (
        "base_prob IS NOT NULL AND calibrated_prob IS NOT NULL AND runner_odds >= 1"
    )
    score_exprs = {**MODEL_SCORES, "market": "1 / CAST(runner_odds AS DOUBLE)"}
    return compute_score_metrics(
        read_table(spark, data_dir, PREDICTIONS).filter(has_all_scores), score_exprs
    )


def logistic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-venue intercept and slope on the model's log-odds to correct overconfidence."""
    return fit_logistic(read_table(spark, data_dir, PREDICTIONS), ["venue"])


def isotonic_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit an isotonic regression of win rate on base probability, save it, and apply it to the holdout races."""
    store = Store(spark, output_dir, data_dir)
    predictions = store.require(PREDICTIONS).filter("base_prob IS NOT NULL")
    is_train = col("race_time") < moment(train_before)
    isotonic_map = ISOTONIC_MAP.of(
        spark, list(enumerate(fit_isotonic(predictions.filter(is_train))))
    )
    store.commit(replace(ISOTONIC_MAP, isotonic_map))
    holdout = with_columns(
        predictions.filter(~is_train), grid_point=grid_point("base_prob")
    )
    # Safe to broadcast: the lookup table has 1,001 rows regardless of input size.
    recalibrated = holdout.join(broadcast(isotonic_map), "grid_point", "left")
    return recalibrated.select(*PREDICTIONS.key, "base_prob", "recalibrated_prob")
