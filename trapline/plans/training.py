"""Retraining the models on settled races, and testing them on later ones."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from trapline.config import STANDARD_RULE, TOP_SHARE, TRAINING_CUTOFF, BettingRule
from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.money import AMOUNT_TYPE, percent, total
from trapline.functions.times import month_start
from trapline.models.scoring import TreeScorer, sigmoid
from trapline.models.training import (
    BASE_BOOSTING_PARAMS,
    CALIBRATOR_BOOSTING_PARAMS,
    WIN_FEATURES,
    BoostingParams,
    TrainingSet,
    fit_ensembles,
)
from trapline.models.trees import Ensemble, ensembles_to_df, predict_raw_scores
from trapline.operators.backtests import PROFIT_EXPR, get_bet_candidates
from trapline.operators.calibration import log_loss
from trapline.operators.features import (
    MARKET_FEATURES,
    MODEL_FEATURES,
    OPTIMIZER_FEATURES,
    CATEGORICAL_FEATURES,
    get_scorable_runners,
    with_optimizer_features,
)
from trapline.operators.fields import Field
from trapline.operators.form import FORM_FEATURES
from trapline.operators.rows import union_by_name
from trapline.operators.running import with_row_number
from trapline.plans.form import FORM_MODEL_TREES, PAST_FORM, form_changes
from trapline.session import materialize
from trapline.sources.rules import CANDIDATE_MODEL_TREES, model_changes
from trapline.sources.schemas import MODEL_TREES, PREDICTIONS, Table
from trapline.sources.store import Store, read_table, replace

log = logging.getLogger(__name__)

MODEL_EVALUATION = Table(
    "model_evaluation",
    ("score_name",),
    dict(score_name="string", runners="bigint", log_loss="double"),
)

PROFIT_MODEL_TREES = MODEL_TREES.renamed("profit_model_trees")

PROFIT_MODEL_EVALUATION = Table(
    "profit_model_evaluation",
    ("selected",),
    dict(
        selected="boolean",
        runners="bigint",
        wins="bigint",
        profit="decimal(18,2)",
        roi_pct="double",
    ),
)

WALK_FORWARD_SCORES = Table(
    "walk_forward_scores",
    PREDICTIONS.key,
    dict(
        market_id="string",
        selection_id="bigint",
        month_start="date",
        train_rows="bigint",
        won="boolean",
        win_prob="double",
    ),
)

IS_PRICED = "runner_odds IS NOT NULL"

PROFIT_FEATURES = (
    "base_prob",
    "calibrated_prob",
    "runner_odds",
    *OPTIMIZER_FEATURES,
    *MARKET_FEATURES,
)

# Individual results are mostly noise, so the profit model is small and uses a low learning rate.
PROFIT_BOOSTING = BoostingParams(trees=6, depth=2, step=0.3, min_leaf_rows=200)


def build_prediction_features(predictions: DataFrame) -> DataFrame:
    """Return the runners with their scoring features, renaming the logged scores to ``logged_*``."""
    return get_scorable_runners(predictions, Field.checked(predictions)).selectExpr(
        "prediction_id",
        *PREDICTIONS.key,
        "race_time",
        "venue",
        "won",
        "base_prob AS logged_base_prob",
        "calibrated_prob AS logged_calibrated_prob",
        *MODEL_FEATURES,
    )


def holdout_log_losses(rescored: DataFrame) -> DataFrame:
    """Compute the log loss of the new, logged and any published scores over settled runners with a logged score.

    Older logs lack the base probability, so its loss may cover fewer ``runners``.
    """
    score_columns = {
        "new_base": "base_prob",
        "new_calibrated": "calibrated_prob",
        "logged_base": "logged_base_prob",
        "logged_calibrated": "logged_calibrated_prob",
        **(
            {"published_calibrated": "published_prob"}
            if "published_prob" in rescored.columns
            else {}
        ),
    }
    stack_args = ", ".join(
        f"'{name}', count({column}), {log_loss(column)}"
        for name, column in score_columns.items()
    )
    return rescored.dropna(subset=["won", "logged_calibrated_prob"]).selectExpr(
        f"stack({len(score_columns)}, {stack_args}) AS ({', '.join(MODEL_EVALUATION.columns)})"
    )


def train_win_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = TRAINING_CUTOFF,
    base: BoostingParams = BASE_BOOSTING_PARAMS,
    calibrator: BoostingParams = CALIBRATOR_BOOSTING_PARAMS,
    past_form: bool = False,
) -> DataFrame:
    """Retrain the base model and calibrator on races before ``train_before``, save them, and score the holdout races.

    The models are saved as candidates, which any job can load through its ``models_dir``. They are not used for
    betting, since no threshold has been tuned on their scores. Their holdout log loss is saved to
    ``model_evaluation`` alongside that of the logged probabilities.

    With ``past_form``, form features for dog, venue, grade and draw replace the one-hot venue and grade features, so
    the cardinality of venues and grades is unlimited. These models are saved separately, for ``FormScorer.load``.
    """
    store = Store(spark, output_dir, data_dir)
    runners = build_prediction_features(store.require(PREDICTIONS)).filter(IS_PRICED)
    features = WIN_FEATURES
    if past_form:
        store.commit(*form_changes(store.require(PREDICTIONS)))
        runners = runners.join(store.read(PAST_FORM), list(PAST_FORM.key))
        features = [
            name
            for name in (*WIN_FEATURES, *FORM_FEATURES)
            if name not in CATEGORICAL_FEATURES
        ]
    runners = materialize(runners)
    is_before_cutoff = col("race_time") < moment(train_before)
    train_df = runners.filter(is_before_cutoff).filter("won IS NOT NULL")
    fitted_scorer = TreeScorer(
        *fit_ensembles(train_df, "won", features, [base, calibrator])
    )
    if past_form:
        store.commit(
            replace(FORM_MODEL_TREES, ensembles_to_df(spark, fitted_scorer.models))
        )
    else:
        store.commit(*model_changes(spark, fitted_scorer, as_candidate=True))

    saved_scorer = TreeScorer.load(
        store.read(FORM_MODEL_TREES if past_form else CANDIDATE_MODEL_TREES)
    )
    rescored = materialize(
        saved_scorer.score(runners.filter(~is_before_cutoff)).drop(
            *MODEL_FEATURES, *FORM_FEATURES
        )
    )
    store.commit(replace(MODEL_EVALUATION, holdout_log_losses(rescored)))
    for row in store.read(MODEL_EVALUATION).collect():
        log.info("held-out log loss of %s on %d runners: %s", *row)
    return rescored.selectExpr(
        *PREDICTIONS.key,
        "won",
        "base_prob AS new_base_prob",
        "calibrated_prob AS new_calibrated_prob",
    )


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    *,
    min_train_rows: int = 500,
    model: BoostingParams = CALIBRATOR_BOOSTING_PARAMS,
) -> DataFrame:
    """Score each month with a model trained only on the preceding months, so backtests have no look-ahead bias.

    Features are built and binned once, and all monthly models are trained in the same passes over the data.
    """
    features_df = build_prediction_features(
        read_table(spark, data_dir, PREDICTIONS)
    ).filter(IS_PRICED)
    runners = materialize(
        with_columns(features_df, month_start=month_start("race_time"))
    )
    train_rows: dict[date, int] = {}
    cumulative_settled = 0
    for month, settled_count in sorted(
        runners.groupBy("month_start").agg(count("won")).collect()
    ):
        if cumulative_settled >= min_train_rows:
            train_rows[month] = cumulative_settled
        cumulative_settled += settled_count

    def score_month(month: date, ensemble: Ensemble) -> DataFrame:
        raw_scores = with_columns(
            runners.filter(f"month_start = DATE '{month}'"),
            sums=predict_raw_scores([ensemble]),
        )
        scored = with_columns(
            raw_scores, train_rows=lit(train_rows[month]), win_prob=sigmoid("sums[0]")
        )
        return WALK_FORWARD_SCORES.conform(scored)

    train_df = runners.filter(
        f"won IS NOT NULL AND month_start < DATE '{max(train_rows, default=date.min)}'"
    )
    training_set = TrainingSet(train_df, "won", WIN_FEATURES, period="month_start")
    models = training_set.fit(
        [
            (model, [period for period in training_set.periods if period < month])
            for month in train_rows
        ]
    )
    return union_by_name(
        WALK_FORWARD_SCORES.empty(spark), *map(score_month, train_rows, models)
    )


def train_profit_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = TRAINING_CUTOFF,
    share: float = TOP_SHARE,
    model: BoostingParams = PROFIT_BOOSTING,
    rule: BettingRule = STANDARD_RULE,
) -> DataFrame:
    """Train the betting optimizer, which predicts a bettable runner's profit, and select the top ``share`` of runners.

    The model learns the profit at the band's stake from the logged probabilities and market features of races
    before ``train_before``. Returns every bettable runner in the holdout races with the ``formula_profit`` implied
    by its probability, the model's ``predicted_profit``, whether it is ``selected`` and, once settled, its
    ``actual_profit``. A small model gives many runners the same score, so ties are broken by ``formula_profit``
    and then by key. Saves the model and the ROI of selected and unselected runners.
    """
    store = Store(spark, output_dir, data_dir)
    predictions = store.require(PREDICTIONS)
    field = Field.checked(predictions)
    features_df = with_optimizer_features(
        get_scorable_runners(predictions, field), field, "prediction_id", rule
    )
    candidates = get_bet_candidates(features_df, rule)
    base_columns = (*PREDICTIONS.key, "race_time", "stake", "won")
    candidates = materialize(
        candidates.selectExpr(
            *base_columns,
            f"CAST({PROFIT_EXPR} AS {AMOUNT_TYPE}) AS actual_profit",
            *PROFIT_FEATURES,
        )
    )
    is_before_cutoff = col("race_time") < moment(train_before)
    train_df = candidates.filter(is_before_cutoff).filter("won IS NOT NULL")
    models = fit_ensembles(train_df, "actual_profit", PROFIT_FEATURES, [model])

    # Clip the prediction: a bet cannot lose more than its stake or win more than its odds pay.
    clipped_profit = f"CAST(least(greatest(sums[0], -stake), stake * (runner_odds - 1)) AS {AMOUNT_TYPE})"
    holdout_df = with_columns(
        candidates.filter(~is_before_cutoff), sums=predict_raw_scores(models)
    ).selectExpr(
        *base_columns,
        "runner_odds",
        "actual_profit",
        "predicted_profit AS formula_profit",
        f"{clipped_profit} AS predicted_profit",
    )
    holdout_df = materialize(
        with_columns(
            holdout_df,
            from_best="struct(-predicted_profit AS predicted, -formula_profit AS formula)",
        )
    )
    ranked = with_columns(
        with_row_number(holdout_df, ["from_best", *PREDICTIONS.key]),
        selected=f"step - 1 < {share} * {holdout_df.count()}",
    )
    metrics = named(
        runners="count(*)",
        wins="count_if(won)",
        profit=total("actual_profit"),
        roi_pct=percent("sum(actual_profit)", "sum(stake)"),
    )
    store.commit(
        replace(PROFIT_MODEL_TREES, ensembles_to_df(spark, {"profit": models[0]})),
        replace(
            PROFIT_MODEL_EVALUATION,
            ranked.filter("won IS NOT NULL").groupBy("selected").agg(*metrics),
        ),
    )
    return ranked.selectExpr(
        *PREDICTIONS.key,
        "race_time",
        "runner_odds",
        "stake",
        "formula_profit",
        "predicted_profit",
        "selected",
        "won",
        "actual_profit",
    )
