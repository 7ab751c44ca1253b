"""Check the race model against a local NumPy fit, and past-form features for data leakage."""

from collections import defaultdict

import numpy as np
import pytest

from tests.rows import at, make_prediction
from tests.support import assert_same_rows, index_by_key, load, records, run_sql
from trapline.config import TRAINING_CUTOFF
from trapline.functions.expressions import with_columns
from trapline.models.scoring import TreeScorer
from trapline.models.training import BoostingParams, fit_ensembles
from trapline.operators import form
from trapline.plans.betting import process_races_scheduled
from trapline.plans.features import predict_races
from trapline.plans.form import (
    RACE_MODEL,
    RACE_MODEL_EVALUATION,
    FormScorer,
    RaceScorer,
    past_form_features,
    train_race_model,
)
from trapline.plans.form_sql import PAST_FORM_FEATURES
from trapline.plans.risk import allocate_race_stakes
from trapline.plans.training import train_win_models
from trapline.sources.schemas import MODEL_TREES, PREDICTIONS
from trapline.sources.store import read_table


def build_feature_matrix(runners: list[dict]) -> np.ndarray:
    clipped_probs = np.clip(
        [float(row["calibrated_prob"]) for row in runners], 0.001, 0.999
    )
    one_hot_traps = [[row["trap"] == trap for trap in range(1, 9)] for row in runners]
    return np.column_stack(
        [
            np.log([float(row["runner_odds"]) for row in runners]),
            np.log(clipped_probs / (1 - clipped_probs)),
            one_hot_traps,
        ]
    )


def softmax_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(features @ weights) / np.exp(features @ weights).sum()


def fit_reference_model(data_dir: str) -> dict[tuple, float]:
    runners_by_race, train_races, holdout_races, weights = (
        defaultdict(list),
        [],
        [],
        np.zeros(10),
    )
    for row in load(data_dir, "predictions").to_pylist():
        if (row["runner_odds"] or 0) > 0 and row["calibrated_prob"] is not None:
            runners_by_race[row["market_id"]].append(row)
    for runners in runners_by_race.values():
        labels = [row["won"] for row in runners]
        if max(row["race_time"] for row in runners) >= TRAINING_CUTOFF:
            holdout_races.append(runners)
        elif None not in labels and sum(labels) == 1:
            train_races.append((build_feature_matrix(runners), np.array(labels)))
    for _ in range(12):
        gradient, hessian = weights.copy(), np.eye(10)
        for features, won in train_races:
            probs = softmax_probabilities(features, weights)
            gradient += (probs - won) @ features
            hessian += features.T @ (np.diag(probs) - np.outer(probs, probs)) @ features
        weights -= np.linalg.solve(hessian, gradient)
    scored = (
        pair
        for runners in holdout_races
        for pair in zip(
            runners, softmax_probabilities(build_feature_matrix(runners), weights)
        )
    )
    return {
        (row["market_id"], row["selection_id"], row["won"]): prob
        for row, prob in scored
    }


def test_race_model_matches_reference_fit_and_beats_logged_probabilities(
    spark, medium_dir, odd_dir, out
):
    for data_dir in (odd_dir, medium_dir):
        actual = {
            row[:3]: row.win_prob
            for row in train_race_model(spark, data_dir, out).collect()
        }
        assert actual and actual == pytest.approx(
            fit_reference_model(data_dir), rel=1e-7
        )
    losses = index_by_key(
        read_table(spark, out, RACE_MODEL_EVALUATION), "score_name", "loss_per_race"
    )
    assert (
        losses.keys() == {"race_model", "prices", "logged"}
        and losses["race_model"] < losses["logged"]
    )


def test_probabilities_are_uniform_without_training_races(
    spark, tables, out, empty_dir
):
    data_dir = tables(
        predictions=[
            make_prediction(dog, "r", dog, 2 + dog, 1, won=dog == 0) for dog in range(4)
        ]
    )
    assert index_by_key(
        train_race_model(spark, data_dir, out), "selection_id", "win_prob"
    ) == dict.fromkeys(range(4), 0.25)
    assert set(
        index_by_key(read_table(spark, out, RACE_MODEL), "feature", "weight").values()
    ) == {0}
    assert train_race_model(spark, empty_dir).isEmpty()


def test_past_form_includes_only_races_at_least_46_minutes_old(spark, tables):
    start_offsets = {
        "first": 0,
        "too soon": 45.99,
        "just in time": 46,
        "much later": 500,
    }
    runners = [
        make_prediction(0, race, 7, race_time=at(offset), won=race != "too soon")
        for race, offset in start_offsets.items()
    ]
    actual = index_by_key(
        past_form_features(spark, tables(predictions=runners)),
        "market_id",
        "dog_runs",
        "dog_rate",
    )
    assert actual == {
        "first": (0, 1 / 6),
        "too soon": (0, 1 / 6),
        "just in time": (1, 2 / 7),
        "much later": (3, 3 / 9),
    }


def test_past_form_is_independent_of_block_count_and_matches_totals_for_new_races(
    spark, odd_dir
):
    history_df = read_table(spark, odd_dir, PREDICTIONS)
    assert_same_rows(
        form.past_form(history_df, blocks=19), run_sql(odd_dir, PAST_FORM_FEATURES)
    )
    new_races_df = with_columns(
        history_df,
        market_id="'new ' || market_id",
        race_time="TIMESTAMP_NTZ '2099-01-01'",
        won="NULL",
    )
    point_in_time_df = form.past_form(history_df.unionByName(new_races_df)).filter(
        "startswith(market_id, 'new ')"
    )
    from_totals_df = form.with_current_form(new_races_df, form.form_totals(history_df))
    assert_same_rows(from_totals_df.select(point_in_time_df.columns), point_in_time_df)


def test_high_cardinality_grades_require_past_form_encoding(spark):
    runners_df = spark.range(200_000).selectExpr(
        "CAST(id AS STRING) AS market_id",
        "1 AS selection_id",
        "CAST(id % 100000 AS STRING) AS race_grade",
        "TIMESTAMP_NTZ '2025-01-01' + INTERVAL 1 DAY * (id div 100000) AS race_time",
        "id % 5 = 0 AS won",
    )
    stump_params = BoostingParams(trees=1, depth=1, step=1)
    with pytest.raises(ValueError, match="past form"):
        fit_ensembles(runners_df, "won", ["race_grade"], [stump_params])
    features_df = runners_df.join(
        form.past_form(PREDICTIONS.conform(runners_df)), list(PREDICTIONS.key)
    )
    (model,) = fit_ensembles(
        features_df, "won", ["grade_rate", "venue_rate"], [stump_params]
    )
    assert list(model.features) == ["grade_rate"]


def test_models_trained_on_past_form_score_new_races(spark, small_dir, out):
    params = BoostingParams(trees=4, depth=3, step=0.5, min_leaf_rows=5)
    assert train_win_models(
        spark, small_dir, out, base=params, calibrator=params, past_form=True
    ).count()
    scorer = FormScorer.load(spark, out)
    assert set(scorer.trees.features) & set(form.FORM_FEATURES)
    decisions = records(
        process_races_scheduled(spark, small_dir, scorer=scorer).filter(
            "selection_id IS NOT NULL"
        )
    )
    assert decisions and all(0 < row["win_probability"] < 1 for row in decisions)


def test_saved_race_model_scores_new_races_and_allocates_stakes(
    spark, small_dir, odd_dir, out
):
    holdout_probs = {
        row[:2]: row.win_prob
        for row in train_race_model(spark, small_dir, out).collect()
    }
    allocation_probs = {
        row[:2]: row.win_prob
        for row in allocate_race_stakes(spark, small_dir, models_dir=out).collect()
    }
    common_keys = holdout_probs.keys() & allocation_probs.keys()
    assert common_keys and [
        allocation_probs[key] for key in common_keys
    ] == pytest.approx([holdout_probs[key] for key in common_keys], abs=1e-5)

    scorer = RaceScorer.load(
        spark, out, TreeScorer.load(read_table(spark, odd_dir, MODEL_TREES))
    )
    weights = [
        scorer.weights[name]
        for name in ("log_odds", "logged_log_odds", *(f"trap_{n}" for n in range(1, 9)))
    ]
    runners_by_race, expected = defaultdict(list), {}
    for row in records(
        predict_races(spark, odd_dir).withColumnRenamed("ltp", "runner_odds")
    ):
        expected[row["record_id"], row["selection_id"]] = None
        if (row["runner_odds"] or 0) > 0:
            runners_by_race[row["record_id"]].append(row)
    for record_id, runners in runners_by_race.items():
        exp_scores = np.exp(build_feature_matrix(runners) @ weights)
        expected |= {
            (record_id, row["selection_id"]): prob
            for row, prob in zip(runners, exp_scores / exp_scores.sum())
        }
    actual = {
        row[:2]: row.calibrated_prob
        for row in predict_races(spark, odd_dir, scorer=scorer).collect()
    }
    assert None in expected.values() and actual == pytest.approx(expected)
    assert (
        process_races_scheduled(spark, odd_dir, scorer=scorer)
        .filter("win_probability > 0")
        .count()
    )
