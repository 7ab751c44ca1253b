import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, expr
from pytest import approx

from tests.rows import at, exact, make_prediction, race
from tests.support import TABLES, assert_same_rows, index_by_key, load, records
from trapline.config import STANDARD_RULE, TRAINING_CUTOFF
from trapline.functions.expressions import with_columns
from trapline.models.scoring import sigmoid
from trapline.models.training import (
    BoostingParams,
    spark_model_to_ensemble,
    fit_ensembles,
)
from trapline.models.trees import Split, predict_raw_scores
from trapline.operators.features import MODEL_FEATURES
from trapline.plans import calibration, training
from trapline.plans.betting import process_races_scheduled
from trapline.plans.features import predict_races
from trapline.plans.improvement import retrain_and_reoptimize
from trapline.sources.rules import (
    CANDIDATE_FEATURE_LISTS,
    CONFIRMED_STRATEGIES,
    load_published_rule,
)
from trapline.sources.schemas import MODEL_TREES
from trapline.sources.store import Store, read_table


def log_loss(outcomes: list[tuple[bool, float]]) -> float:
    return -sum(math.log(p if won else 1 - p) for won, p in outcomes) / len(outcomes)


def win_rate_before(predictions: pa.Table, cutoff: datetime) -> tuple[int, float]:
    won = predictions.filter(
        (pc.field("race_time") < cutoff) & pc.field("runner_odds").is_valid()
    )["won"].drop_null()
    return len(won), pc.mean(won).as_py()


def flip_results_since(predictions: pa.Table, since: datetime) -> pa.Table:
    flipped = pc.xor(
        predictions["won"], pc.greater_equal(predictions["race_time"], since)
    )
    return predictions.set_column(predictions.column_names.index("won"), "won", flipped)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_logistic_recalibration_converges_to_zero_gradient(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    runners = [
        r
        for r in load(data_dir, "predictions").to_pylist()
        if None not in (r["won"], r["calibrated_prob"])
    ]
    fits = index_by_key(calibration.logistic_recalibration(spark, data_dir), "venue")
    assert fits.keys() == {runner["venue"] for runner in runners}
    for venue, fit in fits.items():
        won, p = np.array(
            [[r["won"], r["calibrated_prob"]] for r in runners if r["venue"] == venue],
            float,
        ).T
        p = p.clip(0.001, 0.999)
        log_odds = np.log(p / (1 - p))
        recalibrated = 1 / (1 + np.exp(-fit["intercept"] - fit["slope"] * log_odds))
        gradient = [
            (recalibrated - won).sum() + fit["intercept"],
            (recalibrated - won) @ log_odds + fit["slope"] - 1,
        ]
        assert gradient == approx([0, 0], abs=1e-5)
        assert (fit["runners"], fit["wins"]) == (len(won), won.sum())
        assert [fit["loss_before"], fit["loss_after"]] == approx(
            [log_loss([*zip(won, q)]) for q in (p, recalibrated)]
        )
        assert fit["loss_after"] <= fit["loss_before"]


def test_isotonic_map_is_saved_for_every_grid_point(spark, tables, out):
    training_period = dict(race_time=datetime(2025, 6, 1))
    results = [(0.2, False), (0.3, True), (0.4, False), (0.4009, False), (0.9, True)]
    runners = [
        make_prediction(n, str(n), base_prob=exact(p), won=won, **training_period)
        for n, (p, won) in enumerate(results)
    ]
    calibration.isotonic_recalibration(spark, tables(predictions=runners), out)
    isotonic_map = index_by_key(
        read_table(spark, out, calibration.ISOTONIC_MAP),
        "grid_point",
        "recalibrated_prob",
    )
    assert [isotonic_map[point] for point in range(1001)] == approx(
        [0] * 300 + [1 / 3] * 600 + [1] * 101
    )


def test_exported_trees_match_spark_model_probabilities(spark):
    train_df = spark.range(600).selectExpr(
        "CAST(id % 17 AS DOUBLE) AS x",
        "IF(id % 3 = 0, 'A6', 'D5') AS grade",
        "CAST(id % 17 + id % 3 * 4 > id % 19 AS INT) AS label",
    )
    train_df = with_columns(
        train_df, features=array_to_vector(expr("array(x, IF(grade = 'A6', 1D, 0D))"))
    )
    model = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.4).fit(train_df)
    exported = spark_model_to_ensemble(
        model, [Split("x"), Split("grade", category="A6")], scale=2
    )
    assert exported.features == ["grade", "x"]
    scored_df = with_columns(
        model.transform(train_df),
        theirs=vector_to_array(col("probability"))[1],
        sums=predict_raw_scores([exported]),
    )
    assert (
        scored_df.selectExpr(f"max(abs(theirs - {sigmoid('sums[0]')}))").first()[0]
        < 1e-12
    )


@pytest.mark.parametrize("rare_venue_wins", [True, False])
def test_model_learns_edge_at_rarest_of_forty_venues(spark, rare_venue_wins):
    runners_df = spark.range(8_000).selectExpr(
        "IF(id < 100, '', 'V' || id % 39) AS venue_abbr",
        "id AS race_time",
        "id % 7 AS field_size",
        f"IF(id < 100, {rare_venue_wins}, id % 2 = 0) AS won",
    )
    ensembles = fit_ensembles(
        runners_df,
        "won",
        ["venue_abbr", "field_size"],
        [BoostingParams(trees=2, depth=1, step=0.5)],
    )
    scored_df = with_columns(runners_df, sums=predict_raw_scores(ensembles)).selectExpr(
        "venue_abbr = ''", f"round({sigmoid('sums[0]')}, 1)"
    )
    assert set(scored_df.collect()) == {
        (False, 0.5),
        (True, 0.9 if rare_venue_wins else 0.1),
    }


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory) -> tuple[str, pa.Table]:
    out = str(tmp_path_factory.mktemp("trained"))
    return out, training.train_win_models(spark, medium_dir, out).toArrow()


@pytest.mark.parametrize("score", ["new_base_prob", "new_calibrated_prob"])
def test_retrained_models_beat_base_rate_on_holdout_races(trained, medium_dir, score):
    rows = records(trained[1])
    assert all(0 < row[score] < 1 for row in rows)
    _, base_rate = win_rate_before(load(medium_dir, "predictions"), TRAINING_CUTOFF)
    settled = [row for row in rows if row["won"] is not None]
    assert log_loss([(r["won"], r[score]) for r in settled]) < 0.98 * log_loss(
        [(r["won"], base_rate) for r in settled]
    )


def test_saved_models_include_features_and_metrics_and_can_score(
    spark, trained, small_dir
):
    out, _ = trained
    features = index_by_key(
        read_table(spark, out, CANDIDATE_FEATURE_LISTS), "model_name", "features"
    )
    assert features.keys() == {"base", "calibrator"}
    assert all(
        names and set(names) <= set(MODEL_FEATURES) for names in features.values()
    )
    losses = index_by_key(
        read_table(spark, out, training.MODEL_EVALUATION), "score_name", "log_loss"
    )
    assert losses["new_calibrated"] < losses["logged_calibrated"]
    new_scores, old_scores = (
        predict_races(spark, small_dir, models_dir=folder).toArrow()
        for folder in (out, None)
    )
    assert new_scores.num_rows == old_scores.num_rows and pc.sum(
        new_scores["calibrated_prob"]
    ) != pc.sum(old_scores["calibrated_prob"])
    assert MODEL_TREES.name not in {table.name for table in Store(spark, out).tables()}


def test_holdout_labels_and_logged_scores_do_not_leak_into_training(
    spark, trained, medium_dir, tables
):
    altered = flip_results_since(
        load(medium_dir, "predictions"), TRAINING_CUTOFF
    ).drop_columns(["base_prob", "calibrated_prob"])
    rerun_df = training.train_win_models(spark, tables(predictions=altered[::-1]))
    assert_same_rows(rerun_df.drop("won"), trained[1].drop_columns("won"))


def test_walk_forward_beats_baseline_and_trains_only_on_earlier_months(
    spark, medium_dir, tables
):
    predictions = load(medium_dir, "predictions")
    scores = training.walk_forward_retraining(spark, medium_dir).toArrow()
    train_stats = {
        month: win_rate_before(predictions, datetime(month.year, month.month, 1))
        for month in scores["month_start"].unique().to_pylist()
    }
    rows = records(scores)
    is_scorable = (pc.field("race_time") >= datetime(2025, 7, 1)) & pc.field(
        "runner_odds"
    ).is_valid()
    assert len(rows) == predictions.filter(is_scorable).num_rows
    assert all(
        row["train_rows"] == train_stats[row["month_start"]][0]
        and 0 < row["win_prob"] < 1
        for row in rows
    )
    eval_rows = [
        row for row in rows if row["won"] is not None and row["train_rows"] >= 5_000
    ]
    baseline_loss = log_loss(
        [(row["won"], train_stats[row["month_start"]][1]) for row in eval_rows]
    )
    assert (
        log_loss([(row["won"], row["win_prob"]) for row in eval_rows])
        < 0.98 * baseline_loss
    )

    august = datetime(2025, 8, 1)
    september = datetime(2025, 9, 1)
    altered = flip_results_since(
        predictions.filter(pc.field("race_time") < september), august
    )
    rerun_df = training.walk_forward_retraining(spark, tables(predictions=altered))
    assert_same_rows(
        rerun_df.drop("won"),
        scores.filter(pc.field("month_start") < september.date()).drop_columns("won"),
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_profit_model_selects_top_fraction_regardless_of_ties(
    spark, request, folder, out
):
    selection_df = training.train_profit_model(
        spark, request.getfixturevalue(folder), out
    )
    rows = records(selection_df, "predicted_profit", "formula_profit", "selected")
    num_selected = -(-15 * len(rows) // 100)
    assert [row["selected"] for row in rows] == [False] * (len(rows) - num_selected) + [
        True
    ] * num_selected
    assert all(row["race_time"] >= TRAINING_CUTOFF for row in rows)
    evaluation = index_by_key(
        read_table(spark, out, training.PROFIT_MODEL_EVALUATION), "selected", "profit"
    )
    assert evaluation[True] == sum(
        row["actual_profit"] or 0 for row in rows if row["selected"]
    )
    assert read_table(spark, out, training.PROFIT_MODEL_TREES).count() > 0


def generate_biased_season(logged_prob_fn) -> dict[str, list[dict]]:
    """Generate races where all odds are 6 but trap 1 wins half the time. Only the races table records winners."""
    runners, races = [], []
    for race_idx in range(600):
        # Schedule five races a day so that the hour is uncorrelated with the winner.
        start_time, winner = at(-288 * race_idx), (
            1 if race_idx % 2 else 2 + race_idx // 10 % 5
        )
        races.append(
            race(str(race_idx), race_time=start_time, winner_selection_id=winner)
        )
        runners += [
            make_prediction(
                10 * race_idx + trap,
                str(race_idx),
                trap,
                6,
                logged_prob_fn(trap, winner),
                trap=trap,
                race_time=start_time,
            )
            for trap in range(1, 7)
        ]
    return dict(predictions=runners, races=races)


def test_profit_model_finds_edge_missed_by_logged_scores(spark, tables):
    season = generate_biased_season(lambda trap, winner: 0.2)
    winners = {row["market_id"]: row["winner_selection_id"] for row in season["races"]}
    runners = [
        dict(
            row,
            won=row["trap"] == winners[row["market_id"]],
            base_prob=exact(row["trap"] / 10),
        )
        for row in season["predictions"]
    ]
    selected_df = training.train_profit_model(
        spark, tables(predictions=runners)
    ).filter("selected")
    assert {row["selection_id"] for row in records(selected_df)} == {1}


def test_retraining_publishes_models_and_rule_for_real_edge(spark, tables, out):
    data_dir = tables(**generate_biased_season(lambda trap, winner: 0.2))
    strategies_df = retrain_and_reoptimize(spark, data_dir, out)
    unsegmented_df = strategies_df.filter(
        "venue IS NULL AND race_grade IS NULL AND field_size IS NULL"
    )
    band_strategy = unsegmented_df.filter("bet_mode = 'TOP'").first()
    assert (band_strategy.verdict, band_strategy.models_published) == (
        "CONFIRMED",
        True,
    )
    assert (
        band_strategy.test_roi_pct == approx(200, abs=10)
        and 1 <= band_strategy.stake <= 10
    )
    rule = load_published_rule(Store(spark, out))
    assert (rule.midrange.min_probability, rule.midrange.stake) == (
        band_strategy.threshold_pct / 100,
        band_strategy.stake,
    )
    assert rule.longshot == STANDARD_RULE.switched_off().longshot
    assert (
        read_table(spark, out, training.MODEL_EVALUATION).first().runners
        == 6 * band_strategy.test_bets
    )
    assert read_table(spark, out, MODEL_TREES).count() > 0
    # A rerun trains identical models, which still beat the logged scores but not the published models.
    assert not any(
        row.models_published
        for row in retrain_and_reoptimize(spark, data_dir, out).collect()
    )


def test_scheduled_job_bets_on_strategies_confirmed_by_retraining(
    spark, medium_dir, out
):
    confirmed = records(
        retrain_and_reoptimize(spark, medium_dir, out).filter("verdict = 'CONFIRMED'")
    )
    assert confirmed and read_table(spark, out, CONFIRMED_STRATEGIES).count() == len(
        confirmed
    )
    stakes = [
        row["stake"] for row in records(process_races_scheduled(spark, medium_dir, out))
    ]
    assert len(stakes) - stakes.count(None) > 0.1 * len(stakes)


def test_retraining_keeps_current_models_when_candidates_are_not_better(
    spark, tables, out
):
    oracle_season = generate_biased_season(
        lambda trap, winner: 0.99 if trap == winner else 0.01
    )
    assert not any(
        row.models_published
        for row in retrain_and_reoptimize(spark, tables(**oracle_season), out).collect()
    )
    assert not {table.name for table in Store(spark, out).tables()} & {
        *TABLES,
        "betting_rule",
    }


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job",
    [
        training.train_win_models,
        training.walk_forward_retraining,
        training.train_profit_model,
        retrain_and_reoptimize,
    ],
)
def test_training_handles_edge_case_and_empty_tables(spark, together, folder, job):
    @together
    def check(folder, job):
        for row in records(job(spark, folder)):
            assert all(
                0 < value < 1 for name, value in row.items() if name.endswith("_prob")
            )
