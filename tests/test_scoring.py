import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from tests.rows import SIMPLE_MODELS, record
from tests.support import index_by_key, data_folder
from trapline.functions.expressions import with_columns, create_literal_df
from trapline.models.scoring import (
    MarketScorer,
    PandasScorer,
    SparkMLScorer,
    TreeScorer,
)
from trapline.models.trees import (
    Ensemble,
    Split,
    Tree,
    ensembles_to_df,
    load_ensembles,
    predict_raw_scores,
)
from trapline.plans.features import predict_races
from trapline.sources.schemas import MODEL_TREES

MIXED_ENSEMBLE = Ensemble(
    (
        Tree(
            (Split("x", border=1.0), Split("grade", category="A6")),
            (0.0, 1.0, 2.0, 3.0),
        ),
        Tree((), (10.0,)),
    )
)


def test_splits_set_leaf_index_from_lowest_bit_and_treat_null_as_false(spark):
    rows = [(0, 1.0, "a6"), (1, 1.5, None), (2, None, "A6"), (3, 2.0, "A6")]
    df = create_literal_df(spark, rows, dict(leaf="int", x="double", grade="string"))
    raw_scores = index_by_key(
        with_columns(
            df,
            sums=predict_raw_scores([MIXED_ENSEMBLE, MIXED_ENSEMBLE.rescaled(0.5, 2)]),
        ),
        "leaf",
        "sums",
    )
    assert raw_scores == {leaf: [10 + leaf, 0.5 + 2 * (10 + leaf)] for leaf in range(4)}


def test_ensembles_round_trip_through_dataframe_with_numpy_leaf_values(spark):
    [loaded] = load_ensembles(
        ensembles_to_df(spark, {"mixed": MIXED_ENSEMBLE}), ["mixed"]
    )
    assert [Tree(splits, tuple(leaves)) for splits, leaves in loaded.trees] == list(
        MIXED_ENSEMBLE.trees
    )
    assert all(isinstance(tree.leaf_values, np.ndarray) for tree in loaded.trees)
    assert (
        TreeScorer(loaded, loaded).model_id
        == TreeScorer(MIXED_ENSEMBLE, MIXED_ENSEMBLE).model_id
    )


def test_scoring_raises_when_calibrator_is_missing(spark, tables):
    with pytest.raises(LookupError, match="calibrator"):
        predict_races(
            spark, tables(race_records=[record(1)], model_trees=SIMPLE_MODELS[:1])
        )


def test_model_with_unknown_feature_scores_no_rows_and_logs_feature_name(
    spark, tables, caplog
):
    unknown_feature_tree = dict(
        tree_id=9,
        model_name="candidate",
        splits=[dict(feature="dog_weight", border=30.0)],
        leaf_values=[0, 1],
    )
    data_dir = tables(
        race_records=[record(1)], model_trees=[*SIMPLE_MODELS, unknown_feature_tree]
    )
    assert predict_races(spark, data_dir).count() == 3
    assert predict_races(spark, data_dir, calibrator_model="candidate").count() == 0
    assert "dog_weight" in caplog.text


def test_loads_models_from_separate_directory(spark, tables, tmp_path):
    models_dir = data_folder(tmp_path / "models", **{MODEL_TREES.name: SIMPLE_MODELS})
    scored_df = predict_races(
        spark,
        tables(race_records=[record(1, prices=(None, 7.5, 15.0))]),
        models_dir=models_dir,
    )
    assert index_by_key(scored_df, "selection_id", "calibrated_prob") == approx(
        {1: 0.1, 2: 0.4, 3: 0.26}
    )


def test_market_scorer_uses_normalised_implied_probabilities(spark, tables):
    scored_df = predict_races(
        spark,
        tables(race_records=[record(1, prices=(2.0, 6.0, None))]),
        scorer=MarketScorer(),
    )
    assert index_by_key(scored_df, "selection_id", "calibrated_prob") == approx(
        {1: 0.75, 2: 0.25, 3: None}
    )


def test_pandas_scorer_accepts_any_model_with_predict_proba(spark, tables):
    class StubModel:
        def __init__(self, weight):
            self.weight = weight

        def predict_proba(self, pdf):
            assert pdf["longshot"].dtype == int
            win_prob = self.weight / pdf["runner_odds"] + 0.01 * pdf["longshot"]
            return np.column_stack([1 - win_prob, win_prob])

    scorer = PandasScorer(
        lambda: (StubModel(1.0), StubModel(0.5)), ["runner_odds", "longshot"]
    )
    scored_df = predict_races(
        spark, tables(race_records=[record(1, prices=(2.0, 20.0))]), scorer=scorer
    )
    actual = index_by_key(scored_df, "selection_id", "base_prob", "calibrated_prob")
    assert actual == {1: approx((0.5, 0.25)), 2: approx((0.06, 0.035))}


def test_spark_ml_scorer_accepts_fitted_pipelines(spark, tables):
    train_df = create_literal_df(
        spark,
        [(2.0, 1)] * 3 + [(2.0, 0), (20.0, 0)],
        dict(runner_odds="double", label="int"),
    )
    stages = [
        VectorAssembler(inputCols=["runner_odds"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    scorer = SparkMLScorer(model, model, ["runner_odds"])
    scored_df = predict_races(
        spark, tables(race_records=[record(1, prices=(2.0, 20.0))]), scorer=scorer
    )
    assert index_by_key(scored_df, "selection_id", "base_prob", "calibrated_prob") == {
        1: (0.75, 0.75),
        2: (0, 0),
    }
