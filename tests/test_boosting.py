"""Check that jointly trained models match individual Spark ML fits while using far fewer passes over the data."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from tests.rows import at, make_prediction
from trapline.functions.expressions import with_columns
from trapline.models.training import (
    MAX_BINS,
    MISSING_SENTINEL,
    BoostingParams,
    TrainingSet,
    spark_model_to_ensemble,
    fit_ensembles,
)
from trapline.models.trees import Split, predict_raw_scores
from trapline.operators.rows import union_by_name
from trapline.plans.training import walk_forward_retraining


def test_monthly_models_share_training_passes(spark, tables, request):
    runners = [
        make_prediction(
            10 * race + trap,
            str(race),
            trap,
            trap=trap,
            won=trap == race % 7 % 3,
            race_time=at(-2_000 * race),
        )
        for race in range(140)
        for trap in range(3)
    ]
    params = BoostingParams(trees=10, depth=2, step=0.3, min_leaf_rows=5)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", request.node.name)
    try:
        scores_df = walk_forward_retraining(
            spark, tables(predictions=runners), min_train_rows=30, model=params
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    num_months = scores_df.select("month_start").distinct().count()
    assert num_months >= 5
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup(request.node.name))
        < num_months * params.trees * params.depth
    )


@pytest.mark.parametrize(
    "label, estimator, scale", [("won", GBTClassifier, 2), ("profit", GBTRegressor, 1)]
)
def test_model_for_each_training_window_matches_spark_ml(
    spark, label, estimator, scale
):
    runners_df = spark.range(42_000).selectExpr(
        "id AS race_time",
        "CASE WHEN id < 6000 THEN 0 WHEN id < 18000 THEN 1 ELSE 2 END AS period",
        "IF(id % 11 = 0, NULL, pmod(hash(id), 997) / 10 - 20) AS gap",
        "pmod(hash(id, 1), 6) AS runner_box",
        "IF(id % 13 = 0, NULL, 'A' || pmod(hash(id, 2), 3)) AS race_grade",
    )
    win_pct_expr = "20 + abs(coalesce(gap, 50)) / 3 + 3 * runner_box + IF(race_grade = 'A1', 20, 0)"
    runners_df = with_columns(
        runners_df, won=f"pmod(hash(race_time, 3), 100) < {win_pct_expr}"
    )
    runners_df = with_columns(runners_df, profit="IF(won, 10D * runner_box, -10D)")
    params = BoostingParams(trees=3, depth=3, step=0.4)
    windows = [[0], [0, 1], [0, 1, 2]]
    training_set = TrainingSet(
        runners_df, label, ["gap", "runner_box", "race_grade"], period="period"
    )
    ensembles = training_set.fit([(params, window) for window in windows])

    one_hot_grades = ", ".join(
        f"IF(race_grade = 'A{grade}', 1D, 0D)" for grade in range(3)
    )
    vectors_df = with_columns(
        runners_df,
        place=f"xxhash64(race_time, {label}, gap, runner_box, race_grade)",
        label=f"CAST({label} AS DOUBLE)",
        features=array_to_vector(
            expr(
                f"array(coalesce(gap, {MISSING_SENTINEL}), runner_box, {one_hot_grades})"
            )
        ),
    )
    period_dfs = [
        vectors_df.filter(f"period = {period}").repartition(n, "place")
        for period, n in enumerate([1, 1, 2])
    ]
    period_dfs = [
        df.sortWithinPartitions("place").select("label", "features").cache()
        for df in period_dfs
    ]
    splits = [
        Split("gap"),
        Split("runner_box"),
        *(Split("race_grade", category=f"A{grade}") for grade in range(3)),
    ]
    gbt_params = dict(
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.step,
        maxBins=MAX_BINS,
    )
    for window, ensemble in zip(windows, ensembles):
        spark_model = estimator(
            **gbt_params, minInstancesPerNode=params.min_leaf_rows, seed=0
        ).fit(union_by_name(*period_dfs[: len(window)]))
        scored_df = with_columns(
            runners_df,
            sums=predict_raw_scores(
                [ensemble, spark_model_to_ensemble(spark_model, splits, scale)]
            ),
        )
        assert ensemble.features == ["gap", "race_grade", "runner_box"]
        assert scored_df.selectExpr("max(abs(sums[0] - sums[1]))").first()[0] < 1e-7
    for df in period_dfs:
        df.unpersist()


def test_rejects_null_labels(spark):
    runners_df = spark.range(4).selectExpr(
        "id AS race_time", "id AS gap", "nullif(id, 0) > 1 AS won"
    )
    with pytest.raises(ValueError, match="won is null"):
        fit_ensembles(
            runners_df, "won", ["gap"], [BoostingParams(trees=1, depth=1, step=0.5)]
        )
