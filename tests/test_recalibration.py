"""Tests for isotonic regression calibration."""

from pyspark.ml.regression import IsotonicRegression

from tests.rows import exact, make_prediction
from trapline.models.recalibration import fit_isotonic
from trapline.sources.schemas import PREDICTIONS
from trapline.sources.store import read_table


def test_single_task_isotonic_fit_receives_materialised_aggregates(
    spark, tables, monkeypatch
):
    fit_inputs = []
    original_fit = IsotonicRegression.fit
    monkeypatch.setattr(
        IsotonicRegression,
        "fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    runners = [
        make_prediction(n, str(n), won=n % 4 < n // 4)
        | dict(base_prob=exact(n // 4 / 4))
        for n in range(12)
    ]
    calibration_map = fit_isotonic(
        read_table(spark, tables(predictions=runners), PREDICTIONS)
    )
    assert [calibration_map[point] for point in (0, 250, 499, 500)] == [
        0,
        0.25,
        0.25,
        0.5,
    ]
    assert "Aggregate" not in fit_inputs[0]._jdf.queryExecution().analyzed().toString()
