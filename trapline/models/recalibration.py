"""Probability calibration using logistic (Platt) scaling and isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from trapline.functions.expressions import create_literal_df, named

# The logistic fit clips probabilities to [PROB_EPSILON, 1 - PROB_EPSILON].
PROB_EPSILON = 0.001

# The isotonic lookup table has a probability resolution of 0.001.
GRID_STEPS = 1_000


def fit_logistic(
    runners: DataFrame, group_cols: Sequence[str], prob_col: str = "calibrated_prob"
) -> DataFrame:
    """Fit an ``intercept`` and a ``slope`` on the log-odds of each group's settled runners.

    An L2 penalty shrinks the coefficients towards the identity (0, 1), so a group with few runners or
    no winner still has a unique, stable fit. Runners are pre-aggregated by probability rounded to six
    decimal places. This keeps every group under a million rows regardless of input size, so a single
    task can run all its Newton iterations without another pass over the data.
    """
    clipped_prob = f"least(greatest(CAST({prob_col} AS DECIMAL(10,6)), {PROB_EPSILON}), {1 - PROB_EPSILON})"
    counts = (
        runners.where(f"won IS NOT NULL AND {prob_col} IS NOT NULL")
        .groupBy(*group_cols, *named(p=f"CAST({clipped_prob} AS DOUBLE)"))
        .agg(*named(runners="count(*)", wins="count_if(won)"))
    )

    def fit_group(group_key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        p, runner_counts, wins = (
            group_pdf.sort_values("p")[["p", "runners", "wins"]].to_numpy(float).T
        )
        design = np.column_stack([np.ones_like(p), np.log(p / (1 - p))])
        identity_theta = np.array([0.0, 1.0])

        def log_loss(theta: np.ndarray) -> float:
            log_odds = design @ theta
            return runner_counts @ np.logaddexp(0, log_odds) - wins @ log_odds

        def objective(theta: np.ndarray) -> float:
            return log_loss(theta) + ((theta - identity_theta) ** 2).sum() / 2

        theta = identity_theta
        for _ in range(100):
            calibrated = np.exp(-np.logaddexp(0, -design @ theta))
            gradient = (
                design.T @ (runner_counts * calibrated - wins) + theta - identity_theta
            )
            hessian = (
                design.T * (runner_counts * calibrated * (1 - calibrated))
            ) @ design + np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while objective(theta - step) > objective(theta):
                step /= 2
            theta = theta - step
            if np.abs(step).max() < 1e-10:
                break
        n = int(runner_counts.sum())
        return pd.DataFrame(
            [
                [
                    *group_key,
                    n,
                    int(wins.sum()),
                    *theta,
                    log_loss(identity_theta) / n,
                    log_loss(theta) / n,
                ]
            ]
        )

    key_schema = "".join(
        f"{name} {dtype}, " for name, dtype in counts.select(*group_cols).dtypes
    )
    fit_schema = "runners bigint, wins bigint, intercept double, slope double, loss_before double, loss_after double"
    return counts.groupBy(*group_cols).applyInPandas(fit_group, key_schema + fit_schema)


def grid_point(prob_expr: str) -> str:
    """Return a SQL expression for a decimal probability's index in the isotonic lookup table."""
    return f"CAST(floor({prob_expr} * {GRID_STEPS}) AS INT)"


def fit_isotonic(runners: DataFrame, prob_col: str = "base_prob") -> list[float | None]:
    """Fit a non-decreasing win rate for every grid point by least squares.

    Grid points without runners are forward-filled from the nearest trained point below, falling back
    to the lowest trained point. All values are None if there are no settled runners.
    """
    points_df = (
        runners.where(f"won IS NOT NULL AND {prob_col} BETWEEN 0 AND 1")
        .groupBy(*named(features=f"CAST({grid_point(prob_col)} AS DOUBLE)"))
        .agg(*named(label="count_if(won) / count(*)", weight="count(*)"))
    )
    # Safe to collect: there is at most one row per grid point, regardless of the number of runners.
    points = sorted(points_df.collect())
    if not points:
        return [None] * (GRID_STEPS + 1)
    model = IsotonicRegression(weightCol="weight").fit(
        create_literal_df(runners.sparkSession, points, dict(points_df.dtypes))
    )
    trained_points = np.array([point.features for point in points])
    fitted_rates = np.interp(
        trained_points, model.boundaries.toArray(), model.predictions.toArray()
    )
    fill_indices = (
        np.searchsorted(trained_points, np.arange(GRID_STEPS + 1), side="right") - 1
    )
    return fitted_rates[fill_indices.clip(0)].tolist()
