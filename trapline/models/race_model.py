"""Race-level conditional logit model: a runner's win probability is its share of the field's total strength."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, expr, lit, zip_with

from trapline.functions.expressions import with_columns
from trapline.operators.fields import Field, field_by_field
from trapline.session import materialize

_CLIPPED_PROB_EXPR = "CAST(least(greatest(calibrated_prob, 0.001), 0.999) AS DOUBLE)"

FEATURE_EXPRS = {
    "log_odds": "ln(runner_odds)",
    "logged_log_odds": f"ln({_CLIPPED_PROB_EXPR} / (1 - {_CLIPPED_PROB_EXPR}))",
    **{f"trap_{trap}": f"IF(trap = {trap}, 1D, 0D)" for trap in range(1, 9)},
}

# Only runners that pass this filter count as part of a field.
USABLE_RUNNER_FILTER = "runner_odds > 0 AND calibrated_prob IS NOT NULL"

FEATURE_ARRAY_EXPR = f"array({', '.join(FEATURE_EXPRS.values())})"

# Newton's method stops once every weight update is below this tolerance. Convergence is quadratic, so the error is far smaller.
CONVERGED, MAX_STEPS = 1e-5, 60


@field_by_field
def described_fields(runners: DataFrame, field: Field) -> DataFrame:
    """Return the priced and scored runners with their ``features`` and their field's ``time`` and ``winner``.

    ``winner`` is the winner's feature vector, and is null unless the field is fully settled with exactly one winner.
    """
    aggregates = dict(
        time="max(race_time)",
        winner="max(IF(won, features, NULL))",
        _not_losers="count_if(won IS DISTINCT FROM false)",
    )
    aggregated = field.with_totals(
        with_columns(runners.filter(USABLE_RUNNER_FILTER), features=FEATURE_ARRAY_EXPR),
        aggregates,
        "runner_odds",
    )
    return with_columns(aggregated, winner="IF(_not_losers = 1, winner, NULL)").drop(
        "_not_losers"
    )


def dot_product(features_col: str, weights: np.ndarray) -> Column:
    products = zip_with(
        features_col, lit(weights.tolist()), lambda feature, weight: feature * weight
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _evaluate_objective(
    feature_diffs: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the L2-regularized loss, gradient and Hessian, aggregating within each field and then across fields.

    A runner's ``gap`` is its features minus the winner's, so the winner's strength is 1 and cannot underflow.
    """
    num_features, (rows, columns) = len(weights), np.triu_indices(len(weights))
    pairs = list(zip(rows, columns))
    agg_exprs = [
        "sum(strength) AS total",
        *(f"sum(strength * gap[{i}]) AS first_{i}" for i in range(num_features)),
        *(f"sum(strength * gap[{i}] * gap[{j}]) AS second_{i}_{j}" for i, j in pairs),
    ]
    fields = (
        with_columns(feature_diffs, strength=exp(dot_product("gap", weights)))
        .groupBy("market_id")
        .agg(*map(expr, agg_exprs))
    )
    sums = fields.selectExpr(
        "sum(ln(total))",
        *(f"sum(first_{i} / total)" for i in range(num_features)),
        *(
            f"sum((second_{i}_{j} - first_{i} * first_{j} / total) / total)"
            for i, j in pairs
        ),
    ).first()
    sums, hessian = np.array([total or 0.0 for total in sums]), np.zeros(
        (num_features, num_features)
    )
    hessian[rows, columns] = hessian[columns, rows] = sums[1 + num_features :]
    return (
        sums[0] + weights @ weights / 2,
        sums[1 : 1 + num_features] + weights,
        hessian + np.eye(num_features),
    )


def fit_race_model(fields: DataFrame) -> dict[str, float]:
    """Fit weights on :func:`described_fields` output, minimizing the winners' log loss plus half the squared L2 norm.

    Each Newton step is one pass over the runners and collects only a few dozen sums to the driver.
    """
    diff_expr = "zip_with(features, winner, (own, winning) -> own - winning) AS gap"
    feature_diffs = materialize(
        fields.filter("winner IS NOT NULL").selectExpr("market_id", diff_expr)
    )
    weights = np.zeros(len(FEATURE_EXPRS))
    step = np.zeros(len(FEATURE_EXPRS))
    loss = np.inf
    for _ in range(MAX_STEPS):
        trial_loss, gradient, hessian = _evaluate_objective(
            feature_diffs, weights + step
        )
        if trial_loss <= loss * (1 + 1e-12):
            weights = weights + step
            step = -np.linalg.solve(hessian, gradient)
            loss = trial_loss
        else:
            step = step / 2
        if np.abs(step).max() < CONVERGED:
            return dict(zip(FEATURE_EXPRS, (weights + step).tolist()))
    raise ArithmeticError(f"the race model has not converged after {MAX_STEPS} steps")


@field_by_field
def with_win_probabilities(
    fields: DataFrame, field: Field, weights: Mapping[str, float]
) -> DataFrame:
    """Add the model's ``win_prob``, plus ``price_prob`` and ``logged_prob``, each normalized to sum to 1 per field."""
    scored = with_columns(
        fields,
        _rating=dot_product(
            "features", np.array([weights[name] for name in FEATURE_EXPRS])
        ),
    )
    scored = field.with_totals(scored, dict(_best="max(_rating)"), "runner_odds")
    strengths = dict(
        win_prob="exp(_rating - _best)",
        price_prob="try_divide(1D, runner_odds)",
        logged_prob=_CLIPPED_PROB_EXPR,
    )
    totals = {f"_{name}": f"sum({strength})" for name, strength in strengths.items()}
    probabilities = {
        name: f"{strength} / _{name}" for name, strength in strengths.items()
    }
    return with_columns(
        field.with_totals(scored, totals, "runner_odds"), **probabilities
    ).drop("_rating", "_best", *totals)


def apply_race_model(
    runners: DataFrame, field: Field, weights: Mapping[str, float]
) -> DataFrame:
    """Replace ``calibrated_prob`` with the model's win probability, or null for runners without a price or a score."""
    scored = with_win_probabilities(
        with_columns(
            runners, features=f"IF({USABLE_RUNNER_FILTER}, {FEATURE_ARRAY_EXPR}, NULL)"
        ),
        field,
        weights,
    )
    return with_columns(scored, calibrated_prob="win_prob").select(*runners.columns)
