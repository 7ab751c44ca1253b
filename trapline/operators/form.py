"""Past-form features: point-in-time target encoding that uses only the results known at a race's decision time.

Unlike one-hot encoding, the cost of these features does not grow with the number of dogs, venues or draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trapline.config import RESULT_DELAY_MINUTES, Schedule
from trapline.functions.expressions import with_columns, named
from trapline.functions.times import minutes_interval
from trapline.operators.joins import lookup_join
from trapline.operators.rows import union_by_name
from trapline.operators.running import running_sums

# The columns that make up each category.
CATEGORIES = dict(
    dog="selection_id", venue="venue", grade="race_grade", draw="venue, distance, trap"
)

FORM_FEATURES = tuple(
    f"{category}_{measure}" for category in CATEGORIES for measure in ("runs", "rate")
)

# Results arrive some time after a race, and betting decisions are made shortly before the start.
RESULT_LAG_MINUTES = RESULT_DELAY_MINUTES + Schedule.target_minutes

# Smooth with a prior of one win in six runs, the win rate in an evenly matched field of the usual size.
SMOOTHED_WIN_RATE_EXPR = "(coalesce(wins, 0) + 1D) / (coalesce(runs, 0) + 6)"

FORM_AGGREGATES = dict(runs="count(*)", wins="count_if(won)")


def _value(category: str) -> str:
    return f"to_json(struct({CATEGORIES[category]}))"


def _unpivot_categories(runners: DataFrame, *columns: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{category}', {_value(category)}" for category in CATEGORIES
    )
    return runners.selectExpr(
        *columns, f"stack({len(CATEGORIES)}, {stack_args}) AS (category, value)"
    )


def past_form(
    predictions: DataFrame,
    lag_minutes: int = RESULT_LAG_MINUTES,
    blocks: int | None = None,
) -> DataFrame:
    """Compute each runner's run count and smoothed win rate per category, from races at least ``lag_minutes`` earlier.

    Results and runners are unioned into one timeline per category value, and running sums are computed in blocks. This
    avoids a join, so a hot key, such as a venue with a third of all races, does not cause skew.
    """
    if lag_minutes < 1:
        raise ValueError("a race's own result must not be known when it is decided")
    results = _unpivot_categories(
        predictions.filter("won IS NOT NULL"), "race_time", "won"
    )
    lagged = results.groupBy(
        "category",
        "value",
        *named(time=col("race_time") + minutes_interval(lag_minutes)),
    )
    runners = _unpivot_categories(
        predictions,
        "market_id",
        "selection_id",
        "race_time AS time",
        "0L AS runs",
        "0L AS wins",
    )
    # Result rows have a null market_id, so they sort before runner rows with the same timestamp.
    timeline = union_by_name(lagged.agg(*named(**FORM_AGGREGATES)), runners)
    order = ["time", "market_id", "selection_id"]
    cumulative = running_sums(
        timeline, ["category", "value"], order, blocks, runs="runs", wins="wins"
    )
    features = {
        f"{category}_{measure}": f"max(IF(category = '{category}', {expr}, NULL))"
        for category in CATEGORIES
        for measure, expr in dict(runs="runs", rate=SMOOTHED_WIN_RATE_EXPR).items()
    }
    return (
        cumulative.filter("market_id IS NOT NULL")
        .groupBy("market_id", "selection_id")
        .agg(*named(**features))
    )


def form_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate ``runs``, ``wins`` and ``last_race`` by ``category`` and ``value`` (a JSON object)."""
    results = _unpivot_categories(
        predictions.filter("won IS NOT NULL"), "race_time", "won"
    )
    return results.groupBy("category", "value").agg(
        *named(**FORM_AGGREGATES, last_race="max(race_time)")
    )


def with_current_form(runners: DataFrame, totals: DataFrame) -> DataFrame:
    """Add form features from precomputed ``totals``. The runners' races must be later than all races in the totals."""
    for category in CATEGORIES:
        category_totals = totals.filter(col("category") == category).selectExpr(
            "value AS _value", "runs", "wins"
        )
        joined = lookup_join(
            with_columns(runners, _value=_value(category)),
            category_totals,
            "_value",
            "left",
        )
        features = {
            f"{category}_runs": "coalesce(runs, 0)",
            f"{category}_rate": SMOOTHED_WIN_RATE_EXPR,
        }
        runners = with_columns(joined, **features).drop(*category_totals.columns)
    return runners
