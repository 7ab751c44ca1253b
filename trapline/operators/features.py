"""Model features, derived in the same way for live races, logged records and stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trapline.config import STANDARD_RULE, BettingRule
from trapline.functions.expressions import with_columns
from trapline.functions.names import DEFAULT_DISTANCE, UNKNOWN
from trapline.functions.times import RACE_TIME_PARTS
from trapline.operators.fields import Field, field_by_field
from trapline.operators.strategy import predicted_profit

# Odds thresholds for the flag features, and the minimum number of competitive runners in a competitive field.
COMPETITIVE_ODDS = 4.0
LONGSHOT_ODDS = 10.0
WEAK_FAVORITE_ODDS = 2.5
DOMINANT_FAVORITE_ODDS = 1.8
LOWEST_ODDS = 1.01
COMPETITIVE_FIELD_THRESHOLD = 4

# Advantage score for each starting box. Unlisted or null boxes get the default.
BOX_SCORES = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.85, 5: 0.8, 6: 0.75}
DEFAULT_BOX_SCORE = 0.7


def _safe_divide_expr(numerator: str, divisor: str) -> str:
    return f"IF({divisor} > 0, {numerator} / {divisor}, NULL)"


def _flag_expr(condition: str) -> str:
    return f"coalesce({condition}, false)"


_FIELD_AGGREGATES = {
    "_runners": "count(*)",
    "_priced": "count(price)",
    "_competitive": f"count_if(price <= {COMPETITIVE_ODDS})",
    "_longest": "max(price)",
    # Joint favourites tie at rank 1 and rank 2 is skipped, so the second price equals the first.
    "_second": "max(IF(runner_odds_rank <= 2, price, NULL))",
    "favorite_bsp": "min(price)",
    "mean_bsp": "avg(price)",
    "bsp_std": "stddev_samp(price)",
}

_FIELD_EXPRS = {
    "runners_in_field": "CAST(_runners AS INT)",
    "num_competitive": "CAST(_competitive AS INT)",
    "odds_range": "_longest - favorite_bsp",
    "second_favorite_bsp": "IF(_priced > 1 OR _runners = 1, _second, NULL)",
    "bsp_std": "IF(_priced > 1 AND _longest = favorite_bsp, 0, bsp_std)",
}

# Reference prices that each runner's price is compared with.
_REFERENCE_ODDS_COLUMNS = {
    "favorite": "favorite_bsp",
    "mean": "mean_bsp",
    "second": "second_favorite_bsp",
}

_ODDS_COMPARISON_EXPRS = {
    f"odds_vs_{name}_{suffix}": expr
    for name, reference_col in _REFERENCE_ODDS_COLUMNS.items()
    for suffix, expr in (
        ("diff", f"price - {reference_col}"),
        ("ratio", _safe_divide_expr("price", reference_col)),
    )
}

_PRICE_EXPRS = {
    "odds_std": "bsp_std",
    "odds_cv": _safe_divide_expr("bsp_std", "mean_bsp"),
    "market_compression": _safe_divide_expr("mean_bsp", "bsp_std"),
    "favorite_dominance": _safe_divide_expr("favorite_bsp", "mean_bsp"),
    "competitive_field": f"num_competitive >= {COMPETITIVE_FIELD_THRESHOLD}",
    "runner_implied_prob": _safe_divide_expr("1", "price"),
    "runner_log_odds": f"ln(IF(price < {LOWEST_ODDS}, {LOWEST_ODDS}D, price))",
    **_ODDS_COMPARISON_EXPRS,
    "longshot": _flag_expr(f"price > {LONGSHOT_ODDS}"),
    "weak_favorite": _flag_expr(
        f"price = favorite_bsp AND price > {WEAK_FAVORITE_ODDS}"
    ),
    "dominant_favorite": _flag_expr(
        f"price = favorite_bsp AND price < {DOMINANT_FAVORITE_ODDS}"
    ),
}

_BOX_WHEN_CLAUSES = " ".join(
    f"WHEN {box} THEN {score}D" for box, score in BOX_SCORES.items()
)

_CONTEXT_EXPRS = {
    "venue_abbr": f"upper(left(coalesce(venue, '{UNKNOWN}'), 4))",
    "race_grade": f"coalesce(race_grade, '{UNKNOWN}')",
    "race_category": f"coalesce(race_grade, '{UNKNOWN}')",
    "distance": f"coalesce(distance, {DEFAULT_DISTANCE})",
    "race_hour": RACE_TIME_PARTS["race_hour"],
    "is_weekend": RACE_TIME_PARTS["is_weekend"],
    "runner_box": "trap",
    "box_position_score": f"CASE trap {_BOX_WHEN_CLAUSES} ELSE {DEFAULT_BOX_SCORE}D END",
    "box_inside": _flag_expr("trap <= 2"),
    "box_middle": _flag_expr("trap IN (3, 4)"),
    "box_outside": _flag_expr("trap >= 5"),
}

MARKET_FEATURES = (
    "field_size",
    "favorite_bsp",
    "mean_bsp",
    "bsp_std",
    "odds_std",
    "odds_range",
    "second_favorite_bsp",
    "market_compression",
    "favorite_dominance",
    "odds_cv",
    "num_competitive",
    "competitive_field",
)
ODDS_FEATURES = (
    "runner_odds",
    "runner_implied_prob",
    "runner_log_odds",
    "runner_odds_rank",
    *_ODDS_COMPARISON_EXPRS,
    "longshot",
    "weak_favorite",
    "dominant_favorite",
)
CONTEXT_FEATURES = tuple(_CONTEXT_EXPRS)

# All features available to a win model. None depends on an id, a result or another model's score.
MODEL_FEATURES = (*MARKET_FEATURES, *ODDS_FEATURES, *CONTEXT_FEATURES)
CATEGORICAL_FEATURES = ("venue_abbr", "race_grade", "race_category")

OPTIMIZER_FEATURES = (
    "favorite_prob",
    "prob_spread",
    "prob_odds_gap",
    "rank_by_prob",
    "rank_discrepancy",
    "predicted_profit",
    "is_favorite",
    "is_longshot",
    "competitive_runners",
    "is_competitive_field",
)

_IMPLIED_PROBABILITY_EXPR = _safe_divide_expr("1", "CAST(runner_odds AS DOUBLE)")


@field_by_field
def with_price_features(runners: DataFrame, field: Field) -> DataFrame:
    """Add the market and odds features. Unpriced runners count towards field size but not price statistics."""
    ranked = field.with_rank(
        with_columns(runners, price="CAST(runner_odds AS DOUBLE)"),
        "runner_odds_rank",
        "price",
    )
    with_stats = with_columns(
        field.with_totals(ranked, _FIELD_AGGREGATES, order="price"), **_FIELD_EXPRS
    )
    return with_columns(with_stats, **_PRICE_EXPRS).drop(
        "price", *(name for name in _FIELD_AGGREGATES if name[0] == "_")
    )


def with_features(runners: DataFrame, field: Field) -> DataFrame:
    """Add all of ``MODEL_FEATURES``, with defaults for missing context."""
    return with_columns(
        with_price_features(runners, field),
        field_size="runners_in_field",
        **_CONTEXT_EXPRS,
    )


def get_scorable_runners(runners: DataFrame, field: Field) -> DataFrame:
    """Return the runners with their features, excluding fields in which no runner has a price."""
    return with_features(runners, field).filter("favorite_bsp IS NOT NULL")


@field_by_field
def with_optimizer_features(
    scored: DataFrame,
    field: Field,
    runner_order: str,
    rule: BettingRule = STANDARD_RULE,
) -> DataFrame:
    """Add ``OPTIMIZER_FEATURES``, which compare each runner's model probability with its market odds."""
    ranked = field.with_rank(
        field.with_rank(scored, "rank_by_prob", "-calibrated_prob"),
        "_odds_rank",
        "runner_odds",
    )
    favorite_tiebreaker = (
        f"IF(_odds_rank = 1, struct(trap IS NULL, trap, {runner_order}), NULL)"
    )
    aggregates = {
        "favorite_prob": f"min_by(calibrated_prob, {favorite_tiebreaker})",
        "_likeliest": "max(calibrated_prob)",
        "_least_likely": "min(calibrated_prob)",
        "competitive_runners": f"count_if(runner_odds <= {COMPETITIVE_ODDS})",
    }
    return with_columns(
        field.with_totals(ranked, aggregates, order="runner_odds"),
        prob_spread="CAST(_likeliest - _least_likely AS DECIMAL(10,6))",
        prob_odds_gap=f"calibrated_prob - {_IMPLIED_PROBABILITY_EXPR}",
        rank_discrepancy="_odds_rank - rank_by_prob",
        predicted_profit=predicted_profit(rule),
        is_favorite=_flag_expr("_odds_rank = 1"),
        is_longshot=_flag_expr(f"runner_odds > {LONGSHOT_ODDS}"),
        competitive_runners="CAST(competitive_runners AS INT)",
        is_competitive_field=f"competitive_runners >= {COMPETITIVE_FIELD_THRESHOLD}",
    ).drop("_odds_rank", "_likeliest", "_least_likely")


@field_by_field
def with_market_probability(runners: DataFrame, field: Field) -> DataFrame:
    """Add ``implied_prob``, the field's ``book_sum`` and their ratio ``baseline_prob``, which sums to one per field."""
    with_implied = with_columns(runners, implied_prob=_IMPLIED_PROBABILITY_EXPR)
    with_book_sum = field.with_totals(
        with_implied, {"book_sum": "sum(implied_prob)"}, order="implied_prob"
    )
    return with_columns(with_book_sum, baseline_prob="implied_prob / book_sum")
