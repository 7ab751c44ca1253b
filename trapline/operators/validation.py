"""Validate rows against the database table constraints. Invalid rows are quarantined, never dropped."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from trapline.functions.expressions import with_columns

# Maximum length, in characters, of each text column.
TEXT_LIMITS = {
    "bet_id": 100,
    "market_id": 50,
    "session_id": 50,
    "market_name": 200,
    "event_name": 200,
    "venue": 50,
    "country_code": 5,
    "race_grade": 20,
    "status": 20,
    "runner_name": 100,
}


def too_long_expr(*columns: str) -> str:
    return " OR ".join(f"length({name}) > {TEXT_LIMITS[name]}" for name in columns)


# Rule names mapped to their violation conditions. As with SQL constraints, nulls pass range and length checks.
LISTING_RULES = {
    "NO_EVENT": "event_name IS NULL",
    "NO_VENUE": "venue IS NULL",
    "BAD_TIME": "race_time IS NULL",
    "NO_RUNNERS": "num_runners = 0",
}
RACE_RULES = {
    "BAD_TIME": "race_time IS NULL",
    "NO_VENUE": "venue IS NULL",
    "TOO_LONG": too_long_expr(
        "market_id",
        "session_id",
        "market_name",
        "event_name",
        "venue",
        "country_code",
        "race_grade",
        "status",
    ),
}
PREDICTION_RULES = {
    "NO_MARKET": "market_id IS NULL",
    "NO_SELECTION": "selection_id IS NULL",
    "BAD_TIME": "race_time IS NULL",
    "BAD_TRAP": "trap NOT BETWEEN 1 AND 8",
    "BAD_PROBABILITY": "calibrated_prob NOT BETWEEN 0 AND 1",
    "TOO_LONG": too_long_expr(
        "market_id", "session_id", "venue", "race_grade", "runner_name"
    ),
}
BET_RULES = {
    "ORPHAN": "NOT has_race",
    "TOO_LONG": too_long_expr(
        "bet_id", "market_id", "session_id", "venue", "race_grade", "runner_name"
    ),
}


def with_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a ``violations`` array with the names of the rules each row violates, in rule order."""
    violation_exprs = ", ".join(
        f"IF({condition}, array('{name}'), array())"
        for name, condition in rules.items()
    )
    return with_columns(df, violations=f"concat({violation_exprs})")


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("size(violations) = 0")


def refused(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("size(violations) > 0")


def _nullify_overlong(df: DataFrame, *columns: str) -> DataFrame:
    return with_columns(
        df, **{name: f"IF({too_long_expr(name)}, NULL, {name})" for name in columns}
    )


def validate_races_for_storage(races: DataFrame) -> DataFrame:
    """Prepare processed races for storage and add their ``violations``.

    Overlong market and event names are set to null, because rejecting the race would leave its predictions and bet
    permanently unsettled.
    """
    return with_violations(
        _nullify_overlong(races, "market_name", "event_name"), RACE_RULES
    )


def filter_storable_bets(bets: DataFrame) -> DataFrame:
    """Return the new bets that satisfy the table constraints, after setting overlong descriptive columns to null."""
    return filter_valid(
        with_violations(
            _nullify_overlong(bets, "runner_name", "venue", "race_grade", "session_id"),
            BET_RULES,
        )
    )
