"""Analysis views and betting performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.config import MIN_BETS_TO_REPORT, STANDARD_RULE
from trapline.functions.expressions import with_columns
from trapline.operators import performance
from trapline.operators.strategy import odds_band_expr
from trapline.sources.schemas import BETS, PREDICTIONS, RACES
from trapline.sources.store import read_table

VENUE_AND_GRADE = ("venue", "race_grade")

# Maps each strategy to the label that reports use for its odds band.
BAND_LABELS = {"MIDRANGE": "MID_RANGE", "LONGSHOT": "LONGSHOT"}


def _select_view_columns(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df


def predictions_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its race's winner and register the temp view ``predictions_with_results``."""
    columns = (*PREDICTIONS.key, "runner_name", "runner_odds", "calibrated_prob", "won")
    predictions = read_table(spark, data_dir, PREDICTIONS).selectExpr(*columns)
    joined = performance.with_race_results(
        predictions, read_table(spark, data_dir, RACES)
    )
    return _select_view_columns(joined, "predictions_with_results")


def grid_search_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table of predictions, features, results and bets; register the temp view ``grid_search_data``."""
    search_table = performance.build_search_table(
        read_table(spark, data_dir, PREDICTIONS), read_table(spark, data_dir, BETS)
    )
    selected = search_table.selectExpr(
        *PREDICTIONS.key,
        "bet_id",
        "runner_name",
        *VENUE_AND_GRADE,
        "distance",
        "race_hour",
        "race_day_of_week",
        "is_weekend",
        "field_size",
        "trap",
        "runner_odds",
        "calibrated_prob",
        "predicted_profit",
        "market_compression",
        "favorite_dominance",
        "competitive_field",
        "num_competitive",
        "longshot",
        "weak_favorite",
        "dominant_favorite",
        "won",
        "stake",
        "strategy",
        "profit",
    )
    return _select_view_columns(selected, "grid_search_data")


def betting_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate settled bets by session, strategy, venue and grade; register the temp view ``betting_performance``."""
    group_cols = ("session_id", "strategy", *VENUE_AND_GRADE)
    return _select_view_columns(
        performance.summarise_bet_performance(
            read_table(spark, data_dir, BETS), group_cols
        ),
        "betting_performance",
    )


def _load_backed_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.get_backed_runners(
        read_table(spark, data_dir, PREDICTIONS), read_table(spark, data_dir, BETS)
    )


def venue_grade_profit(
    spark: SparkSession, data_dir: str, *, min_bets: int = MIN_BETS_TO_REPORT
) -> DataFrame:
    """Rank venue and grade combinations by profit on backed runners."""
    return performance.rank_by_profit(
        _load_backed_runners(spark, data_dir), VENUE_AND_GRADE, min_bets
    )


def odds_band_profit(
    spark: SparkSession, data_dir: str, *, min_bets: int = MIN_BETS_TO_REPORT
) -> DataFrame:
    """Rank combinations of venue, grade and odds band by profit on backed runners."""
    label_expr = odds_band_expr(
        STANDARD_RULE, lambda strategy, _: f"'{BAND_LABELS[strategy]}'"
    )
    banded = with_columns(_load_backed_runners(spark, data_dir), odds_band=label_expr)
    return performance.rank_by_profit(
        banded, (*VENUE_AND_GRADE, "odds_band"), min_bets
    ).drop("pending")


def confident_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    min_probability: float = 0.30,
    min_runners: int = MIN_BETS_TO_REPORT,
) -> DataFrame:
    """Rank venue and grade combinations by the win rate of runners scored at or above ``min_probability``."""
    confident_predictions = read_table(spark, data_dir, PREDICTIONS).filter(
        f"calibrated_prob >= {min_probability}"
    )
    return performance.rank_by_win_rate(
        confident_predictions, VENUE_AND_GRADE, min_runners
    )


def venue_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and win rate of backed runners per venue."""
    predictions = read_table(spark, data_dir, PREDICTIONS)
    bets = read_table(spark, data_dir, BETS)
    return performance.compute_backed_win_rate(predictions, bets, ["venue"])


def venue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank venues by ROI on settled bets."""
    return performance.rank_by_return(read_table(spark, data_dir, BETS), ["venue"])


def sample_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether sample sizes are sufficient for segment reporting, re-evaluation, assessment and grid search."""
    return performance.check_sample_sizes(
        read_table(spark, data_dir, RACES), read_table(spark, data_dir, BETS)
    )


def strategy_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's monthly win rate, ROI and Sharpe ratio alongside its expected win rate."""
    return performance.compute_risk_and_return(read_table(spark, data_dir, BETS))
