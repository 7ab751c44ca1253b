"""Health checks for data collection and model output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from trapline.functions.expressions import named
from trapline.operators import coverage
from trapline.operators.markets import get_latest_listings
from trapline.operators.rows import union_by_name, top
from trapline.sources.schemas import (
    BETS,
    BOOK_PRICES,
    MARKET_CATALOGUE,
    PREDICTIONS,
    RACES,
)
from trapline.sources.store import read_table

# (table, result column, write timestamp column) for each log table.
LOG_TABLES = (
    (RACES, "winner_selection_id", "fetch_time"),
    (PREDICTIONS, "won", "prediction_time"),
    (BETS, "won", "placed_time"),
)


def collection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log table's latest write time and counts of rows, markets, results and rows with no matching race."""
    races = read_table(spark, data_dir, RACES)
    statuses = (
        coverage.summarise_table_status(
            table.name,
            read_table(spark, data_dir, table),
            result_col,
            timestamp_col,
            races,
        )
        for table, result_col, timestamp_col in LOG_TABLES
    )
    return union_by_name(*statuses)


def latest_predictions(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the ``count`` most recent predictions."""
    predictions = read_table(spark, data_dir, PREDICTIONS).selectExpr(
        "prediction_id",
        *PREDICTIONS.key,
        "runner_name",
        "venue",
        "runner_odds",
        "calibrated_prob",
        "prediction_time",
    )
    return top(
        predictions, count, [desc("prediction_time"), desc("prediction_id")], "recency"
    )


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of base and calibrated probabilities per race, to detect constant or extreme model scores."""
    aggregations = named(
        runners="count(*)",
        scored="count(calibrated_prob)",
        base_min="min(base_prob)",
        base_max="max(base_prob)",
        calibrated_min="min(calibrated_prob)",
        calibrated_max="max(calibrated_prob)",
        calibrated_sum="CAST(sum(calibrated_prob) AS DECIMAL(18,6))",
    )
    return (
        read_table(spark, data_dir, PREDICTIONS).groupBy("market_id").agg(*aggregations)
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct markets and dogs in the price feed per day, per month and overall."""
    return coverage.estimate_distinct_coverage(read_table(spark, data_dir, BOOK_PRICES))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles by venue and time before the start, to help choose odds bands and decision time."""
    listings = get_latest_listings(
        read_table(spark, data_dir, MARKET_CATALOGUE), "venue", "race_time"
    )
    return coverage.estimate_price_quantiles(
        read_table(spark, data_dir, BOOK_PRICES), listings
    )
