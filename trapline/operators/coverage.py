"""Data volume and price feed coverage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trapline.functions.expressions import named
from trapline.functions.names import UNKNOWN
from trapline.operators.joins import lookup_join
from trapline.operators.rows import repartition_by_row_count
from trapline.session import materialize

# Each theta sketch retains 2^14 hashes. It is exact up to that many values and has a 0.8% standard error above it.
SKETCH_BITS = 14

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise_table_status(
    table_name: str,
    df: DataFrame,
    result_col: str,
    write_time_col: str,
    races: DataFrame,
) -> DataFrame:
    """Return a one-row summary of a log table, given the names of its result and write timestamp columns."""
    markets = df.groupBy("market_id").agg(
        *named(
            size="count(*)",
            settled=f"count({result_col})",
            last=f"max({write_time_col})",
        )
    )
    return markets.join(
        races.selectExpr("market_id", "true AS has_race"), "market_id", "left"
    ).agg(
        *named(
            table_name=f"'{table_name}'",
            row_count="coalesce(sum(size), 0)",
            markets="count(*)",
            settled_rows="coalesce(sum(settled), 0)",
            rows_without_race="coalesce(sum(IF(has_race, 0, size)), 0)",
            last_written="max(last)",
        )
    )


def estimate_distinct_coverage(books: DataFrame) -> DataFrame:
    """Estimate the number of distinct markets and dogs per day, per month and overall.

    The feed is scanned once to build two theta sketches per day, which are unioned for the monthly and overall counts.
    A sketch union depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    runners = books.selectExpr(
        "CAST(snapshot_ts AS DATE) AS day",
        "market_id",
        "posexplode_outer(runners.selection_id) AS (place, dog)",
    )
    once_per_snapshot = "IF(place > 0, NULL, market_id)"
    daily_sketches = runners.groupBy("day").agg(
        *named(
            landed=f"count({once_per_snapshot})",
            markets=f"theta_sketch_agg({once_per_snapshot}, {SKETCH_BITS})",
            dogs=f"theta_sketch_agg(dog, {SKETCH_BITS})",
        )
    )
    estimates = named(
        landed_rows="coalesce(sum(landed), 0)",
        **{
            name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS}))"
            for name in ("markets", "dogs")
        },
    )
    periods = daily_sketches.selectExpr(
        "*",
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)",
    )
    overall = daily_sketches.agg(
        *named(grain="'all'", period_start="CAST(NULL AS DATE)"), *estimates
    )
    return periods.groupBy("grain", "period_start").agg(*estimates).unionByName(overall)


def estimate_price_quantiles(books: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate quantiles of the best back price by venue and lead time before the race."""
    start_times = listings.filter("race_time IS NOT NULL").selectExpr(
        "market_id", "race_time", f"coalesce(venue, '{UNKNOWN}') AS venue"
    )
    before_start = lookup_join(books, materialize(start_times), "market_id").filter(
        "snapshot_ts <= race_time"
    )
    snapshots = before_start.selectExpr(
        "snapshot_id",
        "venue",
        """CASE WHEN race_time - snapshot_ts <= INTERVAL 1 MINUTE THEN 'final'
                WHEN race_time - snapshot_ts <= INTERVAL 15 MINUTES THEN 'near' ELSE 'early' END AS lead_class""",
        "transform(runners.ex.available_to_back, ladder -> get(ladder, 0).price) AS prices",
    )
    deduplicated = repartition_by_row_count(
        snapshots, books.count(), "snapshot_id"
    ).distinct()
    prices = deduplicated.selectExpr(
        "venue", "lead_class", "explode_outer(prices) AS price"
    )
    levels = ", ".join(map(str, QUANTILES.values()))
    return (
        prices.filter("price IS NOT NULL")
        .groupBy("venue", "lead_class")
        .agg(
            *named(
                prices="count(*)",
                at=f"percentile_approx(price, array({levels}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "venue",
            "lead_class",
            "prices",
            *(f"at[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )
