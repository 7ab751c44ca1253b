"""Market catalogue queries: scans, schedules, race headers and runners."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trapline.config import COUNTRIES, Schedule
from trapline.functions.expressions import with_columns, named
from trapline.functions.names import UNKNOWN, distance_class
from trapline.functions.times import RACE_TIME_PARTS
from trapline.operators import markets, scheduling
from trapline.operators.books import SNAPSHOT_ORDER, best_prices, get_books_as_of
from trapline.operators.markets import (
    SELECTION_COLUMNS,
    flatten_listings,
    get_latest_listings,
    filter_win_markets,
    with_cutoff,
)
from trapline.session import materialize
from trapline.sources.schemas import BOOK_PRICES, MARKET_CATALOGUE, RACES, SESSIONS
from trapline.sources.store import read_table


def upcoming_markets(
    spark: SparkSession,
    data_dir: str,
    *,
    hours_ahead: float = 24,
    every_hours: float = 24,
    scan_times: Sequence[datetime] = (),
    countries: Sequence[str] = COUNTRIES,
    max_results: int = 1_000,
) -> DataFrame:
    """List the win markets starting within ``hours_ahead`` of each scan, limited to the earliest ``max_results``.

    Scans run at ``scan_times`` if given, otherwise at clock-aligned ``every_hours`` intervals (midnight by default).
    """
    output_columns = (
        "market_name",
        "event_name",
        "venue",
        "country_code",
        "race_time",
        "num_runners",
    )
    listings = get_latest_listings(
        read_table(spark, data_dir, MARKET_CATALOGUE),
        "sport",
        "market_type",
        *output_columns,
    )
    scan_results = scheduling.simulate_market_scans(
        filter_win_markets(listings, countries),
        round(hours_ahead * 60),
        round(every_hours * 60),
        max_results,
        scan_times,
    )
    return scan_results.selectExpr("scan_time", "market_id", *output_columns)


def schedule_markets(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = Schedule()
) -> DataFrame:
    """Classify each listing by whether its scan processes the market immediately, schedules it or defers it.

    Each listing uses its own session's settings, falling back to ``schedule`` where they are missing.
    """
    listings = filter_win_markets(
        flatten_listings(read_table(spark, data_dir, MARKET_CATALOGUE))
    )
    id_columns = ("listing_id", "session_id", "scan_ts", "market_id")
    listings = listings.select(*id_columns, "race_time").distinct()
    with_schedule = scheduling.with_session_schedule(
        listings, read_table(spark, data_dir, SESSIONS), schedule
    )
    return scheduling.classify_listings(with_schedule).select(
        *id_columns, "delay_seconds", "schedule_class", "process_at"
    )


def scan_summary(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = Schedule()
) -> DataFrame:
    """Summarise each scan: markets found, newly scheduled, and already scheduled by an earlier scan."""
    listings = filter_win_markets(
        flatten_listings(read_table(spark, data_dir, MARKET_CATALOGUE))
    )
    return scheduling.summarise_scans(listings, schedule)


def new_markets(
    spark: SparkSession, data_dir: str, *, target_minutes: int = 1
) -> DataFrame:
    """Find unprocessed win markets in the catalogue, and flag those with a book snapshot at or before the cutoff."""
    listings = flatten_listings(read_table(spark, data_dir, MARKET_CATALOGUE))
    latest_listing_expr = (
        f"max(struct({', '.join([*markets.LISTING_ORDER, *SELECTION_COLUMNS])}, venue))"
    )
    listed_markets = (
        listings.groupBy("market_id", "session_id")
        .agg(*named(newest=latest_listing_expr, first_seen="min(scan_ts)"))
        .groupBy("market_id")
        .agg(
            *named(
                newest="max(newest)",
                first_seen="min(first_seen)",
                sessions_seen="count(*)",
            )
        )
    )
    first_snapshots = (
        read_table(spark, data_dir, BOOK_PRICES)
        .groupBy("market_id")
        .agg(*named(first_book="min(snapshot_ts)"))
    )
    return (
        with_cutoff(
            filter_win_markets(listed_markets.select("*", "newest.*")), target_minutes
        )
        .join(read_table(spark, data_dir, RACES), "market_id", "left_anti")
        .join(first_snapshots, "market_id", "left")
        .selectExpr(
            "market_id",
            "race_time",
            f"coalesce(venue, '{UNKNOWN}') AS venue",
            "first_seen",
            "sessions_seen",
            "coalesce(first_book <= cutoff, false) AS has_snapshot",
        )
    )


def race_headers(
    spark: SparkSession, data_dir: str, *, target_minutes: int = 1
) -> DataFrame:
    """Build a race header from each market's latest listing, with its book status as of the cutoff."""
    header_columns = ("market_name", "event_name", "venue", "country_code", "race_time")
    listings = get_latest_listings(
        read_table(spark, data_dir, MARKET_CATALOGUE), *header_columns
    )
    listings = materialize(with_cutoff(listings, target_minutes))
    statuses = read_table(spark, data_dir, BOOK_PRICES).select(
        "market_id", *SNAPSHOT_ORDER, "status"
    )
    headers = markets.with_header(
        markets.join_books(listings, get_books_as_of(statuses, listings), "left")
    )
    return with_columns(
        headers, **RACE_TIME_PARTS, distance_class=distance_class("distance")
    ).selectExpr(
        "market_id",
        *header_columns,
        *RACE_TIME_PARTS,
        "distance",
        "distance_class",
        "status",
    )


def race_grades(
    spark: SparkSession, data_dir: str, *, match_event_months: bool = True
) -> DataFrame:
    """Extract each market's grade from the market name, falling back to the event name."""
    listings = get_latest_listings(
        read_table(spark, data_dir, MARKET_CATALOGUE), "market_name", "event_name"
    )
    return markets.with_grade(listings, match_event_months).select(
        "market_id", "race_grade", "grade_source"
    )


def runner_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each market's latest listing into one row per runner, with position, trap number and cleaned name."""
    listings = get_latest_listings(
        read_table(spark, data_dir, MARKET_CATALOGUE), "runners"
    )
    runners = markets.with_trap_numbers(listings).selectExpr(
        "market_id", "inline_outer(runners)"
    )
    return runners.filter("pos IS NOT NULL")


def assemble_runners(
    spark: SparkSession, data_dir: str, *, target_minutes: int = 1
) -> DataFrame:
    """Join each market's listed runners to the book snapshot as of ``target_minutes`` before the start."""
    listings = get_latest_listings(
        read_table(spark, data_dir, MARKET_CATALOGUE), "race_time", "runners"
    )
    listings = materialize(with_cutoff(listings, target_minutes))
    books = get_books_as_of(
        read_table(spark, data_dir, BOOK_PRICES).drop("status"), listings, best_prices
    )
    race_fields = markets.with_field_runners(
        markets.join_books(markets.with_trap_numbers(listings), books), "pos"
    )
    runners = race_fields.selectExpr(
        "market_id", *SNAPSHOT_ORDER, "inline_outer(runners)"
    ).filter("pos IS NOT NULL")
    return runners.selectExpr(
        "market_id",
        "selection_id",
        "pos",
        "runner_name",
        "trap",
        "ltp",
        "status AS runner_status",
        "snapshot_id",
        "snapshot_ts",
    )
