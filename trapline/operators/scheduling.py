"""Simulate market scans and determine when each market is processed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, sequence

from trapline.config import COUNTRIES, Schedule
from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.times import floor_time, minutes_interval, seconds_between
from trapline.operators.joins import lookup_join
from trapline.operators.markets import flatten_listings, filter_win_markets, with_cutoff


def simulate_market_scans(
    markets: DataFrame,
    lookahead_minutes: int,
    interval_minutes: int,
    max_results: int,
    scan_times: Sequence[datetime] = (),
) -> DataFrame:
    """Pair each scan with the first ``max_results`` markets that start within the next ``lookahead_minutes``.

    Scans run at ``scan_times`` or, if that is empty, every ``interval_minutes`` aligned to the clock. Each market
    is exploded into the scan times that would find it, which avoids a range join.
    """
    race_time = col("race_time")
    lookahead = minutes_interval(lookahead_minutes)
    if scan_times:
        scans = array_distinct(array(*map(moment, scan_times)))
    else:
        first_scan = floor_time(race_time - lookahead, interval_minutes)
        last_scan = floor_time(race_time, interval_minutes)
        scans = sequence(first_scan, last_scan, minutes_interval(interval_minutes))
    scan_results = with_columns(
        markets,
        scan_time=explode(
            F.filter(scans, lambda scan: scan.between(race_time - lookahead, race_time))
        ),
    )
    # Spark applies the limit in every task before the shuffle, for limits up to
    # spark.sql.optimizer.windowGroupLimitThreshold (1,000).
    scan_results = with_columns(
        scan_results,
        _place="row_number() OVER (PARTITION BY scan_time ORDER BY race_time, market_id)",
    )
    return scan_results.filter(f"_place <= {max_results}").drop("_place")


def is_due_between(
    since: datetime | None, until: datetime | None, target_minutes: int
) -> Column | None:
    """Return a predicate for listings with ``since < cutoff <= until``, or ``None`` if neither bound is set."""
    if not (since or until):
        return None
    cutoff = col("race_time") - minutes_interval(target_minutes)
    always_true = lit(True)
    return (cutoff > moment(since) if since else always_true) & (
        cutoff <= moment(until) if until else always_true
    )


def filter_starting_before_next_scan(
    catalogue: DataFrame, schedule: Schedule, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return the win market listings whose race starts between their scan and the next one."""
    listings = filter_win_markets(flatten_listings(catalogue), countries)
    scan_ts = col("scan_ts")
    return listings.filter(
        col("race_time").between(
            scan_ts, scan_ts + minutes_interval(schedule.interval_minutes)
        )
    )


def with_session_schedule(
    listings: DataFrame, sessions: DataFrame, default: Schedule
) -> DataFrame:
    """Add ``interval_minutes`` and ``target_minutes`` from each listing's session, falling back to ``default``."""
    settings = sessions.select(
        "session_id", "scan_interval_minutes", "target_minutes_before_race"
    )
    return with_columns(
        lookup_join(listings, settings, "session_id", "left"),
        interval_minutes=f"coalesce(scan_interval_minutes, {default.interval_minutes})",
        target_minutes=f"coalesce(target_minutes_before_race, {default.target_minutes})",
    )


def classify_listings(listings: DataFrame) -> DataFrame:
    """Add ``delay_seconds``, ``schedule_class`` and ``process_at`` based on each listing's own schedule."""
    with_delay_df = with_columns(
        with_cutoff(listings, "target_minutes"),
        _delay=seconds_between("scan_ts", "cutoff"),
    )
    classified_df = with_columns(
        with_delay_df,
        delay_seconds="CAST(_delay AS DOUBLE)",
        schedule_class="""CASE WHEN target_minutes >= interval_minutes THEN 'BAD_CONFIG'
                               WHEN _delay < 0 THEN 'IMMEDIATE'
                               WHEN _delay > 60L * interval_minutes THEN 'DEFER'
                               ELSE 'SCHEDULED' END""",
    )
    process_at_expr = "CASE schedule_class WHEN 'IMMEDIATE' THEN scan_ts WHEN 'SCHEDULED' THEN cutoff END"
    return with_columns(classified_df, process_at=process_at_expr).drop("_delay")


def classify_with_schedule(listings: DataFrame, schedule: Schedule) -> DataFrame:
    """Apply :func:`classify_listings` with the same schedule for all listings."""
    interval = str(schedule.interval_minutes)
    target = str(schedule.target_minutes)
    return classify_listings(
        with_columns(listings, interval_minutes=interval, target_minutes=target)
    )


def summarise_scans(listings: DataFrame, schedule: Schedule) -> DataFrame:
    """Count the markets per scan that were found, already or newly scheduled, processed immediately or deferred."""
    scanned_markets = listings.groupBy("session_id", "scan_ts", "market_id").agg(
        *named(race_time="max_by(race_time, listing_id)")
    )
    scanned_markets = with_columns(
        classify_with_schedule(scanned_markets, schedule),
        timer="IF(schedule_class = 'SCHEDULED', cutoff, NULL)",
        own_period=floor_time("scan_ts", schedule.interval_minutes),
    )
    # A timer runs for at most one interval, so it only affects the period in which it was set and the one in
    # which it is due. Partitioning by period keeps the windows small however long a market stays listed.
    due_period = floor_time("coalesce(timer, scan_ts)", schedule.interval_minutes)
    by_period = with_columns(
        scanned_markets, period=explode(array_distinct(array("own_period", due_period)))
    )
    by_period = with_columns(
        by_period,
        waiting="""coalesce(scan_ts < max(timer) OVER (
            PARTITION BY session_id, market_id, period ORDER BY scan_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)""",
    )
    return (
        by_period.filter("period = own_period")
        .groupBy("session_id", "scan_ts")
        .agg(
            *named(
                found="count(*)",
                newly_scheduled="count_if(NOT waiting)",
                already_scheduled="count_if(waiting)",
                processed_now="count_if(NOT waiting AND schedule_class = 'IMMEDIATE')",
                deferred="count_if(NOT waiting AND schedule_class = 'DEFER')",
            )
        )
    )
