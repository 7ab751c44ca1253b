"""Build session records (one per system run) and aggregate their statistics."""

from __future__ import annotations

import platform
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from trapline import __version__
from trapline.config import Schedule
from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.money import TOTAL_TYPE, rounded_percent, total
from trapline.functions.times import floor_time, minutes_interval, parse_session_start
from trapline.operators.rows import union_by_name
from trapline.sources.schemas import SESSION_STATISTICS

# Aggregate expressions over a set of bets, which may include pending ones.
BET_TOTALS = dict(
    bets="count(*)",
    wins="count_if(won)",
    losses="count_if(NOT won)",
    pending="count_if(won IS NULL)",
    total_staked=total("stake"),
    profit=total("profit", where="won IS NOT NULL"),
)


def infer_sessions_from_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Return a session row with default settings for each distinct ``session_id`` in the tables."""
    session_ids = union_by_name(*(table.select("session_id") for table in tables))
    return with_columns(
        session_ids.filter("session_id IS NOT NULL").distinct(),
        started_at=parse_session_start("session_id"),
        dry_run="true",
        deployment_env="'local'",
    )


def build_run_session(races: DataFrame, schedule: Schedule) -> DataFrame:
    """Build the session row for a run from its processed races and schedule."""
    return with_columns(
        races.groupBy("session_id").agg(*named(first_fetch="min(fetch_time)")),
        started_at=coalesce(parse_session_start("session_id"), "first_fetch"),
        dry_run="true",
        scan_interval_minutes=lit(schedule.interval_minutes),
        target_minutes_before_race=lit(schedule.target_minutes),
        system_version=lit(__version__),
        python_version=lit(platform.python_version()),
    )


def with_statistics(
    sessions: DataFrame, races: DataFrame, predictions: DataFrame, bets: DataFrame
) -> DataFrame:
    """Recompute each session's statistics. Total stake includes pending bets; profit and ROI use settled bets only."""
    aggregates = (
        races.groupBy("session_id").agg(
            *named(total_races_processed="count(market_id)")
        ),
        predictions.groupBy("session_id").agg(
            *named(total_predictions_made="count(*)")
        ),
        bets.groupBy("session_id").agg(
            *named(
                total_bets_placed=BET_TOTALS["bets"],
                bets_won=BET_TOTALS["wins"],
                bets_lost=BET_TOTALS["losses"],
                total_staked=BET_TOTALS["total_staked"],
                total_profit=BET_TOTALS["profit"],
                roi_percent=rounded_percent(
                    BET_TOTALS["profit"], total("stake", "won IS NOT NULL"), TOTAL_TYPE
                ),
            )
        ),
    )
    sessions = sessions.drop(*SESSION_STATISTICS)
    for aggregate_df in aggregates:
        sessions = sessions.join(aggregate_df, "session_id", "left")
    return with_columns(
        sessions,
        **{
            name: f"coalesce({name}, 0)"
            for name in SESSION_STATISTICS
            if name != "roi_percent"
        },
    )


def close(sessions: DataFrame, now: datetime) -> DataFrame:
    """Set ``ended_at`` to ``now`` for sessions that are still open."""
    return with_columns(sessions, ended_at=coalesce("ended_at", moment(now)))


def cumulative_session_totals(
    races: DataFrame, bets: DataFrame, period_minutes: int
) -> DataFrame:
    """Return each session's cumulative statistics at the end of every period with activity.

    Events are pre-aggregated by period, so each window partition has one row per period regardless of
    the number of bets in the session.
    """
    events = union_by_name(
        races.selectExpr("session_id", "fetch_time AS time", "true AS logged"),
        bets.selectExpr("session_id", "placed_time AS time", "true AS placed", "stake"),
        bets.filter("won IS NOT NULL").selectExpr(
            "session_id",
            "greatest(placed_time, result_checked_time) AS time",
            "won",
            "profit",
        ),
    )
    report_time = floor_time("time", period_minutes) + minutes_interval(period_minutes)
    running_window = "OVER (PARTITION BY session_id ORDER BY report_time)"
    return (
        with_columns(events.filter("session_id IS NOT NULL"), report_time=report_time)
        .groupBy("session_id", "report_time")
        .agg(
            *named(
                races_logged=f"sum(count(logged)) {running_window}",
                bets_placed=f"sum(count(placed)) {running_window}",
                wins=f"sum(count_if(won)) {running_window}",
                losses=f"sum(count_if(NOT won)) {running_window}",
                pending=f"sum(count(placed) - count(won)) {running_window}",
                total_staked=f"CAST(sum({total('stake')}) {running_window} AS {TOTAL_TYPE})",
                profit=f"CAST(sum({total('profit')}) {running_window} AS {TOTAL_TYPE})",
            )
        )
    )
