"""Maintain the sessions table and compute running totals per session."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trapline.operators import sessions
from trapline.sources.schemas import (
    BETS,
    SESSIONS_WITH_STATISTICS,
    MARKET_CATALOGUE,
    PREDICTIONS,
    RACE_RECORDS,
    RACES,
    SESSION_STATISTICS,
    SESSIONS,
)
from trapline.sources.store import Store, read_table, replace


def register_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert sessions that other tables reference but the sessions table lacks, leaving existing rows unchanged."""
    store = Store(spark, output_dir, data_dir)
    existing_sessions = store.read(SESSIONS).selectExpr("session_id", "true AS known")
    inferred_sessions = sessions.infer_sessions_from_tables(
        map(store.read, (MARKET_CATALOGUE, RACE_RECORDS, RACES, BETS))
    )
    store.commit(store.insert_new(SESSIONS_WITH_STATISTICS, inferred_sessions))
    return (
        store.read(SESSIONS)
        .join(existing_sessions, "session_id", "left")
        .selectExpr(
            "session_id",
            "known IS NULL AS inserted",
            "started_at",
            "dry_run",
            "scan_interval_minutes",
            "deployment_env",
        )
    )


def close_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = datetime(2025, 12, 9),
) -> DataFrame:
    """Recompute every session's statistics from the log tables, and close the open sessions at ``now``."""
    store = Store(spark, output_dir, data_dir)
    session_stats = sessions.with_statistics(
        store.require(SESSIONS_WITH_STATISTICS),
        *map(store.read, (RACES, PREDICTIONS, BETS)),
    )
    store.commit(replace(SESSIONS_WITH_STATISTICS, sessions.close(session_stats, now)))
    return store.read(SESSIONS_WITH_STATISTICS).selectExpr(
        "session_id", "ended_at", *SESSION_STATISTICS
    )


def session_totals_over_time(
    spark: SparkSession, data_dir: str, *, period_minutes: int = 15
) -> DataFrame:
    """Rebuild the running totals reported after each scan: races, bets, wins, losses, pending, stake and profit."""
    races = read_table(spark, data_dir, RACES)
    bets = read_table(spark, data_dir, BETS)
    return sessions.cumulative_session_totals(races, bets, period_minutes)
