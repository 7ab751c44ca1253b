"""Streaming alerts for bets whose results are overdue.

Pending bets are matched to winners with a left outer interval join. When the price feed's watermark passes the deadline
of an unmatched bet, Spark emits the bet and evicts it from state, even if its own market is idle. Rows can arrive days
late, so all rows also bypass the join into two state tables, which are used to populate, resolve or retract alerts.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from trapline.config import RESULT_DELAY_MINUTES, Schedule
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import AMOUNT_TYPE
from trapline.functions.times import minutes_interval
from trapline.operators.books import WINNER
from trapline.operators.joins import lookup_join
from trapline.operators.rows import union_by_name
from trapline.operators.settlement import compute_bet_payouts
from trapline.session import materialize
from trapline.sources.schemas import BETS, MARKET_BOOKS, RACES, TIME, Table
from trapline.sources.scopes import scope_to_batch_keys
from trapline.sources.store import Change, Store, read_table, upsert
from trapline.streaming.bets import BET_SETTLEMENTS, OPEN_BET
from trapline.streaming.runner import (
    Pace,
    run_stream,
    create_small_state_session,
    select_stream_rows,
    union_streams,
    read_stream,
)
from trapline.streaming.timers import WatermarkTracker

SNAPSHOT_FIELDS_DDL = f"snapshot_ts:{TIME},snapshot_id:bigint"

# Per market: the earliest result at or after the start of its check window, and the latest book within the window.
RESULT_CHECKS = Table(
    "result_checks",
    ("market_id",),
    dict(
        market_id="string",
        result=f"struct<{SNAPSHOT_FIELDS_DDL},winner:bigint>",
        book=f"struct<{SNAPSHOT_FIELDS_DDL},status:string>",
    ),
    ranged_by="market_id",
)

# ``is_closed`` is set once it is known whether the bet's result met the deadline.
WATCHED_BETS = Table(
    "watched_bets",
    ("bet_id",),
    dict(OPEN_BET, deadline=TIME, is_closed="boolean"),
    "market_id",
)

OVERDUE_ALERTS = Table(
    "overdue_alerts",
    ("bet_id",),
    dict(
        bet_id="string",
        market_id="string",
        stake=AMOUNT_TYPE,
        deadline=TIME,
        reason="string",
        result_checked_time=TIME,
        won="boolean",
        profit=AMOUNT_TYPE,
    ),
    ranged_by="market_id",
)

# Large enough that only prices advance the watermark, never a bet's deadline, however early the bet is placed.
UNBOUNDED_HORIZON = timedelta(days=36_500)


@dataclass(frozen=True)
class OverdueBetMonitor:
    """Converts micro-batches of bets, snapshots and expired bets into table changes."""

    store: Store
    clock: WatermarkTracker
    data_dir: str
    wait_minutes: int
    window_minutes: int

    def deadline(self, start_time: Column) -> Column:
        return (
            start_time + minutes_interval(self.wait_minutes + self.window_minutes)
        ).alias("deadline")

    def unanswered(self, bets: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Return a stream of market ids for bets whose check window expired without a winner.

        Races are read once at startup. For races added later, the bet's own timestamps determine when to recheck it.
        """
        races = read_table(bets.sparkSession, self.data_dir, RACES).selectExpr(
            "market_id", "race_time AS start"
        )
        races = races.select("*", self.deadline(col("start"))).filter(
            ~self.clock.has_passed("deadline")
        )
        start_time = coalesce(
            "start",
            "race_time",
            col("placed_time") + minutes_interval(Schedule.interval_minutes),
        )
        pending_bets = bets.join(races.drop("deadline"), "market_id", "left").select(
            "market_id", self.deadline(start_time)
        )
        pending_bets = self.clock.watermarked(
            pending_bets, "deadline", "closes", UNBOUNDED_HORIZON
        ).drop("deadline")
        winners = snapshots.filter("winner IS NOT NULL").selectExpr(
            "market_id AS answered", "snapshot_ts"
        )
        winners = self.clock.watermarked(winners, "snapshot_ts", "taken").drop(
            "snapshot_ts"
        )
        in_window = f"taken >= closes - INTERVAL {self.window_minutes} MINUTES AND taken <= closes"
        joined = pending_bets.join(
            winners, expr(f"market_id = answered AND {in_window}"), "left_outer"
        )
        return joined.filter("answered IS NULL").select("market_id")

    def advance(self, batch_df: DataFrame) -> list[Change]:
        store = self.store
        batch_df = materialize(batch_df, self.store.spark)
        market_scope = scope_to_batch_keys(batch_df, "market_id")
        if not market_scope.ranges:
            return []
        races = read_table(store.spark, self.data_dir, RACES, market_scope)
        deadlines = materialize(
            races.select("market_id", self.deadline(col("race_time")))
        )
        checks = materialize(
            self._checks(
                select_stream_rows(batch_df, "snapshot"),
                deadlines,
                store.read(RESULT_CHECKS, market_scope),
            )
        )
        changed_checks = checks.filter("is_changed")
        recheck_scope = scope_to_batch_keys(
            union_by_name(
                select_stream_rows(batch_df, "expired"),
                changed_checks.select("market_id"),
            ),
            "market_id",
        )
        new_bets = WATCHED_BETS.conform(
            lookup_join(select_stream_rows(batch_df, "bet"), deadlines, "market_id")
        )
        bets = union_by_name(new_bets, store.read(WATCHED_BETS, recheck_scope))
        alert_changes = self._alerts(bets, checks, self.clock.has_passed("deadline"))
        return [
            self.clock.advanced(batch_df, "snapshot.snapshot_ts"),
            upsert(RESULT_CHECKS, changed_checks),
            *alert_changes,
        ]

    def finish(self) -> None:
        """Close the check windows that the watermark has not yet passed."""
        open_bets = self.store.read(WATCHED_BETS).filter("NOT is_closed")
        if (scope := scope_to_batch_keys(open_bets, "market_id")).ranges:
            self.store.commit(
                *self._alerts(
                    open_bets, self.store.read(RESULT_CHECKS, scope), lit(True)
                )
            )

    def _checks(
        self, snapshots: DataFrame, deadlines: DataFrame, stored_checks: DataFrame
    ) -> DataFrame:
        with_deadlines = lookup_join(snapshots, deadlines, "market_id")
        new_checks = with_deadlines.filter(
            col("snapshot_ts")
            >= col("deadline") - minutes_interval(self.window_minutes)
        ).selectExpr(
            "market_id",
            "IF(winner IS NULL, NULL, struct(snapshot_ts, snapshot_id, winner)) AS result",
            "IF(snapshot_ts > deadline, NULL, struct(snapshot_ts, snapshot_id, status)) AS book",
        )
        merged = union_by_name(
            new_checks, with_columns(stored_checks, before="struct(result, book)")
        ).groupBy("market_id")
        merged = merged.agg(
            *named(result="min(result)", book="max(book)", before="max(before)")
        )
        return with_columns(
            merged, is_changed="NOT struct(result, book) <=> before"
        ).drop("before")

    def _alerts(
        self, bets: DataFrame, checks: DataFrame, is_expired: Column
    ) -> list[Change]:
        unique_bets = bets.groupBy(*OPEN_BET, "deadline").agg(
            *named(is_closed="coalesce(any(is_closed), false)")
        )
        checked_bets = with_columns(
            lookup_join(unique_bets, checks, "market_id", "left"),
            winner_selection_id="result.winner",
            result_checked_time="result.snapshot_ts",
            in_time="coalesce(result.snapshot_ts <= deadline, false)",
            reason="IF(book IS NULL, 'NO_BOOK', IF(book.status = 'CLOSED', 'NO_WINNER', 'NOT_CLOSED'))",
        )
        outcomes = materialize(
            compute_bet_payouts(
                with_columns(
                    checked_bets, is_closed=expr("is_closed OR in_time") | is_expired
                )
            )
        )
        return [
            upsert(WATCHED_BETS, outcomes),
            upsert(
                OVERDUE_ALERTS,
                outcomes.filter("is_closed AND NOT in_time"),
                instead_of=outcomes.filter("in_time"),
            ),
            upsert(BET_SETTLEMENTS, outcomes.filter("result IS NOT NULL")),
        ]


def stream_overdue_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wait_minutes: int = RESULT_DELAY_MINUTES,
    window_minutes: int = 1,
    lateness_seconds: float = 0,
    alert_at_end: bool = True,
    pace: Pace = Pace(),
) -> DataFrame:
    """Raise one alert for each pending bet whose result check finds no winner, and resolve it when the result arrives.

    The check window opens ``wait_minutes`` after the race starts and lasts ``window_minutes``. Alerts are published
    once the price feed is ``lateness_seconds`` past the window. A winner timestamped after the window settles the bet
    and keeps the alert as resolved; a late-arriving winner timestamped within the window retracts the alert. When the
    streams end, all open windows are closed unless ``alert_at_end`` is False.
    """
    if min(wait_minutes, window_minutes) < 0:
        raise ValueError("neither the wait nor the window may be negative")
    store = Store(spark, output_dir)
    stream_session = create_small_state_session(spark)
    watermark = WatermarkTracker(
        store, OVERDUE_ALERTS.name, timedelta(seconds=lateness_seconds)
    )
    monitor = OverdueBetMonitor(
        store, watermark, data_dir, wait_minutes, window_minutes
    )
    bets = read_stream(stream_session, data_dir, BETS, pace).filter("won IS NULL")
    snapshots = read_stream(stream_session, data_dir, MARKET_BOOKS, pace)
    snapshots = snapshots.selectExpr(
        "market_id", "snapshot_ts", "snapshot_id", "status", f"{WINNER} AS winner"
    )
    events = union_streams(
        "market_id",
        bet=bets.selectExpr(*OPEN_BET),
        snapshot=watermark.watermarked(snapshots, "snapshot_ts", "now").drop("now"),
        expired=monitor.unanswered(bets, snapshots),
    )
    run_stream(
        events, store, OVERDUE_ALERTS.name, monitor.advance, pace, output_mode="append"
    )
    if alert_at_end and not pace.every_seconds:
        monitor.finish()
    return store.read(OVERDUE_ALERTS)
