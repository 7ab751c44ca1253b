"""Streaming jobs for bets: running totals, settlement and stop-loss alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.config import RESULT_DELAY_MINUTES, Bankroll
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import AMOUNT_TYPE, TOTAL_TYPE, from_cents, to_cents
from trapline.operators.books import get_first_results_after_delay, get_result_snapshots
from trapline.operators.joins import salted_join
from trapline.operators.running import with_running_total
from trapline.operators.sessions import BET_TOTALS
from trapline.operators.settlement import (
    snapshots_to_results,
    compute_bet_payouts,
    with_results,
)
from trapline.session import materialize
from trapline.sources.schemas import BETS, MARKET_BOOKS, ODDS, RACES, TIME, Table
from trapline.sources.scopes import scope_from_batch_min, scope_to_batch_keys
from trapline.sources.store import Change, Store, append, read_table, upsert
from trapline.streaming.runner import (
    Pace,
    run_stream,
    create_small_state_session,
    select_stream_rows,
    union_streams,
    read_stream,
)

SESSION_TOTALS = Table(
    "session_totals",
    ("session_id",),
    dict(
        session_id="string",
        bets="bigint",
        wins="bigint",
        losses="bigint",
        pending="bigint",
        total_staked=TOTAL_TYPE,
        profit=TOTAL_TYPE,
        last_placed=TIME,
    ),
)

MARKET_RESULTS = Table(
    "market_results",
    ("market_id",),
    dict(
        market_id="string",
        snapshot_ts=TIME,
        snapshot_id="bigint",
        winner_selection_id="bigint",
    ),
    ranged_by="market_id",
)

OPEN_BET = dict(
    bet_id="string",
    market_id="string",
    selection_id="bigint",
    runner_odds=ODDS,
    stake=AMOUNT_TYPE,
)
OUTCOME = dict(
    winner_selection_id="bigint",
    result_checked_time=TIME,
    won="boolean",
    payout=AMOUNT_TYPE,
    profit=AMOUNT_TYPE,
)
BET_SETTLEMENTS = Table(
    "bet_settlements", ("bet_id",), {**OPEN_BET, **OUTCOME}, ranged_by="market_id"
)

RESULT_ORDER = ("result_checked_time", "bet_id")

STOP_LOSS_RESULTS = Table(
    "stop_loss_results",
    ("bet_id",),
    dict(
        session_id="string", result_checked_time=TIME, bet_id="string", cents="bigint"
    ),
    ranged_by="result_checked_time",
)

# Per-session state: settled bet count, cumulative profit in cents, and the first result to reach the loss limit.
STOP_LOSS_SESSIONS = Table(
    "stop_loss_sessions",
    ("session_id",),
    dict(
        session_id="string",
        results="bigint",
        cents="bigint",
        alert=f"struct<result_checked_time:{TIME},bet_id:string,results:bigint,cents:bigint>",
    ),
)


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain per-session totals of bets, wins, losses, pending bets, stake and profit as bets arrive."""
    store = Store(spark, output_dir)
    bets = read_stream(create_small_state_session(spark), data_dir, BETS, pace)
    totals = bets.groupBy("session_id").agg(
        *named(**BET_TOTALS, last_placed="max(placed_time)")
    )
    run_stream(
        totals,
        store,
        SESSION_TOTALS.name,
        lambda batch_df: [upsert(SESSION_TOTALS, batch_df)],
        pace,
    )
    return store.read(SESSION_TOTALS)


def stream_settle_bets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_minutes: int = RESULT_DELAY_MINUTES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Settle pending bets by joining them to the result stream, regardless of which side arrives first.

    The output has one row per bet, which stays pending until its market's result arrives.
    """
    store = Store(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        batch_df = materialize(batch_df)
        market_scope = scope_to_batch_keys(batch_df, "market_id")
        stored_results = store.read(MARKET_RESULTS, market_scope)
        races = read_table(spark, data_dir, RACES, market_scope)
        results = materialize(
            get_first_results_after_delay(
                select_stream_rows(batch_df, "result").unionByName(stored_results),
                races,
                delay_minutes,
            )
        )
        # Reprocess stored bets only if their market has a new result.
        new_results = results.join(stored_results, "snapshot_id", "left_anti")
        stored_bets = store.read(
            BET_SETTLEMENTS, scope_to_batch_keys(new_results, "market_id")
        ).selectExpr(*OPEN_BET)
        settlements = compute_bet_payouts(
            with_results(
                select_stream_rows(batch_df, "bet").unionByName(stored_bets),
                snapshots_to_results(results),
                "left",
            )
        )
        return [
            upsert(MARKET_RESULTS, new_results),
            upsert(BET_SETTLEMENTS, settlements),
        ]

    events = union_streams(
        "market_id",
        bet=read_stream(spark, data_dir, BETS, pace)
        .filter("won IS NULL")
        .selectExpr(*OPEN_BET),
        result=get_result_snapshots(read_stream(spark, data_dir, MARKET_BOOKS, pace)),
    )
    run_stream(events, store, BET_SETTLEMENTS.name, process_batch, pace)
    return store.read(BET_SETTLEMENTS).selectExpr("bet_id", "market_id", *OUTCOME)


def _build_stop_loss_changes(
    store: Store, new_results: DataFrame, bankroll: Bankroll
) -> list[Change]:
    """Merge new results into the stop-loss state, recomputing each session only from its earliest new result."""
    sort_key = f"struct({', '.join(RESULT_ORDER)})"
    sessions = (
        new_results.groupBy("session_id")
        .agg(
            *named(
                since=f"min({sort_key})", new_results="count(*)", new_cents="sum(cents)"
            )
        )
        .join(
            store.read(
                STOP_LOSS_SESSIONS, scope_to_batch_keys(new_results, "session_id")
            ),
            "session_id",
            "left",
        )
        .selectExpr(
            "session_id",
            "since",
            "new_results + coalesce(results, 0) AS results",
            "new_cents + coalesce(cents, 0) AS cents",
            "IF(struct(alert.result_checked_time, alert.bet_id) < since, alert, NULL) AS standing_alert",
        )
    )
    recent_results = store.read(
        STOP_LOSS_RESULTS, scope_from_batch_min(new_results, "result_checked_time")
    )
    results_to_replay = salted_join(
        recent_results, sessions.select("session_id", "since"), "session_id"
    ).filter(f"{sort_key} > since")
    running_totals = with_running_total(
        new_results.unionByName(results_to_replay.drop("since")),
        ["session_id"],
        RESULT_ORDER,
        "cents",
    )
    opening_totals = (
        running_totals.groupBy("session_id")
        .agg(*named(replayed="count(*)", replayed_cents="sum(cents)"))
        .join(sessions, "session_id")
        .selectExpr(
            "session_id",
            "results - replayed AS results_before",
            "cents - replayed_cents AS cents_before",
        )
    )
    alert_expr = f"struct({', '.join(RESULT_ORDER)}, results_before + step AS results, cents_before + total AS cents)"
    breaches = (
        salted_join(running_totals, opening_totals, "session_id")
        .filter(f"cents_before + total <= {bankroll.loss_limit * 100:f}")
        .groupBy("session_id")
        .agg(*named(new_alert=f"min({alert_expr})"))
    )
    updated_sessions = with_columns(
        sessions.join(breaches, "session_id", "left"),
        alert="coalesce(standing_alert, new_alert)",
    )
    return [
        append(STOP_LOSS_RESULTS, new_results),
        upsert(STOP_LOSS_SESSIONS, updated_sessions),
    ]


def stream_stop_loss(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bankroll: Bankroll = Bankroll(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Raise one alert per session, at the first settled bet whose running profit reaches the stop-loss limit.

    Late results are applied in event-time order, so they may move or retract an alert.
    """
    store = Store(spark, output_dir)
    settled_bets = read_stream(spark, data_dir, BETS, pace).dropna(
        subset=["session_id", "won", "profit", *RESULT_ORDER]
    )
    results = STOP_LOSS_RESULTS.conform(
        with_columns(settled_bets, cents=to_cents("profit"))
    )
    run_stream(
        results,
        store,
        STOP_LOSS_SESSIONS.name,
        lambda batch_df: _build_stop_loss_changes(store, batch_df, bankroll),
        pace,
    )
    return (
        store.read(STOP_LOSS_SESSIONS)
        .filter("alert IS NOT NULL")
        .selectExpr(
            "session_id",
            "alert.bet_id",
            "alert.result_checked_time AS alert_time",
            "alert.results AS bets_settled",
            f"{from_cents('alert.cents')} AS running_profit",
        )
    )
