"""Tests for time-driven streams: timed decisions, overdue results and in-flight markets."""

from pathlib import Path

import pytest

from tests.rows import SIMPLE_MODELS, at, bet, listing, race, snapshot
from tests.support import (
    AFTER_COMMIT_HOOKS,
    add_parquet_file,
    assert_same_rows,
    index_by_key,
    run_sql,
)
from trapline.sources.schemas import FULL_BETS
from trapline.sources.store import Store, read_table
from trapline.streaming.bets import BET_SETTLEMENTS
from trapline.streaming.feeds import stream_markets_in_flight
from trapline.streaming.overdue import stream_overdue_results
from trapline.streaming.runner import Pace
from trapline.streaming.scheduler import FEEDS, TIMED_DECISIONS, stream_timed_decisions
from trapline.streaming.streams_sql import (
    STREAM_MARKETS_IN_FLIGHT,
    STREAM_TIMED_DECISIONS,
)


def count_state_rows(spark, output_dir: str, stream_name: str, **options) -> int:
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(f"{output_dir}/_streams/{stream_name}")
        .count()
    )


def test_idle_market_is_decided_once_at_cutoff_across_restarts_and_state_is_evicted(
    spark, tables, out
):
    data_dir = tables(model_trees=SIMPLE_MODELS)

    def append_and_run(listings: list[dict], books: list[dict]) -> tuple[dict, int]:
        add_parquet_file(data_dir, "market_catalogue", listings)
        add_parquet_file(data_dir, "market_books", books)
        decisions_df = stream_timed_decisions(
            spark, data_dir, out, replay=False, decide_at_end=False
        )
        timer_count = count_state_rows(spark, out, "scheduler_feeds")
        return (
            index_by_key(
                decisions_df, "market_id", "snapshot_id", "decision", "late_listings"
            ),
            timer_count,
        )

    assert append_and_run(
        [listing(1), listing(1)],
        [snapshot(1, taken=-90), snapshot(2, "other", taken=-1)],
    ) == ({}, 1)
    assert append_and_run([], [snapshot(3, "other", taken=-0.99)]) == (
        {"1.10": (1, "MIDRANGE_PREFERRED", 0)},
        0,
    )
    listings = [
        listing(1),
        listing(2, scanned=-0.5),
        listing(2, scanned=-0.5),
        listing(3, "missed", -40, start=-30),
    ]
    decisions, _ = append_and_run(
        listings, [snapshot(1, taken=-90), snapshot(4, prices=(2, 2, 2))]
    )
    assert decisions == {
        "1.10": (1, "MIDRANGE_PREFERRED", 1),
        "missed": (None, "NO_DATA", 0),
    }
    assert [
        list(index_by_key(read_table(spark, out, feed.late), *feed.late.key))
        for feed in FEEDS.values()
    ] == [[2], [4]]
    assert index_by_key(read_table(spark, out, FULL_BETS), "bet_id", "placed_time") == {
        "DRY_TIMED_1.10_2": at(-1)
    }


def test_multi_batch_replay_decides_incrementally_and_recovers_from_crash(
    spark, odd_dir, out
):
    decision_counts = []

    def count_and_crash(store: Store, _) -> None:
        decision_counts.append(store.read(TIMED_DECISIONS).count())
        if len(decision_counts) == 2:
            raise OSError("the power failed")

    AFTER_COMMIT_HOOKS[out] = count_and_crash
    with pytest.raises(Exception, match="the power failed"):
        stream_timed_decisions(spark, odd_dir, out, pace=Pace(max_files=2))
    decisions_df = stream_timed_decisions(spark, odd_dir, out, pace=Pace(max_files=2))
    assert_same_rows(decisions_df, run_sql(odd_dir, STREAM_TIMED_DECISIONS))
    assert 0 < decision_counts[1] < decision_counts[-1]


def test_wall_clock_fires_timer_when_all_feeds_are_idle(spark, tables, out):
    def stop_once_decided(store: Store, batch: tuple[str, int]) -> None:
        if store.find(TIMED_DECISIONS) or batch[1] > 5:
            raise TimeoutError("seen enough")

    AFTER_COMMIT_HOOKS[out] = stop_once_decided
    data_dir = tables(
        model_trees=SIMPLE_MODELS,
        market_catalogue=[listing(1)],
        market_books=[snapshot(1)],
    )
    with pytest.raises(Exception, match="seen enough"):
        stream_timed_decisions(
            spark, data_dir, out, replay=False, pace=Pace(every_seconds=1)
        )
    assert index_by_key(
        read_table(spark, out, TIMED_DECISIONS), "market_id", "stake"
    ) == {"1.10": 10}


def test_scheduler_rejects_target_not_below_scan_interval(spark, out):
    with pytest.raises(ValueError, match="below the scan interval"):
        stream_timed_decisions(spark, "unread", out, target_minutes=15)
    assert not Path(out).exists()


def test_overdue_alert_is_raised_on_window_expiry_then_resolved_or_retracted(
    spark, tables, out
):
    markets = ["silent", "open", "void", "prompt"]
    data_dir = tables(
        races=map(race, markets),
        bets=[bet(name, name) for name in (*markets, "no race")],
    )

    def append_and_run(*books: dict) -> dict:
        add_parquet_file(data_dir, "market_books", books)
        return index_by_key(
            stream_overdue_results(spark, data_dir, out, alert_at_end=False),
            "bet_id",
            "reason",
            "profit",
        )

    in_window_books = snapshot(1, "open", 45), snapshot(2, "void", 45, status="CLOSED")
    assert (
        append_and_run(*in_window_books, snapshot(3, "prompt", 46, winners=[1])) == {}
    )
    expected_alerts = {
        "silent": ("NO_BOOK", None),
        "open": ("NOT_CLOSED", None),
        "void": ("NO_WINNER", None),
    }
    assert append_and_run(snapshot(4, "other", 46.01)) == expected_alerts
    assert count_state_rows(spark, out, "overdue_alerts", joinSide="left") == 1
    late_books = snapshot(5, "open", 70, winners=[1]), snapshot(
        6, "silent", 45.5, winners=[2]
    )
    assert append_and_run(*late_books) == {
        "open": ("NOT_CLOSED", 65),
        "void": ("NO_WINNER", None),
    }
    assert index_by_key(
        read_table(spark, out, BET_SETTLEMENTS), "bet_id", "profit"
    ) == dict(prompt=65, open=65, silent=-10)
    assert count_state_rows(spark, out, "overdue_alerts", joinSide="left") == 0


def test_markets_in_flight_state_is_bounded_and_late_listings_are_not_dropped(
    spark, tables, out
):
    data_dir, state_row_counts = tables(), []

    def make_listings(markets: range) -> list[dict]:
        return [
            listing(3 * n + scan, str(n), 10 * n - 4 * scan, start=10 * n)
            for n in markets
            for scan in range(3)
        ]

    for first_market in (0, 100, 200):
        add_parquet_file(
            data_dir,
            "market_catalogue",
            make_listings(range(first_market, first_market + 102)),
        )
        stream_markets_in_flight(spark, data_dir, out)
        state_row_counts.append(count_state_rows(spark, out, "markets_in_flight"))
    add_parquet_file(data_dir, "market_catalogue", make_listings(range(-3, 3)))
    assert_same_rows(
        stream_markets_in_flight(spark, data_dir, out),
        run_sql(data_dir, STREAM_MARKETS_IN_FLIGHT),
    )
    assert state_row_counts == [7, 7, 7]
