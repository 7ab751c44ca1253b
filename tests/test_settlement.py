import pytest

from tests.rows import at, bet, make_prediction, race, snapshot
from tests.support import assert_same_rows, index_by_key
from trapline.operators.books import (
    get_first_results_after_delay,
    get_result_scan_bounds,
    get_result_snapshots,
)
from trapline.plans.sessions import close_sessions
from trapline.plans.settlement import (
    due_results,
    settle_bets,
    settle_predictions,
    settle_results,
)
from trapline.sources import store
from trapline.sources.schemas import (
    FULL_BETS,
    FULL_PREDICTIONS,
    SESSIONS_WITH_STATISTICS,
    MARKET_BOOKS,
    RACES,
)
from trapline.sources.store import Store, read_table

SETTLED_TABLES = (RACES, FULL_PREDICTIONS, FULL_BETS)


@pytest.fixture
def data_dir(tables):
    return tables(
        sessions=[
            dict(
                session_id="20251127_120000", started_at=at(-450), system_version="1.0"
            )
        ],
        races=[race("run"), race("waiting"), race("done", winner_selection_id=1)],
        market_books=[
            snapshot(1, "run", taken=44.99, winners=[1]),
            snapshot(3, "run", taken=45, winners=[3]),
            snapshot(2, "run", taken=45, winners=[2, 3]),
            snapshot(4, "run", taken=90, winners=[1]),
            snapshot(5, "waiting", taken=60),
            snapshot(6, "done", taken=60, winners=[2]),
        ],
        predictions=[
            make_prediction(1, "run", 2),
            make_prediction(2, "run", 3, won=True),
            make_prediction(3, "waiting", 2),
            make_prediction(4, "done", 2),
        ],
        bets=[
            bet("win", "run", 2),
            bet("dead heat", "run", 3, stake=5, odds=12),
            bet("open", "waiting", 2),
            bet("left over", "done", 2, session_id=None),
        ],
    )


def test_first_result_at_or_after_45_minutes_settles_all_three_tables(
    spark, data_dir, out
):
    settle_results(spark, data_dir, out)
    races_df, predictions_df, bets_df = (
        read_table(spark, out, table) for table in SETTLED_TABLES
    )
    assert index_by_key(
        races_df,
        "market_id",
        "winner_selection_id",
        "winner_name",
        "winner_odds",
        "result_checked_time",
    ) == {
        "run": (2, "Dog 2", 7.5, at(45)),
        "waiting": (None, None, None, None),
        "done": (1, None, None, None),
    }
    labels = index_by_key(predictions_df, "prediction_id", "won", "actual_winner_name")
    assert labels == {
        1: (True, "Dog 2"),
        2: (False, "Dog 2"),
        3: (None, None),
        4: (None, None),
    }
    assert index_by_key(bets_df, "bet_id", "won", "payout", "profit") == {
        "win": (True, 75, 65),
        "dead heat": (False, 0, -5),
        "open": (None, None, None),
        "left over": (None, None, None),
    }
    assert index_by_key(
        due_results(spark, out, now=at(46.5)),
        "market_id",
        "minutes_overdue",
        "open_stake",
    ) == {"waiting": (1, 10)}

    for now in (at(100), at(200)):
        close_sessions(spark, data_dir, out, now=now)
    sessions_df = read_table(spark, out, SESSIONS_WITH_STATISTICS)
    assert index_by_key(
        sessions_df,
        "system_version",
        "ended_at",
        "total_staked",
        "total_profit",
        "roi_percent",
    ) == {"1.0": (at(100), 25, 60, 400)}


def test_settlement_is_atomic_and_idempotent(spark, data_dir, out, monkeypatch):
    original_write_files = store.write_files

    def fail_on_bets(df, table, path):
        if table.name == FULL_BETS.name:
            raise OSError("the disk is full")
        original_write_files(df, table, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "write_files", fail_on_bets)
        settle_results(spark, data_dir, out)
    for table in SETTLED_TABLES:
        assert_same_rows(
            Store(spark, out, data_dir).read(table), read_table(spark, data_dir, table)
        )

    assert index_by_key(
        settle_results(spark, data_dir, out), "market_id", "bets_settled"
    ) == {"run": 2, "waiting": 0}
    first_run_store = Store(spark, out)
    assert index_by_key(
        settle_results(spark, data_dir, out), "market_id", "bets_settled"
    ) == {"waiting": 0}
    for table in SETTLED_TABLES:
        assert_same_rows(read_table(spark, out, table), first_run_store.read(table))


@pytest.mark.parametrize(
    "job, table", [(settle_bets, FULL_BETS), (settle_predictions, FULL_PREDICTIONS)]
)
def test_single_table_settlement_matches_full_job(
    spark, data_dir, out, tmp_path, job, table
):
    for _ in range(2):
        job(spark, data_dir, out)
    settle_results(spark, data_dir, str(tmp_path / "whole"))
    assert_same_rows(
        read_table(spark, out, table), read_table(spark, str(tmp_path / "whole"), table)
    )


def test_old_pending_race_does_not_widen_scan_to_later_races(spark):
    minutes_per_day = 24 * 60
    books_df = MARKET_BOOKS.of(
        spark,
        [
            snapshot(n, f"1.{n:03}", n * minutes_per_day + 45, winners=[1])
            for n in range(300)
        ],
    )
    pending_df = RACES.of(
        spark,
        [
            race(f"1.{n:03}", race_time=at(n * minutes_per_day))
            for n in (2, 297, 298, 299)
        ],
    )
    check_count, scan_filter = get_result_scan_bounds(
        pending_df.selectExpr("market_id", "race_time AS _due")
    )
    assert (
        check_count
        == books_df.filter(scan_filter).count()
        == get_first_results_after_delay(
            get_result_snapshots(books_df), pending_df
        ).count()
        == 4
    )
