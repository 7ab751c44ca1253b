"""Tests for the betting service: sharing an output directory with other jobs, landed files and wall-clock timers."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.rows import (
    SESSION_ID,
    SIMPLE_MODELS,
    START_TIME,
    bet,
    listing,
    make_prediction,
    race,
    record,
    snapshot,
)
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    index_by_key,
    data_folder,
    read_exported_records,
    records,
)
from trapline.operators.documents import RACE_DOCUMENTS
from trapline.plans.betting import process_races_ahead, process_races_scheduled
from trapline.plans.logs import save_session_logs
from trapline.sources.landing import bad_lines_table
from trapline.sources.schemas import (
    FULL_BETS,
    FULL_PREDICTIONS,
    MARKET_BOOKS,
    MARKET_CATALOGUE,
    RACES,
)
from trapline.sources.session_logs import compute_log_checksums
from trapline.sources.store import Store, read_table
from trapline.streaming import service
from trapline.streaming.service import run_continuous_stream, serve_landed_files

SHARED_TABLES = dict(
    model_trees=SIMPLE_MODELS,
    market_catalogue=[listing(1, "known"), listing(2, "new"), listing(3, "refused")],
    market_books=[
        snapshot(1, "known", status="SUSPENDED"),
        snapshot(2, "new"),
        snapshot(3, "refused", status="x" * 25),
    ],
    races=[race("known", venue="As stored", winner_selection_id=3)],
    predictions=[make_prediction(700, "known", 1, odds=99)],
    bets=[bet("old", "known", session_id="earlier")],
)


def test_service_and_batch_job_produce_same_tables_in_either_order(
    spark, tables, tmp_path
):
    data_dir = tables(**SHARED_TABLES)
    output_dirs = [str(tmp_path / "batch first"), str(tmp_path / "stream first")]
    for output_dir, direction in zip(output_dirs, (1, -1)):
        for job in [process_races_scheduled, run_continuous_stream][::direction]:
            job(spark, data_dir, output_dir)
    batch_first, stream_first = (Store(spark, output_dir) for output_dir in output_dirs)
    for table in (RACES, FULL_BETS, RACE_DOCUMENTS, FULL_BETS.quarantine()):
        assert_same_rows(batch_first.read(table), stream_first.read(table))

    races = index_by_key(
        stream_first.read(RACES), "market_id", "venue", "status", "winner_selection_id"
    )
    assert races == {
        "known": ("As stored", "SUSPENDED", 3),
        "new": ("Testford", "OPEN", None),
    }
    assert index_by_key(stream_first.read(FULL_BETS), "market_id", "bet_id") == {
        "known": "old",
        "new": "DRY_new_2",
    }
    assert index_by_key(
        stream_first.read(FULL_BETS.quarantine()), "market_id", "violations"
    ) == {"refused": ["ORPHAN"]}
    assert index_by_key(stream_first.read(RACE_DOCUMENTS), "market_id", "file_name")[
        "known"
    ].endswith("_BET_RESULT.json")
    for store in (batch_first, stream_first):
        stored_odds = index_by_key(
            store.read(FULL_PREDICTIONS).filter("market_id = 'known'"),
            "selection_id",
            "runner_odds",
        )
        assert stored_odds == {1: 99, 2: 7.5, 3: 15}

    withdrawals = [
        listing(9 + n, market, scanned=-9, market_type="PLACE")
        for n, market in enumerate(races)
    ]
    add_parquet_file(data_dir, "market_catalogue", withdrawals)
    run_continuous_stream(spark, data_dir, output_dirs[1])
    assert [
        read_table(spark, output_dirs[1], table).count()
        for table in (RACES, FULL_PREDICTIONS, FULL_BETS)
    ] == [1, 4, 1]


def test_saving_logs_preserves_logs_from_other_jobs(spark, tables, tmp_path, out):
    feeds = dict(
        model_trees=SIMPLE_MODELS,
        market_catalogue=[listing(1)],
        market_books=[snapshot(1, taken=-100)],
    )
    data_dir = tables(
        **feeds, race_records=[record(1, session_id="A"), record(2, "other market")]
    )
    save_session_logs(spark, data_dir, out)
    process_races_ahead(spark, data_dir, out)
    run_continuous_stream(spark, data_dir, out)
    process_races_ahead(spark, data_dir, out)
    save_session_logs(
        spark,
        data_folder(tmp_path / "B", race_records=[record(1, session_id="B")]),
        out,
    )
    checksums_df = compute_log_checksums(Store(spark, out)).filter(
        "log_name = 'runners'"
    )
    assert index_by_key(checksums_df, "session_id", "records") == {
        "A": 3,
        "B": 3,
        SESSION_ID: 6,
        "20251127_180000": 3,
    }


def test_landed_files_produce_settled_bets_and_one_current_document(
    spark, tables, tmp_path, out
):
    listings_dir = tmp_path / "listings"
    books_dir = tmp_path / "books"
    models_dir = tables(model_trees=SIMPLE_MODELS)

    def land_and_run(file_name: str, listings: list, books: list) -> list[tuple]:
        for landing_dir, rows in ((listings_dir, listings), (books_dir, books)):
            landing_dir.mkdir(exist_ok=True)
            lines = [json.dumps(row, default=datetime.isoformat) for row in rows]
            # The last line is intentionally malformed JSON.
            (landing_dir / file_name).write_text("\n".join([*lines, "{"]))
        documents_df = serve_landed_files(
            spark, str(listings_dir), str(books_dir), models_dir, out
        )
        assert read_table(spark, out, RACE_DOCUMENTS).count() == 1
        return list(
            index_by_key(
                documents_df, "market_id", "session_id", "file_name", "profit"
            ).values()
        )

    invalid_listing = listing(2, scanned=-5, dogs=())
    assert land_and_run("1", [listing(1), invalid_listing], [snapshot(1)]) == [
        (SESSION_ID, "race_Testford_1930_1.10_BET.json", None)
    ]
    second_batch = [listing(1), listing(3, scanned=-8, session_id="next")], [
        snapshot(2, taken=45, winners=[2])
    ]
    assert land_and_run("2", *second_batch) == [
        ("next", "race_Testford_1930_1.10_BET_RESULT.json", 65)
    ]

    store = Store(spark, out)
    assert index_by_key(store.read(FULL_BETS), "bet_id", "session_id", "profit") == {
        "DRY_1.10_2": ("next", 65)
    }
    assert index_by_key(
        store.read(MARKET_CATALOGUE.quarantine()), "listing_id", "violations"
    ) == {2: ["NO_RUNNERS"]}
    assert index_by_key(
        store.read(bad_lines_table(MARKET_BOOKS)), "line", "reason"
    ) == {"{": "NOT_PARSED"}
    assert [row["session_id"] for row in records(compute_log_checksums(store))] == [
        "next"
    ] * 6


def test_revision_clears_quarantine_and_withdrawal_removes_exported_records(
    spark, tables, out
):
    listings = [listing(1, "mended", dogs=(1, 2, 3, 9)), listing(2, "withdrawn")]
    invalid_fields = dict(prices=(2.5, 7.5, *[15] * 7), taken=-5, status="x" * 25)
    books = [
        snapshot(1, "mended", **invalid_fields),
        snapshot(2, "withdrawn", **invalid_fields),
    ]
    data_dir = tables(
        model_trees=SIMPLE_MODELS, market_catalogue=listings, market_books=books
    )

    def run_and_count_quarantined() -> list[int]:
        run_continuous_stream(spark, data_dir, out)
        return [
            read_table(spark, out, table.quarantine()).count()
            for table in (RACES, FULL_PREDICTIONS, FULL_BETS)
        ]

    assert run_and_count_quarantined() == [2, 1, 2]
    updated_listings = [
        listing(3, "mended", scanned=-9),
        listing(4, "withdrawn", scanned=-9, market_type="PLACE"),
    ]
    add_parquet_file(data_dir, "market_catalogue", updated_listings)
    add_parquet_file(data_dir, "market_books", [snapshot(3, "mended")])
    assert run_and_count_quarantined() == [0, 0, 0]
    assert [
        row["market_id"] for row in read_exported_records(out, "race_documents_json")
    ] == ["mended"]
    log_dirs = (
        "races_log_json",
        "runners_log_json",
        "predictions_log_csv",
        "bets_log_csv",
    )
    assert [len(read_exported_records(out, log_dir)) for log_dir in log_dirs] == [
        1,
        3,
        3,
        1,
    ]


@pytest.mark.parametrize("job", [process_races_scheduled, run_continuous_stream])
def test_new_market_reads_only_its_own_partition(spark, tables, out, files_read, job):
    markets = [f"1.{700_000_000 + 10_000 * n}" for n in range(12)]
    history = dict(
        market_catalogue=map(listing, count(), markets),
        market_books=map(snapshot, count(), markets),
    )
    data_dir = tables(model_trees=SIMPLE_MODELS, **history)
    job(spark, data_dir, out)
    add_parquet_file(
        data_dir, "market_catalogue", [listing(100, "1.700000001", start=15)]
    )
    add_parquet_file(data_dir, "market_books", [snapshot(100, "1.700000001")])
    files_read.clear()
    job(
        spark,
        data_dir,
        out,
        **(dict(since=START_TIME) if job is process_races_scheduled else {}),
    )
    assert (
        len({Path(file).parent.name for file in files_read[0] if "key_range" in file})
        == 1
    )
    assert (
        read_table(spark, out, FULL_BETS).count()
        == len(read_exported_records(out, "race_documents_json"))
        == 13
    )


def test_timer_decides_live_market_without_new_files(spark, tables, out, monkeypatch):
    class FakeDatetime(datetime):
        """Clock frozen before the cut-off until the feeds are ingested, however long that takes."""

        @classmethod
        def now(cls, tz):
            return datetime.now(tz) if bet_counts else started_at

    def record_bet_count(betting_service: service.BettingService) -> None:
        bet_counts.append(betting_service.store.read(FULL_BETS).count())
        if len(bet_counts) == 2:
            raise TimeoutError("seen enough")

    bet_counts, started_at = [], datetime.now(UTC)
    monkeypatch.setattr(service, "datetime", FakeDatetime)
    monkeypatch.setattr(service.BettingService, "_report", record_bet_count)
    live_listing = listing(
        1, market_start_time=(started_at + timedelta(minutes=1, seconds=8)).isoformat()
    )
    data_dir = tables(
        model_trees=SIMPLE_MODELS,
        market_catalogue=[live_listing],
        market_books=[snapshot(1)],
    )
    with pytest.raises(Exception, match="seen enough"):
        run_continuous_stream(spark, data_dir, out, keep_running=True, poll_seconds=1)
    assert bet_counts == [0, 1] and datetime.now(UTC) >= started_at + timedelta(
        seconds=8
    )


def test_live_service_rejects_poll_interval_not_below_target(spark, out):
    with pytest.raises(ValueError, match="after their start"):
        run_continuous_stream(spark, "unread", out, keep_running=True, poll_seconds=60)
