import json

import pytest

from tests.rows import (
    SESSION_ID,
    START_TIME,
    at,
    bet,
    entry,
    log_file,
    make_prediction,
    race,
    record,
)
from tests.support import assert_same_rows, index_by_key, data_folder, records
from trapline.plans.ingest import ingest_log_files
from trapline.plans.logs import bet_log_analysis
from trapline.plans.recovery import (
    RACE_LOG_SPEC,
    PREDICTION_LOG_SPEC,
    WINNER_CONFLICTS,
    import_saved_logs,
    recover_from_saved_logs,
)
from trapline.sources.schemas import (
    FULL_BETS,
    FULL_PREDICTIONS,
    PREDICTION_LOG,
    RACE_LOG_FILES,
    RACE_RECORDS,
    RACES,
)
from trapline.sources.store import Store, read_table

RUNNERS = [
    dict(selection_id=1, trap=3, ltp=3.5),
    dict(selection_id=2, trap=None, ltp=None),
    dict(selection_id=3),
]


def make_race_record(market_id: str, fetched: float = -1, **other) -> dict:
    timestamps = dict(
        fetch_time=at(fetched).isoformat(), race_time=START_TIME.isoformat()
    )
    return (
        dict(market_id=market_id, venue="Testford", runners=RUNNERS, **timestamps)
        | other
    )


def scored(market_id: str, selection_id: int, **other) -> dict:
    timestamps = dict(
        prediction_time=at(-1).isoformat(), race_time=START_TIME.isoformat()
    )
    return (
        dict(market_id=market_id, selection_id=selection_id, odds=7.5, **timestamps)
        | other
    )


RACE_RESULT = dict(
    winner_selection_id=9,
    winner_name="Nine",
    winner_odds=7.5,
    result_checked_time=at(45).isoformat(),
)

OUTAGE_TABLES = dict(
    race_log_files=[
        log_file(
            "1",
            [
                make_race_record("1.10"),
                make_race_record("bare", runners=None, venue=None),
            ],
        ),
        log_file(
            "2",
            [
                make_race_record("1.10", **RACE_RESULT),
                make_race_record("1.10", fetched=0, runners=[], winner_selection_id=4),
                make_race_record("known", runners=[], winner_selection_id=2),
                make_race_record("timeless", fetch_time="TBC"),
            ],
            saved=60,
        ),
        # This file's JSON is intentionally truncated.
        log_file("3", json.dumps([make_race_record("lost")])[:-1], saved=70),
    ],
    prediction_log_files=[
        log_file(
            "1",
            [
                scored("1.10", 9),
                scored("1.10", 4),
                scored("1.10", 5, trap=9),
                scored("known", 1),
            ],
        ),
        log_file("2", [scored("1.10", 9, odds=8), scored("1.10", None)], saved=60),
    ],
    bet_log_files=[
        log_file(
            "1",
            [
                dict(
                    bet_id="new",
                    market_id="1.10",
                    selection_id=9,
                    stake=10,
                    runner_odds=8,
                    won=False,
                ),
                dict(bet_id="orphan", market_id="bare", selection_id=1, stake=10),
            ],
        )
    ],
    race_records=[record(70, "known")],
    prediction_log=[entry(80, "known")],
    races=[race("known", winner_selection_id=1), race("untouched")],
    predictions=[make_prediction(90, "known")],
    bets=[bet("old", "known", selection_id=2), bet("open", "untouched")],
)


@pytest.fixture(scope="module")
def outage_dir(tmp_path_factory) -> str:
    return data_folder(tmp_path_factory.mktemp("outage"), **OUTAGE_TABLES)


def test_imports_latest_version_of_each_record_once(spark, outage_dir, out):
    first_import = records(
        import_saved_logs(spark, outage_dir, out),
        "log_name",
        "market_id",
        "logged_time",
        "selection_id",
    )
    columns = ("market_id", "selection_id", "trap", "price", "versions", "inserted")
    assert [tuple(row[name] for name in columns) for row in first_import] == [
        ("1.10", 4, None, 7.5, 1, True),
        ("1.10", 5, 9, 7.5, 1, True),
        ("1.10", 9, None, 8, 2, True),
        ("known", 1, None, 7.5, 1, False),
        ("1.10", 1, 3, 3.5, 2, True),
        ("1.10", 2, None, None, 2, True),
        ("1.10", 3, 0, 10, 2, True),
        ("1.10", None, None, None, 1, True),
        ("bare", None, None, None, 1, True),
        ("known", None, None, None, 1, False),
    ]
    assert not any(
        row["inserted"] for row in records(import_saved_logs(spark, outage_dir, out))
    )
    assert len(index_by_key(read_table(spark, out, RACE_RECORDS), "record_id")) == 4
    assert [
        row["selection_id"]
        for row in records(read_table(spark, out, PREDICTION_LOG), "entry_id")
    ] == [1, 9, 4, 5]
    store = Store(spark, out)
    assert index_by_key(
        store.read(RACE_LOG_SPEC.quarantine), "market_id", "violations"
    ) == {"timeless": ["NO_FETCH_TIME"]}
    assert index_by_key(
        store.read(RACE_LOG_FILES.quarantine()), "file_path", "violations"
    ) == {"3": ["UNREADABLE"]}


def test_recovery_restores_records_settles_bets_and_is_idempotent(
    spark, outage_dir, out
):
    summary = index_by_key(recover_from_saved_logs(spark, outage_dir, out), "market_id")
    assert {market: tuple(row.values())[1:] for market, row in summary.items()} == {
        "1.10": (True, 9, "LOG", 2, 1, 2, 1, 1, 70),
        "known": (False, 1, "TABLE", 0, 0, 1, 1, 1, -10),
        "untouched": (False, None, None, 0, 0, 0, 0, 0, 0),
    }
    store = Store(spark, out)
    assert index_by_key(
        store.read(RACES), "market_id", "winner_name", "result_checked_time"
    )["1.10"] == ("Nine", at(45))
    assert index_by_key(store.read(FULL_BETS), "bet_id", "won") == {
        "new": True,
        "old": False,
        "open": None,
    }
    assert (
        index_by_key(
            store.read(FULL_PREDICTIONS), "selection_id", "actual_winner_name"
        )[4]
        == "Nine"
    )
    assert index_by_key(
        store.read(WINNER_CONFLICTS), "market_id", "stored_winner", "logged_winner"
    ) == {"known": (1, 2)}
    assert index_by_key(
        store.read(PREDICTION_LOG_SPEC.quarantine), "selection_id", "violations"
    )[5] == ["BAD_TRAP"]

    recover_from_saved_logs(spark, outage_dir, out)
    for table in store.tables():
        assert_same_rows(Store(spark, out).read(table), store.read(table))


def test_ingests_log_directory_into_tables(spark, tmp_path, out):
    log_contents = {
        "all_races_20251127_193000.json": [make_race_record("1.10")],
        "predictions_20251127_193000.json": [
            scored("1.10", 9, trap=3.0, odds=float("nan"))
        ],
        f"session_{SESSION_ID}/bets_placed_20251127_193000.json": [{"stake": 10}],
        f"session_{SESSION_ID}/bets_placed_20251127_203000.json": [
            {"stake": 10, "won": True, "profit": 65}
        ],
    }
    logs_dir = tmp_path / "logs"
    (logs_dir / f"session_{SESSION_ID}").mkdir(parents=True)
    for name, content in log_contents.items():
        (logs_dir / name).write_text(json.dumps(content, indent=2))
    for _ in range(2):
        assert ingest_log_files(spark, str(logs_dir), out).count() == 4

    import_saved_logs(spark, out, out, allow_nan=True)
    entries = index_by_key(
        read_table(spark, out, PREDICTION_LOG), "entry_id", "session_id", "trap", "odds"
    )
    assert entries == {1: ("imported", 3, None)}
    assert index_by_key(
        bet_log_analysis(spark, out), "session_id", "wins", "roi_pct"
    ) == {SESSION_ID: (1, 650)}
