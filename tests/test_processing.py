import json
from dataclasses import replace
from pathlib import Path

import pytest
from pytest import approx

from tests.rows import (
    SESSION_ID,
    SIMPLE_MODELS,
    at,
    bet,
    listing,
    make_prediction,
    race,
    snapshot,
)
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    index_by_key,
    data_folder,
    records,
)
from trapline.config import STANDARD_RULE, Band
from trapline.models.scoring import TreeScorer
from trapline.models.trees import Ensemble, Split, Tree
from trapline.operators.documents import RACE_DOCUMENTS
from trapline.operators.features import MODEL_FEATURES, OPTIMIZER_FEATURES
from trapline.plans.betting import process_races_ahead, process_races_scheduled
from trapline.plans.markets import new_markets, upcoming_markets
from trapline.plans.settlement import settle_results
from trapline.sources import store
from trapline.sources.rules import BETTING_RULE, rule_to_df
from trapline.sources.schemas import (
    FULL_BETS,
    FULL_PREDICTIONS,
    PREDICTIONS,
    RACES,
    SESSIONS,
)
from trapline.sources.store import Store, read_table

NINE_RUNNERS = tuple(range(1, 10))

FEED_TABLES = dict(
    model_trees=SIMPLE_MODELS,
    market_catalogue=[
        listing(1, "new"),
        listing(2, "known"),
        listing(3, "crowded", dogs=NINE_RUNNERS, market_name="A6 " + "x" * 200),
        listing(4, "unpriced"),
        listing(5, "no book"),
    ],
    market_books=[
        snapshot(1, "new", taken=-100),
        snapshot(2, "new", taken=-0.5, prices=(2.0, 2.0, 2.0)),
        snapshot(3, "new", taken=50, winners=[2]),
        snapshot(4, "known", status="SUSPENDED"),
        snapshot(5, "crowded", prices=(7.5,) * 9),
        snapshot(6, "unpriced", prices=(None,) * 3),
    ],
    races=[race("known", venue="As stored", status="OPEN")],
    predictions=[make_prediction(700, "known", 1, odds=99)],
    bets=[bet("old", "known")],
)


@pytest.fixture(scope="module")
def processed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("processed")
    data_dir = data_folder(base_dir / "data", **FEED_TABLES)
    out = str(base_dir / "out")
    return (
        data_dir,
        out,
        index_by_key(
            process_races_scheduled(spark, data_dir, out),
            "market_id",
            "decision",
            "bet_inserted",
        ),
    )


def test_each_market_with_runners_gets_a_decision(processed):
    assert processed[2] == {
        "new": ("MIDRANGE_PREFERRED", True),
        "known": ("MIDRANGE_PREFERRED", False),
        "crowded": ("MIDRANGE_PREFERRED", True),
        "unpriced": ("NO_PRICE", False),
    }


def test_upsert_updates_only_status_of_existing_race(spark, processed):
    races = index_by_key(
        read_table(spark, processed[1], RACES),
        "market_id",
        "venue",
        "status",
        "fetch_time",
    )
    assert races["known"] == ("As stored", "SUSPENDED", at(-1))
    assert races["new"] == ("Testford", "OPEN", at(-1))
    assert [row.market_id for row in new_markets(spark, processed[1]).collect()] == [
        "no book"
    ]


def test_new_runners_are_inserted_in_order_with_all_features(spark, processed):
    stored = records(read_table(spark, processed[1], FULL_PREDICTIONS), "prediction_id")
    assert len({row["prediction_id"] for row in stored}) == len(stored) == 3 + 3 + 8
    assert (stored[0]["prediction_id"], stored[0]["runner_odds"]) == (700, 99)
    assert [
        row["selection_id"] for row in stored if row["market_id"] == "crowded"
    ] == list(range(1, 9))
    second_runner = next(
        row for row in stored if (row["market_id"], row["selection_id"]) == ("known", 2)
    )
    assert [
        name
        for name in (*MODEL_FEATURES, *OPTIMIZER_FEATURES)
        if second_runner[name] is None
    ] == []
    expected = dict(
        field_size=3, favorite_bsp=2.5, rank_discrepancy=1, predicted_profit=20
    )
    assert {name: second_runner[name] for name in expected} == expected


def test_invalid_rows_are_quarantined_without_orphaning_bets(spark, processed):
    output_store = Store(spark, processed[1])
    assert index_by_key(
        output_store.read(PREDICTIONS.quarantine()), "selection_id", "violations"
    ) == {9: ["BAD_TRAP"]}
    assert index_by_key(
        output_store.read(RACES.quarantine()), "market_id", "violations"
    ) == {"crowded": ["TOO_LONG"]}
    assert (
        index_by_key(output_store.read(RACES), "market_id", "market_name")["crowded"]
        is None
    )
    assert index_by_key(output_store.read(FULL_BETS), "bet_id", "status") == {
        "old": None,
        "DRY_new_2": "SIMULATED",
        "DRY_crowded_1": "SIMULATED",
    }


def test_writes_document_for_every_race(spark, processed):
    assert index_by_key(
        Store(spark, processed[1]).read(RACE_DOCUMENTS), "market_id", "file_name"
    ) == {
        "new": "race_Testford_1930_new_BET.json",
        "known": "race_Testford_1930_known_BET.json",
        "crowded": "race_Testford_1930_crowded_BET.json",
        "unpriced": "race_Testford_1930_unpriced.json",
    }


def test_processing_is_idempotent(spark, processed):
    data_dir, out, _ = processed
    first_run = Store(spark, out)
    assert not any(
        row.bet_inserted
        for row in process_races_scheduled(spark, data_dir, out).collect()
    )
    for table in first_run.tables():
        assert_same_rows(Store(spark, out).read(table), first_run.read(table))


def test_race_relisted_by_another_session_creates_no_duplicate_document_or_orphan_bet(
    spark, tables, out
):
    books = [snapshot(1, "stored"), snapshot(2, "refused", status="x" * 25)]
    catalogue = [listing(1, "stored"), listing(2, "refused")]
    data_dir = tables(
        model_trees=SIMPLE_MODELS, market_catalogue=catalogue, market_books=books
    )
    inserted = index_by_key(
        process_races_scheduled(spark, data_dir, out), "market_id", "bet_inserted"
    )
    assert inserted == {"stored": True, "refused": False}
    relisted = [
        listing(3, "stored", session_id="B"),
        listing(4, "refused", session_id="B"),
    ]
    add_parquet_file(data_dir, "market_catalogue", relisted)
    process_races_scheduled(spark, data_dir, out)
    assert index_by_key(
        read_table(spark, out, RACE_DOCUMENTS), "market_id", "session_id", "file_name"
    ) == {
        market: (SESSION_ID, f"race_Testford_1930_{market}_BET.json")
        for market in inserted
    }
    assert index_by_key(read_table(spark, out, FULL_BETS), "market_id").keys() == {
        "stored"
    }
    assert index_by_key(
        read_table(spark, out, FULL_BETS.quarantine()), "market_id", "violations"
    ) == {"refused": ["ORPHAN"]}


def test_settlement_runs_on_processing_output(spark, processed, out):
    settle_results(spark, processed[1], out)
    assert (
        index_by_key(read_table(spark, out, FULL_BETS), "bet_id", "profit")["DRY_new_2"]
        == 65
    )
    winner = read_table(spark, out, FULL_PREDICTIONS).filter("won").first()
    assert (winner.market_id, winner.actual_winner_name, winner.favorite_bsp) == (
        "new",
        "Dog 2",
        2.5,
    )


def test_uses_published_rule_target_minutes_and_session_id(spark, tables, out):
    rule = replace(STANDARD_RULE, midrange=Band(5, 10, 0.35, 2.5))
    data_dir = tables(**FEED_TABLES)
    Store(spark, out, data_dir).commit(
        store.replace(BETTING_RULE, rule_to_df(spark, rule))
    )
    decisions_df = process_races_scheduled(
        spark, data_dir, out, interval_minutes=10, target_minutes=3, session_id="mine"
    )
    assert index_by_key(decisions_df, "market_id", "stake") == {"new": 2.5}
    bets = index_by_key(
        read_table(spark, out, FULL_BETS), "bet_id", "session_id", "placed_time"
    )
    assert bets["DRY_new_2"] == ("mine", at(-3))
    sessions_df = read_table(spark, out, SESSIONS)
    assert index_by_key(
        sessions_df, "session_id", "started_at", "scan_interval_minutes"
    ) == {"mine": (at(-3), 10)}


def test_missing_feature_skips_scoring_but_still_logs_races(spark, tables, out):
    missing_feature_model = Ensemble((Tree((Split("dog_weight", 30.0),), (0.0, 1.0)),))
    decisions_df = process_races_scheduled(
        spark,
        tables(**FEED_TABLES),
        out,
        scorer=TreeScorer(missing_feature_model, missing_feature_model),
    )
    assert {(row.selection_id, row.stake) for row in decisions_df.collect()} == {
        (None, None)
    }
    assert [
        read_table(spark, out, table).count()
        for table in (RACES, PREDICTIONS, FULL_BETS)
    ] == [4, 1, 1]


def test_since_and_until_filter_races_by_cutoff_time(spark, tables):
    start_offsets = dict(before=-1, within=0, after=1)
    catalogue = [
        listing(start, market, start=start) for market, start in start_offsets.items()
    ]
    books = [
        snapshot(start, market, taken=-9) for market, start in start_offsets.items()
    ]
    data_dir = tables(
        model_trees=SIMPLE_MODELS, market_catalogue=catalogue, market_books=books
    )
    decisions_df = process_races_scheduled(spark, data_dir, since=at(-2), until=at(-1))
    assert index_by_key(decisions_df, "market_id").keys() == {"within"}


def test_target_minutes_must_be_below_scan_interval(spark, out):
    with pytest.raises(ValueError, match="below the scan interval"):
        process_races_scheduled(
            spark, "unread", out, interval_minutes=5, target_minutes=5
        )


def test_process_races_ahead_continues_past_missing_market_books_and_saves_logs(
    spark, tables, out
):
    outcomes = index_by_key(
        process_races_ahead(spark, tables(**FEED_TABLES), out, hours_ahead=1),
        "market_id",
        "outcome",
    )
    assert outcomes == {
        "new": "PROCESSED",
        **dict.fromkeys(["known", "crowded", "unpriced", "no book"], "ERROR"),
    }
    files = {
        path.parts[-3]: path
        for path in Path(out).glob("*/session=20251127_190000/part-*")
    }
    assert {
        name: len(path.read_text().splitlines()) for name, path in files.items()
    } == {
        "races_log_json": 1,
        "runners_log_json": 3,
        "predictions_log_json": 3,
        "predictions_log_csv": 1 + 3,
        "bets_log_json": 1,
        "bets_log_csv": 1 + 1,
    }
    logged_bet = json.loads(files["bets_log_json"].read_text())
    assert (logged_bet["status"], logged_bet["expected_value"]) == (
        "SIMULATED",
        approx(2.0),
    )


def test_upcoming_markets_respects_scan_times_lookahead_countries_and_limit(
    spark, tables
):
    irish_listing = listing(4, "irish", start=30, event_info={"country_code": "IE"})
    catalogue = [
        listing(1, "b"),
        listing(2, "a"),
        listing(3, "late", start=30.01),
        irish_listing,
    ]
    options = dict(
        scan_times=[at(-30), at(0.5)],
        hours_ahead=0.5,
        countries=["GB", "IE"],
        max_results=1,
    )
    markets_df = upcoming_markets(spark, tables(market_catalogue=catalogue), **options)
    assert index_by_key(markets_df, "scan_time", "market_id") == {
        at(-30): "a",
        at(0.5): "irish",
    }
