import json
from pathlib import Path

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.rows import SESSION_ID, bet, log_file, race, record, snapshot
from tests.support import (
    assert_same_rows,
    index_by_key,
    data_folder,
    read_exported_records,
    records,
    run_sql,
)
from trapline.plans import logs
from trapline.plans.logs_sql import RACE_DOCUMENT_INDEX
from trapline.plans.settlement import settle_results
from trapline.sources.array_logs import parse_logs
from trapline.sources.plain_files import read_export
from trapline.sources.schemas import BET_LOG_FILES, FULL_BETS
from trapline.sources.session_logs import LOG_TABLES
from trapline.sources.store import Store, replace


def test_race_documents_match_index(spark, odd_dir):
    documents = logs.race_documents(spark, odd_dir).toArrow()
    assert_same_rows(
        documents.drop_columns("document"), run_sql(odd_dir, RACE_DOCUMENT_INDEX)
    )
    for row in documents.to_pylist():
        document = json.loads(row["document"])
        assert (document["session_id"], document["race_info"]["market_id"]) == (
            row["session_id"],
            row["market_id"],
        )
        assert [runner["selection_id"] for runner in document["all_runners"]] == row[
            "selection_ids"
        ]
        assert [placed_bet["bet_id"] for placed_bet in document["bets_placed"]] == row[
            "bet_ids"
        ]
        assert len(document["opportunities"]) == len(row["bet_ids"])
        assert (document["race_result"] or {}).get("winner_selection_id") == row[
            "winner_selection_id"
        ]
        assert document["betting_logic"] == {
            "midrange_odds": [5, 10],
            "midrange_threshold": 0.35,
            "longshot_odds": [10, 20],
            "longshot_threshold": 0.25,
            "opportunities_identified": len(row["bet_ids"]),
            "betting_decision": row["betting_decision"],
        }


def test_rerun_after_settlement_replaces_document(spark, tables, out):
    data_dir = tables(
        race_records=[record(1, venue="Old/New Park")],
        races=[race()],
        market_books=[snapshot(1, taken=50, winners=[2])],
    )

    def find_documents(file_name: str) -> list[dict]:
        matches_df = logs.find_race_document(
            spark, out, session_id=SESSION_ID, file_name=file_name
        )
        return [json.loads(row.document) for row in matches_df.collect()]

    logs.race_documents(spark, data_dir, out)
    assert [
        document["race_result"]
        for document in find_documents("race_Old_New_Park_1930_1.10.json")
    ] == [None]
    settle_results(spark, data_dir, out)
    logs.race_documents(spark, data_dir, out)
    assert find_documents("race_Old_New_Park_1930_1.10.json") == []
    assert (
        find_documents("race_Old_New_Park_1930_1.10_RESULT.json")[0]["race_result"][
            "winner_selection_id"
        ]
        == 2
    )
    assert len(read_exported_records(out, "race_documents_json")) == 1


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.none() | st.text('a"\\,\n\r\t #é🐕'), min_size=30, max_size=60))
@example(
    [None, "", " ", '"', '""', "\\", '\\"', "\r\n", "\r", "#x", "a,b", "\\N", "null"]
)
def test_runner_names_round_trip_through_json_and_csv(spark, names):
    bets_df = FULL_BETS.of(
        spark,
        [
            bet(str(n), runner_name=name, placed=1e-6, won=True)
            for n, name in enumerate(names)
        ],
    )
    store = Store(spark)
    store.commit(replace(LOG_TABLES["bets"], bets_df))
    for file_format in ("json", "csv"):
        assert_same_rows(
            read_export(spark, store.folder.path, LOG_TABLES["bets"], file_format),
            bets_df,
        )


def test_save_session_logs_is_idempotent_and_skips_empty_logs(spark, tables, out):
    data_dir = tables(bets=[bet("a", runner_name='Say "hi",\nDog')])
    for _ in range(2):
        checksums = logs.save_session_logs(spark, data_dir, out)
    assert index_by_key(checksums, "file_format", "log_name", "records") == {
        "json": ("bets", 1),
        "csv": ("bets", 1),
    }
    files = [path for path in Path(out).rglob("part-*") if path.suffix != ".parquet"]
    assert sorted(path.parts[-3] for path in files) == ["bets_log_csv", "bets_log_json"]
    for folder in ("bets_log_csv", "bets_log_json"):
        (exported_bet,) = read_exported_records(out, folder)
        assert list(exported_bet) == list(FULL_BETS.columns)
        assert (exported_bet["market_id"], exported_bet["runner_name"]) == (
            "1.10",
            'Say "hi",\nDog',
        )


def test_save_session_logs_upserts_records_and_preserves_unrelated_files(
    spark, tmp_path, out
):
    initial_bets = [
        bet("a"),
        bet("b"),
        bet("c", session_id="../odd: name"),
        bet("d", session_id=None),
    ]
    logs.save_session_logs(
        spark, data_folder(tmp_path / "first", bets=initial_bets), out
    )
    unrelated_file = (
        Path(out) / "bets_log_json" / f"session={SESSION_ID}" / "_notes.txt"
    )
    unrelated_file.write_text("mine")
    logs.save_session_logs(
        spark, data_folder(tmp_path / "second", bets=[bet("a", won=True)]), out
    )
    saved = sorted(
        (row["bet_id"], row["won"])
        for row in read_exported_records(out, "bets_log_json")
    )
    assert (
        saved == [("a", True), ("b", None), ("c", None), ("d", None)]
        and unrelated_file.read_text() == "mine"
    )


def test_overwriting_log_with_fewer_rows_leaves_no_stale_records(
    spark, out, monkeypatch
):
    monkeypatch.setattr("trapline.sources.plain_files.MAX_RECORDS_PER_FILE", 2)
    for count in (7, 3, 0):
        Store(spark, out).commit(
            replace(
                LOG_TABLES["bets"],
                FULL_BETS.of(spark, [bet(str(n)) for n in range(count)]),
            )
        )
        assert (
            len(read_exported_records(out, "bets_log_json"))
            == len(read_exported_records(out, "bets_log_csv"))
            == count
        )
        assert read_export(spark, out, LOG_TABLES["bets"], "csv").count() == count


def test_parse_logs_accepts_only_a_single_json_array_of_objects(spark):
    # These payloads are intentionally malformed.
    invalid_payloads = [
        "",
        " ",
        "[",
        '[{"stake": 1}',
        '[{"stake": 1},]',
        "[] []",
        "[]x",
        "[],[]",
        "[]]}",
        '[{"stake": 1}],"x":1',
        '[],[{}]],"x":[1',
        '{"stake": 1}',
        "[1]",
        "[null]",
        "null",
        "[{'a': 1}]",
    ]
    valid_payloads = [
        "[]",
        " [\n{} ]\n",
        '[{"new_key": [1, {"stake": "x"}], "stake": 1}]',
    ]
    files_df = BET_LOG_FILES.of(
        spark, [log_file(text, text) for text in invalid_payloads + valid_payloads]
    )
    assert {
        row["file_path"]
        for row in records(parse_logs(files_df))
        if row["records"] is not None
    } == set(valid_payloads)
