import pytest

from tests.rows import at, bet, entry, log_file, make_prediction, race, record
from tests.support import assert_same_rows, index_by_key, load, records
from trapline.plans import loading
from trapline.plans.sessions import register_sessions
from trapline.sources.schemas import (
    BET_LOG_FILES,
    FULL_BETS,
    PREDICTION_LOG,
    PREDICTIONS,
    RACE_RECORDS,
    RACES,
)
from trapline.sources.store import Store, read_table


@pytest.mark.parametrize(
    "job",
    [
        loading.upsert_races,
        loading.validate_prediction_log,
        loading.load_predictions,
        loading.merge_session_logs,
        loading.load_bets,
        register_sessions,
    ],
)
def test_job_is_idempotent_and_writes_unique_keys(
    spark, together, odd_dir, tmp_path, job
):
    @together
    def check(job):
        out = str(tmp_path / job.__name__)
        job(spark, odd_dir, out)
        first_run = Store(spark, out)
        job(spark, odd_dir, out)
        for table in first_run.tables():
            rows = read_table(spark, out, table).toArrow()
            assert_same_rows(rows, first_run.read(table))
            assert (
                0
                < rows.group_by(list(table.key)).aggregate([]).num_rows
                == rows.num_rows
            )


def test_upsert_races_preserves_results_and_quarantines_raw_records(spark, tables, out):
    race_records = [
        record(1, "known", venue="Elsewhere", status=None),
        record(2, "new", fetched=-3, race_time="TBC", venue=None),
        record(4, "new", fetched=-2, distance=277),
        record(3, "new", fetched=-1, distance=500, status="CLOSED"),
    ]
    existing_race = race(
        "known", status="OPEN", winner_selection_id=2, winner_name="Dog 2"
    )
    loading.upsert_races(
        spark, tables(race_records=race_records, races=[existing_race]), out
    )
    assert index_by_key(
        read_table(spark, out, RACES),
        "market_id",
        "venue",
        "distance",
        "status",
        "winner_name",
        "fetch_time",
    ) == {
        "known": ("Testford", None, None, "Dog 2", at(-1)),
        "new": ("Testford", 277, "CLOSED", None, at(-2)),
    }
    quarantined_df = read_table(spark, out, RACE_RECORDS.quarantine())
    assert index_by_key(quarantined_df, "record_id", "race_time", "violations") == {
        2: ("TBC", ["BAD_TIME", "NO_VENUE"])
    }


def test_validation_splits_log_into_valid_and_quarantined_without_data_loss(
    spark, odd_dir, out
):
    loading.validate_prediction_log(spark, odd_dir, out)
    valid_df = read_table(spark, out, PREDICTION_LOG.renamed("valid_prediction_log"))
    quarantined_df = read_table(spark, out, PREDICTION_LOG.quarantine()).drop(
        "violations"
    )
    assert_same_rows(
        valid_df.unionByName(quarantined_df),
        read_table(spark, odd_dir, PREDICTION_LOG).distinct(),
    )


def test_new_predictions_get_unique_ids_in_runner_order(spark, tables, out):
    log_entries = [
        entry(10 * market + position, str(market), dog)
        for market in range(30)
        for position, dog in enumerate([3, 1, 2])
    ]
    loading.load_predictions(
        spark,
        tables(
            prediction_log=log_entries[::-1],
            predictions=[make_prediction(4_000_000_000)],
        ),
        out,
    )
    stored = records(read_table(spark, out, PREDICTIONS), "prediction_id")
    assert stored[0]["prediction_id"] == 4_000_000_000
    assert len({row["prediction_id"] for row in stored}) == 91
    for market in range(30):
        assert [
            row["selection_id"] for row in stored if row["market_id"] == str(market)
        ] == [3, 1, 2]


def test_load_bets_inserts_pending_bets_with_race_details_and_preserves_existing_bets(
    spark, tables, out
):
    base_bet = dict(
        market_id="1.10",
        selection_id=1,
        stake=10,
        status="SIMULATED",
        won=False,
        profit=-10,
    )
    logged_bets = [
        dict(base_bet, bet_id="new"),
        dict(base_bet, bet_id="stored"),
        dict(base_bet, bet_id="orphan", market_id="1.1"),
        dict(base_bet, bet_id="incomplete", stake=None),
    ]
    # The second file is intentionally truncated.
    files = [
        log_file("whole", logged_bets),
        log_file("cut", '[{"bet_id": "lost", "stake": 1}, {"bet'),
    ]
    data_dir = tables(
        bet_log_files=files, races=[race(distance=480)], bets=[bet("stored", won=True)]
    )
    loading.load_bets(spark, data_dir, out)
    bets_df = read_table(spark, out, FULL_BETS)
    assert index_by_key(bets_df, "bet_id", "won", "profit", "distance") == {
        "stored": (True, 65, None),
        "new": (None, None, 480),
    }
    assert_same_rows(
        bets_df.filter("won").select(load(data_dir, "bets").column_names),
        load(data_dir, "bets"),
    )
    quarantined_df = read_table(spark, out, loading.BET_RECORDS.quarantine())
    assert index_by_key(quarantined_df, "bet_id", "violations") == {
        "orphan": ["ORPHAN"],
        "incomplete": ["INCOMPLETE"],
    }
    assert index_by_key(
        read_table(spark, out, BET_LOG_FILES.quarantine()), "file_path", "json_text"
    ) == {"cut": files[1]["json_text"]}
