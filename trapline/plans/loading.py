"""Incrementally load the database tables from the file logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.functions.expressions import with_columns, named
from trapline.functions.times import RACE_TIME_PARTS
from trapline.operators import loading
from trapline.operators.rows import earliest_per_key, latest_per_key, without_keys_of
from trapline.operators.validation import filter_valid, refused
from trapline.session import materialize
from trapline.sources.array_logs import (
    IS_BET,
    RECORD_ORDER,
    bet_records,
    parse_logs,
    select_unreadable_files,
)
from trapline.sources.schemas import (
    BET_LOG_FILES,
    BETS,
    FULL_BETS,
    FULL_PREDICTIONS,
    PREDICTION_LOG,
    PREDICTIONS,
    RACE_RECORDS,
    RACES,
    TIME,
)
from trapline.sources.store import Change, Store, append, read_table, replace, upsert

MERGED_BET_LOG = FULL_BETS.renamed("merged_bet_log").with_columns(
    win_probability="double", versions="bigint"
)

BET_RECORDS = FULL_BETS.renamed(
    "bet_records", key=("file_path", "position")
).with_columns(
    win_probability="double",
    message="string",
    file_path="string",
    saved_at=TIME,
    position="int",
)


def upsert_races(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert logged race records into the races table: insert new markets and update only the status of existing ones.

    Invalid records are quarantined. Returns the merged table with the merge action for each race.
    """
    store = Store(spark, output_dir, data_dir)
    existing = store.read(RACES)
    records = loading.validate_race_records(read_table(spark, data_dir, RACE_RECORDS))
    invalid = loading.restore_raw_race_time(refused(records)).dropDuplicates(
        ["record_id"]
    )
    store.commit(
        upsert(RACES, loading.compute_race_upserts(existing, filter_valid(records))),
        store.insert_new(RACE_RECORDS.quarantine(), invalid),
    )
    merged = with_columns(
        store.read(RACES)
        .join(existing.selectExpr("market_id", "true AS known"), "market_id", "left")
        .join(
            filter_valid(records).selectExpr("market_id", "true AS logged").distinct(),
            "market_id",
            "left",
        ),
        merge_action="CASE WHEN known IS NULL THEN 'INSERTED' WHEN logged THEN 'UPDATED' ELSE 'KEPT' END",
        **RACE_TIME_PARTS,
    )
    return merged.selectExpr(
        "market_id",
        "merge_action",
        "venue",
        "country_code",
        "race_time",
        *RACE_TIME_PARTS,
        "distance",
        "race_grade",
        "num_runners",
        "status",
        "session_id",
        "winner_selection_id",
    )


def validate_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the prediction log into valid and quarantined entries, and return the quarantined entries' violations."""
    store = Store(spark, output_dir, data_dir)
    validated = loading.check_prediction_log(
        read_table(spark, data_dir, PREDICTION_LOG)
    )
    entries = materialize(
        PREDICTION_LOG.quarantine().conform(loading.restore_raw_race_time(validated))
    )
    store.commit(
        replace(PREDICTION_LOG.renamed("valid_prediction_log"), filter_valid(entries)),
        replace(PREDICTION_LOG.quarantine(), refused(entries)),
    )
    return refused(entries).select(
        "entry_id", "market_id", "selection_id", "violations"
    )


def load_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert each logged runner's earliest valid entry into the predictions table, skipping existing keys.

    Invalid entries are quarantined. Returns the table after the load, with new rows flagged as ``inserted``.
    """
    store = Store(spark, output_dir, data_dir)
    existing = store.read(PREDICTIONS)
    max_id = loading.max_id_subquery(existing, "prediction_id")
    entries = materialize(
        loading.check_prediction_log(read_table(spark, data_dir, PREDICTION_LOG))
    )
    new_entries = without_keys_of(filter_valid(entries), existing, PREDICTIONS.key)
    new_entries = new_entries.select(
        "entry_id",
        *(name for name in PREDICTIONS.columns if name in new_entries.columns),
    )
    store.commit(
        append(
            FULL_PREDICTIONS,
            loading.with_consecutive_ids(
                new_entries, "prediction_id", loading.ENTRY_ORDER, max_id
            ),
        ),
        store.insert_new(
            PREDICTION_LOG.quarantine(), loading.restore_raw_race_time(refused(entries))
        ),
    )
    return with_columns(store.read(PREDICTIONS), last_id=max_id).selectExpr(
        *PREDICTIONS.key,
        "prediction_id > last_id AS inserted",
        "race_time",
        "venue",
        "trap",
        "field_size",
        "runner_odds",
        "base_prob",
        "calibrated_prob",
        "session_id",
        "won",
    )


def _quarantine_unreadable(store: Store, parsed_files: DataFrame) -> Change:
    return store.insert_new(
        BET_LOG_FILES.quarantine(), select_unreadable_files(parsed_files)
    )


def merge_session_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the saved bet logs, keeping the latest record and a version count for each bet.

    Unreadable files, failed orders and records without a bet ID are quarantined.
    """
    store = Store(spark, output_dir, data_dir)
    files = parse_logs(read_table(spark, data_dir, BET_LOG_FILES))
    files = materialize(
        with_columns(files, json_text="IF(records IS NULL, json_text, NULL)")
    )
    records = bet_records(files)
    latest_record_expr = f"max_by(struct({', '.join(records.columns)}), struct({', '.join(RECORD_ORDER)}))"
    merged = (
        records.filter(IS_BET)
        .groupBy("bet_id")
        .agg(*named(record=latest_record_expr, versions="count(*)"))
    )
    invalid = with_columns(
        records.filter(f"NOT ({IS_BET})"),
        violations="array(IF(status = 'ERROR', 'ERROR', 'NO_BET_ID'))",
    )
    store.commit(
        replace(MERGED_BET_LOG, merged.select("record.*", "versions")),
        store.insert_new(BET_RECORDS.quarantine(), invalid),
        _quarantine_unreadable(store, files),
    )
    return store.read(MERGED_BET_LOG).selectExpr(
        "bet_id",
        "session_id",
        "market_id",
        "selection_id",
        "runner_name",
        "runner_odds",
        "stake",
        "status",
        "strategy",
        "win_probability",
        "placed_time",
        "won",
        "payout",
        "profit",
        "versions",
    )


def load_bets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the earliest logged record of each new bet into the bets table, and return each bet's load outcome.

    New bets are inserted as pending regardless of the logged result; only settlement sets it. Incomplete bets,
    bets with no matching race and unreadable files are quarantined.
    """
    store = Store(spark, output_dir, data_dir)
    files = parse_logs(read_table(spark, data_dir, BET_LOG_FILES))
    logged_bets = earliest_per_key(
        bet_records(files).filter(IS_BET), ["bet_id"], RECORD_ORDER
    )
    classified = materialize(
        loading.classify_logged_bets(logged_bets, store.read(BETS), store.read(RACES))
    )
    store.commit(
        append(FULL_BETS, loading.get_bets_to_insert(classified)),
        store.insert_new(
            BET_RECORDS.quarantine(), loading.get_quarantined_bets(classified)
        ),
        _quarantine_unreadable(store, files),
    )
    return classified.selectExpr(
        "bet_id",
        "outcome",
        "session_id",
        "market_id",
        "selection_id",
        "stake",
        "venue",
        "race_time",
        "race_grade",
    )


def reconcile_bet_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between each bet's latest log record and the bets table."""
    records = bet_records(
        parse_logs(read_table(spark, data_dir, BET_LOG_FILES))
    ).filter(IS_BET)
    logged_bets = records.select(
        "bet_id", *RECORD_ORDER, "won", "stake", "profit", "winner_selection_id"
    )
    return loading.reconcile_bets(
        latest_per_key(logged_bets, ["bet_id"], RECORD_ORDER),
        read_table(spark, data_dir, BETS),
    )
