"""Write and read the file logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trapline.config import STANDARD_RULE, BettingRule
from trapline.functions.expressions import with_columns
from trapline.functions.times import parse_timestamp
from trapline.operators.documents import (
    RACE_DOCUMENTS,
    RESULT_COLUMNS,
    build_documents,
    document_to_json,
)
from trapline.operators.performance import summarise_bet_logs
from trapline.operators.rows import latest_per_key
from trapline.session import materialize
from trapline.sources.array_logs import parse_logs
from trapline.sources.plain_files import read_export
from trapline.sources.schemas import (
    BET_LOG_FILES,
    BETS,
    FULL_BETS,
    PREDICTION_LOG,
    RACE_RECORDS,
    RACES,
)
from trapline.sources.session_logs import (
    build_log_changes,
    compute_log_checksums,
    build_log_records,
)
from trapline.sources.store import Store, read_table, upsert


def race_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: BettingRule = STANDARD_RULE,
) -> DataFrame:
    """Upsert one nested JSON document per race into its session's directory; reruns overwrite the document.

    Returns each document as a JSON string, with its file name, selection IDs and bet IDs.
    """
    store = Store(spark, output_dir, data_dir)
    records = with_columns(
        read_table(spark, data_dir, RACE_RECORDS),
        race_time=parse_timestamp("race_time"),
    )
    latest = latest_per_key(
        records.filter("race_time IS NOT NULL"),
        RACE_DOCUMENTS.key,
        ["fetch_time", "record_id"],
    )
    with_results = latest.join(
        store.read(RACES).select("market_id", *RESULT_COLUMNS), "market_id", "left"
    )
    documents = build_documents(with_results, store.read(BETS), rule)
    documents = materialize(documents.selectExpr("record_id", *RACE_DOCUMENTS.columns))
    store.commit(upsert(RACE_DOCUMENTS, documents))
    return with_columns(documents, document=document_to_json()).selectExpr(
        *RACE_DOCUMENTS.key,
        "record_id",
        "file_name",
        "all_runners.selection_id AS selection_ids",
        "bets_placed.bet_id AS bet_ids",
        "betting_logic.betting_decision",
        "race_result.winner_selection_id",
        "document",
    )


def find_race_document(
    spark: SparkSession, data_dir: str, *, session_id: str, file_name: str
) -> DataFrame:
    """Look up a saved race document by file name, reading only its session's directory."""
    documents = read_export(spark, data_dir, RACE_DOCUMENTS, "json", session_id)
    return documents.filter(col("file_name") == file_name).select(
        "file_name", document_to_json().alias("document")
    )


def save_session_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each session's race, runner, prediction and bet logs as JSON, plus CSV for predictions and bets.

    Output from other runs is preserved. Returns row counts and checksums computed by reading the files back.
    """
    store = Store(spark, output_dir, data_dir)
    races = read_table(spark, data_dir, RACE_RECORDS).dropDuplicates(["record_id"])
    predictions = read_table(spark, data_dir, PREDICTION_LOG).dropDuplicates(
        ["entry_id"]
    )
    store.commit(
        *build_log_changes(build_log_records(races, predictions, store.read(FULL_BETS)))
    )
    return compute_log_checksums(store)


def bet_log_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rate, profit and ROI from each session's latest readable bet log."""
    return summarise_bet_logs(parse_logs(read_table(spark, data_dir, BET_LOG_FILES)))
