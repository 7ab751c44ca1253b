"""The four per-session file logs: races, runners, predictions and bets."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from trapline.functions.expressions import named
from trapline.operators.rows import union_by_name
from trapline.session import run_concurrently, materialize
from trapline.sources.plain_files import small_files_session, read_export
from trapline.sources.schemas import (
    FULL_BETS,
    PREDICTION_LOG,
    RACE_RECORDS,
    TIME,
    Table,
)
from trapline.sources.scopes import within
from trapline.sources.store import Change, Store, upsert

RUNNER_LOG = Table(
    "runner_log",
    ("record_id", "selection_id"),
    dict(
        record_id="bigint",
        session_id="string",
        market_id="string",
        venue="string",
        race_time="string",
        logged_time=TIME,
        selection_id="bigint",
        runner_name="string",
        trap="int",
        ltp="double",
        status="string",
    ),
)


class LogSpec(NamedTuple):
    """A log's record schema, file formats, and the name and price columns used in its checksum."""

    records: Table
    file_formats: tuple[str, ...]
    name: str
    price: str


LOGS = {
    "races": LogSpec(RACE_RECORDS, ("json",), "market_name", "0"),
    "runners": LogSpec(RUNNER_LOG, ("json",), "runner_name", "ltp"),
    "predictions": LogSpec(PREDICTION_LOG, ("json", "csv"), "runner_name", "odds"),
    "bets": LogSpec(FULL_BETS, ("json", "csv"), "runner_name", "runner_odds"),
}

# Each job generates its own record IDs, so an ID is unique only within a session and market.
LOG_TABLES = {
    name: spec.records.renamed(
        f"{name}_log",
        ("session_id", "market_id", *spec.records.key),
        ranged_by="market_id",
        exports=spec.file_formats,
    )
    for name, spec in LOGS.items()
}


def build_runner_records(race_records: DataFrame) -> DataFrame:
    """Explode race records into one record per runner, keeping the race's venue and start time."""
    race_columns = (
        "record_id",
        "session_id",
        "market_id",
        "venue",
        "race_time",
        "fetch_time AS logged_time",
    )
    return RUNNER_LOG.conform(race_records.selectExpr(*race_columns, "inline(runners)"))


def build_log_records(
    race_records: DataFrame, prediction_log: DataFrame, bets: DataFrame
) -> dict[str, DataFrame]:
    """Return the records for all four logs, keyed by log name."""
    return dict(
        races=race_records,
        runners=build_runner_records(race_records),
        predictions=prediction_log,
        bets=bets,
    )


def read_saved_records(store: Store, markets: DataFrame) -> dict[str, DataFrame]:
    """Read the stored log records for the given (``session_id``, ``market_id``) pairs."""
    scope = within(markets, "market_id")
    stored_logs = {name: store.find(table, scope) for name, table in LOG_TABLES.items()}
    return {
        name: df.join(markets, ["session_id", "market_id"], "left_semi")
        for name, df in stored_logs.items()
        if df
    }


def build_log_changes(
    records: Mapping[str, DataFrame], instead_of: Mapping[str, DataFrame] | None = None
) -> list[Change]:
    """Build the changes that upsert records into their session partitions, replacing any rows in ``instead_of``.

    All other records are left unchanged. No directory is created for an empty log.
    """
    return [
        upsert(table, records[name], (instead_of or {}).get(name))
        for name, table in LOG_TABLES.items()
    ]


def compute_log_checksums(store: Store) -> DataFrame:
    """Read the exported log files and compute checksums per session, log and file format."""
    spark = small_files_session(store.spark)

    def read_log(log_and_format: tuple[str, str]) -> DataFrame:
        name, file_format = log_and_format
        return read_export(
            spark, store.folder.path, LOG_TABLES[name], file_format
        ).selectExpr(
            "session_id",
            f"'{name}' AS log_name",
            f"'{file_format}' AS file_format",
            "market_id",
            f"coalesce(length({LOGS[name].name}), 0) AS name_chars",
            f"coalesce(CAST({LOGS[name].price} AS DOUBLE), 0) AS price",
        )

    log_formats = [
        (name, file_format)
        for name, spec in LOGS.items()
        for file_format in spec.file_formats
    ]
    records = union_by_name(*run_concurrently(store.spark, read_log, log_formats))
    checksums = records.groupBy("session_id", "log_name", "file_format").agg(
        *named(
            records="count(*)",
            markets="count(DISTINCT market_id)",
            name_chars="sum(name_chars)",
            price_total="sum(price)",
        )
    )
    return materialize(checksums, store.spark)
