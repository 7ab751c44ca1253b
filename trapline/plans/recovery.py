"""Recover data from the logs that a betting process saved as overlapping JSON arrays."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trapline.functions.expressions import with_columns, named
from trapline.functions.money import total
from trapline.operators import loading
from trapline.operators.documents import RESULT_COLUMNS
from trapline.operators.rows import earliest_per_key, union_by_name, without_keys_of
from trapline.operators.settlement import (
    filter_decided,
    label_predictions,
    compute_bet_payouts,
    with_results,
)
from trapline.operators.validation import filter_valid, refused, with_violations
from trapline.plans.loading import BET_RECORDS
from trapline.session import run_concurrently, materialize
from trapline.sources import array_logs
from trapline.sources.array_logs import (
    IS_BET,
    RECORD_ORDER,
    parse_logs,
    select_unreadable_files,
)
from trapline.sources.schemas import (
    BET_LOG_FILES,
    FULL_BETS,
    FULL_PREDICTIONS,
    PREDICTION_LOG,
    PREDICTION_LOG_FILES,
    PREDICTIONS,
    RACE_LOG_FILES,
    RACE_RECORDS,
    RACES,
    TIME,
    Table,
)
from trapline.sources.store import Change, Store, append, read_table, replace, upsert

log = logging.getLogger(__name__)

WINNER_CONFLICTS = Table(
    "winner_conflicts",
    ("market_id",),
    dict(market_id="string", stored_winner="bigint", logged_winner="bigint"),
)


class LogSpec(NamedTuple):
    """A log type's source files, record schema (``keys``), reader, target table and natural key (``identity``)."""

    files: Table
    keys: str
    read_records: Callable[[DataFrame], DataFrame]
    table: Table
    identity: tuple[str, ...]

    @property
    def quarantine(self) -> Table:
        records_table = self.table.renamed(
            f"saved_{self.table.name}", key=("file_path", "position")
        )
        return records_table.with_columns(
            file_path="string", saved_at=TIME, position="int"
        ).quarantine()


RACE_LOG_SPEC = LogSpec(
    RACE_LOG_FILES,
    array_logs.RACE_RECORD_SCHEMA,
    array_logs.race_records,
    RACE_RECORDS,
    identity=("fetch_time", "session_id", "market_id"),
)
PREDICTION_LOG_SPEC = LogSpec(
    PREDICTION_LOG_FILES,
    array_logs.PREDICTION_RECORD_SCHEMA,
    array_logs.prediction_records,
    PREDICTION_LOG,
    identity=("prediction_time", "session_id", "market_id", "selection_id"),
)


class ParsedLog(NamedTuple):
    """A log's latest record per key, its records with a null key, and the change that quarantines unreadable files."""

    kept: DataFrame
    dropped: DataFrame
    bad_files: Change


def _parse_log_files(
    store: Store, data_dir: str, files_table: Table, record_schema: str, allow_nan: bool
) -> tuple[DataFrame, Change]:
    """Parse and materialize a table of log files, keeping the raw text only for files to be quarantined."""
    parsed = parse_logs(
        read_table(store.spark, data_dir, files_table), record_schema, allow_nan
    )
    parsed = materialize(
        with_columns(parsed, json_text="IF(records IS NULL, json_text, NULL)")
    )
    return parsed, store.insert_new(
        files_table.quarantine(), select_unreadable_files(parsed)
    )


def _load_logs(store: Store, data_dir: str, allow_nan: bool) -> list[ParsedLog]:
    """Load and deduplicate the race and prediction logs. ``place`` numbers rows by time, session and first occurrence."""

    def load_log(spec: LogSpec) -> ParsedLog:
        files, bad_files = _parse_log_files(
            store, data_dir, spec.files, spec.keys, allow_nan
        )
        null_key_rules = {
            f"NO_{name.upper()}": f"{name} IS NULL" for name in spec.identity
        }
        records = with_violations(spec.read_records(files), null_key_rules)
        sort_key = f"struct({', '.join(RECORD_ORDER)})"
        dedup_aggs = named(
            record=f"max_by(struct(*), {sort_key})",
            first_seen=f"min({sort_key})",
            versions="count(*)",
        )
        latest = (
            filter_valid(records)
            .groupBy(*spec.identity)
            .agg(*dedup_aggs)
            .select("record.*", "first_seen", "versions")
        )
        numbered = loading.with_consecutive_ids(
            latest, "place", [*spec.identity[:2], "first_seen"], lit(0)
        )
        return ParsedLog(numbered, refused(records), bad_files)

    return run_concurrently(store.spark, load_log, (RACE_LOG_SPEC, PREDICTION_LOG_SPEC))


def import_saved_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allow_nan: bool = False,
) -> DataFrame:
    """Append records from the saved race and prediction logs to ``race_records`` and ``prediction_log``.

    Records are keyed by session, market, time and, for predictions, runner. The latest version of each is inserted
    unless its key already exists. Race runners default to trap 0 and price 10 only when the JSON field is absent.
    Unreadable files and records with a null key are quarantined; ``allow_nan`` accepts the NaN that Python writes for
    a missing number. Returns one row per prediction and per race runner, or a single row for a race with no runners.
    """
    store = Store(spark, output_dir, data_dir)
    changes = []
    flagged_logs = []
    for spec, (deduped, rejected, bad_files) in zip(
        (RACE_LOG_SPEC, PREDICTION_LOG_SPEC), _load_logs(store, data_dir, allow_nan)
    ):
        stored, [id_column] = store.read(spec.table), spec.table.key
        existing_keys = stored.selectExpr(*spec.identity, "true AS is_known").distinct()
        flagged_logs.append(
            with_columns(
                deduped.join(existing_keys, list(spec.identity), "left"),
                inserted="is_known IS NULL",
            )
        )
        new_records = (
            flagged_logs[-1]
            .filter("inserted")
            .withColumn(
                id_column, loading.max_id_subquery(stored, id_column) + col("place")
            )
        )
        changes += [
            append(spec.table, new_records),
            store.insert_new(spec.quarantine, rejected),
            bad_files,
        ]
    store.commit(*changes)

    races, predictions = flagged_logs
    runners = (
        races.selectExpr("*", "posexplode_outer(runners) AS (pos, runner)")
        .drop("status")
        .select("*", "runner.*")
    )
    return union_by_name(
        with_columns(
            runners, log_name="'races'", logged_time="fetch_time", price="ltp"
        ),
        with_columns(
            predictions,
            log_name="'predictions'",
            logged_time="prediction_time",
            price="odds",
        ),
    ).selectExpr(
        "log_name",
        "session_id",
        "market_id",
        "logged_time",
        "selection_id",
        "pos",
        "runner_name",
        "trap",
        "price",
        "win_probability",
        "win_probability_raw",
        "venue",
        "race_time",
        "distance",
        "race_grade",
        "versions",
        "inserted",
    )


def _restore_races(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Merge valid records into the stored races and backfill pending races with their first logged winner.

    Returns all races, adding ``race_added``, ``is_changed``, ``winner_source`` and ``logged_winner``.
    """
    upserts = loading.compute_race_upserts(
        stored, filter_valid(records).drop(*RESULT_COLUMNS)
    )
    upserts = upserts.selectExpr("market_id", "struct(*) AS merged")
    logged_results = earliest_per_key(
        filter_decided(records).select("market_id", "record_id", *RESULT_COLUMNS),
        ["market_id"],
        ["record_id"],
    )
    logged_results = RACES.conform(logged_results).selectExpr(
        "market_id", f"struct({', '.join(RESULT_COLUMNS)}) AS logged"
    )
    races = stored.selectExpr("market_id", "struct(*) AS stored").join(
        upserts, "market_id", "full"
    )
    races = races.join(logged_results, "market_id", "left").selectExpr(
        "inline(array(coalesce(merged, stored)))",
        "stored IS NULL AS race_added",
        "merged IS NOT NULL AS is_merged",
        "logged",
    )
    return with_columns(
        races,
        **{
            name: f"IF(winner_selection_id IS NULL AND logged IS NOT NULL, logged.{name}, {name})"
            for name in RESULT_COLUMNS
        },
        is_changed="is_merged OR (winner_selection_id IS NULL AND logged IS NOT NULL)",
        winner_source="CASE WHEN winner_selection_id IS NOT NULL THEN 'TABLE' WHEN logged IS NOT NULL THEN 'LOG' END",
        logged_winner="logged.winner_selection_id",
    ).drop("logged", "is_merged")


def _with_winners(
    table: Table, stored: DataFrame, new_rows: DataFrame, races: DataFrame
) -> DataFrame:
    """Return all new rows plus the stored pending rows whose race has a winner, joined to their race results."""
    results = filter_decided(races).select("market_id", *RESULT_COLUMNS)
    pending = with_results(stored.filter("won IS NULL"), results)
    return pending.unionByName(with_results(table.conform(new_rows), results, "left"))


def recover_from_saved_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    allow_nan: bool = False,
) -> DataFrame:
    """Restore and settle races, predictions and bets from the saved logs after a database outage.

    Records are merged using the same rules as the loading jobs. Stored winners are never overwritten; a pending race
    takes its first logged winner. Logged winners that differ from stored ones are written to ``winner_conflicts``. All
    tables are updated in one commit. Returns one row per race with insert counts and post-recovery settlement totals.
    """
    store = Store(spark, output_dir, data_dir)
    predictions = store.read(FULL_PREDICTIONS)
    bets = store.read(FULL_BETS)
    race_log, prediction_log = _load_logs(store, data_dir, allow_nan)
    race_records = loading.validate_race_records(
        with_columns(race_log.kept, record_id="place")
    )
    races = materialize(_restore_races(store.read(RACES), race_records))

    prediction_records = materialize(
        loading.check_prediction_log(
            with_columns(prediction_log.kept, entry_id="place")
        )
    )
    new_predictions = without_keys_of(
        filter_valid(prediction_records), predictions, PREDICTIONS.key
    )
    new_predictions = with_columns(
        new_predictions,
        prediction_id=loading.max_id_subquery(predictions, "prediction_id")
        + col("entry_id"),
    )

    bet_files, bad_bet_files = _parse_log_files(
        store, data_dir, BET_LOG_FILES, array_logs.BET_RECORD_SCHEMA, allow_nan=False
    )
    logged_bets = earliest_per_key(
        array_logs.bet_records(bet_files).filter(IS_BET), ["bet_id"], RECORD_ORDER
    )
    classified_bets = materialize(
        loading.classify_logged_bets(logged_bets, bets, races)
    )
    new_bets = loading.get_bets_to_insert(classified_bets)

    conflicts = with_columns(
        races.filter("logged_winner != winner_selection_id"),
        stored_winner="winner_selection_id",
    )
    store.commit(
        upsert(RACES, races.filter("is_changed")),
        upsert(
            FULL_PREDICTIONS,
            label_predictions(
                _with_winners(FULL_PREDICTIONS, predictions, new_predictions, races)
            ),
        ),
        upsert(
            FULL_BETS,
            compute_bet_payouts(_with_winners(FULL_BETS, bets, new_bets, races)),
        ),
        replace(WINNER_CONFLICTS, conflicts),
        store.insert_new(
            RACE_LOG_SPEC.quarantine,
            union_by_name(
                race_log.dropped, loading.restore_raw_race_time(refused(race_records))
            ),
        ),
        store.insert_new(
            PREDICTION_LOG_SPEC.quarantine,
            union_by_name(
                prediction_log.dropped,
                loading.restore_raw_race_time(refused(prediction_records)),
            ),
        ),
        store.insert_new(
            BET_RECORDS.quarantine(), loading.get_quarantined_bets(classified_bets)
        ),
        race_log.bad_files,
        prediction_log.bad_files,
        bad_bet_files,
    )
    if conflict_count := conflicts.count():
        log.warning(
            "%d logged winners differ from the stored ones; see %s",
            conflict_count,
            WINNER_CONFLICTS.name,
        )

    summary_input = union_by_name(
        new_predictions.selectExpr("market_id", "1 AS new_runner"),
        new_bets.selectExpr("market_id", "1 AS new_bet"),
        store.read(PREDICTIONS).selectExpr("market_id", "won AS runner_won"),
        store.read(FULL_BETS)
        .filter("won IS NOT NULL")
        .selectExpr("market_id", "won AS bet_won", "profit"),
        races.select("market_id", "race_added", "winner_selection_id", "winner_source"),
    )
    summary_aggs = named(
        **{
            name: f"max({name})"
            for name in ("race_added", "winner_selection_id", "winner_source")
        },
        predictions_added="count(new_runner)",
        bets_added="count(new_bet)",
        predictions_settled="count(runner_won)",
        predictions_won="count_if(runner_won)",
        bets_settled="count(bet_won)",
        profit=total("profit"),
    )
    return (
        summary_input.groupBy("market_id")
        .agg(*summary_aggs)
        .filter("race_added IS NOT NULL")
    )
