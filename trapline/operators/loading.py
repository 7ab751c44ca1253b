"""Merge logged races, predictions and bets into the database tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from trapline.functions.expressions import with_columns, named
from trapline.functions.times import parse_timestamp
from trapline.operators.joins import lookup_join
from trapline.operators.rows import earliest_per_key
from trapline.operators.running import with_row_number
from trapline.operators.validation import (
    PREDICTION_RULES,
    RACE_RULES,
    filter_valid,
    with_violations,
)
from trapline.sources.schemas import PREDICTIONS, RACES

RECORD_ORDER = "struct(fetch_time, record_id)"
ENTRY_ORDER = ("prediction_time", "entry_id")

NUM_ID_SERIES = 65_536


def _with_parsed_race_time(log_df: DataFrame) -> DataFrame:
    return with_columns(
        log_df, race_time=parse_timestamp("race_time"), race_time_text="race_time"
    )


def restore_raw_race_time(validated: DataFrame) -> DataFrame:
    """Restore the original ``race_time`` string on validated log rows so they can be quarantined."""
    return with_columns(validated, race_time="race_time_text")


def validate_race_records(race_records: DataFrame) -> DataFrame:
    """Map race records to the columns of the races table and add their ``violations``."""
    races = with_columns(
        _with_parsed_race_time(race_records),
        num_runners="size(runners)",
        country_code="coalesce(country_code, 'GB')",
    )
    return with_violations(races, RACE_RULES)


def compute_race_upserts(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows to insert or update in the races table after applying the records in fetch order.

    A new market is inserted from its first record; later records only update its status.
    """
    incoming = RACES.with_columns(record_id="bigint").conform(records)
    row_struct = f"struct({', '.join(RACES.columns)})"
    markets = incoming.groupBy("market_id").agg(
        *named(
            first=f"min_by({row_struct}, {RECORD_ORDER})",
            last_status=f"max_by(status, {RECORD_ORDER})",
        )
    )
    joined = markets.join(
        existing.selectExpr("market_id", f"{row_struct} AS stored"), "market_id", "left"
    )
    changed = joined.filter("stored IS NULL OR NOT stored.status <=> last_status")
    merged = coalesce("stored", "first").withField("status", col("last_status"))
    return changed.select(merged.alias("race")).select("race.*")


def check_prediction_log(prediction_log: DataFrame) -> DataFrame:
    """Deduplicate log entries, map them to the columns of the predictions table and add their ``violations``.

    If a runner has several otherwise valid entries, all but the earliest are flagged as ``REPEATED_KEY``.
    """
    entries = with_columns(
        _with_parsed_race_time(prediction_log),
        runner_odds="odds",
        calibrated_prob="win_probability",
        base_prob="win_probability_raw",
        field_size="num_runners",
    )
    validated = with_violations(entries, PREDICTION_RULES)
    earliest = earliest_per_key(
        filter_valid(validated).select(*PREDICTIONS.key, *ENTRY_ORDER),
        PREDICTIONS.key,
        ENTRY_ORDER,
    )
    earliest_ids = earliest.selectExpr("entry_id", "true AS _first")
    flagged = validated.dropDuplicates(["entry_id"]).join(
        earliest_ids, "entry_id", "left"
    )
    violations_expr = (
        "IF(size(violations) = 0 AND _first IS NULL, array('REPEATED_KEY'), violations)"
    )
    return with_columns(flagged, violations=violations_expr).drop("_first")


def max_id_subquery(df: DataFrame, id_column: str) -> Column:
    """Return a scalar subquery for the highest id in use, or 0 if there is none."""
    return df.selectExpr(f"coalesce(max({id_column}), 0)").scalar()


def with_new_ids(
    df: DataFrame, id_column: str, order: Sequence[str], max_id: Column
) -> DataFrame:
    """Assign ids above ``max_id`` to the runners of assembled fields, increasing by ``order`` within each market.

    Markets are hashed into interleaved sequences (``id_series``) that are numbered independently. The ids have
    gaps, but need no global sort or second pass, and are deterministic across task retries.
    """
    bucketed = with_columns(df, id_series=f"pmod(xxhash64(market_id), {NUM_ID_SERIES})")
    row_number = f"row_number() OVER (PARTITION BY id_series ORDER BY market_id, {', '.join(order)})"
    numbered = with_columns(
        bucketed, _number=f"CAST({row_number} AS BIGINT) * {NUM_ID_SERIES} + id_series"
    )
    return numbered.withColumn(id_column, max_id + col("_number")).drop("_number")


def with_consecutive_ids(
    df: DataFrame, id_column: str, order: Sequence[str], max_id: Column
) -> DataFrame:
    """Assign consecutive ids above ``max_id`` by a unique ``order``. Use for logs, where rows per market are unbounded."""
    return (
        with_row_number(df, order)
        .withColumn(id_column, max_id + col("step"))
        .drop("step")
    )


def classify_logged_bets(
    logged_bets: DataFrame, bets: DataFrame, races: DataFrame
) -> DataFrame:
    """Add each logged bet's load ``outcome``, and enrich the bets to insert with their race's details."""
    race_columns = ("venue", "race_time", "race_grade", "distance")
    flagged = logged_bets.join(
        bets.selectExpr("bet_id", "true AS _stored"), "bet_id", "left"
    )
    race_lookup = races.selectExpr(
        "market_id", f"struct({', '.join(race_columns)}) AS _race"
    )
    joined = lookup_join(flagged, race_lookup, "market_id", "left")
    classified = with_columns(
        joined,
        outcome="""CASE WHEN market_id IS NULL OR selection_id IS NULL OR stake IS NULL THEN 'INCOMPLETE'
                        WHEN _stored THEN 'EXISTS'
                        WHEN _race IS NULL THEN 'ORPHAN'
                        ELSE 'INSERTED' END""",
    )
    enriched = with_columns(
        classified,
        **{
            name: f"IF(outcome = 'INSERTED', _race.{name}, NULL)"
            for name in race_columns
        },
    )
    return enriched.drop("_stored", "_race")


def get_bets_to_insert(classified: DataFrame) -> DataFrame:
    """Return the bets that :func:`classify_logged_bets` marked for insert. They are pending, even if the log has a result."""
    return with_columns(
        classified.filter("outcome = 'INSERTED'"),
        placed_time="coalesce(placed_time, saved_at)",
        dry_run="coalesce(status = 'SIMULATED', true)",
    ).drop("won", "payout", "profit", "winner_selection_id", "result_checked_time")


def get_quarantined_bets(classified: DataFrame) -> DataFrame:
    return with_columns(
        classified.filter("outcome IN ('INCOMPLETE', 'ORPHAN')"),
        violations="array(outcome)",
    )


def reconcile_bets(logged_bets: DataFrame, bets: DataFrame) -> DataFrame:
    """Return mismatches between the log (one record per bet) and the table, each with its first applicable ``finding``."""
    joined = logged_bets.selectExpr(
        "bet_id", "struct(won, stake, profit, winner_selection_id) AS logged"
    ).join(
        bets.selectExpr("bet_id", "struct(won, stake, profit) AS stored"),
        "bet_id",
        "full",
    )
    finding = """CASE WHEN stored IS NULL THEN 'ONLY_IN_LOG'
                      WHEN logged IS NULL THEN 'ONLY_IN_TABLE'
                      WHEN NOT logged.won AND logged.winner_selection_id IS NULL THEN 'LOST_WITHOUT_WINNER'
                      WHEN NOT logged.won <=> stored.won THEN 'RESULT_DIFFERS'
                      WHEN NOT (logged.stake <=> stored.stake AND logged.profit <=> stored.profit)
                           THEN 'AMOUNT_DIFFERS' END"""
    value_columns = [
        f"{side}.{name} AS {prefix}_{name}"
        for name in ("won", "stake", "profit")
        for side, prefix in (("logged", "log"), ("stored", "table"))
    ]
    return joined.selectExpr("bet_id", f"{finding} AS finding", *value_columns).filter(
        "finding IS NOT NULL"
    )
