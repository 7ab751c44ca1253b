"""Streaming jobs for predictions: log flushing and calibration monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.operators.calibration import compute_sliding_calibration
from trapline.operators.loading import ENTRY_ORDER
from trapline.operators.rows import earliest_per_key, without_keys_of
from trapline.sources.schemas import PREDICTION_LOG, PREDICTIONS, TIME, Table
from trapline.sources.scopes import within
from trapline.sources.store import Change, Store, append, read_table, upsert
from trapline.streaming.runner import (
    Pace,
    run_stream,
    create_small_state_session,
    read_stream,
)

FLUSHED_PREDICTIONS = PREDICTION_LOG.renamed(
    "flushed_predictions", key=PREDICTIONS.key, ranged_by="market_id"
)

CALIBRATION_WINDOWS = Table(
    "calibration_windows",
    ("window_start", "venue"),
    dict(
        window_start=TIME,
        venue="string",
        runners="bigint",
        wins="bigint",
        expected_wins="decimal(18,6)",
        brier="double",
        overconfident="boolean",
    ),
)


def stream_log_flush(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Flush the prediction log every micro-batch, appending the earliest entry for each runner not already stored."""
    store = Store(spark, output_dir)
    key = PREDICTIONS.key
    initial_keys = read_table(spark, data_dir, PREDICTIONS).select(*key)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        market_scope = within(batch_df, "market_id")
        stored_keys = market_scope(initial_keys).unionByName(
            store.read(FLUSHED_PREDICTIONS, market_scope).select(*key)
        )
        return [
            append(
                FLUSHED_PREDICTIONS,
                without_keys_of(
                    earliest_per_key(batch_df, key, ENTRY_ORDER), stored_keys, key
                ),
            )
        ]

    entries = read_stream(spark, data_dir, PREDICTION_LOG, pace).dropna(
        subset=list(key)
    )
    run_stream(entries, store, FLUSHED_PREDICTIONS.name, process_batch, pace)
    return store.read(FLUSHED_PREDICTIONS).selectExpr(
        *key, "entry_id", "session_id", "prediction_time", "odds", "win_probability"
    )


def stream_calibration_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_probability: float = 0.25,
    days: int = 7,
    pace: Pace = Pace(),
) -> DataFrame:
    """Compare predicted and actual wins for high-probability runners, per venue, over a sliding window of ``days``.

    State is only one row per venue and day, so it can be retained indefinitely to handle late data.
    """
    store = Store(spark, output_dir)
    predictions = read_stream(
        create_small_state_session(spark), data_dir, PREDICTIONS, pace
    )
    windows = compute_sliding_calibration(predictions, min_probability, days)
    run_stream(
        windows,
        store,
        CALIBRATION_WINDOWS.name,
        lambda batch_df: [upsert(CALIBRATION_WINDOWS, batch_df)],
        pace,
    )
    return store.read(CALIBRATION_WINDOWS)
