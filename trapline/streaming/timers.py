"""Time handling for streams: watermark tracking, per-key timers, and replay of stored data."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.times import EPOCH, to_zoned_timestamp
from trapline.operators.rows import union_by_name
from trapline.sources.schemas import TIME, Table
from trapline.sources.store import Change, Store, replace
from trapline.streaming.runner import Pace

# Spark watermarks have millisecond precision. An extra 1 ms of delay keeps rows with the same timestamp from being late.
TICK = timedelta(milliseconds=1)

# Number of hash buckets for timer state. Must not change for the lifetime of a stream's checkpoint.
TIMER_GROUPS = 2_048


@dataclass(frozen=True)
class WatermarkTracker:
    """Apply a stream's watermark and track it in a table so that each micro-batch can identify its late rows.

    Spark's stateful operators drop late rows silently. The persisted watermark never lags Spark's, so a stream that
    also passes its input rows through can handle every row those operators might have dropped.
    """

    store: Store
    stream: str
    lateness: timedelta

    def __post_init__(self) -> None:
        if self.lateness < timedelta(0):
            raise ValueError("the lateness must not be negative")

    @property
    def table(self) -> Table:
        return Table(f"{self.stream}_clock", (), dict(time=TIME))

    def watermarked(
        self, rows: DataFrame, time: str, name: str, ahead: timedelta = timedelta(0)
    ) -> DataFrame:
        """Add ``time`` as the watermarked event-time column ``name``.

        The delay includes ``ahead``, so timestamps up to that far ahead of the input do not advance the watermark.
        """
        delay_ms = (self.lateness + ahead + TICK) // TICK
        return with_columns(rows, **{name: to_zoned_timestamp(time)}).withWatermark(
            name, f"{delay_ms} milliseconds"
        )

    def has_passed(self, time: str) -> Column:
        """Return a predicate for whether ``time`` is at or before the watermark of the committed batches."""
        latest_row = self.store.read(self.table).dropna().first()
        return (
            col(time) <= moment(latest_row.time - self.lateness - TICK)
            if latest_row
            else lit(False)
        )

    def advanced(self, batch: DataFrame, time: str) -> Change:
        event_times_df = union_by_name(
            self.store.read(self.table), batch.selectExpr(f"{time} AS time")
        )
        return replace(self.table, event_times_df.selectExpr("max(time) AS time"))


def emit_expired_timers(
    requests_df: DataFrame, keys: Sequence[str], by_wall_clock: bool = False
) -> DataFrame:
    """Set one timer per key and emit the key when its timer expires.

    Each timer uses the ``due`` time of the key's request with the lowest ``priority`` (an array of numbers). It fires
    even if no more rows arrive for the key, and its state is then removed. Timers live in Spark's state store and
    survive restarts. They follow the watermark on ``due``, or processing time if ``by_wall_clock`` is set.

    Each Python call costs milliseconds, so keys are hashed into buckets, each with a timeout for its earliest timer.
    """

    def update_timer_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        timers = json.loads(state.get[0]) if state.exists else {}
        for batch in () if state.hasTimedOut else batches:
            for key, request_array in zip(batch["key"], batch["request"]):
                request = request_array.tolist()
                timers[key] = min(request, timers.get(key, request))
        now_ms = (
            state.getCurrentProcessingTimeMs()
            if by_wall_clock
            else state.getCurrentWatermarkMs()
        )
        if pending_timers := {
            key: request for key, request in timers.items() if request[-1] >= now_ms
        }:
            state.update([json.dumps(pending_timers)])
            next_due_ms = min(request[-1] for request in pending_timers.values())
            if by_wall_clock:
                state.setTimeoutDuration(max(next_due_ms - now_ms, 1))
            else:
                state.setTimeoutTimestamp(max(next_due_ms, 1))
        else:
            state.remove()
        if expired_keys := [key for key in timers if key not in pending_timers]:
            yield pd.DataFrame({"key": expired_keys})

    bucketed_df = requests_df.select(
        "due",
        *named(
            timer_group=pmod(xxhash64(*keys), lit(TIMER_GROUPS)),
            key=to_json(struct(*keys)),
            request="array_append(priority, unix_millis(due))",
        ),
    )
    timeout = (
        GroupStateTimeout.ProcessingTimeTimeout
        if by_wall_clock
        else GroupStateTimeout.EventTimeTimeout
    )
    grouped = (bucketed_df.drop("due") if by_wall_clock else bucketed_df).groupBy(
        "timer_group"
    )
    expired_df = grouped.applyInPandasWithState(
        update_timer_state, "key string", "waiting string", "append", timeout
    )
    return expired_df.select(
        from_json("key", requests_df.select(*keys).schema).alias("key")
    ).select("key.*")


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Emit the wall-clock ``time`` once per second to advance a live stream's watermark while its sources are idle."""
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_df.selectExpr(
        f"{EPOCH} + INTERVAL 1 MICROSECOND * unix_micros(timestamp) AS time"
    )


def replay_as_stream(
    rows: DataFrame, time: str, store: Store, name: str, pace: Pace
) -> DataFrame:
    """Replay stored rows as a file stream in event-time order.

    Rows are range-partitioned by ``time`` and written to the output folder once, so a restart resumes the same replay.
    """
    spark = rows.sparkSession
    replay_dir = f"{name}_feed"
    if not store.folder.has(replay_dir):
        with store.folder.scratch() as staging_dir:
            partitioned_df = rows.repartitionByRange(
                int(store.spark.conf.get("spark.sql.shuffle.partitions")), time
            )
            partitioned_df.write.parquet(f"{store.folder.path}/{staging_dir}")
            # Spark's file source processes files in order of modification time.
            for mtime, file in enumerate(
                sorted(store.folder.matching(f"{staging_dir}/part-*")), 1
            ):
                store.folder.date(file, mtime)
            store.folder.publish(staging_dir, replay_dir)
    reader = spark.readStream.schema(rows.schema).option(
        "maxFilesPerTrigger", pace.max_files
    )
    return reader.parquet(f"{store.folder.path}/{replay_dir}")
