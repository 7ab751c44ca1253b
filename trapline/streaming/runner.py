"""Run streaming queries that commit each micro-batch to an output directory exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trapline.operators.rows import union_by_name
from trapline.session import working_tables
from trapline.sources.files import HadoopFolder
from trapline.sources.schemas import Table
from trapline.sources.store import Change, Store


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    If ``every_seconds`` is set, the query polls for new files at that interval until stopped. Otherwise it
    processes the available files and terminates. Each micro-batch reads at most ``max_files`` files per source.
    """

    every_seconds: int | None = None
    max_files: int = 1_000


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a table's Parquet files from a data directory as a stream, using its declared schema."""
    if not HadoopFolder(spark, data_dir).has(f"{table.name}.parquet"):
        raise FileNotFoundError(f"no {table.name}.parquet to follow in {data_dir}")
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", trigger_config.max_files
    )
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def read_lines(
    spark: SparkSession, landing_dir: str, trigger_config: Pace
) -> DataFrame:
    """Read the text files in a landing directory as a stream of lines."""
    return spark.readStream.option("maxFilesPerTrigger", trigger_config.max_files).text(
        landing_dir
    )


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for streams with little state, using one state partition per core.

    Every state partition writes files in every micro-batch, and the partition count is fixed for the query's
    lifetime. With the thousands of shuffle partitions used by batch jobs, that overhead would dominate the work.
    The multiple watermark policy is ``max``, so an idle input does not hold back the global watermark.
    """
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    return session


def union_streams(key: str, **streams: DataFrame) -> DataFrame:
    """Union streams so they share micro-batches. Each row has the key and a struct named after its source stream."""
    return union_by_name(
        *(
            stream.selectExpr(key, f"struct(*) AS {name}")
            for name, stream in streams.items()
        )
    )


def select_stream_rows(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Return one source stream's rows from a micro-batch of :func:`union_streams`."""
    return batch_df.filter(f"{stream_name} IS NOT NULL").select(f"{stream_name}.*")


class StreamSpec(NamedTuple):
    """A stream, its name in the output directory, and the function that maps each micro-batch to table changes."""

    stream: DataFrame
    name: str
    advance: Callable[[DataFrame], Sequence[Change]]
    output_mode: str = "update"


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], Sequence[Change]],
    trigger_config: Pace,
    output_mode: str = "update",
) -> None:
    run_streams(
        [StreamSpec(stream, name, process_batch, output_mode)], store, trigger_config
    )


def run_streams(
    streams: Sequence[StreamSpec],
    store: Store,
    trigger_config: Pace,
    committed: Callable[[], None] = lambda: None,
) -> None:
    """Run the streams, committing one micro-batch at a time, until any query terminates or is stopped.

    Each commit records its batch id, so a batch that Spark replays after a restart is not applied twice. Checkpoints
    are stored in the output directory and must be kept with its tables. Shutdown waits for the in-progress batch.
    """
    batch_lock = threading.Lock()
    stop_event = threading.Event()

    def start_query(spec: StreamSpec) -> StreamingQuery:
        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with batch_lock, working_tables(store.spark):
                if stop_event.is_set():
                    raise InterruptedError(
                        "the stream is stopping; the next run takes this batch"
                    )
                store.refresh()
                if batch_id <= store.last_batch(spec.name):
                    # Stateful operators save their state only if the batch is computed.
                    batch_df.write.format("noop").mode("append").save()
                elif changes := spec.advance(batch_df):
                    store.commit(*changes, batch=(spec.name, batch_id))
                    committed()

        trigger = (
            {"processingTime": f"{trigger_config.every_seconds} seconds"}
            if trigger_config.every_seconds
            else {"availableNow": True}
        )
        writer = (
            spec.stream.writeStream.outputMode(spec.output_mode)
            .foreachBatch(on_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{store.folder.path}/_streams/{spec.name}"
        ).start()

    queries = []
    try:
        queries.extend(map(start_query, streams))
        while not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        with batch_lock:
            stop_event.set()
        for query in queries:
            query.stop()
