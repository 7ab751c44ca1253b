"""Spark session setup, the shared working directory and concurrent job execution."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Every AQE re-plan posts the full plan description to the listeners, which is slow in the detailed explain modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "50",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Races shuffle very little data but are expensive to assemble, so keep small batches spread across partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One micro-batch of the service needs more generated classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression dominates the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 12

MAX_READ_PARTITION_BYTES = 12 * 2**20

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("trapline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_compact_tables(session: SparkSession) -> SparkSession:
    """Configure a job-owned session to compress its working tables with zstd and read them in small partitions.

    Rows expand to at least ten times their Parquet size, so a task could not sort a default-sized partition in memory.
    """
    session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    session.conf.set("spark.sql.files.maxPartitionBytes", MAX_READ_PARTITION_BYTES)
    session.conf.set("parquet.block.size", MAX_READ_PARTITION_BYTES // 2)
    return session


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="trapline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/trapline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, a Parquet table gives the optimizer size statistics and supports pruned reads. It is read
    back in the DataFrame's own session unless ``spark`` is given.
    """
    spark = spark or rows.sparkSession
    path = new_shared_dir(spark)
    rows.write.parquet(path)
    _scoped_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the ``with`` block.

    A long-running stream would otherwise fill the shared directory. The tables must not be read after the block exits.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
