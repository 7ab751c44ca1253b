"""Partitioned Parquet I/O and helpers for whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from trapline.sources.schemas import TIME, Table

RANGE_FOLDER = "key_range"

# Range ids are taken modulo this value, which caps a table's partition count regardless of its key distribution.
RANGES = 4096

# Name of the single partition of an unpartitioned table.
WHOLE = "all"

# Skip the shuffle before a write if each range gets few enough files, of sufficient size, and no task sorts too many rows.
MAX_FILES_PER_RANGE = 8
MIN_ROWS_PER_FILE = 1_000
MAX_ROWS_PER_WRITER = 1_500_000


def range_partition_expr(column: str, kind: str) -> str:
    """Return the SQL for a value's range id, based on a timestamp's day or a hash of an id minus its last four characters."""
    partition_key = (
        f"unix_date(CAST({column} AS DATE))"
        if kind == TIME
        else f"xxhash64(left({column}, length({column}) - 4))"
    )
    return f"pmod({partition_key}, {RANGES})"


def range_partition_column(table: Table) -> Column:
    return expr(range_partition_expr(table.ranged_by, table.columns[table.ranged_by]))


def collect_ranges(rows: DataFrame, table: Table) -> list[str]:
    """Collect the distinct range partitions of the table that the rows belong to."""
    return [
        str(range_id)
        for range_id, in rows.select(range_partition_column(table)).distinct().collect()
    ]


def read_files(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files with the table's declared schema, skipping schema inference."""
    return spark.read.schema(table.ddl).parquet(*paths)


def by_range(rows: DataFrame, column: str | None) -> DataFrame:
    """Rebalance rows so that each range of ``column`` goes to one task, or to a few if the range is large."""
    if column is None:
        return rows
    range_id = expr(range_partition_expr(column, dict(rows.dtypes)[column]))
    return (
        rows.withColumn(RANGE_FOLDER, range_id)
        .hint("rebalance", RANGE_FOLDER)
        .drop(RANGE_FOLDER)
    )


def is_clustered_by_range(rows: DataFrame, table: Table) -> bool:
    """Check if rows are clustered well enough to skip :func:`by_range`. Scans one column, so they should be cheap to read."""
    if not table.ranged_by:
        return True
    task_ranges = rows.select(
        spark_partition_id().alias("task"),
        range_partition_column(table).alias("number"),
    )
    tasks = (
        task_ranges.groupBy("task")
        .agg(expr("count(*) AS size"), expr("collect_set(number) AS numbers"))
        .collect()
    )
    num_files = sum(len(task.numbers) for task in tasks)
    range_ids = {range_id for task in tasks for range_id in task.numbers}
    return (
        num_files <= MAX_FILES_PER_RANGE * len(range_ids) + len(tasks)
        and num_files * MIN_ROWS_PER_FILE <= sum(task.size for task in tasks)
        and all(task.size <= MAX_ROWS_PER_WRITER for task in tasks)
    )


def write_files(rows: DataFrame, table: Table, path: str) -> None:
    """Append rows to a directory. For a partitioned table, each task writes one file per range it holds rows for."""
    writer = (
        rows.withColumn(RANGE_FOLDER, range_partition_column(table)).write
        if table.ranged_by
        else rows.write
    )
    writer.parquet(
        path,
        mode="append",
        partitionBy=RANGE_FOLDER if table.ranged_by else None,
        compression="zstd",
    )


def list_partition_paths(
    output: HadoopFolder, directory: str, table: Table
) -> dict[str, list[str]]:
    """Map each range partition to the paths that :func:`write_files` wrote it to."""
    if not table.ranged_by:
        return {WHOLE: [directory]}
    return {
        path.rpartition("=")[2]: [path]
        for path in output.matching(f"{directory}/{RANGE_FOLDER}=*")
    }


class HadoopFolder:
    """Access to the files under a root path through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    @property
    def mounted_at(self) -> str | None:
        """The directory's local path, or None if it is not on the local file system."""
        return (
            self._locate(".").toUri().getPath()
            if self.path.startswith("file:")
            else None
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._locate(pattern)) or []
        )
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a temporary file to its final name, which must not already exist."""
        if self.has(name) or not self._files.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def rewrite(self, name: str, temp_name: str | None) -> None:
        """Atomically create or overwrite a file from a temporary file. If ``temp_name`` is None, write an empty file."""
        target = self._locate(name)
        if temp_name is None:
            self._files.create(target, True).close()
        elif not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._locate(temp_name), target)
        ):
            # Some file systems only support renaming over an existing file through the FileContext API.
            hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                target.toUri(), self._files.getConf()
            )
            file_context.rename(self._locate(temp_name), target, options)

    def date(self, name: str, second: int) -> None:
        """Set a file's modification time in epoch seconds. Raises ``OSError`` if the file system does not support it."""
        self._files.setTimes(self._locate(name), 1000 * second, -1)
        if (
            self._files.getFileStatus(self._locate(name)).getModificationTime()
            != 1000 * second
        ):
            raise OSError(f"the file system of {self.path} cannot date files")

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the relative path of a new staging directory, and delete it with any remaining files on exit."""
        name = f"_drafts/{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._locate(name), True)
