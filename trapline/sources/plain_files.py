"""Export tables as JSON Lines and CSV, with one stable directory per table and format and no duplicate records.

Files are named ``<table>_<format>/session=<id>/part-<bundle>-<number>.<format>``, where a bundle is a group of one or
more range partitions. When a range changes, each file holding its records is atomically overwritten under the same
name, and a file with no remaining records is left empty. Paths are never deleted, and files with other names are not
modified, except for the checksum of an overwritten file.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import count, groupby, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    substring,
    to_csv,
    to_json,
    when,
)

from trapline.functions.expressions import with_columns, create_literal_df, named
from trapline.operators.rows import union_by_name
from trapline.session import run_concurrently
from trapline.sources.files import (
    RANGE_FOLDER,
    RANGES,
    HadoopFolder,
    range_partition_column,
)
from trapline.sources.schemas import Table

TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# These options make values round-trip exactly, including microseconds, quotes, line breaks and whitespace.
FORMAT_OPTIONS = {
    "json": {**TIME_FORMAT, "ignoreNullFields": "false"},
    "csv": {
        **TIME_FORMAT,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Multiline CSV is not splittable on read, so file size must be capped.
MAX_RECORDS_PER_FILE = 1_000_000

SESSION_FOLDER = "session"

# New ranges are grouped into at most BUNDLES bundles if partitioning them by session would create more than
# MAX_LOOSE_FILES extra files (beyond one per range).
MAX_LOOSE_FILES, BUNDLES = 1_000, 4


def _session_folder(session_id: Column) -> Column:
    """Sanitize a session ID into a directory name. Collisions are safe because each record carries its session ID."""
    sanitized = regexp_replace(substring(session_id, 1, 100), r"[^\w.-]", "_")
    return coalesce(nullif(sanitized, lit("")), lit("__HIVE_DEFAULT_PARTITION__"))


def assign_range_bundles(
    output: HadoopFolder,
    table: Table,
    known: Mapping[str, str],
    range_ids: Iterable[str],
    read_ranges: Callable[[list], DataFrame],
) -> dict[str, str]:
    """Return the range-to-bundle mapping, extending ``known`` with any new ``range_ids``, loaded via ``read_ranges``.

    Both the number of sessions and the ranges per session grow with exchange activity, so one file per session and
    range would grow quadratically with the data. Large loads therefore bundle adjacent ranges, leaving a few files per
    session. Assignments are persisted first and are immutable, so a retry cannot write a record to a second file.
    """
    bundles = dict(known)
    while output.has(manifest_path := f"_bundles/{table.name}/{len(bundles)}.json"):
        bundles |= json.loads(output.read_text(manifest_path))
    new_bundles = {
        range_id: range_id for range_id in range_ids if range_id not in bundles
    }
    if len(new_bundles) > BUNDLES:
        range_stats = read_ranges(list(new_bundles)).groupBy(
            *named(number=range_partition_column(table).cast("string"))
        )
        range_stats = range_stats.agg(
            *named(
                low=f"min({table.ranged_by})", files="approx_count_distinct(session_id)"
            )
        ).collect()
        if sum(row.files - 1 for row in range_stats) > MAX_LOOSE_FILES:
            sorted_ids = [
                row.number for row in sorted(range_stats, key=lambda row: row.low or "")
            ]
            bundle_size = math.ceil(len(sorted_ids) / BUNDLES)
            new_bundles |= {
                range_id: sorted_ids[i - i % bundle_size]
                for i, range_id in enumerate(sorted_ids)
            }
    if new_bundles:
        output.create_text(manifest_path, json.dumps(new_bundles))
    return bundles | new_bundles


def export(
    output: HadoopFolder,
    table: Table,
    bundles: Mapping[str, str],
    rows: DataFrame,
    before: DataFrame | None,
    sibling_rows: DataFrame | None,
) -> None:
    """Export a set of ranges, given all their current ``rows`` and their previous rows (``before``), if any.

    ``sibling_rows`` come from other ranges in the same bundles; those that share an affected file are rewritten too.
    """
    bundle = range_partition_column(table).cast("string")
    if any(range_id != bundle_id for range_id, bundle_id in bundles.items()):
        bundle_lookup = ",".join(
            bundles.get(str(range_id), "") for range_id in range(RANGES)
        )
        bundle = split(lit(bundle_lookup), ",")[
            range_partition_column(table).cast("int")
        ]
    places = {SESSION_FOLDER: _session_folder(col("session_id")), RANGE_FOLDER: bundle}
    if sibling_rows:
        affected_partitions = union_by_name(
            *(df.select(*named(**places)) for df in (rows, before) if df)
        ).distinct()
        rows = union_by_name(
            rows,
            with_columns(sibling_rows, **places)
            .join(affected_partitions, list(places), "left_semi")
            .drop(*places),
        )
    write = _write_in_tasks if output.mounted_at else _write_and_rename
    write(output, table, rows, before, places)


def _serialize_by_file(
    table: Table,
    rows: DataFrame,
    before: DataFrame | None,
    places: Mapping[str, Column],
) -> DataFrame:
    """Serialize each record in every export format, partitioned so that a single task writes each ``file``.

    ``files`` is the file count for a session's bundle, and each file is named ``stem`` plus a sequence number. Rows
    with null lines are placeholders for files that must be written even if they receive no records.
    """
    records = rows.select(*named(**places, record=struct(*table.columns)))
    file_counts = (
        records.groupBy(*places)
        .agg(*named(files=f"ceil(count(*) / {MAX_RECORDS_PER_FILE})"))
        .filter("files > 1")
    )
    records = (
        union_by_name(records, before.select(*named(**places)).distinct())
        if before
        else records
    )
    if oversized := file_counts.collect():
        oversized = create_literal_df(
            rows.sparkSession, oversized, dict(file_counts.dtypes)
        )
        records = records.join(broadcast(oversized), list(places), "left").fillna(
            {"files": 1}
        )
        bucket_expr = f"pmod(xxhash64({', '.join(f'record.{name}' for name in table.key)}), files)"
        records = union_by_name(
            with_columns(records, serial=bucket_expr),
            with_columns(oversized, serial="explode(sequence(0, files - 1))"),
        )
    else:
        records = with_columns(records, files="1", serial="0")
    sorted_records = records.repartition(*places, "serial").sortWithinPartitions(
        *places, "serial"
    )

    def serialize_record(file_format: str) -> Column:
        text = dict(json=to_json, csv=to_csv)[file_format](
            "record", FORMAT_OPTIONS[file_format]
        )
        return when(col("record").isNotNull(), concat(text, lit("\n")).cast("binary"))

    stem = (
        f"concat('{SESSION_FOLDER}=', {SESSION_FOLDER}, '/part-', {RANGE_FOLDER}, '-')"
    )
    lines = {
        file_format: serialize_record(file_format) for file_format in table.exports
    }
    return sorted_records.select(
        "files", *named(stem=stem, file=f"concat({stem}, serial)", **lines)
    )


def _write_in_tasks(
    output: HadoopFolder,
    table: Table,
    rows: DataFrame,
    before: DataFrame | None,
    places: Mapping[str, Column],
) -> None:
    """Write to a mounted directory, with each task renaming its own files to their final paths.

    Every session has at least one file. Spark's writer would spawn several processes per file to set permissions
    and leave all the renames to the driver.
    """
    export_dirs = {
        file_format: f"{output.mounted_at}/{table.name}_{file_format}"
        for file_format in table.exports
    }
    headers = dict(json=b"", csv=f"{','.join(table.columns)}\n".encode())

    @contextmanager
    def atomic_write(path: str) -> Iterator[BinaryIO]:
        directory, filename = os.path.split(path)
        os.makedirs(directory, exist_ok=True)
        with open(f"{directory}/.{uuid.uuid4().hex}.draft", "xb") as temp_file:
            yield temp_file
        # Hadoop rejects a file with a stale checksum, but ignores an empty checksum file.
        if os.path.exists(checksum_path := f"{directory}/.{filename}.crc"):
            os.truncate(checksum_path, 0)
        os.replace(temp_file.name, path)

    def split_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
            ):
                yield batch[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks_by_file = groupby(
            split_by_file(batches),
            lambda chunk: [
                chunk[name][0].as_py() for name in ("file", "stem", "files")
            ],
        )
        for (file, stem, num_files), chunks in chunks_by_file:
            with ExitStack() as stack:
                temp_files = {
                    fmt: stack.enter_context(
                        atomic_write(f"{export_dirs[fmt]}/{file}.{fmt}")
                    )
                    for fmt in export_dirs
                }
                for chunk in chunks:
                    for fmt, temp_file in temp_files.items():
                        if lines := b"".join(
                            filter(None, chunk[fmt].to_numpy(zero_copy_only=False))
                        ):
                            temp_file.write(
                                lines if temp_file.tell() else headers[fmt] + lines
                            )
            for fmt in export_dirs if file == f"{stem}0" else ():
                stale_paths = (
                    f"{export_dirs[fmt]}/{stem}{file_index}.{fmt}"
                    for file_index in count(num_files)
                )
                while os.path.exists(path := next(stale_paths)):
                    with atomic_write(path):
                        pass
        return iter(())

    _serialize_by_file(table, rows, before, places).mapInArrow(
        write_partition, "file string"
    ).collect()


def _write_and_rename(
    output: HadoopFolder,
    table: Table,
    rows: DataFrame,
    before: DataFrame | None,
    places: Mapping[str, Column],
) -> None:
    """Stage files with Spark's writer, which supports any file system, then rename them to their final paths."""
    previous_partitions = (
        with_columns(before, **places).select(*places).distinct().collect()
        if before
        else []
    )
    # Rebalancing gives a small session one file per range and splits a skewed session across many tasks.
    rebalanced = with_columns(rows, **places).hint("rebalance", *places)

    def write_format(file_format: str) -> None:
        staged_by_partition = defaultdict(
            list, {tuple(partition): [] for partition in previous_partitions}
        )
        with output.scratch() as staging_dir:
            options = dict(
                FORMAT_OPTIONS[file_format], maxRecordsPerFile=MAX_RECORDS_PER_FILE
            )
            rebalanced.write.format(file_format).options(**options).partitionBy(
                *places
            ).save(f"{output.path}/{staging_dir}")
            for staged_path in output.matching(f"{staging_dir}/*/*/part-*"):
                staged_by_partition[
                    tuple(
                        segment.partition("=")[2]
                        for segment in staged_path.split("/")[-3:-1]
                    )
                ].append(staged_path)
            for (session, bundle_id), staged_paths in staged_by_partition.items():
                stem = f"{table.name}_{file_format}/{SESSION_FOLDER}={session}/part-{bundle_id}"
                target_paths = (
                    f"{stem}-{file_index}.{file_format}" for file_index in count()
                )
                for staged_path, target_path in zip(staged_paths, target_paths):
                    output.rewrite(target_path, staged_path)
                while previous_partitions and output.has(
                    target_path := next(target_paths)
                ):
                    output.rewrite(target_path, None)

    run_concurrently(rows.sparkSession, write_format, table.exports)


def small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session that lists and reads many small files per task, instead of the default task per directory."""
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * cores
    )
    session.conf.set("spark.sql.files.openCostInBytes", "128k")
    return session


def read_export(
    spark: SparkSession,
    output_dir: str,
    table: Table,
    file_format: str,
    session_id: str | None = None,
) -> DataFrame:
    """Read a table's exported files with its declared schema, optionally pruned to one session's partition."""
    output = HadoopFolder(spark, output_dir)
    export_dir = f"{table.name}_{file_format}"
    if session_id is not None:
        export_dir += f"/{SESSION_FOLDER}={spark.range(1).select(_session_folder(lit(session_id))).first()[0]}"
    if not output.has(export_dir):
        return table.empty(spark)
    # An unquoted empty CSV field is always null; with the default nullValue, a quoted "" would be null too.
    options = dict(
        FORMAT_OPTIONS[file_format], recursiveFileLookup=True, nullValue="\0"
    )
    df = (
        spark.read.format(file_format)
        .schema(table.ddl)
        .options(**options)
        .load(f"{output.path}/{export_dir}")
    )
    return df if session_id is None else df.filter(col("session_id") == session_id)
