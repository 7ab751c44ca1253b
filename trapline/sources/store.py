"""Versioned table storage for job inputs and outputs.

Input is read-only and lives in a data directory, with one ``<table>.parquet`` file or directory per table. Output
tables are plain Parquet, range-partitioned by market id. Writes are copy-on-write: a job writes new copies of the
affected partitions, then lists the current partitions in a small, numbered version file. Readers use the latest
version file, so commits are atomic across tables and an interrupted job leaves only unreferenced directories.
"""

from __future__ import annotations

import bisect
import copy
import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from trapline.operators.joins import without_few_keys_of
from trapline.operators.rows import without_keys_of
from trapline.session import run_concurrently, new_shared_dir, configure_compact_tables
from trapline.sources.files import (
    HadoopFolder,
    by_range,
    is_clustered_by_range,
    list_partition_paths,
    collect_ranges,
    read_files,
    write_files,
)
from trapline.sources.plain_files import assign_range_bundles, export
from trapline.sources.schemas import Table
from trapline.sources.scopes import KeyRangeScope, Scope, everything

log = logging.getLogger(__name__)

# After this many appends, a range partition is compacted on the next write to limit its directory count.
MAX_APPENDS = 16

# Maps each range partition of a table to its data directories.
Partitions = Mapping[str, list[str]]


@dataclass(frozen=True)
class Change:
    """A pending write to a table, created by :func:`append`, :func:`upsert` or :func:`replace`."""

    kind: Literal["append", "upsert", "replace"]
    table: Table
    rows: DataFrame
    instead_of: DataFrame | None = None
    is_gathered: bool = False

    def gathered(self, is_clustered: bool = True) -> Change:
        """Return a copy whose rows are marked as already clustered by range, so the write skips the shuffle."""
        return Change(self.kind, self.table, self.rows, self.instead_of, is_clustered)


def append(table: Table, rows: DataFrame) -> Change:
    """Append rows whose keys are known to be new."""
    return Change("append", table, table.conform(rows))


def replace(table: Table, rows: DataFrame) -> Change:
    """Overwrite the whole table with the given rows."""
    return Change("replace", table, table.conform(rows))


def upsert(
    table: Table, rows: DataFrame, instead_of: DataFrame | None = None
) -> Change:
    """Upsert rows by key, and delete any stored rows whose keys appear in ``instead_of``.

    ``instead_of`` must contain the key columns and the range partition column, which is immutable for a given key.
    """
    return Change("upsert", table, table.conform(rows), instead_of)


class Store:
    """A snapshot of the tables in an output directory, as of when it was opened or last committed to.

    Tables not yet in the directory are read from ``source``. The first change to such a table writes a
    full local copy; later changes write only the affected range partitions. Only one writer is supported
    at a time: a commit fails if another has been published since this snapshot was loaded.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, source: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, path or new_shared_dir(spark))
        self._given_source = source and HadoopFolder(spark, source).path
        self._state = {"version": 0, "source": None, "tables": {}, "batches": {}}
        self.refresh()

    @property
    def source(self) -> str | None:
        """The upstream directory: the one passed to the constructor, or else the one recorded by the last commit."""
        return (
            self._state["source"]
            if self._given_source in (None, self.folder.path)
            else self._given_source
        )

    @staticmethod
    def _version_file(version: int) -> str:
        return f"_versions/{version:010d}.json"

    @property
    def version(self) -> int:
        return self._state["version"]

    def refresh(self) -> None:
        """Load the latest version. Version numbers are contiguous, so a binary search avoids a directory listing."""
        if self.folder.has(self._version_file(self.version + 1)):
            latest_version = bisect.bisect_left(
                range(1, 2**31),
                True,
                key=lambda version: not self.folder.has(self._version_file(version)),
            )
            self._state = json.loads(
                self.folder.read_text(self._version_file(latest_version))
            )

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last committed micro-batch, or -1 if there is none."""
        return self._state["batches"].get(stream_name, -1)

    def find(self, table: Table, scope: Scope = everything) -> DataFrame | None:
        """Return the table's rows within the scope, or None if neither this store nor its source has the table."""
        owner = self._holder(table)
        if owner is None:
            return None
        metadata = owner._state["tables"].get(table.name)
        if metadata is None:
            return scope(read_files(self.spark, table, owner._plain_path(table)))
        can_prune = isinstance(scope, KeyRangeScope) and scope.column == table.ranged_by
        range_ids = (
            [str(key_range.number) for key_range in scope.ranges]
            if can_prune
            else metadata["partitions"]
        )
        return scope(owner._read(table, metadata["partitions"], range_ids))

    def read(self, table: Table, scope: Scope = everything) -> DataFrame:
        """Like :meth:`find`, but return an empty DataFrame if the table does not exist."""
        df = self.find(table, scope)
        return table.empty(self.spark) if df is None else df

    def require(self, table: Table, scope: Scope = everything) -> DataFrame:
        """Like :meth:`find`, but raise ``FileNotFoundError`` if the table does not exist."""
        df = self.find(table, scope)
        if df is None:
            raise FileNotFoundError(
                f"no table {table.name} in {self.source or self.folder.path}"
            )
        return df

    def last_id(self, table: Table) -> int:
        """Return the high-water mark of the table's ``serial`` column, or 0. Only unversioned input needs a scan."""
        owner = self._holder(table)
        metadata = owner and owner._state["tables"].get(table.name)
        return (
            metadata["last_id"]
            if metadata
            else _get_max_value(self.read(table), table.serial)
        )

    def insert_new(
        self, table: Table, rows: DataFrame, scope: Scope = everything
    ) -> Change:
        """Idempotently append the rows whose keys are not in the table. Expects one row per key."""
        return append(table, without_keys_of(rows, self.read(table, scope), table.key))

    def tables(self) -> list[Table]:
        """Return the definitions of this store's tables, each as of its last write."""
        definitions = (
            metadata["definition"]
            for _, metadata in sorted(self._state["tables"].items())
        )
        return [
            Table(**spec | {name: tuple(spec[name]) for name in ("key", "exports")})
            for spec in definitions
        ]

    def commit(self, *changes: Change, batch: tuple[str, int] | None = None) -> None:
        """Write the changes concurrently, at most one per table, and publish them atomically."""
        table_names = [change.table.name for change in changes]
        version_file = self._version_file(self.version + 1)
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit takes one change per table, not {table_names}")
        if self.folder.has(version_file):
            raise FileExistsError(f"another job has written to {self.folder.path}")
        state = copy.deepcopy(self._state) | dict(
            version=self.version + 1, source=self.source
        )
        state["batches"].update([batch] if batch else [])
        state["tables"].update(
            zip(table_names, run_concurrently(self.spark, self._write, changes))
        )
        self.folder.create_text(version_file, json.dumps(state))
        self._state = state
        log.info(
            "published version %d of %s: %s",
            self.version,
            self.folder.path,
            ", ".join(table_names),
        )

    def _write(self, change: Change) -> dict:
        """Write a change's rows plus the rows retained from rewritten partitions. Return the new table metadata."""
        table = change.table
        write_dir = (
            f"{change.table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        )
        metadata = self._state["tables"].get(table.name, {})
        existing = metadata.get("partitions", {})
        df = (
            change.rows
            if change.is_gathered
            else by_range(change.rows, table.ranged_by)
        )
        write_files(df, table, f"{self.folder.path}/{write_dir}")
        written = list_partition_paths(self.folder, write_dir, table)

        outdated = self._outdated(change, existing, written)
        retained_df = (
            self._read(table, existing, outdated)
            if outdated
            else None if metadata else self._original(table)
        )
        if retained_df is not None and change.kind != "replace":
            if change.kind == "upsert":
                delete_keys = self._read(table, written).select(*table.key)
                delete_keys = (
                    delete_keys.union(change.instead_of.select(*table.key))
                    if change.instead_of
                    else delete_keys
                )
                retained_df = (without_keys_of if metadata else without_few_keys_of)(
                    retained_df, delete_keys, table.key
                )
            if metadata or not is_clustered_by_range(retained_df, table):
                retained_df = by_range(retained_df, table.ranged_by)
            write_files(retained_df, table, f"{self.folder.path}/{write_dir}")
            written = list_partition_paths(self.folder, write_dir, table)
        reused = {
            range_id: dirs
            for range_id, dirs in existing.items()
            if range_id not in outdated
        }
        current = reused | {
            range_id: reused.get(range_id, []) + dirs
            for range_id, dirs in written.items()
        }

        bundles = (
            metadata.get("bundles", {range_id: range_id for range_id in existing})
            if table.exports
            else {}
        )
        if table.exports and (changed_ranges := outdated | written.keys()):
            read_ranges = partial(self._read, table, current)
            bundles = assign_range_bundles(
                self.folder,
                table,
                bundles,
                changed_ranges | current.keys(),
                read_ranges,
            )
            affected_bundles = {bundles[range_id] for range_id in changed_ranges}
            sibling_ranges = [
                range_id
                for range_id in current.keys() - changed_ranges
                if bundles[range_id] in affected_bundles
            ]
            previous_df = self._read(table, existing, outdated) if outdated else None
            export(
                self.folder,
                table,
                bundles,
                read_ranges(written),
                previous_df,
                read_ranges(sibling_ranges) if sibling_ranges else None,
            )
        last_id = table.serial and max(
            metadata.get("last_id", 0),
            _get_max_value(self._read(table, written), table.serial),
        )
        return dict(
            definition=asdict(table),
            partitions=current,
            last_id=last_id,
            bundles=bundles,
        )

    @staticmethod
    def _outdated(change: Change, held: Partitions, written: Partitions) -> set[str]:
        """Return the ids of the existing range partitions that the change must rewrite."""
        if change.kind == "replace" or not held:
            return set(held)
        if change.kind == "append":
            return {
                n
                for n in held.keys() & written
                if change.table.ranged_by and len(held[n]) >= MAX_APPENDS
            }
        may_delete_rows = change.instead_of and held.keys() - written
        return held.keys() & {
            *written,
            *(
                collect_ranges(change.instead_of, change.table)
                if may_delete_rows
                else ()
            ),
        }

    def _read(
        self,
        table: Table,
        partitions: Partitions,
        range_ids: Iterable[str] | None = None,
    ) -> DataFrame:
        folders = [
            folder
            for n in (partitions if range_ids is None else range_ids)
            for folder in partitions.get(n, [])
        ]
        paths = (f"{self.folder.path}/{folder}" for folder in folders)
        return (
            read_files(self.spark, table, *paths)
            if folders
            else table.empty(self.spark)
        )

    def _plain_path(self, table: Table) -> str:
        return f"{self.folder.path}/{table.name}.parquet"

    def _holder(self, table: Table) -> Store | None:
        """Return the first store that contains the table, checking this one and then its sources recursively."""
        if table.name in self._state["tables"] or self.folder.has(
            f"{table.name}.parquet"
        ):
            return self
        return Store(self.spark, self.source)._holder(table) if self.source else None

    def _original(self, table: Table) -> DataFrame | None:
        """Read a table for its initial copy. Plain files keep their own schema, as null columns also slow the write."""
        owner = self._holder(table)
        if owner and table.name not in owner._state["tables"]:
            return configure_compact_tables(self.spark.newSession()).read.parquet(
                owner._plain_path(table), mergeSchema=True
            )
        return self.find(table)


def _get_max_value(rows: DataFrame, column: str) -> int:
    return rows.selectExpr(f"coalesce(max({column}), 0)").first()[0]


def read_table(
    spark: SparkSession, data_dir: str, table: Table, scope: Scope = everything
) -> DataFrame:
    """Read a table from a data directory or from the output directory of earlier jobs."""
    return Store(spark, data_dir).require(table, scope)
