"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import importlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trapline.sources.schemas import SOURCE_TABLES
from trapline.sources.store import Store

TABLES = {table.name: table for table in SOURCE_TABLES}

# Callbacks run after each commit, keyed by the test's output directory (e.g. to simulate a crash).
AFTER_COMMIT_HOOKS: dict[str, Callable[[Store, tuple[str, int] | None], None]] = {}


def add_parquet_file(
    folder: str | Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to a table in a data directory."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name].ddl))
        )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(rows, temp_path)
    temp_path.rename(table_dir / f"{temp_path.name[1:]}.parquet")


def data_folder(folder: Path, **tables: Iterable[Mapping] | pa.Table) -> str:
    """Write a data directory with the given rows and return its path; all other tables are empty."""
    for table_name in TABLES:
        add_parquet_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def load(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_exported_records(output_dir: str, folder: str) -> list[dict]:
    """Read a directory of JSON Lines or CSV part files using the standard library parsers."""
    rows = []
    for path in sorted((Path(output_dir) / folder).rglob("part-*")):
        with path.open(newline="") as file:
            rows += (
                csv.DictReader(file) if path.suffix == ".csv" else map(json.loads, file)
            )
    return rows


def get_reference_sql(job) -> str | None:
    """Return the DuckDB reference query for a job, or None if it has none."""
    is_streaming = job.__module__.startswith("trapline.streaming")
    try:
        module = importlib.import_module(
            "trapline.streaming.streams_sql"
            if is_streaming
            else f"{job.__module__}_sql"
        )
    except ModuleNotFoundError:
        return None
    return getattr(module, job.__name__.upper(), None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def records(data: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return (
        table.sort_by([(column, "ascending") for column in order_by])
        if order_by
        else table
    ).to_pylist()


def index_by_key(data: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Map each unique key to a value (one column), a tuple (several columns) or the full row (no columns)."""
    rows = records(data)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[column] for column in columns) or row for row in rows}


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_nested(field.type)
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, non-nested types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for column in actual.column_names:
        dtype = actual[column].type
        assert (
            pa.types.is_nested(dtype) or dtype == expected[column].type
        ), f"{column}: {dtype}, not {expected[column].type}"
        if actual[column].equals(expected[column]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[column].to_pylist(), expected[column].to_pylist())
        ):
            is_close = (
                isinstance(actual_value, float)
                and expected_value is not None
                and math.isclose(actual_value, expected_value, abs_tol=1e-9)
            )
            assert (
                is_close or actual_value == expected_value
            ), f"{column}: {actual.slice(index, 1).to_pylist()} instead of {expected.slice(index, 1).to_pylist()}"
