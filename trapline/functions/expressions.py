"""Helpers for building and aliasing columns and aggregates from SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnExpr = Column | str


def column(expr: ColumnExpr) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def named(**exprs: ColumnExpr) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def with_columns(rows: DataFrame, /, **exprs: ColumnExpr) -> DataFrame:
    """Add or replace columns. All expressions are resolved against the input DataFrame."""
    return rows.withColumns({name: column(expr) for name, expr in exprs.items()})


def exact(number: float | Decimal) -> Column:
    """Return a decimal literal, so comparisons with decimal columns are exact and allow predicate pushdown."""
    return F.expr(f"{Decimal(str(number)):f}BD")


def moment(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    offset = time.utcoffset()
    utc_time = (time - offset if offset else time).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{utc_time.isoformat()}'")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence | Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small, possibly empty DataFrame from rows given as sequences or as mappings keyed by column name.

    Rows are passed as an Arrow table, so Spark has size statistics and needs no Python worker to read them.
    """
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
