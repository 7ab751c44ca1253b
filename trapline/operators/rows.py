"""Helpers for deduplicating, anti joining, unioning, repartitioning and ranking rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trapline.functions.expressions import with_columns

# Target rows per task. Sorting or grouping this many 100-column rows takes a few hundred megabytes.
ROWS_IN_MEMORY = 150_000


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    row_expr = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS _row"
    )
    return rows.groupBy(*keys).agg(row_expr).selectExpr(*keys, "_row.*")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to the ``order`` expressions.

    Uses an aggregate rather than a window: with map-side partial aggregation, even a heavily skewed key
    shuffles only one row per task. Select only the required columns before calling this.
    """
    return _select_row_per_key(rows, keys, order, "max_by")


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the ``order`` expressions; see :func:`latest_per_key`."""
    return _select_row_per_key(rows, keys, order, "min_by")


def without_keys_of(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``others``, using a null-safe left anti join."""
    other_keys = others.selectExpr(*(f"{key} AS _known_{key}" for key in keys))
    return rows.join(
        other_keys,
        expr(" AND ".join(f"{key} <=> _known_{key}" for key in keys)),
        "left_anti",
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the approximate ``row_count``.

    Spark sizes partitions by compressed bytes, which is a poor estimate of in-memory size. Input that fits in
    one task is returned unchanged.
    """
    num_partitions = math.ceil(row_count / ROWS_IN_MEMORY)
    return (
        rows.repartition(
            max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
            *keys,
        )
        if num_partitions > 1
        else rows
    )


def with_rank(segments: DataFrame, metric: str, output_col: str) -> DataFrame:
    """Rank report rows by a metric, descending. Ties share a rank, and a null metric gets a null rank.

    The window sorts in a single partition, so use this only for aggregates bounded by the number of venues,
    grades or bands, never for row counts that grow with the data.
    """
    rank_expr = (
        f"IF({metric} IS NULL, NULL, rank() OVER (ORDER BY {metric} DESC NULLS LAST))"
    )
    return with_columns(segments, **{output_col: rank_expr})


def top(rows: DataFrame, n: int, order: Sequence[Column], output_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, numbered from 1. Each task keeps at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_number.alias(output_col), "*")
