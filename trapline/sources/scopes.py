"""Read filters that prune a stored table to the rows relevant to an incoming batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from trapline.functions.expressions import named
from trapline.operators.joins import choose_join_by_count
from trapline.sources.files import range_partition_expr

Scope = Callable[[DataFrame], DataFrame]

# Above this many ranges, filter on the overall min and max only; a predicate per range would cost more than it saves.
MAX_FILTER_RANGES = 32


def everything(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class KeyRangeScope:
    """Filters stored rows to the batch's key ranges on a column or, if ``exact``, to the keys in the batch.

    Bounds are computed per range, so a late-arriving row adds only its own range and not all those in between. Tables
    range-partitioned on the column get partition pruning; others rely on Parquet predicate pushdown. Bounds are
    computed lazily, when a table is first read.
    """

    batch: DataFrame
    column: str
    exact: bool

    @cached_property
    def ranges(self) -> list[Row]:
        """Each range's ``number``, ``low`` and ``high`` bounds and count of distinct ``keys``, in ascending order."""
        keys = self.batch.select(self.column).dropna().distinct()
        # Cast to string so that timestamps round-trip through Python without time zone conversion.
        key_as_string = f"CAST({self.column} AS STRING)"
        keys_by_range = keys.groupBy(
            *named(number=range_partition_expr(*keys.dtypes[0]))
        )
        range_stats = keys_by_range.agg(
            *named(
                low=f"min({key_as_string})",
                high=f"max({key_as_string})",
                keys="count(*)",
            )
        ).collect()
        return sorted(range_stats, key=lambda row: row.low)

    def value(self, text: str) -> Column:
        return lit(text).cast(self.batch.schema[self.column].dataType)

    def __call__(self, stored: DataFrame) -> DataFrame:
        intervals = [(row.low, row.high) for row in self.ranges]
        if len(intervals) > MAX_FILTER_RANGES:
            intervals = [(intervals[0][0], max(high for _, high in intervals))]
        predicates = (
            col(self.column).between(*map(self.value, interval))
            for interval in intervals
        )
        filtered = stored.filter(reduce(or_, predicates, lit(False)))
        if not self.exact:
            return filtered
        join = choose_join_by_count(sum(row["keys"] for row in self.ranges))
        return join(
            filtered,
            self.batch.select(self.column).distinct(),
            self.column,
            "left_semi",
        )


def within(batch: DataFrame, column: str) -> KeyRangeScope:
    """Select the stored rows within the batch's ranges of an ID or timestamp column."""
    return KeyRangeScope(batch, column, exact=False)


def scope_to_batch_keys(batch: DataFrame, key: str) -> KeyRangeScope:
    """Select the stored rows whose key occurs in the batch."""
    return KeyRangeScope(batch, key, exact=True)


def scope_from_batch_min(batch: DataFrame, column: str) -> Scope:
    """Select the stored rows at or above the batch's minimum value of a column."""
    scope = within(batch, column)
    return lambda stored: stored.filter(
        col(column) >= scope.value(scope.ranges[0].low if scope.ranges else None)
    )
