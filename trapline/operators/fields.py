"""Per-race statistics that compare each runner with its *field* (all runners in the same race)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from trapline.functions.expressions import with_columns, named
from trapline.operators.joins import find_hot_keys, lookup_join
from trapline.operators.rows import repartition_by_row_count
from trapline.operators.running import running_sums
from trapline.session import materialize

# Fields with more runners than this are too large to sort in a single window partition.
MAX_WINDOW_ROWS = 200_000


@dataclass(frozen=True)
class Field:
    """The key columns of a field. Statistics are computed with window functions that share one shuffle.

    Fields exploded from a single row's array are small by construction. A flat table can have any number of
    rows per market id, so use :meth:`checked` there to collect the key hashes of the ``oversized`` fields.
    If ``table_rows`` is set, ranking first repartitions by row count so that wide rows fit in task memory.
    """

    keys: tuple[str, ...]
    oversized: tuple[int, ...] = ()
    table_rows: int = 0

    @classmethod
    def checked(cls, runners: DataFrame, keys: Sequence[str] = ("market_id",)) -> Field:
        """Build a ``Field``, scanning the key columns to detect oversized fields."""
        key_hashes = runners.select(xxhash64(*keys).alias("field"))
        return cls(
            tuple(keys),
            tuple(
                row.field
                for row in find_hot_keys(key_hashes, "field", MAX_WINDOW_ROWS).collect()
            ),
        )

    @property
    def _key_list(self) -> str:
        return ", ".join(self.keys)

    def with_rank(self, runners: DataFrame, name: str, value: str) -> DataFrame:
        """Add each runner's rank within its field by ascending ``value``. Null values get a null rank."""
        runners = (
            repartition_by_row_count(runners, self.table_rows, *self.keys)
            if self.table_rows
            else runners
        )
        rank_expr = (
            f"rank() OVER (PARTITION BY {self._key_list} ORDER BY {value} NULLS LAST)"
        )
        return with_columns(
            runners, **{name: f"IF({value} IS NULL, NULL, {rank_expr})"}
        )

    def with_totals(
        self, runners: DataFrame, aggregates: Mapping[str, str], order: str
    ) -> DataFrame:
        """Add aggregates over each runner's whole field.

        Values are summed in the given order so that floating-point results do not depend on input row order.
        """
        full_window = (
            f"OVER (PARTITION BY {self._key_list} ORDER BY {order} NULLS LAST "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )
        return with_columns(
            runners,
            **{
                name: f"{aggregate} {full_window}"
                for name, aggregate in aggregates.items()
            },
        )

    def with_running_sums(
        self, runners: DataFrame, order: Sequence[str], **amounts: str
    ) -> DataFrame:
        """Add the cumulative sum of each expression within the field, sorted by the ``order`` columns."""
        running_window = f"OVER (PARTITION BY {self._key_list} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
        return with_columns(
            runners,
            **{
                name: f"sum({amount}) {running_window}"
                for name, amount in amounts.items()
            },
        )


class _OversizedField(Field):
    """Skew-safe :class:`Field` that aggregates and joins back instead of shuffling a whole field to one task."""

    def with_rank(self, runners: DataFrame, name: str, value: str) -> DataFrame:
        # Stored odds and probabilities have few decimal places, which bounds a field's distinct values.
        keyed = with_columns(
            runners, _level=f"struct({self._key_list}, {value} AS value)"
        )
        lower_count = f"sum(count) OVER (PARTITION BY {self._key_list} ORDER BY value NULLS LAST) - count"
        value_counts = keyed.groupBy("_level").count().select("*", "_level.*")
        ranks = value_counts.selectExpr(
            "_level",
            f"CAST(IF(value IS NULL, NULL, 1 + {lower_count}) AS INT) AS {name}",
        )
        return lookup_join(keyed.drop(name), materialize(ranks), "_level").drop(
            "_level"
        )

    def with_totals(
        self, runners: DataFrame, aggregates: Mapping[str, str], order: str
    ) -> DataFrame:
        """Add field aggregates. For determinism, sums over ``order`` use its value counts in ascending order."""
        keyed = with_columns(runners, _field=f"struct({self._key_list})")
        value_counts = (
            keyed.filter(f"{order} IS NOT NULL")
            .groupBy("_field", *named(value=order))
            .count()
        )
        value_counts = value_counts.groupBy("_field").agg(
            *named(_levels="array_sort(collect_list(struct(value, count)))")
        )

        def sum_expr(term: str) -> str:
            return f"aggregate(_levels, 0D, (total, level) -> total + level.count * {term})"

        totals = (
            keyed.groupBy("_field")
            .agg(*named(**aggregates))
            .join(value_counts, "_field", "left")
        )
        totals = with_columns(
            totals, _sum=sum_expr("level.value"), _count=sum_expr("1")
        )
        ordered_exprs = {
            f"sum({order})": "_sum",
            f"avg({order})": "_sum / _count",
            f"stddev_samp({order})": f"sqrt(try_divide({sum_expr('pow(level.value - _sum / _count, 2)')}, _count - 1))",
        }
        totals = totals.select(
            "_field",
            *named(
                **{
                    name: ordered_exprs.get(aggregates[name], name)
                    for name in aggregates
                }
            ),
        )
        return lookup_join(keyed.drop(*aggregates), materialize(totals), "_field").drop(
            "_field"
        )

    def with_running_sums(
        self, runners: DataFrame, order: Sequence[str], **amounts: str
    ) -> DataFrame:
        return running_sums(runners, self.keys, order, **amounts)


def field_by_field(add_features: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``(runners, field, ...)`` function to process oversized fields separately and union the results."""

    @wraps(add_features)
    def wrapper(runners: DataFrame, field: Field, *args, **kwargs) -> DataFrame:
        if not field.oversized:
            return add_features(runners, field, *args, **kwargs)
        is_oversized = xxhash64(*field.keys).isin(*field.oversized)
        regular_df = add_features(
            runners.filter(~is_oversized), replace(field, oversized=()), *args, **kwargs
        )
        oversized_df = add_features(
            runners.filter(is_oversized), _OversizedField(field.keys), *args, **kwargs
        )
        return regular_df.unionByName(oversized_df)

    return wrapper
