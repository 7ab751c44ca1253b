"""Ordered, stateful folds over groups, for recurrences that cannot be expressed as running sums."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold_fn: Callable[[Iterator[dict]], Iterable[dict]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``fold_fn`` to each group's sorted rows and return the group keys plus the ``output_ddl`` columns.

    Spark sorts the rows and streams them through, so a group is never held in memory. Each group still runs in a single
    task, so first reduce the input to what the recurrence needs.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        groups = groupby(input_rows, lambda row: {name: row[name] for name in keys})
        results = (key | result for key, group in groups for result in fold_fn(group))
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(fold_partition, schema)
    )
