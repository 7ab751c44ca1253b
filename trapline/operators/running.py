"""Running totals that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trapline.functions.expressions import with_columns, named
from trapline.session import materialize


def _assign_range_blocks(
    rows: DataFrame, order: Sequence[str], blocks: int | None
) -> DataFrame:
    """Range-partition the rows by ``order`` into blocks of similar size and add the partition id as ``_block``.

    The range bounds are sampled, so the result must be materialized before more than one plan branch reads it.
    """
    return with_columns(
        rows.repartitionByRange(*([blocks] if blocks else []), *order),
        _block="spark_partition_id()",
    )


def with_row_number(
    rows: DataFrame, order: Sequence[str], blocks: int | None = None
) -> DataFrame:
    """Add ``step``, a 1-based row number over a unique ``order``, without moving all rows to one partition."""
    # The lower 33 bits of the id are the row's index within its partition.
    local_index_expr = f"monotonically_increasing_id() % {2**33}"
    partitioned_df = materialize(
        with_columns(
            _assign_range_blocks(rows, order, blocks).sortWithinPartitions(*order),
            _place=local_index_expr,
        )
    )
    offsets = partitioned_df.groupBy("_block").agg(
        *named(_before="sum(count(*)) OVER (ORDER BY _block) - count(*)")
    )
    return partitioned_df.join(broadcast(offsets), "_block").selectExpr(
        *rows.columns, "_before + _place + 1 AS step"
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: int | None = None,
    /,
    **amounts: str,
) -> DataFrame:
    """Add an inclusive cumulative sum per key for each non-null expression in ``amounts``, named by its keyword.

    Sums are computed in range-partitioned blocks, so a skewed key is spread over many tasks. Only the first key
    of a block can have rows in earlier blocks, so at most one offset per block is broadcast. Null keys form
    their own group, and the order of rows that tie on ``order`` is non-deterministic.
    """
    partitioned_df = _assign_range_blocks(rows, [*keys, *order], blocks)
    keyed_df = with_columns(
        partitioned_df,
        _lane=f"struct(struct({', '.join(keys)}) AS key, _block AS block)",
    )
    running_window = f"OVER (PARTITION BY _lane ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    local_sum_exprs = {
        name: f"sum({amount}) {running_window}" for name, amount in amounts.items()
    }
    local_sums = materialize(
        with_columns(keyed_df, _step=f"count(*) {running_window}", **local_sum_exprs)
    )

    preceding_window = "OVER (PARTITION BY _lane.key ORDER BY _lane.block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_totals = local_sums.groupBy("_lane").agg(
        *named(**{name: f"max_by({name}, _step)" for name in amounts})
    )
    offset_fields = ", ".join(
        f"sum({name}) {preceding_window} AS {name}" for name in amounts
    )
    offsets = block_totals.selectExpr(
        "_lane",
        f"IF(count(*) {preceding_window} > 0, struct({offset_fields}), NULL) AS _before",
    )
    joined_df = local_sums.join(
        broadcast(offsets.filter("_before IS NOT NULL")), "_lane", "left"
    )
    global_sum_exprs = {
        name: f"{name} + coalesce(_before.{name}, 0)" for name in amounts
    }
    return with_columns(joined_df, **global_sum_exprs).select(
        *dict.fromkeys([*rows.columns, *amounts])
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount_expr: str,
    blocks: int | None = None,
) -> DataFrame:
    """Compute the running total of an integer expression per key; ``order`` must be unique within a key.

    Adds ``step`` (the 1-based row number), ``total`` (the sum up to and including the row), ``peak``
    (the running maximum of the total, at least 0) and ``peak_step`` (the last step at that peak, or 0).

    A window partitioned by key would send a very large session, or the whole table if there are no keys,
    to a single task. Instead the rows are range-partitioned into blocks of similar size, each block is summed
    independently, and the offset from preceding blocks is then added. Only the first key of a block can have
    rows in earlier blocks, so at most one offset per block is broadcast. Spark chooses the number of blocks
    unless ``blocks`` is given.
    """
    partitioned_df = _assign_range_blocks(
        with_columns(rows, _amount=f"CAST({amount_expr} AS BIGINT)"),
        [*keys, *order],
        blocks,
    )
    keyed_df = with_columns(
        partitioned_df, _lane=f"struct({', '.join(['_block AS block', *keys])})"
    )

    running_window = f"OVER (PARTITION BY _lane ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    local_sums = with_columns(
        keyed_df,
        _at=f"struct(sum(_amount) {running_window} AS total, count(*) {running_window} AS step)",
    )
    local_sums = materialize(
        with_columns(local_sums, _best=f"max(_at) {running_window}")
    )

    partition_clause = (
        f"PARTITION BY {', '.join(f'_lane.{key}' for key in keys)}" if keys else ""
    )
    preceding_window = f"OVER ({partition_clause} ORDER BY _lane.block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_totals = local_sums.groupBy("_lane").agg(
        *named(total="sum(_amount)", steps="count(*)", best="max(_at)")
    )
    block_totals = with_columns(
        block_totals,
        _before=f"struct(sum(total) {preceding_window} AS total, sum(steps) {preceding_window} AS step)",
    )
    block_totals = with_columns(
        block_totals,
        _peak_before=f"max({_add_block_offset_expr('best')}) {preceding_window}",
    )
    offsets = block_totals.filter("_before.step > 0").select(
        "_lane", "_before", "_peak_before"
    )

    joined_df = local_sums.join(broadcast(offsets), "_lane", "left")
    joined_df = with_columns(
        joined_df,
        _at=_add_block_offset_expr("_at"),
        _best=f"greatest({_add_block_offset_expr('_best')}, _peak_before, struct(0L AS total, 0L AS step))",
    )
    return joined_df.selectExpr(
        *rows.columns,
        "_at.step",
        "_at.total",
        "_best.total AS peak",
        "_best.step AS peak_step",
    )


def _add_block_offset_expr(struct_col: str) -> str:
    """Return a SQL expression that makes a block-local (total, step) struct relative to the start of its key."""
    return (
        f"struct({struct_col}.total + coalesce(_before.total, 0) AS total, "
        f"{struct_col}.step + coalesce(_before.step, 0) AS step)"
    )
