"""Search segments of any depth without materializing the full cube, which doubles in size with each variable."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from trapline.functions.expressions import with_columns, named
from trapline.functions.money import from_cents, percent
from trapline.operators import search
from trapline.operators.joins import lookup_join, apply_bloom_filter
from trapline.operators.rows import repartition_by_row_count
from trapline.session import materialize

# Limits on the task-local search: the number of inner variables, and the cells per segment they may produce.
MAX_INNER_VARIABLES, MAX_SEGMENT_CELLS = 6, 2**23

# Segments are hashed into partitions of roughly this many cells.
CELLS_PER_PART = 25_000


def _choose_inner_variables(
    cells: DataFrame, variables: Sequence[str], thresholds: int
) -> list[str]:
    """Choose the lowest-cardinality variables, leaving at least one outer variable to partition by."""
    cardinalities = cells.agg(*map(approx_count_distinct, variables)).first()
    inner, combinations = [], thresholds
    for cardinality, name in sorted(zip(cardinalities, variables))[:-1][
        :MAX_INNER_VARIABLES
    ]:
        combinations *= cardinality + 1
        if combinations <= MAX_SEGMENT_CELLS:
            inner.append(name)
    return inner


def _expand_segments(
    cells: DataFrame,
    outer: Sequence[str],
    inner: Sequence[str],
    thresholds: Sequence[int],
    min_bets: int,
) -> DataFrame:
    """Return the frequent strategies that extend each ``outer`` segment with any subset of ``inner`` conditions.

    Each strategy is compared with the parents that drop an inner condition, since those aggregate the same cells.
    """
    levels = np.unique(thresholds)
    measures = search.MEASURES
    condition_sets = search.dimension_subsets(inner, range(len(inner) + 1))

    def split_segments(segments: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.unique(segments.astype(np.int64) << 32 | values, return_inverse=True)[
            1
        ]

    def earns_more_per_bet(
        profit: np.ndarray,
        bets: np.ndarray,
        other_profit: np.ndarray,
        other_bets: np.ndarray,
    ) -> np.ndarray:
        # The products may overflow int64, but their difference is exact unless it is huge. Then doubles give its sign.
        approx_diff = (
            profit.astype(float) * other_bets - other_profit.astype(float) * bets
        )
        return np.where(
            np.abs(approx_diff) < 2.0**62,
            profit * other_bets - other_profit * bets > 0,
            approx_diff > 0,
        )

    def expand_partition(table: pa.Table) -> pa.Table:
        values = {name: table[name].combine_chunks() for name in (*outer, *inner)}
        codes = {
            name: array.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
            for name, array in values.items()
        }
        amounts = np.array([table[name].to_numpy() for name in measures])
        cell_levels = np.searchsorted(levels, table["reached"].to_numpy())
        root_ids = np.zeros(len(table), np.int64)
        for name in outer:
            root_ids = split_segments(root_ids, codes[name])

        segment_ids, totals, results = {}, {}, []
        for subset in condition_sets:
            rows, segments = np.arange(len(table)), root_ids
            if subset:
                rows = np.flatnonzero(
                    (segment_ids[subset[:-1]] >= 0) & (codes[subset[-1]] > 0)
                )
                segments = split_segments(
                    segment_ids[subset[:-1]][rows], codes[subset[-1]][rows]
                )
            bets, wins = (np.bincount(segments, amount[rows]) for amount in amounts[:2])
            keep_mask = (bets >= min_bets) & (wins > 0)
            rows, segments = (
                rows[keep_mask[segments]],
                (keep_mask.cumsum() - 1)[segments[keep_mask[segments]]],
            )
            segment_ids[subset], sample_rows = np.full(
                len(table), -1, np.int32
            ), np.zeros(keep_mask.sum(), np.int64)
            segment_ids[subset][rows], sample_rows[segments] = segments, rows

            sums = np.zeros((len(measures), len(sample_rows), len(levels)), np.int64)
            for measure_sums, amount in zip(sums, amounts):
                np.add.at(
                    measure_sums.reshape(-1),
                    segments * len(levels) + cell_levels[rows],
                    amount[rows],
                )
            totals[subset] = sums = sums[..., ::-1].cumsum(axis=2)[..., ::-1]
            segment_idx, level_idx = np.nonzero((sums[0] >= min_bets) & (sums[1] > 0))
            child_totals, sample_idx = (
                sums[:, segment_idx, level_idx],
                sample_rows[segment_idx],
            )

            improves = child_totals[3] > 0
            parent_roi = np.full(len(level_idx), np.nan)
            for dropped in subset:
                parent = tuple(name for name in subset if name != dropped)
                bets, _, staked, profit = totals[parent][
                    :, segment_ids[parent][sample_idx], level_idx
                ]
                improves &= earns_more_per_bet(
                    child_totals[3], child_totals[0], profit, bets
                )
                parent_roi = np.fmax(
                    parent_roi, 100.0 * profit / np.where(staked == 0, np.nan, staked)
                )
            columns = {
                name: pa.nulls(len(level_idx), array.type)
                for name, array in values.items()
            }
            columns |= {
                name: values[name].take(sample_idx) for name in (*outer, *subset)
            }
            columns |= dict(
                zip(measures, child_totals),
                threshold_pct=levels[level_idx].astype(np.int32),
                may_improve=improves,
            )
            columns["parent_roi_pct"] = pa.array(
                parent_roi, mask=np.isnan(parent_roi) | ~improves
            )
            results.append(pa.table(columns))
        return pa.concat_tables(results).combine_chunks()

    schema = "".join(
        f"{name} {dtype}, "
        for name, dtype in cells.select(*outer, *inner, *measures).dtypes
    )
    num_partitions = max(math.ceil(cells.count() / CELLS_PER_PART), 1)
    grouped = with_columns(
        cells, _part=f"pmod(xxhash64({', '.join(outer)}), {num_partitions})"
    ).groupBy("_part")
    return grouped.applyInArrow(
        expand_partition,
        f"{schema}threshold_pct int, may_improve boolean, parent_roi_pct double",
    )


def find_frequent_strategies(
    wagers: DataFrame,
    variables: Sequence[str],
    thresholds: Sequence[int],
    min_bets: int,
) -> DataFrame:
    """Find every segment and threshold with at least ``min_bets`` wagers and one win. Unconstrained variables are null.

    High-cardinality (outer) variables are expanded one at a time. Each cell is emitted with its value and with null,
    then cells with equal keys are merged. Adding a condition can only remove bets, so a segment with too few bets or no
    wins is pruned immediately, along with all its descendants. Each remaining (inner) variable would nearly double the
    cell count, so those are searched locally in the task that holds the segment.

    ``may_improve`` is true if a strategy is profitable and beats its task-local parents, whose best ROI is
    ``parent_roi_pct``. ``uncompared`` is a bitmask of the variables whose parents have not been compared yet, with the
    first variable in the lowest bit.
    """
    cells = materialize(
        search.tally(
            wagers.filter(search.meets_threshold_expr(min(thresholds))),
            variables,
            thresholds,
        )
    )
    inner = _choose_inner_variables(cells, variables, len(thresholds))
    outer = [name for name in variables if name not in inner]
    sums = named(**{name: f"sum({name})" for name in search.MEASURES})
    is_frequent = f"bets >= {min_bets} AND wins > 0"
    for num_expanded, variable in enumerate(outer, 1):
        expanded = with_columns(
            cells, **{variable: f"explode(array_distinct(array({variable}, NULL)))"}
        )
        repartitioned = repartition_by_row_count(
            expanded, 2 * cells.count(), *variables, "reached"
        )
        merged = materialize(repartitioned.groupBy(*variables, "reached").agg(*sums))
        merged = with_columns(
            merged, _segment=f"struct({', '.join(outer[:num_expanded])})"
        )
        frequent = materialize(
            merged.groupBy("_segment").agg(*sums).filter(is_frequent).select("_segment")
        )
        cells = lookup_join(merged, frequent, "_segment", "left_semi").drop("_segment")
    return with_columns(
        _expand_segments(cells, outer, inner, thresholds, min_bets),
        staked=from_cents("stake_cents"),
        profit=from_cents("profit_cents"),
        roi_pct=percent("profit_cents", "stake_cents"),
        uncompared=f"{sum(1 << bit for bit, name in enumerate(variables) if name in outer)}L",
    ).drop("stake_cents", "profit_cents")


def filter_improving_strategies(
    strategies: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Filter :func:`find_frequent_strategies` to profitable strategies that earn more per bet than all their parents.

    A parent has the same threshold and one fewer condition. Adds ``depth`` and the best parent's ``parent_roi_pct``.
    """

    def join_key_expr(excluded: str | None = None) -> str:
        values = (
            f"{f'nullif({name}, {name})' if name == excluded else name} AS {name}"
            for name in variables
        )
        return f"struct({', '.join(values)}, threshold_pct)"

    strategies = materialize(strategies)
    uncompared_mask = strategies.selectExpr("coalesce(bit_or(uncompared), 0)").first()[
        0
    ]
    candidates = strategies.filter("may_improve").drop("may_improve", "uncompared")
    beats_parent = "profit * CAST(parent.bets AS DECIMAL(18,0)) > parent.profit * CAST(bets AS DECIMAL(18,0))"
    for name in (
        name for bit, name in enumerate(variables) if uncompared_mask >> bit & 1
    ):
        children = with_columns(
            candidates.filter(f"{name} IS NOT NULL"), _parent=join_key_expr(name)
        )
        parents = strategies.filter(f"{name} IS NULL")
        parents = parents.selectExpr(
            f"{join_key_expr()} AS _parent", "struct(bets, profit, roi_pct) AS parent"
        )
        row_count = children.count()
        parents = repartition_by_row_count(
            apply_bloom_filter(parents, children, "_parent"), row_count, "_parent"
        )
        improved = (
            repartition_by_row_count(children, row_count, "_parent")
            .join(parents.hint("shuffle_hash"), "_parent")
            .filter(beats_parent)
        )
        improved = with_columns(
            improved, parent_roi_pct="greatest(parent_roi_pct, parent.roi_pct)"
        ).drop("_parent", "parent")
        candidates = materialize(
            improved.unionByName(candidates.filter(f"{name} IS NULL"))
        )
    return with_columns(
        candidates, depth=" + ".join(f"IF({name} IS NULL, 0, 1)" for name in variables)
    )
