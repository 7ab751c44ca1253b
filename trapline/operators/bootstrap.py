"""Poisson bootstrap confidence intervals for ROI."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trapline.functions.expressions import with_columns, named
from trapline.functions.money import percent, to_cents
from trapline.operators.joins import lookup_join
from trapline.session import materialize

RESAMPLES = 1_000

# Approximate number of random draws a task generates per chunk.
MAX_DRAWS_IN_MEMORY = 2_000_000


def _resample(cells: DataFrame, resamples: int) -> DataFrame:
    """Return partial sums of each segment's resampled stake and profit, as arrays with one element per resample."""
    chunk_size = max(1, MAX_DRAWS_IN_MEMORY // resamples)

    def sample_uniform(seeds: np.ndarray) -> np.ndarray:
        """Generate ``resamples`` uniform variates per seed using SplitMix64 with its published constants."""
        mixed = seeds.view(np.uint64)[:, None] + np.arange(
            resamples, dtype=np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ mixed >> 31) >> 11) / 2**53

    def sample_poisson(mean: int, uniforms: np.ndarray) -> np.ndarray:
        """Sample by inverting the Poisson CDF, truncated where the tails are negligible in double precision."""
        half_width = 10 * math.isqrt(mean) + 20
        counts = np.arange(max(0, mean - half_width), mean + half_width)
        cumulative = np.cumsum(
            np.exp(np.cumsum(np.log(np.append(1, mean / counts[1:]))))
        )
        return counts[np.searchsorted(cumulative / cumulative[-1], uniforms)]

    def resample_batches(batches):
        for chunk in (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        ):
            chunk = chunk.sort_by("segment_hash")
            bet_counts = chunk["bets"].to_numpy()
            uniforms = sample_uniform(chunk["seed"].to_numpy())
            weights = np.empty(uniforms.shape, np.int64)
            for mean in np.unique(bet_counts).tolist():
                weights[bet_counts == mean] = sample_poisson(
                    mean, uniforms[bet_counts == mean]
                )
            _, offsets = np.unique(chunk["segment_hash"].to_numpy(), return_index=True)
            sums = (
                np.add.reduceat(chunk[n].to_numpy()[:, None] * weights, offsets)
                for n in ("stake", "profit")
            )
            amounts = [pa.array(list(rows), pa.list_(pa.int64())) for rows in sums]
            yield pa.record_batch(
                [chunk["segment"].take(offsets), *amounts],
                ["segment", "stakes", "profits"],
            )

    schema = "segment struct<segment_by: string, segment_value: string>, stakes array<bigint>, profits array<bigint>"
    return with_columns(cells, segment_hash="xxhash64(segment)").mapInArrow(
        resample_batches, schema
    )


def bootstrap_roi_intervals(
    bets: DataFrame,
    segment_columns: Sequence[str],
    min_bets: int,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute a 95% confidence interval for the ROI of each value of each segment column.

    Each resample gives every bet an independent Poisson(1) weight, so a segment never has to fit in one
    partition. Bets with the same stake and profit are grouped into a cell: ``n`` such bets need a single
    Poisson(n) draw, so resampling cost is bounded by the number of distinct cells.
    Draws are seeded by the cell key and summed in integer cents, so results are independent of row order.
    """
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS STRING)" for name in segment_columns
    )
    cell_key = ("segment_by", "segment_value", "stake", "profit")
    cells = (
        bets.filter("won IS NOT NULL AND profit IS NOT NULL AND stake > 0")
        .selectExpr(
            f"stack({len(segment_columns)}, {stack_args}) AS (segment_by, segment_value)",
            f"{to_cents('stake')} AS stake",
            f"{to_cents('profit')} AS profit",
            "won",
        )
        .groupBy(*cell_key)
        .agg(
            *named(
                bets="count(*)",
                wins="count_if(won)",
                seed=f"xxhash64({seed}, {', '.join(cell_key)})",
            )
        )
    )
    cells = materialize(
        with_columns(cells, segment="struct(segment_by, segment_value)").drop(
            "segment_by", "segment_value"
        )
    )
    observed = cells.groupBy("segment").agg(
        *named(
            bets="sum(bets)",
            wins="sum(wins)",
            roi_pct=percent("sum(profit * bets)", "sum(stake * bets)"),
        )
    )
    observed = materialize(observed.filter(f"bets >= {min_bets}"))
    intervals = (
        _resample(lookup_join(cells, observed, "segment", "left_semi"), resamples)
        .selectExpr(
            "segment", "posexplode(arrays_zip(stakes, profits)) AS (resample, drawn)"
        )
        .groupBy("segment", "resample")
        .agg(*named(roi_pct=percent("sum(drawn.profits)", "sum(drawn.stakes)")))
        .groupBy("segment")
        .agg(*named(ends="percentile(roi_pct, array(0.025, 0.975))"))
    )
    return observed.join(intervals, "segment").selectExpr(
        "segment.*",
        "bets",
        "wins",
        "roi_pct",
        "ends[0] AS roi_low",
        "ends[1] AS roi_high",
        "ends[0] > 0 AS has_edge",
    )
