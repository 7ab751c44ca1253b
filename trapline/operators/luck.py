"""Monte Carlo significance test that compares grid search results with the best score under simulated winners.

This is the Westfall-Young max-statistic test. Simulating whole races preserves the dependence between candidates: they
overlap, and only one runner can win a race. Each runner has an interval of its race's cumulative probability, and the
random draws are seeded by the race hash, so each task determines its own winners without grouping runners by race.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from trapline.functions.expressions import with_columns, named
from trapline.functions.money import to_cents
from trapline.operators import search
from trapline.operators.fields import Field, field_by_field
from trapline.operators.joins import lookup_join
from trapline.operators.segments import segment_text, with_segment
from trapline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

NUM_SIMULATIONS = 999

# The number of runners a task simulates per chunk, and the number of candidates at which it flushes its partial sums.
RUNNERS_AT_ONCE, CANDIDATES_AT_ONCE = 256, 4096

# Scores that differ by less than this are treated as equal.
FLOAT_TOLERANCE = 1e-9

# In cents per unit stake: a bet's actual return, its expected return, and the variance of a fairly priced bet.
AMOUNT_EXPRS = dict(
    returned="IF(won, odds_cents, 0)",
    worth="CAST(odds_cents * chance AS DECIMAL(26,14))",
    variance="odds_cents - 100",
)
Z_SCORE_EXPR = (
    "CAST(returned - CAST(worth AS DECIMAL(34,14)) AS DOUBLE) / sqrt(100D * variance)"
)


@field_by_field
def with_chances(wagers: DataFrame, field: Field) -> DataFrame:
    """Keep single-winner races and add the normalized implied probability ``chance`` and its ``lower``/``upper`` bounds."""
    implied_prob = "CAST(1D / runner_odds AS DECIMAL(20,18))"
    cumulative = field.with_running_sums(wagers, ["selection_id"], _so_far=implied_prob)
    totals = field.with_totals(
        cumulative, dict(_book="max(_so_far)", _winners="count_if(won)"), "runner_odds"
    )
    raw_probs = dict(
        chance=implied_prob, lower=f"_so_far - {implied_prob}", upper="_so_far"
    )
    normalized = {
        name: f"CAST({prob} AS DOUBLE) / CAST(_book AS DOUBLE)"
        for name, prob in raw_probs.items()
    }
    return with_columns(totals.filter("_winners = 1"), **normalized).drop(
        "_so_far", "_book", "_winners"
    )


def uniform_draws(race_hashes: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate a row of uniform samples in [0, 1) for each race, using SplitMix64 seeded with the race hash."""
    state = race_hashes.view(np.uint64)[:, None] + np.arange(
        1, num_draws + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2**53


def _simulate_returns(runners: DataFrame, num_simulations: int) -> DataFrame:
    """Compute partial sums of ``returns`` per ``candidate`` for every simulation. Each cell's rows must be contiguous."""

    def to_record_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(dict(candidate=list(sums), returns=list(sums.values())))

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(num_simulations, np.int64))
        for batch in batches:
            for start in range(0, len(batch), RUNNERS_AT_ONCE):
                *numeric_columns, candidates = batch.slice(
                    start, RUNNERS_AT_ONCE
                ).columns
                cells, races, lower, upper, odds = (
                    column.to_numpy() for column in numeric_columns
                )
                draws = uniform_draws(races, num_simulations)
                offsets = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
                returns = ((lower[:, None] <= draws) & (draws < upper[:, None])) * odds[
                    :, None
                ]
                for cell_returns, candidate_ids in zip(
                    np.add.reduceat(returns, offsets),
                    candidates.take(offsets).to_pylist(),
                ):
                    for candidate in candidate_ids:
                        sums[candidate] += cell_returns
                if len(sums) >= CANDIDATES_AT_ONCE:
                    yield to_record_batch(sums)
                    sums.clear()
        if sums:
            yield to_record_batch(sums)

    inputs = runners.select(
        "cell", "race", "lower", "upper", "odds_cents", "candidates"
    )
    return inputs.mapInArrow(simulate_partition, "candidate long, returns array<long>")


def run_monte_carlo_test(
    wagers: DataFrame,
    dimensions: Sequence[str],
    thresholds: Sequence[int],
    min_bets: int,
    num_simulations: int = NUM_SIMULATIONS,
    seed: int = 0,
    always: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``score`` and ``p_value`` of every grid search candidate over wagers from :func:`with_chances`.

    The score is the z-score of the candidate's return against the return its odds imply. Only the best score of each
    simulation reaches the driver. Results are deterministic regardless of row order or task retries.

    The ``always`` columns are part of every grouping set. A runner may appear once for each of their values, and has the
    same simulated outcome in all of those rows.
    """
    if num_simulations < 1:
        raise ValueError(f"there must be at least one redraw, not {num_simulations}")
    grouping_sets = [
        (*always, *subset)
        for subset in search.dimension_subsets(dimensions, range(len(dimensions) + 1))
    ]
    dimensions = [*always, *dimensions]
    cell_hash = f"xxhash64({segment_text([*dimensions, 'reached'])})"
    runners = with_columns(
        wagers.filter(search.meets_threshold_expr(min(thresholds))),
        odds_cents=to_cents("runner_odds"),
        race=f"xxhash64(market_id, {seed})",
        reached=search.highest_threshold_expr(thresholds),
    )
    columns = dict.fromkeys(
        [
            *dimensions,
            *"reached race lower upper odds_cents probability won stake profit".split(),
        ]
    )
    runners = materialize(
        runners.select(*columns, *named(cell=cell_hash, **AMOUNT_EXPRS))
    )
    cells = materialize(search.tally(runners, dimensions, thresholds, *AMOUNT_EXPRS))
    candidates = search.aggregate_segments(
        cells, dimensions, thresholds, grouping_sets, *AMOUNT_EXPRS
    )
    candidates = with_segment(
        candidates.filter(f"bets >= {max(min_bets, 1)}"), dimensions
    )
    candidates = materialize(
        with_columns(
            candidates, candidate="xxhash64(segment, threshold_pct)", score=Z_SCORE_EXPR
        )
    )

    cell_candidates = (
        with_columns(
            cells,
            cell=cell_hash,
            segment=f"explode(array({', '.join(map(segment_text, grouping_sets))}))",
        )
        .withColumn("threshold_pct", explode(lit(sorted(set(thresholds)))))
        .filter("threshold_pct <= reached")
        .selectExpr("cell", "xxhash64(segment, threshold_pct) AS candidate")
    )
    cell_candidates = lookup_join(
        cell_candidates, candidates, "candidate", "left_semi"
    ).groupBy("cell")
    joined = lookup_join(
        runners,
        materialize(cell_candidates.agg(*named(candidates="collect_list(candidate)"))),
        "cell",
    )
    # Range partition because adjacent cells share most of their candidates. Including the race splits up skewed cells.
    order = [*dimensions, "reached", "race"]
    partial_sums = _simulate_returns(
        joined.repartitionByRange(*order).sortWithinPartitions(*order), num_simulations
    )
    by_draw = partial_sums.selectExpr(
        "candidate", "posexplode(returns) AS (draw, returned)"
    )
    simulated = materialize(
        by_draw.groupBy("candidate", "draw").agg(*named(returned="sum(returned)"))
    )
    score_inputs = lookup_join(
        simulated, candidates.select("candidate", "worth", "variance"), "candidate"
    )
    max_scores = (
        score_inputs.groupBy("draw")
        .agg(*named(score=f"max({Z_SCORE_EXPR})"))
        .selectExpr("collect_list(score)")
    )
    num_extreme = f"size(filter(_best, best -> best >= score - {FLOAT_TOLERANCE}))"
    result = with_columns(
        with_columns(candidates, _best=max_scores.scalar()),
        p_value=f"(1D + {num_extreme}) / {num_simulations + 1}",
    )
    return materialize(result.drop("_best", "candidate", *AMOUNT_EXPRS))
