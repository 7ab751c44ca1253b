"""Grid search over segments and probability thresholds for profitable strategies.

A search never cross joins the input with the parameter grid. :func:`tally` pre-aggregates the rows in one pass
into cube cells, one per combination of dimension values and highest threshold reached. Every segment and
threshold is then rolled up from those cells, so only the first pass scales with the data.

The input is *wagers*: settled bets, real or simulated, with ``probability``, ``won``, ``stake`` and ``profit``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from trapline.config import FLAT_STAKE
from trapline.functions.expressions import with_columns, create_literal_df, named
from trapline.functions.money import TOTAL_TYPE, from_cents, percent, to_cents
from trapline.operators.joins import lookup_join
from trapline.operators.rows import earliest_per_key, top
from trapline.session import materialize

# Dimensions used by most searches.
SEGMENT_COLUMNS = ("venue", "race_grade", "field_size")

MEASURES = ("bets", "wins", "stake_cents", "profit_cents")

# A viable strategy counts as strong when its ROI exceeds this percentage.
STRONG_ROI_PCT = 10


def build_flat_wagers(predictions: DataFrame, stake: float = FLAT_STAKE) -> DataFrame:
    """Simulate a flat-stake bet on every settled runner that has odds and a probability."""
    return with_columns(
        predictions.filter(
            "won IS NOT NULL AND runner_odds IS NOT NULL AND calibrated_prob IS NOT NULL"
        ),
        probability="calibrated_prob",
        stake=str(stake),
        profit=f"IF(won, round({stake} * (runner_odds - 1), 2), -{stake})",
    )


def build_placed_wagers(bets: DataFrame) -> DataFrame:
    """Return settled bets with a non-null profit, at their actual stakes. A null probability meets only threshold 0."""
    return with_columns(
        bets.filter("won IS NOT NULL AND profit IS NOT NULL"),
        probability="win_probability",
    )


def with_field_size(bets: DataFrame, races: DataFrame) -> DataFrame:
    return lookup_join(
        bets,
        races.selectExpr("market_id", "num_runners AS field_size"),
        "market_id",
        "left",
    )


def settled_races(predictions: DataFrame, enough: int) -> int:
    """Count the races with a settled runner, capped at ``enough``.

    The first few rows of a large table usually reach the cap, so the full distinct count runs
    only if they do not.
    """
    market_ids = predictions.filter("won IS NOT NULL").select("market_id")
    if len(set(market_ids.take(10 * enough))) >= enough:
        return enough
    return min(market_ids.distinct().count(), enough)


def meets_threshold_expr(
    threshold_pct: int, probability_col: str = "probability"
) -> str:
    """Return a SQL predicate for probability >= threshold, compared as exact decimals. Always true for threshold 0."""
    return f"{probability_col} >= {threshold_pct} * 0.01" if threshold_pct else "true"


def highest_threshold_expr(thresholds: Sequence[int]) -> str:
    """Return a SQL expression for the highest threshold a wager meets, or null if it meets none."""
    when_clauses = " ".join(
        f"WHEN {meets_threshold_expr(pct)} THEN {pct}"
        for pct in sorted(thresholds, reverse=True)
    )
    return f"CASE {when_clauses} END"


def dimension_subsets(
    dimensions: Sequence[str], sizes: Iterable[int]
) -> list[tuple[str, ...]]:
    return [subset for size in sizes for subset in combinations(dimensions, size)]


def tally(
    wagers: DataFrame,
    dimensions: Sequence[str],
    thresholds: Sequence[int],
    *extra_measures: str,
) -> DataFrame:
    """Pre-aggregate wagers and ``extra_measures`` by dimensions and highest threshold ``reached`` (null if none)."""
    return wagers.groupBy(
        *dimensions, *named(reached=highest_threshold_expr(thresholds))
    ).agg(
        *named(
            bets="count(*)",
            wins="count_if(won)",
            stake_cents=f"sum({to_cents('stake')})",
            profit_cents=f"sum({to_cents('profit')})",
            **{name: f"sum({name})" for name in extra_measures},
        )
    )


def aggregate_segments(
    cells: DataFrame,
    dimensions: Sequence[str],
    thresholds: Sequence[int],
    segments: Sequence[Sequence[str]] | None = None,
    *extra_measures: str,
) -> DataFrame:
    """Roll up cells to ``bets``, ``wins``, ``staked``, ``profit`` and ``roi_pct`` per segment and ``threshold_pct``.

    ``segments`` lists the grouping sets; the default groups by all dimensions. Dimensions outside a set are
    null, and ``dims`` is a bitmask of the grouped dimensions, with the last dimension in the lowest bit.
    """
    exploded_df = with_columns(
        cells,
        threshold_pct=f"explode(array({', '.join(map(str, sorted(set(thresholds))))}))",
    )
    sum_exprs = named(
        **{
            name: f"sum(IF(reached >= threshold_pct, {name}, 0))"
            for name in (*MEASURES, *extra_measures)
        }
    )
    if segments is None:
        aggregated_df = exploded_df.groupBy("threshold_pct", *dimensions).agg(
            *sum_exprs
        )
    else:
        bitmask_expr = f"CAST({2 ** len(dimensions) - 1} - grouping_id() AS INT)"
        grouping_sets = [["threshold_pct", *segment] for segment in segments]
        aggregated_df = exploded_df.groupingSets(
            grouping_sets, "threshold_pct", *dimensions
        ).agg(*named(dims=bitmask_expr), *sum_exprs)
    return with_columns(
        aggregated_df,
        staked=from_cents("stake_cents"),
        profit=from_cents("profit_cents"),
        roi_pct=percent("profit_cents", "stake_cents"),
    ).drop("stake_cents", "profit_cents")


def sweep(
    wagers: DataFrame,
    dimensions: Sequence[str],
    thresholds: Sequence[int],
    segments: Sequence[Sequence[str]] | None = None,
    min_bets: int = 1,
) -> DataFrame:
    """Evaluate every segment and threshold with at least ``min_bets`` wagers; see :func:`aggregate_segments`."""
    cells = tally(
        wagers.filter(meets_threshold_expr(min(thresholds))), dimensions, thresholds
    )
    return aggregate_segments(cells, dimensions, thresholds, segments).filter(
        f"bets >= {min_bets}"
    )


def drop_null_segments(strategies: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Drop segments in which a grouped dimension is null."""
    non_null_count_expr = " + ".join(f"IF({name} IS NULL, 0, 1)" for name in dimensions)
    return strategies.filter(f"bit_count(dims) = {non_null_count_expr}")


def aggregate_by_threshold(wagers: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Aggregate to one row per threshold, including thresholds that no wager meets."""
    cells = tally(wagers, [], thresholds)
    null_row_df = create_literal_df(
        wagers.sparkSession, [[None] * len(cells.columns)], dict(cells.dtypes)
    )
    return aggregate_segments(cells.unionByName(null_row_df), [], thresholds)


def _profit_per_bet_expr(profit_col: str, bets_col: str) -> str:
    """Return a SQL expression for profit per bet. It keeps over 20 decimal places, enough to order ratios exactly."""
    return f"try_divide({profit_col}, CAST({bets_col} AS DECIMAL(19,0)))"


def select_best_thresholds(
    strategies: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Select each segment's sweep row with the highest profit per bet, breaking ties by lowest threshold."""
    order = f"struct({_profit_per_bet_expr('profit', 'bets')}, -threshold_pct)"
    best_expr = f"max_by(struct(threshold_pct, bets, wins, profit, roi_pct), {order})"
    best_df = strategies.groupBy(*dimensions).agg(
        *named(best=best_expr, eligible_thresholds="CAST(count(*) AS INT)")
    )
    return best_df.select(*dimensions, "best.*", "eligible_thresholds")


def walk_forward(
    wagers: DataFrame,
    segment_cols: Sequence[str],
    period_col: str,
    thresholds: Sequence[int],
    min_bets: int,
) -> DataFrame:
    """For each segment and period, select the best threshold on all earlier periods and evaluate it out of sample."""
    keys = [*segment_cols, period_col]
    period_totals = aggregate_segments(
        tally(wagers, keys, thresholds), keys, thresholds
    )
    train_window = (
        f"OVER (PARTITION BY {', '.join([*segment_cols, 'threshold_pct'])} ORDER BY {period_col} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    train_test_df = period_totals.selectExpr(
        *keys,
        "threshold_pct",
        f"sum(bets) {train_window} AS train_bets",
        f"CAST(sum(profit) {train_window} AS {TOTAL_TYPE}) AS train_profit",
        "bets AS test_bets",
        "profit AS test_profit",
    )
    order = [f"-{_profit_per_bet_expr('train_profit', 'train_bets')}", "threshold_pct"]
    return earliest_per_key(
        train_test_df.filter(f"train_bets >= {max(min_bets, 1)}"), keys, order
    )


def sweep_variable_pairs(
    wagers: DataFrame,
    variables: Sequence[str],
    thresholds: Sequence[int],
    min_bets: int,
) -> DataFrame:
    """Sweep the non-null values of every pair of variables, reported in ``variable_a/b`` and ``value_a/b``."""
    stringified_df = with_columns(
        wagers.filter(meets_threshold_expr(min(thresholds))),
        **{v: f"CAST({v} AS STRING)" for v in variables},
    )
    pairs = dimension_subsets(variables, [2])
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    unpivoted_df = stringified_df.selectExpr(
        "probability",
        "won",
        "stake",
        "profit",
        f"stack({len(pairs)}, {stack_args}) AS (pair, value_a, value_b)",
    ).filter("value_a IS NOT NULL AND value_b IS NOT NULL")
    names_a, names_b = (
        ", ".join(f"'{name}'" for name in names) for names in zip(*pairs)
    )
    return with_columns(
        sweep(
            unpivoted_df, ["pair", "value_a", "value_b"], thresholds, min_bets=min_bets
        ),
        variable_a=f"array({names_a})[pair]",
        variable_b=f"array({names_b})[pair]",
    ).drop("pair")


def sweep_odds_ranges(
    wagers: DataFrame,
    lower_bound: int,
    upper_bound: int,
    thresholds: Sequence[int],
    min_bets: int,
) -> DataFrame:
    """Sweep every inclusive integer odds band ``min_odds < max_odds`` within the bounds."""
    in_range_df = wagers.filter(
        f"runner_odds BETWEEN {lower_bound} AND {upper_bound} AND {meets_threshold_expr(min(thresholds))}"
    )
    binned_df = with_columns(
        in_range_df,
        below="CAST(floor(runner_odds) AS INT)",
        above="CAST(ceil(runner_odds) AS INT)",
    )
    cells = tally(binned_df, ["below", "above"], thresholds)
    bands = with_columns(cells, min_odds=f"explode(sequence({lower_bound}, below))")
    bands = with_columns(
        bands, max_odds=f"explode(sequence(above, {upper_bound}))"
    ).filter("min_odds < max_odds")
    return aggregate_segments(bands, ["min_odds", "max_odds"], thresholds).filter(
        f"bets >= {min_bets}"
    )


def build_leaderboard(
    strategies: DataFrame, dimensions: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` segments by ROI, each at its best threshold, with counts across all strategies."""
    best_df = earliest_per_key(strategies, dimensions, ["-roi_pct", "threshold_pct"])
    order = [desc("roi_pct"), desc("bets"), *map(asc_nulls_last, dimensions)]
    counts = strategies.selectExpr(
        f"struct(count(*) AS viable_strategies, count_if(roi_pct > {STRONG_ROI_PCT}) AS strong_strategies)"
    )
    return (
        with_columns(top(best_df, top_n, order, "place"), _counts=counts.scalar())
        .select("*", "_counts.*")
        .drop("_counts")
    )


def select_greedy_portfolio(
    wagers: DataFrame,
    dimensions: Sequence[str],
    thresholds: Sequence[int],
    min_bets: int,
    max_strategies: int,
) -> DataFrame:
    """Greedily select strategies of one or two dimensions by their profit on the wagers not yet covered.

    A strategy covers whole cells, so the wagers are scanned only once. Each iteration is then a small job over
    the remaining cells that returns a single row.
    """
    uncovered_cells = materialize(
        tally(
            wagers.filter(meets_threshold_expr(min(thresholds))), dimensions, thresholds
        )
    )
    dtypes = dict(uncovered_cells.dtypes)
    order = [desc("profit"), "threshold_pct", *map(asc_nulls_last, dimensions)]
    portfolio_rows, total_profit = [], 0
    for round_no in range(1, max_strategies + 1):
        candidates = aggregate_segments(
            uncovered_cells,
            dimensions,
            thresholds,
            dimension_subsets(dimensions, [1, 2]),
        )
        best = (
            drop_null_segments(candidates, dimensions)
            .filter(f"bets >= {min_bets} AND profit > 0")
            .orderBy(*order)
            .first()
        )
        if best is None:
            break
        total_profit += best.profit
        dimension_values = [best[name] for name in dimensions]
        portfolio_rows.append(
            [
                round_no,
                *dimension_values,
                best.threshold_pct,
                best.bets,
                best.profit,
                total_profit,
            ]
        )
        predicates = [
            col(name).eqNullSafe(best[name])
            for name in dimensions
            if best[name] is not None
        ]
        uncovered_cells = uncovered_cells.filter(
            ~reduce(and_, predicates, col("reached") >= best.threshold_pct)
        )
    schema = dict(
        round_no="int",
        **{name: dtypes[name] for name in dimensions},
        threshold_pct="int",
        added_bets="bigint",
        added_profit=TOTAL_TYPE,
        total_profit=TOTAL_TYPE,
    )
    return create_literal_df(wagers.sparkSession, portfolio_rows, schema)
