"""Growth-optimal (Kelly) stakes on the runners of a race, of which at most one can win.

The runners worth backing are those with the best expected returns, so the optimum follows from running sums in that
order and needs no iteration. See Smoczynski and Tomkins, "An explicit solution to the problem of optimizing the
allocations of a bettor's wealth when wagering on horse races" (2010); the per-race limit adds one water-filling step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trapline.config import Bankroll
from trapline.functions.expressions import with_columns
from trapline.operators.fields import Field, field_by_field

# An edge below this is floating-point error. Backing such a runner would increase the total stake for no gain.
EDGE_EPSILON = 1e-12


@field_by_field
def growth_optimal_stakes(
    runners: DataFrame, field: Field, bankroll: Bankroll = Bankroll()
) -> DataFrame:
    """Compute the stakes that jointly maximise the expected log bankroll, treating each race independently.

    Returns the runners with odds above 1 and a positive ``calibrated_prob``. Adds ``win_prob`` (normalised where a
    field's probabilities sum to more than 1), ``stake``, and the race-level ``race_stake`` and ``expected_growth``. A
    runner with negative expected value may be backed as a hedge. Ties between optima go to the smallest total stake.
    """
    if bankroll.start <= 0 or not 0 <= bankroll.max_stake_pct <= 100:
        raise ValueError(
            "the bankroll must be positive, and its share per race from 0 to 100 percent"
        )

    def with_totals(df: DataFrame, **aggregates: str) -> DataFrame:
        return field.with_totals(df, aggregates, "calibrated_prob")

    eligible_df = with_columns(
        with_totals(runners, _whole="sum(calibrated_prob)").filter(
            "runner_odds > 1 AND calibrated_prob > 0"
        ),
        win_prob="CAST(calibrated_prob AS DOUBLE) / greatest(1D, _whole)",
        _odds="CAST(runner_odds AS DOUBLE)",
        _shortfall="-calibrated_prob * runner_odds",
    )
    ranked_df = field.with_running_sums(
        eligible_df,
        ["_shortfall", "selection_id"],
        _covered="win_prob",
        _book="1 / _odds",
    )
    ranked_df = with_columns(
        ranked_df,
        _is_worth=f"win_prob * _odds * (1 - _book) - (1 - _covered) > {EDGE_EPSILON}",
    )
    uncapped_df = with_totals(
        ranked_df, _reserve="min(IF(_is_worth, (1 - _covered) / (1 - _book), 1))"
    )
    capped_df = with_columns(
        uncapped_df, _reserve=f"greatest(_reserve, 1 - {bankroll.max_stake_pct}D / 100)"
    )
    water_level_df = with_totals(
        capped_df, _level="min((1 - _reserve + _reserve * _book) / _covered)"
    )
    allocated_df = with_columns(
        water_level_df,
        _share="IF(_is_worth, greatest(0, win_prob * _level - _reserve / _odds), 0)",
    )
    growth_df = with_totals(
        allocated_df,
        _if_won="sum(win_prob * ln(_reserve + _share * _odds))",
        _any_wins="sum(win_prob)",
    )
    return growth_df.selectExpr(
        *runners.columns,
        "win_prob",
        f"{bankroll.start} * _share AS stake",
        f"{bankroll.start} * least(1 - _reserve, {bankroll.max_stake_pct}D / 100) AS race_stake",
        "_if_won + coalesce((1 - _any_wins) * ln(_reserve), 0) AS expected_growth",
    )
