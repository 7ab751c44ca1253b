"""Risk metrics that depend on bet order: drawdown, bankroll rules and losing streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trapline.config import MIN_BETS_TO_REEVALUATE, Bankroll
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import from_cents, to_cents
from trapline.operators.running import with_running_total

BET_ORDER = ("placed_time", "bet_id")


def compute_drawdown(bets: DataFrame, blocks: int | None = None) -> DataFrame:
    """Compute cumulative profit, running peak and drawdown across all settled bets."""
    settled_bets = bets.filter("won IS NOT NULL AND profit IS NOT NULL").select(
        "bet_id", "placed_time", "profit"
    )
    return with_running_total(
        settled_bets, [], BET_ORDER, to_cents("profit"), blocks
    ).select(
        *settled_bets.columns,
        *named(
            bet_no="step",
            running_profit=from_cents("total"),
            peak_profit=from_cents("peak"),
            drawdown=from_cents("peak - total"),
            bets_since_peak="step - peak_step",
        ),
    )


def check_bankroll(
    bets: DataFrame, bankroll: Bankroll = Bankroll(), blocks: int | None = None
) -> DataFrame:
    """Report each session's oversized stakes, first stop-loss breach and re-evaluation point."""
    settled_bets = bets.filter(
        "session_id IS NOT NULL AND won IS NOT NULL AND profit IS NOT NULL"
    ).selectExpr(
        "session_id",
        *BET_ORDER,
        f"{to_cents('stake')} AS stake",
        f"{to_cents('profit')} AS profit",
    )
    start_cents = to_cents(str(bankroll.start))
    first_stop_expr = (
        f"min(IF(total <= {bankroll.loss_limit * 100:f}, struct(step, bet_id), NULL))"
    )
    return (
        with_running_total(settled_bets, ["session_id"], BET_ORDER, "profit", blocks)
        .groupBy("session_id")
        .agg(
            *named(
                bets="count(*)",
                final_bankroll=from_cents(f"{start_cents} + sum(profit)"),
                oversized_bets=f"count_if(100 * stake > {bankroll.max_stake_pct} * ({start_cents} + total - profit))",
                stop_bet_id=f"{first_stop_expr}.bet_id",
                bets_after_stop=f"coalesce(count(*) - {first_stop_expr}.step, 0)",
                max_drawdown=from_cents("max(peak - total)"),
                reevaluate_at=f"min(IF(step >= {MIN_BETS_TO_REEVALUATE} AND total < 0, step, NULL))",
            )
        )
    )


def streaks(
    bets: DataFrame, group_cols: Sequence[str], blocks: int | None = None
) -> DataFrame:
    """Summarise the losing streaks in each group. Streaks of five to ten losses are expected."""
    settled_bets = bets.filter("won IS NOT NULL").select(*group_cols, *BET_ORDER, "won")
    # Gaps and islands: losses in the same streak share the same running win count.
    running_wins = with_columns(
        with_running_total(
            settled_bets, group_cols, BET_ORDER, "IF(won, 1, 0)", blocks
        ),
        wins_before="total",
    )
    streak_stats = running_wins.groupBy(*group_cols, "wins_before").agg(
        *named(
            bets="count(*)",
            losses="count_if(NOT won)",
            start="min(IF(won, NULL, placed_time))",
        )
    )
    return streak_stats.groupBy(*group_cols).agg(
        *named(
            bets="sum(bets)",
            streaks="count_if(losses > 0)",
            longest_streak="max(losses)",
            longest_start="max_by(start, struct(losses, -wins_before))",
            streaks_5_to_10="count_if(losses BETWEEN 5 AND 10)",
            streaks_over_10="count_if(losses > 10)",
            current_streak="max_by(losses, wins_before)",
        )
    )
