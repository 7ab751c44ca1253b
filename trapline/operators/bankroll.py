"""Stake sizing under the bankroll rules, based on the balance available to a session at each race's decision time."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame

from trapline.config import Bankroll
from trapline.functions.expressions import with_columns, exact, named
from trapline.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from trapline.operators.allocation import growth_optimal_stakes
from trapline.operators.fields import Field
from trapline.operators.folds import fold_groups
from trapline.operators.settlement import compute_bet_payouts

POSITION_SCHEMA = f"market_id string, bankroll {TOTAL_TYPE}, settled_profit {TOTAL_TYPE}, stopped boolean, stakes map<bigint,{AMOUNT_TYPE}>"

# SQL type of a candidate's fraction of the per-race stake limit.
PORTION_TYPE = "decimal(10,9)"


def with_kelly_portions(
    candidates: DataFrame, fields: DataFrame, rules: Bankroll = Bankroll()
) -> DataFrame:
    """Add each candidate's ``portion`` of the per-race stake limit, chosen jointly to maximise bankroll growth.

    The other runners in the assembled ``fields`` cannot be backed, but their probabilities still count. Optimal stakes
    are proportional to the bankroll, so all races can be solved in parallel before any bankroll is known.
    """
    join_keys = ["market_id", "selection_id"]
    runners = fields.select(*join_keys, "calibrated_prob").join(
        candidates.select(*join_keys, "runner_odds"), join_keys, "left"
    )
    optimal_stakes = growth_optimal_stakes(runners, Field(("market_id",)), rules)
    # Round down so that a race's portions never sum to more than 1. The epsilon absorbs floating-point error.
    portion_expr = f"floor(try_divide(100 * stake, {rules.start}D * {rules.max_stake_pct}D) + 1e-12, 9)"
    joined_df = candidates.join(
        optimal_stakes.select(*join_keys, *named(portion=portion_expr)),
        join_keys,
        "left",
    )
    return with_columns(
        joined_df, portion=f"CAST(coalesce(portion, 0) AS {PORTION_TYPE})"
    )


def apply_bankroll_limits(
    candidates: DataFrame, rules: Bankroll = Bankroll()
) -> DataFrame:
    """Cap each candidate's ``stake`` at what its session may risk, then compute payouts.

    Candidates must include their race's result columns. Each race's budget is allocated by ``portion``, or equally if
    the candidates have none. A stake is debited immediately, and a payout is credited only at its
    ``result_checked_time``. A session is permanently ``stopped`` from the first decision at which its settled losses
    reach the limit. Each stake depends on all earlier ones, so a session's races are processed sequentially, as one
    compact row each.
    """
    initial_bankroll = Decimal(str(rules.start))
    loss_limit = rules.loss_limit
    cent = Decimal("0.01")
    max_stake_fraction = Decimal(str(rules.max_stake_pct)) / 100

    def allocate_budget(
        budget: Decimal, requested_bets: list[dict]
    ) -> Iterator[tuple[int, Decimal]]:
        for bet in requested_bets:
            max_stake = (
                budget / len(requested_bets)
                if bet["portion"] is None
                else budget * bet["portion"]
            )
            yield bet["selection_id"], min(max_stake, bet["stake"]).quantize(
                cent, ROUND_DOWN
            )

    def simulate_session(races: Iterator[dict]) -> Iterator[dict]:
        bankroll = initial_bankroll.quantize(cent)
        profit = Decimal(0)
        stopped = False
        unsettled = []
        for race in races:
            while unsettled and unsettled[0][0] <= race["cutoff"]:
                _, race_stake, race_payout = heapq.heappop(unsettled)
                bankroll = bankroll + race_payout
                profit = profit + race_payout - race_stake
            stopped = stopped or profit <= loss_limit
            stakes = dict(
                allocate_budget(
                    (0 if stopped else max(bankroll, 0)) * max_stake_fraction,
                    race["wanted"],
                )
            )
            yield race | dict(
                bankroll=bankroll, settled_profit=profit, stopped=stopped, stakes=stakes
            )
            race_stake = sum(stakes.values())
            bankroll -= race_stake
            if race_stake and race["settled_at"]:
                race_payout = (
                    stakes.get(race["winner"], 0) * race["winner_odds"]
                ).quantize(cent, ROUND_HALF_UP)
                heapq.heappush(unsettled, (race["settled_at"], race_stake, race_payout))

    if "portion" not in candidates.columns:
        candidates = with_columns(candidates, portion=f"CAST(NULL AS {PORTION_TYPE})")
    races_df = candidates.groupBy("session_id", "cutoff", "market_id").agg(
        *named(
            wanted="collect_list(struct(selection_id, stake, portion))",
            settled_at="max(result_checked_time)",
            winner="max(winner_selection_id)",
            winner_odds="sum(IF(selection_id = winner_selection_id, runner_odds, 0))",
        )
    )
    positions_df = fold_groups(
        races_df,
        ["session_id"],
        ["cutoff", "market_id"],
        simulate_session,
        POSITION_SCHEMA,
    ).drop("session_id")
    staked_df = with_columns(
        candidates.join(positions_df, "market_id"), stake="stakes[selection_id]"
    ).drop("stakes")
    return compute_bet_payouts(
        with_columns(
            staked_df, winner_selection_id="IF(stake > 0, winner_selection_id, NULL)"
        )
    )


def get_session_positions(
    staked_df: DataFrame, rules: Bankroll = Bankroll()
) -> DataFrame:
    """Return each session's final bankroll, open stakes and stop time from the output of :func:`apply_bankroll_limits`."""
    sessions_df = staked_df.groupBy("session_id").agg(
        *named(
            bets="count_if(stake > 0)",
            change=total("coalesce(payout, 0) - stake"),
            open_stakes=total("stake", "won IS NULL"),
            stopped_at="min(IF(stopped, cutoff, NULL))",
        )
    )
    return with_columns(
        sessions_df, final_bankroll=exact(rules.start) + sessions_df["change"]
    ).drop("change")
