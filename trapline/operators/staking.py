"""Replay sessions with each stake capped at a percentage of the current bankroll.

Each stake depends on the preceding bets, so a session cannot be aggregated directly in parallel. Instead,
it is split into bounded chunks that are replayed sequentially, with all sessions processed in parallel.
While the bankroll is high enough that neither the cap nor the stop-loss applies, a chunk's effect equals
its precomputed sum, so many chunks can be skipped in one iteration. A long session soon either hits the
stop-loss or reaches that level, so few iterations are needed regardless of its number of bets. All amounts
are integer cents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from trapline.config import Bankroll
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import from_cents, to_cents
from trapline.operators.risk import BET_ORDER
from trapline.operators.running import with_running_total
from trapline.session import materialize, new_shared_dir

BETS_PER_CHUNK = 50_000

# Maximum lookahead per iteration, so that its cost does not grow with the remaining length of a session.
CHUNKS_AHEAD = 1_000

ACCOUNT = ["session_id", "cap_pct"]


def _profit_expr(won: str, amount: str, odds: str) -> str:
    return f"IF({won}, ({amount} * ({odds} - 100) + 50) div 100, -{amount})"


def _build_chunks(
    bets: DataFrame, cap_pcts: Sequence[int], chunk_size: int
) -> DataFrame:
    """Group bets into ordered chunks, with summary statistics based on the session's uncapped running profit.

    ``needs`` maps each cap to the minimum bankroll offset above that running profit at which no stake is reduced.
    """
    valid_bets = bets.filter(
        "session_id IS NOT NULL AND won IS NOT NULL AND stake > 0 AND runner_odds >= 1"
    )
    bets_in_cents = valid_bets.selectExpr(
        "session_id",
        *BET_ORDER,
        "won",
        f"{to_cents('stake')} AS stake",
        f"{to_cents('runner_odds')} AS odds",
    )
    uncapped_df = with_running_total(
        with_columns(bets_in_cents, gain=_profit_expr("won", "stake", "odds")),
        ["session_id"],
        BET_ORDER,
        "gain",
    )
    min_offset_entries = ", ".join(
        f"{cap}, max((100 * stake + {cap - 1}) div {cap} - (total - gain))"
        for cap in cap_pcts
    )
    return uncapped_df.groupBy(
        "session_id", *named(chunk=f"(step - 1) div {chunk_size}")
    ).agg(
        *named(
            bets="sort_array(collect_list(struct(step, won, stake, odds)))",
            size="count(*)",
            stakes="sum(stake)",
            gains="sum(gain)",
            closing="max_by(total, step)",
            low="min(total)",
            high="max(total)",
            needs=f"map({min_offset_entries})",
        )
    )


def _replay_chunk(
    accounts: DataFrame, chunks: DataFrame, stop_loss_level: str
) -> DataFrame:
    """Replay each account's next chunk one bet at a time."""
    amount = "least(bet.stake, now.bankroll * cap_pct div 100)"
    bankroll = f"now.bankroll + {_profit_expr('bet.won', amount, 'bet.odds')}"
    replayed_df = with_columns(
        accounts.join(chunks, ["session_id", "chunk"]),
        state=f"""aggregate(bets, state, (now, bet) -> IF(now.bankroll <= {stop_loss_level}, now, struct(
            {bankroll} AS bankroll,
            greatest(now.peak, {bankroll}) AS peak,
            now.taken + 1 AS taken,
            now.staked + {amount} AS staked)))""",
    )
    # `lead` is the offset of the current bankroll above the uncapped running profit.
    offset_expr = "state.bankroll - closing AS lead"
    return replayed_df.selectExpr(
        *ACCOUNT, "session_bets", "last_chunk", "chunk", "state", offset_expr
    )


def _skip_unconstrained_chunks(
    accounts: DataFrame, chunks: DataFrame, stop_loss_level: str
) -> DataFrame:
    """Advance each account to the next chunk where its cap or the stop-loss may apply, up to the lookahead limit."""
    bounded_accounts = with_columns(
        accounts, horizon=f"least(chunk + {CHUNKS_AHEAD}, last_chunk)"
    )
    lookahead_df = with_columns(
        bounded_accounts, chunk="explode(sequence(chunk + 1, horizon))"
    )
    lookahead_df = lookahead_df.join(chunks.drop("bets"), ["session_id", "chunk"])
    needs_replay = (
        f"lead < needs[cap_pct] OR lead + low <= {stop_loss_level} OR chunk = horizon"
    )
    next_chunk_df = with_columns(
        lookahead_df,
        next=f"min(IF({needs_replay}, chunk, NULL)) OVER (PARTITION BY session_id, cap_pct)",
    )

    def sum_skipped(column: str) -> str:
        return f"sum(IF(chunk < next, {column}, 0))"

    return next_chunk_df.groupBy(*ACCOUNT, "session_bets", "last_chunk").agg(
        *named(
            chunk="min(next)",
            state=f"""struct(
                min(state.bankroll) + {sum_skipped("gains")} AS bankroll,
                greatest(min(state.peak), max(IF(chunk < next, lead + high, NULL))) AS peak,
                min(state.taken) + {sum_skipped("size")} AS taken,
                min(state.staked) + {sum_skipped("stakes")} AS staked)""",
        )
    )


def replay_stakes(
    bets: DataFrame,
    cap_pcts: Sequence[int],
    bankroll: Bankroll = Bankroll(),
    chunk_size: int = BETS_PER_CHUNK,
) -> DataFrame:
    """Simulate each session's outcome under each stake cap, with the stop-loss enforced."""
    cap_pcts = sorted(set(cap_pcts))
    start_cents = to_cents(str(bankroll.start))
    stop_loss_level = f"({start_cents} + {bankroll.loss_limit * 100:f})"
    chunks = materialize(_build_chunks(bets, cap_pcts, chunk_size))
    accounts = with_columns(
        chunks.groupBy("session_id").agg(
            *named(session_bets="sum(size)", last_chunk="max(chunk)")
        ),
        cap_pct=f"explode(array({', '.join(map(str, cap_pcts))}))",
        chunk="0L",
        state=f"struct({start_cents} AS bankroll, {start_cents} AS peak, 0L AS taken, 0L AS staked)",
    )
    is_finished = f"state.bankroll <= {stop_loss_level} OR chunk = last_chunk"
    spark = bets.sparkSession
    min_chunk = 0
    max_chunk = 0
    steps_dir = new_shared_dir(spark)
    for step in count():
        replayed_df = _replay_chunk(
            accounts,
            chunks.filter(f"chunk BETWEEN {min_chunk} AND {max_chunk}"),
            stop_loss_level,
        )
        replayed_df.write.parquet(f"{steps_dir}/step={step}")
        active_accounts = (
            spark.read.schema(replayed_df.schema)
            .parquet(f"{steps_dir}/step={step}")
            .filter(f"NOT ({is_finished})")
        )
        if active_accounts.isEmpty():
            break
        lookahead_chunks = chunks.filter(
            f"chunk BETWEEN {min_chunk + 1} AND {max_chunk + CHUNKS_AHEAD}"
        )
        accounts = materialize(
            _skip_unconstrained_chunks(
                active_accounts, lookahead_chunks, stop_loss_level
            )
        )
        min_chunk, max_chunk = accounts.selectExpr("min(chunk)", "max(chunk)").first()
    finished_accounts = (
        spark.read.schema(replayed_df.schema).parquet(steps_dir).filter(is_finished)
    )
    return finished_accounts.select(
        *ACCOUNT,
        *named(
            bets_taken="state.taken",
            bets_skipped="session_bets - state.taken",
            staked=from_cents("state.staked"),
            final_bankroll=from_cents("state.bankroll"),
            peak_bankroll=from_cents("state.peak"),
            stopped=f"state.bankroll <= {stop_loss_level}",
        ),
    )
