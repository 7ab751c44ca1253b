"""Compute the exact probability of a long losing streak over bets with varying win probabilities.

This is a Markov chain whose state is the current streak length, until the target length is reached. Every win resets the
state, so the distribution at the end of a long span of bets barely depends on the one at its start. All spans are
therefore evaluated in parallel from an initial guess, then re-evaluated from the preceding span's final state until
the states at the span boundaries converge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, greatest, lit, product

from trapline.functions.expressions import with_columns, named
from trapline.operators.folds import fold_groups
from trapline.operators.joins import choose_join_by_count, lookup_join
from trapline.operators.risk import BET_ORDER
from trapline.operators.rows import union_by_name
from trapline.operators.running import running_sums
from trapline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

BETS_PER_CHUNK = 20_000

# Convergence tolerance, on the order of floating-point rounding error. Each span adds at most this much error to a result.
ROUNDING_TOLERANCE = 1e-14

# SQL expressions for the streak lengths to report. Five to ten consecutive losses are to be expected.
STREAK_LENGTHS = dict(
    prob_as_long="longest_streak", prob_5_or_more="5", prob_over_10="11"
)

# SQL expressions for a bet's market-implied and model-predicted win probability.
WIN_PROBABILITY_EXPRS = dict(
    market="1D / runner_odds", model="CAST(win_probability AS DOUBLE)"
)


def advance_streak_states(states: np.ndarray, win_probs: np.ndarray) -> np.ndarray:
    """Advance streak-length distributions (one per row) through a sequence of bets.

    The row width is the target length, and the probability mass of streaks that reach it is dropped. Bets are processed
    in batches of that size, since only a streak that began before a batch can be completed within it.
    """
    target_length = states.shape[1]
    for start in range(0, len(win_probs), target_length):
        batch_probs = win_probs[start : start + target_length]
        prefix_loss_probs = np.cumprod(1 - batch_probs)
        suffix_loss_probs = np.cumprod(np.append(1, 1 - batch_probs[:0:-1]))
        completed_mass = states[:, ::-1][:, : len(batch_probs)] * prefix_loss_probs
        remaining_mass = (
            states.sum(axis=1, keepdims=True)
            - completed_mass.cumsum(axis=1)
            + completed_mass
        )
        extended_mass = (
            states[:, : target_length - len(batch_probs)] * prefix_loss_probs[-1]
        )
        states = np.hstack(
            [(remaining_mass * batch_probs)[:, ::-1] * suffix_loss_probs, extended_mass]
        )
    return states


def _evaluate_span(pieces: Iterator[dict]) -> Iterator[dict]:
    """Yield a span's survival probability (no streak reaches the target length) and its normalized final state."""
    first_chunk, survival = next(pieces), 1.0
    state = initial_state = first_chunk["entering"] or [1.0]
    for chunk in chain([first_chunk], pieces):
        state_size = min(
            chunk["question"]["length"], len(state) + len(chunk["chances"])
        )
        (state,) = advance_streak_states(
            np.pad(state, (0, state_size - len(state)))[None],
            np.array(chunk["chances"]),
        ).clip(0)
        survival *= (mass := float(state.sum()))
        state = (
            (
                state[: np.flatnonzero(state / mass > ROUNDING_TOLERANCE**2)[-1] + 1]
                / mass
            ).tolist()
            if mass
            else [1.0]
        )
    yield dict(
        piece=first_chunk["piece"],
        entering=initial_state,
        next_piece=chunk["piece"] + 1,
        leaving=state,
        survival=survival,
    )


def _compute_streak_probabilities(pieces: DataFrame) -> DataFrame:
    """Compute the streak probability (``chance``) per ``question`` key from consecutively numbered chunks of ``chances``.

    The span size doubles on each iteration, and only unconverged keys are recomputed. Two iterations usually suffice;
    more are needed only when a span is not many times longer than the target streak.
    """
    output_schema = "piece long, entering array<double>, next_piece long, leaving array<double>, survival double"
    abs_diffs = "zip_with(leaving, entering, (handed, taken) -> abs(coalesce(handed, 0) - coalesce(taken, 0)))"
    exceeds_tolerance = f"survival * aggregate({abs_diffs}, 0D, (total, gap) -> total + gap) > {ROUNDING_TOLERANCE}"
    seeded_df = with_columns(pieces, entering="CAST(NULL AS ARRAY<DOUBLE>)")
    converged_dfs = []
    join_keys = ["question", "piece"]
    while True:
        seeded_df = with_columns(seeded_df, span=f"piece div {2 ** len(converged_dfs)}")
        spans = materialize(
            fold_groups(
                seeded_df,
                ["question", "span"],
                ["piece"],
                _evaluate_span,
                output_schema,
            )
        )
        final_states = spans.selectExpr(
            "question", "next_piece AS piece", "leaving", "survival"
        )
        boundaries = final_states.join(
            spans.filter("span > 0").select(*join_keys, "entering"), join_keys
        )
        unconverged_keys = materialize(
            boundaries.filter(exceeds_tolerance).select("question").distinct()
        )
        join = choose_join_by_count(unconverged_count := unconverged_keys.count())
        converged_dfs.append(
            join(
                spans.select("question", "survival"),
                unconverged_keys,
                "question",
                "left_anti",
            )
        )
        if not unconverged_count:
            streak_prob = greatest(1 - product("survival"), lit(0.0))
            return (
                union_by_name(*converged_dfs)
                .groupBy("question")
                .agg(streak_prob.alias("chance"))
            )
        initial_states = final_states.selectExpr(*join_keys, "leaving AS entering")
        seeded_df = join(pieces, unconverged_keys, "question", "left_semi").join(
            initial_states, join_keys, "left"
        )


def streak_chances(
    bets: DataFrame, by: Sequence[str], bets_per_piece: int = BETS_PER_CHUNK
) -> DataFrame:
    """Return the ``longest_streak`` and losing-streak probabilities for each group and ``basis``.

    Probabilities cover a streak at least as long as the longest observed, one of 5 or more, and one of over 10.
    Bets that are pending or lack valid odds or a valid probability neither extend nor break a streak. Groups of any
    size are distributed across tasks in chunks of ``bets_per_piece``.
    """
    valid_bets = bets.filter(
        "won IS NOT NULL AND runner_odds >= 1 AND win_probability BETWEEN 0 AND 1"
    )
    valid_bets = valid_bets.select(
        *BET_ORDER,
        "won",
        *named(group=f"struct({', '.join(by)})", **WIN_PROBABILITY_EXPRS),
    )
    indexed_bets = running_sums(
        valid_bets, ["group"], BET_ORDER, place="1L", wins="IF(won, 1L, 0L)"
    )
    streaks = indexed_bets.groupBy("group", "wins").agg(
        *named(bets="count(*)", losses="count_if(NOT won)")
    )
    group_stats = materialize(
        streaks.groupBy("group").agg(
            *named(bets="sum(bets)", longest_streak="max(losses)")
        )
    )

    ordered_probs_expr = (
        f"sort_array(collect_list(struct(place, {', '.join(WIN_PROBABILITY_EXPRS)})))"
    )
    pieces = indexed_bets.groupBy(
        "group", *named(piece=f"place div {bets_per_piece}")
    ).agg(*named(in_order=ordered_probs_expr))
    stack_args = ", ".join(
        f"'{basis}', in_order.{basis}" for basis in WIN_PROBABILITY_EXPRS
    )
    keyed_chunks = (
        lookup_join(pieces, group_stats, "group")
        .selectExpr(
            "*",
            f"explode(array_distinct(array({', '.join(STREAK_LENGTHS.values())}))) AS length",
        )
        .filter("length BETWEEN 1 AND bets")
        .selectExpr(
            "group",
            "piece",
            "length",
            f"stack({len(WIN_PROBABILITY_EXPRS)}, {stack_args}) AS (basis, chances)",
        )
        .selectExpr("struct(group, basis, length) AS question", "piece", "chances")
    )
    streak_probs = _compute_streak_probabilities(keyed_chunks).select(
        "question.*", "chance"
    )
    streak_probs = streak_probs.groupBy("group", "basis").agg(
        *named(found="map_from_entries(collect_list(struct(length, chance)))")
    )
    report_df = with_columns(
        group_stats, basis=explode(lit(list(WIN_PROBABILITY_EXPRS)))
    ).join(streak_probs, ["group", "basis"], "left")
    prob_exprs = {
        name: f"coalesce(found[{length}], IF({length} = 0, 1D, 0D))"
        for name, length in STREAK_LENGTHS.items()
    }
    return report_df.select(
        "group.*", "basis", "bets", "longest_streak", *named(**prob_exprs)
    )
