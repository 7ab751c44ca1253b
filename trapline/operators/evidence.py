"""Wald's sequential probability ratio test (SPRT) of a claimed edge against a break-even null hypothesis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trapline.functions.expressions import with_columns, named
from trapline.operators.risk import BET_ORDER
from trapline.operators.running import running_sums

# Log-likelihood ratio (LLR) decision threshold, equivalent to a likelihood ratio of about 20 to 1.
LLR_THRESHOLD = 3.0

# A bet's win probability under each alternative hypothesis: the model is correct, or bets return 10%.
HYPOTHESES = {"model": "probability", "ten_percent": "1.1D / odds"}


def _log_likelihood_ratio_expr(probability: str) -> str:
    """Return the SQL expression for a bet's LLR, cast to decimal so that sums do not depend on partitioning."""
    return f"CAST(ln(IF(won, ({probability}) * odds, (1 - {probability}) / (1 - 1 / odds))) AS DECIMAL(22,18))"


def _validate_llr_threshold(llr_threshold: float) -> None:
    if llr_threshold <= 0:
        raise ValueError(f"the decisive evidence must be positive, not {llr_threshold}")


def run_sprt_by_segment(
    bets: DataFrame,
    segment_by: Sequence[str],
    llr_threshold: float = LLR_THRESHOLD,
    blocks: int | None = None,
) -> DataFrame:
    """For each segment and hypothesis, find the first bet at which the cumulative LLR reaches either threshold.

    Only settled bets with a valid probability under both hypotheses are used. Later bets add to ``final_evidence`` but
    never change the ``verdict``. Running sums are computed in blocks, so no single task processes a whole segment.
    """
    _validate_llr_threshold(llr_threshold)
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in segment_by)
    valid_bets = bets.filter(
        "won IS NOT NULL AND runner_odds > 1.1 AND win_probability > 0 AND win_probability < 1"
    )
    by_segment = valid_bets.selectExpr(
        *BET_ORDER,
        "won",
        "CAST(runner_odds AS DOUBLE) AS odds",
        "CAST(win_probability AS DOUBLE) AS probability",
        f"stack({len(segment_by)}, {stack_args}) AS (segment_by, segment_value)",
    )
    segment_key = ["segment_by", "segment_value"]
    llr_exprs = {
        name: _log_likelihood_ratio_expr(expr) for name, expr in HYPOTHESES.items()
    }
    cumulative = running_sums(
        by_segment, segment_key, BET_ORDER, blocks, place="1L", **llr_exprs
    )
    outcomes = ", ".join(
        f"""struct('{hypothesis}' AS claim, max_by({hypothesis}, place) AS final,
            min(IF(abs({hypothesis}) >= {llr_threshold}, struct(place, bet_id, {hypothesis} AS evidence), NULL)) AS stop)"""
        for hypothesis in HYPOTHESES
    )
    results = cumulative.groupBy(*segment_key).agg(
        *named(bets="count(*)", outcomes=f"array({outcomes})")
    )
    return results.selectExpr("*", "inline(outcomes)").selectExpr(
        *segment_key,
        "claim",
        "bets",
        "IF(stop IS NULL, 'UNDECIDED', IF(stop.evidence > 0, 'CONFIRMED', 'REJECTED')) AS verdict",
        "stop.bet_id AS stop_bet_id",
        "stop.place AS stop_place",
        "CAST(stop.evidence AS DOUBLE) AS stop_evidence",
        "CAST(final AS DOUBLE) AS final_evidence",
    )


def run_sprt_by_race(
    bets: DataFrame,
    key: Sequence[str],
    llr_threshold: float = LLR_THRESHOLD,
    blocks: int | None = None,
) -> DataFrame:
    """Test each key's ``claimed_return`` (0.1 for 10%), allowing for multiple bets on the same race.

    Only one runner wins, so each race is treated as a single bet that any backed runner wins. Races are ordered by
    result time. Returns the final LLR as ``evidence``, and when it first reached the upper threshold (``confirmed_at``)
    and the lower one (``rejected_at``). Each error probability is at most ``exp(-llr_threshold)`` however long the test
    runs, so an edge that is confirmed and later decays can still be rejected.

    The claimed win probability is capped halfway between the implied probability and 1, so that a single loss cannot
    reject an extreme claim. Pending bets are excluded, as are races where the backed runners' implied probabilities
    sum to 1 or more.
    """
    _validate_llr_threshold(llr_threshold)
    order = ["result_checked_time", "market_id"]
    settled = bets.filter("won IS NOT NULL AND runner_odds > 1").groupBy(
        *key, "claimed_return", *order
    )
    races = settled.agg(
        *named(won="bool_or(won)", odds="round(1 / sum(1D / runner_odds), 12)")
    )
    valid_races = with_columns(
        races.filter("odds > 1"),
        chance="least((1 + claimed_return) / odds, (1 + 1 / odds) / 2)",
    )
    cumulative = running_sums(
        valid_races,
        key,
        order,
        blocks,
        place="1L",
        evidence=_log_likelihood_ratio_expr("chance"),
    )
    return cumulative.groupBy(*key).agg(
        *named(
            evidence="CAST(max_by(evidence, place) AS DOUBLE)",
            confirmed_at=f"min(IF(evidence >= {llr_threshold}, result_checked_time, NULL))",
            rejected_at=f"min(IF(evidence <= -{llr_threshold}, result_checked_time, NULL))",
        )
    )
