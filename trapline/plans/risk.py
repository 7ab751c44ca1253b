"""Risk analysis: drawdown, bankroll rules, losing streaks, stake sizing and statistical significance of returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trapline.config import MIN_BETS_TO_REPORT, Bankroll
from trapline.models.race_model import apply_race_model
from trapline.operators import risk
from trapline.operators.allocation import growth_optimal_stakes
from trapline.operators.bootstrap import RESAMPLES, bootstrap_roi_intervals
from trapline.operators.evidence import LLR_THRESHOLD, run_sprt_by_segment
from trapline.operators.fields import Field
from trapline.operators.staking import replay_stakes
from trapline.operators.streak_chances import streak_chances
from trapline.plans.form import load_race_weights
from trapline.sources.schemas import BETS, PREDICTIONS
from trapline.sources.store import Store, read_table


def bankroll_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's cumulative profit, running peak and drawdown after each bet, across all sessions."""
    return risk.compute_drawdown(read_table(spark, data_dir, BETS))


def bankroll_rules(
    spark: SparkSession, data_dir: str, *, bankroll: Bankroll = Bankroll()
) -> DataFrame:
    """Check each session against the stake limit, stop-loss and re-evaluation rules."""
    return risk.check_bankroll(read_table(spark, data_dir, BETS), bankroll)


def losing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute losing streak statistics per session and strategy."""
    return risk.streaks(read_table(spark, data_dir, BETS), ["session_id", "strategy"])


def losing_streak_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-implied and model probability of the longest losing streak per session and strategy.

    A streak that is plausible under the market odds but highly unlikely under the model indicates model error rather
    than variance.
    """
    return streak_chances(read_table(spark, data_dir, BETS), ["session_id", "strategy"])


def sequential_edge_test(
    spark: SparkSession,
    data_dir: str,
    *,
    segment_by: Sequence[str] = ("strategy", "venue", "race_grade"),
    llr_threshold: float = LLR_THRESHOLD,
) -> DataFrame:
    """Run a sequential probability ratio test (SPRT) on the claimed edge of each strategy, venue and grade.

    Reports the bet at which the edge was confirmed or rejected. The test remains valid when checked after every bet.
    At the default log-likelihood ratio threshold, the false positive rate (confirming a break-even segment) and the
    false negative rate (rejecting a true edge) are both below 5%.
    """
    return run_sprt_by_segment(
        read_table(spark, data_dir, BETS), segment_by, llr_threshold
    )


def allocate_race_stakes(
    spark: SparkSession,
    data_dir: str,
    *,
    bankroll: Bankroll = Bankroll(),
    models_dir: str | None = None,
) -> DataFrame:
    """Allocate stakes across each race's runners to maximise expected log growth, subject to the per-race limit.

    Win probabilities come from the race model saved in ``models_dir`` if given, otherwise from the logged predictions.
    """
    runners = read_table(spark, data_dir, PREDICTIONS)
    field = Field.checked(runners)
    if models_dir:
        runners = PREDICTIONS.conform(
            apply_race_model(
                runners, field, load_race_weights(Store(spark, models_dir))
            )
        )
    runners = runners.select(*PREDICTIONS.key, "runner_odds", "calibrated_prob")
    return growth_optimal_stakes(runners, field, bankroll).drop("calibrated_prob")


def stake_sizing_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    cap_pcts: Sequence[int] = (1, 2, 5),
    bankroll: Bankroll = Bankroll(),
) -> DataFrame:
    """Replay each session with stakes capped at a percentage of its current bankroll and the stop-loss enforced."""
    return replay_stakes(read_table(spark, data_dir, BETS), cap_pcts, bankroll)


def roi_bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    segment_by: Sequence[str] = ("strategy", "venue", "race_grade"),
    min_bets: int = MIN_BETS_TO_REPORT,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for ROI per strategy, venue and grade, to distinguish an edge from noise."""
    return bootstrap_roi_intervals(
        read_table(spark, data_dir, BETS), segment_by, min_bets, resamples, seed
    )
