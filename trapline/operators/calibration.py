"""Calibration metrics that compare predicted win probabilities with observed win rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from trapline.config import MIN_BETS_TO_REPORT
from trapline.functions.expressions import with_columns, named

NUM_BUCKETS = 20

# Maps each reported score name to its logged probability column.
MODEL_SCORES = {"base": "base_prob", "calibrated": "calibrated_prob"}

# Probabilities are clipped to [epsilon, 1 - epsilon] when computing log loss.
LOG_LOSS_EPSILON = 1e-6


def _bucket_expr(decimal_probability: str) -> str:
    return f"least(CAST(floor({decimal_probability} * {NUM_BUCKETS}) AS INT), {NUM_BUCKETS - 1})"


def _clip_probability_expr(probability: str) -> str:
    return f"least(greatest(CAST({probability} AS DOUBLE), {LOG_LOSS_EPSILON}), 1 - {LOG_LOSS_EPSILON})"


def log_loss(probability: str) -> str:
    """Return a SQL aggregate expression for the mean log loss of settled runners, ignoring null probabilities."""
    clipped = _clip_probability_expr(probability)
    return (
        f"-avg(IF({probability} IS NULL, NULL, ln(IF(won, {clipped}, 1 - {clipped}))))"
    )


def _unpivot_scores(runners: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Unpivot to one row per settled runner and non-null score, with ``score_name``, probability ``p`` and ``won``."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in scores.items())
    settled = runners.filter("won IS NOT NULL")
    return settled.selectExpr(
        "won", f"stack({len(scores)}, {stack_args}) AS (score_name, p)"
    ).filter("p IS NOT NULL")


def compute_reliability_curve(
    runners: DataFrame, scores: Mapping[str, str] = MODEL_SCORES
) -> DataFrame:
    """Compare mean predicted probability with win rate per probability bucket, for each decimal-typed score."""
    return (
        _unpivot_scores(runners, scores)
        .groupBy("score_name", *named(bucket_no=_bucket_expr("p")))
        .agg(
            *named(
                runners="count(*)",
                wins="count_if(won)",
                mean_prob="CAST(sum(p) AS DOUBLE) / count(*)",
                win_rate="count_if(won) / count(*)",
                verdict="""CASE WHEN sum(p) > count_if(won) THEN 'OVERCONFIDENT'
                                WHEN sum(p) < count_if(won) THEN 'UNDERCONFIDENT' ELSE 'EVEN' END""",
            )
        )
    )


def compute_score_metrics(runners: DataFrame, scores: Mapping[str, str]) -> DataFrame:
    """Compute the Brier score, log loss, expected calibration error and exact AUC of each score.

    Runners are pre-aggregated by probability. Stored probabilities have six decimal places and odds have two,
    which bounds the cardinality. AUC needs the number of losers ranked below each winner. This is computed
    with cumulative sums, first within each bucket and then across buckets, to avoid a pairwise join.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    as_doubles = {name: f"CAST({expr} AS DOUBLE)" for name, expr in scores.items()}
    counts = with_columns(
        _unpivot_scores(runners, as_doubles)
        .groupBy("score_name", "p")
        .agg(*named(runners="count(*)", wins="count_if(won)")),
        # Cast back to decimal so floating-point error cannot move a boundary value into the wrong bucket.
        bucket_no=_bucket_expr("CAST(p AS DECIMAL(15,14))"),
        held=_clip_probability_expr("p"),
        losers="CAST(runners - wins AS DOUBLE)",
    )
    lower_losers_in_bucket = f"coalesce(sum(losers) OVER (PARTITION BY score_name, bucket_no ORDER BY p {preceding_frame}), 0)"
    buckets = (
        with_columns(counts, outranked=f"{lower_losers_in_bucket} + losers / 2")
        .groupBy("score_name", "bucket_no")
        .agg(
            *named(
                runners="sum(runners)",
                wins="sum(wins)",
                losers="sum(losers)",
                expected="sum(p * runners)",
                squared_error="sum(wins * pow(1 - p, 2) + losers * pow(p, 2))",
                surprise="-sum(wins * ln(held) + losers * ln(1 - held))",
                outranked="sum(wins * outranked)",
            )
        )
    )
    losers_in_lower_buckets = f"coalesce(sum(losers) OVER (PARTITION BY score_name ORDER BY bucket_no {preceding_frame}), 0)"
    return (
        with_columns(buckets, outranked=f"outranked + wins * {losers_in_lower_buckets}")
        .groupBy("score_name")
        .agg(
            *named(
                runners="sum(runners)",
                brier="sum(squared_error) / sum(runners)",
                log_loss="sum(surprise) / sum(runners)",
                ece="sum(abs(expected - wins)) / sum(runners)",
                auc="try_divide(sum(outranked), sum(wins) * sum(losers))",
            )
        )
    )


def compute_sliding_calibration(
    predictions: DataFrame, min_probability: float, days: int
) -> DataFrame:
    """Compare expected and actual wins per venue, over sliding windows that start every midnight.

    Only runners at or above ``min_probability`` are included. Supports both batch and streaming DataFrames.
    """
    windows = (
        predictions.filter(f"won IS NOT NULL AND calibrated_prob >= {min_probability}")
        .groupBy(window("race_time", f"{days} days", "1 day"), "venue")
        .agg(
            *named(
                runners="count(*)",
                wins="count_if(won)",
                expected_wins="CAST(sum(calibrated_prob) AS DECIMAL(18,6))",
                brier="avg(pow(calibrated_prob - IF(won, 1, 0), 2))",
            )
        )
    )
    return with_columns(
        windows,
        window_start="window.start",
        overconfident=f"runners >= {MIN_BETS_TO_REPORT} AND expected_wins > wins",
    ).drop("window")
