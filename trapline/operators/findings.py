"""Build the findings of a strategy report and compare them with the previous analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr, lit

from trapline.config import MIN_BETS_TO_REPORT, THRESHOLDS_PCT, MIN_VIABLE_BETS
from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.money import TOTAL_TYPE, percent
from trapline.operators import search
from trapline.operators.calibration import compute_reliability_curve
from trapline.operators.rows import earliest_per_key, union_by_name, top
from trapline.operators.search import SEGMENT_COLUMNS, STRONG_ROI_PCT
from trapline.sources.schemas import TIME, Table

FINDINGS = Table(
    "strategy_findings",
    ("section", "place"),
    dict(
        section="string",
        place="int",
        subject="string",
        threshold_pct="int",
        bets="bigint",
        wins="bigint",
        profit=TOTAL_TYPE,
        roi_pct="double",
        previous_bets="bigint",
        previous_roi_pct="double",
        roi_since_pct="double",
        remark="string",
        as_of=TIME,
    ),
)

EXCEPTIONAL_ROI_PCT = 400

# A calibration gap is reported if it exceeds this many standard errors.
SIGNIFICANCE_Z_SCORE = 2

DIMENSIONS = ("strategy", *SEGMENT_COLUMNS)

SUBJECT_EXPR = "coalesce(nullif(concat_ws(', ', strategy, venue, race_grade, field_size || ' runners'), ''), 'all bets')"


def compare_segments(wagers: DataFrame, previous_as_of: datetime) -> DataFrame:
    """Aggregate each strategy and segment per threshold: to date, as of the previous analysis, and since then.

    Threshold 0 covers all bets in a segment.
    """
    thresholds = (0, *THRESHOLDS_PCT)
    flagged = with_columns(wagers, earlier=col("placed_time") <= moment(previous_as_of))
    cells = search.tally(flagged, [*DIMENSIONS, "earlier"], thresholds)
    snapshots = with_columns(
        cells, current="explode(IF(earlier, array(true, false), array(true)))"
    )
    dimensions = ["current", *DIMENSIONS]
    grouping_sets = [
        ("current", *subset)
        for subset in [
            ("strategy",),
            *search.dimension_subsets(SEGMENT_COLUMNS, [0, 1, 2]),
        ]
    ]
    totals = search.drop_null_segments(
        search.aggregate_segments(snapshots, dimensions, thresholds, grouping_sets),
        dimensions,
    )
    metrics = "struct(bets, wins, staked, profit, roi_pct)"
    pivoted = totals.groupBy(*DIMENSIONS, "threshold_pct").agg(
        *named(
            now=f"max(IF(current, {metrics}, NULL))",
            before=f"max(IF(current, NULL, {metrics}))",
        )
    )
    return pivoted.select(
        *DIMENSIONS,
        "threshold_pct",
        "now.*",
        *named(
            subject=SUBJECT_EXPR,
            previous_bets="coalesce(before.bets, 0)",
            previous_roi_pct="before.roi_pct",
            roi_since_pct=percent(
                "now.profit - coalesce(before.profit, 0)",
                "now.staked - coalesce(before.staked, 0)",
            ),
        ),
    )


def _build_section(
    name: str, df: DataFrame, order: list[Column], top_n: int, remark: str = "NULL"
) -> DataFrame:
    ranked = top(df, top_n, [*order, asc("subject")], "place")
    return FINDINGS.conform(with_columns(ranked, section=lit(name), remark=remark))


def build_segment_findings(segments: DataFrame, top_n: int) -> DataFrame:
    """Build the report sections for overall results, top venues, thresholds, and current and previous leaders."""
    is_segment = f"coalesce({', '.join(f'CAST({name} AS STRING)' for name in SEGMENT_COLUMNS)}) IS NOT NULL"
    candidates = segments.filter(f"{is_segment} AND threshold_pct > 0")
    totals = segments.filter("threshold_pct = 0")
    viable = candidates.filter(f"bets >= {MIN_VIABLE_BETS} AND roi_pct > 0")
    leaders = earliest_per_key(viable, SEGMENT_COLUMNS, ["-roi_pct", "threshold_pct"])
    previously_viable = candidates.filter(
        f"previous_bets >= {MIN_VIABLE_BETS} AND previous_roi_pct > 0"
    )
    former_leaders = earliest_per_key(
        previously_viable, SEGMENT_COLUMNS, ["-previous_roi_pct", "threshold_pct"]
    )
    has_min_bets_per_period = (
        f"least(previous_bets, bets - previous_bets) >= {MIN_BETS_TO_REPORT}"
    )
    confirmed = former_leaders.filter(
        f"{has_min_bets_per_period} AND roi_since_pct > 0"
    )
    venues = totals.filter(
        f"venue IS NOT NULL AND race_grade IS NULL AND field_size IS NULL AND bets >= {MIN_VIABLE_BETS}"
    )
    counts = viable.selectExpr(
        "'all strategies' AS subject",
        f"""format_string('%d viable, %d above {STRONG_ROI_PCT}%%, %d at {EXCEPTIONAL_ROI_PCT}%% or more', count(*),
            count_if(roi_pct > {STRONG_ROI_PCT}), count_if(roi_pct >= {EXCEPTIONAL_ROI_PCT})) AS tally""",
    )

    roi_order = [desc("roi_pct"), desc("bets")]
    sample_warning = f"IF(bets < {MIN_BETS_TO_REPORT}, 'too few bets to rely on', NULL)"
    trend_remark = "CASE WHEN roi_since_pct > 0 THEN 'held up' WHEN roi_since_pct <= 0 THEN 'faded' ELSE 'no bets since' END"
    threshold_curve = segments.filter(
        f"strategy IS NULL AND NOT {is_segment} AND threshold_pct > 0"
    )
    return union_by_name(
        _build_section(
            "overview",
            totals.filter(f"NOT {is_segment}"),
            [desc("bets"), asc("strategy")],
            top_n,
            sample_warning,
        ),
        _build_section(
            "venues",
            venues,
            [expr(f"bets < {MIN_BETS_TO_REPORT}"), *roi_order],
            top_n,
            sample_warning,
        ),
        _build_section(
            "thresholds",
            threshold_curve,
            [asc("threshold_pct")],
            len(THRESHOLDS_PCT),
            sample_warning,
        ),
        _build_section("search", counts, [], 1, "tally"),
        _build_section(
            "exceptional",
            leaders.filter(f"roi_pct >= {EXCEPTIONAL_ROI_PCT}"),
            roi_order,
            top_n,
            sample_warning,
        ),
        _build_section(
            "leaders", leaders.filter(f"bets >= {MIN_BETS_TO_REPORT}"), roi_order, top_n
        ),
        _build_section(
            "former_leaders",
            former_leaders,
            [desc("previous_roi_pct")],
            top_n,
            trend_remark,
        ),
        _build_section("confirmed", confirmed, [desc("roi_since_pct")], top_n),
    )


def build_calibration_findings(predictions: DataFrame, top_n: int) -> DataFrame:
    """Report the probability buckets whose win rate differs significantly from the predicted probability."""
    buckets = with_columns(
        compute_reliability_curve(
            predictions, {"calibrated": "calibrated_prob"}
        ).filter(f"runners >= {MIN_BETS_TO_REPORT}"),
        subject="format_string('runners rated near %.0f%%', 100 * mean_prob)",
        gap="try_divide(abs(win_rate - mean_prob), sqrt(mean_prob * (1 - mean_prob) / runners))",
    ).drop("wins")
    remark = (
        "format_string('%s: %.1f%% of %d won', lower(verdict), 100 * win_rate, runners)"
    )
    return _build_section(
        "calibration",
        buckets.filter(f"gap > {SIGNIFICANCE_Z_SCORE}"),
        [desc("gap")],
        top_n,
        remark,
    )
