import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, load, records, run_sql
from trapline.operators.bootstrap import bootstrap_roi_intervals
from trapline.operators.coverage import QUANTILES, estimate_distinct_coverage
from trapline.plans import monitoring, monitoring_sql
from trapline.plans.risk import roi_bootstrap_intervals
from trapline.sources.schemas import BETS
from trapline.sources.store import read_table

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["medium_dir", "odd_dir", "empty_dir"]
)


@parametrize_data_dirs
def test_coverage_is_exact_below_sketch_capacity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, monitoring_sql.EXACT_DISTINCT_COVERAGE)
    assert_same_rows(monitoring.approx_distinct_coverage(spark, data_dir), expected)


def test_saturated_sketches_are_accurate_and_invariant_to_duplicates_and_order(spark):
    books_df = spark.range(150_000).selectExpr(
        "CAST(id AS STRING) AS market_id",
        "TIMESTAMP_NTZ '2025-01-31 12:00:00' + INTERVAL 1 DAY * (id % 2) AS snapshot_ts",
        "array(struct(id div 2 AS selection_id)) AS runners",
    )
    estimates = estimate_distinct_coverage(books_df).drop("landed_rows").toArrow()
    for row in records(estimates):
        assert row["markets"] == approx(
            150_000 if row["grain"] == "all" else 75_000, rel=0.03
        )
        assert row["dogs"] == approx(75_000, rel=0.03)
    assert_same_rows(
        estimate_distinct_coverage(
            books_df.union(books_df.limit(60_000)).repartition(3)
        ).drop("landed_rows"),
        estimates,
    )


@parametrize_data_dirs
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    estimates = records(
        monitoring.approx_price_quantiles(spark, data_dir), "venue", "lead_class"
    )
    groups = records(
        run_sql(data_dir, monitoring_sql.SORTED_PRICES_BY_LEAD), "venue", "lead_class"
    )
    for estimate, group in zip(estimates, groups, strict=True):
        prices = group["prices"]
        assert [estimate[name] for name in group] == [
            group["venue"],
            group["lead_class"],
            len(prices),
        ]
        for name, level in QUANTILES.items():
            assert estimate[name] in prices
            assert (
                bisect_left(prices, estimate[name]) <= (level + 0.002) * len(prices) + 1
            )
            assert (
                bisect_right(prices, estimate[name])
                >= (level - 0.002) * len(prices) - 1
            )


@parametrize_data_dirs
def test_roi_intervals_match_per_segment_bootstrap(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bets = [
        b
        for b in load(data_dir, "bets").to_pylist()
        if None not in (b["won"], b["profit"]) and b["stake"] > 0
    ]
    segments = {
        (col, b[col]): [other for other in bets if other[col] == b[col]]
        for col in ("strategy", "venue", "race_grade")
        for b in bets
    }
    intervals = {
        (row["segment_by"], row["segment_value"]): row
        for row in records(roi_bootstrap_intervals(spark, data_dir))
    }
    assert intervals.keys() == {
        segment for segment, segment_bets in segments.items() if len(segment_bets) >= 20
    }
    for segment, actual in intervals.items():
        stake, profit, won = np.array(
            [[b["stake"], b["profit"], b["won"]] for b in segments[segment]], float
        ).T
        roi = profit.sum() / stake.sum()
        assert (actual["bets"], actual["wins"], actual["roi_pct"]) == (
            len(stake),
            won.sum(),
            approx(100 * roi),
        )
        assert actual["roi_low"] <= actual["roi_high"] and actual["has_edge"] == (
            actual["roi_low"] > 0
        )
        if len(stake) >= 100:
            sample_indices = np.random.default_rng(0).integers(
                len(stake), size=(10_000, len(stake))
            )
            expected_bounds = np.percentile(
                100 * profit[sample_indices].sum(1) / stake[sample_indices].sum(1),
                [2.5, 97.5],
            )
            std_error = (
                100 * math.sqrt(((profit - roi * stake) ** 2).sum()) / stake.sum()
            )
            assert [actual["roi_low"], actual["roi_high"]] == approx(
                expected_bounds, abs=0.4 * std_error
            )


def test_roi_intervals_are_independent_of_row_order(spark, odd_dir):
    bets_df = read_table(spark, odd_dir, BETS)
    original, reordered = (
        records(bootstrap_roi_intervals(df, ["strategy"], 20), "segment_value")
        for df in (
            bets_df,
            bets_df.repartition(5, "stake").sortWithinPartitions("profit"),
        )
    )
    assert original == reordered
