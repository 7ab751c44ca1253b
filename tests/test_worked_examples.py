"""Test jobs against hand-computed results on small synthetic tables that cover ties, boundary values and nulls."""

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.rows import (
    SESSION_ID,
    SIMPLE_MODELS,
    at,
    bet,
    exact,
    listing,
    log_file,
    make_prediction,
    race,
    snapshot,
)
from tests.support import data_folder, records
from trapline.cli import get_jobs


def make_placed_bet(
    number, market, stake, odds, won, minute, probability, strategy, venue
):
    context = dict(win_probability=exact(probability), strategy=strategy, venue=venue)
    return bet(f"b{number}", market, 1, stake, odds, won, minute, **context)


def scored(number, market, dog, odds, probability, won, **other):
    return make_prediction(
        number,
        market,
        dog,
        odds,
        probability,
        won=won,
        trap=dog,
        base_prob=exact(0.5),
        **other,
    )


BET_LOG_TABLES = dict(
    # The bankroll starts at 200 and moves to 250, 240, 225, 160 and 215.
    bets=[
        make_placed_bet(1, "m1", 10, 6, True, 1, 0.35, "MIDRANGE", "A"),
        make_placed_bet(3, "m3", 15, 6, False, 2, 0.5, "MIDRANGE", "A"),
        make_placed_bet(2, "m2", 10, 6, False, 2, 0.349999, "MIDRANGE", "A"),
        make_placed_bet(4, "m4", 5, 12, None, 3, 0.25, "LONGSHOT", "B"),
        make_placed_bet(5, "m4", 65, 6, False, 4, None, "MIDRANGE", None),
        make_placed_bet(6, "m4", 5, 12, True, 5, 0.25, "LONGSHOT", "B"),
    ],
    # m1's top pick needs a tie-break, m2's has null odds, m4 is pending, and m9 has no matching race or bet.
    predictions=[
        scored(1, "m1", 1, 10, 0.35, True),
        scored(2, "m1", 2, 4, 0.35, False),
        scored(3, "m2", 1, None, 0.9, False),
        scored(4, "m2", 2, 5, 0.4, True),
        scored(5, "m3", 1, 20, 0.25, False),
        scored(6, "m4", 1, 5, 0.3, None),
        scored(7, "m9", 1, 20.01, 0.5, True, venue=None, race_grade="D5"),
    ],
    races=[race("m1", winner_selection_id=1), race("m2"), race("m3"), race("m4")],
    tracks=[
        dict(
            track_id="T1",
            track_name="TESTFORD",
            runup_index=0.5,
            first_bend_tightness_index=0.6,
        )
    ],
    bet_log_files=[
        log_file(
            "1",
            [
                dict(bet_id="b1", stake=10),
                dict(bet_id="b6", status="ERROR"),
                dict(bet_id="b7", stake=1),
            ],
        ),
        log_file(
            "2",
            [
                dict(bet_id="b1", stake=10, won=True, profit=50.001),
                dict(bet_id="b2", stake=10, won=False, profit=-10),
                dict(bet_id="b3", stake=15),
                dict(bet_id="b4", stake=5.01),
            ],
        ),
    ],
)

NO_PRICES = (None, None, None)

FEED_TABLES = dict(
    model_trees=SIMPLE_MODELS,
    market_catalogue=[
        listing(1, "a", scanned=-16),
        listing(2, "a", scanned=-10),
        listing(3, "b", scanned=-10, start=7, market_name="Heat 1 A5 299m"),
        listing(4, "c", scanned=-10, start=-9.5, market_name=None, venue=None),
    ],
    # The first result arrives a minute before settlement, the second is a dead heat, and the third is a late amendment.
    market_books=[
        snapshot(1, "a", -3, (2.5, 3.0, 15.0)),
        snapshot(2, "a", -2, (2.5, 7.5, 15.0)),
        snapshot(3, "a", -0.5, (2.0, 2.0, 2.0)),
        snapshot(4, "a", 44, NO_PRICES, winners=[1]),
        snapshot(5, "a", 45, NO_PRICES, winners=[2, 3]),
        snapshot(6, "a", 60, NO_PRICES, winners=[3]),
    ],
    races=[race("a"), race("b", session_id="20250230_000000")],
    predictions=[
        make_prediction(1, "a", 2),
        make_prediction(2, "a", 3),
        make_prediction(3, "b", 1),
    ],
    bets=[
        bet("first", "a", 2, stake=2.5, odds=5.55),
        bet("second", "a", 3),
        bet("open", "b"),
    ],
)

OCTOBER_FIELDS = dict(race_time=datetime(2025, 10, 31, 23, 59))
TWO_MONTH_TABLES = dict(
    predictions=[
        scored(1, "1", 1, 6, 0.2, False, **OCTOBER_FIELDS),
        scored(2, "2", 1, 6, 0.3, True, **OCTOBER_FIELDS),
        scored(3, "3", 1, 6, 0.3, False, **OCTOBER_FIELDS),
        scored(4, "4", 1, 6, 0.25, True),
        scored(5, "5", 1, 6, 0.2, True),
    ]
)

# Losing streaks of 4, 5, 10, 11 and 20 bets, separated by single wins. The second streak contains a pending bet.
STREAK_OUTCOMES = "LLLLW" + "LL?LLLW" + "L" * 10 + "W" + "L" * 11 + "W" + "L" * 20
STREAK_TABLES = dict(
    bets=[
        bet(
            f"{n:02d}",
            stake=2,
            odds=2,
            won=dict(W=True, L=False).get(outcome),
            placed=n,
        )
        for n, outcome in enumerate(STREAK_OUTCOMES)
    ]
)

DATASETS = dict(
    logged=BET_LOG_TABLES,
    feeds=FEED_TABLES,
    two_months=TWO_MONTH_TABLES,
    streaks=STREAK_TABLES,
)


class Example(NamedTuple):
    """A test case with a job's expected rows after filtering by ``where`` and selecting ``columns``."""

    job: str
    tables: str
    columns: str
    rows: list[tuple]
    where: str = "true"
    options: dict = {}


EXAMPLES = [
    Example(
        "bankroll_drawdown",
        "logged",
        "bet_id bet_no running_profit drawdown bets_since_peak",
        [
            ("b1", 1, 50, 0, 0),
            ("b2", 2, 40, 10, 1),
            ("b3", 3, 25, 25, 2),
            ("b5", 4, -40, 90, 3),
            ("b6", 5, 15, 35, 4),
        ],
    ),
    Example(
        "bankroll_rules",
        "logged",
        "bets final_bankroll oversized_bets stop_bet_id bets_after_stop max_drawdown reevaluate_at",
        [(5, 215, 2, "b5", 1, 90, None)],
    ),
    Example(
        "bankroll_rules",
        "streaks",
        "final_bankroll stop_bet_id reevaluate_at",
        [(108, "26", 50)],
    ),
    Example(
        "losing_streaks",
        "streaks",
        "bets streaks longest_streak longest_start streaks_5_to_10 streaks_over_10 current_streak",
        [(54, 5, 20, at(35), 2, 2, 20)],
    ),
    Example(
        "losing_streaks",
        "logged",
        "strategy streaks longest_start",
        [("MIDRANGE", 1, at(2)), ("LONGSHOT", 0, None)],
    ),
    Example(
        "stake_sizing_replay",
        "logged",
        "cap_pct bets_taken staked final_bankroll stopped",
        [
            (1, 5, 10.25, 226.11, False),
            (2, 5, 21.07, 252.61, False),
            (5, 5, 48.4, 271.6, False),
        ],
    ),
    Example(
        "stake_sizing_replay",
        "streaks",
        "bets_taken bets_skipped final_bankroll",
        [(26, 28, 160)],
        "cap_pct = 5",
    ),
    Example(
        "threshold_curve",
        "logged",
        "threshold_pct bets profit",
        [
            (20, 4, 80),
            (25, 4, 80),
            (30, 3, 25),
            (35, 2, 35),
            (40, 1, -15),
            (45, 1, -15),
            (50, 1, -15),
        ],
    ),
    Example(
        "betting_performance",
        "logged",
        "venue num_bets total_staked win_rate_pct roi_pct",
        [("A", 3, 35, 33.33, 71.43), (None, 1, 65, 0, -100), ("B", 1, 5, 100, 1100)],
    ),
    Example(
        "venue_ranking",
        "logged",
        "venue roi_pct roi_rank",
        [("B", 1100, 1), ("A", 71.4, 2), (None, -100, 3)],
    ),
    Example(
        "strategy_search_from_bets",
        "logged",
        "venue threshold_pct profit",
        [("A", n, 25) for n in (20, 25, 30)],
    ),
    Example(
        "strategy_leaderboard",
        "logged",
        "place venue threshold_pct viable_strategies",
        [(1, "A", 20, 3)],
    ),
    Example(
        "strategy_risk_return",
        "logged",
        "strategy win_rate roi_pct sharpe",
        [("MIDRANGE", 0.25, -40, 1 / 6), ("LONGSHOT", 1, 1100, None)],
    ),
    Example(
        "strategy_report",
        "logged",
        "bets profit",
        [(5, 15)],
        "section = 'overview' AND subject = 'all bets'",
    ),
    Example(
        "session_totals_over_time",
        "logged",
        "report_time races_logged bets_placed wins losses pending total_staked profit",
        [
            (at(0), 4, 0, 0, 0, 0, 0, 0),
            (at(15), 4, 6, 0, 0, 6, 110, 0),
            (at(60), 4, 6, 2, 3, 1, 110, 15),
        ],
    ),
    Example(
        "stream_running_totals",
        "logged",
        "bets wins losses pending total_staked profit",
        [(6, 2, 3, 1, 110, 15)],
    ),
    Example(
        "sample_sufficiency",
        "logged",
        "scope_name venue settled_races settled_bets can_report",
        [
            ("segment", "Testford", 1, 5, False),
            ("venue", "Testford", 1, 5, False),
            ("all", None, 1, 5, False),
        ],
    ),
    Example(
        "collection_check",
        "logged",
        "table_name row_count markets settled_rows rows_without_race",
        [("races", 4, 4, 1, 0), ("predictions", 7, 5, 6, 1), ("bets", 6, 4, 5, 0)],
    ),
    Example(
        "backtest_rule_variants",
        "logged",
        "variant strategy bets pending staked roi_pct",
        [
            ("standard", "MIDRANGE", 1, 0, 10, 900),
            ("standard", "LONGSHOT", 1, 0, 5, -100),
            ("more_volume", "MIDRANGE", 2, 1, 10, 900),
            ("more_volume", "LONGSHOT", 1, 0, 5, -100),
            ("safer_longshot", "MIDRANGE", 1, 0, 10, 900),
            ("safer_longshot", "LONGSHOT", 0, 0, 0, None),
            ("conservative", "MIDRANGE", 0, 0, 0, None),
            ("conservative", "LONGSHOT", 1, 0, 5, -100),
        ],
    ),
    Example(
        "backtest_any_runner",
        "logged",
        "bet_mode race_grade bets races profit",
        [
            ("ANY", "A6", 3, 2, 120),
            ("TOP", "A6", 1, 1, 90),
            ("ANY", "D5", 1, 1, 190.1),
            ("TOP", "D5", 1, 1, 190.1),
        ],
        "threshold_pct = 35",
    ),
    Example("backtest_hunches", "logged", "bets profit", [(1, 190.1), (0, 0), (0, 0)]),
    Example(
        "missed_opportunities",
        "logged",
        "venue pass_reason races profit",
        [(None, "ODDS_TOO_HIGH", 1, 190.1)],
    ),
    Example(
        "top_share_by_predicted_profit",
        "logged",
        "market_id predicted_profit profit_rank",
        [("m1", 25, 1)],
    ),
    Example(
        "approx_top_share",
        "logged",
        "candidates cutoff selected wins profit",
        [(4, 25, 1, 1, 90)],
    ),
    Example(
        "best_threshold_per_segment",
        "logged",
        "race_grade threshold_pct bets profit eligible_thresholds",
        [("A6", 26, 3, 120, 16)],
        options=dict(min_bets=2),
    ),
    Example(
        "odds_range_search",
        "logged",
        "min_odds max_odds bets profit",
        [(10, 20, 2, 80), (10, 21, 3, 270.1), (11, 21, 2, 180.1), (20, 21, 2, 180.1)],
        "threshold_pct = 25 AND min_odds IN (10, 11, 20) AND max_odds IN (19, 20, 21)",
        dict(min_bets=2),
    ),
    Example(
        "context_grid_search",
        "logged",
        "variable_b value_b bets profit",
        [
            ("trap", "2", 2, 30),
            ("is_weekend", "false", 3, 120),
            ("odds_rank", "1", 2, 30),
        ],
        "threshold_pct = 35 AND variable_a = 'venue' AND variable_b IN ('distance', 'trap', 'is_weekend', 'odds_rank')",
        dict(min_bets=2),
    ),
    Example(
        "walk_forward_thresholds",
        "two_months",
        "month_start threshold_pct train_bets train_profit test_bets test_profit",
        [(date(2025, 11, 1), 25, 2, 40, 1, 50)],
        options=dict(min_bets=2),
    ),
    Example(
        "calibration_table",
        "logged",
        "score_name bucket_no runners verdict",
        [
            ("base", 10, 6, "EVEN"),
            ("calibrated", 5, 1, "OVERCONFIDENT"),
            ("calibrated", 7, 2, "UNDERCONFIDENT"),
        ],
        "score_name = 'base' OR bucket_no < 8",
    ),
    Example(
        "calibration_scores",
        "logged",
        "score_name runners brier ece auc",
        [
            ("base", 5, 0.25, 0.1, 0.5),
            ("calibrated", 5, 0.2435, 0.33, 5.5 / 6),
            (
                "market",
                5,
                (1.515 + (1 - 1 / 20.01) ** 2) / 5,
                (3 - 1 / 20.01) / 5,
                2 / 6,
            ),
        ],
    ),
    Example(
        "score_ranges",
        "logged",
        "calibrated_min calibrated_max calibrated_sum",
        [(0.4, 0.9, 1.3)],
        "market_id = 'm2'",
    ),
    Example(
        "latest_predictions",
        "logged",
        "recency prediction_id",
        [(n, 8 - n) for n in range(1, 8)],
    ),
    Example(
        "predictions_with_results",
        "logged",
        "market_id would_have_won result_known",
        [("m1", True, True), ("m2", False, False), ("m9", False, False)],
        "won",
    ),
    Example(
        "market_implied_baseline",
        "logged",
        "baseline_prob",
        [(2 / 7,), (5 / 7,), (None,), (1,)],
        "market_id < 'm3'",
    ),
    Example(
        "optimizer_features",
        "logged",
        "favorite_prob rank_by_prob rank_discrepancy predicted_profit is_favorite",
        [
            (0.35, 1, 1, 25, False),
            (0.35, 1, 0, None, True),
            (0.4, 1, None, None, False),
            (0.4, 2, -1, 10, True),
        ],
        "market_id < 'm3'",
    ),
    Example(
        "grid_search_data",
        "logged",
        "bet_id predicted_profit longshot",
        [("b4", 5, False), ("b5", 5, False), ("b6", 5, False), (None, None, True)],
        "market_id >= 'm4'",
    ),
    Example(
        "venue_grade_profit",
        "logged",
        "bets pending win_rate profit",
        [(6, 3, 1 / 6, -10)],
        options=dict(min_bets=6),
    ),
    Example(
        "odds_band_profit",
        "logged",
        "odds_band bets profit profit_rank",
        [("MID_RANGE", 4, 15, 1), (None, 1, -10, 2), ("LONGSHOT", 1, -15, 3)],
        options=dict(min_bets=1),
    ),
    Example(
        "confident_segments",
        "logged",
        "race_grade sample_size pending win_rate avg_odds win_rate_rank",
        [("D5", 1, 0, 1, 20.01, 1), ("A6", 5, 1, 0.4, 6, 2)],
        options=dict(min_runners=1),
    ),
    Example(
        "venue_win_rate",
        "logged",
        "venue runners_bet win_rate",
        [("Testford", 4, 0.25)],
    ),
    Example(
        "trap_bias_by_track",
        "logged",
        "bend runup trap runners wins expected_wins",
        [("tight", "long", 1, 2, 1, 0.15), ("tight", "long", 2, 2, 1, 0.45)],
    ),
    Example(
        "reconcile_bet_logs",
        "logged",
        "bet_id finding",
        [
            ("b2", "LOST_WITHOUT_WINNER"),
            ("b3", "RESULT_DIFFERS"),
            ("b4", "AMOUNT_DIFFERS"),
            ("b5", "ONLY_IN_TABLE"),
            ("b6", "ONLY_IN_TABLE"),
            ("b7", "ONLY_IN_LOG"),
        ],
    ),
    Example(
        "merge_session_logs",
        "logged",
        "bet_id profit versions",
        [("b1", 50, 2)],
        "bet_id IN ('b1', 'b6')",
    ),
    Example(
        "register_sessions",
        "feeds",
        "session_id started_at",
        [(SESSION_ID, at(-450)), ("20250230_000000", None)],
    ),
    Example(
        "schedule_markets",
        "feeds",
        "delay_seconds schedule_class process_at",
        [
            (900, "SCHEDULED", at(-1)),
            (540, "SCHEDULED", at(-1)),
            (960, "DEFER", None),
            (-30, "IMMEDIATE", at(-10)),
        ],
    ),
    Example(
        "scan_summary",
        "feeds",
        "scan_ts found newly_scheduled already_scheduled processed_now deferred",
        [(at(-16), 1, 1, 0, 0, 0), (at(-10), 3, 2, 1, 1, 1)],
    ),
    Example(
        "stream_market_schedule",
        "feeds",
        "listing_id schedule_class",
        [(2, "SCHEDULED"), (4, "IMMEDIATE")],
    ),
    Example(
        "race_headers",
        "feeds",
        "venue distance distance_class status",
        [
            ("Testford", 480, "standard", "OPEN"),
            ("Testford", 299, "sprint", "UNKNOWN"),
            ("Unknown", 450, "standard", "UNKNOWN"),
        ],
    ),
    Example(
        "race_grades",
        "feeds",
        "race_grade grade_source",
        [("A6", "market"), ("Heat", "market"), ("Unknown", "none")],
    ),
    Example(
        "feed_backtest_by_target",
        "feeds",
        "target_minutes strategy wins profit",
        [(1, "MIDRANGE", 1, 65), (2, "MIDRANGE", 1, 65), (3, "LONGSHOT", 0, -5)],
        "bets > 0",
    ),
    Example(
        "market_winners",
        "feeds",
        "winner_selection_id result_ts winners amended",
        [(3, at(60), 1, True)],
    ),
    Example(
        "settle_predictions",
        "feeds",
        "selection_id won",
        [(2, True), (3, False), (1, None)],
    ),
    *(
        Example(
            job,
            "feeds",
            "bet_id payout profit",
            [("first", 13.88, 11.38), ("second", 0, -10), ("open", None, None)],
        )
        for job in ("settle_bets", "stream_settle_bets")
    ),
    Example(
        "stream_cutoff_prices",
        "feeds",
        "snapshot_id ltp",
        [(2, 2.5), (2, 7.5), (2, 15)],
    ),
    Example(
        "stream_price_bars",
        "feeds",
        "bar_start ticks open_price close_price low_price high_price",
        [(at(-15), 3, 3, 2, 2, 7.5)],
        "selection_id = 2",
    ),
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        name: data_folder(tmp_path_factory.mktemp(name), **tables)
        for name, tables in DATASETS.items()
    }


def normalize_rows(rows) -> list[tuple]:
    def normalize_value(value):
        return (
            round(float(value), 9) + 0.0
            if type(value) in (int, float, Decimal)
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: f"{example.job}-{example.tables}"
)
def test_job_returns_expected_rows(spark, together, folders, example):
    @together
    def check(example: Example):
        result_df = get_jobs()[example.job](
            spark, folders[example.tables], **example.options
        )
        actual_rows = records(
            result_df.filter(example.where).select(*example.columns.split())
        )
        assert normalize_rows(map(dict.values, actual_rows)) == normalize_rows(
            example.rows
        )
