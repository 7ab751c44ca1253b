"""Bet published strategies within bankroll limits, and suspend those that become unprofitable."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trapline.config import BETTING_START, MIN_BETS_TO_REEVALUATE, Bankroll
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import TOTAL_TYPE, percent, total
from trapline.operators import processing
from trapline.operators.bankroll import (
    get_session_positions,
    apply_bankroll_limits,
    with_kelly_portions,
)
from trapline.operators.evidence import run_sprt_by_race
from trapline.operators.joins import lookup_join
from trapline.operators.rows import union_by_name
from trapline.operators.segments import (
    select_matching_runners,
    match_strategies,
    select_best_strategy_per_runner,
)
from trapline.operators.settlement import compute_bet_payouts, race_results
from trapline.operators.strategy import build_dry_run_bets
from trapline.plans.rescoring import assemble_races_since, load_or_publish_system
from trapline.session import materialize
from trapline.sources.recording import Recording
from trapline.sources.rules import CONFIRMED_STRATEGIES, SUSPENDED_STRATEGIES
from trapline.sources.schemas import MARKET_BOOKS, ODDS, PREDICTIONS, TIME, Table
from trapline.sources.store import Store, read_table, replace, upsert

log = logging.getLogger(__name__)

SKIPPED_CANDIDATES = Table(
    "skipped_candidates",
    PREDICTIONS.key,
    dict(
        market_id="string",
        selection_id="bigint",
        session_id="string",
        cutoff=TIME,
        bankroll=TOTAL_TYPE,
        reason="string",
    ),
    ranged_by="market_id",
)

SESSION_BANKROLLS = Table(
    "session_bankrolls",
    ("session_id",),
    dict(
        session_id="string",
        bets="bigint",
        final_bankroll=TOTAL_TYPE,
        open_stakes=TOTAL_TYPE,
        stopped_at=TIME,
    ),
)

RESULT_COLUMNS = ("runner_odds", "stake", "won", "profit", "result_checked_time")

LIVE_RESULT_COLUMNS = dict(
    settled_bets="bigint", wins="bigint", pending_bets="bigint", live_profit=TOTAL_TYPE
)

EVIDENCE_COLUMNS = dict(evidence="double", confirmed_at=TIME, rejected_at=TIME)

STRATEGY_REVIEW = CONFIRMED_STRATEGIES.renamed("strategy_review").with_columns(
    **LIVE_RESULT_COLUMNS, live_roi_pct="double", verdict="string", **EVIDENCE_COLUMNS
)

# Test each strategy against its confirmed return, floored at 10%: below that, the sequential test would rarely terminate.
BACKTEST_RETURN = "greatest(try_divide(CAST(confirmed_profit AS DOUBLE), confirmed_bets * stake), 0.1D)"

DEFAULT_SEGMENT_SCHEMA = (
    "venue string, race_grade string, field_size int, distance_class string"
)


def _with_winners(runners: DataFrame, races: DataFrame, data_dir: str) -> DataFrame:
    return runners.join(
        race_results(races, read_table(races.sparkSession, data_dir, MARKET_BOOKS)),
        "market_id",
    )


def bet_within_bankroll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bankroll: Bankroll = Bankroll(),
    for_growth: bool = False,
    bet_from: datetime = BETTING_START,
    target_minutes: int = 1,
) -> DataFrame:
    """Bet the published strategies, enforcing the per-race limit and the stop-loss at each decision.

    Returns every runner that matches a strategy, with its session's position at decision time and the resulting stake.
    Staked runners are stored as simulated bets with their results, the other candidates in ``skipped_candidates`` with
    a reason, and final session positions in ``session_bankrolls``. If nothing is published, strategies are confirmed first.

    The per-race limit is split equally or, with ``for_growth``, by joint Kelly stakes on the model's probabilities.
    Kelly staking uses only as much of the limit as the edge warrants, and skips runners that add no expected growth.
    """
    store = Store(spark, output_dir, data_dir)
    scorer, rule, strategies = load_or_publish_system(store, bet_from)
    recording = Recording.of(
        store, assemble_races_since(spark, data_dir, bet_from, target_minutes), scorer
    )
    matched = with_columns(
        select_matching_runners(recording.scored, strategies, rule),
        runner_odds=f"CAST(runner_odds AS {ODDS})",
    )
    matched = (
        with_kelly_portions(materialize(matched), recording.scored, bankroll)
        if for_growth
        else matched
    )
    staked = materialize(
        apply_bankroll_limits(
            materialize(_with_winners(matched, recording.races, data_dir)), bankroll
        )
    )

    series = "GROWTH" if for_growth else "BANKROLL"
    bets = build_dry_run_bets(
        recording.with_standing(staked.filter("stake > 0")),
        placed_time="cutoff",
        series=series,
    )
    skip_reason = "CASE WHEN stopped THEN 'STOP_LOSS' WHEN portion = 0 THEN 'NO_GROWTH' ELSE 'BANKROLL_TOO_SMALL' END"
    skipped = with_columns(staked.filter("stake = 0"), reason=skip_reason)
    store.commit(
        *recording.changes(recording.unless_stored(bets), rule),
        upsert(SKIPPED_CANDIDATES, skipped, instead_of=staked),
        upsert(SESSION_BANKROLLS, get_session_positions(staked, bankroll)),
    )
    summary = (
        store.read(SESSION_BANKROLLS)
        .selectExpr("count(*)", "count(stopped_at)", total("open_stakes"))
        .first()
    )
    log.info(
        "%d sessions, of which %d reached the stop-loss; %s is staked on races without a result",
        *summary,
    )
    position_columns = (
        "session_id",
        "race_time",
        "runner_odds",
        "bankroll",
        "settled_profit",
        "stopped",
        "stake",
        "won",
    )
    amount_exprs = (
        f"CAST({name} AS {TOTAL_TYPE}) AS {name}" for name in ("payout", "profit")
    )
    return staked.selectExpr(*PREDICTIONS.key, *position_columns, *amount_exprs)


def review_published_strategies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_settled: int = MIN_BETS_TO_REEVALUATE,
    decisive_evidence: float | None = None,
    bet_from: datetime = BETTING_START,
    target_minutes: int = 1,
) -> DataFrame:
    """Compare each published strategy's results on the feed with its backtest, and suspend unprofitable strategies.

    A bet counts in full toward every strategy it matches. A strategy with a net loss after ``min_settled`` settled bets
    is unpublished, so betting jobs stop using it. ``strategy_review`` stores every strategy with its verdict, and
    suspended strategies are re-evaluated on each run. If nothing is published, strategies are confirmed first.

    Profitable strategies often show a temporary loss, so frequent reviews would suspend them. With ``decisive_evidence``,
    a sequential probability ratio test (SPRT) of the confirmed return against break-even decides instead, and its
    statistics are also returned. At a threshold of 3, under 5% of strategies that earn their confirmed return are
    ever suspended.
    """
    store = Store(spark, output_dir, data_dir)
    key = list(CONFIRMED_STRATEGIES.key)
    scorer, rule, published = load_or_publish_system(store, bet_from)
    strategies = union_by_name(published, store.read(SUSPENDED_STRATEGIES))
    races = materialize(assemble_races_since(spark, data_dir, bet_from, target_minutes))
    matches = match_strategies(
        materialize(processing.score_races(races, scorer)), strategies, rule
    )
    bets = compute_bet_payouts(
        _with_winners(select_best_strategy_per_runner(matches), races, data_dir)
    )
    runner_kinds = matches.runners.select(*PREDICTIONS.key, "kind")
    outcomes = runner_kinds.join(
        materialize(bets.select(*PREDICTIONS.key, *RESULT_COLUMNS)),
        list(PREDICTIONS.key),
    )
    backtest_returns = matches.strategies.select(
        "kind", *key, *named(claimed_return=BACKTEST_RETURN)
    )
    by_kind = outcomes.groupBy("kind", "won").agg(
        *named(bets="count(*)", stake="sum(stake)", profit="sum(profit)")
    )
    by_strategy = backtest_returns.join(by_kind, "kind").groupBy(*key)
    live_stats = by_strategy.agg(
        *named(
            settled_bets="sum(IF(won IS NULL, 0, bets))",
            wins="sum(IF(won, bets, 0))",
            pending_bets="sum(IF(won IS NULL, bets, 0))",
            live_profit=total("profit"),
            live_roi_pct=percent("sum(profit)", total("stake", "won IS NOT NULL")),
        )
    )
    verdict = f"IF(settled_bets < {min_settled}, 'TOO_EARLY', IF(live_profit < 0, 'SUSPEND', 'KEEP'))"
    output_columns = [
        "threshold_pct",
        "confirmed_bets",
        "confirmed_profit",
        *LIVE_RESULT_COLUMNS,
        "live_roi_pct",
        "verdict",
    ]
    if decisive_evidence is not None:
        strategy_outcomes = lookup_join(
            outcomes, materialize(backtest_returns), "kind"
        ).drop("kind")
        live_stats = live_stats.join(
            run_sprt_by_race(strategy_outcomes, key, decisive_evidence), key, "left"
        )
        verdict = "IF(rejected_at IS NOT NULL, 'SUSPEND', IF(confirmed_at IS NULL, 'TOO_EARLY', 'KEEP'))"
        output_columns.extend(EVIDENCE_COLUMNS)
    review = materialize(
        with_columns(
            strategies.join(live_stats, key, "left").fillna(
                0, list(LIVE_RESULT_COLUMNS)
            ),
            verdict=verdict,
        )
    )
    store.commit(
        replace(STRATEGY_REVIEW, review),
        replace(CONFIRMED_STRATEGIES, review.filter("verdict != 'SUSPEND'")),
        replace(SUSPENDED_STRATEGIES, review.filter("verdict = 'SUSPEND'")),
    )
    parsed_review = with_columns(
        store.read(STRATEGY_REVIEW),
        fixed=f"from_json(segment, '{DEFAULT_SEGMENT_SCHEMA}')",
    )
    return parsed_review.select("bet_mode", "dims", "fixed.*", *output_columns)
