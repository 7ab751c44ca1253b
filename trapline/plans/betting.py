"""Race processing jobs: assemble and score races, apply betting rules and record dry-run bets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trapline.config import COUNTRIES, STANDARD_RULE, BettingRule, Schedule
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import AMOUNT_TYPE
from trapline.functions.times import floor_time, format_session_id
from trapline.models.scoring import Scorer, TreeScorer
from trapline.operators import processing
from trapline.operators.loading import with_new_ids
from trapline.operators.markets import with_cutoff
from trapline.operators.scheduling import is_due_between
from trapline.operators.segments import select_matching_runners
from trapline.operators.sessions import build_run_session
from trapline.operators.strategy import (
    apply_betting_rule,
    build_dry_run_bets,
    select_top_runners,
)
from trapline.session import materialize
from trapline.sources.recording import Recording, flag_taken_markets
from trapline.sources.rules import load_published_rule, load_published_strategies
from trapline.sources.schemas import (
    BOOK_PRICES,
    FULL_BETS,
    SESSIONS_WITH_STATISTICS,
    MARKET_CATALOGUE,
    MODEL_TREES,
    PREDICTIONS,
)
from trapline.sources.session_logs import (
    build_log_changes,
    build_log_records,
    read_saved_records,
)
from trapline.sources.store import Store, read_table


def _decisions_and_stakes(
    recording: Recording, rule: BettingRule, strategies: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return each race's decision and the runners to bet on, using the strategies if given, otherwise the rule."""
    decisions = processing.decide_races(recording.headers, recording.scored, rule)
    if strategies is None:
        return (materialize(decisions),) * 2
    staked_runners = materialize(
        recording.with_standing(
            select_matching_runners(recording.scored, strategies, rule)
        )
    )
    market_stakes = staked_runners.groupBy("market_id").agg(
        *named(stake=f"CAST(sum(stake) AS {AMOUNT_TYPE})")
    )
    decision_expr = "IF(selection_id IS NULL, decision, IF(stake IS NULL, 'NO_STRATEGY', 'CONFIRMED_STRATEGY'))"
    return (
        with_columns(
            decisions.drop("stake").join(market_stakes, "market_id", "left"),
            decision=decision_expr,
        ),
        staked_runners,
    )


def process_races_scheduled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval_minutes: int = 15,
    target_minutes: int = 1,
    countries: Sequence[str] = COUNTRIES,
    since: datetime | None = None,
    until: datetime | None = None,
    session_id: str | None = None,
    rule: BettingRule | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Evaluate each win market shortly before its start, and log its race, predictions and dry-run bet.

    Returns one row per market that has runners, with its top runner, the decision, and whether a bet was
    inserted. Markets that already have a bet never get another, so the job is safe to rerun. For incremental
    processing, ``since`` and ``until`` restrict a run to the markets whose cutoff falls between them.

    Rows are logged under the session that listed the market. If ``session_id`` is given, it is used instead and
    inserted into the sessions table. The rule and models default to the latest published to the output directory,
    falling back to the standard rule and the models in the data directory. Unless ``rule`` is given, published
    strategies take precedence over the rule; a market's ``stake`` is then the total across all matching runners.
    """
    schedule = Schedule(interval_minutes, target_minutes)
    store = Store(spark, output_dir, data_dir)
    scorer = scorer or TreeScorer.load(store.read(MODEL_TREES))
    rule, strategies = (
        (rule, None)
        if rule
        else (load_published_rule(store), load_published_strategies(store, scorer))
    )

    is_due = is_due_between(since, until, target_minutes)
    listings = processing.get_bettable_markets(
        read_table(spark, data_dir, MARKET_CATALOGUE), countries, is_due
    )
    if session_id:
        listings = with_columns(listings, session_id=lit(session_id))
    listings_with_cutoff = with_cutoff(listings, target_minutes)
    books = read_table(spark, data_dir, BOOK_PRICES)
    recording = Recording.of(
        store,
        processing.assemble_races_at_cutoff(listings_with_cutoff, books),
        scorer,
        markets=listings,
    )
    decisions, staked_runners = _decisions_and_stakes(recording, rule, strategies)
    changes = recording.changes(
        flag_taken_markets(build_dry_run_bets(staked_runners, placed_time="cutoff")),
        rule,
    )
    if session_id:
        changes.append(
            store.insert_new(
                SESSIONS_WITH_STATISTICS, build_run_session(decisions, schedule)
            )
        )
    store.commit(*changes)
    return decisions.selectExpr(
        "market_id",
        "venue",
        "race_time",
        "distance",
        "race_grade",
        "num_runners",
        "selection_id",
        "runner_odds",
        "win_probability",
        "decision",
        "stake",
        "stake IS NOT NULL AND has_race AND NOT has_bet AS bet_inserted",
    )


def process_races_ahead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours_ahead: float = 2,
    countries: Sequence[str] = COUNTRIES,
    rule: BettingRule | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Process upcoming races in consecutive batch runs, using the prices as of each run's start.

    Runs start at clock-aligned intervals of ``hours_ahead`` hours. Each run is a separate session, whose four logs
    are saved. Returns one summary row per market; markets with no book snapshot yet have the outcome ``ERROR``.
    """
    interval_minutes = round(hours_ahead * 60)
    if interval_minutes < 1:
        raise ValueError(f"hours_ahead must be at least a minute, not {hours_ahead}")
    store = Store(spark, output_dir, data_dir)
    scorer = scorer or TreeScorer.load(store.read(MODEL_TREES))
    rule, strategies = (
        (rule, None)
        if rule
        else (load_published_rule(store), load_published_strategies(store, scorer))
    )

    listings = processing.get_bettable_markets(
        read_table(spark, data_dir, MARKET_CATALOGUE), countries
    )
    listings = with_columns(listings, cutoff=floor_time("race_time", interval_minutes))
    listings = with_columns(listings, session_id=format_session_id("cutoff"))
    markets = materialize(
        processing.assemble_races_at_cutoff(
            listings, read_table(spark, data_dir, BOOK_PRICES), "left"
        )
    )
    races = markets.filter("snapshot_id IS NOT NULL")
    scored_runners = materialize(processing.score_races(races, scorer))
    decisions = materialize(
        processing.decide_races(
            markets.drop("runners"), scored_runners, rule, strategies
        )
    )

    prediction_log = processing.to_prediction_log(
        with_new_ids(scored_runners, "prediction_id", ["runner_no"], lit(0))
    )
    records = build_log_records(
        processing.to_race_log(races),
        prediction_log,
        build_dry_run_bets(decisions, placed_time="cutoff"),
    )
    store.commit(
        *build_log_changes(records, instead_of=read_saved_records(store, markets))
    )
    return decisions.selectExpr(
        "market_id",
        "cutoff AS run_time",
        "race_time",
        "venue",
        "IF(snapshot_id IS NULL, 'ERROR', 'PROCESSED') AS outcome",
        "num_runners",
        "IF(stake IS NULL, 0, 1) AS opportunities_identified",
        "IF(stake IS NULL, NULL, selection_id) AS selection_id",
        "IF(stake IS NULL, NULL, runner_odds) AS runner_odds",
        "IF(stake IS NULL, NULL, decision) AS strategy_subtype",
        "stake",
    )


def race_decisions(
    spark: SparkSession, data_dir: str, *, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Return each logged race's top runner, with the bet type it qualified for or the rejection reason."""
    top_runners = select_top_runners(
        read_table(spark, data_dir, PREDICTIONS), "selection_id", "race_grade"
    )
    return apply_betting_rule(top_runners, rule).selectExpr(
        "market_id",
        "IF(win_probability IS NULL, NULL, selection_id) AS selection_id",
        "IF(win_probability IS NULL, NULL, runner_odds) AS runner_odds",
        "win_probability",
        "decision",
    )


def betting_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: BettingRule = STANDARD_RULE,
) -> DataFrame:
    """Apply the rule to logged predictions and idempotently insert a dry-run bet for each qualifying top runner."""
    store = Store(spark, output_dir, data_dir)
    race_columns = ("venue", "race_time", "distance", "race_grade")
    runner_columns = (
        "selection_id",
        "runner_name",
        "trap",
        "prediction_time",
        "session_id",
    )
    top_runners = select_top_runners(
        store.require(PREDICTIONS), *runner_columns, *race_columns
    )
    bets = materialize(
        build_dry_run_bets(
            apply_betting_rule(top_runners, rule), placed_time="prediction_time"
        )
    )
    store.commit(store.insert_new(FULL_BETS, bets))
    return bets.selectExpr(
        "market_id",
        "selection_id",
        "bet_id",
        "runner_name",
        "trap",
        "runner_odds",
        "win_probability",
        "expected_value",
        "strategy",
        "strategy_subtype",
        "stake",
        *race_columns,
    )
