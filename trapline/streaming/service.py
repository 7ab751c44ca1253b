"""Continuous service that streams listings and prices, then decides and settles each market.

A market's outcome depends on only three rows: its latest listing, its book as of the cut-off and the
result that settles it. The service stores these as per-market state. Each batch is compared with that state,
and the price history is read only for markets whose start time is new or has changed. A changed listing or
book triggers a new decision, and a changed result triggers settlement; the market's rows are replaced, never
appended to. The service tracks which rows it owns and does not modify rows written by other jobs.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, when

from trapline.config import BETTING_START, COUNTRIES, BettingRule, Schedule
from trapline.functions.expressions import with_columns, moment, named
from trapline.functions.money import TOTAL_TYPE
from trapline.functions.times import to_zoned_timestamp
from trapline.models.scoring import Scorer, TreeScorer
from trapline.operators import books, markets, processing
from trapline.operators.documents import RACE_DOCUMENTS
from trapline.operators.markets import LISTING_ORDER, RACE_COLUMNS
from trapline.operators.processing import PICK_COLUMN_TYPES
from trapline.operators.rows import latest_per_key, union_by_name
from trapline.operators.segments import COVERAGE_COLUMN_TYPES, select_matching_runners
from trapline.operators.settlement import (
    label_predictions,
    compute_bet_payouts,
    with_results,
)
from trapline.operators.strategy import build_dry_run_bets
from trapline.operators.validation import (
    LISTING_RULES,
    filter_valid,
    refused,
    with_violations,
)
from trapline.plans.rescoring import load_or_publish_system
from trapline.session import run_concurrently, materialize, configure_compact_tables
from trapline.sources.files import by_range, is_clustered_by_range
from trapline.sources.landing import bad_lines_table, parse_lines
from trapline.sources.recording import (
    Revision,
    StoredRows,
    reconcile_with_stored,
    flag_taken_markets,
    build_record_changes,
    unless_stored,
)
from trapline.sources.rules import load_published_rule, load_published_strategies
from trapline.sources.schemas import (
    BOOK_PRICES,
    FULL_BETS,
    FULL_PREDICTIONS,
    MARKET_BOOKS,
    MARKET_CATALOGUE,
    MODEL_TREES,
    PREDICTIONS,
    TIME,
    Table,
)
from trapline.sources.scopes import scope_to_batch_keys
from trapline.sources.session_logs import (
    LOG_TABLES,
    build_log_changes,
    build_log_records,
)
from trapline.sources.store import Change, Store, append, read_table, replace, upsert
from trapline.streaming.runner import (
    StreamSpec,
    Pace,
    run_streams,
    create_small_state_session,
    select_stream_rows,
    union_streams,
    read_lines,
    read_stream,
)
from trapline.streaming.timers import emit_expired_timers

log = logging.getLogger(__name__)

# How often a running service polls for new files and due markets.
POLL_SECONDS = 10

STRATEGY_SERVICE = "strategy_service"

PRICE_HISTORY = BOOK_PRICES.renamed(
    "price_history", ranged_by="market_id"
).with_columns(runners=books.PRICED_RUNNERS_TYPE, winner_selection_id="bigint")

LISTING = dict(
    market_id="string",
    scan_ts=TIME,
    listing_id="bigint",
    **dict(
        dict.fromkeys(RACE_COLUMNS, "string"),
        race_time=TIME,
        runners=MARKET_CATALOGUE.columns["runners"],
    ),
)

# ``cutoff`` is null for a market that the service does not bet on.
FOLLOWED_MARKETS = Table(
    "followed_markets",
    ("market_id",),
    dict(
        LISTING,
        cutoff=TIME,
        prices=f"struct<{PRICE_HISTORY.ddl}>",
        result=f"struct<{PRICE_HISTORY.ddl}>",
    ),
    ranged_by="market_id",
)

# Markets whose cut-off is later than the current feed time.
WAITING_MARKETS = Table(
    "waiting_markets", ("market_id",), dict(market_id="string", cutoff=TIME)
)

RESULT = dict(
    winner_selection_id="bigint",
    winner_name="string",
    winner_odds="double",
    result_checked_time=TIME,
)

# ``is_new`` and ``prediction_ids`` identify the races and predictions written by this service.
DECISIONS = processing.ASSEMBLED_RACES.renamed(
    "decisions", key=("market_id",), ranged_by="market_id"
).with_columns(
    **PICK_COLUMN_TYPES, **RESULT, is_new="boolean", prediction_ids="array<bigint>"
)

# Bets derived from the decisions. The service also writes each one to the bets table unless ``is_taken`` is set.
DECIDED_BETS = FULL_BETS.renamed("decided_bets").with_columns(
    **PICK_COLUMN_TYPES, **COVERAGE_COLUMN_TYPES, is_taken="boolean"
)

# Join keys that identify a decision's inputs: the market's listing, book and cut-off.
GROUNDS = ["market_id", "record_id", "snapshot_id", "cutoff"]

# Columns needed to pick and bet on a runner that matches a strategy.
COVERED = ["market_id", "runner_no", *PICK_COLUMN_TYPES, *COVERAGE_COLUMN_TYPES]

# SQL expressions for each bet's contribution to the service totals.
CONTRIBUTIONS = dict(
    bets="1",
    wins="IF(won, 1, 0)",
    losses="IF(NOT won, 1, 0)",
    pending="IF(won IS NULL, 1, 0)",
    total_staked="stake",
    profit="coalesce(profit, 0)",
)
TOTALS = ("races", *CONTRIBUTIONS)

SERVICE_TOTALS = Table(
    "service_totals",
    (),
    dict(
        dict.fromkeys(TOTALS, "bigint"),
        total_staked=TOTAL_TYPE,
        profit=TOTAL_TYPE,
        feed_time=TIME,
    ),
)


@dataclass(frozen=True)
class BettingService:
    """Converts micro-batches of listings and snapshots into changes to the store's tables.

    Bets on listings that match the ``wanted`` filter: one runner per market or, with ``every_runner``, all runners
    that match a strategy.
    """

    store: Store
    schedule: Schedule
    wanted: Column
    rule: BettingRule
    strategies: DataFrame | None
    scorer: Scorer
    pace: Pace
    wait_for_cutoff: bool
    every_runner: bool = False

    def run(
        self, feeds: StreamSpec, read_catalogue: Callable[[SparkSession], DataFrame]
    ) -> None:
        """Run the feed stream. A long-running service also sets a timer for each market from ``read_catalogue``."""
        streams = [feeds]
        if self.pace.every_seconds:
            timers = self._timers(
                read_catalogue(create_small_state_session(self.store.spark))
            )
            streams.append(
                StreamSpec(timers, f"{feeds.name}_timers", self._on_alarms, "append")
            )
        run_streams(streams, self.store, self.pace, committed=self._report)

    def follow_tables(self, data_dir: str, name: str) -> None:
        def process_batch(batch: DataFrame) -> list[Change]:
            configure_compact_tables(batch.sparkSession)
            batch = materialize(batch)
            return self.advance(
                select_stream_rows(batch, "listing"),
                select_stream_rows(batch, "snapshot"),
            )

        def read_catalogue(spark: SparkSession) -> DataFrame:
            return read_stream(spark, data_dir, MARKET_CATALOGUE, self.pace)

        feeds = union_streams(
            "market_id",
            listing=markets.flatten_listings(
                read_catalogue(self.store.spark)
            ).selectExpr(*LISTING),
            snapshot=to_price_history(
                read_stream(self.store.spark, data_dir, BOOK_PRICES, self.pace)
            ),
        )
        self.run(StreamSpec(feeds, name, process_batch), read_catalogue)

    def advance(self, listings: DataFrame, snapshots: DataFrame) -> list[Change]:
        """Process rows with the :data:`LISTING` and :data:`PRICE_HISTORY` schemas. Both inputs are read several times."""
        totals = self.store.read(SERVICE_TOTALS)
        timestamps = (
            snapshots.select("snapshot_ts")
            .union(listings.select("scan_ts"))
            .toDF("feed_time")
        )
        if self.pace.every_seconds:
            timestamps = timestamps.union(
                self.store.spark.range(1).select(moment(datetime.now(UTC)))
            )
        feed_time = timestamps.unionByName(totals.select("feed_time")).selectExpr(
            "max(feed_time) AS feed_time"
        )
        is_pending = coalesce(col("cutoff") > feed_time.scalar(), lit(False)) & lit(
            self.wait_for_cutoff
        )

        pending = self.store.read(WAITING_MARKETS)
        changed = self._follow_markets(
            listings, snapshots, now_due=pending.filter(~is_pending)
        )
        still_pending = pending.join(changed, "market_id", "left_anti").unionByName(
            WAITING_MARKETS.conform(changed.filter(is_pending))
        )
        return [
            append(PRICE_HISTORY, snapshots).gathered(
                is_clustered_by_range(snapshots, PRICE_HISTORY)
            ),
            upsert(FOLLOWED_MARKETS, changed),
            replace(WAITING_MARKETS, still_pending),
            *self._decide(
                changed, changed.filter(~is_pending), union_by_name(totals, feed_time)
            ),
        ]

    def _timers(self, catalogue: DataFrame) -> DataFrame:
        """Emit a wall-clock timer event at each listed cut-off that the service has not passed yet."""
        totals = self.store.read(SERVICE_TOTALS).first()
        feed_time = moment(totals and totals.feed_time or datetime.now(UTC))
        listings = markets.with_cutoff(
            markets.flatten_listings(catalogue).filter(self.wanted),
            self.schedule.target_minutes,
        )
        timer_requests = with_columns(
            listings.filter(col("cutoff") > feed_time),
            due=to_zoned_timestamp("cutoff"),
            priority="array(0L)",
        )
        return emit_expired_timers(
            with_columns(timer_requests, at="unix_millis(due)"),
            ["market_id", "at"],
            by_wall_clock=True,
        )

    def _on_alarms(self, expired_timers: DataFrame) -> list[Change]:
        """Decide markets whose cut-off passed while the feeds were idle, using the rows received so far."""
        if (
            materialize(expired_timers, self.store.spark)
            .join(self.store.read(WAITING_MARKETS), "market_id")
            .isEmpty()
        ):
            return []
        empty_listings = FOLLOWED_MARKETS.empty(self.store.spark).select(*LISTING)
        return self.advance(empty_listings, PRICE_HISTORY.empty(self.store.spark))

    def _follow_markets(
        self, listings: DataFrame, snapshots: DataFrame, now_due: DataFrame
    ) -> DataFrame:
        """Return the updated state (listing, book and result) of each market that changed or became due."""
        affected_ids = (
            listings.select("market_id")
            .union(snapshots.select("market_id"))
            .union(now_due.select("market_id"))
        )
        stored_state = self.store.read(
            FOLLOWED_MARKETS, scope_to_batch_keys(affected_ids, "market_id")
        )
        latest_listings = latest_per_key(
            listings.unionByName(stored_state.selectExpr(*LISTING)),
            ["market_id"],
            LISTING_ORDER,
        )
        previous_state = stored_state.selectExpr(
            "market_id", "struct(listing_id, cutoff, prices, result) AS held"
        )
        with_cutoffs = markets.with_cutoff(
            latest_listings, self.schedule.target_minutes
        )
        with_cutoffs = with_columns(
            with_cutoffs, cutoff=when(self.wanted, col("cutoff"))
        )
        current = materialize(with_cutoffs.join(previous_state, "market_id", "left"))

        eligible = current.filter("cutoff IS NOT NULL")
        cutoff_changed = eligible.filter("NOT cutoff <=> held.cutoff")
        candidates = snapshots.unionByName(
            eligible.selectExpr(
                "inline(array_compact(array(held.prices, held.result)))"
            )
        ).unionByName(
            self.store.read(
                PRICE_HISTORY, scope_to_batch_keys(cutoff_changed, "market_id")
            )
        )
        snapshot_expr = f"struct({', '.join(PRICE_HISTORY.columns)})"
        prices = books.get_books_as_of(candidates, eligible).selectExpr(
            "market_id", f"{snapshot_expr} AS prices"
        )
        results = books.get_first_results_after_delay(
            candidates.filter("winner_selection_id IS NOT NULL"), eligible
        )
        updated_state = (
            current.join(prices, "market_id", "left")
            .join(
                results.selectExpr("market_id", f"{snapshot_expr} AS result"),
                "market_id",
                "left",
            )
            .join(
                now_due.selectExpr("market_id", "true AS now_due"), "market_id", "left"
            )
        )
        is_unchanged = """listing_id <=> held.listing_id AND cutoff <=> held.cutoff
            AND prices.snapshot_id <=> held.prices.snapshot_id AND result.snapshot_id <=> held.result.snapshot_id"""
        return materialize(
            FOLLOWED_MARKETS.conform(
                updated_state.filter(f"now_due OR NOT ({is_unchanged})")
            )
        )

    def _decide(
        self, changed: DataFrame, due: DataFrame, totals: DataFrame
    ) -> list[Change]:
        """Decide and settle the due markets, replacing any previous decisions for the changed markets."""
        store = self.store
        changed_scope = scope_to_batch_keys(changed, "market_id")
        previous_decisions = store.find(DECISIONS, changed_scope)
        stored = StoredRows.read(store, changed_scope)
        previous_bets = store.read(DECIDED_BETS, changed_scope)
        if previous_decisions is None:
            previous_decisions = DECISIONS.empty(store.spark)
            owned = StoredRows(*(df.limit(0) for df in stored))
            external = stored
        else:
            previous_decisions, previous_bets = run_concurrently(
                store.spark, materialize, (previous_decisions, previous_bets)
            )
            if due.isEmpty() and previous_decisions.isEmpty():
                return [replace(SERVICE_TOTALS, _aggregate_totals(totals))]
            owned, external = _split_by_writer(
                stored, previous_decisions, previous_bets
            )
        races = materialize(
            reconcile_with_stored(
                with_columns(_build_races(due), by_feed=f"struct({', '.join(RESULT)})"),
                external,
            )
        )
        # A new result alone never invalidates a decision, even if the rule or the models have changed since.
        retained_decisions = previous_decisions.join(races, GROUNDS, "left_semi")
        undecided_races = races.join(previous_decisions, GROUNDS, "left_anti")
        stale_runners = previous_decisions.join(races, GROUNDS, "left_anti").selectExpr(
            "market_id", "inline(runners)"
        )

        scored_with_results = materialize(
            processing.score_races(undecided_races, self.scorer, *RESULT)
        )
        scored = scored_with_results.drop(*RESULT)
        last_id = lit(store.last_id(PREDICTIONS))
        prediction_dfs = [
            processing.build_new_predictions(
                scored_with_results, external.predictions, self.rule, last_id
            )
        ]
        if not previous_decisions.isEmpty():
            retained_predictions = owned.predictions.join(
                retained_decisions, "market_id", "left_semi"
            )
            prediction_dfs.append(
                by_range(
                    with_results(
                        retained_predictions, races.select("market_id", *RESULT)
                    ),
                    "market_id",
                )
            )
        predictions = materialize(
            union_by_name(
                *(
                    FULL_PREDICTIONS.conform(label_predictions(df))
                    for df in prediction_dfs
                )
            )
        )

        matched_runners = self.strategies and materialize(
            select_matching_runners(scored, self.strategies, self.rule).select(COVERED)
        )
        picks = processing.decide_races(
            undecided_races, scored, self.rule, self.strategies, matched_runners
        ).select("market_id", *PICK_COLUMN_TYPES)
        prediction_ids = predictions.groupBy("market_id").agg(
            *named(prediction_ids="array_sort(collect_list(prediction_id))")
        )
        decisions = races.join(
            picks.unionByName(retained_decisions.select(picks.columns)), "market_id"
        )
        decisions = materialize(
            by_range(decisions.join(prediction_ids, "market_id", "left"), "market_id")
        )
        bets = self._bets(
            decisions,
            matched_runners,
            previous_bets.join(retained_decisions, "market_id", "left_semi"),
            external,
        )

        # The shared tables defer to a winner stored by another job; the service's own tables use the feed's result.
        feed_result_cols = {name: f"by_feed.{name}" for name in RESULT}
        decisions = with_columns(decisions, **feed_result_cols)
        decided_bets = compute_bet_payouts(with_columns(bets, **feed_result_cols))
        totals = union_by_name(
            totals,
            _compute_totals_delta("-", previous_decisions, previous_bets),
            _compute_totals_delta("+", decisions, decided_bets),
        )
        previous_logs = _build_decision_logs(
            previous_decisions, owned.predictions, previous_bets
        )
        log_changes = build_log_changes(
            _build_decision_logs(decisions, predictions, decided_bets),
            instead_of=previous_logs,
        )
        return [
            *(
                change.gathered(change.table != LOG_TABLES["bets"])
                for change in log_changes
            ),
            *build_record_changes(
                races,
                scored,
                predictions,
                bets,
                external,
                self.rule,
                Revision(owned, stale_runners, previous_bets),
            ),
            upsert(DECISIONS, decisions, instead_of=previous_decisions).gathered(),
            upsert(DECIDED_BETS, decided_bets, instead_of=previous_bets),
            replace(SERVICE_TOTALS, _aggregate_totals(totals)),
        ]

    def _bets(
        self,
        decisions: DataFrame,
        matched_runners: DataFrame | None,
        retained_bets: DataFrame,
        external: StoredRows,
    ) -> DataFrame:
        """Build bets with payouts for the decided markets, flagging those that the service must not write."""
        if not self.every_runner:
            return flag_taken_markets(
                compute_bet_payouts(build_dry_run_bets(decisions, placed_time="cutoff"))
            )
        bet_cols = ["market_id", *PICK_COLUMN_TYPES, *COVERAGE_COLUMN_TYPES]
        matched_runners = matched_runners.select(bet_cols).unionByName(
            retained_bets.select(bet_cols)
        )
        runner_picks = decisions.drop(*PICK_COLUMN_TYPES, "runners", "race_row").join(
            matched_runners, "market_id"
        )
        return materialize(
            unless_stored(
                compute_bet_payouts(
                    build_dry_run_bets(runner_picks, placed_time="cutoff")
                ),
                external,
            )
        )

    def _report(self) -> None:
        totals = self.store.read(SERVICE_TOTALS).first()
        log.info(
            "up to %s: %s",
            totals.feed_time,
            ", ".join(f"{name} {totals[name]}" for name in TOTALS),
        )


def _split_by_writer(
    stored: StoredRows, decisions: DataFrame, decided_bets: DataFrame
) -> tuple[StoredRows, StoredRows]:
    """Split stored rows into those owned by this service and those written by other jobs.

    The service no longer owns a race once another job has added a winner, a prediction or a bet to it.
    """

    def flag_owned(df_and_owned_keys: tuple[DataFrame, DataFrame]) -> DataFrame:
        df, keys = df_and_owned_keys
        return materialize(
            df.join(with_columns(keys, is_own="true"), keys.columns, "left")
        )

    owned_bet_ids = decided_bets.filter("NOT is_taken").select("bet_id")
    owned_keys = (
        decisions.selectExpr("explode(prediction_ids) AS prediction_id"),
        owned_bet_ids,
    )
    predictions, bets = run_concurrently(
        decisions.sparkSession,
        flag_owned,
        zip((stored.predictions, stored.bets), owned_keys),
    )
    winner_keys = ["market_id", "winner_selection_id"]
    shared_markets = union_by_name(
        stored.races.select(winner_keys)
        .dropna()
        .join(decisions, winner_keys, "left_anti"),
        *(
            df.filter("is_own IS NULL").select("market_id")
            for df in (predictions, bets)
        ),
    )
    owned_markets = (
        decisions.filter("is_new")
        .select("market_id")
        .join(shared_markets, "market_id", "left_anti")
    )
    race_dfs = run_concurrently(
        decisions.sparkSession,
        flag_owned,
        [(stored.races, owned_markets), (stored.refused_races, owned_markets)],
    )
    owned, external = (
        StoredRows(
            *(
                df.filter(condition).drop("is_own")
                for df in (*race_dfs, predictions, bets)
            )
        )
        for condition in ("is_own", "is_own IS NULL")
    )
    return owned, external


def _build_decision_logs(
    decisions: DataFrame, predictions: DataFrame, bets: DataFrame
) -> dict[str, DataFrame]:
    race_log = processing.to_race_log(decisions)
    prediction_log = processing.to_prediction_log(predictions)
    return build_log_records(race_log, prediction_log, bets.filter("NOT is_taken"))


def _with_best_prices(snapshots: DataFrame) -> DataFrame:
    return books.best_prices(with_columns(snapshots, winner_selection_id=books.WINNER))


def to_price_history(snapshots: DataFrame) -> DataFrame:
    return PRICE_HISTORY.conform(_with_best_prices(snapshots))


def _build_races(market_state: DataFrame) -> DataFrame:
    """Build races, with results where available, from markets whose listing and book share at least one runner."""
    with_book = with_columns(
        market_state.filter(
            "arrays_overlap(runners.selection_id, prices.runners.selection_id)"
        ),
        book="prices.runners",
        status="prices.status",
        snapshot_id="prices.snapshot_id",
        winner_selection_id="result.winner_selection_id",
        result_checked_time="result.snapshot_ts",
    )
    winner_expr = (
        "get(filter(runners, runner -> runner.selection_id = winner_selection_id), 0)"
    )
    races = markets.assemble_races(markets.with_grade_and_traps(with_book))
    with_winner = with_columns(
        races,
        winner_name=f"{winner_expr}.runner_name",
        winner_odds=f"{winner_expr}.ltp",
    )
    return with_winner.selectExpr(*processing.ASSEMBLED_RACES.columns, *RESULT)


def _compute_totals_delta(
    sign: str, decisions: DataFrame, bets: DataFrame
) -> DataFrame:
    """Return signed deltas for the decisions and their bets, so totals can be updated without a full table scan."""
    bet_deltas = bets.selectExpr(
        *(f"{sign}{expr} AS {name}" for name, expr in CONTRIBUTIONS.items())
    )
    return union_by_name(decisions.selectExpr(f"{sign}1 AS races"), bet_deltas)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.agg(
        *named(
            **{name: f"coalesce(sum({name}), 0)" for name in TOTALS},
            feed_time="max(feed_time)",
        )
    )


def _validate_service_mode(store: Store, every_runner: bool) -> None:
    """Reject an output directory already used in another service mode, since all modes share the same state tables."""
    if FOLLOWED_MARKETS in store.tables() and every_runner != (
        store.last_batch(STRATEGY_SERVICE) >= 0
    ):
        raise ValueError(
            f"{store.folder.path} is served in another way; give this service a folder of its own"
        )


def _open_service(
    store: Store,
    models_dir: str,
    schedule: Schedule,
    pace: Pace,
    wait_for_cutoff: bool | None,
    countries: Sequence[str],
    rule: BettingRule | None,
    scorer: Scorer | None,
    every_runner: bool = False,
) -> BettingService:
    _validate_service_mode(store, every_runner)
    if (
        pace.every_seconds is not None
        and not 0 < pace.every_seconds < 60 * schedule.target_minutes
    ):
        raise ValueError(
            f"looking for files every {pace.every_seconds} s would decide markets after their start"
        )
    scorer = scorer or TreeScorer.load(
        store.find(MODEL_TREES) or read_table(store.spark, models_dir, MODEL_TREES)
    )
    return BettingService(
        store,
        schedule,
        markets.is_win_market(countries),
        rule or load_published_rule(store),
        None if rule else load_published_strategies(store, scorer),
        scorer,
        pace,
        wait_for_cutoff=(
            bool(pace.every_seconds) if wait_for_cutoff is None else wait_for_cutoff
        ),
        every_runner=every_runner,
    )


def run_continuous_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval_minutes: int = 15,
    target_minutes: int = 1,
    keep_running: bool = False,
    poll_seconds: int = POLL_SECONDS,
    wait_for_cutoff: bool | None = None,
    max_files: int = Pace.max_files,
    countries: Sequence[str] = COUNTRIES,
    rule: BettingRule | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Stream both feeds, keep the race, prediction and bet tables up to date, and return the dry-run bets.

    By default the service processes the available files, decides every market from that data, and stops.
    With ``keep_running`` it polls for new files every ``poll_seconds`` until it is stopped, and a market stays
    pending until feed time or wall-clock time reaches its cut-off; ``wait_for_cutoff`` overrides whether markets
    wait in either mode. A late row updates the market's single bet. Each batch also logs the totals and writes
    the race documents and session logs, so that they are complete whenever the service stops.
    """
    schedule = Schedule(interval_minutes, target_minutes)
    pace = Pace(poll_seconds if keep_running else None, max_files)
    store = Store(spark, output_dir, data_dir)
    service = _open_service(
        store, data_dir, schedule, pace, wait_for_cutoff, countries, rule, scorer
    )
    service.follow_tables(data_dir, "service")
    pick_cols = (
        "selection_id",
        "runner_odds",
        "win_probability",
        "strategy_subtype",
        "stake",
    )
    return store.read(DECIDED_BETS).select(
        "market_id", "race_time", *pick_cols, "won", "profit"
    )


def serve_confirmed_strategies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bet_from: datetime = BETTING_START,
    interval_minutes: int = 15,
    target_minutes: int = 1,
    keep_running: bool = False,
    poll_seconds: int = POLL_SECONDS,
    wait_for_cutoff: bool | None = None,
    max_files: int = Pace.max_files,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Run the continuous service with the published strategies, betting on every runner that matches one.

    A market starting at or after ``bet_from`` can therefore get several bets, in addition to those of other jobs.
    If nothing has been published yet, strategies are confirmed first. See ``run_continuous_stream`` for the other
    options. Returns each bet with its most profitable strategy and its result.
    """
    schedule = Schedule(interval_minutes, target_minutes)
    pace = Pace(poll_seconds if keep_running else None, max_files)
    store = Store(spark, output_dir, data_dir)
    _validate_service_mode(store, every_runner=True)
    scorer, *_ = load_or_publish_system(store, bet_from)
    options = dict(rule=None, scorer=scorer, every_runner=True)
    service = _open_service(
        store, data_dir, schedule, pace, wait_for_cutoff, countries, **options
    )
    market_filter = service.wanted & (col("race_time") >= moment(bet_from))
    dataclasses.replace(service, wanted=market_filter).follow_tables(
        data_dir, STRATEGY_SERVICE
    )
    bet_cols = ("session_id", "race_time", "runner_odds", "win_probability", "stake")
    return store.read(DECIDED_BETS).select(
        *PREDICTIONS.key,
        *bet_cols,
        *COVERAGE_COLUMN_TYPES,
        "winner_selection_id",
        "won",
        "profit",
    )


def serve_landed_files(
    spark: SparkSession,
    listings_dir: str,
    books_dir: str,
    models_dir: str,
    output_dir: str | None = None,
    *,
    interval_minutes: int = 15,
    target_minutes: int = 1,
    keep_running: bool = False,
    poll_seconds: int = POLL_SECONDS,
    wait_for_cutoff: bool | None = None,
    max_files: int = Pace.max_files,
    countries: Sequence[str] = COUNTRIES,
    rule: BettingRule | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run the continuous service on listings and snapshots arriving as JSON Lines in two landing directories.

    Malformed lines and invalid listings are quarantined with a reason. See ``run_continuous_stream`` for the
    options. Returns the stored document of each decided race, with its pick and profit.
    """
    schedule = Schedule(interval_minutes, target_minutes)
    pace = Pace(poll_seconds if keep_running else None, max_files)
    store = Store(spark, output_dir)
    service = _open_service(
        store, models_dir, schedule, pace, wait_for_cutoff, countries, rule, scorer
    )

    def process_batch(batch: DataFrame) -> list[Change]:
        configure_compact_tables(batch.sparkSession)
        parsed_listings = parse_lines(batch.filter("is_listing"), MARKET_CATALOGUE)
        parsed_snapshots = parse_lines(
            batch.filter("NOT is_listing"), BOOK_PRICES, slim=_with_best_prices
        )
        listings = with_violations(
            markets.flatten_listings(parsed_listings.rows), LISTING_RULES
        )
        bad_lines = (MARKET_CATALOGUE, parsed_listings.bad_lines), (
            MARKET_BOOKS,
            parsed_snapshots.bad_lines,
        )
        return [
            *service.advance(
                filter_valid(listings).selectExpr(*LISTING),
                PRICE_HISTORY.conform(parsed_snapshots.rows),
            ),
            upsert(MARKET_CATALOGUE.quarantine(), refused(listings)),
            *(
                upsert(bad_lines_table(feed), lines)
                for feed, lines in bad_lines
                if not lines.isEmpty()
            ),
        ]

    def read_catalogue(session: SparkSession) -> DataFrame:
        lines = read_lines(session, listings_dir, pace)
        return lines.select(
            from_json("value", MARKET_CATALOGUE.ddl).alias("listing")
        ).select("listing.*")

    listing_lines = with_columns(
        read_lines(spark, listings_dir, pace), is_listing="true"
    )
    book_lines = with_columns(read_lines(spark, books_dir, pace), is_listing="false")
    service.run(
        StreamSpec(listing_lines.union(book_lines), "landed_service", process_batch),
        read_catalogue,
    )
    decision_cols = (
        "selection_id",
        "runner_odds",
        "win_probability",
        "decision",
        "stake",
    )
    return (
        store.read(RACE_DOCUMENTS)
        .join(store.read(DECISIONS).select("market_id", *decision_cols), "market_id")
        .join(
            store.read(DECIDED_BETS).select("market_id", "won", "profit"),
            "market_id",
            "left",
        )
        .selectExpr(
            "market_id",
            "session_id",
            "race_info.venue",
            "race_info.race_time",
            "file_name",
            "all_runners.selection_id AS selection_ids",
            *decision_cols,
            "race_result.winner_selection_id",
            "won",
            "profit",
        )
    )
