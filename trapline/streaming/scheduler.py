"""Live scheduler that registers one timer per market and makes a final decision when that timer fires.

Spark's state store holds only one small timer per pending market. Listings and prices bypass the state store and
are written to buffer tables, which are read only for the markets that are due.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, unix_micros

from trapline.config import COUNTRIES, BettingRule, Schedule
from trapline.functions.expressions import with_columns, named
from trapline.functions.times import to_zoned_timestamp
from trapline.models.scoring import Scorer, TreeScorer
from trapline.operators import markets, processing
from trapline.operators.books import get_books_as_of
from trapline.operators.joins import choose_join
from trapline.operators.markets import LISTING_ORDER
from trapline.operators.rows import (
    earliest_per_key,
    latest_per_key,
    union_by_name,
    without_keys_of,
)
from trapline.operators.scheduling import (
    filter_starting_before_next_scan,
    classify_with_schedule,
)
from trapline.operators.strategy import build_dry_run_bets
from trapline.session import materialize
from trapline.sources.recording import Recording
from trapline.sources.rules import load_published_rule, load_published_strategies
from trapline.sources.schemas import (
    BOOK_PRICES,
    MARKET_CATALOGUE,
    MODEL_TREES,
    TIME,
    Table,
)
from trapline.sources.scopes import scope_to_batch_keys, within
from trapline.sources.store import Change, Store, append, read_table
from trapline.streaming.runner import (
    Pace,
    run_stream,
    create_small_state_session,
    select_stream_rows,
    union_streams,
    read_stream,
)
from trapline.streaming.service import LISTING, PRICE_HISTORY, to_price_history
from trapline.streaming.timers import (
    WatermarkTracker,
    emit_expired_timers,
    create_heartbeat_stream,
    replay_as_stream,
)

# Columns fixed by the first scan that finds the market about to start.
SCHEDULE_COLUMNS = dict(session_id="string", schedule_class="string", process_at=TIME)

TIMED_DECISIONS = Table(
    "timed_decisions",
    ("market_id",),
    dict(
        market_id="string",
        **SCHEDULE_COLUMNS,
        listing_id="bigint",
        race_time=TIME,
        snapshot_id="bigint",
        num_runners="int",
        **{
            n: processing.PICK_COLUMN_TYPES[n]
            for n in (
                "selection_id",
                "runner_odds",
                "win_probability",
                "decision",
                "stake",
            )
        },
    ),
    ranged_by="market_id",
)


class FeedSpec(NamedTuple):
    """A feed's event-time column, its buffer table for pending markets, and its table of late rows."""

    time: str
    held: Table
    late: Table


_LISTINGS = Table(
    "scheduler_listings",
    ("listing_id",),
    LISTING | SCHEDULE_COLUMNS,
    ranged_by="market_id",
)

FEEDS = dict(
    listing=FeedSpec("scan_ts", _LISTINGS, _LISTINGS.renamed("late_listings")),
    snapshot=FeedSpec(
        "snapshot_ts",
        PRICE_HISTORY.renamed("scheduler_prices"),
        PRICE_HISTORY.renamed("late_prices"),
    ),
)


@dataclass(frozen=True)
class Scheduler:
    """Converts micro-batches of listings, snapshots and timer events into changes to the store's tables."""

    store: Store
    clock: WatermarkTracker
    scorer: Scorer
    rule: BettingRule
    strategies: DataFrame | None

    def advance(self, batch: DataFrame) -> list[Change]:
        batch, is_due = materialize(batch, self.store.spark), self.clock.has_passed(
            "process_at"
        )
        if batch.isEmpty():
            return []
        incoming = {
            feed_name: select_stream_rows(batch, feed_name) for feed_name in FEEDS
        }
        # A listing that is already due on arrival gets no timer, so it triggers its market directly.
        triggered = union_by_name(
            select_stream_rows(batch, "alarm"),
            incoming["listing"].filter(is_due).select("market_id"),
        )
        return [
            self.clock.advanced(batch, "time"),
            *self._changes(incoming, triggered, is_due),
        ]

    def finish(self) -> None:
        """Decide all pending markets using the rows received so far."""
        pending = (
            self.store.read(_LISTINGS)
            .filter(~self.clock.has_passed("process_at"))
            .select("market_id")
        )
        if not pending.isEmpty():
            empty_feeds = {
                feed_name: feed.held.empty(self.store.spark)
                for feed_name, feed in FEEDS.items()
            }
            self.store.commit(
                *self._changes(empty_feeds, materialize(pending), lit(True))
            )

    def _changes(
        self, incoming: dict[str, DataFrame], triggered: DataFrame, is_due: Column
    ) -> list[Change]:
        store = self.store
        triggered_scope = scope_to_batch_keys(triggered, "market_id")
        batch_scope = scope_to_batch_keys(
            union_by_name(
                triggered, *(df.select("market_id") for df in incoming.values())
            ),
            "market_id",
        )
        if not batch_scope.ranges:
            return []
        # Buffered rows are always joined to the relevant markets later, so an exact filter here would only add shuffles.
        coarse_scope = within(triggered, "market_id")
        feed_rows = {
            feed_name: union_by_name(
                incoming[feed_name], store.read(FEEDS[feed_name].held, coarse_scope)
            )
            for feed_name in FEEDS
        }
        decided = materialize(
            store.read(TIMED_DECISIONS, batch_scope).select("market_id")
        )
        first_listings = earliest_per_key(
            triggered_scope(feed_rows["listing"]).drop("runners"),
            ["market_id"],
            LISTING_ORDER,
        )
        due = materialize(
            first_listings.filter(is_due)
            .join(decided, "market_id", "left_anti")
            .select("market_id", *SCHEDULE_COLUMNS)
        )

        changes = [] if due.isEmpty() else self._decide(due, feed_rows)
        join = choose_join(union_by_name(due, decided))
        for feed_name, (time_col, buffer_table, late_table) in FEEDS.items():
            due_market_rows = join(
                feed_rows[feed_name],
                due.selectExpr("market_id", "process_at AS decided_at"),
                "market_id",
            )
            decided_market_rows = join(
                incoming[feed_name], decided, "market_id", "left_semi"
            )
            late_rows = union_by_name(
                due_market_rows.filter(f"{time_col} > decided_at"),
                without_keys_of(
                    decided_market_rows,
                    store.read(buffer_table, within(decided, "market_id")),
                    buffer_table.key,
                ),
            )
            changes.append(
                append(
                    buffer_table,
                    join(incoming[feed_name], decided, "market_id", "left_anti"),
                )
            )
            changes.append(
                store.insert_new(
                    late_table,
                    late_rows.dropDuplicates(list(late_table.key)),
                    batch_scope,
                )
            )
        return changes

    def _decide(self, due: DataFrame, feed_rows: dict[str, DataFrame]) -> list[Change]:
        on_time_listings = choose_join(due)(
            feed_rows["listing"].drop(*SCHEDULE_COLUMNS), due, "market_id"
        ).filter("scan_ts <= process_at")
        listings = markets.with_grade_and_traps(
            latest_per_key(on_time_listings, ["market_id"], LISTING_ORDER)
        )
        listings = materialize(with_columns(listings, cutoff="process_at"))
        with_books = markets.join_books(
            listings, get_books_as_of(feed_rows["snapshot"], listings), "left"
        )
        assembled = materialize(markets.assemble_races(with_books))

        recording = Recording.of(
            self.store,
            assembled.select(*processing.ASSEMBLED_RACES.columns),
            self.scorer,
        )
        picks = materialize(
            processing.decide_races(
                recording.headers, recording.scored, self.rule, self.strategies
            )
        )
        decisions = assembled.join(
            picks.select("market_id", *processing.PICK_COLUMN_TYPES),
            "market_id",
            "left",
        )
        bets = recording.unless_stored(
            build_dry_run_bets(picks, placed_time="cutoff", series="TIMED")
        )
        return [
            append(TIMED_DECISIONS, decisions.fillna({"decision": "NO_DATA"})),
            *recording.changes(bets, self.rule),
        ]


def stream_timed_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval_minutes: int = 15,
    target_minutes: int = 1,
    replay: bool = True,
    lateness_seconds: float = 0,
    decide_at_end: bool = True,
    pace: Pace = Pace(),
    countries: Sequence[str] = COUNTRIES,
    rule: BettingRule | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Decide each market once, using the data available at its scheduled time, even if its feed is idle.

    By default the stored feeds are replayed in event-time order. With ``replay=False`` files are streamed as they
    arrive, and timers wait ``lateness_seconds`` for out-of-order rows; if ``pace`` keeps the stream running,
    wall-clock time also advances the timers. When the streams end, pending markets are decided unless
    ``decide_at_end`` is false. Every stake is stored as a simulated bet. Late rows do not affect decisions and are
    written to ``late_listings`` and ``late_prices``.
    """
    schedule = Schedule(interval_minutes, target_minutes)
    if replay and pace.every_seconds:
        raise ValueError(
            "a replay comes to an end; follow the feeds without it to keep running"
        )
    store = Store(spark, output_dir, data_dir)
    session = create_small_state_session(spark)
    query_name = (
        f"scheduler_{'replay' if replay else 'live' if pace.every_seconds else 'feeds'}"
    )
    watermark = WatermarkTracker(store, query_name, timedelta(seconds=lateness_seconds))
    scorer = scorer or TreeScorer.load(store.read(MODEL_TREES))
    strategies = None if rule else load_published_strategies(store, scorer)
    scheduler = Scheduler(
        store, watermark, scorer, rule or load_published_rule(store), strategies
    )

    catalogue, books = (
        (
            read_table(session, data_dir, table)
            if replay
            else read_stream(session, data_dir, table, pace)
        )
        for table in (MARKET_CATALOGUE, BOOK_PRICES)
    )
    listings = _LISTINGS.conform(
        classify_with_schedule(
            filter_starting_before_next_scan(catalogue, schedule, countries), schedule
        )
    )
    feeds = union_streams(
        "market_id", listing=listings, snapshot=to_price_history(books)
    )
    feeds = with_columns(feeds, time="coalesce(listing.scan_ts, snapshot.snapshot_ts)")
    feeds = (
        replay_as_stream(feeds, "time", store, query_name, pace) if replay else feeds
    )

    timer_requests = with_columns(
        select_stream_rows(feeds, "listing"),
        priority=array(unix_micros(to_zoned_timestamp("scan_ts")), "listing_id"),
    )
    timer_requests = watermark.watermarked(
        timer_requests, "process_at", "due", ahead=timedelta(minutes=interval_minutes)
    )
    watermarked_feeds = watermark.watermarked(
        (
            union_by_name(feeds, create_heartbeat_stream(session))
            if pace.every_seconds
            else feeds
        ),
        "time",
        "now",
    )
    events = union_by_name(
        watermarked_feeds.drop("now"),
        union_streams(
            "market_id", alarm=emit_expired_timers(timer_requests, ["market_id"])
        ),
    )
    run_stream(events, store, query_name, scheduler.advance, pace, output_mode="append")
    if decide_at_end and not pace.every_seconds:
        scheduler.finish()

    decisions = store.read(TIMED_DECISIONS)
    late_listings = store.read(FEEDS["listing"].late).select("market_id", "scan_ts")
    late_listings = choose_join(decisions)(
        late_listings, decisions.select("market_id", "process_at"), "market_id"
    )
    late_counts = late_listings.groupBy("market_id").agg(
        *named(late_listings="count_if(scan_ts > process_at)")
    )
    return decisions.join(late_counts, "market_id", "left").fillna({"late_listings": 0})
