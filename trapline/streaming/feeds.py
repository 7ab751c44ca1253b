"""Streaming jobs for the exchange feeds: market schedule, in-flight markets, cut-off books and price bars.

Rows can arrive days late and must still be processed, so no watermark permanently finalizes a key. Unbounded
state is therefore kept in the output tables rather than on the executors: each micro-batch reads only the
affected key ranges, merges in its own rows and writes those keys back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trapline.config import Schedule
from trapline.functions.expressions import with_columns
from trapline.functions.times import floor_time
from trapline.operators import books
from trapline.operators.markets import LISTING_ORDER, get_latest_listings, with_cutoff
from trapline.operators.rows import earliest_per_key, latest_per_key, without_keys_of
from trapline.operators.scheduling import (
    filter_starting_before_next_scan,
    classify_with_schedule,
)
from trapline.session import materialize
from trapline.sources.schemas import BOOK_PRICES, MARKET_CATALOGUE, TIME, Table
from trapline.sources.scopes import scope_to_batch_keys, within
from trapline.sources.store import Change, Store, append, read_table, upsert
from trapline.streaming.runner import (
    Pace,
    run_stream,
    create_small_state_session,
    select_stream_rows,
    union_streams,
    read_stream,
)
from trapline.streaming.timers import WatermarkTracker

MARKET_SCHEDULE = Table(
    "market_schedule",
    ("market_id",),
    dict(
        market_id="string",
        listing_id="bigint",
        session_id="string",
        scan_ts=TIME,
        race_time=TIME,
        schedule_class="string",
        process_at=TIME,
    ),
    ranged_by="market_id",
)

MARKETS_IN_FLIGHT = Table(
    "markets_in_flight",
    ("market_id", "race_time"),
    dict(market_id="string", race_time=TIME, cutoff=TIME),
    "market_id",
)

CUTOFF_BOOKS = Table(
    "cutoff_books",
    ("market_id",),
    dict(
        market_id="string",
        snapshot_id="bigint",
        snapshot_ts=TIME,
        runners=books.PRICED_RUNNERS_TYPE,
    ),
    ranged_by="market_id",
)

TICK = f"struct<snapshot_ts:{TIME},snapshot_id:bigint,price:double>"

PRICE_BARS = Table(
    "price_bars",
    books.BAR_KEY,
    dict(
        market_id="string",
        selection_id="bigint",
        bar_start=TIME,
        ticks="bigint",
        first_tick=TICK,
        last_tick=TICK,
        low_price="double",
        high_price="double",
    ),
    ranged_by="market_id",
)

PRICE_BAR_SNAPSHOTS = Table(
    "price_bar_snapshots",
    ("snapshot_id",),
    dict(snapshot_id="bigint", market_id="string", bar_start=TIME),
    ranged_by="market_id",
)


def stream_market_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Schedule each win market once, using the earliest catalogue scan that lists it as about to start."""
    store = Store(spark, output_dir)
    upcoming = filter_starting_before_next_scan(
        read_stream(spark, data_dir, MARKET_CATALOGUE, pace), schedule
    )

    def process_batch(batch_df: DataFrame) -> list[Change]:
        stored_schedule = store.read(
            MARKET_SCHEDULE, scope_to_batch_keys(batch_df, "market_id")
        )
        return [
            upsert(
                MARKET_SCHEDULE,
                earliest_per_key(
                    batch_df.unionByName(stored_schedule), ["market_id"], LISTING_ORDER
                ),
            )
        ]

    run_stream(
        MARKET_SCHEDULE.conform(classify_with_schedule(upcoming, schedule)),
        store,
        MARKET_SCHEDULE.name,
        process_batch,
        pace,
    )
    return store.read(MARKET_SCHEDULE)


def stream_markets_in_flight(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
    lateness_minutes: int = 30,
    pace: Pace = Pace(),
) -> DataFrame:
    """Emit each win market that is about to start, deduplicated by market and start time.

    A rescheduled market is emitted again. Spark evicts deduplication state once the scans are about
    ``lateness_minutes`` past a start time, so state stays bounded and on-time listings need no table lookup.
    Late listings are deduplicated against the output table instead, so none are lost.
    """
    store = Store(spark, output_dir)
    key = list(MARKETS_IN_FLIGHT.key)
    watermark = WatermarkTracker(
        store, MARKETS_IN_FLIGHT.name, timedelta(minutes=lateness_minutes)
    )

    def process_batch(batch_df: DataFrame) -> list[Change]:
        batch_df = materialize(batch_df, spark)
        is_late = watermark.has_passed("race_time")
        if batch_df.isEmpty():
            return []
        late_listings = select_stream_rows(batch_df, "seen").filter(is_late).distinct()
        new_late_listings = without_keys_of(
            late_listings,
            store.read(MARKETS_IN_FLIGHT, within(late_listings, "market_id")),
            key,
        )
        new_markets = with_cutoff(
            select_stream_rows(batch_df, "first")
            .filter(~is_late)
            .unionByName(new_late_listings),
            schedule.target_minutes,
        )
        return [
            append(MARKETS_IN_FLIGHT, new_markets),
            watermark.advanced(batch_df, "seen.race_time"),
        ]

    listings = filter_starting_before_next_scan(
        read_stream(
            create_small_state_session(spark), data_dir, MARKET_CATALOGUE, pace
        ),
        schedule,
    ).select(key)
    deduplicated = (
        watermark.watermarked(listings, "race_time", "start")
        .dropDuplicatesWithinWatermark(key)
        .drop("start")
    )
    run_stream(
        union_streams("market_id", seen=listings, first=deduplicated),
        store,
        MARKETS_IN_FLIGHT.name,
        process_batch,
        pace,
        "append",
    )
    return store.read(MARKETS_IN_FLIGHT)


def stream_cutoff_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_minutes: int = 1,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each listed market's book as of the cut-off, and return one row per runner.

    Assumes the catalogue is complete. To stream listings as well, use the continuous service.
    """
    store = Store(spark, output_dir)
    catalogue = read_table(spark, data_dir, MARKET_CATALOGUE)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        listings = with_cutoff(
            get_latest_listings(within(batch_df, "market_id")(catalogue), "race_time"),
            target_minutes,
        )
        new_books = materialize(
            CUTOFF_BOOKS.conform(
                books.get_books_as_of(batch_df, listings, books.best_prices)
            )
        )
        stored_books = store.read(
            CUTOFF_BOOKS, scope_to_batch_keys(new_books, "market_id")
        )
        return [
            upsert(
                CUTOFF_BOOKS,
                latest_per_key(
                    new_books.unionByName(stored_books),
                    ["market_id"],
                    books.SNAPSHOT_ORDER,
                ),
            )
        ]

    run_stream(
        read_stream(spark, data_dir, BOOK_PRICES, pace).drop("status"),
        store,
        CUTOFF_BOOKS.name,
        process_batch,
        pace,
    )
    return books.ticks(store.read(CUTOFF_BOOKS)).selectExpr(
        "market_id",
        "selection_id",
        "snapshot_id",
        "snapshot_ts",
        "runner_status",
        "ltp",
    )


def stream_price_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bar_minutes: int = 15,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate the price stream into OHLC bars of each runner's best back price."""
    store = Store(spark, output_dir)

    def process_batch(batch_df: DataFrame) -> list[Change]:
        # Duplicates share a market and timestamp, so only check processed snapshots in this batch's markets and bars.
        market_scope = within(batch_df, "market_id")
        affected_bars = batch_df.select("market_id", "bar_start").distinct()
        processed_snapshots, stored_bars = (
            store.read(table, market_scope).join(
                affected_bars, affected_bars.columns, "left_semi"
            )
            for table in (PRICE_BAR_SNAPSHOTS, PRICE_BARS)
        )
        new_snapshots = materialize(
            without_keys_of(
                batch_df.dropDuplicates(["snapshot_id"]),
                processed_snapshots,
                PRICE_BAR_SNAPSHOTS.key,
            )
        )
        return [
            append(PRICE_BAR_SNAPSHOTS, new_snapshots),
            upsert(
                PRICE_BARS,
                books.merge_bars(
                    books.ticks_to_bars(new_snapshots).unionByName(stored_bars)
                ),
            ),
        ]

    snapshots = books.best_prices(read_stream(spark, data_dir, BOOK_PRICES, pace)).drop(
        "status"
    )
    run_stream(
        with_columns(snapshots, bar_start=floor_time("snapshot_ts", bar_minutes)),
        store,
        PRICE_BARS.name,
        process_batch,
        pace,
    )
    return store.read(PRICE_BARS).selectExpr(
        *PRICE_BARS.key,
        "ticks",
        "first_tick.price AS open_price",
        "last_tick.price AS close_price",
        "low_price",
        "high_price",
    )
