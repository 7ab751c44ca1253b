"""Ingest JSON files into tables: exchange feeds from the landing zone and logs saved by a betting process."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapline.functions.expressions import named
from trapline.operators.books import best_prices, ticks
from trapline.operators.markets import flatten_listings
from trapline.operators.rows import union_by_name, without_keys_of
from trapline.operators.validation import (
    LISTING_RULES,
    filter_valid,
    refused,
    with_violations,
)
from trapline.sources.array_logs import read_log_folder
from trapline.sources.landing import bad_lines_table, parse_lines
from trapline.sources.schemas import (
    BET_LOG_FILES,
    MARKET_BOOKS,
    MARKET_CATALOGUE,
    PREDICTION_LOG_FILES,
    RACE_LOG_FILES,
    TIME,
    Table,
)
from trapline.sources.scopes import scope_to_batch_keys, within
from trapline.sources.store import Store, append, read_table

PRICE_TICKS = Table(
    "price_ticks",
    ("snapshot_id", "selection_id"),
    dict(
        snapshot_id="bigint",
        snapshot_ts=TIME,
        market_id="string",
        status="string",
        selection_id="bigint",
        runner_status="string",
        ltp="double",
    ),
)


def ingest_catalogue(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid landed listings into ``market_catalogue``, and quarantine invalid listings and malformed lines.

    Returns one row per landed listing, with its number of copies and its validation outcome.
    """
    store = Store(spark, output_dir)
    parsed = parse_lines(spark.read.text(landing_dir), MARKET_CATALOGUE)
    listings = with_violations(flatten_listings(parsed.rows), LISTING_RULES)
    store.commit(
        store.insert_new(MARKET_CATALOGUE, filter_valid(listings)),
        store.insert_new(MARKET_CATALOGUE.quarantine(), refused(listings)),
        store.insert_new(bad_lines_table(MARKET_CATALOGUE), parsed.bad_lines),
    )
    return listings.selectExpr(
        "listing_id",
        "market_id",
        "market_name",
        "venue",
        "race_time",
        "num_runners",
        "coalesce(array_size(filter(runners.metadata, m -> m['CLOTH_NUMBER'] <> '')), 0) AS cloth_numbers",
        "copies",
        "coalesce(get(violations, 0), 'ACCEPTED') AS outcome",
    )


def ingest_books(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    *,
    catalogue_dir: str | None = None,
) -> DataFrame:
    """Append new snapshots of listed markets to ``market_books``, and one row per runner to ``price_ticks``.

    A market is listed if it is in the catalogue in ``catalogue_dir``, which defaults to the output directory.
    Returns the count, time range and price range of the stored ticks for each runner.
    """
    store = Store(spark, output_dir)
    catalogue = read_table(spark, catalogue_dir or store.folder.path, MARKET_CATALOGUE)
    parsed = parse_lines(spark.read.text(landing_dir), MARKET_BOOKS)
    existing = store.read(MARKET_BOOKS, within(parsed.rows, "snapshot_ts"))
    new_snapshots = without_keys_of(
        scope_to_batch_keys(catalogue, "market_id")(parsed.rows),
        existing,
        MARKET_BOOKS.key,
    )
    store.commit(
        append(MARKET_BOOKS, new_snapshots),
        append(PRICE_TICKS, ticks(best_prices(new_snapshots))),
        store.insert_new(bad_lines_table(MARKET_BOOKS), parsed.bad_lines),
    )
    return (
        store.read(PRICE_TICKS)
        .groupBy("market_id", "selection_id")
        .agg(
            *named(
                ticks="count(*)",
                priced_ticks="count(ltp)",
                first_ts="min(snapshot_ts)",
                last_ts="max(snapshot_ts)",
                min_price="min(ltp)",
                max_price="max(ltp)",
            )
        )
    )


def ingest_log_files(
    spark: SparkSession,
    logs_dir: str,
    output_dir: str | None = None,
    *,
    session_id: str = "imported",
) -> DataFrame:
    """Ingest a betting process's logs under ``logs_dir`` into the three log file tables, and return the file list.

    File names match ``*races_``, ``*predictions_`` or ``*bets_placed_``, followed by ``YYYYMMDD_HHMMSS.json``. Files
    outside a ``session_<id>`` directory are assigned ``session_id``. ``import_saved_logs`` then loads their records.
    """
    store = Store(spark, output_dir)
    tables = {
        "races": RACE_LOG_FILES,
        "predictions": PREDICTION_LOG_FILES,
        "bets_placed": BET_LOG_FILES,
    }
    files = [
        read_log_folder(spark, logs_dir, log_name, session_id) for log_name in tables
    ]
    store.commit(*map(store.insert_new, tables.values(), files))
    return union_by_name(*files).drop("json_text")
