"""Price book operators: best prices, as-of snapshots and race winners."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from trapline.config import RESULT_DELAY_MINUTES
from trapline.functions.expressions import with_columns, named
from trapline.functions.times import minutes_interval
from trapline.operators.joins import (
    fits_broadcast,
    choose_join_by_count,
    apply_bloom_filter,
)
from trapline.operators.rows import earliest_per_key, latest_per_key
from trapline.session import materialize

SNAPSHOT_ORDER = ("snapshot_ts", "snapshot_id")

# Data type of the ``runners`` column returned by :func:`best_prices`.
PRICED_RUNNERS_TYPE = (
    "array<struct<selection_id:bigint,runner_status:string,ltp:double>>"
)

# Selection id of the first runner with status WINNER. Reads only two nested fields, so prices are pruned.
WINNER = "get(runners.selection_id, CAST(array_position(runners.status, 'WINNER') AS INT) - 1)"

BAR_KEY = ("market_id", "selection_id", "bar_start")


def best_prices(books: DataFrame) -> DataFrame:
    """Replace each runner's price ladder with ``ltp``, its best back price or null."""
    return with_columns(
        books,
        runners="""transform(runners, r -> struct(
            r.selection_id AS selection_id,
            r.status AS runner_status,
            get(r.ex.available_to_back, 0).price AS ltp))""",
    )


def ticks(priced_books: DataFrame) -> DataFrame:
    """Explode the output of :func:`best_prices` into one row per snapshot and runner."""
    # Use inline_outer: with inline, Spark infers a filter that evaluates every price a second time.
    return (
        priced_books.selectExpr("*", "inline_outer(runners)")
        .filter("selection_id IS NOT NULL")
        .drop("runners")
    )


def get_books_as_of(
    books: DataFrame,
    cutoffs: DataFrame,
    project: Callable[[DataFrame], DataFrame] = lambda books: books,
) -> DataFrame:
    """Return the latest snapshot at or before the cutoff for each ``market_id`` and ``cutoff``.

    Snapshots are selected using only their ids and timestamps. The full rows are then fetched, and ``project`` narrows
    them before any shuffle. If the selection is too large to broadcast, a Bloom filter drops most other rows at the scan.
    """
    key_columns = ["market_id", "cutoff"]
    cutoffs = cutoffs.select(*key_columns)
    bounds = (
        "count(*)",
        "min(market_id)",
        "max(market_id)",
        "CAST(max(cutoff) AS STRING)",
    )
    count, min_id, max_id, latest_cutoff = cutoffs.selectExpr(*bounds).first()
    # Market ids increase over time, so filtering on an id range lets the scan skip older and newer files.
    time_filter = col("snapshot_ts") <= lit(latest_cutoff).cast("timestamp_ntz")
    books = books.filter(col("market_id").between(min_id, max_id) & time_filter)
    join = choose_join_by_count(count)
    candidates = join(
        books.select("market_id", *SNAPSHOT_ORDER), cutoffs, "market_id"
    ).filter("snapshot_ts <= cutoff")
    latest = latest_per_key(candidates, key_columns, SNAPSHOT_ORDER).select(
        "snapshot_id", "cutoff"
    )
    if fits_broadcast(count):
        return project(join(books, latest, "snapshot_id")).dropDuplicates(key_columns)
    latest = materialize(latest)
    return join(
        project(apply_bloom_filter(books, latest, "snapshot_id")), latest, "snapshot_id"
    ).dropDuplicates(key_columns)


def get_result_snapshots(books: DataFrame) -> DataFrame:
    """The snapshots that name a winner, reduced to their ids, time and ``winner_selection_id``."""
    with_winner = books.filter("array_contains(runners.status, 'WINNER')")
    return with_winner.selectExpr(
        "market_id", *SNAPSHOT_ORDER, f"{WINNER} AS winner_selection_id"
    )


def get_result_scan_bounds(due_checks: DataFrame) -> tuple[int, Column]:
    """Return the number of result checks (``market_id``, ``_due``) and a predicate covering all matching snapshots.

    Checks are grouped into periods that double in length going back in time, and each period contributes a market id
    range and a minimum timestamp. Market ids increase over time, so a race that has been pending for months adds its
    own files to the scan, but not those of every race since.
    """
    bounds = dict(
        checks="count(*)",
        first="min(market_id)",
        last="max(market_id)",
        since="CAST(min(_due) AS STRING)",
    )
    by_day = (
        due_checks.filter("_due IS NOT NULL")
        .groupBy(*named(day="unix_date(CAST(_due AS DATE))"))
        .agg(*named(**bounds))
    )
    days = sorted(by_day.collect())
    scan_filter = lit(False)
    for _, period in groupby(days, lambda row: (days[-1].day - row.day).bit_length()):
        *_, min_ids, max_ids, due_times = zip(*period)
        time_filter = col("snapshot_ts") >= lit(due_times[0]).cast("timestamp_ntz")
        scan_filter |= (
            col("market_id").between(min(min_ids), max(max_ids)) & time_filter
        )
    return sum(day.checks for day in days), scan_filter


def get_first_results_after_delay(
    results: DataFrame, races: DataFrame, delay_minutes: int = RESULT_DELAY_MINUTES
) -> DataFrame:
    """Return each race's first result snapshot at or after its check is due. Later amendments are ignored.

    The predicate from :func:`get_result_scan_bounds` is pushed down, so checking a few races reads only a few files.
    """
    due_checks = races.select(
        "market_id", (col("race_time") + minutes_interval(delay_minutes)).alias("_due")
    )
    count, scan_filter = get_result_scan_bounds(due_checks)
    eligible = choose_join_by_count(count)(
        results.filter(scan_filter), due_checks, "market_id"
    ).filter("snapshot_ts >= _due")
    return earliest_per_key(eligible.drop("_due"), ["market_id"], SNAPSHOT_ORDER)


def get_final_winners(books: DataFrame) -> DataFrame:
    """Return each market's latest reported result, flagging dead heats and amendments."""
    snapshots = books.select(
        "market_id",
        "status",
        *named(
            taken="struct(snapshot_ts, snapshot_id)",
            winner=WINNER,
            winners="size(filter(runners.status, status -> status = 'WINNER'))",
        ),
    )
    markets = snapshots.groupBy("market_id").agg(
        *named(
            result="max(IF(winner IS NULL, NULL, struct(taken, winner, winners)))",
            amended="coalesce(min(winner) <> max(winner), false)",
            last_status="max_by(status, taken)",
        )
    )
    return markets.selectExpr(
        "market_id",
        "result.winner AS winner_selection_id",
        "result.taken.snapshot_ts AS result_ts",
        "coalesce(result.winners, 0) AS winners",
        "amended",
        "last_status",
    )


def ticks_to_bars(priced_books: DataFrame) -> DataFrame:
    """Convert each priced tick to a single-tick bar for :func:`merge_bars`. Requires a ``bar_start`` column."""
    priced_ticks = ticks(priced_books).filter("ltp IS NOT NULL")
    tick_expr = "struct(snapshot_ts, snapshot_id, ltp AS price)"
    return priced_ticks.select(
        *BAR_KEY,
        *named(
            ticks="1L",
            first_tick=tick_expr,
            last_tick=tick_expr,
            low_price="ltp",
            high_price="ltp",
        ),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars for the same runner and period. The result is independent of row order."""
    return bars.groupBy(*BAR_KEY).agg(
        *named(
            ticks="sum(ticks)",
            first_tick="min(first_tick)",
            last_tick="max(last_tick)",
            low_price="min(low_price)",
            high_price="max(high_price)",
        )
    )
