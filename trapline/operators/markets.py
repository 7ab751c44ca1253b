"""Build races from catalogue listings and price books."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from trapline.config import COUNTRIES, MARKET_TYPE, SPORT
from trapline.functions.expressions import with_columns
from trapline.functions.names import (
    UNKNOWN,
    extract_distance_metres,
    extract_grade,
    has_grade,
    parse_listed_runners,
    strip_november_dates,
)
from trapline.functions.times import minutes_interval, parse_timestamp
from trapline.operators.rows import latest_per_key

LISTING_ORDER = ("scan_ts", "listing_id")

# The columns that determine whether a listing is eligible for betting, and those needed to build a race.
SELECTION_COLUMNS = ("sport", "market_type", "country_code", "race_time")
RACE_COLUMNS = (
    *SELECTION_COLUMNS,
    "session_id",
    "market_name",
    "event_name",
    "venue",
    "runners",
)


def flatten_listings(catalogue: DataFrame) -> DataFrame:
    """Flatten ``event_info`` into top-level columns, parse ``race_time`` and add ``num_runners``."""
    return with_columns(
        catalogue.selectExpr("*", "event_info.*"),
        race_time=parse_timestamp("market_start_time"),
        num_runners="coalesce(array_size(runners.selection_id), 0)",
    )


def get_latest_listings(catalogue: DataFrame, *columns: str) -> DataFrame:
    """Return the latest listing for each market, with the given columns from :func:`flatten_listings`."""
    listings = flatten_listings(catalogue).selectExpr(
        "market_id", *LISTING_ORDER, *columns
    )
    return latest_per_key(listings, ["market_id"], LISTING_ORDER)


def is_win_market(countries: Sequence[str] = COUNTRIES) -> Column:
    """Return a predicate for greyhound win markets in the given countries that have a valid start time."""
    condition = f"contains(sport, '{SPORT}') AND market_type = '{MARKET_TYPE}' AND race_time IS NOT NULL"
    return expr(condition) & col("country_code").isin(*countries)


def filter_win_markets(
    listings: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    return listings.filter(is_win_market(countries))


def with_cutoff(listings: DataFrame, target_minutes: int | str) -> DataFrame:
    """Add ``cutoff``, the market's betting decision time. ``target_minutes`` is a number or a column name."""
    return with_columns(
        listings, cutoff=col("race_time") - minutes_interval(target_minutes)
    )


def with_header(listings: DataFrame) -> DataFrame:
    """Fill null race header columns with defaults and add ``distance``. ``status`` comes from the market's book."""
    return with_columns(
        listings,
        market_name="coalesce(market_name, '')",
        venue=f"coalesce(venue, '{UNKNOWN}')",
        country_code="coalesce(country_code, 'GB')",
        status="coalesce(status, 'UNKNOWN')",
        distance=extract_distance_metres("market_name"),
    )


def with_grade(listings: DataFrame, match_event_months: bool = True) -> DataFrame:
    """Add ``race_grade`` and its ``grade_source``, parsed from the market name or, failing that, the event name.

    The logged history, and so every model trained on it, grades an otherwise ungraded race on
    '27th Nov' as Novice. Pass ``match_event_months=False`` to ignore such dates.
    """
    event_text = (
        "event_name" if match_event_months else strip_november_dates("event_name")
    )
    with_source = with_columns(
        listings,
        grade_source=f"""CASE WHEN {has_grade("market_name")} THEN 'market'
                              WHEN {has_grade(event_text)} THEN 'event' ELSE 'none' END""",
    )
    with_text = with_columns(
        with_source, _text=f"IF(grade_source = 'market', market_name, {event_text})"
    )
    return with_columns(with_text, race_grade=extract_grade("_text")).drop("_text")


def with_trap_numbers(listings: DataFrame) -> DataFrame:
    """Derive the position, trap number and cleaned name of each runner in ``runners``."""
    return with_columns(listings, runners=parse_listed_runners("runners"))


def join_books(listings: DataFrame, books: DataFrame, how: str = "inner") -> DataFrame:
    """Join each listing to the price book at its cutoff, renaming the book's ``runners`` to ``book``."""
    return listings.join(
        books.withColumnRenamed("runners", "book"), ["market_id", "cutoff"], how
    )


def with_field_runners(markets: DataFrame, *extra_fields: str) -> DataFrame:
    """Filter the ``runners`` from :func:`with_trap_numbers` to those in the ``book``, using the race record schema.

    Both arrays are in the same row, so runners are matched without a shuffle. ``extra_fields``
    names additional fields to keep from the listed runners.
    """
    extra_fields_sql = "".join(f", listed.{name} AS {name}" for name in extra_fields)
    return with_columns(
        markets,
        num_runners="coalesce(array_size(array_intersect(runners.selection_id, book.selection_id)), 0)",
        runners=f"""coalesce(flatten(transform(runners, listed -> transform(
            filter(book, priced -> priced.selection_id = listed.selection_id),
            priced -> struct(
                listed.selection_id AS selection_id,
                listed.runner_name AS runner_name,
                listed.trap AS trap,
                priced.ltp AS ltp,
                priced.runner_status AS status{extra_fields_sql})))), array())""",
    ).drop("book")


def with_grade_and_traps(listings: DataFrame) -> DataFrame:
    """Add the race grade and trap numbers parsed from each listing's text."""
    return with_grade(with_trap_numbers(listings))


def assemble_races(markets: DataFrame) -> DataFrame:
    """Convert parsed listings joined with their books to the race record schema, using the cutoff as ``fetch_time``."""
    return with_columns(
        with_header(with_field_runners(markets)),
        record_id="listing_id",
        fetch_time="cutoff",
    )


def parse_race_records(race_records: DataFrame) -> DataFrame:
    """Parse ``race_time``, drop records where it is missing or invalid, and deduplicate by ``record_id``."""
    records = with_columns(race_records, race_time=parse_timestamp("race_time")).filter(
        "race_time IS NOT NULL"
    )
    return records.dropDuplicates(["record_id"])


def explode_runners(races: DataFrame) -> DataFrame:
    """Explode races to one row per runner. ``runner_no`` is the runner's index in the original array."""
    # A plain posexplode makes Spark infer a filter that would evaluate the runners array a second time.
    runners = races.selectExpr("*", "posexplode_outer(runners) AS (runner_no, runner)")
    return with_columns(
        runners.filter("runner_no IS NOT NULL"),
        selection_id="runner.selection_id",
        runner_name="runner.runner_name",
        trap="runner.trap",
        runner_odds="runner.ltp",
        runner_status="runner.status",
    ).drop("runners", "runner")
