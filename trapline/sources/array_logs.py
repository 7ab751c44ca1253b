"""Read betting process logs stored as one JSON array per file. Each file is cumulative and repeats earlier records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    transform,
    when,
)

from trapline.functions.expressions import with_columns, named
from trapline.functions.money import AMOUNT_TYPE
from trapline.functions.times import parse_timestamp, parse_session_start

# Record schema of each log. Other fields, such as the exchange's response, are ignored during parsing.
BET_RECORD_SCHEMA = """bet_id string, market_id string, selection_id bigint, runner_name string, runner_odds double,
    stake double, status string, strategy string, strategy_subtype string, win_probability double,
    expected_value double, placed_time string, message string, winner_selection_id bigint, won boolean,
    returns double, profit double, result_checked_time string"""
PREDICTION_RECORD_SCHEMA = """prediction_time string, market_id string, selection_id bigint, runner_name string,
    trap double, odds double, win_probability double, win_probability_raw double, venue string, race_time string,
    distance int, race_grade string, num_runners int"""
RACE_RECORD_SCHEMA = """fetch_time string, market_id string, market_name string, event_name string, venue string,
    country_code string, race_time string, status string, distance int, race_grade string,
    runners array<map<string,string>>, winner_selection_id bigint, winner_name string, winner_odds double,
    result_checked_time string"""

# A random JSON key, so it cannot collide with the contents of any input file.
SENTINEL = f"seal_{uuid.uuid4().hex}"

# Defaults for keys that are missing from a runner. Explicit nulls are preserved.
DEFAULT_TRAP = 0
DEFAULT_PRICE = 10.0

FILE_ORDER = ("saved_at", "file_path")
RECORD_ORDER = (*FILE_ORDER, "position")

# Failed orders and records without an id do not count as bets.
IS_BET = "bet_id IS NOT NULL AND NOT status <=> 'ERROR'"


def read_log_folder(
    spark: SparkSession, path: str, log_name: str, default_session: str
) -> DataFrame:
    """Recursively read ``*<log_name>_<YYYYMMDD_HHMMSS>.json`` files, one row per file, as in ``bet_log_files``.

    The session id comes from the file's ``session_<id>`` parent directory, falling back to ``default_session``.
    """
    files = spark.read.text(
        path,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{log_name}_*.json",
    )
    session_from_path = expr(
        "nullif(regexp_extract(_metadata.file_path, 'session_([^/]+)/[^/]+$', 1), '')"
    )
    return files.select(
        *named(
            file_path="_metadata.file_path",
            session_id=coalesce(session_from_path, lit(default_session)),
            saved_at=parse_session_start(
                r"regexp_extract(_metadata.file_name, r'(\d{8}_\d{6})\.json$', 1)"
            ),
            json_text="value",
        )
    ).where("saved_at IS NOT NULL")


def parse_logs(
    files: DataFrame, record_schema: str = BET_RECORD_SCHEMA, allow_nan: bool = False
) -> DataFrame:
    """Add a ``records`` column, which is null unless the whole text is one complete JSON array of objects."""
    # On its own, from_json accepts a single object as an array and ignores trailing text. Inside this envelope,
    # the sentinel is the second of two arrays only if the text is exactly one array.
    envelope = concat(
        lit(f'{{"{SENTINEL}":['), "json_text", lit(f',[{{"{SENTINEL}":true}}]]}}')
    )
    options = {
        "allowSingleQuotes": False,
        "allowNonNumericNumbers": allow_nan,
        "columnNameOfCorruptRecord": "damaged",
    }
    parsed = from_json(
        envelope,
        f"{SENTINEL} array<array<struct<{record_schema}, {SENTINEL} boolean>>>, damaged string",
        options,
    )
    # Filters are not pushed down through a generator, so each file is parsed only once.
    unwrapped = files.select("*", inline(array(parsed)).alias("arrays", "damaged"))
    is_single_array = (
        f"damaged IS NULL AND size(arrays) = 2 AND get(get(arrays, 1), 0).{SENTINEL}"
    )
    is_valid = expr(
        f"{is_single_array} AND NOT exists(get(arrays, 0), record -> record IS NULL)"
    )
    records = transform(get("arrays", 0), lambda record: record.dropFields(SENTINEL))
    return with_columns(unwrapped, records=when(is_valid, records)).drop(
        "arrays", "damaged"
    )


def select_unreadable_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed to parse, flagged for quarantine."""
    return with_columns(
        parsed.where("records IS NULL"), violations="array('UNREADABLE')"
    )


def _explode_records(parsed: DataFrame) -> DataFrame:
    records = parsed.selectExpr(
        "session_id", *FILE_ORDER, "posexplode(records) AS (position, record)"
    )
    return records.selectExpr("session_id", *RECORD_ORDER, "record.*")


def bet_records(parsed: DataFrame) -> DataFrame:
    """Explode the readable bet logs into one row per record, cast to the column types of the bets table."""
    return with_columns(
        _explode_records(parsed).withColumnRenamed("returns", "payout"),
        **{
            name: f"try_cast({name} AS {AMOUNT_TYPE})"
            for name in ("runner_odds", "stake", "payout", "profit")
        },
        placed_time=parse_timestamp("placed_time"),
        result_checked_time=parse_timestamp("result_checked_time"),
    )


def prediction_records(parsed: DataFrame) -> DataFrame:
    """Explode the readable prediction logs into one row per record. They came through pandas, so NaN means null."""
    return with_columns(
        _explode_records(parsed),
        **{
            name: f"nanvl({name}, NULL)"
            for name in ("odds", "win_probability", "win_probability_raw")
        },
        trap="try_cast(nanvl(trap, NULL) AS INT)",
        prediction_time=parse_timestamp("prediction_time"),
    )


def race_records(parsed: DataFrame) -> DataFrame:
    """Explode the readable race logs into one row per record. A missing runner list becomes an empty array."""
    return with_columns(
        _explode_records(parsed),
        fetch_time=parse_timestamp("fetch_time"),
        result_checked_time=parse_timestamp("result_checked_time"),
        runners=f"""transform(coalesce(runners, array()), r -> struct(
            try_cast(r['selection_id'] AS BIGINT) AS selection_id,
            r['runner_name'] AS runner_name,
            IF(map_contains_key(r, 'trap'), try_cast(r['trap'] AS INT), {DEFAULT_TRAP}) AS trap,
            IF(map_contains_key(r, 'ltp'), nanvl(try_cast(r['ltp'] AS DOUBLE), NULL), {DEFAULT_PRICE}) AS ltp,
            r['status'] AS status))""",
    )
