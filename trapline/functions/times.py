"""Timestamp helpers. Timestamps are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    trunc,
    when,
)

from trapline.functions.expressions import ColumnExpr, column

# ISO 8601 timestamp with optional fractional seconds and UTC suffix. The capture group excludes the suffix.
TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+00:00)?\z"
)

# A session ID is the session's start time, formatted as YYYYMMDD_HHMMSS.
SESSION_ID_PATTERN = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Date and time columns derived from ``race_time``. Monday is day 0.
RACE_TIME_PARTS = {
    "race_date": "CAST(race_time AS DATE)",
    "race_hour": "hour(race_time)",
    "race_day_of_week": "weekday(race_time)",
    "is_weekend": "weekday(race_time) >= 5",
}


def parse_timestamp(text: ColumnExpr) -> Column:
    """Parse an ISO 8601 UTC timestamp from a feed or log; null for other formats and invalid dates."""
    return regexp_extract(column(text), TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def format_timestamp(timestamp: ColumnExpr) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips through :func:`parse_timestamp`."""
    return concat(translate(column(timestamp).cast("string"), " ", "T"), lit("Z"))


def parse_session_start(session_id: ColumnExpr) -> Column:
    """Parse the start time from a session ID; null if the ID is not a valid timestamp."""
    session_id_col = column(session_id)
    iso_timestamp = regexp_replace(
        session_id_col, SESSION_ID_PATTERN, "$1-$2-$3T$4:$5:$6"
    )
    return when(
        session_id_col.rlike(SESSION_ID_PATTERN), parse_timestamp(iso_timestamp)
    )


def format_session_id(start: ColumnExpr) -> Column:
    """Format a start time as a session ID."""
    return translate(substring(column(start).cast("string"), 1, 19), " -:", "_")


def to_zoned_timestamp(timestamp: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the time-zone-aware ``timestamp`` type that watermarks require."""
    return expr(f"timestamp_micros(({timestamp} - {EPOCH}) div INTERVAL 1 MICROSECOND)")


def minutes_interval(minutes: ColumnExpr | int) -> Column:
    """Return an interval of the given number of whole minutes."""
    return expr("INTERVAL 1 MINUTE") * (
        minutes if isinstance(minutes, int) else column(minutes)
    )


def seconds_between(start: ColumnExpr, end: ColumnExpr) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


def floor_time(timestamp: ColumnExpr, step_minutes: int) -> Column:
    """Round a timestamp down to the start of its ``step_minutes`` interval."""
    origin = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    step = minutes_interval(step_minutes)
    return origin + step * call_function("div", column(timestamp) - origin, step)


def month_start(timestamp: ColumnExpr) -> Column:
    return trunc(column(timestamp).cast("date"), "month")
