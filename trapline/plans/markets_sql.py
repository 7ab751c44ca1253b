"""DuckDB SQL reference queries for :mod:`trapline.plans.markets`."""

from trapline.functions.names import GRADE_WORD_PATTERNS, UNANCHORED_GRADE_PATTERNS
from trapline.plans.common_sql import (
    DISTANCE_CLASS,
    IS_WIN_MARKET,
    LISTINGS,
    LATEST_LISTINGS,
    ONE_MINUTE_BEFORE,
    TIME_PARTS,
    WIN_MARKETS,
    books_at,
)

UPCOMING_MARKETS = f"""
WITH midnights AS (
    SELECT DISTINCT CAST(unnest([CAST(race_time AS DATE) - 1, CAST(race_time AS DATE)]) AS TIMESTAMP) AS scan_time
    FROM {WIN_MARKETS})
SELECT scan_time, market_id, market_name, event_name, venue, country_code, race_time,
       CAST(coalesce(len(runners), 0) AS INT) AS num_runners
FROM midnights JOIN {WIN_MARKETS} ON race_time BETWEEN scan_time AND scan_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY scan_time ORDER BY race_time, market_id) <= 1000
"""

SCHEDULE_MARKETS = f"""
WITH timed AS (
    SELECT l.*, coalesce(scan_interval_minutes, 15) AS every, coalesce(target_minutes_before_race, 1) AS target,
           race_time - to_minutes(target) AS due
    FROM {LISTINGS} l LEFT JOIN sessions USING (session_id) WHERE {IS_WIN_MARKET})
SELECT listing_id, session_id, scan_ts, market_id, (epoch_us(due) - epoch_us(scan_ts)) / 1e6 AS delay_seconds,
       CASE WHEN target >= every THEN 'BAD_CONFIG' WHEN delay_seconds < 0 THEN 'IMMEDIATE'
            WHEN delay_seconds > 60 * every THEN 'DEFER' ELSE 'SCHEDULED' END AS schedule_class,
       CASE schedule_class WHEN 'IMMEDIATE' THEN scan_ts WHEN 'SCHEDULED' THEN due END AS process_at
FROM timed
"""

SCAN_SUMMARY = f"""
WITH seen AS (
    SELECT session_id, scan_ts, market_id, {ONE_MINUTE_BEFORE} AS due FROM {LISTINGS} WHERE {IS_WIN_MARKET}
    QUALIFY row_number() OVER (PARTITION BY session_id, scan_ts, market_id ORDER BY listing_id DESC) = 1),
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM seen e WHERE e.session_id = s.session_id AND e.market_id = s.market_id
        AND e.scan_ts < s.scan_ts AND e.due > s.scan_ts AND e.due <= e.scan_ts + INTERVAL 900 SECOND) AS waiting
    FROM seen s)
SELECT session_id, scan_ts, count(*) AS found, count(*) FILTER (NOT waiting) AS newly_scheduled,
       count(*) FILTER (waiting) AS already_scheduled,
       count(*) FILTER (NOT waiting AND due < scan_ts) AS processed_now,
       count(*) FILTER (NOT waiting AND due > scan_ts + INTERVAL 900 SECOND) AS "deferred"
FROM marked GROUP BY ALL
"""

NEW_MARKETS = f"""
SELECT market_id, race_time, coalesce(venue, 'Unknown') AS venue, first_seen, sessions_seen,
       market_id IN (SELECT market_id FROM {books_at(ONE_MINUTE_BEFORE)}) AS has_snapshot
FROM {WIN_MARKETS} JOIN (
    SELECT market_id, min(scan_ts) AS first_seen, count(DISTINCT session_id) AS sessions_seen
    FROM market_catalogue GROUP BY ALL) USING (market_id)
WHERE market_id NOT IN (SELECT market_id FROM races)
"""

RACE_HEADERS = rf"""
SELECT market_id, coalesce(market_name, '') AS market_name, event_name, coalesce(venue, 'Unknown') AS venue,
       coalesce(country_code, 'GB') AS country_code, race_time, {TIME_PARTS},
       coalesce(try_cast(regexp_extract(l.market_name, '(\d+)m', 1) AS INT), 450) AS distance,
       {DISTANCE_CLASS} AS distance_class, coalesce(b.status, 'UNKNOWN') AS status
FROM {LATEST_LISTINGS} l LEFT JOIN {books_at(ONE_MINUTE_BEFORE)} b USING (market_id)
"""


def _extract_grade(column: str) -> str:
    word_patterns = [
        (rf"(?:^|[^\pL\pN_])(?:{word})(?:$|[^\pL\pN_])", grade)
        for word, grade in GRADE_WORD_PATTERNS
    ]
    branches = (
        f"WHEN regexp_matches({column}, '(?i){pattern}') "
        f"THEN replace('{grade}', '#', regexp_extract({column}, '(?i){pattern}', {grade.count('#')}))"
        for pattern, grade in (*UNANCHORED_GRADE_PATTERNS, *word_patterns)
    )
    return f"CASE {' '.join(branches)} END"


RACE_GRADES = f"""
SELECT market_id, coalesce(by_market, by_event, 'Unknown') AS race_grade,
       CASE WHEN by_market IS NOT NULL THEN 'market' WHEN by_event IS NOT NULL THEN 'event'
            ELSE 'none' END AS grade_source
FROM (SELECT market_id, {_extract_grade("market_name")} AS by_market, {_extract_grade("event_name")} AS by_event
      FROM {LATEST_LISTINGS})
"""

RUNNER_TRAPS = rf"""
WITH listed AS (
    SELECT market_id, unnest(runners) AS r, CAST(generate_subscripts(runners, 1) - 1 AS INT) AS pos
    FROM {LATEST_LISTINGS}),
clues AS (
    SELECT *, coalesce(nullif(r.metadata['CLOTH_NUMBER'], ''), nullif(r.metadata['STALL_DRAW'], '')) AS stated,
           regexp_extract(r.runner_name, '(?s)^(\d+)\.\s*(\S.*)$', ['digits', 'rest']) AS parts,
           CASE WHEN stated IS NOT NULL THEN 'metadata' WHEN parts['digits'] <> '' THEN 'name'
                ELSE 'none' END AS trap_source
    FROM listed)
SELECT market_id, r.selection_id, pos, IF(trap_source = 'name', parts.rest, r.runner_name) AS runner_name,
       CASE WHEN trap_source = 'name' THEN nullif(try_cast(parts.digits AS INT), 0)
            WHEN regexp_full_match(stated, '\d+') THEN try_cast(stated AS INT) END AS trap, trap_source
FROM clues
"""


def runners_at(cutoff: str) -> str:
    return f"""
    SELECT t.market_id, selection_id, pos, runner_name, trap, r.ex.available_to_back[1].price AS ltp,
           r.status AS runner_status, snapshot_id, snapshot_ts
    FROM ({RUNNER_TRAPS}) t JOIN (SELECT *, unnest(runners) AS r FROM {books_at(cutoff)}) b
    ON t.market_id = b.market_id AND t.selection_id = r.selection_id"""


ASSEMBLE_RUNNERS = runners_at(ONE_MINUTE_BEFORE)
