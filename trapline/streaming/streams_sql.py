"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from trapline.plans.backtests_sql import PROFIT_EXPR
from trapline.plans.betting_sql import decisions_at
from trapline.plans.common_sql import (
    IS_WIN_MARKET,
    LISTINGS,
    LATEST_LISTINGS,
    ONE_MINUTE_BEFORE,
    DEDUPED_SNAPSHOTS,
    WIN_MARKETS,
    WINNERS,
    books_at,
    to_money,
    race_results_sql,
)
from trapline.plans.rescoring_sql import BET_CONFIRMED_STRATEGIES
from trapline.plans.settlement_sql import BET_OUTCOME, BET_TERMS

RUN_CONTINUOUS_STREAM = f"""
SELECT market_id, race_time, selection_id, runner_odds, calibrated_prob AS win_probability,
       decision AS strategy_subtype, stake, selection_id = winner_selection_id AS won,
       CAST({PROFIT_EXPR} AS DECIMAL(10, 2)) AS profit
FROM {decisions_at(ONE_MINUTE_BEFORE)} LEFT JOIN {race_results_sql(WIN_MARKETS)} USING (market_id) WHERE stake IS NOT NULL
"""

SERVE_CONFIRMED_STRATEGIES = f"""
SELECT market_id, selection_id, session_id, race_time, b.* EXCLUDE (market_id, selection_id), winner_selection_id,
       selection_id = winner_selection_id AS won, CAST({PROFIT_EXPR} AS DECIMAL(10, 2)) AS profit
FROM ({BET_CONFIRMED_STRATEGIES}) b JOIN {WIN_MARKETS} USING (market_id)
LEFT JOIN {race_results_sql(WIN_MARKETS)} USING (market_id)
"""

_UPCOMING_LISTINGS = f"""(
    SELECT * FROM {LISTINGS} WHERE {IS_WIN_MARKET} AND race_time BETWEEN scan_ts AND scan_ts + INTERVAL 15 MINUTE)"""

STREAM_MARKETS_IN_FLIGHT = f"""
SELECT DISTINCT market_id, race_time, {ONE_MINUTE_BEFORE} AS cutoff FROM {_UPCOMING_LISTINGS}
"""

STREAM_MARKET_SCHEDULE = f"""
SELECT market_id, listing_id, session_id, scan_ts, race_time,
       IF({ONE_MINUTE_BEFORE} < scan_ts, 'IMMEDIATE', 'SCHEDULED') AS schedule_class,
       greatest({ONE_MINUTE_BEFORE}, scan_ts) AS process_at
FROM {_UPCOMING_LISTINGS} QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY scan_ts, listing_id) = 1
"""

# The inner query shadows ``market_catalogue`` with only the listings scanned at or before ``process_at``.
STREAM_TIMED_DECISIONS = f"""
WITH scheduled AS (SELECT market_id, session_id, schedule_class, process_at FROM ({STREAM_MARKET_SCHEDULE})),
known AS MATERIALIZED (
    SELECT c.*, process_at FROM market_catalogue c JOIN scheduled USING (market_id)
    WHERE scan_ts <= process_at AND listing_id IN (SELECT listing_id FROM {_UPCOMING_LISTINGS})),
late AS (
    SELECT market_id, count(*) FILTER (scan_ts > process_at) AS late_listings
    FROM {_UPCOMING_LISTINGS} JOIN scheduled USING (market_id) GROUP BY 1)
SELECT * FROM scheduled JOIN (
    WITH market_catalogue AS (FROM known)
    SELECT market_id, listing_id, l.race_time, snapshot_id, coalesce(num_runners, 0) AS num_runners, selection_id,
           runner_odds, calibrated_prob AS win_probability, coalesce(decision, 'NO_DATA') AS decision, stake
    FROM {LATEST_LISTINGS} l LEFT JOIN {books_at("process_at")} USING (market_id)
    LEFT JOIN {decisions_at("process_at")} USING (market_id)) USING (market_id)
JOIN late USING (market_id)
"""

STREAM_CUTOFF_PRICES = f"""
SELECT market_id, r.selection_id, snapshot_id, snapshot_ts, r.status AS runner_status,
       r.ex.available_to_back[1].price AS ltp
FROM (SELECT *, unnest(runners) AS r FROM {books_at(ONE_MINUTE_BEFORE)})
"""

STREAM_PRICE_BARS = f"""
SELECT market_id, selection_id, time_bucket(INTERVAL 15 MINUTE, snapshot_ts) AS bar_start, count(*) AS ticks,
       first(price ORDER BY snapshot_ts, snapshot_id) AS open_price,
       last(price ORDER BY snapshot_ts, snapshot_id) AS close_price, min(price) AS low_price, max(price) AS high_price
FROM (SELECT *, r.selection_id, r.ex.available_to_back[1].price AS price
      FROM (SELECT *, unnest(runners) AS r FROM {DEDUPED_SNAPSHOTS}))
WHERE price IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_RUNNING_TOTALS = f"""
SELECT session_id, count(*) AS bets, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       count(*) - wins - losses AS pending, {to_money("sum(stake)")} AS total_staked,
       {to_money("sum(profit) FILTER (won IS NOT NULL)")} AS profit, max(placed_time) AS last_placed
FROM bets GROUP BY session_id
"""

STREAM_SETTLE_BETS = f"""
SELECT bet_id, market_id, winner_selection_id, result_checked_time, {BET_OUTCOME}
FROM (SELECT {BET_TERMS} FROM bets WHERE won IS NULL) LEFT JOIN {race_results_sql("races")} USING (market_id)
"""

STREAM_OVERDUE_RESULTS = f"""
WITH checks AS (
    SELECT races.market_id, race_time + INTERVAL 46 MINUTE AS deadline,
           CASE WHEN count(snapshot_id) = 0 THEN 'NO_BOOK'
                WHEN last(b.status ORDER BY snapshot_ts, snapshot_id) = 'CLOSED' THEN 'NO_WINNER'
                ELSE 'NOT_CLOSED' END AS reason
    FROM races LEFT JOIN market_books b ON races.market_id = b.market_id
        AND snapshot_ts BETWEEN race_time + INTERVAL 45 MINUTE AND race_time + INTERVAL 46 MINUTE
    GROUP BY races.market_id, race_time HAVING count(*) FILTER (len({WINNERS}) > 0) = 0)
SELECT bet_id, market_id, stake, deadline, reason, result_checked_time, won, profit
FROM ({STREAM_SETTLE_BETS}) JOIN checks USING (market_id) JOIN (SELECT bet_id, stake FROM bets) USING (bet_id)
"""

STREAM_STOP_LOSS = f"""
SELECT * FROM (
    SELECT session_id, bet_id, result_checked_time AS alert_time, row_number() OVER settled AS bets_settled,
           {to_money("sum(profit) OVER settled")} AS running_profit
    FROM bets
    WHERE session_id IS NOT NULL AND won IS NOT NULL AND profit IS NOT NULL AND result_checked_time IS NOT NULL
    WINDOW settled AS (PARTITION BY session_id ORDER BY result_checked_time, bet_id))
WHERE running_profit <= -40 QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY bets_settled) = 1
"""

# Matches the stream if the log arrives in one batch or in order; otherwise the stream keeps each runner's first entry to arrive.
STREAM_LOG_FLUSH = """
SELECT market_id, selection_id, entry_id, session_id, prediction_time, odds, win_probability
FROM prediction_log ANTI JOIN predictions USING (market_id, selection_id)
WHERE market_id IS NOT NULL AND selection_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, selection_id ORDER BY prediction_time, entry_id) = 1
"""

STREAM_CALIBRATION_MONITOR = """
SELECT CAST(CAST(race_time AS DATE) - days_back AS TIMESTAMP) AS window_start, venue, count(*) AS runners,
       count(*) FILTER (won) AS wins, CAST(sum(calibrated_prob) AS DECIMAL(18, 6)) AS expected_wins,
       avg((calibrated_prob - IF(won, 1, 0)) ^ 2) AS brier, runners >= 20 AND expected_wins > wins AS overconfident
FROM (SELECT *, CAST(unnest(range(7)) AS INT) AS days_back FROM predictions)
WHERE won IS NOT NULL AND calibrated_prob >= 0.25 GROUP BY 1, 2
"""
