"""DuckDB SQL reference queries for :mod:`trapline.plans.loading`."""

from trapline.plans.common_sql import (
    LOGGED_BETS,
    DEDUPED_RACE_RECORDS,
    TIME_PARTS,
    parse_timestamp,
)

UPSERT_RACES = f"""
WITH usable AS (
    SELECT * REPLACE ({parse_timestamp("race_time")} AS race_time),
           row_number() OVER (PARTITION BY market_id ORDER BY fetch_time, record_id) AS turn,
           count(*) OVER (PARTITION BY market_id) AS turns
    FROM {DEDUPED_RACE_RECORDS}
    WHERE {parse_timestamp("race_time")} IS NOT NULL AND venue IS NOT NULL AND (
        length(market_name) > 200 OR length(event_name) > 200 OR length(market_id) > 50 OR length(venue) > 50
        OR length(session_id) > 50 OR length(race_grade) > 20 OR length(status) > 20
        OR length(country_code) > 5) IS NOT TRUE),
merged AS (
    SELECT *, true AS known FROM races
    UNION ALL BY NAME
    SELECT market_id, venue, coalesce(country_code, 'GB') AS country_code, race_time, distance, race_grade,
           CAST(len(runners) AS INT) AS num_runners, session_id, false AS known
    FROM usable WHERE turn = 1 AND market_id NOT IN (SELECT market_id FROM races))
SELECT market_id, CASE WHEN NOT known THEN 'INSERTED' WHEN turn > 0 THEN 'UPDATED' ELSE 'KEPT' END AS merge_action,
       venue, country_code, race_time, {TIME_PARTS}, distance, race_grade, num_runners,
       IF(turn > 0, newest.status, merged.status) AS status, session_id, winner_selection_id
FROM merged LEFT JOIN (SELECT market_id, turn, status FROM usable WHERE turn = turns) newest USING (market_id)
"""

VALIDATE_PREDICTION_LOG = f"""
WITH checked AS (
    SELECT *, list_filter([
        IF(market_id IS NULL, 'NO_MARKET', NULL), IF(selection_id IS NULL, 'NO_SELECTION', NULL),
        IF({parse_timestamp("race_time")} IS NULL, 'BAD_TIME', NULL), IF(trap < 1 OR trap > 8, 'BAD_TRAP', NULL),
        IF(win_probability < 0 OR win_probability > 1, 'BAD_PROBABILITY', NULL),
        IF(length(runner_name) > 100 OR length(market_id) > 50 OR length(venue) > 50 OR length(session_id) > 50
           OR length(race_grade) > 20, 'TOO_LONG', NULL)], lambda name: name IS NOT NULL) AS broken
    FROM (SELECT DISTINCT * FROM prediction_log))
SELECT entry_id, market_id, selection_id, broken AS violations FROM checked WHERE len(broken) > 0
UNION ALL
SELECT entry_id, market_id, selection_id, ['REPEATED_KEY'] FROM checked WHERE len(broken) = 0
QUALIFY row_number() OVER (PARTITION BY market_id, selection_id ORDER BY prediction_time, entry_id) > 1
"""

LOAD_PREDICTIONS = f"""
SELECT market_id, selection_id, false AS inserted, race_time, venue, trap, field_size, runner_odds, base_prob,
       calibrated_prob, session_id, won
FROM predictions
UNION ALL
SELECT DISTINCT market_id, selection_id, true, {parse_timestamp("race_time")}, venue, trap, num_runners,
       try_cast(odds AS DECIMAL(10, 2)), try_cast(win_probability_raw AS DECIMAL(10, 6)),
       try_cast(win_probability AS DECIMAL(10, 6)), session_id, NULL
FROM prediction_log ANTI JOIN predictions USING (market_id, selection_id)
WHERE entry_id NOT IN (SELECT entry_id FROM ({VALIDATE_PREDICTION_LOG}))
"""

_LATEST_BET_RECORDS = f"""(
    SELECT *, count(*) OVER (PARTITION BY bet_id) AS versions FROM {LOGGED_BETS}
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY saved_at DESC, file_path DESC, place DESC) = 1)"""

MERGE_SESSION_LOGS = f"""
SELECT bet_id, session_id, market_id, selection_id, runner_name, runner_odds, stake, status, strategy,
       win_probability, placed_time, won, payout, profit, versions
FROM {_LATEST_BET_RECORDS}
"""

LOAD_BETS = f"""
WITH judged AS (
    SELECT bet_id,
           CASE WHEN market_id IS NULL OR selection_id IS NULL OR stake IS NULL THEN 'INCOMPLETE'
                WHEN bet_id IN (SELECT bet_id FROM bets) THEN 'EXISTS'
                WHEN market_id NOT IN (SELECT market_id FROM races) THEN 'ORPHAN' ELSE 'INSERTED' END AS outcome,
           session_id, market_id, selection_id, stake
    FROM {LOGGED_BETS} QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY saved_at, file_path, place) = 1)
SELECT j.*, venue, race_time, race_grade
FROM judged j LEFT JOIN races r ON r.market_id = j.market_id AND outcome = 'INSERTED'
"""

RECONCILE_BET_LOGS = f"""
SELECT bet_id,
       CASE WHEN t.bet_id IS NULL THEN 'ONLY_IN_LOG' WHEN l.bet_id IS NULL THEN 'ONLY_IN_TABLE'
            WHEN l.won = false AND l.winner_selection_id IS NULL THEN 'LOST_WITHOUT_WINNER'
            WHEN l.won IS DISTINCT FROM t.won THEN 'RESULT_DIFFERS'
            WHEN l.stake IS DISTINCT FROM t.stake OR l.profit IS DISTINCT FROM t.profit THEN 'AMOUNT_DIFFERS'
       END AS finding,
       l.won AS log_won, t.won AS table_won, l.stake AS log_stake, t.stake AS table_stake,
       l.profit AS log_profit, t.profit AS table_profit
FROM {_LATEST_BET_RECORDS} l FULL JOIN bets t USING (bet_id) WHERE finding IS NOT NULL
"""
