"""DuckDB SQL reference queries for :mod:`trapline.plans.logs`."""

from trapline.plans.common_sql import (
    BET_RECORDS,
    DEDUPED_RACE_RECORDS,
    to_money,
    parse_timestamp,
    readable_files,
)

# All output columns of race_documents except the JSON document itself.
RACE_DOCUMENT_INDEX = f"""
WITH newest AS (
    SELECT *, {parse_timestamp("race_time")} AS started FROM race_records WHERE started IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, market_id ORDER BY fetch_time DESC, record_id DESC) = 1),
placed AS (SELECT session_id, market_id, list(bet_id ORDER BY placed_time, bet_id) AS ids FROM bets GROUP BY ALL)
SELECT session_id, market_id, record_id,
       'race_' || regexp_replace(coalesce(venue, 'Unknown'), '[ /]', '_', 'g') || strftime(started, '_%H%M_')
           || market_id || IF(ids IS NULL, '', '_BET') || IF(winner_selection_id IS NULL, '', '_RESULT')
           || '.json' AS file_name,
       list_transform(runners, lambda r: r.selection_id) AS selection_ids, coalesce(ids, []) AS bet_ids,
       IF(ids IS NULL, 'NO_BET', 'BET_PLACED') AS betting_decision, winner_selection_id
FROM newest LEFT JOIN placed USING (session_id, market_id)
LEFT JOIN (SELECT market_id, winner_selection_id FROM races) USING (market_id)
"""

SAVE_SESSION_LOGS = f"""
WITH logged (session_id, log_name, formats, market_id, name, price) AS (
    SELECT session_id, 'races', ['json'], market_id, market_name, CAST(0 AS DOUBLE) FROM {DEDUPED_RACE_RECORDS}
    UNION ALL
    SELECT session_id, 'runners', ['json'], market_id, r.runner_name, r.ltp
    FROM (SELECT *, unnest(runners) AS r FROM {DEDUPED_RACE_RECORDS})
    UNION ALL
    SELECT session_id, 'predictions', ['json', 'csv'], market_id, runner_name, odds
    FROM (SELECT DISTINCT * FROM prediction_log)
    UNION ALL
    SELECT session_id, 'bets', ['json', 'csv'], market_id, runner_name, runner_odds FROM bets)
SELECT session_id, log_name, file_format, count(*) AS records, count(DISTINCT market_id) AS markets,
       CAST(coalesce(sum(length(name)), 0) AS BIGINT) AS name_chars, coalesce(sum(price), 0) AS price_total
FROM (SELECT *, unnest(formats) AS file_format FROM logged) GROUP BY ALL
"""

BET_LOG_ANALYSIS = f"""
SELECT session_id, file_path, count(place) AS bets, count(*) FILTER (won) AS wins,
       wins / nullif(count(place), 0) AS win_rate, {to_money("sum(stake)")} AS total_stake,
       {to_money("sum(profit)")} AS total_profit, 100 * total_profit / nullif(total_stake, 0) AS roi_pct
FROM (SELECT session_id, file_path FROM {readable_files("bet_log_files")}
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY saved_at DESC, file_path DESC) = 1)
LEFT JOIN {BET_RECORDS} USING (session_id, file_path) GROUP BY 1, 2
"""
