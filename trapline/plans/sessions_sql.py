"""DuckDB SQL equivalents of :mod:`trapline.plans.sessions`."""

from trapline.plans.common_sql import to_money, rounded_percent

REGISTER_SESSIONS = r"""
SELECT session_id, false AS inserted, started_at, dry_run, scan_interval_minutes, deployment_env FROM sessions
UNION ALL
SELECT session_id, true, try_strptime(regexp_extract(session_id, '^\d{8}_\d{6}$'), '%Y%m%d_%H%M%S'),
       true, NULL, 'local'
FROM (SELECT session_id FROM market_catalogue UNION SELECT session_id FROM race_records
      UNION SELECT session_id FROM races UNION SELECT session_id FROM bets)
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)
"""

CLOSE_SESSIONS = f"""
SELECT session_id, coalesce(s.ended_at, TIMESTAMP '2025-12-09') AS ended_at,
       (SELECT count(DISTINCT r.market_id) FROM races r WHERE r.session_id = s.session_id) AS total_races_processed,
       (SELECT count(*) FROM predictions p WHERE p.session_id = s.session_id) AS total_predictions_made,
       count(bet_id) AS total_bets_placed, count(*) FILTER (won) AS bets_won, count(*) FILTER (NOT won) AS bets_lost,
       {to_money("sum(stake)")} AS total_staked, {to_money("sum(profit) FILTER (won IS NOT NULL)")} AS total_profit,
       {rounded_percent("total_profit", "sum(stake) FILTER (won IS NOT NULL)", 2)} AS roi_percent
FROM sessions s LEFT JOIN bets USING (session_id) GROUP BY s.session_id, s.ended_at
"""

SESSION_TOTALS_OVER_TIME = f"""
WITH happenings AS (
    SELECT session_id, fetch_time AS happened, 'race' AS kind FROM races
    UNION ALL BY NAME SELECT session_id, placed_time AS happened, 'bet' AS kind, stake FROM bets
    UNION ALL BY NAME SELECT session_id, greatest(placed_time, result_checked_time) AS happened, won, profit AS gain
    FROM bets WHERE won IS NOT NULL),
reports AS (
    SELECT DISTINCT session_id, time_bucket(INTERVAL 15 MINUTE, happened) + INTERVAL 15 MINUTE AS report_time
    FROM happenings)
SELECT session_id, report_time, count(*) FILTER (kind = 'race') AS races_logged,
       count(*) FILTER (kind = 'bet') AS bets_placed, count(*) FILTER (won) AS wins,
       count(*) FILTER (NOT won) AS losses, bets_placed - wins - losses AS pending,
       {to_money("sum(stake)")} AS total_staked, {to_money("sum(gain)")} AS profit
FROM reports JOIN happenings USING (session_id) WHERE happened < report_time GROUP BY 1, 2
"""
