"""DuckDB SQL equivalents of :mod:`trapline.plans.settlement`."""

from trapline.plans.common_sql import (
    DEDUPED_SNAPSHOTS,
    WINNERS,
    to_money,
    race_results_sql,
)

_PENDING_RESULTS = f"""(
    SELECT r.market_id, f.winner_selection_id, w.runner_name AS winner_name, w.runner_odds AS winner_odds,
           f.result_checked_time
    FROM races r LEFT JOIN {race_results_sql("races")} f ON f.market_id = r.market_id
    LEFT JOIN predictions w ON w.market_id = r.market_id AND w.selection_id = f.winner_selection_id
    WHERE r.winner_selection_id IS NULL)"""

_IN_SETTLED_RACE = "x.market_id = r.market_id AND r.winner_selection_id IS NOT NULL"
_IS_WINNER = f"{_IN_SETTLED_RACE} AND x.selection_id = r.winner_selection_id"

SETTLE_RESULTS = f"""
SELECT *, (SELECT count(*) FROM predictions x WHERE {_IN_SETTLED_RACE}) AS predictions_settled,
       (SELECT count(*) FROM bets x WHERE {_IN_SETTLED_RACE}) AS bets_settled,
       (SELECT count(*) FROM bets x WHERE {_IS_WINNER}) AS bets_won,
       (SELECT {to_money("sum(round(stake * runner_odds, 2))")} FROM bets x WHERE {_IS_WINNER}) AS total_payout
FROM {_PENDING_RESULTS} r
"""

SETTLE_PREDICTIONS = f"""
SELECT market_id, selection_id, selection_id = winner_selection_id AS won,
       winner_selection_id AS actual_winner_selection_id, winner_name AS actual_winner_name,
       winner_odds AS actual_winner_odds, result_checked_time
FROM predictions JOIN {_PENDING_RESULTS} USING (market_id)
"""

BET_TERMS = "bet_id, market_id, selection_id, stake, runner_odds"

BET_OUTCOME = """selection_id = winner_selection_id AS won,
    CAST(CASE WHEN won THEN round(stake * runner_odds, 2) WHEN NOT won THEN 0 END AS DECIMAL(10, 2)) AS payout,
    CAST(payout - stake AS DECIMAL(10, 2)) AS profit"""

SETTLE_BETS = f"""
SELECT bet_id, market_id, winner_selection_id, {BET_OUTCOME}, result_checked_time
FROM (SELECT {BET_TERMS} FROM bets) JOIN {_PENDING_RESULTS} USING (market_id)
"""

DUE_RESULTS = f"""
SELECT r.market_id, r.session_id, r.race_time + INTERVAL 45 MINUTE AS check_time,
       date_sub('minute', check_time, TIMESTAMP '2025-12-01') AS minutes_overdue,
       count(bet_id) AS open_bets, {to_money("sum(stake)")} AS open_stake
FROM races r LEFT JOIN bets b ON b.market_id = r.market_id AND b.won IS NULL
WHERE winner_selection_id IS NULL AND check_time <= TIMESTAMP '2025-12-01'
GROUP BY r.market_id, r.session_id, r.race_time
"""

MARKET_WINNERS = f"""
WITH numbered AS (
    SELECT *, {WINNERS} AS named, named[1].selection_id AS winner,
           row_number() OVER (PARTITION BY market_id ORDER BY snapshot_ts, snapshot_id) AS place
    FROM {DEDUPED_SNAPSHOTS})
SELECT market_id, arg_max(winner, place) FILTER (winner IS NOT NULL) AS winner_selection_id,
       max(snapshot_ts) FILTER (winner IS NOT NULL) AS result_ts,
       CAST(coalesce(arg_max(len(named), place) FILTER (winner IS NOT NULL), 0) AS INT) AS winners,
       count(DISTINCT winner) > 1 AS amended, arg_max_null(status, place) AS last_status
FROM numbered GROUP BY market_id
"""
