"""DuckDB SQL equivalents of the plans in :mod:`trapline.plans.strategies`."""

from trapline.plans.backtests_sql import PROFIT_EXPR
from trapline.plans.common_sql import WIN_MARKETS, to_money, race_results_sql
from trapline.plans.rescoring_sql import (
    BET_CONFIRMED_STRATEGIES,
    CONFIRMED_AND_FEED,
    MATCHES_STRATEGY,
)

# Amounts are in cents. The recursive CTE advances each session one race at a time, carrying its pending settlements.
BET_WITHIN_BANKROLL = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT market_id, selection_id, session_id, race_time, result_checked_time,
           CAST(CAST(runner_odds AS VARCHAR) AS DECIMAL(10, 2)) AS odds, selection_id = winner_selection_id AS wins
    FROM ({BET_CONFIRMED_STRATEGIES})
    JOIN (SELECT market_id, session_id, race_time FROM {WIN_MARKETS}) USING (market_id)
    LEFT JOIN (SELECT market_id, winner_selection_id, result_checked_time FROM {race_results_sql(WIN_MARKETS)})
    USING (market_id)),
turns AS MATERIALIZED (
    SELECT session_id, market_id, race_time - INTERVAL 1 MINUTE AS decided_at, count(*) AS backed,
           max(result_checked_time) AS settled_at, sum(IF(wins, odds, 0)) AS winner_odds,
           row_number() OVER (PARTITION BY session_id ORDER BY race_time, market_id) AS n
    FROM candidates GROUP BY session_id, market_id, race_time),
positions (session_id, taken, cash, settled, stopped, staked, spent, awaited) AS (
    SELECT DISTINCT session_id, 0::BIGINT, 20000::BIGINT, 0::BIGINT, false, 0::BIGINT, 0::BIGINT,
           []::STRUCT(due TIMESTAMP, spent BIGINT, paid BIGINT)[]
    FROM turns
    UNION ALL
    SELECT session_id, n, at_hand, result, halted, allowed, allowed * backed,
           list_append(still_open, struct_pack(
               due := settled_at, spent := allowed * backed, paid := round(allowed * winner_odds)::BIGINT))
    FROM (
        SELECT *, cash - spent + coalesce(list_sum([race.paid FOR race IN closed]), 0)::BIGINT AS at_hand,
               settled + coalesce(list_sum([race.paid - race.spent FOR race IN closed]), 0)::BIGINT AS result,
               stopped OR result <= -4000 AS halted,
               IF(halted, 0, least(greatest(at_hand, 0) // (20 * backed), 1000)) AS allowed
        FROM (
            SELECT *, [race FOR race IN awaited IF race.due <= decided_at] AS closed,
                   [race FOR race IN awaited IF race.due > decided_at] AS still_open
            FROM positions JOIN turns USING (session_id) WHERE n = taken + 1)))
SELECT market_id, selection_id, session_id, race_time, odds AS runner_odds, {to_money("cash * 0.01")} AS bankroll,
       {to_money("settled * 0.01")} AS settled_profit, stopped, CAST(staked * 0.01 AS DECIMAL(10, 2)) AS stake,
       IF(staked > 0, wins, NULL) AS won, CAST(round(stake * odds * won::INT, 2) AS DECIMAL(18, 2)) AS payout,
       CAST(payout - stake AS DECIMAL(18, 2)) AS profit
FROM candidates JOIN turns USING (session_id, market_id) JOIN positions USING (session_id) WHERE taken = n
"""

REVIEW_PUBLISHED_STRATEGIES = f"""
{CONFIRMED_AND_FEED},
settled AS (
    SELECT *, 10 AS stake, selection_id = winner_selection_id AS won, {PROFIT_EXPR} AS earned
    FROM feed LEFT JOIN {race_results_sql(WIN_MARKETS)} USING (market_id))
SELECT bet_mode, dims, s.venue, s.race_grade, s.field_size, s.distance_class, threshold_pct, confirmed_bets,
       confirmed_profit, count(won) AS settled_bets, count(*) FILTER (won) AS wins,
       count(market_id) - count(won) AS pending_bets, {to_money("sum(earned)")} AS live_profit,
       10 * sum(earned) / count(won) AS live_roi_pct,
       CASE WHEN count(won) < 50 THEN 'TOO_EARLY' WHEN sum(earned) < 0 THEN 'SUSPEND' ELSE 'KEEP' END AS verdict
FROM confirmed s LEFT JOIN settled f ON {MATCHES_STRATEGY} GROUP BY ALL
"""
