"""DuckDB SQL reference queries for :mod:`trapline.plans.backtests`."""

from trapline.plans.betting_sql import decisions_at
from trapline.plans.common_sql import (
    THRESHOLDS_JOIN,
    BAND_STAKE,
    DECISION,
    FLAT_BET_METRICS,
    PICKS,
    PREDICTED_PROFIT,
    WIN_MARKETS,
    flat_bets,
    to_money,
    race_results_sql,
)

PROFIT_EXPR = "CASE WHEN won THEN round(stake * (CAST(runner_odds AS DECIMAL(18, 6)) - 1), 2) WHEN NOT won THEN -stake END"

_BACKTEST_METRICS = f"""count(market_id) AS bets, count(market_id) - count(won) AS pending,
    count(*) FILTER (won) AS wins, {to_money("sum(stake) FILTER (won IS NOT NULL)")} AS staked,
    {to_money(f"sum({PROFIT_EXPR})")} AS profit, 100 * profit / nullif(staked, 0) AS roi_pct"""

BACKTEST_RULE_VARIANTS = f"""
WITH variants AS (
    SELECT variant, unnest(['MIDRANGE', 'LONGSHOT']) AS strategy, unnest([10, 5]) AS stake, unnest(needs) AS needed
    FROM (VALUES ('standard', [0.35, 0.25]), ('more_volume', [0.30, 0.25]), ('safer_longshot', [0.35, 0.30]),
                 ('conservative', [0.40, 0.25])) AS v (variant, needs))
SELECT variant, strategy, {_BACKTEST_METRICS}
FROM variants LEFT JOIN {PICKS} ON stake = {BAND_STAKE} AND calibrated_prob >= needed GROUP BY 1, 2
"""

BACKTEST_HUNCHES = f"""
SELECT strategy, {_BACKTEST_METRICS}
FROM (SELECT unnest(['any D5 runner from 30%', 'five-runner fields from 28%', 'top Novice runner from 35%'])
             AS strategy, unnest([1, 2, 3]) AS place, 10 AS stake)
LEFT JOIN (SELECT *, prediction_id IN (SELECT prediction_id FROM {PICKS}) AS is_pick FROM predictions)
ON runner_odds IS NOT NULL AND [race_grade = 'D5' AND calibrated_prob >= 0.30,
                                field_size = 5 AND calibrated_prob >= 0.28,
                                race_grade = 'Novice' AND calibrated_prob >= 0.35 AND is_pick][place]
GROUP BY strategy
"""

BACKTEST_ANY_RUNNER = f"""
SELECT bet_mode, race_grade, threshold_pct, bets, races, wins, profit, roi_pct FROM (
    SELECT bet_mode, race_grade, threshold_pct, count(DISTINCT market_id) AS races, {FLAT_BET_METRICS}
    FROM (SELECT *, 'TOP' AS bet_mode FROM {flat_bets(PICKS)} UNION ALL SELECT *, 'ANY' FROM {flat_bets()})
    {THRESHOLDS_JOIN} GROUP BY 1, 2, 3)
"""

MISSED_OPPORTUNITIES = f"""
SELECT * RENAME (bets AS races) FROM (
    SELECT venue, regexp_replace({DECISION}, '^(MIDRANGE|LONGSHOT).*', 'QUALIFIED_NOT_BET') AS pass_reason,
           {FLAT_BET_METRICS}
    FROM {flat_bets(PICKS)} WHERE market_id NOT IN (SELECT market_id FROM bets) GROUP BY 1, 2)
"""

_TOP_SHARE = f"""(
    SELECT *, {BAND_STAKE} AS stake, {PREDICTED_PROFIT} AS predicted_profit,
           rank() OVER (ORDER BY predicted_profit DESC) AS profit_rank, count(*) OVER () AS n
    FROM predictions WHERE calibrated_prob IS NOT NULL AND runner_odds BETWEEN 5 AND 20
    QUALIFY n = 1 OR 100 * (profit_rank - 1) < 15 * (n - 1))"""

TOP_SHARE_BY_PREDICTED_PROFIT = f"SELECT market_id, selection_id, predicted_profit, profit_rank, won FROM {_TOP_SHARE}"

APPROX_TOP_SHARE = f"""
SELECT coalesce(max(n), 0) AS candidates, min(predicted_profit) AS cutoff, count(*) AS selected,
       count(*) FILTER (won) AS wins, {to_money(f"sum({PROFIT_EXPR})")} AS profit
FROM {_TOP_SHARE}
"""

_DECISIONS_BY_TARGET = " UNION ALL ".join(
    f"SELECT *, {target} AS target FROM {decisions_at(f'race_time - INTERVAL {target} MINUTE')}"
    for target in (1, 2, 3)
)

FEED_BACKTEST_BY_TARGET = f"""
SELECT target_minutes, strategy, {_BACKTEST_METRICS}
FROM (SELECT unnest([1, 2, 3]) AS target_minutes, strategy FROM (SELECT unnest(['MIDRANGE', 'LONGSHOT']) AS strategy))
LEFT JOIN (SELECT *, selection_id = winner_selection_id AS won
           FROM ({_DECISIONS_BY_TARGET}) LEFT JOIN {race_results_sql(WIN_MARKETS)} USING (market_id))
ON target = target_minutes AND strategy = split_part(decision, '_', 1)
GROUP BY 1, 2
"""
