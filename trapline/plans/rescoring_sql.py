"""DuckDB SQL equivalents of :mod:`trapline.plans.rescoring`, using a brute-force join of runners to strategies."""

from trapline.plans.betting_sql import RACE_DECISIONS
from trapline.plans.common_sql import (
    DECISION,
    DISTANCE_CLASS,
    ONE_MINUTE_BEFORE,
    THRESHOLDS,
    WIN_MARKETS,
    flat_bets,
    to_money,
)
from trapline.plans.features_sql import scores_sql
from trapline.plans.markets_sql import RACE_GRADES, RACE_HEADERS, runners_at

_STORED_RUNNERS = """(
    SELECT market_id AS race, prediction_id, venue, race_time, distance, race_grade, trap,
           CAST(runner_odds AS DOUBLE) AS ltp
    FROM predictions)"""

_RESCORED = f"""(
    SELECT p.* EXCLUDE (base_prob, calibrated_prob), s.base_prob, s.calibrated_prob,
           row_number() OVER (PARTITION BY market_id ORDER BY s.calibrated_prob DESC, prediction_id) = 1 AS is_pick
    FROM predictions p JOIN {scores_sql(_STORED_RUNNERS)} s USING (prediction_id))"""

RESCORE_PREDICTIONS = f"""
SELECT market_id, o.selection_id AS old_selection_id, o.runner_odds AS old_odds,
       o.win_probability AS old_probability, o.decision AS old_decision, n.selection_id AS new_selection_id,
       n.runner_odds AS new_odds, n.base_prob AS new_base_prob, n.calibrated_prob AS new_probability,
       coalesce(n.decision, 'NO_PRICE') AS new_decision,
       old_selection_id IS DISTINCT FROM new_selection_id AS pick_changed,
       old_decision <> new_decision AS decision_changed
FROM ({RACE_DECISIONS}) o
LEFT JOIN (SELECT *, {DECISION} AS decision FROM {_RESCORED} WHERE is_pick) n USING (market_id)
"""

_BET_MODES_JOIN = (
    "JOIN (VALUES ('ANY'), ('TOP')) modes(bet_mode) ON bet_mode = 'ANY' OR is_pick"
)

CONFIRMED_AND_FEED = f"""
WITH history AS (
    SELECT *, {DISTANCE_CLASS} AS distance_class, race_time >= TIMESTAMP '2025-10-01' AS is_later
    FROM {flat_bets(_RESCORED)} WHERE race_time < TIMESTAMP '2025-11-24'),
confirmed AS (
    SELECT CAST(15 - grouping(venue, race_grade, field_size, distance_class) AS INT) AS dims, bet_mode, threshold_pct,
           venue, race_grade, field_size, distance_class, {to_money("sum(earned) FILTER (is_later)")} AS confirmed_profit,
           count(*) FILTER (is_later) AS confirmed_bets
    FROM history JOIN {THRESHOLDS} ON calibrated_prob >= threshold_pct / 100 {_BET_MODES_JOIN}
    GROUP BY bet_mode, threshold_pct, CUBE (venue, race_grade, field_size, distance_class)
    HAVING count(*) FILTER (is_later) >= 20 AND count(*) FILTER (NOT is_later) >= 20
       AND sum(earned) FILTER (is_later) > 0 AND sum(earned) FILTER (NOT is_later) > 0),
assembled AS MATERIALIZED (
    SELECT market_id AS race, market_id, venue, race_time, distance, race_grade, selection_id, pos, trap, ltp
    FROM ({runners_at(ONE_MINUTE_BEFORE)}) JOIN ({RACE_HEADERS}) USING (market_id)
    JOIN ({RACE_GRADES}) USING (market_id)
    WHERE market_id IN (SELECT market_id FROM {WIN_MARKETS}) AND race_time >= TIMESTAMP '2025-11-24'),
feed AS (
    SELECT *, {DISTANCE_CLASS} AS distance_class,
           row_number() OVER (PARTITION BY market_id ORDER BY calibrated_prob DESC, pos) = 1 AS is_pick
    FROM {scores_sql("assembled")})"""

MATCHES_STRATEGY = """ltp IS NOT NULL AND calibrated_prob >= threshold_pct / 100 AND (bet_mode = 'ANY' OR is_pick)
    AND (dims & 8 = 0 OR f.venue IS NOT DISTINCT FROM s.venue)
    AND (dims & 4 = 0 OR f.race_grade IS NOT DISTINCT FROM s.race_grade)
    AND (dims & 2 = 0 OR f.field_size IS NOT DISTINCT FROM s.field_size)
    AND (dims & 1 = 0 OR f.distance_class IS NOT DISTINCT FROM s.distance_class)"""

BET_CONFIRMED_STRATEGIES = f"""
{CONFIRMED_AND_FEED}
SELECT market_id, selection_id, ltp AS runner_odds, calibrated_prob AS win_probability,
       CAST(10 AS DECIMAL(10, 2)) AS stake, count(*) OVER (PARTITION BY market_id, selection_id) AS strategies,
       bet_mode, dims, threshold_pct, confirmed_profit
FROM feed f JOIN confirmed s ON {MATCHES_STRATEGY}
QUALIFY row_number() OVER (
    PARTITION BY market_id, selection_id ORDER BY confirmed_profit DESC, dims, threshold_pct, bet_mode) = 1
"""
