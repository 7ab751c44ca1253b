"""DuckDB reference queries for :mod:`trapline.plans.betting`."""

from trapline.plans.common_sql import (
    DECISION,
    DECISION_STAKE,
    ONE_MINUTE_BEFORE,
    PICKS,
    WIN_MARKETS,
    books_at,
)
from trapline.plans.features_sql import scores_sql
from trapline.plans.markets_sql import RACE_GRADES, RACE_HEADERS, runners_at


def decisions_at(cutoff: str) -> str:
    """Build a subquery for the top runner and decision of each win market that has runners at the cutoff."""
    return f"""(
    WITH assembled AS MATERIALIZED (
        SELECT market_id AS race, market_id, venue, race_time, distance, race_grade, selection_id, pos, trap, ltp
        FROM ({runners_at(cutoff)}) JOIN ({RACE_HEADERS}) USING (market_id) JOIN ({RACE_GRADES}) USING (market_id)
        WHERE market_id IN (SELECT market_id FROM {WIN_MARKETS})),
    picks AS (
        SELECT market_id, selection_id, runner_odds, calibrated_prob FROM {scores_sql("assembled")}
        QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY calibrated_prob DESC, pos) = 1)
    SELECT *, {DECISION} AS decision, {DECISION_STAKE} AS stake
    FROM (SELECT market_id, venue, race_time, distance, race_grade, CAST(count(*) AS INT) AS num_runners
          FROM assembled GROUP BY ALL) LEFT JOIN picks USING (market_id))"""


_OVERLONG_MARKETS = f"""(
    SELECT market_id FROM {WIN_MARKETS} JOIN {books_at(ONE_MINUTE_BEFORE)} USING (market_id)
    JOIN ({RACE_GRADES}) USING (market_id)
    WHERE greatest(length(market_id), length(session_id), length(venue)) > 50
       OR greatest(length(status), length(race_grade)) > 20)"""

PROCESS_RACES_SCHEDULED = f"""
SELECT * RENAME (calibrated_prob AS win_probability),
       stake IS NOT NULL AND market_id NOT IN (SELECT market_id FROM bets) AND (
           market_id IN (SELECT market_id FROM races) OR market_id NOT IN {_OVERLONG_MARKETS}) AS bet_inserted
FROM {decisions_at(ONE_MINUTE_BEFORE)}
"""

_RUN_TIME = "time_bucket(INTERVAL 2 HOUR, race_time)"

PROCESS_RACES_AHEAD = f"""
SELECT market_id, {_RUN_TIME} AS run_time, race_time, coalesce(venue, 'Unknown') AS venue,
       IF(market_id IN (SELECT market_id FROM {books_at(_RUN_TIME)}), 'PROCESSED', 'ERROR') AS outcome,
       coalesce(d.num_runners, 0) AS num_runners, IF(stake IS NULL, 0, 1) AS opportunities_identified,
       IF(stake IS NULL, NULL, d.selection_id) AS selection_id,
       IF(stake IS NULL, NULL, d.runner_odds) AS runner_odds,
       IF(stake IS NULL, NULL, decision) AS strategy_subtype, stake
FROM {WIN_MARKETS}
LEFT JOIN (SELECT * EXCLUDE (venue, race_time) FROM {decisions_at(_RUN_TIME)}) d USING (market_id)
"""

RACE_DECISIONS = f"""
SELECT market_id, selection_id, runner_odds, calibrated_prob AS win_probability,
       IF(selection_id IS NULL, 'NO_PROBABILITY', {DECISION}) AS decision
FROM (SELECT DISTINCT market_id FROM predictions) LEFT JOIN {PICKS} USING (market_id)
"""

BETTING_OPPORTUNITIES = f"""
SELECT market_id, selection_id, 'DRY_' || market_id || '_' || selection_id AS bet_id, runner_name, trap,
       runner_odds, calibrated_prob AS win_probability,
       CAST(round(calibrated_prob * runner_odds - 1, 4) AS DECIMAL(10, 4)) AS expected_value,
       split_part(decision, '_', 1) AS strategy, decision AS strategy_subtype, stake,
       venue, race_time, distance, race_grade
FROM (SELECT *, {DECISION} AS decision, {DECISION_STAKE} AS stake FROM {PICKS}) WHERE stake IS NOT NULL
"""
