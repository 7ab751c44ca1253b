"""DuckDB SQL equivalents of :mod:`trapline.plans.search`, using a brute-force join of rows to the parameter grid."""

from trapline.plans.common_sql import (
    THRESHOLDS_JOIN,
    DISTANCE_CLASS,
    FLAT_BET_METRICS,
    PICKS,
    THRESHOLDS,
    TIME_PARTS,
    flat_bets,
    to_money,
    rounded_percent,
)
from trapline.plans.search import CONTEXT_VARIABLES, DEEP_VARIABLES

_PLACED_BETS = """(
    SELECT b.*, num_runners AS field_size FROM bets b LEFT JOIN races USING (market_id)
    WHERE won IS NOT NULL AND profit IS NOT NULL) placed"""

_PLACED_BET_METRICS = f"""count(won) AS bets, count(*) FILTER (won) AS wins, {to_money("sum(stake)")} AS staked,
    {to_money("sum(placed.profit)")} AS profit"""

THRESHOLD_CURVE = f"""
SELECT threshold_pct, {_PLACED_BET_METRICS}, 100 * sum(placed.profit) / nullif(staked, 0) AS roi_pct
FROM {THRESHOLDS} LEFT JOIN {_PLACED_BETS} ON win_probability * 100 >= threshold_pct GROUP BY threshold_pct
"""

STRATEGY_GRID_SEARCH = f"""
SELECT CAST(15 - grouping(venue, race_grade, field_size, distance_class) AS INT) AS dims,
       venue, race_grade, field_size, distance_class, threshold_pct, {FLAT_BET_METRICS}
FROM (SELECT *, {DISTANCE_CLASS} AS distance_class FROM {flat_bets()}) {THRESHOLDS_JOIN}
GROUP BY threshold_pct, CUBE (venue, race_grade, field_size, distance_class)
HAVING count(*) >= 20 AND sum(earned) > 0
"""

STRATEGY_SEARCH_FROM_BETS = f"""
SELECT venue, race_grade, field_size, threshold_pct, {_PLACED_BET_METRICS},
       {rounded_percent("sum(placed.profit)", "staked", 1)} AS roi_pct
FROM {_PLACED_BETS} JOIN {THRESHOLDS} ON win_probability * 100 >= threshold_pct
GROUP BY threshold_pct, CUBE (venue, race_grade, field_size)
HAVING grouping(venue, race_grade, field_size) NOT IN (0, 7)
   AND (grouping(venue) = 1) = (venue IS NULL) AND (grouping(race_grade) = 1) = (race_grade IS NULL)
   AND (grouping(field_size) = 1) = (field_size IS NULL)
   AND count(*) >= 3 AND sum(stake) > 0 AND sum(placed.profit) > 0
"""

STRATEGY_LEADERBOARD = f"""
WITH best AS (
    SELECT *, count(*) OVER () AS viable_strategies, count(*) FILTER (roi_pct > 10) OVER () AS strong_strategies
    FROM ({STRATEGY_SEARCH_FROM_BETS})
    QUALIFY row_number() OVER (PARTITION BY venue, race_grade, field_size ORDER BY roi_pct DESC, threshold_pct) = 1)
SELECT CAST(row_number() OVER (ORDER BY roi_pct DESC, bets DESC, venue, race_grade, field_size) AS INT) AS place,
       * EXCLUDE (staked)
FROM best QUALIFY place <= 10
"""

_VARIABLES = ", ".join(
    f"{{'place': {index}, 'name': '{name}', 'shown': CAST({name} AS VARCHAR)}}"
    for index, name in enumerate(CONTEXT_VARIABLES)
)

CONTEXT_GRID_SEARCH = f"""
WITH described AS (
    SELECT *, {TIME_PARTS}, count(*) FILTER (runner_odds <= 4) OVER (PARTITION BY market_id) AS num_competitive,
           rank() OVER (PARTITION BY market_id ORDER BY runner_odds NULLS LAST) AS odds_rank
    FROM predictions),
facts AS (SELECT prediction_id, unnest([{_VARIABLES}], recursive := true) FROM described)
SELECT a.name AS variable_a, a.shown AS value_a, b.name AS variable_b, b.shown AS value_b, threshold_pct,
       {FLAT_BET_METRICS}
FROM {flat_bets()} JOIN facts a USING (prediction_id) JOIN facts b USING (prediction_id) {THRESHOLDS_JOIN}
WHERE a.place < b.place AND a.shown IS NOT NULL AND b.shown IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 20 AND sum(earned) > 0
"""

BEST_THRESHOLD_PER_SEGMENT = f"""
SELECT venue, race_grade, threshold_pct, {FLAT_BET_METRICS},
       CAST(count(*) OVER (PARTITION BY venue, race_grade) AS INT) AS eligible_thresholds
FROM {flat_bets()}
JOIN (SELECT CAST(unnest(range(20, 51)) AS INT) AS threshold_pct) ON calibrated_prob * 100 >= threshold_pct
GROUP BY 1, 2, 3 HAVING count(*) >= 20
QUALIFY row_number() OVER (
    PARTITION BY venue, race_grade ORDER BY sum(earned * 100) / count(*) DESC, threshold_pct) = 1
"""

ODDS_RANGE_SEARCH = f"""
SELECT min_odds, max_odds, threshold_pct, {FLAT_BET_METRICS}
FROM {flat_bets(PICKS)} {THRESHOLDS_JOIN}
JOIN (SELECT CAST(unnest(range(2, 31)) AS INT) AS min_odds) ON runner_odds >= min_odds
JOIN (SELECT CAST(unnest(range(2, 31)) AS INT) AS max_odds) ON runner_odds <= max_odds AND min_odds < max_odds
GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""

WALK_FORWARD_THRESHOLDS = f"""
WITH dated AS (SELECT *, CAST(date_trunc('month', race_time) AS DATE) AS raced FROM {flat_bets()})
SELECT m.venue, month_start, threshold_pct, count(*) FILTER (raced < month_start) AS train_bets,
       {to_money("sum(earned) FILTER (raced < month_start)")} AS train_profit,
       count(*) FILTER (raced = month_start) AS test_bets,
       {to_money("sum(earned) FILTER (raced = month_start)")} AS test_profit
FROM (SELECT DISTINCT venue, raced AS month_start FROM dated) m
JOIN dated ON dated.venue IS NOT DISTINCT FROM m.venue {THRESHOLDS_JOIN}
GROUP BY 1, 2, 3 HAVING train_bets >= 20
QUALIFY row_number() OVER (
    PARTITION BY m.venue, month_start ORDER BY train_profit * 100 / train_bets DESC, threshold_pct) = 1
"""


def _segment_key(exclude: str | None = None) -> str:
    return f"to_json([{', '.join('NULL' if name == exclude else f'{name}::TEXT' for name in DEEP_VARIABLES)}])"


_DEEP_COLUMNS = ", ".join(DEEP_VARIABLES)

_PARENT_KEYS = ", ".join(
    f"IF({name} IS NULL, NULL, {_segment_key(name)})" for name in DEEP_VARIABLES
)

DEEP_SEGMENT_SEARCH = f"""
WITH in_context AS (
    SELECT *, {TIME_PARTS}, CAST(rank() OVER (PARTITION BY market_id ORDER BY runner_odds) AS INT) AS odds_rank,
           CAST(count(*) FILTER (runner_odds <= 4) OVER (PARTITION BY market_id) AS INT) AS num_competitive
    FROM predictions),
whole_cube AS MATERIALIZED (
    SELECT {_DEEP_COLUMNS}, threshold_pct, CAST(9 - bit_count(grouping({_DEEP_COLUMNS})) AS INT) AS depth, {FLAT_BET_METRICS}
    FROM {flat_bets("in_context")} {THRESHOLDS_JOIN} GROUP BY threshold_pct, CUBE ({_DEEP_COLUMNS})
    HAVING count(*) >= 20 AND depth = {" + ".join(f"IF({name} IS NULL, 0, 1)" for name in DEEP_VARIABLES)}),
children AS (SELECT *, unnest([{_PARENT_KEYS}]) AS parent FROM whole_cube WHERE profit > 0),
parents AS (SELECT *, {_segment_key()} AS parent FROM whole_cube)
SELECT c.* EXCLUDE (parent), max(p.roi_pct) AS parent_roi_pct
FROM children c LEFT JOIN parents p ON c.parent = p.parent AND c.threshold_pct = p.threshold_pct
GROUP BY ALL HAVING count(*) FILTER (c.profit * p.bets <= p.profit * c.bets) = 0
"""

# The output of strategy_luck_test, excluding the columns estimated by Monte Carlo simulation.
STRATEGY_SCORES = f"""
WITH used AS (
    SELECT *, {DISTANCE_CLASS} AS distance_class, 1 / runner_odds / sum(1 / runner_odds) OVER race AS chance
    FROM {flat_bets()} WHERE runner_odds > 1
    WINDOW race AS (PARTITION BY market_id) QUALIFY count(*) FILTER (won) OVER race = 1)
SELECT CAST(15 - grouping(venue, race_grade, field_size, distance_class) AS INT) AS dims,
       venue, race_grade, field_size, distance_class, threshold_pct, count(*) AS bets, {to_money("sum(earned)")} AS profit,
       sum(runner_odds * (IF(won, 1, 0) - chance)) / sqrt(sum(runner_odds - 1)) AS score
FROM used {THRESHOLDS_JOIN} GROUP BY threshold_pct, CUBE (venue, race_grade, field_size, distance_class)
HAVING count(*) >= 20 AND sum(earned) > 0
"""
