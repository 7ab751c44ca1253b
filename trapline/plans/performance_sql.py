"""DuckDB reference queries for :mod:`trapline.plans.performance`."""

from trapline.plans.common_sql import (
    PREDICTED_PROFIT,
    TIME_PARTS,
    to_money,
    rounded_percent,
)

PREDICTIONS_WITH_RESULTS = """
SELECT market_id, selection_id, runner_name, runner_odds, calibrated_prob, won, winner_name AS race_winner_name,
       winner_odds AS race_winner_odds, (selection_id = winner_selection_id) IS TRUE AS would_have_won,
       winner_selection_id IS NOT NULL AS result_known
FROM predictions LEFT JOIN races USING (market_id)
"""

GRID_SEARCH_DATA = f"""
WITH fields AS (
    SELECT market_id, min(runner_odds) AS shortest, avg(runner_odds) AS mean,
           IF(max(runner_odds) > shortest, stddev_samp(runner_odds), NULL) AS spread,
           CAST(count(*) FILTER (runner_odds <= 4) AS INT) AS num_competitive
    FROM predictions GROUP BY market_id)
SELECT market_id, selection_id, bet_id, runner_name, venue, race_grade, distance, race_hour, race_day_of_week,
       is_weekend, field_size, trap, runner_odds, calibrated_prob, {PREDICTED_PROFIT} AS predicted_profit,
       mean / spread AS market_compression, IF(mean > 0, shortest / mean, NULL) AS favorite_dominance,
       num_competitive >= 4 AS competitive_field, num_competitive, (runner_odds > 10) IS TRUE AS longshot,
       (runner_odds = shortest AND runner_odds > 2.5) IS TRUE AS weak_favorite,
       (runner_odds = shortest AND runner_odds < 1.8) IS TRUE AS dominant_favorite, won, stake, strategy, profit
FROM (SELECT *, {TIME_PARTS} FROM predictions) JOIN fields USING (market_id)
LEFT JOIN (SELECT market_id, selection_id, bet_id, stake, strategy, profit FROM bets) USING (market_id, selection_id)
"""

BETTING_PERFORMANCE = f"""
SELECT session_id, strategy, venue, race_grade, count(*) AS num_bets, {to_money("sum(stake)")} AS total_staked,
       count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       CAST({rounded_percent("wins", "num_bets", 2)} AS DECIMAL(10, 2)) AS win_rate_pct,
       CAST(sum(profit) AS DECIMAL(18, 2)) AS total_profit,
       {rounded_percent("total_profit", "total_staked", 2)} AS roi_pct
FROM bets WHERE won IS NOT NULL GROUP BY 1, 2, 3, 4
"""

_BACKED_RUNNERS = "(SELECT p.*, b.stake FROM predictions p JOIN bets b USING (market_id, selection_id))"
_WIN_RATE = "avg(IF(won, 1, 0)) AS win_rate"
_RANKED_PROFIT = f"""{to_money("round(sum(IF(won, coalesce((runner_odds - 1) * stake, 0), -stake)), 2)")} AS profit,
    CAST(rank() OVER (ORDER BY profit DESC) AS INT) AS profit_rank"""

VENUE_GRADE_PROFIT = f"""
SELECT venue, race_grade, count(*) AS bets, count(*) - count(won) AS pending, {_WIN_RATE}, {_RANKED_PROFIT}
FROM {_BACKED_RUNNERS} GROUP BY 1, 2 HAVING count(*) >= 20
"""

ODDS_BAND_PROFIT = f"""
SELECT venue, race_grade,
       CASE WHEN runner_odds BETWEEN 5 AND 10 THEN 'MID_RANGE'
            WHEN runner_odds BETWEEN 10 AND 20 THEN 'LONGSHOT' END AS odds_band,
       count(*) AS bets, {_WIN_RATE}, {_RANKED_PROFIT}
FROM {_BACKED_RUNNERS} GROUP BY 1, 2, 3 HAVING count(*) >= 20
"""

CONFIDENT_SEGMENTS = f"""
SELECT venue, race_grade, count(*) AS sample_size, count(*) - count(won) AS pending, {_WIN_RATE},
       avg(runner_odds) AS avg_odds, CAST(rank() OVER (ORDER BY win_rate DESC) AS INT) AS win_rate_rank
FROM predictions WHERE calibrated_prob >= 0.30 GROUP BY 1, 2 HAVING count(*) >= 20
"""

VENUE_WIN_RATE = f"""
SELECT venue, count(*) AS runners_bet, {_WIN_RATE}
FROM predictions SEMI JOIN bets USING (market_id, selection_id) GROUP BY venue
"""

VENUE_RANKING = f"""
SELECT *, CAST({rounded_percent("wins", "bets", 1)} AS DECIMAL(10, 1)) AS win_rate_pct,
       {rounded_percent("profit", "staked", 1)} AS roi_pct,
       CAST(IF(staked = 0, NULL, rank() OVER (ORDER BY roi_pct DESC NULLS LAST)) AS INT) AS roi_rank
FROM (SELECT venue, count(*) AS bets, count(*) FILTER (won) AS wins, {to_money("sum(stake)")} AS staked,
             {to_money("sum(profit)")} AS profit
      FROM bets WHERE won IS NOT NULL AND profit IS NOT NULL GROUP BY venue)
"""

SAMPLE_SUFFICIENCY = """
SELECT ['segment', 'venue', NULL, 'all'][grouping(r.venue, r.race_grade) + 1] AS scope_name, r.venue, r.race_grade,
       count(DISTINCT market_id) FILTER (winner_selection_id IS NOT NULL) AS settled_races,
       count(won) AS settled_bets, settled_bets >= 20 AS can_report, settled_bets >= 50 AS can_reevaluate,
       settled_bets >= 100 AS can_judge, settled_races >= 500 AS can_search
FROM races r LEFT JOIN bets USING (market_id) GROUP BY ROLLUP (r.venue, r.race_grade)
"""

STRATEGY_RISK_RETURN = """
SELECT strategy, dry_run, CAST(date_trunc('month', placed_time) AS DATE) AS month_start, count(*) AS bets,
       avg(IF(won, 1, 0)) AS win_rate,
       CAST(CASE strategy WHEN 'MIDRANGE' THEN 0.35 WHEN 'LONGSHOT' THEN 0.25 END AS DOUBLE) AS expected_win_rate,
       avg(win_probability) AS model_win_rate, 100 * sum(profit) / sum(stake) AS roi_pct,
       IF(stddev_samp(profit / stake) > 1e-12, avg(profit / stake) / stddev_samp(profit / stake), NULL) AS sharpe
FROM bets WHERE won IS NOT NULL AND profit IS NOT NULL AND stake > 0 GROUP BY 1, 2, 3
"""
