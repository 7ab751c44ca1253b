"""DuckDB SQL equivalents of :mod:`trapline.plans.risk`."""

from trapline.plans.common_sql import to_money

BANKROLL_DRAWDOWN = f"""
WITH summed AS (
    SELECT bet_id, placed_time, profit, row_number() OVER placed AS bet_no,
           {to_money("sum(profit) OVER placed")} AS running_profit
    FROM bets WHERE won IS NOT NULL AND profit IS NOT NULL WINDOW placed AS (ORDER BY placed_time, bet_id)),
peaked AS (
    SELECT *, {to_money("greatest(max(running_profit) OVER (ORDER BY bet_no), 0)")} AS peak_profit,
           {to_money("peak_profit - running_profit")} AS drawdown
    FROM summed)
SELECT *, bet_no - max(IF(drawdown = 0, bet_no, 0)) OVER (ORDER BY bet_no) AS bets_since_peak FROM peaked
"""

BANKROLL_RULES = f"""
WITH summed AS (
    SELECT *, row_number() OVER placed AS n, 200 + sum(profit) OVER placed AS bankroll
    FROM bets WHERE session_id IS NOT NULL AND won IS NOT NULL AND profit IS NOT NULL
    WINDOW placed AS (PARTITION BY session_id ORDER BY placed_time, bet_id))
SELECT session_id, count(*) AS bets, {to_money("arg_max(bankroll, n)")} AS final_bankroll,
       count(*) FILTER (stake > 0.05 * (bankroll - profit)) AS oversized_bets,
       arg_min(bet_id, n) FILTER (bankroll <= 160) AS stop_bet_id,
       coalesce(count(*) - min(n) FILTER (bankroll <= 160), 0) AS bets_after_stop,
       {to_money("max(highest - bankroll)")} AS max_drawdown,
       min(n) FILTER (n >= 50 AND bankroll < 200) AS reevaluate_at
FROM (SELECT *, greatest(max(bankroll) OVER (PARTITION BY session_id ORDER BY n), 200) AS highest FROM summed)
GROUP BY session_id
"""

LOSING_STREAKS = """
WITH numbered AS (
    SELECT session_id, strategy, won, placed_time, row_number() OVER placed AS n,
           lag(won, 1, true) OVER placed AS after_win
    FROM bets WHERE won IS NOT NULL
    WINDOW placed AS (PARTITION BY session_id, strategy ORDER BY placed_time, bet_id)),
measured AS (
    SELECT *, IF(after_win, coalesce(min(IF(won, n, NULL)) OVER rest, max(n) OVER rest + 1) - n, 0) AS streak
    FROM numbered WINDOW rest AS (PARTITION BY session_id, strategy ORDER BY n DESC))
SELECT session_id, strategy, count(*) AS bets, count(*) FILTER (streak > 0) AS streaks,
       max(streak) AS longest_streak,
       first(placed_time ORDER BY streak DESC, n) FILTER (streak > 0) AS longest_start,
       count(*) FILTER (streak BETWEEN 5 AND 10) AS streaks_5_to_10, count(*) FILTER (streak > 10) AS streaks_over_10,
       count(*) - max(IF(won, n, 0)) AS current_streak
FROM measured GROUP BY 1, 2
"""

STAKE_SIZING_REPLAY = f"""
WITH RECURSIVE playable AS MATERIALIZED (
    SELECT session_id, won, stake, runner_odds,
           row_number() OVER (PARTITION BY session_id ORDER BY placed_time, bet_id) AS n
    FROM bets WHERE session_id IS NOT NULL AND won IS NOT NULL AND stake > 0 AND runner_odds >= 1),
replay (session_id, cap_pct, taken, amount, bankroll) AS (
    SELECT DISTINCT session_id, unnest([1, 2, 5]), CAST(0 AS BIGINT), {to_money("0")}, {to_money("200")} FROM playable
    UNION ALL
    SELECT session_id, cap_pct, n, least(stake, floor(bankroll * cap_pct) * 0.01) AS risked,
           bankroll + IF(won, round(risked * (runner_odds - 1), 2), -risked)
    FROM replay JOIN playable USING (session_id) WHERE n = taken + 1 AND bankroll > 160)
SELECT session_id, cap_pct, max(taken) AS bets_taken,
       (SELECT count(*) FROM playable p WHERE p.session_id = replay.session_id) - max(taken) AS bets_skipped,
       {to_money("sum(amount)")} AS staked, arg_max(bankroll, taken) AS final_bankroll,
       max(bankroll) AS peak_bankroll, final_bankroll <= 160 AS stopped
FROM replay GROUP BY 1, 2
"""

SEQUENTIAL_EDGE_TEST = """
WITH claimed AS (
    SELECT *,
           CASE segment_by WHEN 'strategy' THEN strategy WHEN 'venue' THEN venue ELSE race_grade END AS segment_value,
           IF(claim = 'model', CAST(win_probability AS DOUBLE), 1.1 / runner_odds) AS p, 1 / runner_odds AS b
    FROM (SELECT *, unnest(['model', 'ten_percent']) AS claim
          FROM (SELECT *, unnest(['strategy', 'venue', 'race_grade']) AS segment_by FROM bets))
    WHERE won IS NOT NULL AND runner_odds > 1.1 AND win_probability > 0 AND win_probability < 1),
weighed AS (
    SELECT *, row_number() OVER so_far AS place, sum(ln(IF(won, p / b, (1 - p) / (1 - b)))) OVER so_far AS evidence
    FROM claimed WINDOW so_far AS (PARTITION BY segment_by, segment_value, claim ORDER BY placed_time, bet_id))
SELECT segment_by, segment_value, claim, count(*) AS bets,
       CASE sign(arg_min(evidence, place) FILTER (abs(evidence) >= 3))
            WHEN 1 THEN 'CONFIRMED' WHEN -1 THEN 'REJECTED' ELSE 'UNDECIDED' END AS verdict,
       arg_min(bet_id, place) FILTER (abs(evidence) >= 3) AS stop_bet_id,
       min(place) FILTER (abs(evidence) >= 3) AS stop_place,
       arg_min(evidence, place) FILTER (abs(evidence) >= 3) AS stop_evidence, arg_max(evidence, place) AS final_evidence
FROM weighed GROUP BY 1, 2, 3
"""

# Solves each race for its top k runners, for every k, and selects the highest-growth solution with all stakes positive.
ALLOCATE_RACE_STAKES = """
WITH runners AS (
    SELECT market_id, selection_id, runner_odds, CAST(runner_odds AS DOUBLE) AS odds,
           CAST(calibrated_prob AS DOUBLE) / greatest(1, whole) AS win_prob,
           row_number() OVER (PARTITION BY market_id ORDER BY calibrated_prob * runner_odds DESC, selection_id) AS place
    FROM (SELECT *, sum(calibrated_prob) OVER (PARTITION BY market_id) AS whole FROM predictions)
    WHERE runner_odds > 1 AND calibrated_prob > 0),
choices AS (
    SELECT market_id, place AS backed, sum(win_prob) OVER best AS covered, sum(1 / odds) OVER best AS book
    FROM runners WINDOW best AS (PARTITION BY market_id ORDER BY place)),
solved AS (
    SELECT *, greatest((1 - covered) / (1 - book), 0.95) AS kept,
           win_prob * (1 - kept * (1 - book)) / covered - kept / odds AS share
    FROM choices JOIN runners USING (market_id) WHERE place <= backed AND book < 1 - 1e-9),
best AS (
    SELECT market_id, backed, sum(share) AS staked,
           sum(win_prob * ln(kept + share * odds)) + any_value((1 - covered) * ln(kept)) AS growth
    FROM solved WHERE kept < 1 GROUP BY market_id, backed HAVING min(share) > 1e-12
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY growth DESC, backed) = 1)
SELECT market_id, selection_id, r.runner_odds, r.win_prob, 200 * coalesce(share, 0) AS stake,
       200 * coalesce(staked, 0) AS race_stake, coalesce(growth, 0) AS expected_growth
FROM runners r LEFT JOIN best USING (market_id) LEFT JOIN solved USING (market_id, backed, selection_id)
"""

# Recurses over the bets, tracking the probability of each current streak length among the outcome sequences that have
# not yet reached the target length.
LOSING_STREAK_CHANCES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY session_id, strategy) AS series, row_number() OVER placed AS n,
           count(*) FILTER (won) OVER placed AS wins
    FROM bets WHERE won IS NOT NULL AND runner_odds >= 1 AND win_probability BETWEEN 0 AND 1
    WINDOW placed AS (PARTITION BY session_id, strategy ORDER BY placed_time, bet_id)),
actual AS MATERIALIZED (
    SELECT series, session_id, strategy, max(latest) AS bets, max(losses) AS longest_streak
    FROM (SELECT series, session_id, strategy, wins, max(n) AS latest, count(*) FILTER (NOT won) AS losses
          FROM usable GROUP BY ALL)
    GROUP BY ALL),
asked AS (SELECT series, unnest(list_distinct([greatest(longest_streak, 1), 5, 11])) AS run FROM actual),
carried (series, run, basis, taken, lengths) AS (
    SELECT series, run, unnest(['market', 'model']), CAST(0 AS BIGINT), [CAST(1 AS DOUBLE)] FROM asked
    UNION ALL
    SELECT series, run, basis, n,
           list_prepend(list_sum(lengths) * p, list_transform(lengths, lambda mass: mass * (1 - p)))[:run]
    FROM (SELECT *, IF(basis = 'market', 1 / runner_odds, CAST(win_probability AS DOUBLE)) AS p
          FROM carried JOIN usable USING (series) WHERE n = taken + 1))
SELECT session_id, strategy, basis, bets, longest_streak,
       coalesce(max(1 - list_sum(lengths)) FILTER (run = longest_streak), 1) AS prob_as_long,
       max(1 - list_sum(lengths)) FILTER (run = 5) AS prob_5_or_more,
       max(1 - list_sum(lengths)) FILTER (run = 11) AS prob_over_10
FROM actual JOIN carried USING (series) WHERE taken = bets GROUP BY ALL
"""
