"""DuckDB reference queries for :mod:`trapline.plans.recovery`."""

from trapline.plans.common_sql import (
    LOGGED_BETS,
    to_money,
    parse_timestamp,
    saved_records,
)


def _latest_records_sql(files_table: str, time_key: str, selection_expr: str) -> str:
    """Build a subquery that returns the latest record per natural key, with its version count."""
    return f"""(
    SELECT *, count(*) OVER same AS versions, r ->> 'venue' AS venue, r ->> 'race_time' AS race_time,
           CAST(r ->> 'distance' AS INT) AS distance, r ->> 'race_grade' AS race_grade
    FROM (SELECT *, r ->> 'market_id' AS market_id, {parse_timestamp(f"r ->> '{time_key}'")} AS logged_time,
                 CAST({selection_expr} AS BIGINT) AS selection_id
          FROM {saved_records(files_table)})
    WHERE market_id IS NOT NULL AND logged_time IS NOT NULL AND selection_id IS NOT NULL
    WINDOW same AS (PARTITION BY session_id, market_id, logged_time, selection_id)
    QUALIFY row_number() OVER (same ORDER BY saved_at DESC, file_path DESC, place DESC) = 1)"""


_LATEST_RACES = _latest_records_sql("race_log_files", "fetch_time", "0")
_LATEST_PREDICTIONS = _latest_records_sql(
    "prediction_log_files", "prediction_time", "r ->> 'selection_id'"
)

IMPORT_SAVED_LOGS = f"""
WITH fields AS (
    SELECT *, coalesce(nullif(json_extract(r, '$.runners[*]'), []), [NULL]) AS dogs,
           NOT EXISTS (FROM race_records t WHERE (t.session_id, t.market_id, t.fetch_time)
                                               = (k.session_id, k.market_id, k.logged_time)) AS inserted
    FROM {_LATEST_RACES} k)
SELECT 'races' AS log_name, session_id, market_id, logged_time, CAST(dog ->> 'selection_id' AS BIGINT) AS selection_id,
       CAST(IF(dog IS NULL, NULL, number - 1) AS INT) AS pos, dog ->> 'runner_name' AS runner_name,
       CASE json_exists(dog, '$.trap') WHEN true THEN CAST(dog ->> 'trap' AS INT) WHEN false THEN 0 END AS trap,
       CASE json_exists(dog, '$.ltp') WHEN true THEN CAST(dog ->> 'ltp' AS DOUBLE) WHEN false THEN 10 END AS price,
       NULL AS win_probability, NULL AS win_probability_raw, venue, race_time, distance, race_grade, versions, inserted
FROM (SELECT *, unnest(dogs) AS dog, generate_subscripts(dogs, 1) AS number FROM fields)
UNION ALL
SELECT 'predictions', session_id, market_id, logged_time, selection_id, NULL, r ->> 'runner_name',
       CAST(r ->> 'trap' AS INT), CAST(r ->> 'odds' AS DOUBLE), CAST(r ->> 'win_probability' AS DOUBLE),
       CAST(r ->> 'win_probability_raw' AS DOUBLE), venue, race_time, distance, race_grade, versions,
       NOT EXISTS (FROM prediction_log t WHERE t.session_id = k.session_id AND t.market_id = k.market_id
                   AND t.prediction_time = k.logged_time AND t.selection_id = k.selection_id)
FROM {_LATEST_PREDICTIONS} k
"""

_IS_VALID_RACE = f"""{parse_timestamp("race_time")} IS NOT NULL
    AND greatest(length(market_id), length(session_id), length(venue)) <= 50
    AND coalesce(length(race_grade), 0) <= 20"""

RECOVER_FROM_SAVED_LOGS = f"""
WITH logged AS MATERIALIZED {_LATEST_RACES},
merged AS (
    SELECT market_id, false AS race_added, winner_selection_id AS stored_winner FROM races
    UNION
    SELECT market_id, true, NULL FROM logged ANTI JOIN races USING (market_id)
    WHERE {_IS_VALID_RACE} AND venue IS NOT NULL AND (
        length(r ->> 'market_name') > 200 OR length(r ->> 'event_name') > 200 OR length(r ->> 'status') > 20
        OR length(r ->> 'country_code') > 5) IS NOT TRUE),
logged_winners AS (
    SELECT market_id, CAST(r ->> 'winner_selection_id' AS BIGINT) AS logged_winner FROM logged
    WHERE logged_winner IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY logged_time, session_id) = 1),
results AS MATERIALIZED (
    SELECT *, coalesce(stored_winner, logged_winner) AS winner FROM merged LEFT JOIN logged_winners USING (market_id)),
all_runners AS (
    SELECT market_id, selection_id, won, false AS added FROM predictions
    UNION
    SELECT market_id, selection_id, NULL, true FROM {_LATEST_PREDICTIONS} ANTI JOIN predictions USING (market_id, selection_id)
    WHERE {_IS_VALID_RACE} AND (CAST(r ->> 'trap' AS INT) NOT BETWEEN 1 AND 8 OR length(r ->> 'runner_name') > 100
                       OR CAST(r ->> 'win_probability' AS DOUBLE) NOT BETWEEN 0 AND 1) IS NOT TRUE),
first_saved AS (
    SELECT * FROM {LOGGED_BETS}
    QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY saved_at, file_path, place) = 1),
all_bets AS (
    SELECT market_id, selection_id, stake, runner_odds, won, profit, false AS added FROM bets
    UNION ALL
    SELECT market_id, selection_id, stake, runner_odds, NULL, NULL, true FROM first_saved ANTI JOIN bets USING (bet_id)
    WHERE selection_id IS NOT NULL AND stake IS NOT NULL),
runner_totals AS (
    SELECT market_id, count(*) FILTER (added) AS added, count(coalesce(won, selection_id = winner)) AS settled,
           count(*) FILTER (coalesce(won, selection_id = winner)) AS winners
    FROM all_runners JOIN results USING (market_id) GROUP BY market_id),
bet_totals AS (
    SELECT market_id, count(*) FILTER (added) AS added, count(coalesce(won, selection_id = winner)) AS settled,
           sum(CASE WHEN won IS NOT NULL THEN profit WHEN selection_id <> winner THEN -stake
                    WHEN selection_id = winner THEN round(stake * runner_odds, 2) - stake END) AS earned
    FROM all_bets JOIN results USING (market_id) GROUP BY market_id)
SELECT market_id, race_added, winner AS winner_selection_id,
       CASE WHEN stored_winner IS NOT NULL THEN 'TABLE' WHEN winner IS NOT NULL THEN 'LOG' END AS winner_source,
       coalesce(p.added, 0) AS predictions_added, coalesce(b.added, 0) AS bets_added,
       coalesce(p.settled, 0) AS predictions_settled, coalesce(p.winners, 0) AS predictions_won,
       coalesce(b.settled, 0) AS bets_settled, {to_money("earned")} AS profit
FROM results LEFT JOIN runner_totals p USING (market_id) LEFT JOIN bet_totals b USING (market_id)
"""
