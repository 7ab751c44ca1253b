"""DuckDB reference queries for :mod:`trapline.plans.features`."""

from trapline.operators.features import (
    CONTEXT_FEATURES,
    MARKET_FEATURES,
    MODEL_FEATURES,
    ODDS_FEATURES,
)
from trapline.plans.common_sql import (
    PREDICTED_PROFIT,
    DEDUPED_RACE_RECORDS,
    parse_timestamp,
)
from trapline.plans.features import BACKFILLED


def features_sql(runners: str, min_prices: int = 1) -> str:
    """Build a subquery for the model features; ``runners`` needs ``race``, ``trap``, ``ltp`` and the race context."""
    return f"""(
    WITH entered AS MATERIALIZED (SELECT * FROM {runners}),
    fields AS (
        SELECT race, CAST(count(*) AS INT) AS field_size, min(ltp) AS favorite_bsp, avg(ltp) AS mean_bsp,
               max(ltp) - min(ltp) AS odds_range, stddev_samp(ltp) * sign(odds_range) AS bsp_std,
               list(ltp ORDER BY ltp NULLS LAST) AS prices,
               CAST(count(*) FILTER (ltp <= 4) AS INT) AS num_competitive
        FROM entered GROUP BY race HAVING count(ltp) >= {min_prices})
    SELECT * REPLACE (coalesce(race_grade, 'Unknown') AS race_grade, coalesce(distance, 450) AS distance),
        bsp_std AS odds_std, prices[least(field_size, 2)] AS second_favorite_bsp,
        IF(bsp_std > 0, mean_bsp / bsp_std, NULL) AS market_compression,
        IF(mean_bsp > 0, favorite_bsp / mean_bsp, NULL) AS favorite_dominance,
        IF(mean_bsp > 0, bsp_std / mean_bsp, NULL) AS odds_cv, num_competitive >= 4 AS competitive_field,
        ltp AS runner_odds, IF(ltp > 0, 1 / ltp, NULL) AS runner_implied_prob,
        IF(ltp IS NULL, NULL, ln(greatest(ltp, 1.01))) AS runner_log_odds,
        CAST(IF(ltp IS NULL, NULL, list_position(prices, ltp)) AS INT) AS runner_odds_rank,
        ltp - favorite_bsp AS odds_vs_favorite_diff,
        IF(favorite_bsp > 0, ltp / favorite_bsp, NULL) AS odds_vs_favorite_ratio,
        ltp - mean_bsp AS odds_vs_mean_diff, IF(mean_bsp > 0, ltp / mean_bsp, NULL) AS odds_vs_mean_ratio,
        ltp - second_favorite_bsp AS odds_vs_second_diff,
        IF(second_favorite_bsp > 0, ltp / second_favorite_bsp, NULL) AS odds_vs_second_ratio,
        (ltp > 10) IS TRUE AS longshot, (runner_odds_rank = 1 AND ltp > 2.5) IS TRUE AS weak_favorite,
        (runner_odds_rank = 1 AND ltp < 1.8) IS TRUE AS dominant_favorite,
        upper(left(coalesce(venue, 'Unknown'), 4)) AS venue_abbr,
        coalesce(race_grade, 'Unknown') AS race_category, CAST(hour(race_time) AS INT) AS race_hour,
        isodow(race_time) >= 6 AS is_weekend, trap AS runner_box,
        CAST(IF(trap BETWEEN 1 AND 6, 1.05 - 0.05 * trap, 0.7) AS DOUBLE) AS box_position_score,
        (trap <= 2) IS TRUE AS box_inside, (trap IN (3, 4)) IS TRUE AS box_middle,
        (trap >= 5) IS TRUE AS box_outside
    FROM entered JOIN fields USING (race))"""


def scores_sql(runners: str) -> str:
    """Build a subquery that adds both models' probabilities to :func:`features_sql` by joining features to splits."""
    feature_structs = ", ".join(
        f"{{'feature': '{name}', 'number': try_cast({name} AS DOUBLE), 'label': CAST({name} AS VARCHAR)}}"
        for name in MODEL_FEATURES
    )
    return f"""(
    WITH featured AS MATERIALIZED (SELECT *, row_number() OVER () AS runner FROM {features_sql(runners)}),
    splits AS (
        SELECT tree_id, unnest(splits, recursive := true), 1 << (generate_subscripts(splits, 1) - 1) AS weight
        FROM model_trees WHERE model_name IN ('base', 'calibrator')),
    leaves AS (
        SELECT runner, tree_id, CAST(sum(IF(number > border OR label = category, weight, 0)) AS INT) AS leaf
        FROM (SELECT runner, unnest([{feature_structs}], recursive := true) FROM featured) JOIN splits USING (feature)
        GROUP BY ALL),
    probabilities AS (
        SELECT runner, 1 / (1 + exp(-sum(leaf_values[leaf + 1]) FILTER (model_name = 'base'))) AS base_prob,
               1 / (1 + exp(-sum(leaf_values[leaf + 1]) FILTER (model_name = 'calibrator'))) AS calibrated_prob
        FROM leaves JOIN model_trees USING (tree_id) GROUP BY runner)
    SELECT * FROM featured JOIN probabilities USING (runner))"""


_LOGGED_RUNNERS = f"""(
    SELECT record_id AS race, record_id, market_id, venue, race_grade, distance, started AS race_time,
           unnest(runners, recursive := true)
    FROM (SELECT *, {parse_timestamp("race_time")} AS started FROM {DEDUPED_RACE_RECORDS}) WHERE started IS NOT NULL)"""

_RUNNER_FEATURES = features_sql(_LOGGED_RUNNERS)

MARKET_STRUCTURE_FEATURES = f"SELECT DISTINCT record_id, market_id, {', '.join(MARKET_FEATURES)} FROM {_RUNNER_FEATURES}"

RUNNER_ODDS_FEATURES = f"SELECT record_id, selection_id, {', '.join(ODDS_FEATURES)} FROM {_RUNNER_FEATURES}"

RUNNER_CONTEXT_FEATURES = f"SELECT record_id, selection_id, {', '.join(CONTEXT_FEATURES)} FROM {_RUNNER_FEATURES}"

PREDICT_RACES = f"""
SELECT record_id, selection_id, market_id, runner_name, trap, ltp, base_prob, calibrated_prob
FROM {scores_sql(_LOGGED_RUNNERS)}
"""

_FROM_SAME_MARKET = "FROM predictions o WHERE o.market_id = p.market_id"

OPTIMIZER_FEATURES = f"""
SELECT market_id, selection_id, favorite_prob, CAST(spread AS DECIMAL(10, 6)) AS prob_spread,
       IF(runner_odds > 0, calibrated_prob - 1 / runner_odds, NULL) AS prob_odds_gap,
       CAST(IF(calibrated_prob IS NULL, NULL, likelier + 1) AS INT) AS rank_by_prob,
       CAST(IF(runner_odds IS NULL, NULL, shorter + 1) - rank_by_prob AS INT) AS rank_discrepancy,
       {PREDICTED_PROFIT} AS predicted_profit, runner_odds IS NOT NULL AND shorter = 0 AS is_favorite,
       (runner_odds > 10) IS TRUE AS is_longshot, CAST(competitive AS INT) AS competitive_runners,
       competitive >= 4 AS is_competitive_field
FROM (SELECT *,
        (SELECT o.calibrated_prob {_FROM_SAME_MARKET} AND o.runner_odds IS NOT NULL
         ORDER BY o.runner_odds, o.trap NULLS LAST, o.prediction_id LIMIT 1) AS favorite_prob,
        (SELECT max(o.calibrated_prob) - min(o.calibrated_prob) {_FROM_SAME_MARKET}) AS spread,
        (SELECT count(*) {_FROM_SAME_MARKET} AND o.calibrated_prob > p.calibrated_prob) AS likelier,
        (SELECT count(*) {_FROM_SAME_MARKET} AND o.runner_odds < p.runner_odds) AS shorter,
        (SELECT count(*) {_FROM_SAME_MARKET} AND o.runner_odds <= 4) AS competitive
      FROM predictions p)
"""

MARKET_IMPLIED_BASELINE = """
SELECT market_id, selection_id, IF(runner_odds > 0, 1 / runner_odds, NULL) AS implied_prob,
       sum(implied_prob) OVER (PARTITION BY market_id) AS book_sum, implied_prob / book_sum AS baseline_prob
FROM predictions
"""

_STORED_RUNNERS = """(
    SELECT market_id AS race, market_id, selection_id, venue, race_grade, distance, race_time, trap,
           CAST(runner_odds AS DOUBLE) AS ltp, CAST(race_time AS DATE) AS race_date,
           CAST(isodow(race_time) - 1 AS INT) AS race_day_of_week
    FROM predictions)"""

BACKFILL_PREDICTION_FEATURES = f"""
SELECT market_id, selection_id, {", ".join(BACKFILLED)}
FROM {features_sql(_STORED_RUNNERS, min_prices=0)} JOIN ({OPTIMIZER_FEATURES}) USING (market_id, selection_id)
"""
