"""DuckDB reference queries for :mod:`trapline.plans.calibration`."""

CALIBRATION_TABLE = """
SELECT score_name, CAST(least(floor(20 * p), 19) AS INT) AS bucket_no, count(*) AS runners,
       count(*) FILTER (won) AS wins, avg(p) AS mean_prob, wins / runners AS win_rate,
       CASE sign(sum(p) - wins) WHEN 1 THEN 'OVERCONFIDENT' WHEN -1 THEN 'UNDERCONFIDENT' ELSE 'EVEN' END AS verdict
FROM (SELECT won, unnest(['base', 'calibrated']) AS score_name, unnest([base_prob, calibrated_prob]) AS p
      FROM predictions)
WHERE won IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2
"""

# AUC is computed from the Mann-Whitney U statistic, using mid-ranks for ties.
CALIBRATION_SCORES = """
WITH scored AS (
    SELECT IF(won, 1, 0) AS y, unnest(['base', 'calibrated', 'market']) AS score_name,
           unnest([base_prob, calibrated_prob, 1 / runner_odds]) AS p,
           least(unnest([floor(20 * base_prob), floor(20 * calibrated_prob),
                         2000 // CAST(100 * runner_odds AS BIGINT)]), 19) AS bucket
    FROM predictions
    WHERE won IS NOT NULL AND base_prob IS NOT NULL AND calibrated_prob IS NOT NULL AND runner_odds >= 1),
placed AS (
    SELECT *, least(greatest(p, 0.000001), 0.999999) AS held,
           abs(avg(p - y) OVER (PARTITION BY score_name, bucket)) AS bucket_gap,
           (rank() OVER by_p + count(*) OVER by_p) / 2 AS mid_rank
    FROM scored WINDOW by_p AS (PARTITION BY score_name ORDER BY p))
SELECT score_name, count(*) AS runners, avg((p - y) ^ 2) AS brier, -avg(ln(IF(y = 1, held, 1 - held))) AS log_loss,
       avg(bucket_gap) AS ece,
       (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM placed GROUP BY score_name
"""

# Max-min formula for isotonic regression: fit(i) = max over a <= i of min over b >= i of the mean on [a, b].
ISOTONIC_RECALIBRATION = """
WITH gridded AS (SELECT *, floor(1000 * base_prob) AS point FROM predictions WHERE base_prob IS NOT NULL),
trained AS (
    SELECT point, count(*) AS n, count(*) FILTER (won) AS w,
           sum(n) OVER (ORDER BY point) AS n_to, sum(w) OVER (ORDER BY point) AS w_to
    FROM gridded WHERE won IS NOT NULL AND race_time < TIMESTAMP '2025-10-01' GROUP BY point),
fitted AS (
    SELECT point, max(lowest_mean) AS rate FROM (
        SELECT b.point, min((b.w_to - a.w_to + a.w) / (b.n_to - a.n_to + a.n))
               OVER (PARTITION BY a.point ORDER BY b.point DESC) AS lowest_mean
        FROM trained a JOIN trained b ON a.point <= b.point)
    GROUP BY point)
SELECT market_id, selection_id, base_prob, coalesce(rate, (SELECT min(rate) FROM fitted)) AS recalibrated_prob
FROM gridded ASOF LEFT JOIN fitted USING (point) WHERE race_time >= TIMESTAMP '2025-10-01'
"""
