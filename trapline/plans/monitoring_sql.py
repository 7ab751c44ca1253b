"""DuckDB reference queries for :mod:`trapline.plans.monitoring`, including exact values for its approximations."""

from trapline.plans.common_sql import LATEST_LISTINGS, DEDUPED_SNAPSHOTS

COLLECTION_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT market_id) AS markets,
           count({result_col}) AS settled_rows,
           count(*) FILTER (market_id NOT IN (SELECT market_id FROM races)) AS rows_without_race,
           max({timestamp_col}) AS last_written
    FROM {table}"""
    for table, result_col, timestamp_col in (
        ("races", "winner_selection_id", "fetch_time"),
        ("predictions", "won", "prediction_time"),
        ("bets", "won", "placed_time"),
    )
)

LATEST_PREDICTIONS = """
SELECT CAST(row_number() OVER (ORDER BY prediction_time DESC, prediction_id DESC) AS INT) AS recency,
       prediction_id, market_id, selection_id, runner_name, venue, runner_odds, calibrated_prob, prediction_time
FROM predictions QUALIFY recency <= 10
"""

SCORE_RANGES = """
SELECT market_id, count(*) AS runners, count(calibrated_prob) AS scored, min(base_prob) AS base_min,
       max(base_prob) AS base_max, min(calibrated_prob) AS calibrated_min, max(calibrated_prob) AS calibrated_max,
       CAST(sum(calibrated_prob) AS DECIMAL(18, 6)) AS calibrated_sum
FROM predictions GROUP BY market_id
"""

EXACT_DISTINCT_COVERAGE = """
SELECT CASE WHEN on_day IS NOT NULL THEN 'day' WHEN in_month IS NOT NULL THEN 'month' ELSE 'all' END AS grain,
       coalesce(on_day, in_month) AS period_start, count(*) AS landed_rows, count(DISTINCT market_id) AS markets,
       coalesce(len(list_distinct(flatten(list(list_transform(runners, lambda r: r.selection_id))))), 0) AS dogs
FROM (SELECT *, CAST(snapshot_ts AS DATE) AS on_day, CAST(date_trunc('month', on_day) AS DATE) AS in_month
      FROM market_books)
GROUP BY ROLLUP (in_month, on_day)
"""

SORTED_PRICES_BY_LEAD = f"""
SELECT venue, lead_class, list(price ORDER BY price) AS prices
FROM (SELECT coalesce(venue, 'Unknown') AS venue, unnest(b.runners).ex.available_to_back[1].price AS price,
             CASE WHEN snapshot_ts >= race_time - INTERVAL 1 MINUTE THEN 'final'
                  WHEN snapshot_ts >= race_time - INTERVAL 15 MINUTE THEN 'near' ELSE 'early' END AS lead_class
      FROM {DEDUPED_SNAPSHOTS} b JOIN {LATEST_LISTINGS} USING (market_id) WHERE snapshot_ts <= race_time)
WHERE price IS NOT NULL GROUP BY 1, 2
"""
