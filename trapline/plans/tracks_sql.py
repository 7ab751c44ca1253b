"""DuckDB SQL equivalents of the plans in :mod:`trapline.plans.tracks`."""

_TRACK_JOIN_CONDITION = (
    "lower(replace(venue, ' ', '')) = lower(replace(track_name, ' ', ''))"
)

RACES_WITH_TRACKS = f"""
SELECT market_id, venue, track_id, country AS track_country, runup_index, first_bend_tightness_index,
       width_first_bend_index
FROM races LEFT JOIN tracks ON {_TRACK_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY track_id) = 1
"""

TRAP_BIAS_BY_TRACK = f"""
SELECT CASE WHEN first_bend_tightness_index >= 0.6 THEN 'tight' WHEN first_bend_tightness_index < 0.6 THEN 'open'
            ELSE 'unknown' END AS bend,
       CASE WHEN runup_index < 0.5 THEN 'short' WHEN runup_index >= 0.5 THEN 'long' ELSE 'unknown' END AS runup,
       trap, count(*) AS runners, count(*) FILTER (won) AS wins, wins / runners AS win_rate,
       sum(1 / runner_odds) AS expected_wins, wins / expected_wins AS win_ratio
FROM (SELECT * FROM predictions JOIN tracks ON {_TRACK_JOIN_CONDITION}
      WHERE won IS NOT NULL AND trap IS NOT NULL AND runner_odds > 0
      QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY track_id) = 1)
GROUP BY 1, 2, 3
"""
