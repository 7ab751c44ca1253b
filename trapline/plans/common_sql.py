"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules are reference implementations that favour clarity over performance. The tests run them on a
single machine and compare their output with the Spark jobs; the jobs themselves never execute them.
"""


def parse_timestamp(string_expr: str) -> str:
    pattern = (
        r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+00:00)?$"
    )
    return f"try_cast(regexp_extract({string_expr}, '{pattern}', 1) AS TIMESTAMP)"


def rounded_percent(part: str, total: str, scale: int) -> str:
    """Build SQL for ``100 * part / total``, rounded half away from zero.

    Uses integer arithmetic because DuckDB's ``/`` performs floating-point division.
    """
    numerator = f"CAST(({part}) * 100 AS HUGEINT)"
    denominator = f"nullif(CAST(({total}) * 100 AS HUGEINT), 0)"
    unscaled = f"sign({numerator}) * ((2 * abs({numerator}) * {100 * 10**scale} + {denominator}) // (2 * {denominator}))"
    return f"CAST(CAST({unscaled} AS BIGINT) * {10**-scale} AS DECIMAL(18, {scale}))"


def to_money(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(18, 2))"


TIME_PARTS = """CAST(race_time AS DATE) AS race_date, CAST(hour(race_time) AS INT) AS race_hour,
    CAST(isodow(race_time) - 1 AS INT) AS race_day_of_week, isodow(race_time) >= 6 AS is_weekend"""

DISTANCE_CLASS = """CASE WHEN distance < 300 THEN 'sprint' WHEN distance < 500 THEN 'standard'
    WHEN distance < 650 THEN 'middle' WHEN distance >= 650 THEN 'stay' END"""

LISTINGS = f"""(
    SELECT *, event_info.event_name AS event_name, event_info.venue AS venue,
           event_info.country_code AS country_code, {parse_timestamp("market_start_time")} AS race_time
    FROM market_catalogue QUALIFY row_number() OVER (PARTITION BY listing_id) = 1)"""

LATEST_LISTINGS = f"""(
    SELECT * FROM {LISTINGS}
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY scan_ts DESC, listing_id DESC) = 1)"""

IS_WIN_MARKET = "sport LIKE '%Greyhound%' AND market_type = 'WIN' AND country_code = 'GB' AND race_time IS NOT NULL"

WIN_MARKETS = f"(SELECT * FROM {LATEST_LISTINGS} WHERE {IS_WIN_MARKET})"

DEDUPED_SNAPSHOTS = "(SELECT * FROM market_books QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1)"

DEDUPED_RACE_RECORDS = "(SELECT * FROM race_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)"

WINNERS = "list_filter(runners, lambda r: r.status = 'WINNER')"


def books_at(cutoff: str) -> str:
    """Build a subquery for each listed market's latest snapshot as of ``cutoff``, an expression over ``race_time``."""
    return f"""(
        SELECT b.* FROM market_books b JOIN {LATEST_LISTINGS} l USING (market_id) WHERE snapshot_ts <= {cutoff}
        QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY snapshot_ts DESC, snapshot_id DESC) = 1)"""


ONE_MINUTE_BEFORE = "race_time - INTERVAL 1 MINUTE"


def race_results_sql(races: str) -> str:
    """Build a subquery for each race's winner, from the first result snapshot at least 45 minutes after the start."""
    return f"""(
        SELECT market_id, winner AS winner_selection_id, snapshot_ts AS result_checked_time
        FROM (SELECT *, {WINNERS}[1].selection_id AS winner FROM market_books)
        JOIN (SELECT market_id, race_time FROM {races}) USING (market_id)
        WHERE winner IS NOT NULL AND snapshot_ts >= race_time + INTERVAL 45 MINUTE
        QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY snapshot_ts, snapshot_id) = 1)"""


PICKS = """(
    SELECT * FROM predictions WHERE calibrated_prob IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY calibrated_prob DESC, prediction_id) = 1)"""

DECISION = """CASE WHEN runner_odds IS NULL THEN 'NO_PRICE'
    WHEN runner_odds < 5 THEN 'ODDS_TOO_LOW' WHEN runner_odds > 20 THEN 'ODDS_TOO_HIGH'
    WHEN calibrated_prob < IF(runner_odds <= 10, 0.35, 0.25) THEN 'PROBABILITY_TOO_LOW'
    WHEN runner_odds > 10 THEN IF(calibrated_prob < 0.30, 'LONGSHOT_MEDIUM', 'LONGSHOT_HIGH')
    WHEN race_grade IN ('HC', 'A1', 'A3', 'A5', 'A6', 'A7', 'A9', 'D3') THEN 'MIDRANGE_PREFERRED'
    ELSE 'MIDRANGE_STANDARD' END"""

DECISION_STAKE = """CAST(CASE WHEN decision LIKE 'MIDRANGE%' THEN 10 WHEN decision LIKE 'LONGSHOT%' THEN 5 END
    AS DECIMAL(10, 2))"""

BAND_STAKE = "CASE WHEN runner_odds BETWEEN 5 AND 10 THEN 10 WHEN runner_odds BETWEEN 10 AND 20 THEN 5 END"

PREDICTED_PROFIT = f"CAST(round({BAND_STAKE} * (calibrated_prob * runner_odds - 1), 2) AS DECIMAL(10, 2))"


def flat_bets(runners: str = "predictions") -> str:
    return f"""(
        SELECT *, IF(won, 10 * (runner_odds - 1), -10) AS earned FROM {runners}
        WHERE won IS NOT NULL AND runner_odds IS NOT NULL AND calibrated_prob IS NOT NULL)"""


THRESHOLDS = "(SELECT CAST(unnest(range(20, 51, 5)) AS INT) AS threshold_pct)"

THRESHOLDS_JOIN = f"JOIN {THRESHOLDS} ON calibrated_prob * 100 >= threshold_pct"

FLAT_BET_METRICS = f"""count(*) AS bets, count(*) FILTER (won) AS wins, {to_money("sum(earned)")} AS profit,
    10 * sum(earned) / count(*) AS roi_pct"""


def readable_files(files_table: str) -> str:
    return f"""(
    SELECT *, json_extract(json_text, '$[*]') AS records FROM (
        SELECT * REPLACE (IF(json_valid(json_text), json_text, 'null') AS json_text) FROM {files_table})
    WHERE json_type(json_text) = 'ARRAY')"""


def saved_records(files_table: str) -> str:
    """Build a subquery that unnests each valid JSON array file into records ``r`` with 1-based index ``place``."""
    return f"""(
    SELECT file_path, session_id, saved_at, unnest(records) AS r, generate_subscripts(records, 1) AS place
    FROM {readable_files(files_table)})"""


BET_RECORDS = f"""(
    SELECT file_path, session_id, saved_at, place, r ->> 'bet_id' AS bet_id, r ->> 'market_id' AS market_id,
           CAST(r ->> 'selection_id' AS BIGINT) AS selection_id, r ->> 'runner_name' AS runner_name,
           CAST(r ->> 'runner_odds' AS DECIMAL(10, 2)) AS runner_odds,
           CAST(r ->> 'stake' AS DECIMAL(10, 2)) AS stake, r ->> 'status' AS status, r ->> 'strategy' AS strategy,
           CAST(r ->> 'win_probability' AS DOUBLE) AS win_probability,
           {parse_timestamp("r ->> 'placed_time'")} AS placed_time, CAST(r ->> 'won' AS BOOLEAN) AS won,
           CAST(r ->> 'returns' AS DECIMAL(10, 2)) AS payout, CAST(r ->> 'profit' AS DECIMAL(10, 2)) AS profit,
           CAST(r ->> 'winner_selection_id' AS BIGINT) AS winner_selection_id
    FROM {saved_records("bet_log_files")})"""

LOGGED_BETS = f"(SELECT * FROM {BET_RECORDS} WHERE bet_id IS NOT NULL AND status IS DISTINCT FROM 'ERROR')"
