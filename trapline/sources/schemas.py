"""Table definitions for the betting system: schemas, primary keys and storage layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from trapline.functions.expressions import create_literal_df
from trapline.functions.money import AMOUNT_TYPE, TOTAL_TYPE

TIME = "timestamp_ntz"
ODDS = "decimal(10,2)"
PROBABILITY = "decimal(10,6)"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, primary key and the Spark SQL type of each column.

    In an output directory, the table is range-partitioned on ``ranged_by`` and also exported in the file formats
    listed in ``exports``. The high-water mark of its ``serial`` column is tracked there too.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    ranged_by: str | None = None
    exports: tuple[str, ...] = ()
    serial: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with added or retyped columns. Columns missing from a file are read as null."""
        return replace(self, columns={**self.columns, **columns})

    def renamed(
        self, name: str, key: tuple[str, ...] | None = None, **overrides
    ) -> Table:
        """Return a renamed copy with the same schema and, unless overridden, the same key and partitioning."""
        return replace(self, name=name, key=key or self.key, serial=None, **overrides)

    def quarantine(self) -> Table:
        """Return the quarantine table, which holds rejected rows in full along with their rule violations."""
        return self.renamed(f"quarantined_{self.name}").with_columns(
            violations="array<string>"
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame to this table's schema. Missing columns and numeric overflows become null."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"try_cast({f'`{name}`' if name in input_columns else 'NULL'} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def of(self, spark: SparkSession, rows: Sequence[Sequence | Mapping]) -> DataFrame:
        """Create a small DataFrame of literal rows with this schema. Columns omitted from a mapping are null."""
        return create_literal_df(spark, rows, self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.sql("SELECT 1 LIMIT 0"))


# --- Exchange feeds ---

MARKET_CATALOGUE = Table(
    "market_catalogue",
    ("listing_id",),
    dict(
        listing_id="bigint",
        session_id="string",
        scan_ts=TIME,
        market_id="string",
        sport="string",
        market_type="string",
        market_name="string",
        market_start_time="string",
        event_info="struct<event_name:string,venue:string,country_code:string>",
        runners="array<struct<selection_id:bigint,runner_name:string,metadata:map<string,string>>>",
    ),
    ranged_by="market_id",
)

_BOOK_RUNNERS = "array<struct<selection_id:bigint,status:string,ex:struct<available_to_back:array<{offer}>>>>"

MARKET_BOOKS = Table(
    "market_books",
    ("snapshot_id",),
    dict(
        snapshot_id="bigint",
        market_id="string",
        snapshot_ts=TIME,
        status="string",
        runners=_BOOK_RUNNERS.format(offer="struct<price:double,volume:double>"),
    ),
)

# Market books without volumes. Spark cannot prune a field nested two arrays deep, so the read schema omits it.
BOOK_PRICES = MARKET_BOOKS.with_columns(
    runners=_BOOK_RUNNERS.format(offer="struct<price:double>")
)

# --- File logs ---

RACE_RECORDS = Table(
    "race_records",
    ("record_id",),
    dict(
        record_id="bigint",
        session_id="string",
        fetch_time=TIME,
        market_id="string",
        market_name="string",
        event_name="string",
        venue="string",
        country_code="string",
        race_time="string",
        status="string",
        distance="int",
        race_grade="string",
        runners="array<struct<selection_id:bigint,runner_name:string,trap:int,ltp:double,status:string>>",
    ),
)

PREDICTION_LOG = Table(
    "prediction_log",
    ("entry_id",),
    dict(
        entry_id="bigint",
        session_id="string",
        prediction_time=TIME,
        market_id="string",
        selection_id="bigint",
        runner_name="string",
        trap="int",
        odds="double",
        win_probability="double",
        win_probability_raw="double",
        venue="string",
        race_time="string",
        distance="int",
        race_grade="string",
        num_runners="int",
    ),
)

BET_LOG_FILES = Table(
    "bet_log_files",
    ("file_path",),
    dict(file_path="string", session_id="string", saved_at=TIME, json_text="string"),
)
RACE_LOG_FILES = BET_LOG_FILES.renamed("race_log_files")
PREDICTION_LOG_FILES = BET_LOG_FILES.renamed("prediction_log_files")

# --- Database tables ---

RACES = Table(
    "races",
    ("market_id",),
    dict(
        market_id="string",
        market_name="string",
        event_name="string",
        venue="string",
        country_code="string",
        race_time=TIME,
        distance="int",
        race_grade="string",
        num_runners="int",
        status="string",
        winner_selection_id="bigint",
        winner_name="string",
        winner_odds=ODDS,
        result_checked_time=TIME,
        fetch_time=TIME,
        session_id="string",
    ),
    ranged_by="market_id",
)

PREDICTIONS = Table(
    "predictions",
    ("market_id", "selection_id"),
    dict(
        prediction_id="bigint",
        market_id="string",
        selection_id="bigint",
        runner_name="string",
        venue="string",
        race_time=TIME,
        distance="int",
        race_grade="string",
        field_size="int",
        trap="int",
        runner_odds=ODDS,
        base_prob=PROBABILITY,
        calibrated_prob=PROBABILITY,
        prediction_time=TIME,
        session_id="string",
        won="boolean",
    ),
    ranged_by="market_id",
    serial="prediction_id",
)

BETS = Table(
    "bets",
    ("bet_id",),
    dict(
        bet_id="string",
        market_id="string",
        selection_id="bigint",
        runner_name="string",
        runner_odds=ODDS,
        trap="int",
        stake=AMOUNT_TYPE,
        status="string",
        strategy="string",
        win_probability=PROBABILITY,
        venue="string",
        race_time=TIME,
        race_grade="string",
        distance="int",
        won="boolean",
        payout=AMOUNT_TYPE,
        profit=AMOUNT_TYPE,
        result_checked_time=TIME,
        placed_time=TIME,
        session_id="string",
        dry_run="boolean",
    ),
    ranged_by="market_id",
)

SESSIONS = Table(
    "sessions",
    ("session_id",),
    dict(
        session_id="string",
        started_at=TIME,
        ended_at=TIME,
        dry_run="boolean",
        scan_interval_minutes="int",
        target_minutes_before_race="int",
        system_version="string",
        python_version="string",
        deployment_env="string",
    ),
)

# Database tables extended with the columns that jobs populate. Writers use these
# schemas so that columns written by other jobs are preserved.

FULL_PREDICTIONS = PREDICTIONS.with_columns(
    country_code="string",
    race_date="date",
    race_hour="int",
    race_day_of_week="int",
    is_weekend="boolean",
    venue_abbr="string",
    race_category="string",
    runner_box="int",
    box_position_score="double",
    box_inside="boolean",
    box_middle="boolean",
    box_outside="boolean",
    favorite_bsp="double",
    second_favorite_bsp="double",
    mean_bsp="double",
    bsp_std="double",
    odds_std="double",
    odds_range="double",
    odds_cv="double",
    market_compression="double",
    favorite_dominance="double",
    num_competitive="int",
    competitive_field="boolean",
    runner_implied_prob="double",
    runner_log_odds="double",
    runner_odds_rank="int",
    odds_vs_favorite_diff="double",
    odds_vs_favorite_ratio="double",
    odds_vs_mean_diff="double",
    odds_vs_mean_ratio="double",
    odds_vs_second_diff="double",
    odds_vs_second_ratio="double",
    longshot="boolean",
    weak_favorite="boolean",
    dominant_favorite="boolean",
    favorite_prob=PROBABILITY,
    prob_spread=PROBABILITY,
    prob_odds_gap="double",
    rank_by_prob="int",
    rank_discrepancy="int",
    predicted_profit=AMOUNT_TYPE,
    is_favorite="boolean",
    is_longshot="boolean",
    competitive_runners="int",
    is_competitive_field="boolean",
    actual_winner_selection_id="bigint",
    actual_winner_name="string",
    actual_winner_odds=ODDS,
    result_checked_time=TIME,
)

FULL_BETS = BETS.with_columns(
    strategy_subtype="string",
    expected_value="decimal(10,4)",
    winner_selection_id="bigint",
)

SESSION_STATISTICS = dict(
    total_races_processed="bigint",
    total_predictions_made="bigint",
    total_bets_placed="bigint",
    bets_won="bigint",
    bets_lost="bigint",
    total_staked=TOTAL_TYPE,
    total_profit=TOTAL_TYPE,
    roi_percent=TOTAL_TYPE,
)

SESSIONS_WITH_STATISTICS = SESSIONS.with_columns(**SESSION_STATISTICS)

# --- Static reference tables ---

TRACKS = Table(
    "tracks",
    ("track_id",),
    dict(
        track_id="string",
        track_name="string",
        country="string",
        runup_index="double",
        first_bend_tightness_index="double",
        width_first_bend_index="double",
    ),
)

MODEL_TREES = Table(
    "model_trees",
    ("tree_id",),
    dict(
        tree_id="bigint",
        model_name="string",
        splits="array<struct<feature:string,border:double,category:string>>",
        leaf_values="array<double>",
    ),
)

# All tables that a data directory may contain.
SOURCE_TABLES = (
    MARKET_CATALOGUE,
    MARKET_BOOKS,
    RACE_RECORDS,
    PREDICTION_LOG,
    BET_LOG_FILES,
    RACE_LOG_FILES,
    PREDICTION_LOG_FILES,
    RACES,
    PREDICTIONS,
    BETS,
    SESSIONS,
    TRACKS,
    MODEL_TREES,
)
