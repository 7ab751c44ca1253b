"""Race processing steps from listing to bet, shared by the batch jobs, the backtest and the continuous service."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from trapline.config import COUNTRIES, BettingRule
from trapline.functions.expressions import with_columns
from trapline.functions.money import AMOUNT_TYPE
from trapline.functions.times import RACE_TIME_PARTS, format_timestamp
from trapline.models.scoring import Scorer, score_runners
from trapline.operators.books import best_prices, get_books_as_of
from trapline.operators.features import (
    get_scorable_runners,
    with_features,
    with_optimizer_features,
)
from trapline.operators.fields import Field
from trapline.operators.loading import with_new_ids
from trapline.operators.markets import (
    RACE_COLUMNS,
    assemble_races,
    with_grade_and_traps,
    explode_runners,
    flatten_listings,
    get_latest_listings,
    filter_win_markets,
    join_books,
)
from trapline.operators.rows import (
    earliest_per_key,
    repartition_by_row_count,
    union_by_name,
)
from trapline.operators.segments import select_matching_runners
from trapline.operators.strategy import apply_betting_rule, select_top_runners
from trapline.operators.validation import (
    PREDICTION_RULES,
    filter_valid,
    with_violations,
)
from trapline.session import materialize
from trapline.sources.files import range_partition_column
from trapline.sources.schemas import PREDICTIONS, RACE_RECORDS, TIME
from trapline.sources.scopes import scope_to_batch_keys

# A market may be evaluated at several cut-offs, so its field of runners is keyed by both market and cut-off.
FIELD = Field(("market_id", "cutoff"))

ASSEMBLED_RACES = RACE_RECORDS.with_columns(
    race_time=TIME, cutoff=TIME, num_runners="int", snapshot_id="bigint"
)

# Columns that decide_races adds to each race.
PICK_COLUMN_TYPES = dict(
    selection_id="bigint",
    runner_name="string",
    trap="int",
    runner_odds="double",
    win_probability="double",
    decision="string",
    strategy="string",
    stake=AMOUNT_TYPE,
)


def get_bettable_markets(
    catalogue: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    wanted: Column | None = None,
) -> DataFrame:
    """Return each win market's latest listing, with grade and traps, if it matches the ``wanted`` predicate.

    Markets with no matching listing are pruned first using only a few columns, so their runners are never shuffled.
    """
    if wanted is not None:
        candidate_ids = materialize(
            flatten_listings(catalogue).filter(wanted).select("market_id")
        )
        catalogue = scope_to_batch_keys(candidate_ids, "market_id")(catalogue)
    latest_df = filter_win_markets(
        get_latest_listings(catalogue, *RACE_COLUMNS), countries
    )
    return materialize(
        with_grade_and_traps(latest_df if wanted is None else latest_df.filter(wanted))
    )


def assemble_races_at_cutoff(
    listings: DataFrame, books: DataFrame, how: str = "inner"
) -> DataFrame:
    """Assemble each bettable market with its book as of ``cutoff``. ``how='left'`` keeps markets with no book."""
    markets = join_books(listings, get_books_as_of(books, listings, best_prices), how)
    return assemble_races(markets).selectExpr(*ASSEMBLED_RACES.columns)


def score_races(races: DataFrame, scorer: Scorer, *passthrough_cols: str) -> DataFrame:
    """Score every runner in the races that have a price, keeping the probabilities and dropping the features.

    ``passthrough_cols`` lists additional race columns to keep on each runner.
    """
    scored_df = score_runners(
        get_scorable_runners(explode_runners(races), FIELD), scorer, FIELD
    )
    output_cols = [
        name
        for name in PREDICTIONS.columns
        if name in scored_df.columns and name not in passthrough_cols
    ]
    return scored_df.selectExpr(
        *output_cols,
        *passthrough_cols,
        "country_code",
        "runner_no",
        "cutoff",
        "cutoff AS prediction_time",
    )


def build_new_predictions(
    scored_df: DataFrame, existing_df: DataFrame, rule: BettingRule, last_id: Column
) -> DataFrame:
    """Return the valid scored runners not yet in the predictions table, with an id and all of the table's features.

    Features are recomputed after the narrow rows are repartitioned by id range into partitions of bounded size, so
    the roughly fifty feature columns are written without being shuffled. ``scored_df`` should be cheap to count.
    """
    key_cols = list(PREDICTIONS.key)
    with_ids_df = with_new_ids(scored_df, "prediction_id", ["runner_no"], last_id)
    # Flag existing runners rather than dropping them yet, because the other runners' features depend on them. The
    # marker rows come from a key-only semi join and are co-located with their runners by the repartition below.
    markers_df = with_columns(
        scored_df.select(key_cols).join(
            existing_df.select(key_cols), key_cols, "left_semi"
        ),
        is_mark="true",
    )
    combined_df = with_columns(
        union_by_name(with_ids_df, markers_df),
        id_range=range_partition_column(PREDICTIONS),
    ).repartition("id_range")
    partitioned_df = repartition_by_row_count(
        combined_df, scored_df.count(), "id_range"
    )
    field = Field(("id_range", *FIELD.keys))
    flagged_df = with_columns(
        partitioned_df,
        is_stored=f"max(is_mark) OVER (PARTITION BY id_range, {', '.join(key_cols)})",
    )
    features_df = with_optimizer_features(
        with_features(flagged_df.filter("is_mark IS NULL"), field),
        field,
        "runner_no",
        rule,
    )
    return filter_valid(
        with_violations(
            with_columns(features_df.filter("is_stored IS NULL"), **RACE_TIME_PARTS),
            PREDICTION_RULES,
        )
    )


def select_picks(scored_df: DataFrame, *columns: str) -> DataFrame:
    return select_top_runners(
        scored_df, "selection_id", *columns, field=FIELD.keys, runner_order="runner_no"
    )


def decide_races(
    races: DataFrame,
    scored_df: DataFrame,
    rule: BettingRule,
    strategies: DataFrame | None = None,
    matched_runners: DataFrame | None = None,
) -> DataFrame:
    """Add one pick and a betting decision to each race. Races that could not be scored are marked ``NO_PRICE``.

    If given, ``strategies`` override the rule: the pick is the runner matched by the most profitable one, if any.
    Pass ``matched_runners`` to reuse matches that have already been computed.
    """
    decisions = apply_betting_rule(
        races.join(
            select_picks(scored_df, "runner_name", "trap"), list(FIELD.keys), "left"
        ),
        rule,
    )
    if strategies is not None:
        matched_runners = matched_runners or select_matching_runners(
            scored_df, strategies, rule
        )
        best_matches = earliest_per_key(
            matched_runners,
            ["market_id"],
            ["-confirmed_profit", "-win_probability", "runner_no"],
        )
        unmatched_defaults = dict(
            decision="'NO_STRATEGY'", strategy="NULL", stake="NULL"
        )
        decisions = with_columns(
            decisions.join(
                best_matches.selectExpr(
                    "market_id", f"struct({', '.join(PICK_COLUMN_TYPES)}) AS best"
                ),
                "market_id",
                "left",
            ),
            **{
                name: f"IF(best IS NULL, {unmatched_defaults.get(name, name)}, best.{name})"
                for name in PICK_COLUMN_TYPES
            },
        ).drop("best")
    return with_columns(
        decisions, decision="IF(selection_id IS NULL, 'NO_PRICE', decision)"
    )


def to_race_log(races: DataFrame) -> DataFrame:
    return with_columns(races, race_time=format_timestamp("race_time"))


def to_prediction_log(predictions: DataFrame) -> DataFrame:
    """Map rows from the predictions table schema to the prediction log schema."""
    return with_columns(
        predictions,
        entry_id="prediction_id",
        odds="runner_odds",
        win_probability="calibrated_prob",
        win_probability_raw="base_prob",
        race_time=format_timestamp("race_time"),
        num_runners="field_size",
    )
