"""Views over the database tables and betting performance metrics by segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trapline.config import (
    MIN_BETS_TO_ASSESS,
    MIN_BETS_TO_REEVALUATE,
    MIN_BETS_TO_REPORT,
    EXPECTED_WIN_RATES,
    MIN_RACES_TO_SEARCH,
    STANDARD_RULE,
    BettingRule,
)
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    percent,
    rounded_percent,
    to_cents,
    total,
)
from trapline.functions.times import RACE_TIME_PARTS, month_start
from trapline.operators.features import with_price_features
from trapline.operators.fields import Field
from trapline.operators.joins import lookup_join
from trapline.operators.rows import latest_per_key, with_rank
from trapline.operators.strategy import predicted_profit
from trapline.sources.array_logs import FILE_ORDER

RUNNER_KEY = ["market_id", "selection_id"]

# Fraction of rows that won. Pending rows count as not won.
WIN_RATE_EXPR = "count_if(won) / count(*)"


def with_race_results(predictions: DataFrame, races: DataFrame) -> DataFrame:
    """Add each race's winner. ``would_have_won`` is false for unknown results, so check ``result_known`` too."""
    winners = races.selectExpr(
        "market_id",
        "winner_selection_id AS _winner",
        "winner_name AS race_winner_name",
        "winner_odds AS race_winner_odds",
    )
    return with_columns(
        lookup_join(predictions, winners, "market_id", "left"),
        would_have_won="coalesce(selection_id = _winner, false)",
        result_known="_winner IS NOT NULL",
    ).drop("_winner")


def build_search_table(
    predictions: DataFrame, bets: DataFrame, rule: BettingRule = STANDARD_RULE
) -> DataFrame:
    """Add time parts and price features to predictions and left join their bets, giving one row per matching bet."""
    features_df = with_price_features(predictions, Field.checked(predictions))
    enriched_df = with_columns(
        features_df, **RACE_TIME_PARTS, predicted_profit=predicted_profit(rule)
    )
    return enriched_df.join(
        bets.select(*RUNNER_KEY, "bet_id", "stake", "strategy", "profit"),
        RUNNER_KEY,
        "left",
    )


def summarise_bet_performance(bets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate stakes, wins, profit and ROI of settled bets per group."""
    return (
        bets.filter("won IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *named(
                num_bets="count(*)",
                total_staked=total("stake"),
                wins="count_if(won)",
                losses="count_if(NOT won)",
                win_rate_pct=rounded_percent("count_if(won)", "count(*)", AMOUNT_TYPE),
                total_profit=f"CAST(sum(profit) AS {TOTAL_TYPE})",
                roi_pct=rounded_percent("sum(profit)", "sum(stake)", TOTAL_TYPE),
            )
        )
    )


def rank_by_return(bets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rank segments by the ROI of their settled bets, rounded to one decimal place."""
    segments = (
        bets.filter("won IS NOT NULL AND profit IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *named(
                bets="count(*)",
                wins="count_if(won)",
                staked=total("stake"),
                profit=total("profit"),
            )
        )
    )
    metrics_df = with_columns(
        segments,
        win_rate_pct=rounded_percent("wins", "bets", "decimal(10,1)"),
        roi_pct=rounded_percent("profit", "staked", "decimal(18,1)"),
    )
    return with_rank(metrics_df, "roi_pct", "roi_rank")


def get_backed_runners(predictions: DataFrame, bets: DataFrame) -> DataFrame:
    """Inner join predictions to the bets on their runner, adding each bet's ``stake``."""
    return predictions.join(bets.select(*RUNNER_KEY, "stake"), RUNNER_KEY)


def rank_by_profit(
    backed_runners: DataFrame, group_cols: Sequence[str], min_bets: int
) -> DataFrame:
    """Rank segments of backed runners by profit at the predicted odds. Pending bets count as lost."""
    profit_expr = "IF(won, coalesce((runner_odds - 1) * stake, 0), -stake)"
    segments = backed_runners.groupBy(*group_cols).agg(
        *named(
            bets="count(*)",
            pending="count_if(won IS NULL)",
            win_rate=WIN_RATE_EXPR,
            profit=total(profit_expr),
        )
    )
    return with_rank(segments.filter(f"bets >= {min_bets}"), "profit", "profit_rank")


def rank_by_win_rate(
    predictions: DataFrame, group_cols: Sequence[str], min_runners: int
) -> DataFrame:
    """Rank segments of runners by win rate. Pending runners count as not won."""
    segments = predictions.groupBy(*group_cols).agg(
        *named(
            sample_size="count(*)",
            pending="count_if(won IS NULL)",
            win_rate=WIN_RATE_EXPR,
            avg_odds="avg(CAST(runner_odds AS DOUBLE))",
        )
    )
    return with_rank(
        segments.filter(f"sample_size >= {min_runners}"), "win_rate", "win_rate_rank"
    )


def compute_backed_win_rate(
    predictions: DataFrame, bets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the count and win rate of backed runners per group. A runner with several bets counts once."""
    backed_runners = predictions.join(bets, RUNNER_KEY, "left_semi")
    return backed_runners.groupBy(*group_cols).agg(
        *named(runners_bet="count(*)", win_rate=WIN_RATE_EXPR)
    )


def check_sample_sizes(races: DataFrame, bets: DataFrame) -> DataFrame:
    """Check settled race and bet counts against the minimum sample sizes per venue and grade, per venue and overall."""
    bet_counts = (
        bets.filter("won IS NOT NULL").groupBy("market_id").agg(*named(bets="count(*)"))
    )
    segments = (
        races.join(bet_counts, "market_id", "left")
        .groupBy("venue", "race_grade")
        .agg(*named(races="count(winner_selection_id)", bets="sum(bets)"))
    )
    count_exprs = named(
        settled_races="coalesce(sum(races), 0)", settled_bets="coalesce(sum(bets), 0)"
    )
    subtotals = segments.groupingSets(
        [["venue", "race_grade"], ["venue"]], "venue", "race_grade"
    ).agg(
        *named(scope_name="IF(grouping(race_grade) = 0, 'segment', 'venue')"),
        *count_exprs,
    )
    # Unlike a grouping set, a global aggregate returns a row even when there are no races.
    grand_total = segments.agg(*named(scope_name="'all'"), *count_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "scope_name",
        "venue",
        "race_grade",
        "settled_races",
        "settled_bets",
        f"settled_bets >= {MIN_BETS_TO_REPORT} AS can_report",
        f"settled_bets >= {MIN_BETS_TO_REEVALUATE} AS can_reevaluate",
        f"settled_bets >= {MIN_BETS_TO_ASSESS} AS can_judge",
        f"settled_races >= {MIN_RACES_TO_SEARCH} AS can_search",
    )


def compute_risk_and_return(bets: DataFrame) -> DataFrame:
    """Compute monthly win rate, ROI and per-bet Sharpe ratio by strategy, separately for dry runs and live bets."""
    # Divide integer cents so that equal returns yield identical doubles and show no spurious variance.
    returns = with_columns(
        bets.filter("won IS NOT NULL AND profit IS NOT NULL AND stake > 0"),
        month_start=month_start("placed_time"),
        gain=f"{to_cents('profit')} / {to_cents('stake')}",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {rate}D" for name, rate in EXPECTED_WIN_RATES.items()
    )
    return returns.groupBy("strategy", "dry_run", "month_start").agg(
        *named(
            bets="count(*)",
            win_rate=WIN_RATE_EXPR,
            expected_win_rate=f"CASE strategy {when_clauses} END",
            model_win_rate="avg(CAST(win_probability AS DOUBLE))",
            roi_pct=percent("sum(profit)", "sum(stake)"),
            sharpe="IF(min(gain) < max(gain), try_divide(avg(gain), stddev_samp(gain)), NULL)",
        )
    )


def summarise_bet_logs(parsed_files: DataFrame) -> DataFrame:
    """Compute win rate, profit and ROI from each session's latest readable log. Every record counts as a bet.

    Each file's records are aggregated within its row, so only the totals are shuffled to find the latest file.
    """

    def array_sum_expr(field_name: str) -> str:
        amount_expr = f"coalesce(try_cast(amount AS {TOTAL_TYPE}), 0)"
        return f"aggregate(records.{field_name}, CAST(0 AS {TOTAL_TYPE}), (sum, amount) -> CAST(sum + {amount_expr} AS {TOTAL_TYPE}))"

    file_totals = parsed_files.filter("records IS NOT NULL").select(
        "session_id",
        *FILE_ORDER,
        *named(
            bets="CAST(size(records) AS BIGINT)",
            wins="CAST(size(filter(records.won, won -> won)) AS BIGINT)",
            total_stake=array_sum_expr("stake"),
            total_profit=array_sum_expr("profit"),
        ),
    )
    return with_columns(
        latest_per_key(file_totals, ["session_id"], FILE_ORDER),
        win_rate="try_divide(wins, bets)",
        roi_pct=percent("total_profit", "total_stake"),
    ).select(
        "session_id",
        "file_path",
        "bets",
        "wins",
        "win_rate",
        "total_stake",
        "total_profit",
        "roi_pct",
    )
