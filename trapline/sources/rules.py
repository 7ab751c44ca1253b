"""Tables that drive the betting jobs: the models, and the betting rule and strategies tuned on their scores."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trapline.config import STANDARD_RULE, Band, BettingRule
from trapline.functions.expressions import with_columns, named
from trapline.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from trapline.models.scoring import Scorer, TreeScorer
from trapline.models.trees import ensembles_to_df
from trapline.sources.schemas import MODEL_TREES, Table
from trapline.sources.store import Change, Store, replace

log = logging.getLogger(__name__)

MODEL_FEATURE_LISTS = Table(
    "model_features",
    ("model_name",),
    dict(model_name="string", features="array<string>"),
)

# Staging tables for newly trained models, which are not used for betting until thresholds are tuned on their scores.
CANDIDATE_MODEL_TREES = MODEL_TREES.renamed("candidate_model_trees")
CANDIDATE_FEATURE_LISTS = MODEL_FEATURE_LISTS.renamed("candidate_model_features")

# ``segment`` is a JSON object of the dimension values that a strategy filters on.
CONFIRMED_STRATEGIES = Table(
    "confirmed_strategies",
    ("bet_mode", "segment", "threshold_pct"),
    dict(
        bet_mode="string",
        dims="int",
        segment="string",
        threshold_pct="int",
        stake=AMOUNT_TYPE,
        searched_bets="bigint",
        searched_profit=TOTAL_TYPE,
        confirmed_bets="bigint",
        confirmed_profit=TOTAL_TYPE,
        model_id="string",
    ),
)

# Published strategies that were disabled by a review.
SUSPENDED_STRATEGIES = CONFIRMED_STRATEGIES.renamed("suspended_strategies")

BETTING_RULE = Table(
    "betting_rule",
    ("strategy",),
    dict(
        strategy="string",
        min_odds="double",
        max_odds="double",
        min_probability="double",
        stake="double",
    ),
)


def rule_to_df(spark: SparkSession, rule: BettingRule) -> DataFrame:
    return BETTING_RULE.of(
        spark, [(name, *dataclasses.astuple(band)) for name, band in rule.bands.items()]
    )


def load_published_rule(store: Store) -> BettingRule:
    """Return the standard rule, overridden by any odds bands published to the store."""
    bands = store.find(BETTING_RULE)
    if bands is None:
        return STANDARD_RULE
    return dataclasses.replace(
        STANDARD_RULE,
        **{name.lower(): Band(*values) for name, *values in bands.collect()},
    )


def load_published_strategies(store: Store, scorer: Scorer) -> DataFrame | None:
    """The confirmed strategies, or None if none were ever published. Those of another model are refused."""
    strategies = store.find(CONFIRMED_STRATEGIES)
    if strategies is not None:
        model_ids = {
            row.model_id for row in strategies.select("model_id").distinct().collect()
        }
        if mismatched_ids := model_ids - {getattr(scorer, "model_id", None)}:
            raise ValueError(
                f"the published strategies were tuned on another model ({', '.join(sorted(mismatched_ids))})"
            )
        if not model_ids:
            log.warning("no strategy is confirmed, so nothing is bet")
    return strategies


def load_latest_models(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the candidate model trees from a directory, falling back to the active models."""
    store = Store(spark, store_dir)
    return store.find(CANDIDATE_MODEL_TREES) or store.require(MODEL_TREES)


def model_changes(
    spark: SparkSession, scorer: TreeScorer, as_candidate: bool = False
) -> list[Change]:
    """Build the changes that save the two win models and the features each one requires."""
    trees = ensembles_to_df(spark, scorer.models)
    features = trees.groupBy("model_name").agg(
        *named(
            features="array_sort(array_distinct(flatten(collect_set(splits.feature))))"
        )
    )
    tables = (
        (CANDIDATE_MODEL_TREES, CANDIDATE_FEATURE_LISTS)
        if as_candidate
        else (MODEL_TREES, MODEL_FEATURE_LISTS)
    )
    return list(map(replace, tables, (trees, features)))


def system_changes(
    scorer: TreeScorer, rule: BettingRule, strategies: DataFrame
) -> list[Change]:
    """Build the changes that activate models, which must be published together with their rule and strategies."""
    spark = strategies.sparkSession
    return [
        *model_changes(spark, scorer),
        replace(BETTING_RULE, rule_to_df(spark, rule)),
        replace(
            CONFIRMED_STRATEGIES,
            with_columns(strategies, model_id=lit(scorer.model_id)),
        ),
        replace(SUSPENDED_STRATEGIES, SUSPENDED_STRATEGIES.empty(spark)),
    ]
