"""Jobs and scorers for the race-level model and for past-form features built from historical results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trapline.config import TRAINING_CUTOFF
from trapline.functions.expressions import moment
from trapline.models import race_model
from trapline.models.scoring import Scorer, TreeScorer
from trapline.operators import form
from trapline.operators.fields import Field
from trapline.session import materialize
from trapline.sources.schemas import MODEL_TREES, PREDICTIONS, TIME, Table
from trapline.sources.store import Change, Store, read_table, replace

log = logging.getLogger(__name__)

PAST_FORM = Table(
    "past_form",
    PREDICTIONS.key,
    dict(
        market_id="string",
        selection_id="bigint",
        **{
            name: "bigint" if name.endswith("runs") else "double"
            for name in form.FORM_FEATURES
        },
    ),
)

FORM_TOTALS = Table(
    "form_totals",
    ("category", "value"),
    dict(
        category="string", value="string", runs="bigint", wins="bigint", last_race=TIME
    ),
)

FORM_MODEL_TREES = MODEL_TREES.renamed("form_model_trees")

RACE_MODEL = Table("race_model", ("feature",), dict(feature="string", weight="double"))

RACE_MODEL_EVALUATION = Table(
    "race_model_evaluation",
    ("score_name",),
    dict(score_name="string", races="bigint", loss_per_race="double"),
)


@dataclass(frozen=True)
class FormScorer:
    """Scores new races with models trained on past form, deriving form features from the totals saved with them."""

    trees: TreeScorer
    totals: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str) -> FormScorer:
        trees, totals = (
            read_table(spark, models_dir, table)
            for table in (FORM_MODEL_TREES, FORM_TOTALS)
        )
        return cls(TreeScorer.load(trees), totals)

    @property
    def features(self) -> Sequence[str]:
        return [name for name in self.trees.features if name not in form.FORM_FEATURES]

    def score(self, runners: DataFrame, field: Field) -> DataFrame:
        return self.trees.score(form.with_current_form(runners, self.totals)).drop(
            *form.FORM_FEATURES
        )


def load_race_weights(store: Store) -> dict[str, float]:
    """Load the weights saved by :func:`train_race_model`, keyed by feature name."""
    return dict(store.require(RACE_MODEL).collect())


@dataclass(frozen=True)
class RaceScorer:
    """Combines an upstream scorer's output with odds and trap into win probabilities that sum to one per race.

    The race model must have been trained on predictions logged by the same upstream scorer.
    """

    logged: Scorer
    weights: Mapping[str, float]

    @classmethod
    def load(
        cls, spark: SparkSession, models_dir: str, upstream_scorer: Scorer
    ) -> RaceScorer:
        return cls(upstream_scorer, load_race_weights(Store(spark, models_dir)))

    @property
    def features(self) -> Sequence[str]:
        return self.logged.features

    def score(self, runners: DataFrame, field: Field) -> DataFrame:
        return race_model.apply_race_model(
            self.logged.score(runners, field), field, self.weights
        )


def form_changes(
    predictions: DataFrame, result_lag_minutes: int = form.RESULT_LAG_MINUTES
) -> list[Change]:
    features = form.past_form(predictions, result_lag_minutes)
    totals = form.form_totals(predictions)
    return [replace(PAST_FORM, features), replace(FORM_TOTALS, totals)]


def past_form_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    known_after_minutes: int = form.RESULT_LAG_MINUTES,
) -> DataFrame:
    """Compute each runner's point-in-time run counts and win rates by dog, venue, grade and draw.

    Only results known at the time of the betting decision are used. The features are saved as ``past_form``, which
    ``train_win_models`` uses when past form is enabled. The totals per category value are saved as ``form_totals``
    and used to compute the same features for new races.
    """
    store = Store(spark, output_dir, data_dir)
    store.commit(*form_changes(store.require(PREDICTIONS), known_after_minutes))
    return store.read(PAST_FORM)


def train_race_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train the race-level model on odds, logged probability and trap, and score the holdout races.

    Its win probabilities sum to one per race. The weights are saved as ``race_model`` for use by :class:`RaceScorer`
    and ``allocate_race_stakes``. The mean holdout log loss per race is saved as ``race_model_evaluation``, alongside
    that of the market-implied and logged probabilities.
    """
    store = Store(spark, output_dir, data_dir)
    runners = store.require(PREDICTIONS)
    runners = runners.select(
        *PREDICTIONS.key, "race_time", "trap", "runner_odds", "calibrated_prob", "won"
    )
    field = Field.checked(runners)
    is_train = col("time") < moment(train_before)
    race_features = materialize(race_model.described_fields(runners, field))
    weights = race_model.fit_race_model(race_features.filter(is_train))
    store.commit(replace(RACE_MODEL, RACE_MODEL.of(spark, list(weights.items()))))

    scored_holdout = materialize(
        race_model.with_win_probabilities(
            race_features.filter(~is_train), field, load_race_weights(store)
        )
    )
    score_columns = dict(
        race_model="win_prob", prices="price_prob", logged="logged_prob"
    )
    loss_exprs = ", ".join(
        f"'{name}', count(*), avg(-ln({prob_column}))"
        for name, prob_column in score_columns.items()
    )
    evaluation = scored_holdout.filter("won AND winner IS NOT NULL").selectExpr(
        f"stack({len(score_columns)}, {loss_exprs}) AS ({', '.join(RACE_MODEL_EVALUATION.columns)})"
    )
    store.commit(replace(RACE_MODEL_EVALUATION, evaluation))
    for row in store.read(RACE_MODEL_EVALUATION).collect():
        log.info("held-out loss of %s on %d races: %s per race", *row)
    return scored_holdout.select(*PREDICTIONS.key, "won", "win_prob")
