"""Scorers that predict runners' win probabilities. Jobs accept any :class:`Scorer` implementation."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf, struct

from trapline.functions.expressions import with_columns
from trapline.models.trees import Ensemble, load_ensembles, predict_raw_scores
from trapline.operators.features import MODEL_FEATURES, with_market_probability
from trapline.operators.fields import Field

log = logging.getLogger(__name__)

BASE_MODEL = "base"
CALIBRATOR_MODEL = "calibrator"


def sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


class Scorer(Protocol):
    """Adds ``base_prob`` and ``calibrated_prob`` to runners that have the columns listed in ``features``."""

    features: Sequence[str]

    def score(self, runners: DataFrame, field: Field) -> DataFrame: ...


@dataclass(frozen=True)
class TreeScorer:
    """Scores with two tree ensembles.

    The calibrator is a second classifier on the same features, not a transform of the base model's output.
    """

    base: Ensemble
    calibrator: Ensemble

    @classmethod
    def load(
        cls,
        model_trees: DataFrame,
        base_name: str = BASE_MODEL,
        calibrator_name: str = CALIBRATOR_MODEL,
    ) -> TreeScorer:
        return cls(*load_ensembles(model_trees, [base_name, calibrator_name]))

    @property
    def models(self) -> dict[str, Ensemble]:
        return {BASE_MODEL: self.base, CALIBRATOR_MODEL: self.calibrator}

    @property
    def features(self) -> list[str]:
        return sorted({*self.base.features, *self.calibrator.features})

    @cached_property
    def model_id(self) -> str:
        """A content hash of the calibrator, the model whose scores all thresholds apply to."""
        digest = hashlib.sha256()
        for tree in self.calibrator.trees:
            digest.update(
                repr(tree.splits).encode()
                + np.asarray(tree.leaf_values, "<f8").tobytes()
            )
        return digest.hexdigest()[:16]

    @cached_property
    def _sums(self) -> Column:
        return predict_raw_scores([self.base, self.calibrator])

    def score(self, runners: DataFrame, field: Field | None = None) -> DataFrame:
        raw_scores_df = with_columns(runners, _sums=self._sums)
        return with_columns(
            raw_scores_df,
            base_prob=sigmoid("_sums[0]"),
            calibrated_prob=sigmoid("_sums[1]"),
        ).drop("_sums")


class MarketScorer:
    """Model-free baseline that uses market-implied probabilities, normalised to sum to one per field."""

    features = ("runner_odds",)

    def score(self, runners: DataFrame, field: Field) -> DataFrame:
        implied_df = with_market_probability(runners, field)
        scored_df = with_columns(
            implied_df, base_prob="implied_prob", calibrated_prob="baseline_prob"
        )
        return scored_df.drop("implied_prob", "book_sum", "baseline_prob")


@dataclass(frozen=True)
class SparkMLScorer:
    """Scores with two fitted Spark ML models. Each must assemble its own features and add a ``probability`` vector."""

    base: Transformer
    calibrator: Transformer
    features: Sequence[str]

    def score(self, runners: DataFrame, field: Field) -> DataFrame:
        runners = runners.drop("base_prob", "calibrated_prob")
        for output_col, model in (
            ("base_prob", self.base),
            ("calibrated_prob", self.calibrator),
        ):
            win_prob = vector_to_array(col("probability"))[1]
            runners = model.transform(runners).select(
                *runners.columns, win_prob.alias(output_col)
            )
        return runners


@dataclass(frozen=True)
class PandasScorer:
    """Scores with two models from any library that supports ``predict_proba`` on a pandas DataFrame.

    ``load_models`` returns the base model and the calibrator. It runs once per task, so large model
    files are loaded on the executors. Boolean features are passed to the models as 0 and 1.
    """

    load_models: Callable[[], tuple[Any, Any]]
    features: Sequence[str]

    def score(self, runners: DataFrame, field: Field) -> DataFrame:
        load_models = self.load_models

        @pandas_udf("base double, calibrated double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            models = dict(zip(("base", "calibrated"), load_models()))
            for batch in batches:
                features_pdf = batch.astype(
                    dict.fromkeys(batch.select_dtypes(bool).columns, int)
                )
                yield pd.DataFrame(
                    {
                        name: model.predict_proba(features_pdf)[:, 1]
                        for name, model in models.items()
                    }
                )

        predictions_df = with_columns(runners, _win=predict(struct(*self.features)))
        return with_columns(
            predictions_df, base_prob="_win.base", calibrated_prob="_win.calibrated"
        ).drop("_win")


def find_missing_features(scorer: Scorer) -> list[str]:
    """Return the features that the scorer requires but no job produces."""
    return sorted(set(scorer.features) - set(MODEL_FEATURES))


def score_runners(features_df: DataFrame, scorer: Scorer, field: Field) -> DataFrame:
    """Score runners that have the model features. If the scorer requires others, log them and return no rows."""
    if missing := find_missing_features(scorer):
        log.error(
            "nothing is scored, because the models need features that are not made: %s",
            ", ".join(missing),
        )
        null_prob = "CAST(NULL AS DOUBLE)"
        return with_columns(
            features_df, base_prob=null_prob, calibrated_prob=null_prob
        ).limit(0)
    return scorer.score(features_df, field)
