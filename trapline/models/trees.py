"""Additive ensembles of symmetric (oblivious) decision trees, the model format stored in ``model_trees``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col, expr, lit

from trapline.sources.schemas import MODEL_TREES


class Split(NamedTuple):
    """A condition on one feature: greater than ``border``, or equal to ``category``. Null evaluates to false."""

    feature: str
    border: float | None = None
    category: str | None = None


class Tree(NamedTuple):
    """A symmetric tree. The split results form the bits of the leaf index, least significant bit first."""

    splits: tuple[Split, ...]
    leaf_values: Sequence[float]


@dataclass(frozen=True)
class Ensemble:
    """A model whose output is the sum of its trees; for a classifier, that is the log-odds."""

    trees: tuple[Tree, ...]

    @property
    def features(self) -> list[str]:
        return sorted({split.feature for tree in self.trees for split in tree.splits})

    def rescaled(self, intercept: float, slope: float) -> Ensemble:
        """Return a new ensemble whose output is ``intercept + slope * output``."""
        scaled_trees = (
            Tree(tree.splits, slope * np.asarray(tree.leaf_values))
            for tree in self.trees
        )
        return Ensemble((*scaled_trees, Tree((), (intercept,))))


def load_ensembles(
    model_trees: DataFrame, model_names: Sequence[str]
) -> list[Ensemble]:
    """Load the named models from a ``model_trees`` table, with leaf values backed by Arrow memory.

    Raises ``LookupError`` if any model is missing.
    """
    arrow_table = (
        model_trees.filter(col("model_name").isin(*model_names))
        .toArrow()
        .sort_by("tree_id")
    )
    trees_by_model = {name: [] for name in model_names}
    for row, leaves in zip(
        arrow_table.drop_columns("leaf_values").to_pylist(), arrow_table["leaf_values"]
    ):
        splits = tuple(Split(**split) for split in row["splits"])
        trees_by_model[row["model_name"]].append(Tree(splits, leaves.values.to_numpy()))
    if missing := [name for name in model_names if not trees_by_model[name]]:
        raise LookupError(f"model not found: {', '.join(missing)}")
    return [Ensemble(tuple(trees_by_model[name])) for name in model_names]


def ensembles_to_df(spark: SparkSession, models: Mapping[str, Ensemble]) -> DataFrame:
    """Convert models to a DataFrame with the ``model_trees`` schema."""
    trees = [(name, tree) for name, model in models.items() for tree in model.trees]
    return MODEL_TREES.of(
        spark,
        [(tree_id, name, *tree) for tree_id, (name, tree) in enumerate(trees, start=1)],
    )


def predict_raw_scores(models: Sequence[Ensemble]) -> Column:
    """Return an array column with each model's raw score for the row's feature columns.

    As a single Spark expression, a few hundred splits already exceed the JVM's JIT compilation limit.
    Instead, an Arrow UDF passes the features to NumPy once, as doubles, and evaluates each split as one
    vectorised comparison. The trees are broadcast: their size does not depend on the data, and each
    worker loads them once.
    """
    splits = {
        split for model in models for tree in model.trees for split in tree.splits
    }
    numeric_features = sorted(
        {split.feature for split in splits if split.category is None}
    )
    categories: dict[str, list[str]] = {}
    for feature, category in sorted(
        (s.feature, s.category) for s in splits if s.category is not None
    ):
        categories.setdefault(feature, []).append(category)

    # Keep strings in the JVM: encode each category as its index among those that the models split on.
    input_cols = [
        expr(f"try_cast(`{feature}` AS DOUBLE)") for feature in numeric_features
    ] + [
        array_position(lit(known_values), col(feature).cast("string")).cast("double")
        for feature, known_values in categories.items()
    ]

    def encode_split(split: Split) -> tuple[np.ufunc, int, float]:
        if split.category is None:
            return np.greater, numeric_features.index(split.feature), split.border
        category_index = categories[split.feature].index(split.category) + 1
        return (
            np.equal,
            len(numeric_features) + list(categories).index(split.feature),
            category_index,
        )

    forests = [
        [
            ([*map(encode_split, t.splits)], np.asarray(t.leaf_values))
            for t in model.trees
        ]
        for model in models
    ]
    broadcast_forests = SparkContext.getOrCreate().broadcast(forests)

    def evaluate(*columns):
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        num_rows = len(columns[0])
        scores = np.zeros((len(broadcast_forests.value), num_rows))
        for model_scores, forest in zip(scores, broadcast_forests.value):
            for encoded_splits, leaves in forest:
                leaf_index = np.zeros(num_rows, np.min_scalar_type(len(leaves)))
                for compare, feature_index, operand in reversed(encoded_splits):
                    leaf_index += leaf_index
                    leaf_index += compare(values[feature_index], operand)
                model_scores += leaves.take(leaf_index)
        offsets = np.arange(num_rows + 1, dtype=np.int32) * len(scores)
        return pa.ListArray.from_arrays(offsets, scores.T.ravel())

    return arrow_udf(evaluate, "array<double>")(*(input_cols or [lit(0.0)]))
