"""Train gradient-boosted trees in the format that the scoring jobs read."""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit, xxhash64

from trapline.functions.expressions import with_columns, named
from trapline.models.boosting import Booster, BoostingParams, BinSplit, fit_boosters
from trapline.models.trees import Ensemble, Split, Tree
from trapline.operators.features import MODEL_FEATURES, CATEGORICAL_FEATURES
from trapline.operators.rows import union_by_name
from trapline.session import run_concurrently, materialize, working_tables

log = logging.getLogger(__name__)

# Excludes redundant features: those that repeat another on a different scale add nothing to a tree.
WIN_FEATURES = tuple(
    name
    for name in MODEL_FEATURES
    if name
    not in ("odds_std", "race_category", "runner_implied_prob", "runner_log_odds")
)

# Training imputes nulls with a value below every border, to match scoring, where every split is false for null.
MISSING_SENTINEL = -1e30

ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8
MAX_BINS = 32

# A model trains on all its rows, but its candidate split borders come from a sample of about this many.
# The size and seed match Spark ML's gradient-boosted trees with seed 0, so that both produce the same models.
BORDER_SAMPLE_ROWS = 10_000
BORDER_SAMPLE_SEED = 520_798_028

# Maximum cardinality of a one-hot encoded feature. The driver and every task hold the category list in memory.
MAX_INDICATORS = 5_000

TREE_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(\S+)\})\)|Predict: (\S+)"
)

BASE_BOOSTING_PARAMS = BoostingParams(trees=8, depth=3, step=0.5)
CALIBRATOR_BOOSTING_PARAMS = BoostingParams(trees=10, depth=2, step=0.6)


def _collect_categories(runners: DataFrame, column: str) -> list[str]:
    values = [
        row[0]
        for row in runners.select(column).dropna().distinct().take(MAX_INDICATORS + 1)
    ]
    if len(values) > MAX_INDICATORS:
        raise ValueError(
            f"{column} has more than {MAX_INDICATORS} values; train on past form, which takes any number"
        )
    return sorted(values)


def _sample_like_spark_ml(df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same row positions as Spark ML. ``DataFrame.sample`` and Python RDDs would select different rows."""
    spark = df.sparkSession
    sample = df._jdf.javaRDD().sample(False, fraction, BORDER_SAMPLE_SEED)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
    )


def _compute_bin_borders(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return the midpoints that divide a numeric feature's sample into approximately equal-frequency bins.

    As in Spark ML, zeros are not counted directly but inferred as ``expected_size`` minus the non-zero count.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    borders = []
    cumulative_counts = counts.cumsum().tolist()
    target = stride = expected_size / MAX_BINS
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            borders.append(midpoint)
            target += stride
    return np.array(borders)


def _build_leaf_tree(
    splits: Iterable[Split], branches: Sequence[bool], value: float
) -> Tree:
    """Build a symmetric tree with ``value`` at the leaf selected by ``branches`` and zero at every other leaf."""
    leaf_values = [0.0] * 2 ** len(branches)
    leaf_values[sum(branch << level for level, branch in enumerate(branches))] = value
    return Tree(tuple(splits), tuple(leaf_values))


def _leaves(
    nodes: Iterator[tuple[str, ...]], path: tuple = ()
) -> Iterator[tuple[tuple, float]]:
    """Yield each leaf's path of (feature index, border, branch) steps and its value, given nodes in pre-order."""
    feature_index, border, left_indicator, value = next(nodes)
    if value:
        yield path, float(value)
    else:
        for branch in (True, False) if left_indicator == "1.0" else (False, True):
            yield from _leaves(
                nodes, (*path, (int(feature_index), float(border or 0), branch))
            )


def spark_model_to_ensemble(
    model, feature_splits: Sequence[Split], scale: float
) -> Ensemble:
    """Convert a fitted Spark ML model to symmetric trees, one per source leaf and zero at every other leaf."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        for path, value in _leaves(iter(TREE_NODE_PATTERN.findall(tree.toDebugString))):
            path_splits = (
                (feature_splits[feature_index], border)
                for feature_index, border, _ in path
            )
            splits = tuple(
                split if split.category is not None else split._replace(border=border)
                for split, border in path_splits
            )
            trees.append(
                _build_leaf_tree(
                    splits, [branch for *_, branch in path], scale * weight * value
                )
            )
    return Ensemble(tuple(trees))


class TrainingSet:
    """Labelled runners grouped by the ``period`` SQL expression. They are scanned several times, so materialize them first.

    Candidate borders are sampled by row position. Each period is therefore partitioned and sorted by a content hash,
    so that the same races produce the same models regardless of their ids, their order and the rest of the table.
    """

    def __init__(
        self,
        runners: DataFrame,
        label: str,
        features: Sequence[str],
        period: str = "true",
    ) -> None:
        categorical_cols = [name for name in features if name in CATEGORICAL_FEATURES]
        self._numbers = [name for name in features if name not in categorical_cols]
        self._is_classifier = dict(runners.dtypes)[label] == "boolean"
        runners = with_columns(
            runners,
            _period=period,
            _place=f"xxhash64(race_time, {label}, {', '.join(features)})",
            _label=(
                f"2D * CAST({label} AS DOUBLE) - 1"
                if self._is_classifier
                else f"CAST({label} AS DOUBLE)"
            ),
        )
        agg_exprs = named(
            size="count(*)", labelled="count(_label)", largest="max(abs(_label))"
        )
        self._parts = {
            stats["_period"]: stats
            for stats in sorted(runners.groupBy("_period").agg(*agg_exprs).collect())
        }
        if any(stats.labelled < stats.size for stats in self._parts.values()):
            raise ValueError(f"{label} is null in some of the rows to learn from")
        self._categories = {
            name: _collect_categories(runners, name) for name in categorical_cols
        }
        self._rows = with_columns(
            runners,
            **{
                name: f"coalesce(CAST({name} AS DOUBLE), {MISSING_SENTINEL})"
                for name in self._numbers
            },
        )

    @property
    def periods(self) -> list:
        return list(self._parts)

    def fit(
        self, model_specs: Sequence[tuple[BoostingParams, Iterable]]
    ) -> list[Ensemble]:
        """Fit one model per (params, periods) pair: a log-odds classifier for a boolean label, otherwise a regressor.

        All models share the same passes over one binned copy of the rows. The bins use the union of all models'
        borders, but each model splits only on its own, so no data leaks in from another model's periods.
        """
        model_specs = [(params, tuple(periods)) for params, periods in model_specs]
        if not all(periods for _, periods in model_specs):
            log.warning("there are no rows to learn from; the model is constant")
        spans = list(dict.fromkeys(periods for _, periods in model_specs if periods))
        boosters = {}
        if spans:
            borders_by_span = self._borders_of(spans)
            borders = [
                np.unique(np.concatenate(feature_borders))
                for feature_borders in zip(*borders_by_span.values())
            ]
            boosters = {
                (params, span): self._booster(
                    params, span, borders_by_span[span], borders
                )
                for params, span in model_specs
                if span
            }
            period_index = array_position(lit(self.periods), col("_period")) - 1
            train_df = self._rows.select(
                period_index, "_label", *self._numbers, *self._categories
            )
            fit_boosters(
                train_df,
                borders,
                list(self._categories.values()),
                list(boosters.values()),
            )
        constant_model = Ensemble((Tree((), (0.0,)),))
        return [
            (
                self._ensemble(boosters[spec], borders)
                if spec in boosters
                else constant_model
            )
            for spec in model_specs
        ]

    def _size_of(self, periods: Iterable) -> int:
        return sum(self._parts[period].size for period in periods)

    def _borders_of(self, spans: Sequence[tuple]) -> dict[tuple, list[np.ndarray]]:
        """Compute the bin borders of every numeric feature for each span of periods.

        Only a hash of each row's numeric features is shuffled and sampled. The feature values are looked up afterwards.
        """
        spark = self._rows.sparkSession
        hashed_df = with_columns(
            self._rows, _digest=xxhash64(*self._numbers or [lit(0)])
        )
        fractions = {
            span: min(1.0, BORDER_SAMPLE_ROWS / self._size_of(span)) for span in spans
        }

        def repartition_period(period: object, row_count: int) -> DataFrame:
            num_partitions = max(
                math.ceil(row_count / ROWS_PER_PARTITION),
                min(MIN_PARTITIONS, math.ceil(row_count / 20_000)),
            )
            period_df = digests_df.filter(col("_period") == period).repartition(
                num_partitions, "_place"
            )
            return period_df.sortWithinPartitions("_place").select("_digest").cache()

        def sample_digests(span: tuple) -> np.ndarray:
            return (
                _sample_like_spark_ml(
                    union_by_name(*map(period_dfs.get, span)), fractions[span]
                )
                .toArrow()["_digest"]
                .to_numpy()
            )

        with working_tables(spark):
            digests_df = materialize(hashed_df.select("_period", "_place", "_digest"))
            period_dfs = {
                period: repartition_period(period, stats.size)
                for period, stats in self._parts.items()
            }
            try:
                samples = dict(
                    zip(spans, run_concurrently(spark, sample_digests, spans))
                )
            finally:
                for period_df in period_dfs.values():
                    period_df.unpersist()
        sampled_digests_df = spark.createDataFrame(
            pa.table({"_digest": np.unique(np.concatenate(list(samples.values())))})
        )
        feature_lookup = hashed_df.join(
            broadcast(sampled_digests_df), "_digest", "left_semi"
        ).select("_digest", *self._numbers)
        feature_lookup = feature_lookup.distinct().toArrow().sort_by("_digest")

        def compute_span_borders(span: tuple) -> list[np.ndarray]:
            sample = feature_lookup.take(
                np.searchsorted(feature_lookup["_digest"].to_numpy(), samples[span])
            )
            return [
                _compute_bin_borders(
                    sample[name].to_numpy(), fractions[span] * self._size_of(span)
                )
                for name in self._numbers
            ]

        return {span: compute_span_borders(span) for span in spans}

    def _booster(
        self,
        params: BoostingParams,
        span: tuple,
        span_borders: list[np.ndarray],
        borders: list[np.ndarray],
    ) -> Booster:
        """Create the booster for a span. Every category is a candidate split, however rare it is."""
        candidate_bins = [
            np.searchsorted(merged, subset).tolist()
            for merged, subset in zip(borders, span_borders)
        ]
        candidate_bins += [range(len(values)) for values in self._categories.values()]
        return Booster(
            params,
            map(self.periods.index, span),
            [
                BinSplit(feature, bin_index, feature >= len(span_borders))
                for feature, bins in enumerate(candidate_bins)
                for bin_index in bins
            ],
            is_classifier=self._is_classifier,
            rows=self._size_of(span),
            largest_label=max(self._parts[period].largest for period in span),
        )

    def _ensemble(self, booster: Booster, borders: list[np.ndarray]) -> Ensemble:
        feature_names = [*self._numbers, *self._categories]
        scale = 2.0 if self._is_classifier else 1.0

        def to_split(bin_split: BinSplit) -> Split:
            name = feature_names[bin_split.feature]
            if bin_split.is_text:
                return Split(name, category=self._categories[name][bin_split.bin])
            return Split(name, float(borders[bin_split.feature][bin_split.bin]))

        leaves = (
            (dict(path), scale * value)
            for tree in booster.trees
            for path, value in tree.items()
        )
        return Ensemble(
            tuple(
                _build_leaf_tree(map(to_split, path), [*path.values()], value)
                for path, value in leaves
            )
        )


def fit_ensembles(
    runners: DataFrame,
    label: str,
    features: Sequence[str],
    param_sets: Sequence[BoostingParams],
) -> list[Ensemble]:
    """Fit one model per parameter set on all runners, sharing the passes over the data."""
    training_set = TrainingSet(runners, label, features)
    return training_set.fit([(params, training_set.periods) for params in param_sets])
