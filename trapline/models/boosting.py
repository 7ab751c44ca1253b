"""Histogram-based gradient boosting that trains any number of models in shared passes over the data.

Tasks sum residuals per bin, Spark aggregates the partial sums, and the driver uses them to choose each node's split.
Each pass grows every model's current tree by one level.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from trapline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task buffers this many binned rows before sorting them into blocks small enough to fit in the CPU cache.
ROWS_PER_SORT = 500_000
ROWS_PER_BLOCK = 50_000

# Maximum number of partial aggregates merged at one node of the tree reduction.
FAN_IN = 32


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a boosted model."""

    trees: int
    depth: int
    step: float
    min_leaf_rows: int = 50


class BinnedBlock(NamedTuple):
    """A block of rows from one period. ``bins`` has shape (features, rows)."""

    period: int
    labels: np.ndarray
    bins: np.ndarray


class BinSplit(NamedTuple):
    """A split condition: a numeric feature's bin is above ``bin``, or a categorical feature's bin equals it."""

    feature: int
    bin: int
    is_text: bool

    def answers(self, block: BinnedBlock) -> np.ndarray:
        return (np.equal if self.is_text else np.greater)(
            block.bins[self.feature], self.bin
        )


# The splits and branches taken from a tree's root to a node.
Path = tuple[tuple[BinSplit, bool], ...]


def _rows_matching_path(block: BinnedBlock, path: Path) -> np.ndarray:
    mask = np.ones(len(block.labels), bool)
    for split, branch in path:
        mask &= split.answers(block) == branch
    return mask


class BoosterState(NamedTuple):
    """The state of one model that is sent to tasks. Each of the ``trees`` maps leaf paths to leaf values."""

    periods: frozenset[int]
    is_classifier: bool
    questions: np.ndarray
    trees: list[dict[Path, float]]
    unit: float
    nodes: list[Path]

    def residuals(self, block: BinnedBlock) -> np.ndarray:
        """Return the next tree's targets: the labels at first, then the negative gradient of the log or squared loss."""
        predictions = np.zeros(len(block.labels))
        targets = block.labels
        for tree in self.trees:
            leaf_ids = np.zeros(len(predictions), np.min_scalar_type(len(tree)))
            for leaf_id, path in enumerate(tree):
                leaf_ids += _rows_matching_path(block, path) * leaf_ids.dtype.type(
                    leaf_id
                )
            predictions += np.array([*tree.values()]).take(leaf_ids)
        if self.trees:
            targets = (
                4 * targets / (1 + np.exp(2 * targets * predictions))
                if self.is_classifier
                else 2 * (targets - predictions)
            )
        return np.rint(targets / self.unit) * self.unit

    def totals(self, histogram: np.ndarray) -> np.ndarray:
        """Return the row count and residual sum for the whole node, then for the true branch of each candidate split."""
        feature, bin_index, is_text = self.questions.T
        cumulative = histogram.cumsum(axis=2)
        node_total = cumulative[:, 0, -1:]
        return np.hstack(
            [
                node_total,
                np.where(
                    is_text,
                    histogram[:, feature, bin_index],
                    node_total - cumulative[:, feature, bin_index],
                ),
            ]
        )


def _compute_node_totals(
    blocks: Iterable[BinnedBlock],
    states: dict[int, BoosterState],
    shape: tuple[int, int],
) -> Iterator[dict]:
    histograms = {}
    for block in blocks:
        for model_id, state in states.items():
            if block.period not in state.periods:
                continue
            residuals = state.residuals(block)
            for node_id, path in enumerate(state.nodes):
                if (model_id, node_id) not in histograms:
                    histograms[model_id, node_id] = np.zeros((2, *shape))
                rows = (
                    np.flatnonzero(_rows_matching_path(block, path))
                    if path
                    else slice(None)
                )
                node_residuals = residuals[rows]
                for feature_bins, counts, sums in zip(
                    block.bins, *histograms[model_id, node_id]
                ):
                    bins = feature_bins[rows].astype(np.intp)
                    counts += np.bincount(bins, minlength=len(counts))
                    sums += np.bincount(bins, node_residuals, len(sums))
    yield {
        (model_id, node_id): states[model_id].totals(histogram)
        for (model_id, node_id), histogram in histograms.items()
    }


def _merge_node_totals(some: dict, others: dict) -> dict:
    return some | {node: totals + some.get(node, 0) for node, totals in others.items()}


class Booster:
    """A model being trained. For a classifier, labels are -1 and 1 and the output is half the log-odds."""

    def __init__(
        self,
        size: BoostingParams,
        periods: Iterable[int],
        candidate_splits: Sequence[BinSplit],
        *,
        is_classifier: bool,
        rows: int,
        largest_label: float,
    ) -> None:
        self.trees: list[dict[Path, float]] = []
        self._size = size
        self._periods = frozenset(periods)
        self._questions = candidate_splits
        self._is_classifier = is_classifier
        self._rows = rows
        self._largest_label = largest_label
        self._leaves: dict[Path, float] = {}
        # Nodes to aggregate in the next pass, each mapped to its parent's totals.
        self._open: dict[Path, np.ndarray | None] = {(): None}

    @property
    def is_done(self) -> bool:
        return len(self.trees) >= self._size.trees

    def learner(self) -> BoosterState:
        """Return the state for the next pass.

        Residuals are quantized to the smallest unit that keeps their sums exact, so row order never affects the result.
        """
        max_prediction = sum(max(map(abs, tree.values())) for tree in self.trees)
        max_residual = (
            4 if self._is_classifier else 2 * (self._largest_label + max_prediction)
        )
        unit = 2.0 ** (math.frexp(self._rows * max_residual)[1] - 52)
        candidate_splits = np.array(self._questions, np.int32).reshape(-1, 3)
        return BoosterState(
            self._periods,
            self._is_classifier,
            candidate_splits,
            self.trees,
            unit,
            list(self._open),
        )

    def grow(self, node_totals: dict[Path, np.ndarray]) -> None:
        """Split the open nodes. Only the smaller sibling is aggregated; the other is derived by histogram subtraction."""
        open_nodes, self._open = self._open, {}
        for path, parent_totals in open_nodes.items():
            self._split(path, node_totals[path])
            if path:
                split, branch = path[-1]
                self._split(
                    (*path[:-1], (split, not branch)), parent_totals - node_totals[path]
                )
        if not self._open:
            weight = self._size.step if self.trees else 1.0
            self.trees.append(
                {path: weight * value for path, value in sorted(self._leaves.items())}
            )
            self._leaves, self._open = {}, {(): None}

    def _split(self, path: Path, totals: np.ndarray) -> None:
        """Apply the split that most reduces the residual variance. Ties go to the first candidate."""
        right = totals[:, 1:]
        left = totals[:, :1] - right
        is_valid = np.minimum(right[0], left[0]) >= max(self._size.min_leaf_rows, 1)
        gains = (
            is_valid
            * (right[0] * left[0])
            * (right[1] / right[0].clip(1) - left[1] / left[0].clip(1)) ** 2
        )
        if len(path) == self._size.depth or not gains.any():
            self._leaves[path] = float(totals[1, 0] / totals[0, 0])
            return
        best = gains.argmax()
        children = {
            (*path, (self._questions[best], branch)): stats[:, best]
            for branch, stats in ((False, left), (True, right))
        }
        if len(path) + 1 == self._size.depth:
            self._leaves |= {
                child: float(total / count)
                for child, (count, total) in children.items()
            }
        else:
            self._open[min(children, key=lambda child: children[child][0])] = totals


def _bin_rows(
    rows: DataFrame,
    bin_edges: Sequence[np.ndarray],
    categories: Sequence[list[str]],
    num_bins: int,
) -> RDD[BinnedBlock]:
    bin_type = np.min_scalar_type(num_bins - 1)
    num_features = len(bin_edges) + len(categories)

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        periods, labels, *columns = batch.columns
        numeric_bins = (
            np.searchsorted(edges, column.to_numpy())
            for edges, column in zip(bin_edges, columns)
        )
        categorical_bins = (
            pc.index_in(column, pa.array(values, column.type))
            .fill_null(len(values))
            .to_numpy()
            for values, column in zip(categories, columns[len(bin_edges) :])
        )
        return (
            periods.to_numpy().copy(),
            labels.to_numpy().copy(),
            np.array([*numeric_bins, *categorical_bins], bin_type),
        )

    def build_blocks(buffer: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        periods, labels, bins = (
            np.concatenate(parts, axis=-1) for parts in zip(*buffer)
        )
        for period in np.unique(periods).tolist():
            indices = np.flatnonzero(periods == period)
            for chunk in np.array_split(
                indices, math.ceil(len(indices) / ROWS_PER_BLOCK)
            ):
                block = dict(
                    period=period,
                    labels=labels[chunk].tobytes(),
                    bins=bins.take(chunk, axis=1).tobytes(),
                )
                yield pa.RecordBatch.from_pylist([block])

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(bin_batch(batch))
            if (buffered_rows := buffered_rows + len(batch)) >= ROWS_PER_SORT:
                yield from build_blocks(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from build_blocks(buffer)

    def deserialize_block(row: Row) -> BinnedBlock:
        return BinnedBlock(
            row.period,
            np.frombuffer(row.labels),
            np.frombuffer(row.bins, bin_type).reshape(num_features, -1),
        )

    return rows.mapInArrow(
        bin_partition, "period bigint, labels binary, bins binary"
    ).rdd.map(deserialize_block)


def fit_boosters(
    rows: DataFrame,
    bin_edges: Sequence[np.ndarray],
    categories: Sequence[list[str]],
    boosters: Sequence[Booster],
) -> None:
    """Train all models on ``rows``, whose columns are the period index, label, numeric and then categorical features.

    The rows are binned and cached once. A numeric value's bin is the number of ``bin_edges`` below it, and a
    categorical value's bin is its index in ``categories``.
    """
    shape = len(bin_edges) + len(categories), 1 + max(
        map(len, [*bin_edges, *categories])
    )
    blocks = _bin_rows(rows, bin_edges, categories, shape[1]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        reduce_depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), FAN_IN))
        while states := {
            model_id: booster.learner()
            for model_id, booster in enumerate(boosters)
            if not booster.is_done
        }:
            node_totals = blocks.mapPartitions(
                lambda some: _compute_node_totals(some, states, shape)
            ).treeReduce(_merge_node_totals, reduce_depth)
            for model_id, state in states.items():
                boosters[model_id].grow(
                    {
                        path: node_totals[model_id, node_id]
                        for node_id, path in enumerate(state.nodes)
                    }
                )
    finally:
        blocks.unpersist()
