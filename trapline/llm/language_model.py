"""Score documents with a hierarchical Pitman-Yor n-gram model trained on the whole corpus.

The model is fully distributed. *Shards* hold complete subtrees of ordinary contexts. The few high-frequency *shared
contexts* above those subtrees are partitioned into *blocks* by predicted word. Gibbs sampling alternates between the
two. In Chinese restaurant process terms, the blocks send each shard the probabilities of its root dishes, and the shard
returns the customer counts that its tables contribute. The driver sees only the shared contexts' per-restaurant totals.

The exchanges use RDDs because they reuse shuffle output across jobs: n-grams are shuffled once and read in each pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from operator import add

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from trapline.functions.expressions import with_columns, create_literal_df
from trapline.llm.corpus import TEXT
from trapline.llm.ngram_shards import (
    ShardLayout,
    compute_context_keys,
    shard_ngrams,
    deserialize_ngrams,
    deserialize_rows,
    pack,
    plan_shard_layout,
    release_memory,
    iter_group_slices,
    unpack,
)
from trapline.llm.restaurants import INITIAL_HYPERPARAMETERS, ChineseRestaurantFranchise
from trapline.llm.words import distinct
from trapline.session import materialize, get_shared_dir

# Each vocabulary block holds about as many dishes as this many shards request.
SHARDS_PER_BLOCK = 5

# Shards and blocks are small while serialized, so one task can process several sequentially.
UNITS_PER_TASK = 4

SCORE_COLUMNS = dict(
    n_tokens="long",
    n_known="long",
    train_tokens="long",
    base_score="double",
    score="double",
)


@dataclass(frozen=True)
class SamplingSettings:
    """The n-gram ``order`` and the Gibbs sampling schedule.

    Each of the ``rounds`` runs ``sweeps`` sweeps over the shared contexts and then the shards. Predictions are averaged
    over the seatings from the last ``samples`` sweeps. A task holds about ``shard_tokens`` n-grams at 200 bytes each.
    """

    order: int = 2
    rounds: int = 2
    sweeps: int = 6
    samples: int = 4
    shard_tokens: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.order < 2 or self.rounds < 1 or not 1 <= self.samples <= self.sweeps:
            raise ValueError(
                "a model needs an order of at least 2, a round, and from 1 to as many samples as sweeps"
            )


@dataclass(frozen=True)
class _ModelConfig:
    """Model configuration sent to every task."""

    settings: SamplingSettings
    layout_fields: Broadcast
    blocks: int
    train_tokens: int = 0
    vocabulary: int = 0

    @property
    def layout(self) -> ShardLayout:
        """Rebuild the layout from plain values, since a broadcast class would have to be installed on the executors."""
        return ShardLayout(**self.layout_fields.value)

    def generator(self, *stream_key: int) -> np.random.Generator:
        """Return an RNG derived from the seed and ``stream_key``, so that task retries are deterministic."""
        return np.random.default_rng([self.settings.seed, *stream_key])

    def uniform(self, num_words: int) -> np.ndarray:
        return np.full(num_words, 1 / (self.vocabulary + 1))


def _concat_message_field(messages: Iterable[tuple], field: int) -> np.ndarray:
    """Unpack and concatenate one field of all messages, ordered by sender."""
    return np.concatenate([unpack(message[field]) for message in sorted(messages)])


def _unpack_dish_words(requests: Iterable[tuple]) -> np.ndarray:
    return np.concatenate([unpack(request[1]).cumsum() for request in sorted(requests)])


class _Shard:
    """A shard's n-grams as a Chinese restaurant franchise. Its roots are shared-context dishes, ordered by block."""

    def __init__(self, payloads: Iterable[tuple], model: _ModelConfig) -> None:
        layout = model.layout
        self.model, self.parcels = model, list(payloads)
        ngrams, self.origins = deserialize_ngrams(self.parcels, layout.order)
        self.contexts, self.trains = (
            compute_context_keys(ngrams)[:-1],
            np.concatenate(self.origins) & 1 == 0,
        )
        anchors = layout.longest_busy(self.contexts)
        roots, self.root_of = distinct(ngrams[0] + anchors.astype(np.uint64))
        self.anchors = np.empty(len(roots), np.int32)
        self.anchors[self.root_of] = anchors
        self.words = roots - self.anchors.astype(np.uint64)
        self.by_block = list(
            iter_group_slices(
                ((self.words >> 32) * model.blocks >> 32).astype(np.int64)
            )
        )

    @cached_property
    def franchise(self) -> ChineseRestaurantFranchise:
        anchor_depths = self.model.layout.depths[self.anchors][self.root_of]
        paths_by_depth = (
            (depth, np.flatnonzero(anchor_depths < depth))
            for depth in range(1, len(self.contexts))
        )
        return ChineseRestaurantFranchise(
            self.root_of,
            self.trains,
            (
                (depth, paths, self.contexts[depth][paths])
                for depth, paths in paths_by_depth
            ),
        )

    def menus(self, shard_id: int) -> Iterator[tuple[int, tuple]]:
        """Yield one request per block: the words and shared contexts this shard needs, with their training counts."""
        counts = np.bincount(self.root_of[self.trains], minlength=len(self.words))
        for block_id, span in self.by_block:
            word_deltas = np.diff(self.words[span], prepend=np.uint64(0))
            yield block_id, (
                shard_id,
                pack(word_deltas),
                pack(self.anchors[span]),
                pack(counts[span]),
            )

    def sweeps(
        self,
        root_probs: np.ndarray,
        prev_states: Iterable[dict],
        rng: np.random.Generator,
    ) -> Iterator[np.ndarray]:
        """Resume from the previous state, if any, and yield the discounts and strengths after each Gibbs sweep."""
        parameters = np.tile(INITIAL_HYPERPARAMETERS, (self.model.settings.order, 1))
        for state in prev_states:
            parameters = state["parameters"].copy()
            self.franchise.resume([*map(unpack, state["seating"])])
        for _ in range(self.model.settings.sweeps):
            self.franchise.sweep(root_probs, parameters, rng)
            for level in self.franchise.levels:
                if level.unsure.size:
                    parameters[level.depth] = self.franchise.draw_parameters(
                        level, parameters[level.depth], rng
                    )
            yield parameters

    def partial_scores(
        self, shard_id: int, probs: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each chunk's rows with tokens in this shard, with unknown-token counts and base and model log probabilities."""
        base = np.log10(
            (counts + 0.5)
            / (self.model.train_tokens + 0.5 * (self.model.vocabulary + 1))
        )
        terms = (counts == 0).astype(np.int32)[self.root_of], base[self.root_of]
        terms = *terms, np.log10(probs)[self.franchise.dish_of]
        for (chunk_id, *_), origins, end in zip(
            self.parcels, self.origins, np.cumsum([*map(len, self.origins)])
        ):
            row_deltas = np.diff(origins // 2, prepend=-1)
            row_starts = np.flatnonzero(row_deltas)
            unknown, base, score = (
                np.add.reduceat(term[end - len(origins) : end], row_starts)
                for term in terms
            )
            yield chunk_id, (
                shard_id,
                *map(
                    pack,
                    (row_deltas[row_starts], unknown, base, score.astype(np.float32)),
                ),
            )


class _VocabularyBlock:
    """The shared-context dishes for a range of words. ``orders`` holds the latest customer counts from the shards."""

    def __init__(
        self, requests: Iterable[tuple], orders: Iterable[tuple], model: _ModelConfig
    ) -> None:
        layout = model.layout
        self.menus = sorted(requests)
        self.word_of, contexts, levels = (
            distinct(_unpack_dish_words(self.menus))[1],
            _concat_message_field(self.menus, 2),
            [],
        )
        for depth in reversed(range(layout.order)):
            paths = np.flatnonzero(layout.depths[contexts] == depth)
            levels.insert(0, (depth, paths, contexts[paths]))
            contexts[paths] = layout.parents[contexts[paths]]
        counts = _concat_message_field(self.menus, 3)
        self.franchise = ChineseRestaurantFranchise(self.word_of, counts, levels)
        self.word_counts = self.franchise.customers[: self.franchise.roots].copy()
        if orders:
            self.franchise.admit(
                self.franchise.dish_of, _concat_message_field(orders, 1) - counts
            )

    def restaurants(self) -> bytes:
        """Serialize only the state needed for sampling, omitting the much larger mappings back to the shards."""
        del self.franchise.dish_of
        return self.franchise.to_bytes()


def _restore_block_state(
    block: ChineseRestaurantFranchise,
    seating: list[tuple] | None,
    totals: np.ndarray | None,
    num_blocks: int,
) -> np.ndarray:
    """Restore a block's seating and the global ``totals``, and return the other blocks' share of those totals.

    A new chain starts with one table per dish and estimates the totals by assuming that all blocks are identical.
    """
    block.resume([*map(unpack, seating)] if seating else [1] * len(block.levels))
    local_totals = block.totals
    block.totals = (
        local_totals * num_blocks
        if totals is None
        else np.maximum(totals[:, block.contexts], local_totals)
    )
    return block.totals - local_totals


def _partition_messages(messages: RDD, num_units: int) -> RDD:
    """Partition messages keyed by ``num_units`` shards or blocks so that tasks run in full waves."""
    cores = messages.context.defaultParallelism
    return messages.partitionBy(
        min(num_units, cores * math.ceil(num_units / (UNITS_PER_TASK * cores)))
    )


def _map_cogrouped(grouped: RDD, func: Callable) -> RDD:
    """Apply ``func`` to each row of a :func:`_left_cogroup` result, preserving keys and partitioning."""
    return grouped.map(lambda row: (row[0], func(*row)), preservesPartitioning=True)


def _checkpoint_states(states: RDD) -> RDD:
    """Persist the states and checkpoint them to shared storage, so that losing an executor costs at most one step."""
    states.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return states


class _SharedContextSampler:
    """Gibbs sampler for the shared contexts' restaurants. Totals are summed across blocks after every sweep."""

    def __init__(self, requests: RDD, model: _ModelConfig) -> None:
        self.menus, self.model = requests, model
        self.states = requests.filter(lambda _: False)
        self.totals = []

    def sample(self, orders: RDD, parameters: np.ndarray, round_idx: int) -> None:
        """Run one round of sweeps using the customer counts (``orders``) sent by the shards."""
        model = self.model
        grouped = _left_cogroup(self.menus, orders)
        blocks = _map_cogrouped(
            grouped,
            lambda _, *messages: _VocabularyBlock(*messages, model).restaurants(),
        ).persist(StorageLevel.DISK_ONLY)
        for sweep in range(model.settings.sweeps):
            self._sweep(blocks, parameters, round_idx * model.settings.sweeps + sweep)
        blocks.unpersist()

    def _sweep(self, blocks: RDD, parameters: np.ndarray, sweep_idx: int) -> None:
        model, totals = self.model, self.totals[-1:]

        def resample_block(
            block_id: int, serialized: list[bytes], prev_states: list
        ) -> dict:
            block = ChineseRestaurantFranchise.from_bytes(serialized[0])
            seatings = prev_states[0]["seatings"] if prev_states else [None]
            other_totals = _restore_block_state(
                block, seatings[-1], totals[0].value if totals else None, model.blocks
            )
            block.sweep(
                model.uniform(block.roots),
                parameters,
                model.generator(0, sweep_idx, block_id),
            )
            seatings = [*seatings, [*map(pack, block.seating())]][
                -model.settings.samples :
            ]
            local_totals = np.zeros((2, len(model.layout.busy)), np.int64)
            local_totals[:, block.contexts] = block.totals - other_totals
            return dict(seatings=seatings, totals=pack(local_totals.ravel()))

        self.states = _checkpoint_states(
            _map_cogrouped(_left_cogroup(blocks, self.states), resample_block)
        )
        global_totals = (
            self.states.values()
            .map(lambda state: unpack(state["totals"]))
            .reduce(add)
            .reshape(2, -1)
        )
        self.totals = [*self.totals, self.menus.context.broadcast(global_totals)][
            -model.settings.samples :
        ]

    def answers(self, orders: RDD, parameters: np.ndarray) -> RDD:
        """Return responses keyed by shard, with the mean probability and the word count of each requested dish."""
        model, totals = self.model, self.totals

        def build_responses(
            block_id: int, requests: list, orders: list, states: list
        ) -> Iterator[tuple[int, tuple]]:
            block, probs, start = _VocabularyBlock(requests, orders, model), 0, 0
            for seating, global_totals in zip(states[0]["seatings"], totals):
                _restore_block_state(
                    block.franchise, seating, global_totals.value, model.blocks
                )
                predicted = block.franchise.predict(
                    model.uniform(block.franchise.roots), parameters
                )
                probs += predicted.astype(np.float32) / len(totals)
            for shard_id, (_, size, _), *_ in block.menus:
                dishes, words = (
                    indices[start : start + size]
                    for indices in (block.franchise.dish_of, block.word_of)
                )
                yield shard_id, (
                    block_id,
                    pack(probs[dishes]),
                    pack(block.word_counts[words]),
                )
                start += size

        return _left_cogroup(self.menus, orders, self.states).flatMap(
            lambda row: build_responses(*row)
        )


def _left_cogroup(left: RDD, *others: RDD) -> RDD:
    """Return each key of ``left`` with a list of its values per RDD. Co-partitioned RDDs are not shuffled."""
    rdds = [rdd.partitionBy(left.getNumPartitions()) for rdd in (left, *others)]
    tagged = [
        rdd.mapValues(lambda value, rdd_idx=rdd_idx: (rdd_idx, value))
        for rdd_idx, rdd in enumerate(rdds)
    ]
    num_rdds = len(rdds)

    def group_partition(pairs: Iterator[tuple]) -> Iterator[tuple]:
        groups: dict[int, list[list]] = {}
        for key, (rdd_idx, value) in pairs:
            groups.setdefault(key, [[] for _ in range(num_rdds)])[rdd_idx].append(value)
        for key in sorted(groups):
            if groups[key][0]:
                yield key, *groups.pop(key)
        release_memory()

    return sum(tagged[1:], tagged[0]).mapPartitions(
        group_partition, preservesPartitioning=True
    )


def _resample_shards(shards: RDD, model: _ModelConfig, round_idx: int) -> RDD:
    """Run one round and return each shard's state: its seating, hyperparameters and customer counts per block."""

    def resample_shard(
        shard_id: int, payloads: list, responses: list, prev_states: list
    ) -> dict:
        shard = _Shard(payloads, model)
        *_, parameters = shard.sweeps(
            _concat_message_field(responses, 1),
            prev_states,
            model.generator(1, round_idx, shard_id),
        )
        customer_counts = [
            (block_id, (shard_id, pack(shard.franchise.customers[span])))
            for block_id, span in shard.by_block
        ]
        return dict(
            seating=[*map(pack, shard.franchise.seating())],
            parameters=parameters,
            orders=customer_counts,
        )

    return _checkpoint_states(_map_cogrouped(shards, resample_shard))


def _compute_partial_scores(shards: RDD, model: _ModelConfig, round_idx: int) -> RDD:
    def score_shard(
        shard_id: int, payloads: list, responses: list, prev_states: list
    ) -> Iterator[tuple[int, tuple]]:
        shard = _Shard(payloads, model)
        root_probs = _concat_message_field(responses, 1)
        settings = model.settings
        probs = 0
        for sweep, parameters in enumerate(
            shard.sweeps(
                root_probs, prev_states, model.generator(1, round_idx, shard_id)
            )
        ):
            if sweep >= settings.sweeps - settings.samples:
                probs += (
                    shard.franchise.predict(root_probs, parameters) / settings.samples
                )
        return shard.partial_scores(
            shard_id, probs, _concat_message_field(responses, 2)
        )

    return shards.flatMap(lambda row: score_shard(*row))


def _run_sampler(ngrams: RDD, model: _ModelConfig) -> tuple[RDD, int]:
    """Run the Gibbs sampler. Returns the partial scores, keyed by chunk, and the number of training tokens."""

    def build_requests(
        shard_id: int, payloads: list, model: _ModelConfig = model
    ) -> Iterator[tuple[int, tuple]]:
        return _Shard(payloads, model).menus(shard_id)

    def count_words(requests: list) -> np.ndarray:
        counts = _concat_message_field(requests, 3)
        return np.array(
            [counts.sum(), len(distinct(_unpack_dish_words(requests)[counts > 0])[0])]
        )

    requests = _partition_messages(
        _left_cogroup(ngrams).flatMap(lambda row: build_requests(*row)), model.blocks
    )
    train_tokens, vocab_size = (
        _left_cogroup(requests)
        .map(lambda row: count_words(row[1]))
        .reduce(add)
        .tolist()
    )
    model = replace(model, train_tokens=train_tokens, vocabulary=vocab_size)

    settings = model.settings
    shared_sampler = _SharedContextSampler(requests, model)
    states = ngrams.context.emptyRDD()
    customer_counts = ngrams.context.emptyRDD()
    parameters = np.tile(INITIAL_HYPERPARAMETERS, (settings.order, 1))
    for round_idx in range(settings.rounds):
        customer_counts = customer_counts.partitionBy(requests.getNumPartitions())
        shared_sampler.sample(customer_counts, parameters, round_idx)
        shards = _left_cogroup(
            ngrams, shared_sampler.answers(customer_counts, parameters), states
        )
        if round_idx + 1 < settings.rounds:
            states = _resample_shards(shards, model, round_idx)
            customer_counts = states.values().flatMap(lambda state: state["orders"])
            # Shared contexts use the geometric mean of the shards' hyperparameters for the same context length.
            log_sums = (
                states.values()
                .map(lambda state: np.append(np.log(state["parameters"]), 1))
                .reduce(add)
            )
            parameters = np.exp(log_sums[:-1] / log_sums[-1]).reshape(-1, 2)
    return _compute_partial_scores(shards, model, round_idx), train_tokens


def _sum_partial_scores(
    serialized_rows: tuple, partial_scores: list[tuple], train_tokens: int
) -> Iterator[tuple]:
    """Sum a chunk's partial scores in shard order, so that floating-point results are exactly reproducible."""
    rows, token_counts = deserialize_rows(serialized_rows)
    sums = np.zeros((3, len(token_counts)))
    for _, row_deltas, *terms in sorted(partial_scores):
        sums[:, unpack(row_deltas).cumsum() - 1] += [*map(unpack, terms)]
    counts = (
        token_counts,
        token_counts - sums[0].astype(np.int64),
        np.full(len(token_counts), train_tokens),
    )
    return zip(
        *rows.to_pydict().values(),
        *(column.tolist() for column in (*counts, *sums[1:])),
    )


def score_documents(
    documents: DataFrame, settings: SamplingSettings = SamplingSettings()
) -> DataFrame:
    """Train on the documents (``doc_id``, ``text``, ``held_out``) that are not held out, then score all documents.

    Tokens are the words, with A-Z lower-cased, plus an end token. The shortest context backs off to a uniform
    distribution over the training vocabulary and one unknown word. Each shard samples the discount and strength for
    every context length along with its seating. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10 probability under a unigram
    baseline with add-0.5 smoothing), ``score`` (the log10 probability under the model) and its ``perplexity``. Results
    do not depend on row order or partitioning.

    Null, empty or blank text has only the end token, and texts are never truncated. A null ``held_out`` is false.
    Duplicate rows each count in training and get identical results. With no training text, every probability is 1.
    Null ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    salt_expr = "xxhash64(doc_id, text) AS salt"
    texts = documents.selectExpr(
        "doc_id", "coalesce(held_out, false) AS held_out", TEXT, salt_expr
    )
    columns = dict(texts.dtypes[:2], **SCORE_COLUMNS)
    layout = plan_shard_layout(
        texts.select("text", "salt"), settings.order, settings.shard_tokens
    )
    scores = create_literal_df(spark, [], columns)
    if layout.shards:
        get_shared_dir(spark)
        num_blocks = math.ceil(layout.shards / SHARDS_PER_BLOCK)
        model = _ModelConfig(
            settings, spark.sparkContext.broadcast(vars(layout)), num_blocks
        )
        payloads = _partition_messages(
            shard_ngrams(texts, layout).rdd.map(
                lambda row: (row.shard, tuple(row[1:]))
            ),
            layout.shards,
        )
        partial_scores, train_tokens = _run_sampler(
            payloads.filter(lambda pair: pair[0] >= 0), model
        )
        chunks = _left_cogroup(
            payloads.filter(lambda pair: pair[0] < 0), partial_scores
        )
        rows = chunks.flatMap(
            lambda chunk: _sum_partial_scores(chunk[1][0], chunk[2], train_tokens)
        )
        scores = materialize(
            spark.createDataFrame(rows, scores.schema, verifySchema=False)
        )
    return with_columns(scores, perplexity="pow(10, -score / n_tokens)")
