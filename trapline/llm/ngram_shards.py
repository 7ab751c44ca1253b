"""Partition a corpus's n-grams into shards of bounded size, co-locating related contexts in one task.

A context is *hot* if it is too frequent for one shard; the empty context is always hot. An n-gram is partitioned by its
shortest context that is not hot, so each shard holds complete context subtrees. If all its contexts are hot, the n-gram
is partitioned by its own hash, and if the n-gram itself is hot, that hash is salted with its document's hash.

N-grams are shuffled as compressed messages, one per document chunk and shard. Shuffling them as rows would take
five times the space.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trapline.functions.expressions import named
from trapline.llm.corpus import limit_arrow_batch_bytes
from trapline.llm.words import combine_hashes, hash_words, split_words

# Padding tokens before and after each text. Texts are lowercased, so no word can collide with these.
START, END = "S", "E"

# Cap on the hot contexts held by every executor. Above it, only the most frequent are kept and shard skew increases.
MAX_HOT_CONTEXTS = 2**20

# The fraction of a full shard above which a context is hot, and the expected sample count of a context at that size.
BUSY_SHARE, BUSY_SIGHTINGS = 1 / 8, 64

# Target number of n-grams per message. Shards and chunks grow with the corpus to maintain it, up to their size limit.
MESSAGE_TOKENS = 4096

MESSAGE_SCHEMA = (
    "shard long, chunk long, n_rows long, rows binary, size long, content binary"
)


def pack(values: np.ndarray) -> tuple[str, int, bytes]:
    """Compress a numeric array for shuffling. Bytes are first grouped into byte planes, which compress better."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return (
        values.dtype.str,
        len(values),
        pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
    )


def unpack(packed: tuple[str, int, bytes]) -> np.ndarray:
    dtype, count, content = packed
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(content, count * itemsize, "zstd"), np.uint8
    ).reshape(itemsize, count)
    return byte_planes.T.copy().view(dtype).ravel()


def release_memory() -> None:
    """Return unused memory to the OS. Python workers outlive their tasks and would otherwise idle at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_group_slices(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over the distinct values of a sorted array, each with the slice it occupies."""
    starts = np.flatnonzero(
        np.diff(sorted_values, prepend=sorted_values[:1] - 1)
    ).tolist()
    return zip(
        sorted_values[starts].tolist(),
        map(slice, starts, [*starts[1:], len(sorted_values)]),
    )


def _tokenize_with_padding(
    texts: pa.Array, order: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words padded with START and END, and the position and row index of every token other than START."""
    prefix, suffix, separator = (
        pa.scalar(text, texts.type) for text in (f"{START} " * (order - 1), END, " ")
    )
    words, offsets = split_words(
        pc.binary_join_element_wise(prefix, pc.ascii_lower(texts), suffix, separator)
    )
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(offsets) - (order - 1)
    )
    return (
        words,
        np.arange(len(row_indices)) + (row_indices + 1) * (order - 1),
        row_indices,
    )


def _hash_word_array(words: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(words).to_numpy()
    return hash_words(
        words.buffers()[2].to_pybytes(), lengths.cumsum() - lengths, lengths
    )


def compute_context_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hash keys of each n-gram's contexts, shortest first, followed by the key of the full n-gram.

    ``ngrams`` has one row of word hashes per position, in reverse order (target word first).
    """
    keys = [np.zeros(ngrams.shape[1], np.uint64)]
    for word_hashes in (*ngrams[1:], ngrams[0]):
        keys.append(combine_hashes(keys[-1], word_hashes))
    return keys


@dataclass(frozen=True)
class ShardLayout:
    """Sharding plan for a corpus.

    ``busy`` holds the sorted hot keys, and ``parents`` the index in ``busy`` of each key's next shorter context.
    """

    order: int
    shards: int
    chunk_tokens: int
    busy: np.ndarray
    depths: np.ndarray
    parents: np.ndarray

    def longest_busy(self, keys: list[np.ndarray]) -> np.ndarray:
        """For each chain of keys, shortest first, return the index in ``busy`` of the last consecutive hot key."""
        matches = np.zeros(len(keys[0]), np.int32)
        active = True
        maybe_hot = np.zeros(2**16, bool)
        maybe_hot[self.busy.astype(np.uint16)] = True
        for depth, depth_keys in enumerate(keys[1:], 1):
            candidates = np.flatnonzero(
                active & maybe_hot[depth_keys.astype(np.uint16)]
            )
            indices = np.minimum(
                np.searchsorted(self.busy, depth_keys[candidates]), len(self.busy) - 1
            )
            matches[candidates] = np.where(
                self.busy[indices] == depth_keys[candidates],
                indices,
                matches[candidates],
            )
            active = (self.depths == depth)[matches]
        return matches


def plan_shard_layout(texts: DataFrame, order: int, shard_tokens: int) -> ShardLayout:
    """Count the tokens in texts (``text``, ``salt``) and detect hot contexts from a hash-based sample.

    Sampling only affects which shard an n-gram is assigned to; every n-gram is still processed.
    """
    stride = math.ceil(shard_tokens * BUSY_SHARE / BUSY_SIGHTINGS)

    def sample_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, positions, row_indices = _tokenize_with_padding(batch["text"], order)
            yield pa.record_batch(
                dict(depth=[0], key=[0], parent=[0], tokens=[len(positions)])
            )
            token_offsets = (
                positions
                - positions[np.searchsorted(row_indices, np.arange(len(batch)))][
                    row_indices
                ]
            )
            is_sampled = (
                combine_hashes(
                    batch["salt"].to_numpy().view(np.uint64)[row_indices],
                    token_offsets.view(np.uint64),
                )
                % stride
                == 0
            )
            sample = positions[is_sampled] - np.arange(order)[:, None]
            keys = np.array(
                compute_context_keys(
                    _hash_word_array(words.take(sample.ravel())).reshape(sample.shape)
                )
            ).view(np.int64)
            depths = np.repeat(np.arange(1, order + 1), sample.shape[1])
            weights = np.full(len(depths), stride)
            yield pa.record_batch(
                dict(
                    depth=depths,
                    key=keys[1:].ravel(),
                    parent=keys[:-1].ravel(),
                    tokens=weights,
                )
            )
        release_memory()

    samples = limit_arrow_batch_bytes(texts).mapInArrow(
        sample_contexts, "depth long, key long, parent long, tokens long"
    )
    context_counts = samples.groupBy("depth", "key", "parent").agg(
        *named(tokens="sum(tokens)")
    )
    hot_contexts = context_counts.filter(
        f"depth = 0 OR tokens > {shard_tokens * BUSY_SHARE}"
    )
    top_contexts = (
        hot_contexts.orderBy(col("depth") > 0, desc("tokens"), "depth", "key")
        .limit(MAX_HOT_CONTEXTS)
        .toArrow()
    )
    total_tokens = int(top_contexts["tokens"].to_numpy()[:1].sum())
    n_shards = math.ceil(
        max(math.sqrt(total_tokens / MESSAGE_TOKENS), total_tokens / shard_tokens)
    )
    keys, parents = (
        top_contexts[name].to_numpy().view(np.uint64) for name in ("key", "parent")
    )
    sort_order = np.argsort(keys)
    keys, parents, depths = (
        keys[sort_order],
        parents[sort_order],
        top_contexts["depth"].to_numpy()[sort_order],
    )
    return ShardLayout(
        order,
        n_shards,
        total_tokens // max(n_shards, 1),
        keys,
        depths,
        np.searchsorted(keys, parents),
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last result may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) >= min_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _serialize_ngrams(
    words: pa.Array, positions: np.ndarray, order: int
) -> tuple[pa.Buffer, np.ndarray]:
    """Serialize the n-grams ending at ``positions`` into one text buffer, and return it with their byte offsets.

    Each n-gram is written in reverse order, with a space after every word.
    """
    shifted = [words[order - 1 - lag : len(words) - lag] for lag in range(order)]
    ngrams = pc.binary_join_element_wise(
        *shifted, *(pa.scalar(text, words.type) for text in ("", " "))
    )
    selected = ngrams.take(positions - (order - 1))
    return selected.buffers()[2], np.append(
        0, pc.binary_length(selected).to_numpy().cumsum()
    )


def _build_shard_messages(
    chunk: pa.RecordBatch, chunk_id: int, layout: ShardLayout
) -> Iterator[dict]:
    """Yield one message per shard with the chunk's serialized n-grams and their row references.

    A final message, addressed to the chunk itself, holds the passthrough columns and each row's token count.
    """
    words, positions, row_indices = _tokenize_with_padding(chunk["text"], layout.order)
    keys = compute_context_keys(
        _hash_word_array(words)[positions - np.arange(layout.order)[:, None]]
    )
    salted_keys = combine_hashes(
        keys[-1], chunk["salt"].to_numpy().view(np.uint64)[row_indices]
    )
    shard_ids = (
        np.choose(layout.depths[layout.longest_busy(keys)], [*keys[1:], salted_keys])
        % layout.shards
    )
    shard_ids = shard_ids.astype(np.min_scalar_type(-layout.shards))
    sort_order = np.argsort(shard_ids, kind="stable")
    row_refs = 2 * row_indices + np.asarray(chunk["held_out"])[row_indices]

    def build_message(shard_id: int, values: np.ndarray, content: pa.Buffer) -> dict:
        _, count, packed = pack(values.astype("<i4"))
        compressed = pa.compress(content, "zstd", asbytes=True)
        return dict(
            shard=shard_id,
            chunk=chunk_id,
            n_rows=count,
            rows=packed,
            size=content.size,
            content=compressed,
        )

    text, offsets = _serialize_ngrams(words, positions[sort_order], layout.order)
    for shard_id, span in iter_group_slices(shard_ids[sort_order]):
        yield build_message(
            shard_id,
            np.diff(row_refs[sort_order[span]], prepend=0),
            text[offsets[span.start] : offsets[span.stop]],
        )
    passthrough = chunk.drop_columns(["text", "salt"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, passthrough.schema) as writer:
        writer.write_batch(passthrough)
    yield build_message(chunk_id, np.bincount(row_indices), sink.getvalue())


def shard_ngrams(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Convert texts (``text``, ``salt``, ``held_out``) into shard messages.

    Chunk ids are negative, and each chunk addresses one message to itself. Rows are first sorted within partitions
    so that a retried task produces the same chunks.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        # A token averages about five bytes. Batches are never split, so a chunk may exceed the target size.
        for chunk_index, chunk in enumerate(
            _coalesce_batches(batches, 5 * layout.chunk_tokens)
        ):
            chunk_id = -1 - task_context.partitionId() - chunk_index * 1_000_000_007
            yield pa.RecordBatch.from_pylist(
                list(_build_shard_messages(chunk, chunk_id, layout))
            )
        release_memory()

    return limit_arrow_batch_bytes(
        texts.sortWithinPartitions("salt", "held_out")
    ).mapInArrow(encode_partition, MESSAGE_SCHEMA)


def deserialize_ngrams(
    messages: list[tuple], order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode a shard's messages into n-grams (rows of word hashes, target word first) and per-message row references.

    A row reference is twice the row's index in its chunk, plus one if the row is held out.
    """

    def hash_messages(message_batch: list[tuple]) -> np.ndarray:
        text = b"".join(
            pa.decompress(content, size, "zstd", asbytes=True)
            for *_, size, content in message_batch
        )
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        lengths = np.diff(ends, prepend=-1) - 1
        return hash_words(text, ends - lengths, lengths).reshape(-1, order).T

    # Process a few messages at a time so that the data fits in the CPU cache.
    batch_size = math.ceil(len(messages) / 32)
    ngrams = np.hstack(
        [
            hash_messages(messages[start : start + batch_size])
            for start in range(0, len(messages), batch_size)
        ]
    )
    return ngrams, [
        unpack(("<i4", *message[1:3])).cumsum(dtype=np.int32) for message in messages
    ]


def deserialize_rows(message: tuple) -> tuple[pa.Table, np.ndarray]:
    """Decode a chunk's self-addressed message into its passthrough columns and each row's token count."""
    _, count, packed_token_counts, size, content = message
    return pa.ipc.open_stream(pa.decompress(content, size, "zstd")).read_all(), unpack(
        ("<i4", count, packed_token_counts)
    )
