"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). Texts are scanned once, and later
stages shuffle only fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from trapline.functions.expressions import with_columns
from trapline.llm.components import (
    LINKS,
    connected_components,
    reduce_to_spanning_forests,
)
from trapline.llm.corpus import (
    ROW_KEY_EXPR,
    TEXT_BYTES_EXPR,
    limit_arrow_batch_bytes,
    filter_and_deduplicate,
    map_texts,
)
from trapline.operators.joins import lookup_join, salted_join
from trapline.operators.rows import earliest_per_key, union_by_name
from trapline.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# A block key with more distinct fingerprints than this is a hot key: it is split into finer blocks before comparison.
MAX_KEY_SIZE = 4096

# Approximate number of fingerprints per tile when comparing within a block key.
TILE_SIZE = 512

COMPARISONS_IN_MEMORY = 1_000_000


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The differing bits fall in at most ``max_distance`` blocks, so each mask excludes that many. More blocks
    give more masks but wider ones; the block count is chosen so that unrelated fingerprints rarely collide.
    """
    min_key_bits = max(32, num_fingerprints.bit_length() + 3)
    block_counts = range(max_distance + 1, max_distance + 7)
    num_blocks = next(
        (n for n in block_counts if BITS * (n - max_distance) >= min_key_bits * n),
        block_counts[-1],
    )
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refined_masks_expr(max_distance: int) -> str:
    """Build SQL for the masks that extend ``mask`` by applying pigeonhole blocking to its unset bits."""
    num_blocks = max_distance + min(max_distance, 3)
    block_sets = [
        sum(1 << block for block in subset)
        for subset in combinations(range(num_blocks), num_blocks - max_distance)
    ]
    unset_bits = f"filter(transform(sequence(0, {BITS - 1}), n -> shiftleft(1L, n)), bit -> (mask & bit) = 0)"
    added_bits = f"filter({unset_bits}, (bit, place) -> getbit(chosen, place % {num_blocks}) = 1)"
    refined_mask = f"aggregate({added_bits}, mask, (so_far, bit) -> so_far | bit)"
    return (
        f"transform(array({', '.join(map(str, block_sets))}), chosen -> {refined_mask})"
    )


def _build_tiles(distinct_df: DataFrame, max_distance: int) -> Iterator[DataFrame]:
    """Yield DataFrames with the ``members`` of each ``tile`` of a shared ``block`` key; ``tiles`` is the tile count.

    Close fingerprints under a hot key differ only in the bits its mask excludes, so they also share a refined key.
    At Hamming distance 3, each refinement halves the excluded bits, and no hot keys can remain after two rounds.
    """
    masks = ", ".join(
        f"{mask}L" for mask in block_masks(max_distance, distinct_df.count())
    )
    masked = distinct_df.selectExpr("bits", f"explode(array({masks})) AS mask")
    while True:
        keyed = with_columns(masked, block="xxhash64(mask, bits & mask)")
        shared_keys = materialize(keyed.groupBy("block").count().filter("count > 1"))
        is_hot_key = col("count") > MAX_KEY_SIZE
        tile_counts = shared_keys.filter(~is_hot_key).selectExpr(
            "block", f"ceil(count / {TILE_SIZE}) AS tiles"
        )
        tiled = with_columns(
            lookup_join(keyed, tile_counts, "block"), tile="pmod(xxhash64(bits), tiles)"
        )
        yield materialize(
            tiled.groupBy("block", "tiles", "tile").agg(
                collect_list("bits").alias("members")
            )
        )
        if shared_keys.filter(is_hot_key).isEmpty():
            return
        hot_rows = materialize(
            lookup_join(
                keyed, shared_keys.filter(is_hot_key), "block", "left_semi"
            ).drop("block")
        )
        refined_masks = with_columns(
            hot_rows.select("mask").distinct(),
            finer=f"explode({_refined_masks_expr(max_distance)})",
        )
        masked = materialize(
            lookup_join(hot_rows, refined_masks, "mask")
            .selectExpr("bits", "finer AS mask")
            .distinct()
        )


def _pair_tiles(tiles: DataFrame) -> DataFrame:
    """Self-join tiles within a block key, pairing each tile (``these``) with itself and every later tile (``those``)."""
    left = tiles.selectExpr(
        "block",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
        "members AS these",
    )
    right = tiles.selectExpr(
        "block",
        "explode(sequence(0L, tile)) AS low",
        "tile AS high",
        "members AS those",
    )
    return left.join(right, ["block", "low", "high"]).select("these", "those")


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row's ``these`` and ``those`` fingerprints; yield pairs within ``max_distance`` as two-row arrays."""
    for batch in batches:
        comparisons = np.multiply(
            batch["these"].value_lengths(),
            batch["those"].value_lengths(),
            dtype=np.int64,
        )
        _, starts = np.unique(
            np.cumsum(comparisons) // COMPARISONS_IN_MEMORY, return_index=True
        )
        for start, stop in pairwise([*starts, len(batch)]):
            left = batch["these"][start:stop]
            right = batch["those"][start:stop]
            candidates = right.take(left.value_parent_indices())
            pairs = np.array(
                [
                    np.repeat(left.flatten(), candidates.value_lengths()),
                    candidates.flatten(),
                ]
            )
            distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            yield pairs[:, (distance > 0) & (distance <= max_distance)]


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all close pairs of distinct ``bits``.

    Tiles are joined on their block key and verified by Hamming distance. Hot keys are split, so the comparisons per
    fingerprint are bounded, and each task emits only a spanning forest of its matches. A large group of
    near-duplicates therefore never expands into all of its pairs.
    """
    candidates = limit_arrow_batch_bytes(
        union_by_name(*map(_pair_tiles, _build_tiles(distinct_df, max_distance)))
    )
    return candidates.mapInArrow(
        lambda batches: reduce_to_spanning_forests(
            _find_close_pairs(batches, max_distance)
        ),
        LINKS,
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``row_key``, fingerprint (``bits``) and the row key of its group's canonical row (``keeper``)."""
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise ValueError(
            "shingles need at least one word, and the distance must be from 0 to 8 bits"
        )

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [compute_simhash(text, shingle_words) for text in texts.to_pylist()]

    fingerprints = materialize(
        map_texts(
            documents.selectExpr(ROW_KEY_EXPR, TEXT_BYTES_EXPR),
            compute_fingerprints,
            "bits long",
        )
    )
    id_order = ["keeper.doc_id IS NULL", "keeper"]
    distinct_df = materialize(
        earliest_per_key(
            fingerprints.selectExpr("bits", "row_key AS keeper"), ["bits"], id_order
        )
    )
    roots = connected_components(
        link_fingerprints(distinct_df, max_distance)
    ).withColumnRenamed("node", "bits")
    components = distinct_df.join(roots, "bits", "left").selectExpr(
        "bits", "keeper", "coalesce(root, bits) AS root"
    )
    components = materialize(components)
    canonical = salted_join(
        components.drop("keeper"),
        earliest_per_key(components.drop("bits"), ["root"], id_order),
        "root",
    )
    return salted_join(fingerprints, canonical.drop("root"), "bits")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints are transitively within ``max_distance`` bits.

    Texts are split on ASCII whitespace, with A-Z lowercased. Shingles are hashed with XXH64, including repeats;
    a text with too few words forms a single shingle. Returns one row per input row: ``doc_id``, ``fingerprint``
    (16 hex digits), ``component_id`` (the group's lowest id) and ``kept`` (true for that document).

    A null, empty or blank text has fingerprint zero and is grouped like any other. Tied bits are 0. Texts are never
    truncated. Duplicate rows get identical results. Null ids sort last, so ``component_id`` is null only when the
    group has no other id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_groups(documents, shingle_words, max_distance).selectExpr(
        "row_key.doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "row_key = keeper AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group of :func:`find_near_duplicate_groups`: the one with the lowest id."""
    groups = _assign_groups(documents, shingle_words, max_distance)
    return filter_and_deduplicate(
        documents, groups.selectExpr("row_key", "row_key = keeper AS kept")
    )
