import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    count_row_values,
    documents,
    generate_text,
)
from trapline.functions.expressions import create_literal_df
from trapline.llm import components, simhash
from trapline.llm.components import connected_components
from trapline.llm.simhash import (
    _build_tiles,
    block_masks,
    link_fingerprints,
    find_near_duplicate_groups,
)
from trapline.operators import joins


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def is_within_hamming_distance(a: int, b: int, max_distance: int = 3) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_groups_match_brute_force_pairwise_comparison(spark):
    words = generate_text(2, 600).split()
    edited_docs = []
    for step in range(40):
        words[step * 14] = f"edit{step}"
        edited_docs.append((100 + step, " ".join(words)))
    short_docs = [
        (20, "One"),
        (21, "oNE"),
        (22, "one two"),
        (23, "a b c d"),
        (24, "É"),
        (25, "é"),
        (26, "a\x0bb\x0cc d"),
    ]
    rows = (
        [row[:2] for row in EDGE_CASE_DOCS]
        + edited_docs
        + short_docs
        + [(30, f"{LONG_TEXT} more"), (31, generate_text(1))]
    )
    fingerprints = {row: reference_simhash(row[1]) for row in rows}
    ranks = {
        row: (row[0] is None, row[0], index) for index, row in enumerate(fingerprints)
    }
    edges = [
        (ranks[a], ranks[b])
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    roots = reference_connected_components(ranks.values(), edges)
    expected = [
        (
            row[0],
            f"{fingerprints[row]:016x}",
            roots[ranks[row]][1],
            roots[ranks[row]] == ranks[row],
        )
        for row in rows
    ]

    assert count_row_values(
        find_near_duplicate_groups(documents(spark, rows))
    ) == Counter(expected)
    assert {(30, 5), (21, 20), (25, 25), (3, 1), (None, 31)} <= {
        (row[0], row[2]) for row in expected
    }
    distant_pairs = [
        (a, b)
        for a, b in combinations(edited_docs, 2)
        if not is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    assert any(roots[ranks[a]] == roots[ranks[b]] for a, b in distant_pairs)


@given(st.sets(st.integers(0, 63), max_size=5), st.sampled_from([0, 10**6, 10**11]))
def test_at_least_one_block_mask_excludes_all_differing_bits(
    differing_bits, num_fingerprints
):
    diff_mask = sum(1 << bit for bit in differing_bits)
    assert any(
        not mask & diff_mask
        for mask in block_masks(len(differing_bits), num_fingerprints)
    )


def test_blocking_key_width_grows_with_corpus_size():
    min_widths = [
        min((mask % 2**64).bit_count() for mask in block_masks(3, count))
        for count in (10**6, 10**11)
    ]
    assert min_widths == [31, 40]


@pytest.mark.parametrize("max_key_size, max_distance", [(4096, 3), (40, 3), (8, 1)])
def test_tiling_or_splitting_hot_keys_preserves_components(
    spark, monkeypatch, max_key_size, max_distance
):
    monkeypatch.setattr(simhash, "MAX_KEY_SIZE", max_key_size)
    monkeypatch.setattr(simhash, "TILE_SIZE", 16)
    monkeypatch.setattr(simhash, "COMPARISONS_IN_MEMORY", 5_000)
    rng = random.Random(1)
    varying_bits = [63, *rng.sample(range(63), 17)]
    fingerprints = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.3) - 2**63
        for _ in range(400)
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_distance(a, b, max_distance)
    ]
    edges_df = link_fingerprints(
        create_literal_df(spark, [[bits] for bits in fingerprints], dict(bits="long")),
        max_distance,
    )
    expected = {
        node: root
        for node, root in reference_connected_components(
            fingerprints, close_pairs
        ).items()
        if node != root
    }
    assert dict(connected_components(edges_df).collect()) == expected
    assert len(set(expected.values())) > 1 and edges_df.count() < len(close_pairs)


def test_recursive_splitting_caps_bucket_size_and_keeps_close_pairs_together(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "MAX_KEY_SIZE", 30)
    # Vary only bits that are masked out by both a top-level blocking key and one of its sub-keys.
    excluded_bits = [bit for bit in range(64) if bit % 6 < 3]
    varying_bits = [bit for index, bit in enumerate(excluded_bits) if index % 6 < 3]
    rng = random.Random(3)
    fingerprints = {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.3) for _ in range(300)
    }
    levels = [
        tiles_df.collect()
        for tiles_df in _build_tiles(
            create_literal_df(spark, [[n] for n in fingerprints], dict(bits="long")), 3
        )
    ]
    buckets = [sorted(tile.members) for tiles in levels for tile in tiles]
    assert len(levels) == 3 and max(map(len, buckets)) <= 30
    close_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if is_within_hamming_distance(*pair)
    }
    assert close_pairs and close_pairs <= {
        pair for members in buckets for pair in combinations(members, 2)
    }


@pytest.mark.parametrize("rows_per_task", [1_000_000, 150])
def test_components_merge_across_partitions_with_hub_and_long_path(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 1)
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, spoke) for spoke in range(100, 500)),
        (-1, -2),
        (-2, -1),
        (900, 900),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        actual = connected_components(
            create_literal_df(spark, edges, dict(node="long", root="long"))
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input_returns_no_groups(spark):
    assert not count_row_values(find_near_duplicate_groups(documents(spark, [])))
