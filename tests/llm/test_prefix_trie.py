"""Test the prefix trie against a recursive in-memory reference implementation. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import LONG_TEXT, count_row_values, table
from tests.support import load
from trapline.llm import prefix_trie as module
from trapline.llm.prefix_trie import (
    compute_end_digests,
    build_prefix_trie,
    with_last_turns,
)
from trapline.llm.queries import shared_prefixes

TURN_SCHEMA = dict(conv_id="long", turn="long", role="string", text="string")
COUNT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def null_first(value):
    return value is not None, value or 0


def group_turns_by_conversation(rows) -> dict[int | None, list[tuple[str, str]]]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((null_first(turn), role or "", text or ""))
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(conversations: dict) -> list[dict]:
    nodes = []

    def visit(
        conv_ids: list,
        depth: int,
        parent_conv_id: int | None,
        role: str | None,
        text: str | None,
    ) -> dict:
        groups = defaultdict(list)
        for conv_id in conv_ids:
            if len(conversations[conv_id]) > depth:
                groups[conversations[conv_id][depth]].append(conv_id)
        children = [
            visit(group, depth + 1, conv_ids[0], *turn)
            for turn, group in groups.items()
        ]
        saved_tokens = (len(conv_ids) - 1) * len(
            re.findall(r"[^\x20\x09-\x0D]+", text or "")
        )
        n_leaves, child_saved_tokens = (
            sum(child[name] for child in children)
            for name in ("n_leaves", "saved_tokens")
        )
        terminal_ids = ",".join(
            "null" if conv_id is None else str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == depth
        )
        counts = (
            conv_ids[0],
            depth,
            parent_conv_id,
            len(conv_ids),
            len(children),
            n_leaves or 1,
            saved_tokens + child_saved_tokens,
        )
        nodes.append(
            dict(
                zip(COUNT_COLUMNS, counts),
                role=role,
                text=text,
                ends=hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
        return nodes[-1]

    if conversations:
        visit(sorted(conversations, key=null_first), 0, None, None, None)
    return nodes


def generate_branching_conversations(seed: int) -> list[tuple]:
    """Generate conversations that copy a random prefix of an earlier one and may extend it, plus edge cases."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(60):
        prefix = rng.choice(conversations)[
            : rng.choice([0, 1, 2, 3, 4, 6, 8, 9, 16, 99])
        ]
        suffix = [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "a b\tc"]))
            for _ in range(9)
        ]
        conversations.append(prefix + suffix[: rng.choice([0, 0, 1, 9])])
    ids = rng.sample(range(-5, 200), len(conversations))
    rows = [
        (conv_id, 3 * position, *turn)
        for conv_id, turns in zip(ids, conversations)
        for position, turn in enumerate(turns)
    ]
    return rows + [
        *[(None, 0, "user", "yes"), (None, None, None, None), (300, 5, "", "")],
        *[(301, 0, "ab", "c"), (302, 0, "a", "bc")],
        *[
            (303, 1, "user", "z"),
            (303, 1, "user", "y"),
            (303, 1, "user", "y"),
            (304, 0, "user", "y"),
        ],
        *[
            (305, 0, "user", LONG_TEXT),
            (306, 0, "user", LONG_TEXT),
            (307, 0, "user", f"{LONG_TEXT} more"),
        ],
        *(
            (conv_id, turn, "user", "again")
            for conv_id, n_turns in ((310, 300), (311, 257))
            for turn in range(n_turns)
        ),
    ]


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_trie_matches_reference_for_any_block_size(spark, block_turns):
    rows = generate_branching_conversations(block_turns)
    conversations_df = table(spark, TURN_SCHEMA, rows)
    trie = build_prefix_trie(conversations_df, block_turns)
    nodes_df = with_last_turns(trie.nodes, conversations_df).join(
        compute_end_digests(trie.ends), "node_id", "left"
    )
    actual = count_row_values(
        nodes_df.fillna({"ends_sha256": hashlib.sha256().hexdigest()}),
        *COUNT_COLUMNS,
        "role",
        "text",
        "ends_sha256",
    )
    assert actual == Counter(
        tuple(node.values())
        for node in build_reference_trie(group_turns_by_conversation(rows))
    )


def test_query_matches_reference_on_sample_conversations(spark, small_dir):
    expected = build_reference_trie(
        group_turns_by_conversation(
            zip(
                *load(small_dir, "conversations")
                .select(list(TURN_SCHEMA))
                .to_pydict()
                .values()
            )
        )
    )
    actual = count_row_values(
        shared_prefixes(spark, small_dir), *COUNT_COLUMNS, "role", "text"
    )
    assert actual == Counter(tuple(node.values())[:-1] for node in expected)


def test_many_conversations_ending_at_one_node_are_hashed_in_chunks(spark):
    size = 3 * module.IDS_PER_ROW + 5
    ends_df = (
        spark.range(size)
        .repartition(5)
        .selectExpr("id AS conv_id", f"CAST(7 AS {module.NODE_ID_TYPE}) AS node_id")
    )
    expected = hashlib.sha256(",".join(map(str, range(size))).encode()).hexdigest()
    assert count_row_values(compute_end_digests(ends_df)) == {(7, expected): 1}


def test_empty_input_returns_no_nodes(spark):
    trie = build_prefix_trie(table(spark, TURN_SCHEMA, []))
    assert trie.nodes.isEmpty() and compute_end_digests(trie.ends).isEmpty()
