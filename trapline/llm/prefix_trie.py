"""Build a prefix trie of conversations to find shared leading turns and the tokens saved by deduplicating them.

Turns are pivoted into fixed-width blocks of positional columns, and a single ROLLUP aggregates every prefix of every
block. A node's ID is the sum of 90-bit hashes of its turns and their depths. Each block's entry node is therefore a
running sum, so all blocks can be rolled up at once regardless of conversation length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from trapline.functions.expressions import with_columns, named
from trapline.llm.corpus import limit_arrow_batch_bytes
from trapline.llm.words import WORD_PATTERN
from trapline.operators.joins import lookup_join
from trapline.operators.running import with_row_number, running_sums
from trapline.session import materialize

BLOCK_TURNS = 8

# Maximum number of conversation IDs collected into a single row.
IDS_PER_ROW = 4096

NODE_ID_TYPE = "decimal(38,0)"

# Wrap the ID in a struct so that joins, sorts and min() treat null like any other value.
MEMBER_EXPR = "struct(CAST(conv_id AS BIGINT) AS id) AS member"

TURN_CONTENT_EXPRS = ("coalesce(role, '') AS role", "coalesce(text, '') AS text")
TURN_ID_EXPR = "substring(unhex(sha2(concat(octet_length(role), ':', role, text), 256)), 1, 16) AS turn_id"


class Trie(NamedTuple):
    """A prefix trie: its ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node_id``.

    A node's members are the conversations that pass through it. Each node has a ``node_id``, ``parent_id`` and
    ``depth``, the minimum ``conv_id`` of its own and of its parent's members, the ``turn_id`` and ``tokens`` of its
    last turn, a member count (``n_convs``) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree totals,
    where each node saves ``tokens * (n_convs - 1)``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_turn_paths(conversations: DataFrame) -> DataFrame:
    """Convert turns (``conv_id``, ``turn``, ``role``, ``text``) to ``conv_id``, ``depth``, ``turn_id`` and ``tokens``.

    Depth starts at 1 and is ordered by ``turn``, nulls first. Ties are broken by role and text; only tied turns carry
    their text into the sort.
    """
    turns = conversations.selectExpr(
        "struct(conv_id, turn) AS slot", *TURN_CONTENT_EXPRS
    )
    duplicate_keys = materialize(turns.groupBy("slot").count().filter("count > 1"))
    hashed_turns = lookup_join(turns, duplicate_keys, "slot", "left").selectExpr(
        "slot.*",
        "IF(count > 1, struct(role, text), NULL) AS tie",
        TURN_ID_EXPR,
        f"CAST(regexp_count(text, r'{WORD_PATTERN}') AS BIGINT) AS tokens",
    )
    return running_sums(
        materialize(hashed_turns), ["conv_id"], ["turn", "tie"], depth="1L"
    ).drop("turn", "tie")


def _turn_increment_expr(depth: str, turn: str) -> str:
    """Return the SQL expression for the amount a turn adds to its parent's node ID, or 0 for a null turn."""
    high, low = (
        f"xxhash64({salt}, CAST({depth} AS BIGINT), {turn}.turn_id)" for salt in (1, 2)
    )
    return f"IF({turn} IS NULL, 0, CAST({high} AS DECIMAL(19,0)) * {2**26} + pmod({low}, {2**26}))"


def _node_id_expr(terms: list[str]) -> str:
    return f"CAST({' + '.join(terms)} AS {NODE_ID_TYPE})"


class _TurnBlocks:
    """Conversations pivoted into rows of ``width`` turns, each keyed by the entry node of its block."""

    def __init__(self, paths: DataFrame, width: int) -> None:
        self.width = width
        self.columns = [f"turn_{pos}" for pos in range(1, width + 1)]
        self.steps = [
            _turn_increment_expr(f"block * {width} + {pos}", name)
            for pos, name in enumerate(self.columns, 1)
        ]
        turns = paths.selectExpr(
            MEMBER_EXPR,
            f"greatest(depth - 1, 0) div {width} AS block",
            "depth",
            "turn_id",
            "tokens",
        )
        turn_map_expr = "map_from_entries(collect_list(struct(depth, struct(turn_id, tokens))) FILTER (WHERE depth > 0))"
        grouped = turns.groupBy("member", "block").agg(*named(turns=turn_map_expr))
        pivot_exprs = {
            name: f"turns[block * {width} + {pos}]"
            for pos, name in enumerate(self.columns, 1)
        }
        pivoted = with_columns(
            with_columns(grouped, **pivot_exprs).drop("turns"),
            span=_node_id_expr(self.steps),
        )
        cumulative = running_sums(pivoted, ["member"], ["block"], through="span")
        self.rows = materialize(
            with_columns(cumulative, entry=_node_id_expr(["through", "-span"])).drop(
                "span"
            )
        )

    def rolled_up(self, rows: DataFrame, **measures: str) -> DataFrame:
        """Aggregate the measures over each node's members, along with its ``node_id``, ``depth`` and ``last`` turn."""
        columns = ", ".join(self.columns)
        aggregates = ", ".join(f"{expr} AS {name}" for name, expr in measures.items())
        prefixes = rows.sparkSession.sql(
            f"""SELECT block, entry, {columns}, {self.width} - bit_count(grouping_id()) AS taken, {aggregates}
                FROM {{rows}} GROUP BY block, entry, ROLLUP({columns})""",
            rows=rows,
        )
        nodes = with_columns(
            prefixes,
            last=f"get(array({columns}), taken - 1)",
            depth=f"block * {self.width} + taken",
            node_id=_node_id_expr(["entry", *self.steps]),
        )
        # A later block's empty prefix duplicates the previous block's last node. Spark filters before the shuffle.
        return nodes.filter("last IS NOT NULL OR depth = 0").select(
            "node_id", "depth", "last", *measures
        )

    def ends(self) -> DataFrame:
        end_nodes = self.rows.groupBy("member").agg(
            *named(node_id=_node_id_expr(["max_by(through, block)"]))
        )
        return end_nodes.selectExpr("member.id AS conv_id", "node_id")


def _build_nodes(blocks: _TurnBlocks) -> DataFrame:
    """Build the nodes with their own statistics, without subtree totals. ``member`` is the node's minimum member."""
    aggregated = blocks.rolled_up(blocks.rows, member="min(member)", n_convs="count(*)")
    parent_id_expr = _node_id_expr(
        ["node_id", f"-{_turn_increment_expr('depth', 'last')}"]
    )
    nodes = materialize(
        with_columns(aggregated, parent_id=f"IF(depth = 0, NULL, {parent_id_expr})")
    )
    child_counts = nodes.groupBy(*named(node_id="parent_id")).agg(
        *named(n_children="count(*)")
    )
    return with_columns(
        nodes.join(child_counts, "node_id", "left"),
        n_children="coalesce(n_children, 0)",
        saved="(n_convs - 1) * coalesce(last.tokens, 0)",
    )


def build_trie(paths: DataFrame, block_turns: int = BLOCK_TURNS) -> Trie:
    """Build a trie from :func:`build_turn_paths` output. A depth-0 row adds a conversation even if it has no turns.

    Subtree totals need no recursion. Each node is attributed to its minimum member, so a subtree's total is the sum
    attributed to its root's members, minus what the minimum member accumulated on the path above that root.
    """
    if not 1 <= block_turns <= 60:
        raise ValueError(
            "a block has 1 to 60 turns, so that each has a bit of the grouping id"
        )
    blocks = _TurnBlocks(paths, block_turns)
    nodes = materialize(_build_nodes(blocks))
    member_totals = materialize(
        nodes.groupBy("member").agg(
            *named(leaves="count_if(n_children = 0)", saved="sum(saved)")
        )
    )
    subtrees = blocks.rolled_up(
        lookup_join(blocks.rows, member_totals, "member"),
        n_leaves="sum(leaves)",
        booked="sum(saved)",
    )
    path_totals = running_sums(nodes, ["member"], ["depth"], saved_so_far="saved")
    # A node's minimum member can differ from its parent's only if several conversations share the parent.
    shared_parents = nodes.filter("n_convs > 1").selectExpr(
        "node_id AS parent_id", "member AS parent"
    )
    joined = lookup_join(path_totals, shared_parents, "parent_id", "left").join(
        subtrees.drop("depth", "last"), "node_id"
    )
    trie_nodes = joined.selectExpr(
        "member.id AS conv_id",
        "depth",
        "IF(depth = 0, NULL, coalesce(parent, member).id) AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "booked - (saved_so_far - saved) AS saved_tokens",
        "node_id",
        "parent_id",
        "last.*",
    )
    return Trie(trie_nodes, blocks.ends())


def build_prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> Trie:
    """Build a trie of conversations (``conv_id``, ``turn``, ``role``, ``text``) with one node per distinct prefix.

    A null role or text is treated as empty, null turn numbers sort first, ties are broken by role and text, and
    duplicate rows count as additional turns. Rows with a null ID form one conversation, which sorts before all others.
    Texts and conversations are never truncated, and tokens are counted as words. Other columns are ignored. Empty
    input produces no nodes, not even a root.
    """
    return build_trie(build_turn_paths(conversations), block_turns)


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add each node's ``role`` and ``text`` (null for the root), giving conversations with deduplicated prefixes."""
    texts = (
        conversations.selectExpr(*TURN_CONTENT_EXPRS)
        .selectExpr(TURN_ID_EXPR, "role", "text")
        .dropDuplicates(["turn_id"])
    )
    return lookup_join(nodes, materialize(texts), "turn_id", "left")


def compute_end_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per terminal ``node_id``: the digest of its ascending, comma-separated conversation IDs.

    Sorting and serializing the IDs is distributed. Only the hashing, which cannot be parallelized, streams a node's
    chunks through a single task. A null ID is serialized as ``null``.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest_node(
            node_id: str, chunks: Iterator[tuple[str, str]]
        ) -> dict[str, str]:
            hasher = hashlib.sha256(next(chunks)[1].encode())
            for _, ids in chunks:
                hasher.update(f",{ids}".encode())
            return dict(node_id=node_id, ends_sha256=hasher.hexdigest())

        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        digests = (digest_node(*group) for group in groupby(rows, itemgetter(0)))
        while records := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(records)

    numbered = with_row_number(ends, ["node_id", "conv_id"])
    id_list_expr = "array_join(CAST(sort_array(collect_list(struct(conv_id))).conv_id AS ARRAY<STRING>), ',', 'null')"
    chunks = numbered.groupBy("node_id", *named(piece=f"step div {IDS_PER_ROW}")).agg(
        *named(ids=id_list_expr)
    )
    sorted_chunks = chunks.repartition("node_id").sortWithinPartitions(
        "node_id", "piece"
    )
    serialized = limit_arrow_batch_bytes(
        sorted_chunks.selectExpr("CAST(node_id AS STRING)", "ids")
    )
    return with_columns(
        serialized.mapInArrow(digest_partition, "node_id string, ends_sha256 string"),
        node_id=_node_id_expr(["node_id"]),
    )
