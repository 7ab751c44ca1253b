"""Split conversations into training windows that fit a token budget."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trapline.functions.expressions import with_columns, named
from trapline.llm.chat_template import TURN_OVERHEAD_TOKENS, escape, render_turn
from trapline.llm.corpus import TEXT, limit_arrow_batch_bytes, map_texts
from trapline.llm.encoding import broadcast_encoder
from trapline.operators.folds import fold_groups
from trapline.operators.joins import choose_join, lookup_join, salted_join
from trapline.operators.running import with_row_number
from trapline.session import materialize

WINDOW_SCHEMA = """conv_id long, total_turns long, first_turn long, new_turns int, repeated_turns int, n_tokens long,
    over_budget boolean, text string, loss_spans array<struct<start: long, stop: long>>"""

TURN_ORDER = ("is_unnumbered", "turn", "role", "text")

Encoder = Callable[[pa.Array], Sequence[Sequence[int]]]


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    A window holds at most ``max_tokens``. Repeated history is limited to ``history_tokens`` and ``history_turns``.
    Conversations longer than ``segment_turns`` are never collected into one row; this does not affect their windows.
    """

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4
    segment_turns: int = 256

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise ValueError(
                "a window needs room for a token, and a segment more turns than are repeated"
            )


def choose_spans(
    token_counts: Sequence[int], first_new: int, room: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield (history start, first new, stop) turn spans by binary search over the prefix sums of the token counts.

    Each span has at least one new turn. That turn takes priority over history, and history over further new turns.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while first_new < len(token_counts):
        history_limit = max(
            0, min(budget.history_tokens, room - token_counts[first_new])
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[first_new] - history_limit),
            first_new - budget.history_turns,
        )
        stop = max(
            first_new + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + room) - 1,
        )
        yield history_start, first_new, stop
        first_new = stop


def _render_window(
    repeated_turns: list[dict], new_turns: list[dict], budget: WindowBudget
) -> dict:
    """Render the turns as one window. Only new assistant turns are loss targets; repeated turns are masked."""
    turns = repeated_turns + new_turns
    parts = [part for turn in turns for part in render_turn(turn["role"], turn["text"])]
    end_offsets = list(accumulate(map(len, parts)))
    body_spans = list(zip(end_offsets[0::3], end_offsets[1::3]))[len(repeated_turns) :]
    n_tokens = sum(turn["tokens"] for turn in turns)
    return dict(
        new_turns=len(new_turns),
        repeated_turns=len(repeated_turns),
        n_tokens=n_tokens,
        over_budget=n_tokens > budget.max_tokens,
        text="".join(parts),
        loss_spans=[
            span
            for span, turn in zip(body_spans, new_turns)
            if turn["role"] == "assistant"
        ],
    )


def _split_segment_into_windows(segment: dict, budget: WindowBudget) -> Iterator[dict]:
    turns, position = segment["turns"], segment["first_turn"]
    system_turns = turns[: segment["has_system"]]
    turns, room = turns[len(system_turns) :], budget.max_tokens - sum(
        turn["tokens"] for turn in system_turns
    )
    token_counts = [turn["tokens"] for turn in turns]
    first_new = max(0, segment["context_turns"] - len(system_turns))
    for history_start, start, stop in list(
        choose_spans(token_counts, first_new, room, budget)
    ) or [(0, 0, 0)]:
        if position == 0:
            window = _render_window([], system_turns + turns[:stop], budget)
        else:
            window = _render_window(
                system_turns + turns[history_start:start], turns[start:stop], budget
            )
        yield dict(
            conv_id=segment["conv_id"],
            total_turns=segment["total_turns"],
            first_turn=position,
            **window,
        )
        position += window["new_turns"]


def _count_turn_tokens(turns: list[dict], encode: Encoder) -> list[int]:
    roles = encode(pa.array([turn["role"] for turn in turns]))
    bodies = encode(pa.array([escape(turn["text"]) for turn in turns]))
    return [
        TURN_OVERHEAD_TOKENS + len(role) + len(body)
        for role, body in zip(roles, bodies)
    ]


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment."""
    sorted_turns = f"array_sort(collect_list(struct({', '.join(TURN_ORDER)})))"
    grouped = turns.groupBy("conversation").agg(
        *named(turns=f"transform({sorted_turns}, t -> struct(t.role, t.text))")
    )
    has_system = "turns[0].role = 'system'"
    return with_columns(
        grouped,
        total_turns="size(turns)",
        first_turn="0L",
        context_turns="0L",
        has_system=has_system,
    )


def window_members(turns: Iterator[dict], budget: WindowBudget) -> Iterator[dict]:
    """Assign a conversation's ordered turns to windows by token count, yielding a row per window and turn ``position``.

    Windows are identified by ``first_turn``. Only the last window can still grow, so it alone is buffered between chunks.
    """
    opening_turn = next(turns)
    system_positions = [0] * opening_turn["is_system"]
    room = budget.max_tokens - opening_turn["tokens"] * len(system_positions)
    token_counts = [] if system_positions else [opening_turn["tokens"]]
    offset = len(system_positions)
    first_new = 0
    for chunk in chain(
        iter(lambda: list(islice(turns, budget.segment_turns)), []), [[]]
    ):
        token_counts += [turn["tokens"] for turn in chunk]
        spans = list(choose_spans(token_counts, first_new, room, budget))
        for history_start, start, stop in spans[:-1] if chunk else spans:
            first_turn = offset + start if offset + start > len(system_positions) else 0
            positions = [
                *system_positions,
                *range(offset + history_start, offset + stop),
            ]
            yield from (
                dict(first_turn=first_turn, position=position) for position in positions
            )
        history_start, start, _ = spans[-1]
        token_counts = token_counts[history_start:]
        offset = offset + history_start
        first_new = start - history_start


def _segment_long_conversations(
    turns: DataFrame, budget: WindowBudget, encode: Encoder
) -> DataFrame:
    """Build one segment per window. Only token counts are processed sequentially; the texts stay distributed."""

    def count_tokens(messages: pa.StructArray) -> list[int]:
        return _count_turn_tokens(messages.to_pylist(), encode)

    numbered = with_row_number(turns, ["conversation", *TURN_ORDER])
    offsets = materialize(
        numbered.groupBy("conversation").agg(*named(first_step="min(step)"))
    )
    indexed = with_columns(
        lookup_join(numbered, offsets, "conversation"), position="step - first_step"
    )
    messages = indexed.selectExpr(
        "conversation",
        "position",
        "role = 'system' AS is_system",
        "struct(role, text) AS text",
    )
    token_counts = map_texts(messages, count_tokens, "tokens long")
    assign = partial(window_members, budget=budget)
    members = materialize(
        fold_groups(
            token_counts,
            ["conversation"],
            ["position"],
            assign,
            "first_turn long, position long",
        )
    )
    join_key = "struct(conversation, position) AS slot"
    window_turns = salted_join(
        members.selectExpr(join_key, "first_turn"),
        indexed.selectExpr(join_key, "*"),
        "slot",
    )
    return window_turns.groupBy("conversation", "total_turns", "first_turn").agg(
        *named(
            turns="transform(array_sort(collect_list(struct(position, role, text))), t -> struct(t.role, t.text))",
            context_turns="count_if(position < first_turn)",
            has_system="any(position = 0 AND role = 'system')",
        )
    )


def _build_segments(
    conversations: DataFrame, budget: WindowBudget, encode: Encoder
) -> DataFrame:
    """Group turns into rows with a bounded ``turns`` array, whose first ``context_turns`` repeat earlier segments."""
    turns = conversations.selectExpr(
        "struct(CAST(conv_id AS BIGINT) AS conv_id) AS conversation",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        TEXT,
    )
    turn_counts = turns.groupBy("conversation").agg(*named(total_turns="count(*)"))
    long_conversations = materialize(
        turn_counts.where(col("total_turns") > budget.segment_turns)
    )
    if long_conversations.isEmpty():
        return _segment_short_conversations(turns)
    join = choose_join(long_conversations)
    segments = _segment_long_conversations(
        join(turns, long_conversations, "conversation"), budget, encode
    )
    return segments.unionByName(
        _segment_short_conversations(
            join(turns, long_conversations, "conversation", "left_anti")
        )
    )


def format_chats(
    conversations: DataFrame,
    tokenizer_path: str | None = None,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as windows of whole turns within a token budget.

    Every window repeats the leading system turn, if any, and as much recent history as the budget allows. Each turn
    is new in exactly one window, and assistant text is a loss target only in that window. Returns one row per window:
    ``conv_id``, the conversation's ``total_turns``, ``first_turn`` (zero-based index of the first new turn),
    ``new_turns``, the ``repeated_turns`` preceding them, ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans``
    (code point ranges in ``text``).

    Nothing is dropped or truncated: an oversized turn gets its own window, flagged ``over_budget``. A null role or
    text is treated as empty. Null turn numbers sort last, and ties are broken by role, then text. Duplicate rows are
    kept as separate turns. Null ids form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    encode = broadcast_encoder(
        conversations.sparkSession, tokenizer_path, specials_as_text=True
    )
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = batch.to_pylist()
            turns = [turn for segment in segments for turn in segment["turns"]]
            for turn, n_tokens in zip(turns, _count_turn_tokens(turns, encode)):
                turn["tokens"] = n_tokens
            windows = [
                window
                for segment in segments
                for window in _split_segment_into_windows(segment, budget)
            ]
            yield pa.RecordBatch.from_pylist(windows, schema)

    segments = with_columns(
        _build_segments(conversations, budget, encode), conv_id="conversation.conv_id"
    )
    return limit_arrow_batch_bytes(segments.drop("conversation")).mapInArrow(
        build_windows, WINDOW_SCHEMA
    )
