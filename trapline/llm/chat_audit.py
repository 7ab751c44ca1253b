"""Compute conversation digests from formatted windows to verify that no turn was lost, duplicated or injected."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trapline.llm.chat_template import parse_turns, unescape
from trapline.llm.corpus import limit_arrow_batch_bytes

DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_windows long"""

DIGESTS_PER_BATCH = 10_000


def _digest(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict(n_turns=0, loss_chars=0, formatted_chars=0, n_windows=0)
    for window in windows:
        new_turns = parse_turns(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["stop"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(new_turns)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    return dict(
        totals,
        conv_id=conv_id,
        turns_sha256=turns_hash.hexdigest(),
        loss_sha256=loss_hash.hexdigest(),
    )


def _group_by_conversation(
    rows: Iterable[dict],
) -> Iterator[tuple[int | None, Iterator[dict]]]:
    return groupby(rows, itemgetter("conv_id"))


def _digest_within_batches(windows: DataFrame) -> DataFrame:
    """Reduce each conversation that is complete and contiguous in a batch to a ``digest``; pass other windows through."""
    schema = StructType(
        [*windows.schema, *StructType.fromDDL(f"digest struct<{DIGEST_SCHEMA}>")]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, group in _group_by_conversation(batch.to_pylist()):
                conv_windows = sorted(group, key=itemgetter("first_turn"))
                is_complete = (
                    sum(window["new_turns"] for window in conv_windows)
                    == conv_windows[0]["total_turns"]
                )
                rows += (
                    [dict(conv_id=conv_id, digest=_digest(conv_id, conv_windows))]
                    if is_complete
                    else conv_windows
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return limit_arrow_batch_bytes(windows).mapInArrow(combine, schema)


def _finalize_digests(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield precomputed digests and compute the rest from the remaining windows, which must be sorted."""
    for conv_id, conv_rows in _group_by_conversation(rows):
        for has_digest, group in groupby(
            conv_rows, lambda row: row["digest"] is not None
        ):
            yield from (
                map(itemgetter("digest"), group)
                if has_digest
                else [_digest(conv_id, group)]
            )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Return one digest row per conversation, computed only from window texts and loss masks, in any input order.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and ``loss_sha256`` covers all text
    in the loss spans. A conversation whose windows are contiguous in one batch, as most are after formatting, is
    hashed map-side. Only the remaining texts are shuffled: partial SHA-256 hashes cannot be merged, so each such
    conversation is streamed in order through one task and never collected in memory.

    Expects each window from :func:`format_chats` exactly once, so there are no null, tied or duplicate windows. Null
    ids form one conversation, empty and long texts are hashed in full, other columns are ignored, and empty input
    gives empty output.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests = _finalize_digests(
            row for batch in batches for row in batch.to_pylist()
        )
        while chunk := list(islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    projected = windows.select(
        "conv_id",
        "total_turns",
        "first_turn",
        "new_turns",
        "repeated_turns",
        "text",
        "loss_spans",
    )
    preaggregated = _digest_within_batches(projected).repartition("conv_id")
    return preaggregated.sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        finalize_partition, DIGEST_SCHEMA
    )
