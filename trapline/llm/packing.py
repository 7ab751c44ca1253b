"""Pack tokenised documents into as few fixed-length training sequences as possible, without unnecessary splits."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trapline.llm.corpus import TEXT, limit_arrow_batch_bytes
from trapline.llm.encoding import broadcast_encoder
from trapline.llm.packing_plan import Configuration, build_packing_plan
from trapline.operators.running import with_row_number
from trapline.session import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

PIECE_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        piece=pa.int32(),
        start=pa.int64(),
        length=pa.int64(),
        ids_crc32=pa.int64(),
        ids=pa.list_(pa.int32()),
    )
)


def _split_document(
    doc_id: int | None, token_ids: np.ndarray, sequence_length: int
) -> Iterator[dict]:
    """Split a document into pieces. All but the first fill a whole sequence, so at most one needs bin packing."""
    bounds = [0, *reversed(range(len(token_ids), 0, -sequence_length))]
    for piece_index, (start, stop) in enumerate(pairwise(bounds)):
        piece_ids = token_ids[start:stop]
        yield dict(
            doc_id=doc_id,
            piece=piece_index,
            start=start,
            length=len(piece_ids),
            ids_crc32=zlib.crc32(piece_ids),
            ids=piece_ids,
        )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id`` and split it only if it exceeds ``sequence_length``."""
    encode = broadcast_encoder(documents.sparkSession, tokenizer_path, specials_as_text)
    schema = (
        PIECE_SCHEMA
        if with_ids
        else PIECE_SCHEMA.remove(PIECE_SCHEMA.get_field_index("ids"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                pieces += _split_document(
                    doc_id,
                    np.append(token_ids, eos_token_id).astype("<i4"),
                    sequence_length,
                )
            yield pa.RecordBatch.from_pylist(pieces, schema)

    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", TEXT)
    return limit_arrow_batch_bytes(texts).mapInArrow(
        tokenize_partition, from_arrow_schema(schema)
    )


def _build_slot_ranges(plan: Counter[Configuration]) -> np.ndarray:
    """Convert the plan into ranges of slots, ordered by ascending piece length.

    The three rows of the result hold each range's first row number, first sequence id and offset. Within a range,
    consecutive pieces go to consecutive sequences.
    """
    ranges, first_sequence_id = [], 0
    for configuration, count in sorted(plan.items()):
        offsets = accumulate(configuration, initial=0)
        ranges += [
            (length, first_sequence_id, offset, count)
            for length, offset in zip(configuration, offsets)
        ]
        first_sequence_id += count
    _, sequence_ids, offsets, counts = (
        np.array(sorted(ranges), np.int64).reshape(-1, 4).T
    )
    return np.array([np.cumsum(counts) - counts + 1, sequence_ids, offsets])


def assign_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence. ``pieces`` is scanned three times.

    Only the length histogram is collected to the driver. Pieces get a global row number ordered by length, so a common
    length does not become a hot key, and each row number maps to a slot in the plan. Ties are broken by a hash so that
    adjacent input rows do not end up adjacent in training.
    """
    demand = np.zeros(sequence_length + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        demand[length] = count
    slot_ranges = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_ranges(build_packing_plan(demand))
    )
    columns = pieces.columns

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_numbers = batch["step"].to_numpy()
            first_row, first_sequence_id, offset = slot_ranges.value[
                :, np.searchsorted(slot_ranges.value[0], row_numbers, side="right") - 1
            ]
            assigned = batch.select(columns).append_column(
                "sequence_id", pa.array(first_sequence_id + row_numbers - first_row)
            )
            yield assigned.append_column("offset", pa.array(offset))

    with_tiebreaker = pieces.withColumn("mix", xxhash64("doc_id", "piece", "ids_crc32"))
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return with_row_number(with_tiebreaker, ["length", "mix"]).mapInArrow(
        assign_slots, schema
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
    specials_as_text: bool = False,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids_crc32`` (checksum of its little-endian 32-bit token ids), ``ids`` if ``with_ids`` is set, ``sequence_id`` and
    ``offset`` (contiguous from 0). Only documents longer than a sequence are split, with the short piece first.

    A null or empty text produces only the EOS token. A special token's name inside a text is encoded as that token,
    following the tokenizer; set ``specials_as_text`` for untrusted text. Texts are never truncated. Duplicate rows are
    packed separately, ties in length are broken by a hash, null ids are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must have room for at least one token")
    pieces = tokenize_and_split(
        documents,
        tokenizer_path,
        sequence_length,
        eos_token_id,
        with_ids,
        specials_as_text,
    )
    return assign_sequences(materialize(pieces), sequence_length)


def build_training_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into one row per sequence: ``input_ids``, ``doc_ids`` and ``offsets``.

    Row size is bounded by the sequence length. Null and duplicate ids are preserved, offsets are unique within a
    sequence, other columns are ignored, and empty input gives empty output.
    """
    sorted_parts = expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_parts)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS input_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
