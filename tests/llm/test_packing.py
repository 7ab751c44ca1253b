import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import load, records
from trapline.llm.encoding import DEFAULT_BPE_FILE, TextEncoder, resolve_tokenizer_path
from trapline.llm.packing import pack_documents, build_training_sequences
from trapline.llm.packing_plan import solve_fractional_plan, build_packing_plan
from trapline.llm.queries import packed_pieces


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path(None, DEFAULT_BPE_FILE).read_text())


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n\t  \x85'sdé1,。🐕") | st.text(), max_size=8))
@example(
    [
        "",
        "<next",
        "word>",
        "a <next word> b",
        "x " + "é" * 3000,
        " " * 5000,
        "<|endoftext|>",
        "",
    ]
)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert [ids.tolist() for ids in encoder.encode(sliced)] == [
        token_ids(text) for text in texts
    ]


def test_other_tokenizer_types_are_used_unmodified():
    path = resolve_tokenizer_path(None, "word_bpe_49k.json")
    [ids] = TextEncoder(path.read_text()).encode(pa.array(["Two  Words"]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path))
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )


def count_planned_sequences(lengths, capacity: int) -> int:
    plan = build_packing_plan(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    assert all(
        sum(configuration) <= capacity and count > 0
        for configuration, count in plan.items()
    )
    assert Counter(
        length for configuration in plan.elements() for length in configuration
    ) == Counter(lengths)
    return plan.total()


def test_special_tokens_are_parsed_unless_specials_as_text_is_set(encoder):
    text = pa.array(["a <|endoftext|> b"])
    tokenizer_json = resolve_tokenizer_path(None, DEFAULT_BPE_FILE).read_text()
    assert encoder.encode(text)[0].tolist() == [64, 220, 50256, 275]
    assert (
        50256 not in TextEncoder(tokenizer_json, specials_as_text=True).encode(text)[0]
    )


def test_small_plans_match_brute_force_optimum():
    def find_min_bins(lengths: list[int], bin_loads: tuple[int, ...] = ()) -> int:
        if not lengths:
            return len(bin_loads)
        feasible_bins = [
            i for i, used in enumerate((*bin_loads, 0)) if used + lengths[0] <= 20
        ]
        next_states = {
            (*bin_loads[:i], (*bin_loads, 0)[i] + lengths[0], *bin_loads[i + 1 :])
            for i in feasible_bins
        }
        return min(find_min_bins(lengths[1:], state) for state in next_states)

    for lengths in np.random.default_rng(0).integers(3, 14, (30, 9)).tolist():
        assert count_planned_sequences(lengths, 20) == find_min_bins(
            sorted(lengths, reverse=True)
        )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_plan_contains_each_piece_exactly_once(lengths):
    assert count_planned_sequences(lengths, 12) <= len(lengths)


def test_linear_program_finds_optimum_where_best_fit_needs_20_percent_more():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert sum(
        solve_fractional_plan(np.bincount(lengths, minlength=101), 0.2).values()
    ) == pytest.approx(900, rel=0.01)
    assert count_planned_sequences(lengths, 100) <= 903


def test_smooth_length_histogram_packs_with_minimal_padding():
    lengths = np.random.default_rng(0).geometric(0.012, 50_000) % 256 + 1
    assert (
        count_planned_sequences(lengths.tolist(), 256) <= 1.0005 * lengths.sum() / 256
    )


def assert_packed(pieces: list[dict], rows, token_ids, capacity: int) -> int:
    """Assert that the pieces match the input rows and are packed contiguously, then return the sequence count."""
    expected, sequences = Counter(), defaultdict(list)
    for doc_id, text, *_ in rows:
        ids, start = [*token_ids(text), 2], 0
        for piece, stop in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected[doc_id, piece, start, stop - start, checksum] += 1
            start = stop
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"]
            == sum(sequences[piece["sequence_id"]])
            <= capacity - piece["length"]
        )
        sequences[piece["sequence_id"]].append(piece["length"])
    return len(sequences)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, small_dir, token_ids
):
    rows = [
        (row["doc_id"], row["text"]) for row in load(small_dir, "documents").to_pylist()
    ]
    pieces = records(packed_pieces(spark, small_dir))
    assert (
        assert_packed(pieces, rows, token_ids, 1024)
        <= math.ceil(sum(p["length"] for p in pieces) / 1024) + 2
    )


def test_edge_case_documents_round_trip_through_sequences(spark, token_ids):
    boundary_rows = [(20 + n, " a" * n) for n in (62, 63, 64, 127)]
    rows = [
        *EDGE_CASE_DOCS,
        *boundary_rows,
        *((200 + n, generate_text(n % 5, 9)) for n in range(40)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), sequence_length=64, with_ids=True
    )
    pieces = records(packed_df)
    assert_packed(pieces, rows, token_ids, 64)
    sequences = {
        row["sequence_id"]: row["input_ids"]
        for row in records(build_training_sequences(packed_df))
    }
    for piece in pieces:
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        assert zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == piece["ids_crc32"]


def test_empty_input_returns_no_sequences(spark):
    assert records(pack_documents(documents(spark, []))) == []
