"""Test periodic run detection against a brute-force search over all periods and positions. All texts are synthetic."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import load, records
from trapline.llm import periodic_runs
from trapline.llm.periodic_runs import (
    find_periodic_runs,
    find_runs,
    build_synchronising_set,
)
from trapline.llm.queries import texts_without_loops


def find_runs_brute_force(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = (word_ids[period:] == word_ids[:-period]).tobytes()
        min_match = b"\1" * (max(min_words, min_repeats * period) - period)
        for match in re.finditer(b"\1+", match_mask) if min_match in match_mask else ():
            if len(match[0]) >= len(min_match):
                period_by_span.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((start, length, period) for (start, length), period in period_by_span.items()),
        key=lambda r: (r[0], r[2]),
    )


def compute_expected_result(text: str | None, **limits) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [
        dict(zip(periodic_runs.RUN_FIELDS, run))
        for run in find_runs_brute_force(words, **limits)
    ]
    dropped_positions = {
        run["start"] + offset
        for run in runs
        for offset in range(run["period"], run["length"])
    }
    return dict(
        n_words=len(words),
        runs=runs,
        strongest=max(
            runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
        ),
        collapsed=" ".join(
            word
            for position, word in enumerate(words)
            if position not in dropped_positions
        ),
    )


def nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate randomly truncated nested repeats of a few words, so runs overlap, nest or fall just short."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 5))
    phrase = [
        word
        for _ in range(rng.randint(1, 2))
        for word in nested_repeats(rng, rng.randrange(depth))
    ]
    return (phrase * 6)[
        : rng.randint(3 * len(phrase), 5 * len(phrase))
    ] + nested_repeats(rng, 0)


@settings(max_examples=400, deadline=None, database=None)
@given(st.integers(0, 2**32))
def test_finds_all_runs_in_nested_repeats(seed):
    words = nested_repeats(random.Random(seed), 4)
    assert [
        *map(tuple, find_runs(np.array(words), len(words)))
    ] == find_runs_brute_force(words, min_words=0)


@pytest.mark.parametrize("period", [1, 7, 8, 15, 16, 31, 32, 33, 127, 128, 1000])
def test_run_requires_four_full_periods(period):
    for phrase in (list(range(period)), [0] * (period - 1) + [1]):
        assert [0, 4 * period, period] in find_runs(
            np.array(phrase * 4), 4 * period
        ).tolist()
        assert (
            period not in find_runs(np.array((phrase * 4)[:-1]), 4 * period - 1)[:, 2]
        )


def test_synchronising_set_is_sparse_and_excludes_highly_periodic_regions():
    hashes = np.random.default_rng(0).integers(0, 2**63, 10_000, np.uint64)
    no_runs = np.empty((0, 3), int)
    positions = build_synchronising_set(hashes, 32, no_runs)
    assert len(positions) < 2.5 * len(hashes) / 32 and np.diff(positions).max() <= 32
    assert (
        len(
            build_synchronising_set(
                np.full(100, 7, np.uint64), 32, np.array([[0, 131, 1]])
            )
        )
        == 0
    )


@pytest.mark.parametrize("limits", [{}, dict(min_repeats=5, min_words=9)])
def test_returns_runs_and_collapsed_text_for_every_row(spark, limits):
    repetitive_texts = [
        "a a a a a",
        " a a\ta\na\va\fa\r",
        "a a a",
        "a a a",
        "A a A a a a",
        "x " + "é b " * 4,
        "a a " * 6,
    ]
    repetitive_texts += [
        "a " * 8 + "b c " * 8,
        f"{generate_text(3, 700)} " * 5,
        ("ho " * 7 + "hum ") * 4,
    ]
    rows = [
        *((doc_id, text) for doc_id, text, _ in EDGE_CASE_DOCS),
        *enumerate(repetitive_texts, 100),
    ]
    actual = records(find_periodic_runs(documents(spark, rows).coalesce(1), **limits))
    expected = [
        {"doc_id": doc_id, **compute_expected_result(text, **limits)}
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_query_matches_brute_force_on_sample_documents(spark, medium_dir):
    docs = load(medium_dir, "documents").sort_by("doc_id").to_pylist()
    expected = [
        {"doc_id": row["doc_id"], **compute_expected_result(row["text"])}
        for row in docs
    ]
    assert records(texts_without_loops(spark, medium_dir), "doc_id") == expected
    assert any(row["runs"] for row in expected)


def test_empty_input_returns_no_rows_and_low_min_repeats_raises(spark):
    assert find_periodic_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="could be missed"):
        find_periodic_runs(documents(spark, []), min_repeats=3)
