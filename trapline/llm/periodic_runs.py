"""Detect and collapse periodic runs: spans of text that consecutively repeat a phrase of any length.

Candidate periods come from string synchronising sets; see Kempa and Kociumaka, "String Synchronizing Sets" (2019).
At scale s, whether a position is in the set depends only on its *context*, the 2s words starting there. A run with a
period in [s, 2s) therefore has a member in its first period, and the next member with the same context is exactly one
period later. Hashes are only used to generate candidates; every run is verified by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trapline.llm.corpus import TEXT, map_texts
from trapline.llm.words import combine_hashes, split_words

# A run needs four periods to be guaranteed to contain two contexts one period apart.
MIN_REPEATS = 4

# Periods below this scale are found by brute force, comparing the text with a shifted copy of itself.
FIRST_SCALE = 8

RUN_FIELDS = ("start", "length", "period")
RESULT_SCHEMA = "found struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"

SENTINEL_HASH = np.iinfo(np.uint64).max


def _find_runs_with_period(word_ids: np.ndarray, period: int) -> np.ndarray:
    """Return the start, length and period of each maximal span with at least ``MIN_REPEATS`` repeats of ``period``."""
    is_match = np.concatenate(
        [[False], word_ids[period:] == word_ids[:-period], [False]]
    )
    starts, ends = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
    runs = np.column_stack(
        [starts, ends + period - starts, np.full_like(starts, period)]
    )
    return runs[runs[:, 1] >= MIN_REPEATS * period]


def _find_short_period_runs(word_ids: np.ndarray) -> np.ndarray:
    """Return the runs with a period below ``FIRST_SCALE``, keeping only the smallest period for each span."""
    runs = np.concatenate(
        [_find_runs_with_period(word_ids, period) for period in range(1, FIRST_SCALE)]
    )
    return runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every window of ``width`` values, using blockwise prefix and suffix minima."""
    blocks = np.pad(
        values, (0, -len(values) % width), constant_values=SENTINEL_HASH
    ).reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_min[: len(values) - width + 1], prefix_min[width - 1 : len(values)]
    )


def build_synchronising_set(
    hashes: np.ndarray, scale: int, shorter_runs: np.ndarray
) -> np.ndarray:
    """Return the positions whose context starts or ends with its minimum-hash window.

    ``hashes`` holds the hash of each window of ``scale`` words. Highly periodic windows are excluded from the minimum
    because they would all tie, adding every position of a run to the set.
    """
    ranks = hashes.copy()
    is_periodic = (MIN_REPEATS * shorter_runs[:, 2] <= scale) & (
        shorter_runs[:, 1] >= scale
    )
    for start, length, _ in shorter_runs[is_periodic]:
        ranks[start : start + length - scale + 1] = SENTINEL_HASH
    min_ranks = _sliding_window_min(ranks, scale + 1)
    return np.flatnonzero(
        (min_ranks == np.minimum(ranks[:-scale], ranks[scale:]))
        & (min_ranks != SENTINEL_HASH)
    )


def _candidate_periods(
    sync_positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> Iterator[tuple[int, int, int]]:
    """Return this scale's candidate periods, each with the first and last position of a chain of matching contexts."""
    by_context = sync_positions[
        np.argsort(context_hashes[sync_positions], kind="stable")
    ]
    earlier, later = by_context[:-1], by_context[1:]
    is_candidate = (context_hashes[earlier] == context_hashes[later]) & (
        (later - earlier) // scale == 1
    )
    positions = earlier[is_candidate]
    periods = (later - earlier)[is_candidate]
    sort_order = np.lexsort([positions, periods])
    positions = positions[sort_order]
    periods = periods[sort_order]
    chain_starts = np.flatnonzero(
        (np.diff(periods, prepend=0) != 0) | (np.diff(positions, prepend=0) > 2 * scale)
    )
    return zip(
        periods[chain_starts],
        positions[chain_starts],
        positions[np.roll(chain_starts, -1) - 1],
    )


def find_runs(word_ids: np.ndarray, max_length: int) -> np.ndarray:
    """Find every run of up to ``max_length`` words, as (start, length, period) rows sorted by start and period.

    Takes linear work at each of O(log n) scales.
    """
    runs = _find_short_period_runs(word_ids)
    hashes = word_ids.astype(np.uint64)
    scale = 1
    while MIN_REPEATS * scale <= max_length:
        context_hashes = combine_hashes(hashes[:-scale], hashes[scale:])
        run_arrays = [runs]
        if scale >= FIRST_SCALE:
            for period, first, last in _candidate_periods(
                build_synchronising_set(hashes, scale, runs), context_hashes, scale
            ):
                # This slice covers the whole run: another period in either direction would have extended the chain.
                start = max(first - period, 0)
                run_arrays.append(
                    _find_runs_with_period(
                        word_ids[start : last + 2 * (scale + period)], period
                    )
                    + [start, 0, 0]
                )
        runs = np.concatenate(run_arrays)
        hashes = context_hashes
        scale = 2 * scale
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _analyse_batch(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    """Find and collapse the runs in a batch, searching it as one sequence with a unique separator between texts."""
    words, offsets = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()
    boundary_indices = np.arange(len(offsets))
    runs = find_runs(
        np.insert(word_ids, offsets[1:], -boundary_indices[1:]),
        np.diff(offsets).max(initial=0),
    )
    starts, lengths, periods = runs[
        runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])
    ].T
    text_indices = np.searchsorted(offsets + boundary_indices, starts, side="right") - 1
    starts = starts - text_indices

    keep_mask = np.ones(len(words), bool)
    for start, length, period in zip(starts, lengths, periods):
        keep_mask[start + period : start + length] = False
    collapsed_words = pa.ListArray.from_arrays(
        np.searchsorted(np.flatnonzero(keep_mask), offsets), words.filter(keep_mask)
    )
    run_structs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], lengths, periods], RUN_FIELDS
    )
    runs_by_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, boundary_indices), run_structs
    )
    columns = dict(
        n_words=np.diff(offsets),
        runs=runs_by_text,
        collapsed=pc.binary_join(collapsed_words, pa.scalar(" ", words.type)),
    )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def find_periodic_runs(
    documents: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = 6
) -> DataFrame:
    """Find the periodic runs in documents (``doc_id``, ``text``) and collapse each to its first period.

    A run is a maximal periodic span of words, reported with its smallest period, that is at least ``min_repeats``
    periods and ``min_words`` long. Overlapping and nested runs are all found. Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (zero-based ``start``, ``length`` and ``period``, in words, sorted by start and
    period), ``strongest`` (the run with the most repeats; the first on a tie) and ``collapsed`` (the words left after
    dropping all but the first period of each run, joined by single spaces). No shuffle is required.

    Words are compared exactly. A null, empty or blank text has no words, no runs and an empty collapsed text, and texts
    are never truncated. Duplicate rows get identical results, null ids are preserved, other columns are ignored, and
    empty input gives empty output.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"runs of fewer than {MIN_REPEATS} periods could be missed")
    texts = documents.selectExpr("doc_id", TEXT)
    results = map_texts(
        texts,
        lambda batch: _analyse_batch(batch, min_repeats, min_words),
        RESULT_SCHEMA,
    )
    max_by_repeats_expr = (
        "IF(run.length * best.period > best.length * run.period, run, best)"
    )
    return results.selectExpr(
        "doc_id",
        "found.n_words",
        "found.runs",
        f"aggregate(found.runs, get(found.runs, 0), (best, run) -> {max_by_repeats_expr}) AS strongest",
        "found.collapsed",
    )
