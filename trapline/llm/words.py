"""Vectorized Arrow and NumPy word utilities for operators that process batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of any characters except the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-distributed bits: 2^64 divided by the golden ratio, and a SplitMix64 constant.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the offsets that delimit each text's words. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    words = (
        tokens.values.filter(pc.not_equal(tokens.values, ""))
        if len(empty_indices)
        else tokens.values
    )
    return words, offsets - np.searchsorted(empty_indices, offsets)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = first * GOLDEN + second + GOLDEN
    mixed ^= mixed >> 31
    mixed *= SPLITMIX
    mixed ^= mixed >> 29
    return mixed


def hash_words(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each word. Hashing is vectorized, eight bytes at a time, for words of up to 32 bytes."""
    windows = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=1)
    hashes = lengths.astype(np.uint64)
    pending = slice(None)
    for offset in range(0, 32, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).astype(np.uint8)
        hashes[pending] = combine_hashes(
            hashes[pending], windows[starts[pending] + offset] << excess_bits
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(text[starts[i] : starts[i] + lengths[i]])
    return hashes


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them. Keys must be non-negative.

    Small keys are sorted with their positions packed into the unused bits. Large keys are deduplicated before sorting.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        is_first = np.diff(packed >> index_bits, prepend=-1) != 0
        indices = np.empty(len(keys), np.int64)
        indices[packed & (2**index_bits - 1)] = is_first.cumsum() - 1
        return (packed[is_first] >> index_bits).astype(keys.dtype), indices
    encoded = pc.dictionary_encode(pa.array(keys), memory_pool=pa.system_memory_pool())
    unique_keys = encoded.dictionary.to_numpy()
    order = np.argsort(unique_keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[order] = np.arange(len(unique_keys))
    return unique_keys[order], indices[encoded.indices.to_numpy()]
