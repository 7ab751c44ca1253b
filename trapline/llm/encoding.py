"""Batch-encode texts into token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_BPE_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a whitespace character in UTF-8.
SPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# Delimiter for encoding many words in one call. No word can contain it, since it would be split at the space.
WORD_SEPARATOR = "<next word>"

# Rank-based merging is slow on very long words, so texts with a longer word fall back to the ``tokenizers`` library.
LONG_WORD_BYTES = 2_000


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as merge ranks, or None unless it is a plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or model.get("dropout")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if [model["vocab"].get(token) for token in merged_tokens] != list(
        range(256, 256 + len(merged_tokens))
    ):
        return None
    # Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at 256.
    codepoint_to_byte = {
        byte: byte
        for byte in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
    }
    codepoint_to_byte |= dict(
        enumerate([byte for byte in range(256) if byte not in codepoint_to_byte], 256)
    )
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space followed by a visible character, a boundary that no byte-level token can cross.

    Returns the words as a zero-copy view of the texts, and the index of each text's first word plus the end index.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[
        spaces[~np.isin(np.arange(256), SPACE_LEAD_BYTES)[content[spaces + 1]]]
    ] = True
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data
    ), np.searchsorted(word_offsets, text_offsets)


class TextEncoder:
    """Batch encoder that produces the same ids as ``tokenizers`` for a definition, without adding special tokens.

    Special token strings in a text are encoded as special tokens, or as ordinary text if ``specials_as_text`` is set.
    For byte-level BPE, each distinct word in a batch is encoded only once, which is several times faster.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        self._definition = definition
        self._tokenizer = None
        self._merger = None
        config = json.loads(definition)
        self._specials_as_text = specials_as_text
        self._specials = (
            []
            if specials_as_text
            else [token["content"] for token in config.get("added_tokens") or []]
        )
        if ranks := _extract_merge_ranks(config):
            self._separator = len(ranks)
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={WORD_SEPARATOR: len(ranks)},
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Texts must not be null."""
        if not self._merger or not len(texts):
            return [self._encode_whole(text) for text in texts.to_pylist()]
        words, first_word_indices = _split_words(texts)
        words = words.dictionary_encode()
        is_long = pc.greater(pc.binary_length(words.dictionary), LONG_WORD_BYTES)
        word_ids = self._encode_words(pc.if_else(is_long, "", words.dictionary)).take(
            words.indices
        )
        ids = np.split(
            word_ids.values.to_numpy(),
            word_ids.offsets.to_numpy()[first_word_indices[1:-1]],
        )
        long_word_indices = (
            pc.indices_nonzero(is_long.take(words.indices)).to_numpy().astype(np.int64)
        )
        fallback_indices = set(
            np.searchsorted(first_word_indices, long_word_indices, side="right") - 1
        )
        if self._specials:
            has_special = pc.match_substring_regex(
                texts, "|".join(map(re.escape, self._specials))
            )
            fallback_indices.update(pc.indices_nonzero(has_special).to_pylist())
        for index in fallback_indices:
            ids[index] = self._encode_whole(texts[index].as_py())
        return ids

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        joined = WORD_SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        separators = np.flatnonzero(ids == self._separator)
        return pa.LargeListArray.from_arrays(
            separators - np.arange(len(separators)), np.delete(ids, separators)
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        if not self._tokenizer:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = self._specials_as_text
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None, specials_as_text: bool = False
) -> Callable[[pa.Array], list[np.ndarray]]:
    """Broadcast a ``tokenizers`` file from the driver and return a :meth:`TextEncoder.encode` wrapper for use in tasks.

    Python workers reuse broadcast values across tasks, so the encoder is cached there and built once per worker.
    """
    broadcast = spark.sparkContext.broadcast(
        {
            "definition": resolve_tokenizer_path(path, DEFAULT_BPE_FILE).read_text(
                "utf-8"
            )
        }
    )

    def encode(texts: pa.Array) -> list[np.ndarray]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                broadcast.value["definition"], specials_as_text
            )
        return broadcast.value["encoder"].encode(texts)

    return encode
