"""Linear-time greedy WordPiece token counting, without materializing the tokens.

See Song et al., "Fast WordPiece Tokenization" (2021); the paper's failure pop lists are stored here as counts.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from trapline.llm.corpus import TEXT, limit_arrow_batch_bytes
from trapline.llm.encoding import resolve_tokenizer_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Vocabulary prefixes for word-initial pieces and continuation pieces.
START_MARK, CONTINUATION_MARK = "▁", "##"

# The root states of the two tries, and the state for a word that cannot be tokenized.
START, CONTINUE, STUCK = 0, 1, -1

# Each task keeps an LRU cache of token counts for short words. Long ones rarely repeat and would exhaust its memory.
REMEMBERED_RUNS, SHORT_RUN_CHARS = 2**17, 64


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their prefixes stripped."""

    starts: frozenset[str]
    continuations: frozenset[str]


def _split_by_prefix(
    pieces: Iterable[str], prefix: str
) -> tuple[frozenset[str], frozenset[str]]:
    pieces = set(pieces) - {"", prefix}
    prefixed = {piece for piece in pieces if piece.startswith(prefix)}
    return frozenset(piece.removeprefix(prefix) for piece in prefixed), frozenset(
        pieces - prefixed
    )


def build_wordpiece_vocabulary(pieces: Iterable[str]) -> Vocabulary:
    """Build a vocabulary from pieces in WordPiece notation, where ``##`` marks a continuation."""
    continuations, starts = _split_by_prefix(pieces, CONTINUATION_MARK)
    return Vocabulary(starts, continuations)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece ``.model``, a ``tokenizers`` WordPiece ``.json``, or a file with one piece per line.

    SentencePiece can start a word with any single character, so those are added to its word-initial pieces.
    """
    file = resolve_tokenizer_path(path, SENTENCEPIECE_MODEL_FILE)
    if file.suffix == ".model":
        model = SentencePieceProcessor(model_file=str(file))
        ids = [
            n
            for n in range(len(model))
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
        ]
        starts, continuations = _split_by_prefix(model.id_to_piece(ids), START_MARK)
        return Vocabulary(
            starts | {piece for piece in continuations if len(piece) == 1},
            continuations,
        )
    text = file.read_text(encoding="utf-8")
    if file.suffix != ".json":
        return build_wordpiece_vocabulary(text.split("\n"))
    model = json.loads(text)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_MARK:
        raise ValueError(f"{file} is not a word-piece vocabulary")
    return build_wordpiece_vocabulary(model["vocab"])


class WordPieceAutomaton:
    """A vocabulary trie with failure links.

    When a state has no matching transition, greedy matching would emit ``pops[state]`` pieces from the start of the
    consumed input and continue from ``failure[state]`` with the remainder, so no character is read twice.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_states = {
            self._insert(START, piece) for piece in sorted(vocabulary.starts)
        }
        terminal_states |= {
            self._insert(CONTINUE, piece) for piece in sorted(vocabulary.continuations)
        }
        self.failure, self.pops = [STUCK] * len(self.children), [0] * len(self.children)
        queue = deque([START, CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, state in self.children[parent].items():
                fallback = (
                    (CONTINUE, 1)
                    if state in terminal_states
                    else self._recovery(parent, character)
                )
                self.failure[state], self.pops[state] = fallback
                queue.append(state)

    def _insert(self, state: int, piece: str) -> int:
        for character in piece:
            state = self.children[state].setdefault(character, len(self.children))
            if state == len(self.children):
                self.children.append({})
        return state

    def _recovery(self, parent: int, character: str) -> tuple[int, int]:
        """Return the failure link and pop count of a non-terminal state.

        Follows the parent's failure links until a state has a transition for ``character``.
        """
        state = self.failure[parent]
        num_pops = self.pops[parent]
        while state != STUCK and character not in self.children[state]:
            state, num_pops = self.failure[state], num_pops + self.pops[state]
        return (
            (STUCK, 0)
            if state == STUCK
            else (self.children[state][character], num_pops)
        )

    def count(self, word: str) -> int:
        """Count a word's pieces, longest match first. A word that cannot be tokenized is one unknown token."""
        children = self.children
        failure = self.failure
        pops = self.pops
        state, num_pieces = START, 0
        for character in word:
            while character not in children[state]:
                state, num_pieces = failure[state], num_pieces + pops[state]
                if state == STUCK:
                    return 1
            state = children[state][character]
        while state > CONTINUE:
            state, num_pieces = failure[state], num_pieces + pops[state]
        return 1 if state == STUCK else num_pieces


def _split_on_punctuation(word: str) -> list[str]:
    """Split a whitespace-delimited word so that each punctuation mark becomes a separate word."""
    if word.isalnum():
        return [word]
    padded = (
        f" {c} " if c in punctuation or unicodedata.category(c)[0] == "P" else c
        for c in word
    )
    return "".join(padded).split()


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the WordPiece tokens in documents (``doc_id``, ``text``), in one pass and without a shuffle.

    Texts are split on whitespace and around each punctuation mark, with no other normalization. Returns one row
    per input row: ``doc_id``, ``n_words`` (whitespace-delimited words) and ``n_tokens``.

    A word that cannot be tokenized counts as one token. Null, empty and blank texts have zero tokens. There is no
    length limit on texts or words, and longest-match has no ties. Duplicate rows are each counted, null ids are
    passed through, other columns are ignored, and empty input gives empty output.
    """
    broadcast_automaton = documents.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(WordPieceAutomaton(vocabulary))
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_pieces = cloudpickle.loads(broadcast_automaton.value).count

        def count_word_tokens(word: str) -> int:
            return sum(map(count_pieces, _split_on_punctuation(word)))

        cached_count = lru_cache(REMEMBERED_RUNS)(count_word_tokens)
        for batch in batches:
            word_counts, token_counts = [], []
            for words in map(str.split, batch["text"].to_pylist()):
                word_counts.append(len(words))
                token_counts.append(
                    sum(
                        (
                            cached_count(w)
                            if len(w) <= SHORT_RUN_CHARS
                            else count_word_tokens(w)
                        )
                        for w in words
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": word_counts,
                    "n_tokens": token_counts,
                }
            )

    texts = documents.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", TEXT)
    return limit_arrow_batch_bytes(texts).mapInArrow(
        count_batch_tokens, "doc_id long, n_words long, n_tokens long"
    )
