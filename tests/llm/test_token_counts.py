from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import EDGE_CASE_DOCS, count_row_values, documents
from tests.support import load
from trapline.llm.queries import word_piece_counts
from trapline.llm.token_counts import (
    WordPieceAutomaton,
    Vocabulary,
    count_tokens,
    read_vocabulary,
    build_wordpiece_vocabulary,
)

VOCABULARY_STRATEGY = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=14)


def count_tokens_greedy(word: str, vocabulary: Vocabulary) -> int:
    num_tokens, candidates = 0, vocabulary.starts
    while word:
        matches = [token for token in candidates if word.startswith(token)]
        if not matches:
            return 1
        num_tokens, candidates, word = (
            num_tokens + 1,
            vocabulary.continuations,
            word.removeprefix(max(matches, key=len)),
        )
    return num_tokens


def build_reference_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    tokens = [
        "[UNK]",
        *sorted(vocabulary.starts),
        *(f"##{token}" for token in sorted(vocabulary.continuations)),
    ]
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(tokens)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.frozensets(st.sampled_from("abc")),
    st.lists(st.text("abc", min_size=1), max_size=20),
)
def test_automaton_counts_match_greedy_tokenization(
    starts, continuations, letters, words
):
    vocabulary = Vocabulary(starts | letters, continuations | letters)
    automaton = WordPieceAutomaton(vocabulary)
    assert [automaton.count(word) for word in words] == [
        count_tokens_greedy(word, vocabulary) for word in words
    ]


def test_failure_transition_emits_multiple_tokens_and_long_word_takes_linear_time():
    automaton = WordPieceAutomaton(
        build_wordpiece_vocabulary(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    )
    assert [
        automaton.count(word) for word in ("abcdz", "abcdx", "abcz", "abcd", "b")
    ] == [4, 1, 1, 1, 1]
    worst_case_automaton = WordPieceAutomaton(
        build_wordpiece_vocabulary(["a", "##a", "##" + "a" * 2_000 + "b"])
    )
    assert worst_case_automaton.count("a" * 500_000) == 500_000


def test_counts_match_tokenizers_library(spark, small_dir):
    vocabulary = read_vocabulary()
    tokenizer = build_reference_tokenizer(vocabulary)

    def expected_counts(rows) -> Counter:
        return Counter(
            (doc_id, len((text or "").split()), len(tokenizer.encode(text or "")))
            for doc_id, text, *_ in rows
        )

    assert count_row_values(
        count_tokens(documents(spark, EDGE_CASE_DOCS), vocabulary)
    ) == expected_counts(EDGE_CASE_DOCS)
    samples = load(small_dir, "documents").to_pylist()
    assert count_row_values(word_piece_counts(spark, small_dir)) == expected_counts(
        map(dict.values, samples)
    )
    assert not count_row_values(count_tokens(documents(spark, []), vocabulary))


def test_reads_wordpiece_vocabulary_from_text_and_json(tmp_path):
    vocabulary = Vocabulary(frozenset(["[UNK]", "un"]), frozenset(["able"]))
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##able\n")
    build_reference_tokenizer(vocabulary._replace(starts={"un"})).save(
        str(tmp_path / "pieces.json")
    )
    assert {read_vocabulary(str(file)) for file in tmp_path.iterdir()} == {vocabulary}
