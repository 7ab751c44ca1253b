import random
import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    count_row_values,
    documents,
    generate_text,
    table,
)
from tests.support import index_by_key, load, records
from trapline.llm.decontamination import (
    MatchSettings,
    _compute_match_signatures,
    _find_matching_windows,
    _build_benchmark_windows,
    find_contamination,
)
from trapline.llm.queries import benchmark_leaks
from trapline.operators import joins

# These questions are synthetic. Every 8-gram of the first one contains a template slot.
QUESTION_TEMPLATE = (
    "{0} bought {4} {6} of apples, and {1} bought {5} {6} of pears. Then {2} gave {4} {6} of apples to {3}. "
    "How many {6} of fruit does {1} have now?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 12, 5, "kg")
PLAIN_ITEM = "die Straße " + generate_text(50, 38)
SHORT_ITEM = "what colour is a ripe quince"
NUMERIC_ITEM = "10 20 30 40 50 60 70 80 90 100 110 120 130 140"

BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PLAIN_ITEM),
    (2, PLAIN_ITEM),
    (7, PLAIN_ITEM),
    (3, SHORT_ITEM),
    (4, NUMERIC_ITEM),
    (5, "is a"),
    (6, None),
    (8, ""),
]


def benchmark(spark, rows):
    return table(spark, dict(item_id="long", text="string"), rows)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_detects_reparameterised_questions_only_with_consistent_substitutions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    units = iter(["kg", "days", "miles", "euros"])
    inconsistent_question = re.sub(
        "UNIT",
        lambda _: next(units),
        QUESTION_TEMPLATE.format("Al", "Bo", "Cy", "Di", 3, 4, "UNIT"),
    )
    cases = {
        ORIGINAL_QUESTION: ([1], False),
        QUESTION_TEMPLATE.format(
            "Émile", "Li", "Émile", "Li", "1,250.5", "seven", "pounds"
        ): ([1], True),
        inconsistent_question: ([], False),
        ORIGINAL_QUESTION.upper(): ([1], False),
        re.sub(r"\W+", "\n", ORIGINAL_QUESTION.title()): ([1], False),
        f"{LONG_TEXT} {PLAIN_ITEM.upper()}": ([2, 7], False),
        " ".join(PLAIN_ITEM.split()[10:23]): ([2, 7], False),
        " ".join(PLAIN_ITEM.split()[10:22]): ([], False),
        f"{SHORT_ITEM}? {NUMERIC_ITEM}": ([3, 4, 5], False),
        " ".join(map(str, range(1, 30))): ([], False),
        "what colour is a ripe": ([5], False),
    }
    rows = [
        (100 + n, f"{generate_text(n + 60)} {passage} {generate_text(n + 80)}")
        for n, passage in enumerate(cases)
    ]
    results = records(
        find_contamination(
            documents(spark, [*rows, *EDGE_CASE_DOCS]),
            benchmark(spark, BENCHMARK_ITEMS),
        ),
        "doc_id",
    )
    case_results = [row for row in results if (row["doc_id"] or 0) >= 100]
    assert [(row["item_ids"], row["reparameterised"]) for row in case_results] == list(
        cases.values()
    )
    assert case_results[1]["matched_tokens"] == len(ORIGINAL_QUESTION.split())
    assert [row["contaminated"] for row in results if row not in case_results] == [
        False
    ] * len(EDGE_CASE_DOCS)


def test_detects_pronouns_substituted_along_with_name(spark):
    # A synthetic question in which every 8-gram contains a pronoun.
    template = "{0} says {1} walks {2} dog {4} km when {2} aunt visits {3}, so how far does {1} walk it in all?"
    item = template.format("Ann", "she", "her", "her", 3)
    rows = [
        (1, template.format("Tom", "he", "his", "him", 5)),
        (2, template.format("Tom", "it", "the", "us", 5)),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(9, item)])
    )
    assert index_by_key(result_df, "doc_id", "matched_tokens", "reparameterised") == {
        1: (len(item.split()), True),
        2: (0, False),
    }


def test_detects_short_cjk_and_arithmetic_items_and_multi_word_substitutions(spark):
    # All of these questions are synthetic.
    chinese = "小明有五个苹果，他给了小红两个，还剩几个？"
    arithmetic = "What is {} + {} * {} - {} / {} equal to?"
    items = [
        ORIGINAL_QUESTION,
        chinese,
        "Who discovered penicillin first?",
        arithmetic.format(12, 7, 3, 4, 2),
    ]
    cases = {
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            "Mr. Smith",
            "Mary Jane",
            "Mr. Smith",
            "twenty-five",
            "twenty-one",
            "kg",
        ): [0],
        QUESTION_TEMPLATE.format("TJ", "AJ", "TJ", "AJ", "two hundred", 9, "lbs"): [0],
        f"今天的题目是{chinese}请回答": [1],
        "who discovered Penicillin first": [2],
        "Fleming discovered penicillin first": [],
        arithmetic.format(5, 81, 6, 10, 4): [3],
        "What is 5 - 81 / 6 + 10 * 4 equal to?": [],
    }
    rows = [
        (n, f"{generate_text(n)} {passage} {generate_text(n + 20)}")
        for n, passage in enumerate(cases)
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, enumerate(items))
    )
    assert index_by_key(result_df, "doc_id", "item_ids") == dict(
        enumerate(cases.values())
    )


def test_reparameterised_matches_agree_with_backreference_regex(spark):
    rng = random.Random(0)
    slot_values = dict(
        a=["Al", "Mary Jane", "TJ", "Dr. Wu"],
        b=["3", "4.5", "forty-two", "ten"],
        c=["kg", "days", "%", "m"],
    )
    templates = [
        " ".join(
            f"{generate_text(9 * n + i, 3)} {{{slot}}}"
            for i, slot in enumerate("abcabc")
        )
        for n in range(12)
    ]

    def fill_template(template: str, is_consistent: bool = True) -> str:
        choices = {slot: rng.sample(values, 2) for slot, values in slot_values.items()}
        return re.sub(
            "{(.)}",
            lambda match: (
                choices[match[1]][0] if is_consistent else choices[match[1]].pop()
            ),
            template,
        )

    def build_regex(template: str) -> str:
        for slot, values in slot_values.items():
            named_group = f"(?P<{slot}>{'|'.join(map(re.escape, values))})"
            template = template.replace(f"{{{slot}}}", named_group, 1).replace(
                f"{{{slot}}}", f"(?P={slot})"
            )
        return f"{template} "

    rows = [
        (
            n,
            f"{generate_text(500 + n)} {fill_template(rng.choice(templates), n % 3 > 0)} {generate_text(n + 700)}",
        )
        for n in range(90)
    ]
    items = [
        (n, template.format(a="Zoe", b="77", c="miles"))
        for n, template in enumerate(templates)
    ]
    expected = {
        n: [
            i
            for i, template in enumerate(templates)
            if re.search(build_regex(template), text)
        ]
        for n, text in rows
    }
    assert (
        index_by_key(
            find_contamination(documents(spark, rows), benchmark(spark, items)),
            "doc_id",
            "item_ids",
        )
        == expected
    )
    assert sum(map(len, expected.values())) == 60


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    rows = [
        (None, PLAIN_ITEM),
        (None, "clean"),
        (1, PLAIN_ITEM),
        (1, PLAIN_ITEM),
        (1, "clean"),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(None, PLAIN_ITEM)])
    )
    assert count_row_values(result_df, "doc_id", "contaminated") == {
        (None, True): 1,
        (None, False): 1,
        (1, True): 2,
        (1, False): 1,
    }


def test_common_phrase_maps_to_one_excerpt_and_is_not_flagged(spark):
    common_prefix = generate_text(1, 12)
    questions = [
        f"{common_prefix} q{'u' * n} {generate_text(100 + n, 30)}" for n in range(20)
    ]
    benchmark_df = benchmark(spark, enumerate(questions))
    rows = [
        (n, f"{generate_text(n + 200, n)} {common_prefix} and nothing more")
        for n in range(50)
    ]
    docs_df = documents(
        spark, [*rows, (50, questions[7]), (51, f"first {questions[7]}")]
    )
    signatures_df = _compute_match_signatures(
        _find_matching_windows(
            docs_df,
            _build_benchmark_windows(benchmark_df, MatchSettings()),
            MatchSettings(),
        )
    )
    assert sorted(count_row_values(signatures_df, "excerpt").values()) == [2, 50]
    actual = index_by_key(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_ids"
    )
    assert actual == {n: [7] if n >= 50 else [] for n in range(52)}


def test_very_long_item_is_matched_in_full(spark):
    result = find_contamination(
        documents(spark, [(1, f"before {LONG_TEXT}")]),
        benchmark(spark, [(2, LONG_TEXT)]),
    ).first()
    assert (result.item_ids, result.matched_tokens) == ([2], len(LONG_TEXT.split()))


def test_empty_inputs_report_no_contamination(spark):
    assert (
        not find_contamination(
            documents(spark, [(1, PLAIN_ITEM)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )
    assert (
        records(
            find_contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        )
        == []
    )


def test_query_matches_brute_force_substring_search(spark, medium_dir):
    def load_normalised_texts(table_name: str, id_col: str) -> dict[int, str]:
        rows = load(medium_dir, table_name).to_pylist()
        return {
            row[id_col]: " ".join(re.findall(r"\w+", row["text"].upper()))
            for row in rows
        }

    items = load_normalised_texts("benchmark", "item_id")
    expected = {
        doc_id: [item_id for item_id in items if items[item_id] in text]
        for doc_id, text in load_normalised_texts("documents", "doc_id").items()
    }
    assert any(expected.values())
    assert (
        index_by_key(benchmark_leaks(spark, medium_dir), "doc_id", "item_ids")
        == expected
    )
