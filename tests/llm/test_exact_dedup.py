from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    count_row_values,
    documents,
    query_duckdb,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key, load
from trapline.llm import exact_dedup
from trapline.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from trapline.llm.queries import exact_duplicates
from trapline.llm.queries_sql import EXACT_DUPLICATES
from trapline.operators import joins

CASE_VARIANTS = [
    (10, "Straße É"),
    (11, "STRAßE É"),
    (12, "straße é"),
    (13, "STRASSE É"),
    (14, "Straße É "),
]
ROWS = [
    *(row for row in EDGE_CASE_DOCS if row[0] is not None),
    *CASE_VARIANTS,
    (20, LONG_TEXT.upper()),
    (21, f"{LONG_TEXT}."),
    *((100 + n, "The Same" if n % 3 else generate_text(n % 30)) for n in range(300)),
]


def test_query_matches_reference_sql(spark, medium_dir):
    expected = query_duckdb(EXACT_DUPLICATES, documents=load(medium_dir, "documents"))
    assert_same_rows(exact_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["awkward", "empty"])
def test_salted_aggregation_matches_unsalted_result(spark, monkeypatch, rows):
    monkeypatch.setattr(exact_dedup, "COPIES_PER_SALT", 4)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    docs_df = documents(spark, rows)
    expected = query_duckdb(
        EXACT_DUPLICATES, documents=docs_df.select("doc_id", "text").toArrow()
    )
    assert_same_rows(exact_duplicate_groups(docs_df), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST", "unhex(left(sha2(content, 256), 1))")
    monkeypatch.setattr(exact_dedup, "COPIES_PER_SALT", 15)
    docs_df = documents(spark, ROWS)
    expected = query_duckdb(
        EXACT_DUPLICATES, documents=docs_df.select("doc_id", "text").toArrow()
    )
    assert_same_rows(
        exact_duplicate_groups(docs_df).drop("text_sha256"),
        expected.drop_columns("text_sha256"),
    )


def test_unique_texts_skip_full_text_comparison(spark, monkeypatch):
    compared_dfs = []
    original_classes = exact_dedup._classes
    monkeypatch.setattr(
        exact_dedup,
        "_classes",
        lambda texts, keys: compared_dfs.append(texts) or original_classes(texts, keys),
    )
    rows = [(n, generate_text(n % 950)) for n in range(1000)]
    actual = index_by_key(
        exact_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert actual == {
        n: (950 + n % 950, 2) if n % 950 < 50 else (n, 1) for n in range(1000)
    }
    assert 100 <= compared_dfs[0].count() < 130


def test_null_id_is_kept_only_when_group_has_no_other_id(spark):
    groups_df = exact_duplicate_groups(
        documents(spark, [(None, "a"), (-5, "A"), (None, "b")])
    )
    assert set(count_row_values(groups_df, "doc_id", "keep_id", "kept")) == {
        (None, -5, False),
        (-5, -5, True),
        (None, None, True),
    }


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_keeps_one_row_per_group_with_all_columns(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(
        spark,
        [
            (1, "x", "a"),
            (2, "X", "z"),
            (2, "X", "b"),
            (3, "tie", "a"),
            (3, "TIE", "a"),
            (1, None),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = count_row_values(
        deduplicated_df.selectExpr(
            "doc_id", "lower(text) AS text", "source", "`a.b`", "kept"
        )
    )
    assert actual == {
        (*row, "a.b", "kept"): 1
        for row in [(2, "x", "b"), (3, "tie", "a"), (1, None, None)]
    }


def test_query_matches_python_reference(spark, medium_dir):
    ids_by_text = defaultdict(list)
    for row in load(medium_dir, "documents").to_pylist():
        ids_by_text[row["text"].encode().lower()].append(row["doc_id"])
    expected = {
        doc_id: (max(ids), len(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    }
    assert (
        index_by_key(
            exact_duplicates(spark, medium_dir),
            "doc_id",
            "keep_id",
            "group_size",
            "text_sha256",
        )
        == expected
    )
