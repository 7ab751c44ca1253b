from collections import defaultdict

import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    documents,
    query_duckdb,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key, load, records
from trapline.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_lines
from trapline.llm.queries import texts_without_boilerplate
from trapline.llm.queries_sql import TEXTS_WITHOUT_BOILERPLATE
from trapline.operators import joins


def test_query_matches_reference_sql(spark, medium_dir):
    expected = query_duckdb(
        TEXTS_WITHOUT_BOILERPLATE, documents=load(medium_dir, "documents")
    )
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(texts_without_boilerplate(spark, medium_dir), expected)


def test_query_matches_python_reference(spark, medium_dir):
    rows = records(load(medium_dir, "documents"), "source")
    source_by_text = {}
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in row["text"].split("\n"):
            sites_by_line[line.strip(" \t\r")].add(
                source_by_text.setdefault(row["text"], row["source"])
            )
    boilerplate = {
        line for line in sites_by_line if line and len(sites_by_line[line]) >= 10
    }
    expected_lines = {
        row["doc_id"]: [
            line
            for line in row["text"].split("\n")
            if line.strip(" \t\r") not in boilerplate
        ]
        for row in rows
    }
    actual = index_by_key(
        texts_without_boilerplate(spark, medium_dir), "doc_id", "text"
    )
    assert boilerplate and actual == {
        doc_id: "\n".join(lines) for doc_id, lines in expected_lines.items()
    }


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_removes_only_lines_on_enough_distinct_sites(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected_changes = {
        (10, "Share this\nfirst\n\nShare this\ntwo sites", "a"): (
            "first\n\ntwo sites",
            5,
            2,
        ),
        (11, "two sites\n\n Share this\r", None): ("two sites\n", 3, 1),
        (12, "Share this", ""): ("", 1, 1),
        (12, f"{LONG_TEXT}\n\nshare this\nShare this", "a"): (
            f"{LONG_TEXT}\n\nshare this",
            4,
            1,
        ),
    }
    unchanged_rows = [
        *EDGE_CASE_DOCS,
        *((100 + n, f"{generate_text(100 + n)}\nsite footer", "a") for n in range(30)),
    ]
    unchanged_rows += [
        (200 + n, f"A mirrored article\n{generate_text(200)}", f"mirror {n}")
        for n in range(12)
    ]
    actual = remove_boilerplate_lines(
        documents(spark, [*expected_changes, *unchanged_rows]), min_sites=3
    ).collect()
    expected = [(row[0], *result) for row, result in expected_changes.items()]
    expected += [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text, _ in unchanged_rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_low_precision_sketch_is_corrected_near_threshold(spark):
    lines_df = spark.range(1, 1200).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS number"
    )
    occurrences_df = lines_df.selectExpr(
        "line_hash", "line_hash || '-' || number AS site"
    )
    result_df = find_boilerplate_lines(
        occurrences_df.union(occurrences_df), min_sites=500, sketch_bits=7
    )
    assert sorted(row.line_hash for row in result_df.collect()) == list(
        range(500, 1200)
    )


def test_empty_input_returns_no_rows(spark):
    assert records(remove_boilerplate_lines(documents(spark, []))) == []
