"""Tests for partitioning in the deep segment search."""

from tests.support import assert_same_rows, run_sql
from trapline.operators import deep_search
from trapline.plans.search import deep_segment_search
from trapline.plans.search_sql import DEEP_SEGMENT_SEARCH


def test_only_highest_cardinality_variables_fan_out_shuffled_cells(
    spark, odd_dir, monkeypatch
):
    join_keys = []
    original_lookup_join = deep_search.lookup_join
    monkeypatch.setattr(
        deep_search,
        "lookup_join",
        lambda *args: join_keys.append(args[2]) or original_lookup_join(*args),
    )
    monkeypatch.setattr(deep_search, "CELLS_PER_PART", 300)
    assert_same_rows(
        deep_segment_search(spark, odd_dir), run_sql(odd_dir, DEEP_SEGMENT_SEARCH)
    )
    assert join_keys.count("_segment") == 3
