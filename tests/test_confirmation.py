"""Tests for column pruning during strategy confirmation."""

from trapline.config import BETTING_START
from trapline.plans import rescoring
from trapline.sources.store import Store


def test_rescored_runners_are_pruned_to_search_columns(spark, odd_dir, monkeypatch):
    materialized_columns = []
    original_materialize = rescoring.materialize
    monkeypatch.setattr(
        rescoring,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or original_materialize(df),
    )
    rescoring.load_or_publish_system(Store(spark, None, odd_dir), BETTING_START)
    assert "venue" in materialized_columns and not {
        "runner_name",
        "session_id",
        "prediction_time",
        "new_base_prob",
    } & set(materialized_columns)
