"""Tests for partitioning in the feature backfill."""

import math
import re

from tests.support import assert_same_rows, load, run_sql, get_reference_sql
from trapline.plans import features


def test_windows_share_one_shuffle_with_bounded_partition_size(
    spark, odd_dir, monkeypatch, capsys
):
    job = features.backfill_prediction_features
    original_replace = features.replace
    monkeypatch.setattr("trapline.operators.rows.ROWS_IN_MEMORY", 30)
    monkeypatch.setattr(
        features,
        "replace",
        lambda table, df: df.explain() or original_replace(table, df),
    )
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, get_reference_sql(job)))
    num_partitions = max(
        math.ceil(load(odd_dir, "predictions").num_rows / 30),
        spark.sparkContext.defaultParallelism,
    )
    assert re.findall(
        r"hashpartitioning\(market_id#\w+, (\d+)\)", capsys.readouterr().out
    ) == [str(num_partitions)]
