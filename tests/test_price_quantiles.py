"""Tests for partitioning in the price quantiles job."""

import math
import re

from tests.support import load
from trapline.plans.monitoring import approx_price_quantiles


def test_deduplication_uses_bounded_partition_size(spark, odd_dir, monkeypatch, capsys):
    monkeypatch.setattr("trapline.operators.rows.ROWS_IN_MEMORY", 50)
    approx_price_quantiles(spark, odd_dir).explain()
    num_partitions = max(
        math.ceil(load(odd_dir, "market_books").num_rows / 50),
        spark.sparkContext.defaultParallelism,
    )
    assert re.findall(
        r"hashpartitioning\(snapshot_id#\w+, (\d+)\)", capsys.readouterr().out
    ) == [str(num_partitions)]
