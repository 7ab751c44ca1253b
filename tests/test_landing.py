"""Tests for parsing raw lines from the landing zone."""

import json

from tests.support import index_by_key, records
from trapline.functions.expressions import create_literal_df
from trapline.sources import landing
from trapline.sources.schemas import MARKET_BOOKS


def test_unique_records_bypass_deduplication(spark, monkeypatch):
    split_dfs, original_sifted = [], landing.sifted
    monkeypatch.setattr(
        landing,
        "sifted",
        lambda *args: split_dfs.extend(original_sifted(*args)) or split_dfs,
    )
    ids = [*range(300), 7, 7, 8]
    lines = [
        json.dumps(
            dict(snapshot_id=n, market_id="1.10", snapshot_ts="2025-11-27T19:00:00")
        )
        for n in ids
    ]
    # The last two lines are intentionally malformed.
    lines = create_literal_df(
        spark, [[line] for line in (*lines, "{", "{")], dict(value="string")
    )
    parsed = landing.parse_lines(lines, MARKET_BOOKS)
    assert index_by_key(parsed.rows, "snapshot_id", "copies") == dict.fromkeys(
        range(300), 1
    ) | {7: 3, 8: 2}
    assert records(parsed.bad_lines) == [dict(line="{", reason="NOT_PARSED")]
    assert 5 <= split_dfs[0].count() < 10
