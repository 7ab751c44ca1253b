"""Tests for many concurrent streaming timers."""

from trapline.streaming import timers


def test_timers_share_state_rows_and_fire_once_for_first_request(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(timers, "TIMER_GROUPS", 3, raising=False)
    # Each of 100 markets requests a timer twice; the second request has an earlier due time and must be ignored.
    due_expr = "timestamp_seconds(IF(id < 100, 1000 + id, 500)) AS due"
    requests_df = spark.range(200).selectExpr(
        "'1.' || (id % 100) AS market_id", due_expr, "array(id) AS priority"
    )
    input_dir = str(tmp_path / "feed")
    checkpoint_dir = str(tmp_path / "checkpoint")
    fired_timers = []
    requests_df.write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema(requests_df.schema)
        .parquet(input_dir)
        .withWatermark("due", "49 seconds")
    )
    writer = timers.emit_expired_timers(stream_df, ["market_id"]).writeStream.option(
        "checkpointLocation", checkpoint_dir
    )
    query = (
        writer.foreachBatch(lambda batch_df, _: fired_timers.extend(batch_df.collect()))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(row.market_id for row in fired_timers) == sorted(
        f"1.{n}" for n in range(50)
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
