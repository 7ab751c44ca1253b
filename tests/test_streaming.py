import logging
import random
from pathlib import Path

import pytest

from tests.rows import SIMPLE_MODELS, bet, entry, listing, make_prediction, snapshot
from tests.support import (
    AFTER_COMMIT_HOOKS,
    TABLES,
    add_parquet_file,
    assert_same_rows,
    index_by_key,
    data_folder,
    load,
    records,
    run_sql,
    get_reference_sql,
)
from trapline.config import STANDARD_RULE, Bankroll
from trapline.plans.betting import process_races_scheduled
from trapline.sources.schemas import FULL_BETS, FULL_PREDICTIONS, RACES
from trapline.sources.session_logs import compute_log_checksums
from trapline.sources.store import Store, read_table
from trapline.streaming import bets, feeds, predictions, streams_sql
from trapline.streaming.overdue import stream_overdue_results
from trapline.streaming.runner import Pace
from trapline.streaming.service import (
    SERVICE_TOTALS,
    run_continuous_stream,
    serve_confirmed_strategies,
)


def run_out_of_order_stream(
    spark,
    job,
    source_dir: str,
    streamed_tables: list[str],
    out: str,
    input_tables=TABLES,
    **options,
):
    """Run a streaming job with each streamed table shuffled into three files, crashing after the first batch.

    The crash is the worst case for recovery: the batch is committed to the store but not to Spark's checkpoint.
    """

    def fail_on_first_batch(_, batch: tuple[str, int] | None) -> None:
        if batch and batch[1] == 0:
            raise OSError("the power failed")

    tables, remaining_chunks, AFTER_COMMIT_HOOKS[out] = (
        {name: load(source_dir, name) for name in input_tables},
        [],
        fail_on_first_batch,
    )
    for name in streamed_tables:
        rows = tables[name]
        shuffled_indices = random.Random(name).sample(
            range(rows.num_rows), rows.num_rows
        )
        tables[name] = rows.take(shuffled_indices[::3])
        remaining_chunks += [
            (name, rows.take(shuffled_indices[start::3])) for start in (1, 2)
        ]
    data_dir = data_folder(Path(f"{out}-data"), **tables)
    with pytest.raises(Exception, match="the power failed"):
        job(spark, data_dir, out, **options)
    for name, chunk in remaining_chunks:
        add_parquet_file(data_dir, name, chunk)
    return job(spark, data_dir, out, **options).toArrow()


@pytest.mark.parametrize(
    "job, streamed",
    [
        (serve_confirmed_strategies, ["market_catalogue", "market_books"]),
        (stream_overdue_results, ["bets", "market_books"]),
    ],
)
def test_late_data_and_crash_do_not_affect_result(spark, odd_dir, out, job, streamed):
    trigger_options = (
        dict(max_files=1)
        if job is serve_confirmed_strategies
        else dict(pace=Pace(max_files=1))
    )
    assert_same_rows(
        run_out_of_order_stream(spark, job, odd_dir, streamed, out, **trigger_options),
        run_sql(odd_dir, get_reference_sql(job)),
    )


@pytest.mark.parametrize(
    "job, streamed",
    [
        (feeds.stream_market_schedule, ["market_catalogue"]),
        (feeds.stream_markets_in_flight, ["market_catalogue"]),
        (feeds.stream_cutoff_prices, ["market_books"]),
        (feeds.stream_price_bars, ["market_books"]),
        (bets.stream_running_totals, ["bets"]),
        (bets.stream_settle_bets, ["bets", "market_books"]),
        (bets.stream_stop_loss, ["bets"]),
        (predictions.stream_calibration_monitor, ["predictions"]),
    ],
)
def test_arrival_order_batching_and_crash_do_not_affect_result(
    spark, odd_dir, out, job, streamed
):
    result = run_out_of_order_stream(
        spark, job, odd_dir, streamed, out, pace=Pace(max_files=1)
    )
    assert Store(spark, out).version == 3
    assert_same_rows(result, run_sql(odd_dir, get_reference_sql(job)))


def test_service_output_matches_batch_job(spark, odd_dir, out, tmp_path):
    streamed_tables = ["market_catalogue", "market_books"]
    input_tables = [*streamed_tables, "model_trees"]
    result = run_out_of_order_stream(
        spark,
        run_continuous_stream,
        odd_dir,
        streamed_tables,
        out,
        input_tables,
        max_files=1,
    )
    assert_same_rows(result, run_sql(odd_dir, streams_sql.RUN_CONTINUOUS_STREAM))

    for name in input_tables:
        add_parquet_file(tmp_path / "feeds", name, load(odd_dir, name))
    batch_dir = str(tmp_path / "batch")
    decision_count = process_races_scheduled(
        spark, str(tmp_path / "feeds"), batch_dir
    ).count()
    for table in (RACES, FULL_PREDICTIONS, FULL_BETS):
        ignored_cols = [name for name in table.columns if "winner" in name]
        ignored_cols += [
            "prediction_id",
            "won",
            "payout",
            "profit",
            "result_checked_time",
        ]
        assert_same_rows(
            read_table(spark, out, table).drop(*ignored_cols),
            read_table(spark, batch_dir, table).drop(*ignored_cols),
        )
    assert (
        len(index_by_key(read_table(spark, out, FULL_PREDICTIONS), "prediction_id")) > 0
    )

    totals = read_table(spark, out, SERVICE_TOTALS).first()
    outcomes = result["won"].to_pylist()
    assert (totals.races, totals.bets) == (decision_count, len(outcomes))
    assert (totals.wins, totals.losses, totals.pending) == (
        outcomes.count(True),
        outcomes.count(False),
        outcomes.count(None),
    )
    assert totals.profit == sum(result["profit"].drop_null().to_pylist())


def test_service_logs_totals_after_batch(spark, tables, caplog):
    caplog.set_level(logging.INFO, "trapline")
    books = [snapshot(1), snapshot(2, taken=45, winners=[2])]
    run_continuous_stream(
        spark,
        tables(
            model_trees=SIMPLE_MODELS, market_catalogue=[listing(1)], market_books=books
        ),
    )
    assert (
        "races 1, bets 1, wins 1, losses 0, pending 0, total_staked 10.00, profit 65.00"
        in caplog.text
    )


def test_live_bet_is_placed_once_at_cutoff_then_settled_and_retracted_on_market_change(
    spark, tables, out
):
    data_dir = tables(
        model_trees=SIMPLE_MODELS,
        market_catalogue=[listing(1)],
        market_books=[snapshot(1, taken=-5)],
    )

    def append_and_run(table_name: str, *rows: dict, rule=STANDARD_RULE) -> dict:
        add_parquet_file(data_dir, table_name, rows)
        run_continuous_stream(spark, data_dir, out, wait_for_cutoff=True, rule=rule)
        return index_by_key(read_table(spark, out, FULL_BETS), "bet_id", "profit")

    assert append_and_run("market_books") == {}
    assert append_and_run("market_books", snapshot(2, "another market", taken=-1)) == {
        "DRY_1.10_2": None
    }
    assert read_table(spark, out, SERVICE_TOTALS).first()[:6] == (1, 1, 0, 0, 1, 10)
    stricter_rule = STANDARD_RULE.with_thresholds(0.9, 0.9)
    assert append_and_run(
        "market_books", snapshot(3, taken=45, winners=[2]), rule=stricter_rule
    ) == {"DRY_1.10_2": 65}
    assert index_by_key(
        read_table(spark, out, FULL_PREDICTIONS), "selection_id", "won"
    ) == {1: False, 2: True, 3: False}
    log_counts = {
        row["log_name"]: row["records"]
        for row in records(compute_log_checksums(Store(spark, out)))
    }
    assert log_counts == {"races": 1, "runners": 3, "predictions": 3, "bets": 1}
    assert (
        append_and_run("market_catalogue", listing(2, scanned=-9, market_type="PLACE"))
        == {}
    )
    assert [
        read_table(spark, out, table).count() for table in (RACES, FULL_PREDICTIONS)
    ] == [0, 0]


def test_late_rows_read_only_affected_partitions(spark, tables, out, files_read):
    markets = [f"1.{700_000_000 + 2_500 * n}" for n in range(120)]
    data_dir = tables(
        market_books=[snapshot(n, market) for n, market in enumerate(markets)]
    )
    feeds.stream_price_bars(spark, data_dir, out)
    add_parquet_file(
        data_dir,
        "market_books",
        [
            snapshot(500, markets[0]),
            snapshot(501, markets[-1]),
            snapshot(0, markets[0]),
        ],
    )
    files_read.clear()
    ticks = index_by_key(
        feeds.stream_price_bars(spark, data_dir, out).filter("selection_id = 1"),
        "market_id",
        "ticks",
    )
    assert ticks == dict.fromkeys(markets, 1) | {markets[0]: 2, markets[-1]: 2}
    assert (
        len(files_read[0]) == 2 * 2
        and len(list(Path(out).glob("price_bar*/*/*/part-*"))) >= 2 * 30
    )


def test_service_rejects_target_not_below_scan_interval(spark, out):
    with pytest.raises(ValueError, match="below the scan interval"):
        run_continuous_stream(spark, "unread", out, interval_minutes=1)
    assert not Path(out).exists()


def test_stop_loss_alert_is_updated_or_retracted_by_late_result_but_not_by_recovery(
    spark, tables, out
):
    data_dir = tables()

    def append_and_run(*settled_bets: dict) -> dict:
        add_parquet_file(data_dir, "bets", settled_bets)
        alerts_df = bets.stream_stop_loss(
            spark, data_dir, out, bankroll=Bankroll(start=100)
        )
        return index_by_key(alerts_df, "bet_id", "bets_settled", "running_profit")

    assert append_and_run(bet("c", won=False, placed=3)) == {}
    assert append_and_run(bet("d", won=False, placed=4)) == {"d": (2, -20)}
    assert append_and_run(bet("e", won=True, placed=5)) == {"d": (2, -20)}
    assert append_and_run(bet("b", won=False, placed=2, stake=15)) == {"c": (2, -25)}
    assert append_and_run(bet("a", won=True, placed=1)) == {}


def test_log_flush_keeps_first_arriving_entry_per_runner(spark, tables, out):
    initial_entries = [
        entry(5),
        entry(5),
        entry(6, selection_id=2),
        entry(7, selection_id=None),
    ]
    data_dir = tables(
        prediction_log=initial_entries, predictions=[make_prediction(1, selection_id=2)]
    )
    predictions.stream_log_flush(spark, data_dir, out)
    add_parquet_file(
        data_dir, "prediction_log", [entry(1), entry(5), entry(8, selection_id=3)]
    )
    assert index_by_key(
        predictions.stream_log_flush(spark, data_dir, out), "selection_id", "entry_id"
    ) == {1: 5, 3: 8}
