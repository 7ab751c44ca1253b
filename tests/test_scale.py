"""Tests for query plans and for the code paths used on large or skewed tables, forced here on small inputs."""

import random
import re
from itertools import accumulate

import pytest

from tests.rows import bet, race
from tests.support import assert_same_rows, records, run_sql, get_reference_sql
from trapline.functions.expressions import create_literal_df
from trapline.operators import books, fields, joins, risk, staking
from trapline.operators.running import with_row_number, with_running_total
from trapline.operators.staking import replay_stakes
from trapline.plans import (
    betting,
    features,
    markets,
    performance,
    risk_sql,
    search,
    settlement,
    tracks,
)
from trapline.plans.form import train_race_model
from trapline.plans.risk import allocate_race_stakes
from trapline.sources.schemas import BETS, BOOK_PRICES, MARKET_BOOKS, PREDICTIONS, RACES
from trapline.sources.store import read_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job",
    [
        betting.process_races_scheduled,
        markets.assemble_runners,
        markets.race_headers,
        markets.schedule_markets,
        settlement.settle_bets,
        settlement.settle_results,
        tracks.races_with_tracks,
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, together, odd_dir, nothing_is_small, job
):
    together(
        lambda job: assert_same_rows(
            job(spark, odd_dir), run_sql(odd_dir, get_reference_sql(job))
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        features.backfill_prediction_features,
        features.market_implied_baseline,
        performance.grid_search_data,
    ],
)
def test_results_match_reference_sql_with_oversized_race_field(
    spark, odd_dir, monkeypatch, job
):
    predictions_df = read_table(spark, odd_dir, PREDICTIONS)
    assert not fields.Field.checked(predictions_df).oversized
    monkeypatch.setattr(fields, "MAX_WINDOW_ROWS", 7)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 50)
    assert fields.Field.checked(predictions_df).oversized
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, get_reference_sql(job)))


@pytest.mark.parametrize(
    "job", [allocate_race_stakes, train_race_model, search.strategy_luck_test]
)
def test_jobs_without_reference_sql_match_window_results_with_oversized_race_field(
    spark, odd_dir, monkeypatch, job
):
    window_results = job(spark, odd_dir).toArrow()
    monkeypatch.setattr(fields, "MAX_WINDOW_ROWS", 5)
    assert_same_rows(job(spark, odd_dir), window_results)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions_and_matches_plain_join(
    spark, nothing_is_small, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_LANES", 30)
    skewed_df = spark.range(900, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 40 END AS key"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS value")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = (
            joins.salted_join(skewed_df, lookup_df, "key", how)
            .selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert_same_rows(joined.drop_columns("task"), skewed_df.join(lookup_df, "key", how))
    assert len({row["task"] for row in records(joined) if row["key"] == 0}) >= 3


@pytest.mark.parametrize("count", [100, 300_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_at_any_size(
    spark, count
):
    filtered_df = joins.apply_bloom_filter(
        spark.range(count + 100_000), spark.range(count), "id"
    )
    assert (
        filtered_df.filter(f"id < {count}").count() == count
        and filtered_df.count() < count + 1_500
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_unmatched_rows_bypass_sparse_join_with_broadcast_disabled(
    spark, nothing_is_small, how
):
    df = spark.range(5_000).selectExpr(
        "nullif(id, 7) AS key", "repeat('x', id % 9) AS heavy"
    )
    lookup_df = spark.range(0, 5_000, 100).selectExpr("id AS key", "-id AS value")
    joined_df = joins.sparse_join(df, lookup_df, "key", how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    candidates_df = (
        spark.read.option("mergeSchema", True)
        .parquet(*joined_df.inputFiles())
        .filter("heavy IS NOT NULL")
    )
    assert candidates_df.count() < 150


def test_finds_all_hot_keys_and_scales_threshold_with_table_size(spark, monkeypatch):
    df = spark.range(1, 41).selectExpr("id AS key", "explode(sequence(1, id))")
    assert dict(joins.find_hot_keys(df, "key", 10).collect()) == {
        key: -(-key // 10) for key in range(11, 41)
    }
    monkeypatch.setattr(joins, "MAX_LANES", 25)
    assert dict(joins.find_hot_keys(df, "key", 10).collect()) == dict.fromkeys(
        range(34, 41), 2
    )


def test_oversized_race_field_aggregates_are_identical_for_any_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(fields, "MAX_WINDOW_ROWS", 7)
    runners_df = spark.range(3_000).selectExpr(
        "'hot' AS market_id", "1.01 + id * 37 % 991 / 7 AS price"
    )
    aggregates = dict(
        mean="avg(price)", deviation="stddev_samp(price)", total="sum(price)"
    )
    add_aggregates = fields.field_by_field(
        lambda df, field: field.with_totals(df, aggregates, "price")
    )
    field = fields.Field.checked(runners_df)
    results = {
        add_aggregates(runners_df.repartition(num_partitions), field)
        .select(*aggregates)
        .first()
        for num_partitions in (1, 3, 7)
    }
    assert len(results) == 1 and tuple(*results) == pytest.approx(
        tuple(runners_df.selectExpr(*aggregates.values()).first())
    )


@pytest.mark.parametrize("keys, blocks", [(["key"], 1), (["key"], 23), ([], 23)])
def test_running_totals_are_independent_of_block_boundaries(spark, keys, blocks):
    rng = random.Random(blocks)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, str(position % 9)]),
            position,
            rng.randint(-2, 2),
        )
        for position in range(400)
    ]
    df = create_literal_df(
        spark,
        rng.sample(rows, len(rows)),
        dict(key="string", place="int", amount="int"),
    )
    actual = records(with_running_total(df, keys, ["place"], "amount", blocks), "place")
    assert len(actual) == len(rows)
    for row in actual:
        amounts = [
            amount
            for key, position, amount in rows
            if position <= row["place"] and (not keys or key == row["key"])
        ]
        totals = [0, *accumulate(amounts)]
        peak = max((total, step) for step, total in enumerate(totals))
        assert (row["step"], row["total"], row["peak"], row["peak_step"]) == (
            len(amounts),
            totals[-1],
            *peak,
        )


def test_row_numbers_are_contiguous_across_blocks(spark):
    numbered_df = with_row_number(spark.range(500).repartition(7), ["id"], blocks=23)
    assert sorted(map(tuple, numbered_df.collect())) == [
        (number, number + 1) for number in range(500)
    ]


def test_risk_reports_match_reference_sql_when_sessions_span_many_blocks(
    spark, odd_dir
):
    bets_df = read_table(spark, odd_dir, BETS)
    assert_same_rows(
        risk.compute_drawdown(bets_df, blocks=17),
        run_sql(odd_dir, risk_sql.BANKROLL_DRAWDOWN),
    )
    assert_same_rows(
        risk.check_bankroll(bets_df, blocks=17),
        run_sql(odd_dir, risk_sql.BANKROLL_RULES),
    )
    assert_same_rows(
        risk.streaks(bets_df, ["session_id", "strategy"], blocks=17),
        run_sql(odd_dir, risk_sql.LOSING_STREAKS),
    )


def test_chunked_stake_replay_matches_reference_sql_through_large_gains_and_drawdowns(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(staking, "CHUNKS_AHEAD", 3)
    rng = random.Random(5)
    win_probs_by_session = {
        "soars": [0.6] * 100 + [0.2] * 300,
        "crashes again": [1.0] * 30 + [0.2] * 120 + [0.0] * 700,
        "stops at once": [0.0] * 200,
        "short": [0.3] * 5,
    }
    bets = [
        bet(
            f"{session_id} {n}",
            stake=rng.choice([2.5, 5]),
            odds=rng.choice([5.55, 7.5]),
            won=rng.random() < win_prob,
            placed=n,
            session_id=session_id,
        )
        for session_id, win_probs in win_probs_by_session.items()
        for n, win_prob in enumerate(win_probs)
    ]
    data_dir = tables(bets=bets)
    replayed = replay_stakes(
        read_table(spark, data_dir, BETS), [1, 2, 5], chunk_size=50
    ).toArrow()
    assert_same_rows(replayed, run_sql(data_dir, risk_sql.STAKE_SIZING_REPLAY))
    assert {row["session_id"] for row in records(replayed) if row["stopped"]} == {
        "crashes again",
        "stops at once",
    }


@pytest.mark.parametrize(
    "job", [features.predict_races, features.optimizer_features, betting.race_decisions]
)
def test_features_scores_and_picks_use_one_shuffle_and_no_python_udfs(
    spark, small_dir, capsys, job
):
    plan = get_query_plan(job(spark, small_dir), capsys)
    assert count_shuffles(plan) == 1 and "BatchEvalPython" not in plan


def test_grid_search_pushes_down_filter_prunes_columns_and_has_no_joins(
    spark, small_dir, capsys
):
    plan = get_query_plan(search.strategy_grid_search(spark, small_dir), capsys)
    assert "GreaterThanOrEqual(calibrated_prob,0.2" in plan
    assert "runner_name" not in plan and "Join" not in plan


def test_market_book_scans_prune_unused_nested_fields(spark, small_dir, capsys):
    assert "available_to_back" not in get_query_plan(
        settlement.market_winners(spark, small_dir), capsys
    )
    assert "volume" not in get_query_plan(
        markets.assemble_runners(spark, small_dir), capsys
    )


def test_price_ladders_are_not_shuffled_with_broadcast_disabled(
    spark, small_dir, capsys, nothing_is_small
):
    cutoffs_df = read_table(spark, small_dir, RACES).selectExpr(
        "market_id", "race_time AS cutoff"
    )
    plan = get_query_plan(
        books.get_books_as_of(
            read_table(spark, small_dir, BOOK_PRICES), cutoffs_df, books.best_prices
        ),
        capsys,
    )
    ladder_columns = re.findall(r"Scan parquet\s*\nOutput .*(runners#\d+)", plan)
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert (
        ladder_columns
        and "runners#" in shuffle_inputs
        and not re.search(rf"({'|'.join(ladder_columns)})\b", shuffle_inputs)
    )


def test_settlement_pushes_down_time_and_market_filters(spark, small_dir, capsys):
    results_df = books.get_result_snapshots(read_table(spark, small_dir, MARKET_BOOKS))
    plan = get_query_plan(
        books.get_first_results_after_delay(results_df, RACES.of(spark, [race("1.5")])),
        capsys,
    )
    assert (
        "GreaterThanOrEqual(snapshot_ts,2025-11-27T20:15" in plan
        and "LessThanOrEqual(market_id,1.5)" in plan
    )


def test_upcoming_markets_applies_window_group_limit_before_shuffle(
    spark, small_dir, capsys
):
    assert re.search(
        r"row_number\(\), 1000, Partial",
        get_query_plan(markets.upcoming_markets(spark, small_dir), capsys),
    )
