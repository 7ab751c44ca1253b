"""Tests for published strategies: bet storage, bankroll limits, the streaming service and performance reviews."""

import math
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from itertools import groupby

import numpy as np
import pytest

from tests.rows import at, bet, listing, race, snapshot
from tests.support import (
    add_parquet_file,
    index_by_key,
    read_exported_records,
    records,
    run_sql,
)
from tests.test_rescoring import SEARCH_OPTIONS, make_season_tables
from trapline.config import Bankroll
from trapline.plans.common_sql import WIN_MARKETS, race_results_sql
from trapline.plans.rescoring import bet_confirmed_strategies
from trapline.plans.strategies import (
    SESSION_BANKROLLS,
    SKIPPED_CANDIDATES,
    STRATEGY_REVIEW,
    bet_within_bankroll,
    review_published_strategies,
)
from trapline.sources.rules import CONFIRMED_STRATEGIES
from trapline.sources.schemas import FULL_BETS
from trapline.sources.store import read_table
from trapline.streaming.service import (
    SERVICE_TOTALS,
    run_continuous_stream,
    serve_confirmed_strategies,
)
from trapline.streaming.streams_sql import SERVE_CONFIRMED_STRATEGIES

CENT = Decimal("0.01")


def test_stores_every_returned_bet_even_if_runner_has_existing_bet(spark, tables, out):
    data_dir = tables(
        **make_season_tables(),
        races=[race("Picky")],
        bets=[bet("DRY_Picky_2", "Picky", 2)],
    )
    bet_counts = [
        bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS).count()
        for _ in range(2)
    ]
    assert bet_counts == [6, 6] and read_table(spark, out, FULL_BETS).count() == 7


def test_service_bets_on_all_covered_runners_and_settles_them_together(
    spark, tables, out
):
    input_tables = make_season_tables()
    feeds = {
        name: input_tables.pop(name)[2:]
        for name in ("market_catalogue", "market_books")
    }
    data_dir = tables(
        **input_tables, races=[race("Picky")], bets=[bet("earlier", "Picky", 2)]
    )
    bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS)
    for name, rows in feeds.items():
        add_parquet_file(data_dir, name, rows)
    assert index_by_key(
        serve_confirmed_strategies(spark, data_dir, out), "selection_id", "profit"
    ) == {2: None, 3: None}
    add_parquet_file(
        data_dir, "market_books", [snapshot(9, "Picky", taken=45, winners=[3])]
    )
    settled = index_by_key(
        serve_confirmed_strategies(spark, data_dir, out),
        "selection_id",
        "strategies",
        "profit",
    )
    assert settled == {2: (4, -10), 3: (2, 140)}
    stored = index_by_key(read_table(spark, out, FULL_BETS), "bet_id", "profit")
    assert stored == {
        "earlier": None,
        "DRY_CONFIRMED_Picky_2": -10,
        "DRY_CONFIRMED_Picky_3": 140,
    }
    assert read_table(spark, out, SERVICE_TOTALS).first()[:7] == (
        1,
        2,
        1,
        1,
        0,
        20,
        130,
    )
    assert [
        len(document["bets_placed"])
        for document in read_exported_records(out, "race_documents_json")
    ] == [3]
    with pytest.raises(ValueError, match="folder of its own"):
        run_continuous_stream(spark, data_dir, out)


def test_stakes_scale_with_available_bankroll_and_stop_loss_is_permanent(
    spark, tables, out
):
    start_times = dict(a=0, b=30, c=46, d=76, e=200)
    winners = dict(a=1, b=1, c=3, e=3)
    feeds = dict(
        market_catalogue=[
            listing(n, market, start=start_times[market])
            for n, market in enumerate(start_times)
        ],
        market_books=[snapshot(n, market) for n, market in enumerate(start_times)]
        + [
            snapshot(9 + n, market, start_times[market] + 45, winners=[winners[market]])
            for n, market in enumerate(winners)
        ],
    )
    data_dir = tables(**make_season_tables() | feeds)
    bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS)
    for _ in range(2):
        stakes_df = bet_within_bankroll(
            spark, data_dir, out, bankroll=Bankroll(stop_loss_pct=9)
        )
    actual = index_by_key(
        stakes_df.filter("selection_id = 3"),
        "market_id",
        "bankroll",
        "settled_profit",
        "stopped",
        "stake",
    )
    assert {
        market: tuple(map(float, position)) for market, position in actual.items()
    } == {
        "a": (200, 0, False, 5),
        "b": (190, 0, False, 4.75),
        "c": (180.5, -10, False, 4.51),
        "d": (171.48, -19.5, True, 0),
        "e": (239.13, 39.13, True, 0),
    }
    assert (
        read_table(spark, out, FULL_BETS)
        .filter("startswith(bet_id, 'DRY_BANKROLL')")
        .count()
        == 6
    )
    assert [
        row["reason"] for row in records(read_table(spark, out, SKIPPED_CANDIDATES))
    ] == ["STOP_LOSS"] * 4
    assert read_table(spark, out, SESSION_BANKROLLS).first()[1:] == (
        6,
        Decimal("239.13"),
        0,
        at(75),
    )


def brute_force_optimal_stakes(first_odds: float, second_odds: float) -> np.ndarray:
    """Grid-search the stakes that maximise expected log growth for two runners with 40% and 26% win probabilities.

    The bankroll is 200 and the total stake is capped at 10.
    """
    first_cents, second_cents = np.mgrid[:1001, :1001]
    balance = 20_000 - first_cents - second_cents
    growth = (
        0.4 * np.log(balance + first_odds * first_cents)
        + 0.26 * np.log(balance + second_odds * second_cents)
        + 0.34 * np.log(balance)
    )
    return (
        np.array(
            np.unravel_index(
                np.where(balance >= 19_000, growth, 0).argmax(), growth.shape
            )
        )
        / 100
    )


def test_growth_stakes_match_brute_force_optimum(spark, tables, out):
    prices = dict(
        both=(2.5, 7.5, 12),
        slight=(1.2, 1.2, 1.2, 10.5, *[5.1] * 4),
        lopsided=(2, 10, 10.5),
    )
    feeds = dict(
        market_catalogue=[
            listing(
                n,
                market,
                dogs=range(1, len(prices[market]) + 1),
                session_id=f"20251127_12000{n}",
            )
            for n, market in enumerate(prices)
        ]
        + [listing(3, "later", start=60)],
        market_books=[
            snapshot(n, market, prices=prices[market])
            for n, market in enumerate(prices)
        ]
        + [
            snapshot(3, "later", prices=prices["both"]),
            snapshot(4, "both", 45, winners=[1]),
        ],
    )
    data_dir = tables(**make_season_tables() | feeds)
    bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS)
    stake_rows = records(
        bet_within_bankroll(spark, data_dir, out, for_growth=True),
        "market_id",
        "selection_id",
    )
    by_market = groupby(stake_rows, lambda row: row["market_id"])
    stakes = {
        market: [float(row["stake"]) for row in rows] for market, rows in by_market
    }
    optimal = {
        market: brute_force_optimal_stakes(*prices[market][1:])
        for market in ("both", "lopsided")
    }
    assert all(
        stakes[market] == pytest.approx(optimal[market], abs=0.011)
        for market in optimal
    )
    assert optimal["both"].min() > 1 and stakes["later"] == pytest.approx(
        optimal["both"] * 0.95, abs=0.015
    )
    assert stakes["slight"] == pytest.approx(
        [200 * (10.5 * 0.26 / 2.16 - 1) / 9.5, 0, 0, 0, 0], abs=0.01
    )
    assert [
        row["reason"] for row in records(read_table(spark, out, SKIPPED_CANDIDATES))
    ] == ["NO_GROWTH"] * 4
    assert (
        read_table(spark, out, FULL_BETS)
        .filter("startswith(bet_id, 'DRY_GROWTH')")
        .count()
        == 7
    )


def test_growth_stakes_respect_per_race_bankroll_cap(spark, odd_dir):
    race_totals = (
        bet_within_bankroll(spark, odd_dir, for_growth=True)
        .groupBy("market_id", "bankroll")
        .sum("stake")
        .collect()
    )
    assert any(staked for *_, staked in race_totals) and all(
        0 <= 20 * staked <= bankroll for _, bankroll, staked in race_totals
    )


def compute_reference_results(data_dir: str) -> dict[tuple, tuple]:
    results_sql = (
        f"(SELECT market_id, result_checked_time FROM {race_results_sql(WIN_MARKETS)})"
    )
    candidate_table = run_sql(
        data_dir,
        f"FROM ({SERVE_CONFIRMED_STRATEGIES}) LEFT JOIN {results_sql} USING (market_id)",
    )
    expected = {}
    sorted_rows = records(candidate_table, "session_id", "race_time", "market_id")
    for _, session_rows in groupby(sorted_rows, lambda row: row["session_id"]):
        placed_bets = []
        for (race_time, _), candidates in groupby(
            session_rows, lambda row: (row["race_time"], row["market_id"])
        ):
            candidates, bet_time = list(candidates), race_time - (at(1) - at(0))
            settled = [
                (stake, payout)
                for stake, payout, settled_at, _ in placed_bets
                if payout is not None and settled_at <= bet_time
            ]
            bankroll = (
                200
                - sum(stake for stake, *_ in placed_bets)
                + sum(payout for _, payout in settled)
            )
            profit = sum(payout - stake for stake, payout in settled)
            stopped = profit <= -40 or any(
                was_stopped for *_, was_stopped in placed_bets
            )
            stake = (
                0
                if stopped
                else min(
                    (bankroll / Decimal(20 * len(candidates))).quantize(
                        CENT, ROUND_DOWN
                    ),
                    10,
                )
            )
            for row in candidates:
                odds = Decimal(str(row["runner_odds"])).quantize(CENT, ROUND_HALF_UP)
                is_settled = stake and row["won"] is not None
                payout = (
                    (stake * odds * row["won"]).quantize(CENT, ROUND_HALF_UP)
                    if is_settled
                    else None
                )
                placed_bets.append((stake, payout, row["result_checked_time"], stopped))
                expected[row["market_id"], row["selection_id"]] = (
                    bankroll,
                    profit,
                    stopped,
                    stake,
                    payout,
                )
    return expected


@pytest.mark.parametrize("sample", range(3))
def test_bankroll_matches_per_race_recomputation(
    spark, medium_dir, odd_dir, empty_dir, sample
):
    data_dir = (medium_dir, odd_dir, empty_dir)[sample]
    columns = ("bankroll", "settled_profit", "stopped", "stake", "payout")
    actual = {
        row[:2]: tuple(row[name] for name in columns)
        for row in bet_within_bankroll(spark, data_dir).collect()
    }
    assert actual == compute_reference_results(data_dir) and (
        actual or data_dir == empty_dir
    )


def test_review_suspends_losing_strategies_and_is_idempotent(spark, tables, out):
    data_dir = tables(**make_season_tables())
    results = [
        snapshot(8, "Outsider", 45, winners=[3]),
        snapshot(9, "Picky", 45, winners=[1]),
    ]
    add_parquet_file(data_dir, "market_books", results)
    bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS)
    for _ in range(2):
        review_df = review_published_strategies(spark, data_dir, out, min_settled=2)
        assert set(
            review_df.select(
                "bet_mode", "venue", "settled_bets", "pending_bets", "verdict"
            ).collect()
        ) == {
            ("ANY", None, 4, 2, "KEEP"),
            ("ANY", "Outsider", 2, 0, "KEEP"),
            ("ANY", "Picky", 2, 0, "SUSPEND"),
            ("TOP", None, 2, 1, "SUSPEND"),
            ("TOP", "Picky", 1, 0, "TOO_EARLY"),
        }
        assert [
            read_table(spark, out, table).count()
            for table in (CONFIRMED_STRATEGIES, STRATEGY_REVIEW)
        ] == [3, 5]


def test_evidence_review_tolerates_short_losing_streak_and_suspends_permanently_after_long_one(
    spark, tables, out
):
    feeds = dict(
        market_catalogue=[
            listing(n, f"{n:02}", start=n, venue="Picky") for n in range(12)
        ],
        market_books=[snapshot(n, f"{n:02}") for n in range(12)],
    )
    data_dir = tables(**make_season_tables() | feeds)
    bet_confirmed_strategies(spark, data_dir, out, **SEARCH_OPTIONS)

    def add_results_and_review(winners: dict[int, int]) -> dict:
        results = [
            snapshot(100 + n, f"{n:02}", 45 + n, winners=[selection_id])
            for n, selection_id in winners.items()
        ]
        add_parquet_file(data_dir, "market_books", results)
        review_df = review_published_strategies(
            spark, data_dir, out, min_settled=2, decisive_evidence=3
        )
        assert (
            read_table(spark, out, CONFIRMED_STRATEGIES).count()
            == review_df.filter("verdict != 'SUSPEND'").count()
        )
        return review_df.filter("bet_mode = 'TOP' AND venue = 'Picky'").first().asDict()

    first_review = add_results_and_review({0: 1, 1: 1})
    evidence_per_loss = math.log(1 / 2)
    assert (first_review["live_profit"], first_review["verdict"]) == (-20, "TOO_EARLY")
    assert first_review["evidence"] == pytest.approx(2 * evidence_per_loss)
    second_review = add_results_and_review({n: 1 if n < 7 else 2 for n in range(2, 12)})
    assert (second_review["verdict"], second_review["rejected_at"]) == (
        "SUSPEND",
        at(44 + math.ceil(-3 / evidence_per_loss)),
    )
    assert second_review["live_profit"] > 0
