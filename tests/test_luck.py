"""Check that the significance tests control their error rates and match exhaustive enumeration."""

import math
import random
from collections import defaultdict
from datetime import datetime
from itertools import groupby, product

import numpy as np
import pytest

from tests.rows import SIMPLE_MODELS, at, bet, exact, listing, make_prediction, snapshot
from tests.support import assert_same_rows, load, records, run_sql
from trapline.operators.evidence import run_sprt_by_race, run_sprt_by_segment
from trapline.operators.folds import fold_groups
from trapline.operators.streak_chances import advance_streak_states, streak_chances
from trapline.plans.rescoring import STRATEGY_LUCK, bet_confirmed_strategies
from trapline.plans.risk import losing_streak_chances, sequential_edge_test
from trapline.plans.risk_sql import SEQUENTIAL_EDGE_TEST
from trapline.plans.search import deep_segment_search, strategy_luck_test
from trapline.plans.search_sql import STRATEGY_SCORES
from trapline.sources.rules import CONFIRMED_STRATEGIES
from trapline.sources.schemas import BETS
from trapline.sources.store import read_table

FAIR_ODDS = (2, 4, 8, 8)


def generate_fair_races(num_races: int, edge_at: str | None = None) -> list[dict]:
    """Generate races at fair odds, except at venue `edge_at`, where the third runner wins about a third of races."""
    rng, runners = random.Random(3), []
    for race in range(num_races):
        race_attrs = dict(
            venue=f"Venue {race % 12}",
            race_grade=f"A{rng.randrange(5)}",
            distance=rng.choice([280, 480]),
        )
        winner = rng.choices(range(4), [1 / odds for odds in FAIR_ODDS])[0]
        winner = 2 if race_attrs["venue"] == edge_at and rng.random() < 0.25 else winner
        for dog, odds in enumerate(FAIR_ODDS):
            score = 0.5 if dog == 2 else rng.choice([0.1, 0.2, 0.3, 0.4])
            runners.append(
                make_prediction(
                    len(runners),
                    str(race),
                    dog,
                    odds,
                    score,
                    won=dog == winner,
                    **race_attrs,
                )
            )
    return runners


def test_multiple_testing_correction_yields_no_false_positives_on_fair_races(
    spark, tables
):
    results = records(
        strategy_luck_test(spark, tables(predictions=generate_fair_races(2400)))
    )
    assert len(results) > 300 and not any(row["beats_luck"] for row in results)
    assert (
        sum(row["score"] > 1.645 for row in results) > 20
    ), "one by one, many would have passed"


def test_only_venue_with_injected_edge_is_significant(spark, tables):
    results = records(
        strategy_luck_test(
            spark, tables(predictions=generate_fair_races(2400, edge_at="Venue 7"))
        )
    )
    assert {row["venue"] for row in results if row["beats_luck"]} - {None} == {
        "Venue 7"
    }


@pytest.mark.parametrize("edge_at", [None, "Venue 7"])
def test_significance_level_filters_published_strategies_and_bets(
    spark, tables, out, edge_at
):
    periods = datetime(2025, 9, 1), datetime(2025, 11, 1)
    history = [
        row | dict(race_time=periods[int(row["market_id"]) // 1200])
        for row in generate_fair_races(2400, edge_at)
    ]
    data_dir = tables(
        predictions=history,
        model_trees=SIMPLE_MODELS,
        market_catalogue=[listing(1, "today", venue="Venue 7")],
        market_books=[snapshot(1, "today")],
    )
    search_options = dict(
        dimensions=["venue", "race_grade"], thresholds=[25], min_bets=10
    )
    bets_df = bet_confirmed_strategies(
        spark, data_dir, out, significance=0.05, **search_options
    )
    tested, published = (
        records(read_table(spark, out, table))
        for table in (STRATEGY_LUCK, CONFIRMED_STRATEGIES)
    )
    assert (
        sum(not row["beats_luck"] for row in tested) > 10
    ), "without the test, these would have been bet"
    assert len(published) == sum(row["beats_luck"] for row in tested)
    assert bool(published) == bool(bets_df.count()) == bool(edge_at)
    assert all(
        "Venue 7" in row["segment"] or "venue" not in row["segment"]
        for row in published
    )
    for row in tested:
        num_bets = row["searched_bets"] + row["confirmed_bets"]
        profit = row["searched_profit"] + row["confirmed_profit"]
        assert row["score"] == pytest.approx(
            float(profit) / 10 / math.sqrt(7 * num_bets)
        )


def test_p_values_match_exhaustive_enumeration(spark, tables):
    runners = generate_fair_races(7)
    options = dict(
        dimensions=["distance"], thresholds=[20, 40], min_bets=2, redraws=9_999
    )
    results = records(strategy_luck_test(spark, tables(predictions=runners), **options))
    odds = np.tile(FAIR_ODDS, 7)
    winners = np.array(list(product(range(4), repeat=7)))
    won = np.eye(4)[winners].reshape(-1, 28)
    outcome_probs = (1 / np.array(FAIR_ODDS))[winners].prod(axis=1)
    bet_masks = [
        [
            row["calibrated_prob"] * 100 >= threshold
            and distance in (None, row["distance"])
            for row in runners
        ]
        for threshold, distance in product([20, 40], [None, 280, 480])
    ]
    bet_masks = np.array([mask for mask in bet_masks if sum(mask) >= 2]).T
    max_scores = ((won * odds - 1) @ bet_masks / np.sqrt((odds - 1) @ bet_masks)).max(
        axis=1
    )
    assert results
    for row in results:
        assert row["p_value"] == pytest.approx(
            outcome_probs[max_scores >= row["score"] - 1e-9].sum(), abs=0.015
        )


def test_scores_match_sql_and_p_values_are_independent_of_row_order(
    spark, tables, medium_dir, odd_dir, empty_dir
):
    for data_dir in (empty_dir, odd_dir, medium_dir):
        results = strategy_luck_test(spark, data_dir).toArrow()
        assert_same_rows(
            results.drop_columns(["p_value", "beats_luck"]),
            run_sql(data_dir, STRATEGY_SCORES),
        )
    p_values = [row["p_value"] for row in records(results, "score")]
    assert (
        p_values == sorted(p_values, reverse=True)
        and 0 < p_values[-1] < p_values[0] <= 1
    )
    assert_same_rows(
        strategy_luck_test(
            spark, tables(predictions=load(medium_dir, "predictions")[::-1])
        ),
        results,
    )


def test_deep_search_finds_three_condition_edge_without_redundant_conditions(
    spark, tables
):
    runners = [
        make_prediction(
            0,
            f"{venue} {grade} {trap} {n}",
            1,
            4,
            0.2,
            venue=venue,
            race_grade=grade,
            trap=trap,
            distance=480,
        )
        | dict(won=n % (2 if (venue, grade, trap) == ("b", "y", 2) else 10) == 0)
        for venue, grade, trap, n in product("abc", "xyz", (1, 2, 3), range(20))
    ]
    (segment,) = records(deep_segment_search(spark, tables(predictions=runners)))
    assert [
        segment[name] for name in ("venue", "race_grade", "trap", "distance", "depth")
    ] == ["b", "y", 2, None, 3]
    assert (segment["roi_pct"], segment["parent_roi_pct"]) == pytest.approx(
        (100, -20 / 3)
    )


def test_sprt_controls_error_rates_when_evaluated_after_every_bet(spark, tables):
    rng = random.Random(0)
    bets = [
        bet(
            f"{scenario} {trial} {n}",
            odds=4,
            won=rng.random() < win_prob,
            placed=n,
            venue=f"{scenario} {trial}",
        )
        | dict(win_probability=exact(0.4))
        for (scenario, win_prob), trial, n in product(
            {"even": 0.25, "edge": 0.4}.items(), range(150), range(200)
        )
    ]
    results_df = sequential_edge_test(
        spark, tables(bets=bets), segment_by=["venue"]
    ).filter("claim = 'model'")
    verdicts = [
        (row["segment_value"].split()[0], row["verdict"]) for row in records(results_df)
    ]
    assert verdicts.count(("even", "CONFIRMED")) + verdicts.count(
        ("edge", "REJECTED")
    ) <= 300 * math.exp(-3)
    assert (
        verdicts.count(("even", "REJECTED")) + verdicts.count(("edge", "CONFIRMED"))
        >= 270
    )


def test_sprt_verdict_is_independent_of_later_bets_and_block_boundaries(
    spark, tables, odd_dir
):
    bets = [
        bet(f"{n:02}", odds=4, won=n < 5, strategy="S", win_probability=exact(0.5))
        for n in range(40)
    ]
    (result,) = records(
        sequential_edge_test(spark, tables(bets=bets), segment_by=["strategy"]).filter(
            "claim = 'model'"
        )
    )
    assert (result["verdict"], result["stop_bet_id"], result["stop_place"]) == (
        "CONFIRMED",
        "04",
        5,
    )
    assert result["final_evidence"] == pytest.approx(
        5 * math.log(2) + 35 * math.log(2 / 3)
    )
    blockwise_df = run_sprt_by_segment(
        read_table(spark, odd_dir, BETS), ["strategy", "venue", "race_grade"], blocks=17
    )
    assert_same_rows(blockwise_df, run_sql(odd_dir, SEQUENTIAL_EDGE_TEST))


def test_sprt_controls_exact_error_rates_with_multiple_bets_per_race(spark, tables):
    odds_by_race = [(4,), (3, 6), (4, 5, 8), (2,), (3, 6), (5, 8), (4, 5, 8)]
    fair_probs = np.array([sum(1 / odds for odds in race) for race in odds_by_race])
    claimed_probs = np.minimum(1.4 * fair_probs, (1 + fair_probs) / 2)
    outcomes = np.array(list(product([False, True], repeat=7)))
    bets = [
        bet(
            f"{n} {race} {dog}",
            str(race),
            dog,
            odds=odds,
            won=won and not dog,
            placed=race,
            venue=f"{n:03}",
        )
        for n, sequence in enumerate(outcomes.tolist())
        for race, won in enumerate(sequence)
        for dog, odds in enumerate(odds_by_race[race])
    ]
    bets += [
        bet(f"certain {dog}", "certain", dog, odds=2, won=not dog, venue="000")
        for dog in range(2)
    ]
    bets_df = read_table(spark, tables(bets=[*bets, bet("pending", venue="000")]), BETS)
    results = records(
        run_sprt_by_race(
            bets_df.selectExpr("*", "0.4D AS claimed_return"), ["venue"], 1, blocks=7
        ),
        "venue",
    )

    cumulative_llr = np.log(
        np.where(
            outcomes, claimed_probs / fair_probs, (1 - claimed_probs) / (1 - fair_probs)
        )
    ).cumsum(axis=1)
    assert [row["evidence"] for row in results] == pytest.approx(
        cumulative_llr[:, -1], abs=1e-9
    )
    for verdict_col, sign, true_probs in [
        ("confirmed_at", 1, fair_probs),
        ("rejected_at", -1, 1.4 * fair_probs),
    ]:
        stop_times = [row[verdict_col] for row in results]
        assert stop_times == [
            at(46 + int(crossed.argmax())) if crossed.any() else None
            for crossed in sign * cumulative_llr >= 1
        ]
        error_rate = np.where(outcomes, true_probs, 1 - true_probs).prod(axis=1) @ [
            time is not None for time in stop_times
        ]
        assert 0.1 < error_rate <= math.exp(-1)


def longest_losing_streak(outcomes) -> int:
    return max(
        (len(list(streak)) for won, streak in groupby(outcomes) if not won), default=0
    )


@pytest.mark.parametrize("length", [1, 2, 3, 5, 11, 12])
def test_streak_probability_matches_exhaustive_enumeration(length):
    win_probs = np.array([0.3, 0, 0.1, 0.5, 0.2, 0.9, 0.25, 0, 0.05, 0.4, 0.15, 1])
    with_streak = [
        outcomes
        for outcomes in product([False, True], repeat=12)
        if longest_losing_streak(outcomes) >= length
    ]
    expected = np.where(with_streak, win_probs, 1 - win_probs).prod(axis=1).sum()
    assert 1 - advance_streak_states(
        np.eye(1, length), win_probs
    ).sum() == pytest.approx(expected, abs=1e-14)


def compute_reference_results(data_dir: str) -> dict[tuple, list]:
    def compute_streak_prob(length: int, win_probs: list[float]) -> float:
        state_probs = [1.0, *[0.0] * length][:length]
        for win_prob in win_probs:
            state_probs = [
                win_prob * sum(state_probs),
                *((1 - win_prob) * p for p in state_probs),
            ][:length]
        return 1 - sum(state_probs)

    groups, expected = defaultdict(list), {}
    for row in records(load(data_dir, "bets"), "placed_time", "bet_id"):
        odds = row["runner_odds"]
        probability = row["win_probability"]
        if (
            None not in (row["won"], odds, probability)
            and odds >= 1
            and 0 <= probability <= 1
        ):
            groups[row["session_id"], row["strategy"]].append(
                (row["won"], 1 / float(odds), float(probability))
            )
    for group_key, rows in groups.items():
        outcomes, *probs_by_basis = zip(*rows)
        longest = longest_losing_streak(outcomes)
        for basis, win_probs in zip(("market", "model"), probs_by_basis):
            expected[*group_key, basis] = [
                len(rows),
                longest,
                *(compute_streak_prob(n, win_probs) for n in (longest, 5, 11)),
            ]
    return expected


def test_streak_probabilities_match_reference_with_and_without_chunking(
    spark, medium_dir, odd_dir, empty_dir
):
    chunked_df = streak_chances(
        read_table(spark, medium_dir, BETS),
        ["session_id", "strategy"],
        bets_per_piece=26,
    )
    unchunked_cases = [
        (folder, losing_streak_chances(spark, folder))
        for folder in (medium_dir, odd_dir, empty_dir)
    ]
    for data_dir, result_df in [(medium_dir, chunked_df), *unchunked_cases]:
        actual, expected = {
            row[:3]: list(row[3:]) for row in result_df.collect()
        }, compute_reference_results(data_dir)
        assert actual == {
            key: pytest.approx(values, abs=1e-12) for key, values in expected.items()
        }


@pytest.mark.parametrize(
    "hopeless",
    [range(0), range(2800, 6100)],
    ids=["long odds", "a stretch without a chance"],
)
def test_large_session_with_long_streaks_is_split_across_tasks(
    spark, tables, monkeypatch, hopeless
):
    def spy_fold_groups(chunks_df, keys, *args):
        max_chunk_counts.append(
            chunks_df.groupBy(*keys).count().groupBy().max("count").first()[0]
        )
        return fold_groups(chunks_df, keys, *args)

    rng, max_chunk_counts = random.Random(5), []
    win_probs = [
        0 if n in hopeless else rng.choice([0.01, 0.02, 0.04]) for n in range(13_000)
    ]
    bets = [
        bet(
            f"{n:05}",
            odds=rng.choice([20, 50]),
            won=rng.random() < win_prob,
            win_probability=exact(win_prob),
        )
        for n, win_prob in enumerate(win_probs)
    ]
    data_dir = tables(bets=bets)
    monkeypatch.setattr(
        "trapline.operators.streak_chances.fold_groups", spy_fold_groups
    )
    results = streak_chances(
        read_table(spark, data_dir, BETS),
        ["session_id", "strategy"],
        bets_per_piece=3000,
    ).collect()
    expected = {
        key: pytest.approx(values, abs=1e-12)
        for key, values in compute_reference_results(data_dir).items()
    }
    assert {row[:3]: list(row[3:]) for row in results} == expected
    assert results[0].longest_streak > 150 and (hopeless or max_chunk_counts == [1, 2])
