"""Test the sampler against exact posteriors and the scores against reference counts. All texts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_DOCS, table
from tests.support import load, records
from trapline.llm import restaurants
from trapline.llm.language_model import SamplingSettings, score_documents
from trapline.llm.ngram_shards import shard_ngrams, plan_shard_layout
from trapline.llm.queries import perplexities
from trapline.llm.restaurants import ChineseRestaurantFranchise, sample_table_counts

DOCUMENT_SCHEMA = dict(doc_id="long", text="string", held_out="boolean")
FAST_SAMPLING_OPTIONS = dict(sweeps=2, samples=2)


def table_count_distribution(
    customers: int, appeal: float, discount: float
) -> np.ndarray:
    """Return the exact distribution of the table count, computed by seating customers sequentially."""
    pmf = np.eye(customers + 1)[0]
    tables = np.arange(customers + 1)
    for seated in range(customers):
        pmf = np.roll(pmf, 1) * appeal + pmf * (seated - discount * tables)
        pmf /= pmf.sum()
    return pmf


@pytest.mark.parametrize("customers", [2, 5, 128, 129, 1500])
@pytest.mark.parametrize(
    "appeal, discount", [(0.05, 0.9), (3, 0.3), (40, 0.8), (3000, 0.6)]
)
def test_sampled_table_counts_match_exact_distribution(customers, appeal, discount):
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, appeal),
        discount,
        np.random.default_rng(0),
    )
    empirical_pmf = np.bincount(samples, minlength=customers + 1) / len(samples)
    ks_distance = np.abs(
        (empirical_pmf - table_count_distribution(customers, appeal, discount)).cumsum()
    ).max()
    assert ks_distance < (
        0.012 if customers <= restaurants.STIRLING_TABLE_SIZE else 0.06
    )


def test_chain_converges_to_exact_posterior_predictive():
    counts, base, (discount, strength) = (
        np.array([[4, 1], [2, 3], [0, 2]]),
        np.array([0.3, 0.7]),
        (0.6, 1.5),
    )

    @cache
    def stirling(c: int, t: int) -> float:
        return (
            float(c == t)
            if 0 in (c, t)
            else stirling(c - 1, t - 1) + (c - 1 - discount * t) * stirling(c - 1, t)
        )

    def seating_weight(customers, tables) -> float:
        table_factor = math.prod(strength + discount * n for n in range(sum(tables)))
        customer_factor = math.prod(strength + n for n in range(sum(customers)))
        return (
            table_factor / customer_factor * math.prod(map(stirling, customers, tables))
        )

    def predictive(customers, tables, parent):
        return (
            customers
            - discount * np.array(tables)
            + (strength + discount * sum(tables)) * parent
        ) / (strength + sum(customers))

    def enumerate_seatings(customers):
        return product(*(range(min(count, 1), count + 1) for count in customers))

    total, weighted_sum = 0, 0
    for child_tables in product(*map(enumerate_seatings, counts)):
        parent_customers = np.sum(child_tables, axis=0)
        for parent_tables in enumerate_seatings(parent_customers):
            weight = (
                seating_weight(parent_customers, parent_tables)
                * np.prod(base**parent_tables)
                * math.prod(map(seating_weight, counts, child_tables))
            )
            parent_probs = predictive(parent_customers, parent_tables, base)
            total += weight
            weighted_sum += weight * np.array(
                [
                    predictive(*restaurant, parent_probs)
                    for restaurant in zip(counts, child_tables)
                ]
            )

    contexts = np.repeat(np.arange(3), 2)
    words = np.tile(np.arange(2), 3)
    paths = np.arange(6)
    franchise = ChineseRestaurantFranchise(
        words, counts.ravel(), [(0, paths, np.zeros(6, int)), (1, paths, contexts)]
    )
    parameters = np.tile([discount, strength], (2, 1))
    rng = np.random.default_rng(0)
    mean_probs = 0
    for _ in range(1500):
        franchise.sweep(base, parameters, rng)
        mean_probs += franchise.predict(base, parameters)[franchise.dish_of] / 1500
    assert mean_probs == pytest.approx((weighted_sum / total).ravel(), abs=0.01)


def test_recovers_discount_and_strength_from_simulated_data():
    rng, pairs = np.random.default_rng(1), []
    for context in range(400):
        sizes, dishes = [], []
        for seated in range(40):
            weights = np.array([*(size - 0.4 for size in sizes), 3 + 0.4 * len(sizes)])
            if (
                table_index := rng.choice(len(weights), p=weights / (3 + seated))
            ) == len(sizes):
                sizes, dishes = [*sizes, 0], [*dishes, rng.integers(500)]
            sizes[table_index] += 1
            pairs.append((context, dishes[table_index]))
    contexts, words = np.array(pairs).T
    franchise = ChineseRestaurantFranchise(
        words, np.ones(len(words)), [(0, np.arange(len(words)), contexts)]
    )
    parameters = np.array([restaurants.INITIAL_HYPERPARAMETERS])
    for _ in range(80):
        franchise.sweep(np.full(franchise.roots, 1 / 500), parameters, rng)
        parameters[0] = franchise.draw_parameters(
            franchise.levels[0], parameters[0], rng
        )
    assert parameters[0] == pytest.approx([0.4, 3], rel=0.25)


def test_deserialized_franchise_produces_same_samples():
    (words, contexts), paths = np.random.default_rng(2).integers(
        8, size=(2, 3000)
    ), np.arange(3000)
    original = ChineseRestaurantFranchise(
        words, np.ones(3000), [(0, paths, np.zeros(3000, int)), (1, paths, contexts)]
    )
    serialized = original.to_bytes()
    base = np.full(8, 1 / 8)
    parameters = np.tile(restaurants.INITIAL_HYPERPARAMETERS, (2, 1))
    assert b"trapline" not in serialized, "a task can read it without the package"
    restored = ChineseRestaurantFranchise.from_bytes(serialized)
    for franchise in (original, restored):
        franchise.sweep(base, parameters, np.random.default_rng(0))
    assert np.array_equal(
        restored.predict(base, parameters), original.predict(base, parameters)
    )
    assert (restored.tables < restored.customers).any()


def compute_expected_counts(rows: list[tuple]) -> list[dict]:
    tokens = [
        [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]
        for _, text, _ in rows
    ]
    counts = Counter(
        token
        for (*_, held_out), doc_tokens in zip(rows, tokens)
        if not held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        dict(
            doc_id=doc_id,
            held_out=bool(held_out),
            n_tokens=len(doc_tokens),
            n_known=sum(token in counts for token in doc_tokens),
            train_tokens=counts.total(),
            base_score=sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for (doc_id, _, held_out), doc_tokens in zip(rows, tokens)
    ]


def assert_counts_match(actual: list[dict], rows: list[tuple]) -> None:
    expected = compute_expected_counts(rows)
    sort_key = lambda row: (repr(row["doc_id"]), row["n_tokens"], row["base_score"])
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row["base_score"] == pytest.approx(
            expected_row.pop("base_score"), rel=1e-11
        )
        assert {name: actual_row[name] for name in expected_row} == expected_row
        assert actual_row["score"] <= 0 and actual_row["perplexity"] == pytest.approx(
            10 ** (-actual_row["score"] / actual_row["n_tokens"])
        )


def held_out_perplexity(scored_rows: list[dict], score_col: str = "score") -> float:
    held_out = [row for row in scored_rows if row["held_out"]]
    return 10 ** (
        -sum(row[score_col] for row in held_out)
        / sum(row["n_tokens"] for row in held_out)
    )


def test_edge_case_counts_and_scores_are_independent_of_row_order(spark):
    rows = [(doc_id, text, False) for doc_id, text, _ in EDGE_CASE_DOCS]
    rows += [(20, "S E s e É é", None), (21, "never seen S", True), (22, None, True)]
    actual, actual_reversed = (
        records(
            score_documents(
                table(spark, DOCUMENT_SCHEMA, r),
                SamplingSettings(**FAST_SAMPLING_OPTIONS),
            )
        )
        for r in (rows, rows[::-1])
    )
    assert_counts_match(actual, rows)
    assert sorted(actual, key=repr) == sorted(actual_reversed, key=repr)


def generate_trigram_text(seed: int) -> str:
    """Generate text in which each word is one of two candidates determined by the previous two words."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(80):
        words.append(zlib.crc32(bytes([*words[-2:], rng.randrange(2)])) % 23)
    return " ".join(f"w{word}" for word in words[2:])


@pytest.mark.parametrize("shard_tokens", [2**20, 1500])
def test_trigram_model_learns_second_order_source_with_few_or_many_hot_contexts(
    spark, shard_tokens
):
    rows = [(n, generate_trigram_text(n), n % 5 == 1) for n in range(300)]
    settings = SamplingSettings(order=3, sweeps=4, samples=2, shard_tokens=shard_tokens)
    actual = records(score_documents(table(spark, DOCUMENT_SCHEMA, rows), settings))
    assert_counts_match(actual, rows)
    assert (
        1.9 < held_out_perplexity(actual) < 2.4
        and held_out_perplexity(actual, "base_score") > 20
    )


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    train_rows = [
        (-1, " ".join(rng.choices("aab", k=rng.choice([0, 0, 0, 1, 1, 1, 2]))), False)
        for _ in range(400)
    ]
    held_out_rows = [
        (size, " ".join(words), True)
        for size in range(7)
        for words in product(["a", "b", "new"], repeat=size)
    ]
    actual = records(
        score_documents(
            table(spark, DOCUMENT_SCHEMA, train_rows + held_out_rows),
            SamplingSettings(shard_tokens=2**16, **FAST_SAMPLING_OPTIONS),
        )
    )
    *shorter_masses, last_mass = (
        sum(10 ** row["score"] for row in actual if row["doc_id"] == size)
        for size in range(7)
    )
    # Beyond some length the probability mass decays by a constant ratio per word, so the tail is a geometric series.
    assert sum(shorter_masses) + last_mass / (
        1 - last_mass / shorter_masses[-1]
    ) == pytest.approx(1, abs=2e-6)


def test_frequent_bigram_does_not_skew_shards(spark):
    texts_df = spark.range(3000).selectExpr(
        "concat(repeat('of the ', 10), array_join(sequence(20 * id, 20 * id + 19), ' ')) AS text",
        "false AS held_out",
        "xxhash64(id) AS salt",
    )
    layout = plan_shard_layout(texts_df, 3, 4000)
    sizes = [
        row[1]
        for row in shard_ngrams(texts_df, layout)
        .filter("shard >= 0")
        .groupBy("shard")
        .sum("n_rows")
        .collect()
    ]
    assert sum(sizes) == 3000 * 41 and max(sizes) < 1.3 * 4000


def test_model_beats_unigram_baseline_on_held_out_sample_documents(spark, medium_dir):
    docs = load(medium_dir, "documents").to_pylist()
    rows = [
        (row["doc_id"], row["text"], zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1)
        for row in docs
    ]
    actual = records(perplexities(spark, medium_dir))
    assert_counts_match(actual, rows)
    assert held_out_perplexity(actual) < 0.8 * held_out_perplexity(actual, "base_score")


def test_empty_input_returns_no_rows_and_empty_training_set_scores_zero(spark):
    assert score_documents(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()
    (row,) = records(
        score_documents(
            table(spark, DOCUMENT_SCHEMA, [(1, "a b", True)]),
            SamplingSettings(rounds=1, **FAST_SAMPLING_OPTIONS),
        )
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (
        0,
        0,
        0,
        0,
    )
