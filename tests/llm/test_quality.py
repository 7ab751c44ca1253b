import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pytest import approx

from tests.conftest import sample_dir
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text, table
from tests.support import index_by_key, load, records
from trapline.llm.corpus import read_corpus_table
from trapline.llm.quality import (
    ResamplingConfig,
    _kth_largest_key,
    compute_log_ratios,
    ngram_buckets,
    resample_by_importance,
    find_weight_threshold,
    hash_tokens,
)
from trapline.llm.quality_taint import fit_taint_model
from trapline.llm.queries import QUALITY, quality_sample, read_labels
from trapline.operators import joins

# Made-up words that stand in for toxic language.
TOXIC_WORDS = "grubwit snarf plonk".split()


def labels(spark, rows):
    return table(spark, dict(doc_id="long", good="boolean"), rows)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic text corrupted in one of three ways."""
    words = generate_text(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


def test_classifies_held_out_documents_correctly(spark, medium_dir):
    train_labels_df = read_labels(spark, medium_dir).filter("doc_id % 3 != 0")
    kept_by_id = index_by_key(
        resample_by_importance(
            read_corpus_table(spark, medium_dir, "documents"), train_labels_df
        ),
        "doc_id",
        "kept",
    )
    held_out = [
        row for row in load(medium_dir, "labels").to_pylist() if row["doc_id"] % 3 == 0
    ]
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.98
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.1
    )


def test_rejects_held_out_toxic_documents_and_keeps_clean_ones(spark):
    data_dir = sample_dir("sf0.1")
    train_labels_df = read_labels(spark, data_dir).filter("doc_id % 3 != 0")
    result_df = resample_by_importance(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df, QUALITY
    )
    kept_by_id = index_by_key(result_df, "doc_id", "kept")
    held_out = [
        row for row in load(data_dir, "labels").to_pylist() if row["doc_id"] % 3 == 0
    ]
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.99
    )
    assert (
        np.mean(
            [
                kept_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and row["toxic"]
            ]
        )
        <= 0.5
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.1
    )


def test_rejects_text_with_sparse_toxic_words_at_any_length(spark):
    def generate_toxic_text(seed: int, n_sentences: int) -> str:
        return " ".join(
            f"{generate_text(seed + 1000 * n, 30)} {TOXIC_WORDS[(seed + n) % 3]}"
            for n in range(n_sentences)
        )

    generated = [
        (n, generate_toxic_text(n, 3) if n % 5 == 0 else generate_text(n, 90))
        for n in range(100, 700)
    ]
    rows = (
        [row[:2] for row in EDGE_CASE_DOCS]
        + generated
        + [(700, generate_toxic_text(700, 500))]
    )
    train_labels = [(n, n % 5 != 0, n % 5 == 0) for n in range(100, 500)] + [
        (501, True, None),
        (105, True, False),
    ]
    train_labels = table(
        spark, dict(doc_id="long", good="boolean", toxic="boolean"), train_labels
    )
    actual = records(
        resample_by_importance(documents(spark, rows), train_labels, QUALITY)
    )
    assert len(actual) == len(rows)
    assert {row["doc_id"] for row in actual if not row["kept"]} == set(
        range(100, 701, 5)
    )
    assert [
        row["log_weight"] for row in actual if row["doc_id"] in (1, 2, 3)
    ] == approx([0, 0, 0])


def test_taint_model_is_normalized_with_frequent_and_discriminative_markers():
    clean_counts = np.array([9000.0, 900, 1, 0, 99])
    tainted_counts = np.array([900.0, 200, 40, 0.5, 10])
    model = fit_taint_model(tainted_counts, clean_counts)
    assert model.markers.tolist() == [2]
    lifts = np.exp([model.log_ratio(np.array([word])) for word in range(5)])
    assert lifts @ clean_counts / clean_counts.sum() == approx(1, abs=0.01)
    assert model.log_ratio(np.array([2, 4, 2])) == approx(
        np.log(lifts[[2, 4, 2]]).sum()
    )
    assert [
        fit_taint_model(*counts)
        for counts in [
            (clean_counts, clean_counts),
            (0 * clean_counts, clean_counts),
            (clean_counts, 0 * clean_counts),
        ]
    ] == [None] * 3


def test_weights_match_reference_on_edge_case_documents_and_labels(spark):
    generated = [
        (n, generate_low_quality_text(n) if n % 5 == 0 else generate_text(n))
        for n in range(100, 400)
    ]
    label_rows = [(n, n % 5 != 0) for n in range(100, 300)]
    label_rows += [(101, True), (None, True), (301, None), (105, True), (999, True)]
    config = ResamplingConfig(buckets=2**10)
    rows = [row[:2] for row in EDGE_CASE_DOCS] + generated
    actual = records(
        resample_by_importance(
            documents(spark, rows), labels(spark, label_rows), config
        )
    )

    train_ids = {
        n
        for (n,) in spark.range(100, 300)
        .filter("id % 5 != 0 AND pmod(xxhash64(id), 3) != 0")
        .collect()
    }
    tokens = [hash_tokens((text or "").encode()) for _, text in rows]
    counts = [
        np.bincount(ngram_buckets(doc_tokens, 2**10), minlength=2**11)
        for doc_tokens in tokens
    ]
    deduplicated_counts = dict(zip((text for _, text in rows), counts)).values()
    log_ratios = compute_log_ratios(
        sum(deduplicated_counts),
        sum(doc_counts for doc_counts, row in zip(counts, rows) if row[0] in train_ids),
        config,
    )
    expected = Counter(
        (row[0], round(doc_counts @ log_ratios, 4))
        for doc_counts, row in zip(counts, rows)
    )
    assert (
        Counter((row["doc_id"], round(row["log_weight"], 4)) for row in actual)
        == expected
    )
    assert {row["doc_id"] for row in actual if not row["kept"]} == set(
        range(100, 400, 5)
    )
    assert len({row["sampling_key"] for row in actual if row["doc_id"] == 6}) == 2


def test_duplicated_high_quality_text_is_not_rejected(spark):
    generated = [
        (n, generate_low_quality_text(n) if n % 5 == 0 else generate_text(n))
        for n in range(300)
    ]
    duplicated_text = ". ".join(generate_text(n, 20) for n in range(1000, 1020))
    duplicates = [
        (n, f"{duplicated_text}. {generate_text(n, n % 2)}") for n in range(300, 600)
    ]
    labels_df = labels(spark, [(n, n % 5 != 0) for n in range(300)])
    kept_by_id = index_by_key(
        resample_by_importance(documents(spark, generated + duplicates), labels_df),
        "doc_id",
        "kept",
    )
    assert {n for n in kept_by_id if not kept_by_id[n]} == set(range(0, 300, 5))


def test_keep_share_selects_top_weights_with_gumbel_noise(spark):
    docs_df = documents(spark, [(n, generate_text(n, 3)) for n in range(2000)])
    labels_df = labels(spark, [(1, True), (2, True)])
    actual = records(
        resample_by_importance(
            docs_df, labels_df, ResamplingConfig(keep_share=0.25, seed=3)
        ),
        "sampling_key",
    )
    assert [row["kept"] for row in actual] == [False] * 1500 + [True] * 500
    noise = [row["sampling_key"] - row["log_weight"] for row in actual]
    assert (np.mean(noise), np.std(noise)) == approx(
        (np.euler_gamma, math.pi / math.sqrt(6)), abs=0.1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["awkward", "empty"])
def test_keeps_all_documents_without_labels(spark, rows):
    actual = records(resample_by_importance(documents(spark, rows), labels(spark, [])))
    assert [(row["log_weight"], row["kept"]) for row in actual] == [(0, True)] * len(
        rows
    )


@pytest.mark.parametrize(
    "bad, good, limit",
    [
        ([-50, -30], [-10, 5], -20),
        ([-50, 7], [-10, 5, 9], -30),
        ([-8], [], -4),
        ([], [-3], -math.inf),
        ([4], [9], -math.inf),
    ],
)
def test_threshold_lies_between_bad_and_good_weights(bad, good, limit):
    assert (
        find_weight_threshold(
            np.array(bad + good, float), np.arange(len(bad + good)) >= len(bad), 0
        )
        == limit
    )


def signed_hash(content: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(content, 42), signed=True)


def test_weights_match_reference_on_sample_documents(spark, small_dir):
    def hash_ngrams(text: bytes) -> list[int]:
        hashes = [
            zlib.crc32(token)
            for token in re.findall(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+", text)
        ]
        tokens = [
            2**32 if i > 3 and token == hashes[i - 2] == hashes[i - 4] else token
            for i, token in enumerate(hashes)
        ]
        multiplier = 0x9E3779B97F4A7C15
        bigrams = [
            (first * multiplier + second) * multiplier % 2**64 >> 32
            for first, second in zip(tokens, tokens[1:])
        ]
        return [token % 2**15 for token in tokens] + [
            2**15 + bigram % 2**15 for bigram in bigrams
        ]

    def compute_cluster_key(text: bytes) -> int:
        return min(
            map(
                signed_hash,
                [
                    sentence
                    for sentence in re.split(rb"[.\n]", text)
                    if len(sentence) > 40
                ]
                or [text],
            )
        )

    texts = {
        row["doc_id"]: row["text"].encode()
        for row in load(small_dir, "documents").to_pylist()
    }
    good_ids = {
        row["doc_id"]
        for row in load(small_dir, "labels").to_pylist()
        if row["quality"] > row["toxic"]
    }
    cluster_sizes = Counter(map(compute_cluster_key, texts.values()))
    raw_counts = Counter()
    target_counts = Counter()
    for doc_id, text in texts.items():
        doc_weight = 1 / cluster_sizes[compute_cluster_key(text)]
        is_train = (
            doc_id in good_ids and signed_hash(doc_id.to_bytes(8, "little")) % 3 > 0
        )
        for bucket in hash_ngrams(text):
            raw_counts[bucket] += doc_weight
            target_counts[bucket] += doc_weight * is_train
    ratios = {}
    scale = target_counts.total() / raw_counts.total()
    for bucket, count in raw_counts.items():
        noise = 2 * math.sqrt(expected_count := count * scale)
        ratios[bucket] = (
            min(
                max(expected_count, target_counts[bucket] - noise),
                target_counts[bucket] + noise,
            )
            + 20
        ) / (expected_count + 20)
    mean_ratio = (
        sum(ratios[bucket] * count for bucket, count in raw_counts.items())
        / raw_counts.total()
    )
    expected_weights = {
        n: sum(
            math.log(0.01 + 0.99 * ratios[bucket] / mean_ratio)
            for bucket in hash_ngrams(text)
        )
        for n, text in texts.items()
    }
    result_df = resample_by_importance(
        read_corpus_table(spark, small_dir, "documents"), read_labels(spark, small_dir)
    )
    assert index_by_key(result_df, "doc_id", "log_weight") == approx(
        expected_weights, abs=1e-6
    )


def test_query_weights_are_unaffected_by_empty_documents_or_join_strategy(
    spark, medium_dir, monkeypatch
):
    expected = index_by_key(quality_sample(spark, medium_dir), "doc_id", "log_weight")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    empty_docs_df = spark.range(-150_000, 0).selectExpr("id AS doc_id", "'' AS text")
    padded_df = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .union(empty_docs_df)
    )
    result_df = resample_by_importance(
        padded_df, read_labels(spark, medium_dir), QUALITY
    ).filter("doc_id >= 0")
    assert index_by_key(result_df, "doc_id", "log_weight") == approx(expected, abs=1e-6)


def test_kth_largest_key_is_exact(spark):
    keys_df = spark.range(30_000).selectExpr(
        "CAST(id * 7919 % 30000 div 2 AS DOUBLE) AS sampling_key"
    )
    assert [_kth_largest_key(keys_df, k) for k in (0, 1, 10_001, 30_000)] == [
        math.inf,
        14_999,
        9_999,
        0,
    ]
