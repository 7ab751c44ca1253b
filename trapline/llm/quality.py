"""Select text that resembles known high-quality text using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, lit, some, xxhash64

from trapline.functions.expressions import with_columns, named
from trapline.llm.corpus import (
    ROW_KEY_EXPR,
    TEXT_BYTES_EXPR,
    limit_arrow_batch_bytes,
    map_texts,
    without,
)
from trapline.llm.quality_taint import fit_taint_model
from trapline.operators.joins import lookup_join, sparse_join
from trapline.operators.running import with_row_number
from trapline.session import materialize

# Matches a word or a run of punctuation. Case and punctuation are preserved because they often signal low quality.
TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")

# Sentinel for a token that repeats nearby tokens. It is outside the CRC32 range, so no token hash collides with it.
REPEAT_TOKEN_HASH = 2**32

# Fibonacci hashing multiplier for bigrams: an odd number close to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# MinHash over a text's longer sentences, shared by its exact duplicates and most of its near-duplicates.
FAMILY_KEY_EXPR = r"""coalesce(
    array_min(transform(split(text, '[.\n]'), sentence -> IF(octet_length(sentence) > 40, xxhash64(sentence), NULL))),
    xxhash64(text)) AS family"""

# Deviations from the expected count within this many standard errors are treated as sampling noise.
NOISE_STD_ERRORS = 2

# Relative rank error allowed in the quantile sketch.
RANK_ERROR = 0.001

# Row indices of the count matrix, one per text category.
KINDS = RAW, TARGET, TAINTED, SOUND = range(4)


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance resampling.

    ``buckets`` is the number of hash buckets for unigrams, with the same number again for bigrams. The target model
    is interpolated with the raw model using weight ``raw_share`` and ``smoothing`` pseudocounts per bucket. At most
    ``max_labelled`` labelled documents are used, sampled by ID hash. One in ``held_out_every`` of them is held out
    from training to calibrate the sample size, unless ``keep_share`` sets that size. Only documents with a log weight
    below ``-least_evidence`` reduce the sample size, which protects very short texts.

    ``taint`` names a boolean label column for a defect that shows in only a few words, such as toxicity. The taint
    model hashes words into ``taint_buckets`` buckets.
    """

    buckets: int = 2**15
    raw_share: float = 0.01
    smoothing: float = 20.0
    max_labelled: int = 400_000
    held_out_every: int = 3
    least_evidence: float = 10.0
    keep_share: float | None = None
    seed: int = 0
    taint: str | None = None
    taint_buckets: int = 2**20

    def __post_init__(self) -> None:
        if self.keep_share is not None and not 0 <= self.keep_share <= 1:
            raise ValueError("the share to keep must be from 0 to 1")


def hash_tokens(text: bytes) -> np.ndarray:
    """Tokenize the text and return the hash of each token.

    A token equal to those two and four positions earlier is replaced with :data:`REPEAT_TOKEN_HASH`. Repetitive text
    then yields the same features whichever words it repeats, which plain word counts cannot capture.
    """
    tokens = np.fromiter(map(zlib.crc32, TOKEN_PATTERN.findall(text)), np.uint64)
    tokens[4:][
        (tokens[4:] == tokens[2:-2]) & (tokens[4:] == tokens[:-4])
    ] = REPEAT_TOKEN_HASH
    return tokens


def ngram_buckets(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the bucket of each unigram, followed by the bucket of each bigram offset by ``num_buckets``."""
    bigrams = (tokens[:-1] * HASH_MULTIPLIER + tokens[1:]) * HASH_MULTIPLIER >> 32
    return np.concatenate(
        [tokens % num_buckets, num_buckets + bigrams % num_buckets]
    ).astype(np.int32)


def _count_ngrams_by_bucket(texts: DataFrame, config: ResamplingConfig) -> np.ndarray:
    """Compute per-bucket counts for each of the :data:`KINDS` in one pass, pre-aggregating within each partition.

    ``RAW`` and ``TARGET`` hold the n-gram counts of all texts and of ``is_target`` texts. ``TAINTED`` and ``SOUND``
    hold the document frequency of each word where ``is_tainted`` is true and false, respectively.

    Each ``family`` of near-duplicates has a total weight of one. Otherwise, a good but unlabelled text with a million
    duplicates would make its own n-grams look low-quality, and every copy would be rejected.
    """
    shape = len(KINDS), max(2 * config.buckets, config.taint_buckets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for text, is_target, is_tainted, weight in zip(*batch.to_pydict().values()):
                tokens = hash_tokens(text)
                np.add.at(
                    counts[TARGET if is_target else RAW],
                    ngram_buckets(tokens, config.buckets),
                    weight,
                )
                if is_tainted is not None:
                    counts[
                        TAINTED if is_tainted else SOUND,
                        np.unique(tokens % config.taint_buckets),
                    ] += weight
        counts[RAW] += counts[TARGET]
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.flat[nonzero_idx]})

    family_sizes = materialize(
        texts.groupBy("family").agg(*named(members="count(*)")).filter("members > 1")
    )
    weighted = with_columns(
        sparse_join(texts, family_sizes, "family", "left"),
        share="1D / coalesce(members, 1)",
    )
    weighted = limit_arrow_batch_bytes(
        weighted.select("text", "is_target", "is_tainted", "share")
    )
    totals = (
        weighted.mapInArrow(count_partition, "cell long, n double")
        .groupBy("cell")
        .agg(*named(n="sum(n)"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    raw: np.ndarray, target: np.ndarray, config: ResamplingConfig
) -> np.ndarray:
    """Compute each bucket's log probability ratio of the target model to the raw model.

    Each target count is first shrunk towards its expected value by up to the sampling noise. Otherwise, that noise
    would accumulate and penalize any long text that the target model has not seen.
    """
    expected = raw * target.sum() / max(raw.sum(), 1)
    noise = NOISE_STD_ERRORS * np.sqrt(expected)
    ratio = (np.clip(expected, target - noise, target + noise) + config.smoothing) / (
        expected + config.smoothing
    )
    ratio /= np.average(ratio, weights=raw) if raw.any() else 1
    return np.log(config.raw_share + (1 - config.raw_share) * ratio)


def _make_log_weight_fn(
    counts: np.ndarray, tainted_fraction: float, config: ResamplingConfig
) -> Callable[[bytes], float]:
    """Return a function that computes a text's log importance weight.

    Raw text is modelled as a mixture of tainted target text, with weight ``tainted_fraction``, and the corpus-wide
    distribution. With the corpus counts alone, enough good words would outweigh any number of insults.
    """
    log_ratios = compute_log_ratios(
        *counts[[RAW, TARGET], : 2 * config.buckets], config
    )
    taint_model = fit_taint_model(counts[TAINTED], counts[SOUND])

    def compute_log_weight(text: bytes) -> float:
        tokens = hash_tokens(text)
        corpus_log_ratio = log_ratios[ngram_buckets(tokens, config.buckets)].sum()
        if taint_model is None:
            return corpus_log_ratio
        taint_term = math.log(tainted_fraction) + taint_model.log_ratio(
            (tokens % config.taint_buckets).astype(np.int64)
        )
        return -np.logaddexp(
            math.log1p(-tainted_fraction) - corpus_log_ratio, taint_term
        )

    return compute_log_weight


def find_weight_threshold(
    log_weights: np.ndarray, is_good: np.ndarray, max_threshold: float
) -> float:
    """Return the log weight threshold that misclassifies the fewest labelled documents.

    The result is the midpoint of the best interval and never exceeds ``max_threshold``. It is negative infinity if
    rejecting nothing performs equally well.
    """
    is_below_max = log_weights < max_threshold
    unique_weights, inverse = np.unique(log_weights[is_below_max], return_inverse=True)
    errors = np.cumsum(
        [0, *np.bincount(inverse, np.where(is_good[is_below_max], 1, -1))]
    )
    edges = [-math.inf, *unique_weights, max_threshold]
    best_idx = int(errors.argmin())
    return float(edges[best_idx] + edges[best_idx + 1]) / 2


def _sample_size(weighted: DataFrame, config: ResamplingConfig) -> int:
    if config.keep_share is not None:
        return round(config.keep_share * weighted.count())
    by_id = weighted.filter("is_held_out").groupBy("row_key.doc_id", "good")
    held_out = by_id.agg(*named(log_weight="min(log_weight)")).toArrow()
    threshold = find_weight_threshold(
        held_out["log_weight"].to_numpy(),
        held_out["good"].to_numpy(),
        -config.least_evidence,
    )
    return weighted.filter(col("log_weight") > threshold).count()


def _kth_largest_key(keys: DataFrame, k: int) -> float:
    """Return the exact k-th largest ``sampling_key``, or infinity if k is 0.

    Approximate quantiles bound the value, so only the rows within those bounds are sorted.
    """
    if not k:
        return math.inf
    count, key = keys.count(), col("sampling_key")
    probabilities = [
        min(max(1 - (k + margin) / count - margin * RANK_ERROR, 0.0), 1.0)
        for margin in (2, -2)
    ]
    low, high = keys.approxQuantile("sampling_key", probabilities, RANK_ERROR)
    candidates = with_row_number(
        keys.filter(key.between(low, high)).select((-key).alias("descending")),
        ["descending"],
    )
    return (
        -candidates.filter(col("step") == k - keys.filter(key > high).count())
        .first()
        .descending
    )


def _sample_labels(labels: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return one row per sampled ``doc_id`` with ``good``, ``is_held_out`` and ``is_tainted`` (null if held out)."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND good IS NOT NULL").groupBy(
        "doc_id"
    )
    taint_col = col(config.taint) if config.taint else lit(None).cast("boolean")
    valid_labels = valid_labels.agg(
        every("good").alias("good"), some(taint_col).alias("is_tainted")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labelled
    )
    sample = with_columns(
        sample, is_held_out=f"pmod(xxhash64(doc_id), {config.held_out_every}) = 0"
    )
    return materialize(
        with_columns(sample, is_tainted="IF(is_held_out, NULL, is_tainted)")
    )


def _compute_sampling_decisions(
    documents: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Return each row's ``row_key``, ``log_weight``, ``sampling_key`` and ``kept`` flag."""
    sample = _sample_labels(labels, config)
    texts = lookup_join(
        documents.selectExpr("doc_id", ROW_KEY_EXPR, FAMILY_KEY_EXPR, TEXT_BYTES_EXPR),
        sample,
        "doc_id",
        "left",
    )

    counts = _count_ngrams_by_bucket(
        with_columns(texts, is_target="good AND NOT is_held_out"), config
    )
    tainted_fraction = sample.selectExpr("avg(CAST(is_tainted AS INT))").first()[0]
    log_weight_fn = _make_log_weight_fn(counts, tainted_fraction, config)

    def score_batch(batch: pa.Array) -> list[float]:
        return [log_weight_fn(text) for text in batch.to_pylist()]

    weighted = map_texts(
        texts.drop("doc_id", "family", "is_tainted"), score_batch, "log_weight double"
    )
    # Derive the noise from a hash so that task retries are deterministic.
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(row_key, {config.seed}), 12) + 0.5D) / {2**52}"
    )
    weighted = materialize(
        with_columns(weighted, sampling_key=f"log_weight - ln(-ln({uniform_expr}))")
    )

    is_kept = col("sampling_key") >= _kth_largest_key(
        weighted.select("sampling_key"), _sample_size(weighted, config)
    )
    return weighted.select(
        "row_key", "log_weight", "sampling_key", is_kept.alias("kept")
    )


def resample_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Sample documents (``doc_id``, ``text``) that resemble those marked ``good`` in labels (``doc_id``, ``good``).

    A document's importance weight is the ratio of its likelihoods under hashed n-gram models of the good documents
    and of all documents. Taking the top k log weights after adding Gumbel noise samples without replacement. By
    default, k is the number of documents in the corpus whose weight exceeds the threshold that best separates good
    and bad held-out documents. Returns one row per input row: ``doc_id``, ``log_weight``, ``sampling_key`` and
    ``kept``. The texts are never shuffled.

    If ``config.taint`` is set, the model of all documents gains a second mixture component for tainted text, so
    otherwise good prose containing a few marker words gets a low weight. A word needs about seven labelled documents
    to become a marker; without markers the taint has no effect. A null taint label means unknown, and conflicting
    taint labels resolve to true.

    Null, empty or blank text has log weight 0, and texts are never truncated. Duplicate rows tie, and all rows tied
    with the k-th are kept. Labels with a null ID or null ``good`` are ignored, and conflicting labels resolve to bad.
    Nothing is rejected if no held-out document is bad. Null IDs are passed through, other columns are ignored, and
    empty input produces empty output.
    """
    return _compute_sampling_decisions(documents, labels, config).select(
        "row_key.doc_id", "log_weight", "sampling_key", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows that :func:`resample_by_importance` keeps, with all their original columns."""
    return without(
        documents,
        _compute_sampling_decisions(documents, labels, config).filter("NOT kept"),
    )
