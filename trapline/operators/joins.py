"""Skew-resistant joins that use broadcasting, salting and Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr, xxhash64

from trapline.functions.expressions import with_columns
from trapline.operators.rows import without_keys_of
from trapline.session import materialize

ROWS_PER_TASK = 1_000_000

# Salt buckets grow once a table would fill more than this many, so the number of hot keys stays below this limit.
MAX_LANES = 100_000

# Row limit for broadcasting a narrow table: a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Bloom filter sizing: keys per 64-bit word, and the maximum word count. The false positive rate is under 1% up to that size.
KEYS_PER_WORD, MAX_SIEVE_WORDS = 4, 2**22


def find_hot_keys(rows: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the count in ``_lanes``. Always small enough to broadcast."""
    key_counts = rows.groupBy(key).agg(expr("count(*) AS _rows"))
    bucket_size = key_counts.selectExpr(
        f"greatest({rows_per_bucket}, ceil(sum(_rows) / {MAX_LANES}))"
    ).scalar()
    return key_counts.select(
        key, ceil(col("_rows") / bucket_size).cast("int").alias("_lanes")
    ).filter("_lanes > 1")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed rows (inner or any left join) to a lookup that has few rows per key but is too large to broadcast.

    A scan of the key column finds the hot keys. Their rows are spread over as many salt buckets as they
    need, and only their lookup rows are replicated per bucket. The salt is the input partition id rather
    than a row hash, so exact duplicates are spread too. Falls back to a plain join if there are no hot keys.
    """
    hot_keys = find_hot_keys(rows, key, ROWS_PER_TASK)
    hot_keys_arrow = hot_keys.toArrow()
    if not hot_keys_arrow.num_rows:
        return rows.join(lookup, key, how)
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(hot_keys_arrow, hot_keys.schema)
    )
    salted = with_columns(
        rows.join(hot_keys, key, "left"),
        _salt="spark_partition_id() % coalesce(_lanes, 1)",
    )
    replicated = with_columns(
        lookup.join(hot_keys, key, "left"),
        _salt="explode(sequence(0, coalesce(_lanes, 1) - 1))",
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [key, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(row_count: int) -> bool:
    return row_count <= MAX_BROADCAST_ROWS


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return rows.join(broadcast(lookup), key, how)


def choose_join_by_count(max_lookup_rows: int) -> Callable[..., DataFrame]:
    """Return the broadcast join if a lookup of this size can be broadcast, otherwise the salted join."""
    return _broadcast_join if fits_broadcast(max_lookup_rows) else salted_join


def choose_join(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Choose a join strategy from the lookup's row count. The lookup should be cheap to count."""
    return choose_join_by_count(lookup.count())


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return choose_join(lookup)(rows, lookup, key, how)


def _with_bloom_filter_flag(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``_may_be``, which is true if the row's key passes a Bloom filter built from and sized for ``keys``.

    All bits for a key are stored in one word (a blocked Bloom filter), so a single broadcast lookup tests them.
    """
    num_keys = max(keys.count(), 1)
    num_words = min(math.ceil(num_keys / KEYS_PER_WORD), MAX_SIEVE_WORDS)
    hash_indices = range(min(max(round(math.log(2) * 64 * num_words / num_keys), 1), 5))
    word_index = f"pmod(xxhash64({key}) >> 30, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, CAST(xxhash64({key}) >> {6 * i} & 63 AS INT))"
        for i in hash_indices
    )
    bloom_filter = materialize(
        keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
    )
    probed = with_columns(rows, _word=word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return with_columns(
        probed, _may_be=f"coalesce(_bits | {mask} = _bits, false)"
    ).drop("_word", "_bits")


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Prefilter rows against a key set too large to broadcast, keeping all matches and a few false positives."""
    return _with_bloom_filter_flag(rows, keys, key).filter("_may_be").drop("_may_be")


def sifted(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see :func:`apply_bloom_filter`) and definite non-matches."""
    probed = _with_bloom_filter_flag(rows, keys, key)
    return probed.filter("_may_be").drop("_may_be"), probed.filter("NOT _may_be").drop(
        "_may_be"
    )


def sparse_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` :func:`lookup_join` optimized for wide rows with a low match rate.

    If the lookup cannot be broadcast, rows ruled out by a Bloom filter bypass the join and are never shuffled.
    """
    if fits_broadcast(lookup.count()):
        return _broadcast_join(rows, lookup, key, how)
    candidates, unmatched = sifted(rows, lookup, key)
    return salted_join(materialize(candidates), lookup, key, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def without_few_keys_of(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join wide, stored rows like :func:`without_keys_of`. If few keys overlap, only the keys are shuffled."""
    key_hash = xxhash64(*keys).alias("_hash")
    shared_keys = materialize(
        others.select(*keys, key_hash)
        .join(rows.select(key_hash), "_hash", "left_semi")
        .select(*keys)
    )
    return without_keys_of(
        rows,
        broadcast(shared_keys) if fits_broadcast(shared_keys.count()) else shared_keys,
        keys,
    )
