"""Exact deduplication that handles skew from heavily duplicated texts and is safe against hash collisions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trapline.functions.expressions import with_columns, named
from trapline.llm.corpus import ROW_KEY_EXPR, filter_and_deduplicate
from trapline.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_join,
    apply_bloom_filter,
)
from trapline.session import materialize

DIGEST = "unhex(sha2(content, 256))"

# A digest gets one salt per COPIES_PER_SALT rows, capped at MAX_SALTS. The final aggregation sees one copy per salt.
COPIES_PER_SALT = 256
MAX_SALTS = 1024

# For pure ASCII text, lower() is equivalent to translate() and many times faster.
CONTENT = (
    "coalesce(IF(octet_length(text) = length(text), lower(text), "
    f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')), '')"
)


def _find_duplicate_digests(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy("digest").count().filter("count > 1").select("digest")
    )


def _classes(contents: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row per distinct content: its ``digest``, the row key to keep (``keeper``) and its ``group_size``.

    The content is part of the grouping key in all three stages: the map-side partial aggregation within each task,
    the final aggregation per digest and salt, and a second aggregation across salts. Unsalted groups are already
    complete before the last stage, so their text is left out of that shuffle.
    """
    hot_keys = broadcast(find_hot_keys(digests, "digest", COPIES_PER_SALT))
    salt_expr = (
        f"IF(_lanes IS NULL, NULL, spark_partition_id() % least(_lanes, {MAX_SALTS}))"
    )
    salted = with_columns(contents.join(hot_keys, "digest", "left"), salt=salt_expr)
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        *named(winner="max(row_key)", copies="count(*)")
    )
    content_keys = named(
        content="IF(salt IS NULL, NULL, content)",
        whole_group="IF(salt IS NULL, winner, NULL)",
    )
    classes = per_salt.groupBy("digest", *content_keys).agg(
        *named(keeper="max(winner)", group_size="sum(copies)")
    )
    return classes.select("digest", "keeper", "group_size")


def _join_content_classes(digests: DataFrame, classes: DataFrame) -> DataFrame:
    """Join each row to its content class by digest. Unmatched rows are unique and form a group of one."""
    joined = salted_join(digests, classes, "digest", "left")
    return with_columns(
        joined, keeper="coalesce(keeper, row_key)", group_size="coalesce(group_size, 1)"
    )


def _assign_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return each row's ``row_key`` with the ``digest``, ``keeper`` and ``group_size`` of its content.

    A text whose digest occurs only once cannot be a duplicate, so a Bloom filter keeps it out of the shuffles.
    """
    contents = with_columns(
        documents.selectExpr(ROW_KEY_EXPR, f"{CONTENT} AS content"), digest=DIGEST
    )
    digests = materialize(contents.drop("content"))
    classes = materialize(
        _classes(
            apply_bloom_filter(contents, _find_duplicate_digests(digests), "digest"),
            digests,
        )
    )
    collisions = _find_duplicate_digests(classes)
    if collisions.isEmpty():
        return _join_content_classes(digests, classes)
    # Rows with a hash collision are joined on the full content instead of the digest.
    colliding = lookup_join(contents, collisions, "digest", "left_semi")
    classes_by_content = classes.join(
        colliding.selectExpr("row_key AS keeper", "content").distinct(), "keeper"
    ).drop("digest")
    non_colliding = _join_content_classes(
        lookup_join(digests, collisions, "digest", "left_anti"), classes
    )
    return non_colliding.unionByName(
        salted_join(colliding, classes_by_content, "content").drop("content")
    )


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's highest id), ``group_size`` (its row count),
    ``kept`` and ``text_sha256`` (of the lower-cased text). Uses only built-in Spark functions.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort lowest.
    Rows with the same id and text get identical results; ties between case variants with the same id are broken by
    the higher hash. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_duplicate_groups(documents).selectExpr(
        "row_key.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_key = keeper AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one full row per group of :func:`exact_duplicate_groups`: the one with the highest id."""
    return filter_and_deduplicate(
        documents,
        _assign_duplicate_groups(documents).selectExpr(
            "row_key", "row_key = keeper AS kept"
        ),
    )
