"""Shared corpus helpers for row keys, document filtering and Arrow batch processing of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trapline.operators.joins import lookup_join, apply_bloom_filter, sparse_join
from trapline.operators.rows import earliest_per_key
from trapline.session import materialize

# Key documents by id and text hash, so that rows with a null or duplicate id are evaluated independently.
ROW_KEY_EXPR = "struct(doc_id, xxhash64(coalesce(text, '')) AS text_hash) AS row_key"

TEXT = "make_valid_utf8(coalesce(text, '')) AS text"
TEXT_BYTES_EXPR = "CAST(coalesce(text, '') AS BINARY) AS text"

# Spark's default lets a batch of texts reach tens of megabytes, and a Python worker holds several copies of it.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _add_row_key(documents: DataFrame) -> DataFrame:
    """Add a ``row_key`` column and rename the original columns by position to avoid name collisions."""
    return documents.selectExpr(ROW_KEY_EXPR, "*").toDF(
        "row_key", *(f"c{i}" for i in range(len(documents.columns)))
    )


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded``, preserving all columns."""
    keys = materialize(excluded.select("row_key").distinct())
    return (
        sparse_join(_add_row_key(documents), keys, "row_key", "left_anti")
        .drop("row_key")
        .toDF(*documents.columns)
    )


def filter_and_deduplicate(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``decisions`` (``row_key``, ``kept``; one per input row) and drop duplicates.

    Among rows with the same id and text, keep the one that sorts first when its columns are cast to a string.
    """
    key_counts = decisions.groupBy("row_key", "kept").count()
    dropped_or_duplicate_keys = materialize(key_counts.where("NOT kept OR count > 1"))
    keyed = _add_row_key(documents)
    duplicate_keys = dropped_or_duplicate_keys.where("kept")
    result = sparse_join(keyed, dropped_or_duplicate_keys, "row_key", "left_anti")
    if not duplicate_keys.isEmpty():
        duplicates = lookup_join(
            apply_bloom_filter(keyed, duplicate_keys, "row_key"),
            duplicate_keys,
            "row_key",
            "left_semi",
        )
        result = result.unionByName(
            earliest_per_key(
                duplicates,
                ["row_key"],
                [f"CAST(struct({', '.join(keyed.columns)}) AS STRING)"],
            )
        )
    return result.drop("row_key").toDF(*documents.columns)


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch byte limit unless it is already configured, and return ``df`` unchanged."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], column_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with ``column_ddl`` (``"name type"``), computed by ``func`` per Arrow batch."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    added_schema = StructType.fromDDL(column_ddl)
    field = to_arrow_schema(added_schema).field(0)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(func(batch["text"]), field.type)
            yield batch.drop_columns("text").append_column(field, values)

    return limit_arrow_batch_bytes(df).mapInArrow(
        map_batches, StructType([*passthrough_fields, *added_schema])
    )
