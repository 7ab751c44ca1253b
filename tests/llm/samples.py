"""Sample data and helpers for the text operator tests. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trapline.functions.expressions import create_literal_df

# Column names that the operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = """row_key content digest kept keeper bits root c0 count step _salt _lanes length piece start host path
    rule verdict bad good weight line lines cuts tokens template fingerprint n_tokens n_chars turns a.b""".split()

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate random lower-case text with a skewed word distribution: a few common words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each internal name, to expose name collisions."""
    extra_columns = [
        lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES if name not in schema
    ]
    return (
        create_literal_df(spark, list(rows), schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    return table(spark, dict(doc_id="long", text="string", source="string"), rows)


def count_row_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns (all columns by default)."""
    arrow_table = df.toArrow()
    return Counter(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def query_duckdb(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


LONG_TEXT = generate_text(0, 60_000)

# Covers nulls in every column, empty, whitespace-only and very long text, a duplicate row and a duplicate id.
EDGE_CASE_DOCS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t", "a"),
    (None, generate_text(1), "b"),
    (None, None, None),
    (5, LONG_TEXT, "b"),
    (6, generate_text(6), "c"),
    (6, generate_text(6), "c"),
    (6, generate_text(7), "c"),
    (8, "Ünïcode and 🐕 <|endoftext|>", "c"),
]
