"""Ad hoc SQL queries over the tables in a directory."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from trapline.functions.expressions import with_columns
from trapline.functions.times import RACE_TIME_PARTS
from trapline.plans.performance import (
    betting_performance,
    grid_search_data,
    predictions_with_results,
)
from trapline.sources.schemas import SOURCE_TABLES
from trapline.sources.store import Store

# Derived columns that are added to a table's view but not stored.
VIEW_COLUMNS = {
    "races": RACE_TIME_PARTS,
    "predictions": {
        **RACE_TIME_PARTS,
        "win_probability": "calibrated_prob",
        "win_probability_raw": "base_prob",
    },
}


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a temp view for each table in a data or output directory, along with the analysis views."""
    store = Store(spark, data_dir)
    for name, table in {
        table.name: table for table in (*SOURCE_TABLES, *store.tables())
    }.items():
        with suppress(FileNotFoundError):
            with_columns(
                store.require(table), **VIEW_COLUMNS.get(name, {})
            ).createOrReplaceTempView(name)
    for register_view in (
        predictions_with_results,
        grid_search_data,
        betting_performance,
    ):
        with suppress(FileNotFoundError):
            register_view(spark, data_dir)


def sql(spark: SparkSession, data_dir: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query over a directory's tables and the analysis views."""
    register_views(spark, data_dir)
    return spark.sql(query)
