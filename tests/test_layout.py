"""Check that wide rows are not shuffled or written more often than necessary."""

import json
import re

import pytest
from pyspark.sql.functions import lit

from tests.rows import SIMPLE_MODELS, listing, make_prediction, snapshot
from tests.support import index_by_key
from trapline.config import STANDARD_RULE
from trapline.functions.expressions import with_columns, create_literal_df
from trapline.operators.joins import without_few_keys_of
from trapline.operators.processing import build_new_predictions
from trapline.sources import files, landing, store
from trapline.sources.schemas import FULL_PREDICTIONS, MARKET_BOOKS, PREDICTIONS
from trapline.sources.session_logs import LOG_TABLES
from trapline.streaming import service


@pytest.fixture
def shuffled(monkeypatch) -> list[list[str]]:
    """Capture the columns of each DataFrame that the store has to repartition by range."""
    captured_columns = []
    monkeypatch.setattr(files, "MIN_ROWS_PER_FILE", 1)
    monkeypatch.setattr(
        store,
        "by_range",
        lambda df, by: captured_columns.append(df.columns) or files.by_range(df, by),
    )
    return captured_columns


def write_settled_race(tables) -> str:
    books = [snapshot(1), snapshot(2, taken=50, winners=(2,))]
    return tables(
        model_trees=SIMPLE_MODELS, market_catalogue=[listing(1)], market_books=books
    )


def test_rows_are_clustered_only_when_each_range_spans_few_partitions(spark):
    def is_clustered(market_expr: str, num_rows: int = 400_000) -> bool:
        market_ids_df = spark.range(num_rows, numPartitions=16).selectExpr(
            f"'1.' || (100000 + {market_expr}) AS market_id"
        )
        return files.is_clustered_by_range(market_ids_df, service.PRICE_HISTORY)

    assert is_clustered("id DIV 5")
    assert not is_clustered("id % 8 * 10000")
    assert not is_clustered("id", num_rows=32)


def test_unique_records_are_materialized_once(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = landing.materialize
    monkeypatch.setattr(
        landing,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    ids = [*range(100), 7]
    lines = [
        [
            json.dumps(
                dict(snapshot_id=n, market_id="1.10", snapshot_ts="2025-11-27T19:00:00")
            )
        ]
        for n in ids
    ]
    parsed = landing.parse_lines(
        create_literal_df(spark, lines, dict(value="string")), MARKET_BOOKS
    )
    assert index_by_key(parsed.rows, "snapshot_id", "copies") == dict.fromkeys(
        range(100), 1
    ) | {7: 2}
    assert sum(df.count() for df in materialized_dfs) < 110


def test_service_writes_clustered_rows_without_repartitioning(
    spark, tables, out, shuffled
):
    original_conf = spark.conf.getAll
    service.run_continuous_stream(spark, write_settled_race(tables), out)
    assert store.read_table(spark, out, service.PRICE_HISTORY).count() == 2
    assert list(service.PRICE_HISTORY.columns) not in shuffled
    assert spark.conf.getAll == original_conf
    wide_tables = (
        FULL_PREDICTIONS,
        service.DECISIONS,
        *(LOG_TABLES[name] for name in ("races", "runners", "predictions")),
    )
    assert not [table.name for table in wide_tables if list(table.columns) in shuffled]
    labels = index_by_key(
        store.read_table(spark, out, FULL_PREDICTIONS),
        "selection_id",
        "won",
        "actual_winner_name",
    )
    assert labels == {dog: (dog == 2, "Dog 2") for dog in (1, 2, 3)}


def test_anti_join_removes_few_keys_without_shuffling_large_table(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(10).selectExpr("nullif(id, 0) AS key", "id AS payload")
    excluded_keys_df = session.range(7, 1_000).selectExpr("nullif(id, 7) AS key")
    remaining_df = without_few_keys_of(df, excluded_keys_df, ["key"])
    remaining_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert index_by_key(remaining_df, "key", "payload") == {n: n for n in range(1, 8)}


def test_range_clustered_history_is_copied_without_shuffle(
    spark, tables, out, shuffled
):
    table_store = store.Store(
        spark,
        out,
        tables(
            predictions=[make_prediction(1, "1.10000"), make_prediction(2, "1.20000")]
        ),
    )
    table_store.commit(
        store.append(
            PREDICTIONS, PREDICTIONS.of(spark, [make_prediction(3, "1.20001")])
        ).gathered()
    )
    assert index_by_key(
        table_store.read(PREDICTIONS), "prediction_id", "market_id"
    ) == {1: "1.10000", 2: "1.20000", 3: "1.20001"}
    assert not shuffled


def test_stored_runner_lookup_avoids_wide_shuffle_and_counts_each_once_in_field_size(
    spark, tables, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = tables(
        predictions=[make_prediction(dog, selection_id=dog) for dog in (1, 2, 3)]
    )
    scored_df = with_columns(
        store.read_table(session, data_dir, PREDICTIONS),
        runner_no="selection_id",
        cutoff="prediction_time",
    )
    stored_df = PREDICTIONS.of(
        session, [make_prediction(n, selection_id=2) for n in (8, 9)]
    )
    new_df = build_new_predictions(scored_df, stored_df, STANDARD_RULE, lit(9))
    new_df.explain("formatted")
    exchange_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: .*selection_id", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "runner_name" in columns for columns in exchange_inputs
    )
    assert index_by_key(new_df, "selection_id", "field_size") == {1: 3, 3: 3}
