import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.rows import make_prediction, race
from tests.support import index_by_key, load
from trapline.functions.expressions import with_columns
from trapline.session import materialize, get_shared_dir, working_tables
from trapline.sources.schemas import BETS, PREDICTIONS, RACES, Table
from trapline.sources.store import Store, append, read_table, replace, upsert

NOTES_TABLE = Table("notes", ("id",), dict(id="string", text="string"))
OTHER_TABLE = NOTES_TABLE.renamed("other", ranged_by="id")
RANGED_TABLE = OTHER_TABLE.renamed("ranged")


@pytest.fixture
def notes(spark):
    return lambda text_by_id: NOTES_TABLE.of(spark, list(text_by_id.items()))


def content(store: Store, table: Table = NOTES_TABLE) -> dict:
    return index_by_key(store.read(table), "id", "text")


def test_table_reflects_upsert_append_insert_and_replace(spark, out, notes):
    store = Store(spark, out)
    assert content(store) == {}
    store.commit(upsert(NOTES_TABLE, notes({"a": "1", None: "1"})))
    store.commit(append(NOTES_TABLE, notes({"b": "2", "c": "2"})))
    store.commit(
        upsert(
            NOTES_TABLE,
            notes({"b": "3", None: "3"}),
            instead_of=notes({"a": "", "b": "", "c": ""}),
        )
    )
    assert content(store) == {"b": "3", None: "3"}
    store.commit(store.insert_new(NOTES_TABLE, notes({"a": "4", "b": "4", None: "4"})))
    expected = {"a": "4", "b": "3", None: "3"}
    assert content(Store(spark, out)) == expected
    assert Store(spark, out).tables() == [NOTES_TABLE]
    store.commit(replace(NOTES_TABLE, notes({"z": "5"})))
    assert content(store) == {"z": "5"}


def test_small_commits_are_compacted_into_plain_parquet_of_current_rows(
    spark, out, notes, monkeypatch
):
    monkeypatch.setattr("trapline.sources.store.MAX_APPENDS", 3)
    store, expected, keys = (
        Store(spark, out),
        {},
        ["a0001", "a0002", "b0001", "c0001", None],
    )
    for step in range(13):
        updates, deleted_key = {keys[step % 5]: str(step)}, keys[(step + 2) % 5]
        store.commit(
            upsert(RANGED_TABLE, notes(updates), notes({deleted_key: ""})),
            append(OTHER_TABLE, notes({str(step): ""})),
        )
        expected = {
            key: text
            for key, text in (expected | updates).items()
            if key != deleted_key
        }
    assert (
        content(Store(spark, out), RANGED_TABLE) == expected
        and len(content(store, OTHER_TABLE)) == 13
    )
    assert all(
        len({Path(file).parent for file in store.read(table).inputFiles()}) <= 4
        for table in (RANGED_TABLE, OTHER_TABLE)
    )
    assert (
        dict(spark.read.parquet(*store.read(RANGED_TABLE).inputFiles()).collect())
        == expected
    )


def test_upsert_rewrites_only_affected_partitions(spark, out, notes):
    store = Store(spark, out)
    store.commit(
        append(
            RANGED_TABLE,
            notes({"a0001": "1", "a0002": "1", "b0001": "1", "c0001": "1"}),
        )
    )
    files_before = set(store.read(RANGED_TABLE).inputFiles())
    store.commit(
        upsert(RANGED_TABLE, notes({"a0001": "2"}), instead_of=notes({"b0001": ""}))
    )
    assert content(store, RANGED_TABLE) == {"a0001": "2", "a0002": "1", "c0001": "1"}
    assert (
        len(files_before) == 3
        and len(files_before & set(store.read(RANGED_TABLE).inputFiles())) == 1
    )


def test_id_is_not_reused_after_row_is_deleted(spark, tables, out):
    store = Store(spark, out, tables(predictions=[make_prediction(7)]))
    assert store.last_id(PREDICTIONS) == 7
    added_df = PREDICTIONS.of(spark, [make_prediction(9, selection_id=2)])
    store.commit(append(PREDICTIONS, added_df))
    store.commit(upsert(PREDICTIONS, added_df.limit(0), instead_of=added_df))
    assert (
        store.read(PREDICTIONS).count(),
        Store(spark, out).last_id(PREDICTIONS),
    ) == (1, 9)


def test_failed_commit_is_atomic_and_can_be_retried(spark, out, notes):
    store = Store(spark, out)
    store.commit(append(NOTES_TABLE, notes({"a": "1"})))
    failing_df = with_columns(spark.range(1), id="CAST(raise_error('lost') AS STRING)")
    with pytest.raises(PySparkException):
        store.commit(
            upsert(NOTES_TABLE, notes({"a": "2"})), append(OTHER_TABLE, failing_df)
        )
    assert (content(Store(spark, out)), content(Store(spark, out), OTHER_TABLE)) == (
        {"a": "1"},
        {},
    )
    store.commit(upsert(NOTES_TABLE, notes({"a": "2"})))
    assert content(Store(spark, out)) == {"a": "2"}


def test_reads_are_snapshot_isolated_and_stale_writes_are_rejected(spark, out, notes):
    Store(spark, out).commit(append(NOTES_TABLE, notes({"a": "1"})))
    stale_store = Store(spark, out)
    Store(spark, out).commit(replace(NOTES_TABLE, notes({"b": "2"})))
    assert content(stale_store) == {"a": "1"}
    with pytest.raises(FileExistsError):
        stale_store.commit(append(NOTES_TABLE, notes({"c": "3"})))
    assert content(Store(spark, out)) == {"b": "2"}


def test_first_write_copies_table_and_leaves_source_unchanged(
    spark, tables, out, tmp_path
):
    data_dir = tables(races=[race("1.1", status="OPEN"), race("1.2", status="OPEN")])
    source_before = load(data_dir, "races")
    Store(spark, out, data_dir).commit(
        upsert(RACES, RACES.of(spark, [race("1.2", status="CLOSED")]))
    )
    assert load(data_dir, "races") == source_before
    assert read_table(spark, out, BETS).count() == 0

    copied_dir = shutil.copytree(out, tmp_path / "elsewhere")
    races_df = read_table(spark, str(copied_dir), RACES)
    assert index_by_key(races_df, "market_id", "status") == {
        "1.1": "OPEN",
        "1.2": "CLOSED",
    }
    assert all("elsewhere" in path for path in races_df.inputFiles())


def test_output_dir_can_be_source_of_another_store(spark, out, tmp_path, notes):
    upstream_store = Store(spark, out)
    upstream_store.commit(append(NOTES_TABLE, notes({"a": "1", "b": "1"})))
    upstream_store.commit(upsert(NOTES_TABLE, notes({"a": "2"})))
    downstream_store = Store(spark, str(tmp_path / "second"), out)
    downstream_store.commit(append(NOTES_TABLE, notes({"c": "3"})))
    assert content(downstream_store) == {"a": "2", "b": "1", "c": "3"}


def test_latest_source_is_used_and_self_reference_is_ignored(spark, tables, out, notes):
    Store(spark, out).commit(append(NOTES_TABLE, notes({"a": "1"})))
    Store(spark, out, tables(races=[race()])).commit(
        append(NOTES_TABLE, notes({"b": "1"}))
    )
    Store(spark, out, f"file://{out}/").commit(append(NOTES_TABLE, notes({"c": "1"})))
    assert read_table(spark, out, RACES).count() == 1


def test_working_tables_context_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with working_tables(spark):
        scoped_df = materialize(spark.range(1))
    exists = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (outer_df, scoped_df)
    ]
    assert exists == [True, False]


def test_missing_table_and_multiple_changes_per_table_raise(spark, out, notes):
    with pytest.raises(FileNotFoundError, match="races"):
        read_table(spark, out, RACES)
    with pytest.raises(ValueError, match="one change per table"):
        Store(spark, out).commit(
            append(NOTES_TABLE, notes({})), replace(NOTES_TABLE, notes({}))
        )


def test_intermediate_data_is_written_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert str(shared_dir) in Store(spark).folder.path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_is_rejected(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(unconfigured_spark)
