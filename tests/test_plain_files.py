"""Tests for JSON and CSV exports partitioned by session."""

import pytest

from tests.rows import bet
from tests.support import assert_same_rows, read_exported_records
from trapline.sources.files import HadoopFolder
from trapline.sources.plain_files import read_export
from trapline.sources.schemas import FULL_BETS
from trapline.sources.session_logs import LOG_TABLES
from trapline.sources.store import Store, replace


def assert_export_round_trip(spark, out, rows):
    bets_df = FULL_BETS.of(spark, rows)
    Store(spark, out).commit(replace(LOG_TABLES["bets"], bets_df))
    for file_format in ("json", "csv"):
        assert len(read_exported_records(out, f"bets_log_{file_format}")) == len(rows)
        assert_same_rows(
            read_export(spark, out, LOG_TABLES["bets"], file_format), bets_df
        )


def test_export_to_mounted_folder_avoids_sequential_renames(spark, out, monkeypatch):
    monkeypatch.setattr(
        HadoopFolder,
        "rewrite",
        lambda *_: pytest.fail("files were renamed one after another"),
    )
    assert_export_round_trip(
        spark, f"{out} é", [bet(str(n), session_id=f"s{n % 5}") for n in range(12)]
    )


def test_spark_writer_output_can_be_overwritten_with_fewer_rows_and_by_task_writer(
    spark, out, monkeypatch
):
    monkeypatch.setattr("trapline.sources.plain_files.MAX_RECORDS_PER_FILE", 2)
    with monkeypatch.context() as remote_fs_patch:
        remote_fs_patch.setattr(HadoopFolder, "mounted_at", None)
        for count in (5, 3):
            assert_export_round_trip(spark, out, [bet(str(n)) for n in range(count)])
    assert_export_round_trip(spark, out, [bet("other", won=True)])
