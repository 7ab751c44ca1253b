"""Tests for plain-file exports of multiple sessions that each span many range partitions."""

from pathlib import Path

import pytest

from tests.support import read_exported_records
from trapline.sources import plain_files, store
from trapline.sources.files import HadoopFolder
from trapline.sources.schemas import Table
from trapline.sources.store import Store, upsert

NOTES_SCHEMA = dict(session_id="string", market_id="string", text="string")
NOTES_TABLE = Table(
    "notes",
    ("session_id", "market_id"),
    NOTES_SCHEMA,
    ranged_by="market_id",
    exports=("json",),
)
ROWS = [
    (f"s{session}", f"1.{100 + number}0000", "first")
    for session in range(3)
    for number in range(20)
]


@pytest.fixture(autouse=True)
def few_loose_files(monkeypatch):
    monkeypatch.setattr(plain_files, "MAX_LOOSE_FILES", 10, raising=False)


def read_exported_notes(output_dir: str) -> list[tuple]:
    return sorted(
        tuple(record.values())
        for record in read_exported_records(output_dir, "notes_json")
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_bulk_load_exports_few_files_per_session_and_applies_later_upserts(
    spark, out, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(HadoopFolder, "mounted_at", None)
    Store(spark, out).commit(upsert(NOTES_TABLE, NOTES_TABLE.of(spark, ROWS)))
    assert read_exported_notes(out) == ROWS
    assert len(list(Path(out, "notes_json").rglob("part-*"))) == 3 * 4

    updated_row = (*ROWS[0][:2], "second")
    deleted_rows = ROWS[7::20]
    Store(spark, out).commit(
        upsert(
            NOTES_TABLE,
            NOTES_TABLE.of(spark, [updated_row]),
            instead_of=NOTES_TABLE.of(spark, deleted_rows),
        )
    )
    assert read_exported_notes(out) == [
        updated_row,
        *(row for row in ROWS[1:] if row not in deleted_rows),
    ]


def test_retrying_load_with_more_rows_exports_no_duplicates(spark, out, monkeypatch):
    def export_then_fail(*args):
        plain_files.export(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "export", export_then_fail)
        Store(spark, out).commit(upsert(NOTES_TABLE, NOTES_TABLE.of(spark, ROWS[:3])))
    Store(spark, out).commit(upsert(NOTES_TABLE, NOTES_TABLE.of(spark, ROWS)))
    assert read_exported_notes(out) == ROWS
