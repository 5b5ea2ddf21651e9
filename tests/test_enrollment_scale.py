"""Tests that daily enrollment avoids redundant scans of large tables."""

from pathlib import Path

from tests.support import (
    AS_OF,
    V1,
    at,
    make_new_driver_tables,
    participant,
    collect_rows,
    collect_values,
    write_tables,
)
from vouchline import Tables
from vouchline.plans.enroll import enroll
from vouchline.sources.stored import StoredTable


def test_enrollment_and_report_writes_do_not_rescan_users(
    spark, store, tmp_path, monkeypatch
):
    table_rows = make_new_driver_tables(
        *((name, "gil@example.com", at("04-02")) for name in ("ana", "bob"))
    )
    participants = [participant("bob"), participant("bob"), participant("cy")]
    inputs = Tables(
        spark,
        write_tables(tmp_path / "warehouse", **table_rows, participants=participants),
    )
    scanned_tables = set()
    original_write = StoredTable._write

    def record_inputs_and_write(table, df, folder):
        scanned_tables.update(Path(file).stem for file in df.inputFiles())
        original_write(table, df, folder)

    monkeypatch.setattr(StoredTable, "_write", record_inputs_and_write)
    assert collect_values(enroll(inputs, store, V1), "applicant_id") == ["ana"]
    assert collect_rows(store.region_reports.read()) == [(AS_OF, "greenwich", 1, 1)]
    assert "participants" in scanned_tables and "users" not in scanned_tables
