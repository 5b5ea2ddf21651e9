"""Tests that a retried daily run does not scan the warehouse for results it cannot write or has already written."""

import pytest

from tests.scans import count_scans, record_scans
from tests.support import (
    V2,
    at,
    driver,
    make_new_driver_tables,
    participant,
    make_price_row,
    collect_rows,
    trip,
    user,
    collect_values,
    write_tables,
)
from tests.test_jobs import Crash, read_store_contents, inject_write_failure
from vouchline import Tables
from vouchline.plans.daily import run_day
from vouchline.plans.enroll import enroll
from vouchline.plans.exports import export_cohort
from vouchline.plans.store import ProgramStore
from vouchline.sources.stored import StoredTable


@pytest.fixture
def warehouse(spark, tmp_path) -> Tables:
    """Build inputs with a duplicate first trip (Ana), no referral code (Bob), a null driver ID and a driverless trip."""
    rows = make_new_driver_tables(
        ("ana", "gil@example.com", at("04-02 10:00")), ("bob", None, at("04-03 10:00"))
    )
    rows["trips"] += [
        rows["trips"][0],
        trip(3, 3, at("04-03 10:00")),
        trip(4, None, at("04-03 10:00")),
    ]
    rows["first_trips"] += [
        rows["first_trips"][0],
        {"sk_journey": 3, "fk_driver_id": 3},
    ]
    rows["drivers"] += [driver(3, None, fk_applicant_id=1)]
    rows["users"] += [user("ana", ds_email=None)]
    input_dir = write_tables(
        tmp_path / "in",
        **rows,
        trip_totals=[make_price_row(1)],
        participants=[participant("cy")] * 2
    )
    return Tables(spark, input_dir)


def test_retry_after_failure_in_each_job_adds_no_warehouse_scans(
    spark, warehouse, store, configured, monkeypatch
):
    def write_or_fail(table, df, folder):
        if folder.endswith(failing_label):
            raise Crash
        original_write(table, df, folder)

    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scans = record_scans(monkeypatch)
    baseline_store = ProgramStore(spark)
    original_write = StoredTable._write
    table_paths = ("/trips.parquet", "/users.parquet", "/applications.parquet")
    run_day(warehouse, baseline_store, V2)
    expected = [count_scans(scans, path) for path in table_paths]
    scans.clear()
    with monkeypatch.context() as patched:
        patched.setattr(StoredTable, "_write", write_or_fail)
        for failing_label in ("initial", V2.label("refresh"), V2.label("pay")):
            with pytest.raises(Crash):
                run_day(warehouse, store, V2)
    run_day(warehouse, store, V2)
    assert [count_scans(scans, path) for path in table_paths] == expected == [2, 2, 1]
    assert len(store.cohort.commits()) == 1
    assert read_store_contents(store) == read_store_contents(baseline_store)


@pytest.mark.parametrize(
    "write",
    [
        ("cohort", "cohort"),
        ("region_reports", "enroll"),
        ("enrollment_outbox", "enroll"),
    ],
)
def test_retry_completes_failed_write_when_older_cohort_has_same_label(
    spark, warehouse, store, write
):
    export_cohort(warehouse.participants, store, V2)
    with pytest.raises(Crash):
        enroll(
            warehouse,
            inject_write_failure(ProgramStore(spark, store.folder), *write),
            V2,
        )
    assert collect_values(enroll(warehouse, store, V2), "applicant_id") == ["ana"]
    assert collect_values(store.cohort.read(), "ids") == [["ana", "cy"]]
    assert collect_values(store.enrollment_outbox.read(), "event_key") == [
        "enrollment:ana"
    ]
    assert collect_rows(store.counts(V2, "active_before", "new_applicants")) == [(1, 1)]


def test_completed_empty_enrollment_is_not_recomputed(tables, store, monkeypatch):
    empty_inputs = tables()
    enroll(empty_inputs, store, V2)
    scans = record_scans(monkeypatch)
    assert enroll(empty_inputs, store, V2).isEmpty()
    assert scans == []
