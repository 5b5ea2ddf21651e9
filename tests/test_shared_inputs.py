"""Tests that multi-day runs scan the warehouse once and produce the same results as runs on the full tables."""

from dataclasses import replace

import pytest

from tests.scans import count_scans, record_scans
from tests.support import (
    AS_OF,
    DAY,
    V1,
    make_application_row,
    at,
    driver,
    make_input_df,
    make_new_driver_tables,
    participant,
    collect_rows,
    trip,
    user,
    collect_values,
    write_tables,
)
from vouchline import Tables
from vouchline.plans.daily import catch_up, shared_inputs
from vouchline.plans.history import participant_history
from vouchline.plans.store import ProgramStore

RUNS = [replace(V1, as_of=AS_OF - DAY), V1]


@pytest.fixture
def warehouse(tmp_path):
    """Write input tables with edge cases.

    Ana's first trip has a null driver key and Bob's has an unknown one. Cai has two driver keys, and Dan is
    already enrolled.
    """
    rows = make_new_driver_tables(
        ("ana", "gil@example.com", at("03-31 12:00")),
        ("bob", " GIL@example.com", at("04-02 12:00")),
        ("cai", "ana@example.com", at("04-04 12:00")),
        ("dan", "gil@example.com", at("04-02 12:00")),
        ("eva", None, at("04-02 12:00")),
        ("old", "gil@example.com", at("01-02 12:00")),
    )
    rows["trips"][0]["fk_driver_id"], rows["trips"][1]["fk_driver_id"] = None, 99
    rows["trips"] += [
        rows["trips"][3],
        trip(7, 7, at("02-01")),
        trip(8, 8, at("02-01")),
        trip(9, None, at("04-02")),
    ]
    rows["drivers"] += [driver(7, "cai"), driver(8, "flo"), driver(9, None)]
    rows["first_trips"] += [
        rows["first_trips"][3],
        {"sk_journey": 9, "fk_driver_id": 9},
    ]
    rows["applications"] += [make_application_row(9, "gil@example.com")]
    rows["users"] += [
        user("gil"),
        user("dan"),
        user("dan", ds_email=None),
        user("stranger"),
    ]
    return write_tables(
        tmp_path / "in",
        **rows,
        participants=[participant("dan"), participant("old", state="obsolete")],
    )


def test_multi_day_history_scans_warehouse_once(spark, warehouse, store, monkeypatch):
    scans = record_scans(monkeypatch)
    history_rows = collect_rows(
        participant_history(spark, warehouse, store_dir=store.folder, days=2)
    )
    assert [
        count_scans(scans, f"/{name}.parquet") for name in ("users", "applications")
    ] == [1, 1]
    # One scan for recent first trips, and one for those drivers' other trips.
    assert count_scans(scans, "/trips.parquet") == 2
    scans.clear()
    assert (
        collect_rows(
            participant_history(spark, warehouse, store_dir=store.folder, days=2)
        )
        == history_rows
    )
    assert scans == []


def test_shared_inputs_match_full_table_results_for_edge_cases_and_streamed_enrollments(
    spark, warehouse, tmp_path
):
    tables = Tables(spark, warehouse)
    full_store, pruned_store = (
        ProgramStore(spark, tmp_path / name) for name in ("whole", "cut")
    )
    for store in (full_store, pruned_store):
        store.streamed_enrollments.append(
            make_input_df(spark, "participants", [participant("flo")]), "stream-0"
        )
    catch_up(tables, full_store, V1, RUNS[0].today, V1.today)
    with shared_inputs(tables, pruned_store, RUNS) as inputs:
        assert collect_values(inputs.trips, "sk_journey") == [1, 2, 3, 4, 4, 5, 7, 8, 9]
        catch_up(inputs, pruned_store, V1, RUNS[0].today, V1.today)
    expected_counts = [
        ("ana", 0),
        ("bob", 0),
        ("cai", 2),
        ("dan", 2),
        ("flo", 1),
        ("old", 0),
    ]
    assert (
        collect_rows(pruned_store.participants.read(), "applicant_id", "do_num")
        == expected_counts
    )
    for table in ("participants", "region_reports", "job_log", "ledger"):
        assert collect_rows(getattr(pruned_store, table).read()) == collect_rows(
            getattr(full_store, table).read()
        )


def test_empty_warehouse_has_empty_history(spark, source):
    assert participant_history(spark, source(), days=2).isEmpty()
