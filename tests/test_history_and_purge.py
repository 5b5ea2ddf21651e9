"""Tests for participant history, snapshot retention, and purging personal data from history and snapshots."""

import random
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AS_OF,
    DAY,
    SECOND,
    V1,
    V2,
    at,
    make_input_df,
    sort_rows,
    make_new_driver_tables,
    participant,
    make_payment_row,
    collect_rows,
    collect_values,
)
from tests.test_jobs import Crash, read_store_contents, inject_write_failure
from vouchline.cli import main
from vouchline.operators import relational
from vouchline.operators.history import PERIODS_SCHEMA, TRACKED_COLUMNS
from vouchline.plans.daily import catch_up, run_day
from vouchline.plans.enroll import enroll
from vouchline.plans.history import (
    archive,
    get_history_table,
    participants_as_of,
    record_snapshot,
)
from vouchline.plans.purge import purge_personal_data, purge
from vouchline.plans.store import ProgramStore
from vouchline.sources.stored import StoredTable

OLD_OBSOLETE_FIELDS = {"state": "obsolete", "updated_at_utc": AS_OF - 30 * DAY - SECOND}


def to_sorted_records(rows: list[dict]) -> list[tuple]:
    return sort_rows(tuple(map(row.get, TRACKED_COLUMNS)) for row in rows)


def reference_periods(snapshots: dict) -> list[tuple]:
    times = [*snapshots, None]
    counts = [Counter(to_sorted_records(rows)) for rows in snapshots.values()]
    periods = []
    for record in set().union(*counts):
        start = 0
        for copies, run in groupby(count[record] for count in counts):
            end = start + len(list(run))
            periods += [(*record, copies, times[start], times[end])] * bool(copies)
            start = end
    return sort_rows(periods)


def read_raw_table_text(store: ProgramStore, *tables: str) -> str:
    """Return the contents of all Parquet files in these tables as text, including files a table read would skip."""
    files = (
        file
        for table in tables
        for file in Path(store.folder, table).rglob("*.parquet")
    )
    return " ".join(str(pq.read_table(file).to_pylist()) for file in files)


def list_table_writes(table: StoredTable) -> list[str]:
    return [path.name[7:] for path in sorted(Path(table.folder).glob("0*"))]


def test_periods_match_reference_and_reconstruct_every_snapshot(spark, store):
    rng = random.Random(0)
    variants = [{"tax_code": code} for code in ("T1", "t1 ", "", None)]
    variants.append({"dateline_dttm": at("04-10 12:00:00.000001")})
    snapshots = {
        AS_OF
        + day
        * DAY: [
            participant("ana", updated_at_utc=AS_OF + day * DAY, **variant)
            for variant in variants
            for _ in range(rng.choice([0, 1, 1, 1, 2]) * (day != 4))
        ]
        for day in range(6)
    }
    for as_of, rows in snapshots.items():
        record_snapshot(store, make_input_df(spark, "participants", rows), as_of)
    record_snapshot(
        store, make_input_df(spark, "participants", [participant("ignored")]), AS_OF
    )
    assert collect_rows(
        get_history_table(store).read(), *PERIODS_SCHEMA.names
    ) == reference_periods(snapshots)
    for as_of, rows in snapshots.items():
        assert collect_rows(participants_as_of(store, as_of)) == to_sorted_records(rows)
    with pytest.raises(ValueError, match="already goes beyond"):
        record_snapshot(store, make_input_df(spark, "participants", []), AS_OF + SECOND)


def test_row_replication_handles_counts_above_batch_size(spark, monkeypatch):
    monkeypatch.setattr(relational, "COPIES_AT_ONCE", 4)
    assert Counter(
        collect_values(relational.repeated(spark.range(14), "id"), "id")
    ) == {key: key for key in range(1, 14)}


def test_archive_retains_latest_days_and_incomplete_run_commits(
    spark, tables, store, monkeypatch, capsys
):
    rows = make_new_driver_tables(
        ("ana", "gil@example.com", at("04-02 10:00")),
        ("bob", "gil@example.com", at("04-04 10:00")),
    )
    warehouse = tables(**rows, participants=[participant("cy")])
    catch_up(warehouse, store, V1, date(2024, 4, 3), date(2024, 4, 4))
    with pytest.raises(Crash):
        run_day(
            warehouse,
            inject_write_failure(ProgramStore(spark, store.folder), "ledger", "pay"),
            V1,
        )
    archive(store, keep=2)
    daily_commits = [f"replace-pay-2024040{day}T060000" for day in (3, 4, 5)]
    incomplete_run_commits = [
        "append-enroll-20240405T060000",
        "replace-refresh-20240405T060000",
    ]
    assert list_table_writes(store.participants) == [
        *daily_commits[:2],
        *incomplete_run_commits,
    ]

    run_day(warehouse, store, V1)
    original_write = StoredTable._write
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            StoredTable, "_write", lambda *args: original_write(*args) or 1 / 0
        )
        archive(store)
    assert collect_values(participants_as_of(store, AS_OF), "applicant_id") == [
        "ana",
        "cy",
    ]

    for _ in range(2):
        main(["archive", "--store", store.folder, "--keep", "0"])
    assert list_table_writes(store.participants) == daily_commits[2:]
    assert len(list_table_writes(store.cohort)) == 1
    assert len(get_history_table(store).commits()) == 4
    assert collect_rows(participants_as_of(store, AS_OF)) == collect_rows(
        store.participants.read(), *TRACKED_COLUMNS
    )
    assert collect_values(participants_as_of(store, at("01-01")), "applicant_id") == [
        "cy"
    ]
    main(["participants-as-of", "--store", store.folder, "--as-of", "2024-04-03T12:00"])
    assert "ana@example.com" in capsys.readouterr().out


def test_purge_erases_only_applicants_with_all_rows_obsolete_past_retention(
    spark, source, store
):
    participants = [
        *[participant("old", applicant_fullname=None, **OLD_OBSOLETE_FIELDS)] * 2,
        participant("edge", state="obsolete", updated_at_utc=AS_OF - 30 * DAY),
        participant("twice", **OLD_OBSOLETE_FIELDS),
        participant("twice", "hal", **{**OLD_OBSOLETE_FIELDS, "state": "Obsolete"}),
        participant("recruit", "old"),
    ]
    legs = [
        "gil_old_referrer",
        "gil_old_referred",
        "hal_old_referred",
        "gil_edge_referred",
        "old_recruit_referrer",
    ]
    ledger = [
        make_payment_row(key, leg, explanation="Ol" if key else None, category="manual")
        for key, leg in enumerate(legs)
    ]
    result = purge_personal_data(
        spark,
        source(participants=participants, bonus_requests=ledger),
        store_dir=store.folder,
    )
    assert collect_rows(result.where("erased"), "applicant_id", "id") == [
        ("old", None)
    ] * 2 + [(None, 0), (None, 1)]

    erased_fields = dict.fromkeys(
        (
            "applicant_email",
            "applicant_fullname",
            "applicant_code",
            "godfather_fullname",
        ),
        "",
    )
    participants[:2], ledger[:2] = [participants[0] | erased_fields] * 2, [
        row | {"explanation": ""} for row in ledger[:2]
    ]
    assert collect_rows(store.participants.read()) == collect_rows(
        make_input_df(spark, "participants", participants)
    )
    assert collect_rows(store.ledger.read()) == collect_rows(
        make_input_df(spark, "bonus_requests", ledger)
    )
    assert collect_rows(
        store.counts(V2, "erased_participants", "erased_bonus_requests")
    ) == [(2, 2)]


def test_restarted_purge_removes_pii_from_all_files_without_reenrollment(
    spark, tables, store
):
    pii_fields = {
        "applicant_email": "secret@example.com",
        "applicant_fullname": "secret name",
        **OLD_OBSOLETE_FIELDS,
    }
    participants = [participant("ana", **pii_fields), participant("bob")]
    ledger = [make_payment_row(1, "gil_ana_referred", explanation="secret name")]
    warehouse = tables(
        **make_new_driver_tables(("ana", "gil@example.com", at("04-02"))),
        participants=participants,
        bonus_requests=ledger,
    )
    store.participants.initialize(warehouse.participants)
    store.ledger.initialize(warehouse.bonus_requests)
    former_name_df = make_input_df(
        spark,
        "participants",
        [participants[0] | {"applicant_fullname": "secret maiden name"}],
    )
    record_snapshot(store, former_name_df, AS_OF - 2 * DAY)
    record_snapshot(store, warehouse.participants, AS_OF - DAY)

    with pytest.raises(Crash):
        purge(
            warehouse,
            inject_write_failure(
                ProgramStore(spark, store.folder), "participants", "purge_after_30_days"
            ),
            V2,
        )
    assert collect_rows(store.participants.read()) == collect_rows(
        warehouse.participants
    )
    assert purge(warehouse, store, V2) == []
    text = read_raw_table_text(
        store, "participants", "ledger", "participant_history", "job_log"
    )
    assert "secret" not in text and "bob@example.com" in text
    assert collect_rows(
        get_history_table(store).read(),
        "applicant_id",
        "copies",
        "valid_from",
        "valid_to",
    ) == [
        ("ana", 1, AS_OF - 2 * DAY, None),
        ("bob", 1, AS_OF - DAY, None),
    ]

    before = read_store_contents(store)
    files = sorted(Path(store.folder).rglob("*"))
    purge(warehouse, store, V2)
    assert (read_store_contents(store), sorted(Path(store.folder).rglob("*"))) == (
        before,
        files,
    )
    assert enroll(warehouse, store, replace(V2, as_of=AS_OF + SECOND)).isEmpty()


def test_purge_reports_leftover_snapshots_from_previous_process(
    spark, tables, store, capsys
):
    warehouse = tables(participants=[participant("ana", **OLD_OBSOLETE_FIELDS)])
    previous_store = ProgramStore(spark)
    previous_store.participants.initialize(warehouse.participants)
    shutil.copytree(previous_store.folder, store.folder)
    leftover_paths = purge(warehouse, store, V2)
    main(["leftovers", "--store", store.folder])
    assert (
        leftover_paths
        == capsys.readouterr().out.split()
        == [f"{store.participants.folder}/000001-replace-initial"]
    )
