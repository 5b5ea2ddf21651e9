"""End-to-end tests for job outputs, crash recovery and idempotency."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    AS_OF,
    DAY,
    V1,
    V2,
    at,
    make_input_dfs,
    make_new_driver_tables,
    participant,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
)
from vouchline import Tables
from vouchline.plans.daily import MEASURES, catch_up, run_day, run_log
from vouchline.plans.enroll import enroll
from vouchline.plans.exports import deliver
from vouchline.plans.pay import pay
from vouchline.plans.refresh import refresh, stage
from vouchline.plans.store import ProgramStore, VersionMismatchError
from vouchline.plans.trip_tables import current_trips, merge_load_dates, merge_log
from vouchline.plans.validate import run_participant_validation
from vouchline.sources.schemas import PARTICIPANTS_SCHEMA, SchemaMismatchError
from vouchline.sources.stored import SUCCESS_MARKER_SETTING, StoredTable

DAILY_WRITES = [
    ("participants", "enroll"),
    ("enrollment_outbox", "enroll"),
    ("staged_trips", "refresh"),
    ("participants", "refresh"),
    ("profile_outbox", "profiles"),
    ("ledger", "pay"),
    ("bonus_outbox", "pay"),
    ("participants", "pay"),
    ("job_log", "pay"),
]


class Crash(Exception):
    pass


def inject_write_failure(store: ProgramStore, table: str, job: str) -> ProgramStore:
    """Make the job's write to the table fail after writing its data files but before the success marker."""
    stored_table = getattr(store, table)
    original_write = stored_table._write

    def write_or_crash(df, folder):
        if f"-{job}-" not in Path(folder).name:
            return original_write(df, folder)
        df.write.option(SUCCESS_MARKER_SETTING, False).parquet(folder)
        raise Crash

    stored_table._write = write_or_crash
    return store


def read_store_contents(store: ProgramStore) -> dict[str, list[tuple]]:
    tables = {
        name: table
        for name, table in vars(store).items()
        if isinstance(table, StoredTable)
    }
    return {
        name: collect_rows(table.read())
        for name, table in {**tables, "run_log": run_log(store)}.items()
    }


@pytest.fixture(scope="module")
def warehouse(spark) -> Tables:
    """Build inputs where Ana meets her target on April 3, Bob never does, and Cy already has but lacks a currency."""
    rows = make_new_driver_tables(
        ("ana", "gil@example.com", at("04-02 10:00")),
        ("bob", "gil@example.com", at("04-03 10:00")),
    )
    rows["trips"].append(trip(3, 1, at("04-03 10:00")))
    rows["trip_totals"] = [make_price_row(1), make_price_row(2), make_price_row(3)]
    return Tables(
        spark,
        make_input_dfs(
            spark,
            **rows,
            participants=[participant("cy", state="achieved", currency=None)],
        ),
    )


@pytest.fixture(scope="module")
def unbroken(spark, warehouse) -> ProgramStore:
    store = ProgramStore(spark)
    run_day(warehouse, store, V2)
    return store


def test_single_daily_run_can_enroll_refresh_and_pay_an_applicant(unbroken):
    assert collect_rows(
        unbroken.participants.read(),
        "applicant_id",
        "state",
        "do_num",
        "bonus_request_id",
    ) == [
        ("ana", "achieved", 2, "gil_ana_referred"),
        ("bob", "on_time", 1, None),
        ("cy", "achieved", 0, None),
    ]
    assert collect_rows(unbroken.ledger.read(), "driver_id", "amount") == [
        ("ana", 20),
        ("gil", 50),
    ]
    assert collect_values(unbroken.rejected_legs.read(), "referral_bonus_id") == [
        "gil_cy_referred",
        "gil_cy_referrer",
    ]
    assert collect_rows(unbroken.outbox(), "kind", "recipient_id") == [
        *(("applicant_profile", name) for name in ("ana", "bob", "cy")),
        *(("bonus", name) for name in ("ana", "gil")),
        ("cohort", "cohort_1"),
        *[("enrollment", "gil")] * 2,
        ("referrer_profile", "gil"),
        ("region_report", "referral_team"),
        *[("run_report", "referral_team")] * 2,
    ]
    assert collect_values(unbroken.cohort.read(), "ids") == [["ana", "bob", "cy"]]
    assert collect_rows(unbroken.region_reports.read()) == [(AS_OF, "greenwich", 2, 0)]
    assert unbroken.region_zones.read().count() == 4
    assert collect_rows(run_log(unbroken).read(), *MEASURES) == [(1, 2, 0, 2, 3, 2)]


def test_jobs_are_idempotent(warehouse, unbroken):
    before = read_store_contents(unbroken)
    for job in (enroll, refresh, pay, run_day):
        job(warehouse, unbroken, V2)
    assert read_store_contents(unbroken) == before


@pytest.mark.parametrize("job", [enroll, refresh, pay, run_day])
def test_rejects_rerun_of_completed_day_with_different_version(
    warehouse, unbroken, job
):
    with pytest.raises(VersionMismatchError, match="began under v2, not under v1"):
        job(warehouse, unbroken, V1)


@pytest.mark.parametrize("job", [enroll, refresh, pay])
def test_standalone_job_pins_its_version(warehouse, store, job):
    job(warehouse, store, V1)
    with pytest.raises(VersionMismatchError):
        job(warehouse, store, V2)


def test_rejects_run_before_last_completed_day(warehouse, unbroken):
    with pytest.raises(ValueError, match="later day"):
        run_day(warehouse, unbroken, replace(V2, as_of=AS_OF - DAY))


def test_restart_after_any_write_failure_matches_uninterrupted_run(
    spark, warehouse, unbroken
):
    def crash_and_restart(failure_point):
        store = inject_write_failure(ProgramStore(spark), *failure_point)
        with pytest.raises(Crash):
            run_day(warehouse, store, V2)
        assert not run_log(store).labels()
        restarted_store = ProgramStore(spark, store.folder)
        run_day(warehouse, restarted_store, V2)
        return read_store_contents(restarted_store)

    expected = read_store_contents(unbroken)
    with ThreadPoolExecutor(max_workers=5) as pool:
        for failure_point, actual in zip(
            DAILY_WRITES, pool.map(crash_and_restart, DAILY_WRITES), strict=True
        ):
            assert actual == expected, failure_point


def test_cohort_and_counts_are_delivered_once(warehouse, store):
    run = replace(V2, cohort=replace(V2.cohort, ids_per_document=1))
    for _ in range(2):
        enroll(warehouse, store, run)
        deliver(store.outbox(), lambda event_key, recipient_id, payload: payload, store)
    receipts = collect_rows(store.deliveries.written("attempt"), "event_key", "receipt")
    received = {key: json.loads(payload) for key, payload in receipts}
    assert len(received) == len(receipts)
    documents = [
        payload for key, payload in received.items() if key.startswith("cohort:")
    ]
    assert len(documents) > 1
    assert sorted(name for document in documents for name in document["ids"]) == [
        "ana",
        "bob",
        "cy",
    ]
    expected_fields = (
        "name",
        "app_id",
        "id_type",
        "ids",
        "owner",
        "published",
        "existing_cohort_id",
    )
    assert {tuple(document) for document in documents} == {expected_fields}
    counts = {"new_applicants": 2, "duplicates": 0}
    assert received["region_report:greenwich:2024-04-05T06:00:00"]["counts"] == counts
    assert received["run_report:enroll:2024-04-05T06:00:00"]["counts"] == {
        "active_before": 1,
        **counts,
    }


def test_next_daily_run_recovers_referrer_notifications_from_failed_run(
    spark, warehouse, store
):
    with pytest.raises(Crash):
        enroll(
            warehouse,
            inject_write_failure(
                ProgramStore(spark, store.folder), "enrollment_outbox", "enroll"
            ),
            V2,
        )
    assert enroll(warehouse, store, replace(V2, as_of=AS_OF + DAY)).count() == 0
    assert collect_values(store.enrollment_outbox.read(), "event_key") == [
        "enrollment:ana",
        "enrollment:bob",
    ]


def test_catch_up_reads_trips_as_of_each_day_and_resumes_after_last_completed_day(
    warehouse, store
):
    catch_up(warehouse, store, V1, date(2024, 4, 3), date(2024, 4, 3))
    assert collect_rows(store.participants.read(), "applicant_id", "do_num") == [
        ("ana", 1),
        ("cy", 0),
    ]
    catch_up(warehouse, store, V1, date(2024, 4, 3), date(2024, 4, 5))
    assert collect_rows(
        run_log(store).read(), "as_of", "new_applicants", "duplicates", "new_legs"
    ) == [
        (at("04-03 06:00"), 1, 0, 0),
        (at("04-04 06:00"), 1, 1, 2),
        (at("04-05 06:00"), 0, 2, 0),
    ]
    assert collect_values(store.ledger.read(), "id") == [1, 2]
    profile_filter = "kind = 'referrer_profile'"
    expected_keys = [
        f"referrer_profile:gil:2024-04-{day}T06:00:00" for day in ("03", "04", "05")
    ]
    assert store.cohort.labels() == {
        f"cohort-202404{day}T060000" for day in ("03", "04", "05")
    }
    assert (
        collect_values(store.profile_outbox.read().where(profile_filter), "event_key")
        == expected_keys
    )
    assert (
        collect_values(store.outbox().where(profile_filter), "event_key")
        == expected_keys[-1:]
    )


def test_schema_mismatch_in_last_job_input_fails_before_any_write(warehouse, store):
    invalid_ledger_df = warehouse.bonus_requests.selectExpr(
        "string(id) AS id", "* EXCEPT (id, amount)"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="id should be bigint but is string; amount should be int but is missing",
    ):
        run_day(warehouse.replacing(bonus_requests=invalid_ledger_df), store, V2)
    assert not Path(store.folder).exists()


def test_staging_overwrites_previous_run(warehouse, tables, store):
    assert (
        stage(
            warehouse, tables(participants=[participant("ana")]).participants, store, V2
        ).count()
        == 2
    )
    staged_df = stage(
        warehouse, tables(participants=[participant("bob")]).participants, store, V2
    )
    assert collect_values(staged_df, "driver_id") == ["bob"]


def test_load_dates_can_be_merged_twice_and_out_of_order(tables, store):
    original = trip(1, 1, at("04-01 10:00"), alerts="gps_gap")
    correction = {**original, "alerts": None, "tm_loaded_utc_at": at("04-02 10:00")}
    trips_df = tables(
        trips=[original, original, correction, trip(2, 1, at("04-01 11:00"))]
    ).trips
    merge_load_dates(store, trips_df, [date(2024, 4, day) for day in (2, 1, 2)])
    assert collect_rows(
        current_trips(store).read(),
        "sk_journey",
        "alerts",
        "tm_loaded_utc_at",
        "first_loaded_at",
    ) == [
        (1, None, at("04-02 10:00"), at("04-01 11:00")),
        (2, None, at("04-01 12:00"), at("04-01 12:00")),
    ]
    assert collect_rows(merge_log(store).read()) == [
        (date(2024, 4, 1), 1, 1),
        (date(2024, 4, 2), 0, 0),
        (date(2024, 4, 2), 1, 0),
    ]


def test_validation_splits_rows_into_clean_and_quarantined(spark, source, store):
    rows = [participant("ana"), participant("bob", "bob", state="Achieved")]
    findings_df = run_participant_validation(
        spark, source(participants=rows), store_dir=store.folder
    )
    assert collect_rows(findings_df) == [
        ("bob", "self_referral", 1),
        ("bob", "unknown_state", 1),
    ]
    assert collect_values(
        store.table("clean_participants", PARTICIPANTS_SCHEMA).read(), "applicant_id"
    ) == ["ana"]
    assert collect_values(
        store.table("quarantined_participants", PARTICIPANTS_SCHEMA).read(),
        "applicant_id",
    ) == ["bob"]
