"""Tests for concurrent writers. Most simulate a second process with a thread that shares only the store's folder."""

import sys
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from subprocess import PIPE, Popen
from threading import Barrier

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    AS_OF,
    MINUTE,
    V2,
    at,
    make_input_df,
    make_new_driver_tables,
    participant,
    make_payment_row,
    collect_values,
    write_rows,
)
from vouchline.operators.bonuses import owed_legs
from vouchline.plans.back_pay import back_pay
from vouchline.plans.enroll import enroll
from vouchline.plans.exports import deliver
from vouchline.plans.pay import book, pay
from vouchline.plans.store import ProgramStore
from vouchline.sources.claims import (
    LEASE_SETTING,
    WAIT_SETTING,
    AlreadyClaimed,
    Claim,
    ClaimLostError,
    claimed,
)
from vouchline.sources.indexed import UNINDEXED_BYTES_SETTING
from vouchline.sources.schemas import INPUT_SCHEMAS, LONG, schema
from vouchline.streaming import enrollment, feeds

BOTH_LEGS = ["gil_ana_referred", "gil_ana_referrer"]
LEASE_HOLDER_SCRIPT = """
import sys
from vouchline.session import build_session
from vouchline.sources.claims import LEASE_SETTING, claimed

with claimed(build_session("local[1]", {LEASE_SETTING: "5"}), sys.argv[1]):
    print("claimed", flush=True)
    sys.stdin.read()
"""


def elsewhere(func, *args):
    with ThreadPoolExecutor(1) as pool:
        return pool.submit(func, *args).result()


@pytest.fixture
def numbers(store):
    return store.table("numbers", schema(id=LONG), exclusive=True)


@pytest.fixture
def achieved(tables):
    return tables(participants=[participant("ana", state="achieved")])


def test_second_writer_fails_until_claim_is_released(spark, numbers):
    with pytest.raises(ZeroDivisionError), numbers.claimed():
        numbers.append(spark.range(1), "holder")
        with pytest.raises(AlreadyClaimed, match=spark.sparkContext.applicationId):
            elsewhere(numbers.append, spark.range(5), "rival")
        assert elsewhere(numbers.read).count() == 1
        raise ZeroDivisionError
    elsewhere(numbers.append, spark.range(1), "successor")
    assert numbers.labels() == {"holder", "successor"}
    assert not any(Path(numbers.folder, "_claims").iterdir())


def test_ledger_writes_and_deliveries_fail_when_already_claimed(achieved, store):
    with store.ledger.claimed(), store.deliveries.claimed():
        for job in (pay, back_pay):
            with pytest.raises(AlreadyClaimed, match="ledger"):
                elsewhere(job, achieved, store, V2)
        with pytest.raises(AlreadyClaimed, match="ledger"):
            elsewhere(book, owed_legs(achieved.participants, V2), store, V2, "ledger-0")
        with pytest.raises(AlreadyClaimed, match="deliveries"):
            elsewhere(deliver, store.outbox(), print, store)
    assert not store.ledger.labels()


def test_concurrent_claims_are_mutually_exclusive(spark, configured, tmp_path):
    configured({WAIT_SETTING: "60"})
    barrier, holders, snapshots = Barrier(6), [], []

    def acquire_claim(worker_id):
        barrier.wait()
        with claimed(spark, str(tmp_path)):
            holders.append(worker_id)
            time.sleep(0.1)
            snapshots.append(list(holders))
            holders.remove(worker_id)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(acquire_claim, range(6)))
    assert sorted(snapshots) == [[worker_id] for worker_id in range(6)]


def test_concurrent_job_and_micro_batch_pay_exactly_once(
    spark, configured, achieved, store
):
    configured({WAIT_SETTING: "120"})
    store.ledger.initialize(achieved.bonus_requests)
    later_run = replace(V2, as_of=AS_OF + MINUTE)
    with ThreadPoolExecutor(2) as pool:
        job_future = pool.submit(pay, achieved, ProgramStore(spark, store.folder), V2)
        batch_future = pool.submit(
            book,
            owed_legs(achieved.participants, later_run),
            store,
            later_run,
            "ledger-0",
        )
    assert job_future.exception() is batch_future.exception() is None
    assert collect_values(store.ledger.read(), "referral_bonus_id") == BOTH_LEGS
    assert collect_values(store.bonus_outbox.read(), "recipient_id") == ["ana", "gil"]


def test_active_holder_renews_its_lease(spark, configured, numbers):
    configured({LEASE_SETTING: "3"})
    with numbers.claimed():
        time.sleep(4)
        with pytest.raises(AlreadyClaimed):
            elsewhere(numbers.append, spark.range(1), "rival")


def test_stalled_payment_loses_claim_and_cannot_commit(
    spark, configured, achieved, store, monkeypatch
):
    configured({LEASE_SETTING: "0.5"})
    monkeypatch.setattr(Claim, "_keep_alive", lambda claim: None)
    store.ledger.initialize(achieved.bonus_requests)
    original_write = store.ledger._write

    def stall_after_writing(df, folder):
        original_write(df, folder)
        time.sleep(1)
        elsewhere(
            pay,
            achieved,
            ProgramStore(spark, store.folder),
            replace(V2, as_of=AS_OF + MINUTE),
        )

    store.ledger._write = stall_after_writing
    with pytest.raises(ClaimLostError):
        pay(achieved, store, V2)
    assert collect_values(store.ledger.read(), "referral_bonus_id") == BOTH_LEGS


def test_writer_with_lost_claim_cannot_update_ledger_summaries(
    spark, configured, store, monkeypatch
):
    configured({LEASE_SETTING: "0.5", UNINDEXED_BYTES_SETTING: "0"})
    monkeypatch.setattr(Claim, "_keep_alive", lambda claim: None)
    payments_df = make_input_df(
        spark, "bonus_requests", [make_payment_row(1, BOTH_LEGS[0])]
    )
    with store.ledger.claimed():
        time.sleep(1)
        elsewhere(store.ledger.initialize, payments_df)
        with pytest.raises(ClaimLostError):
            store.ledger.lacking(payments_df, "referral_bonus_id")
        with pytest.raises(ClaimLostError):
            store.ledger.greatest("id")
    assert not store.ledger.index("referral_bonus_id").labels()


def test_other_process_holds_claim_until_killed_and_lease_expires(
    spark, configured, numbers
):
    configured({LEASE_SETTING: "5"})
    command = [sys.executable, "-c", LEASE_HOLDER_SCRIPT, numbers.folder]
    with Popen(
        command, stdin=PIPE, stdout=PIPE, text=True, cwd=Path(__file__).parents[1]
    ) as holder:
        assert "claimed\n" in holder.stdout
        with pytest.raises(AlreadyClaimed):
            numbers.append(spark.range(1), "rival")
        holder.kill()
    configured({WAIT_SETTING: "60"})
    numbers.append(spark.range(1), "successor")
    assert numbers.labels() == {"successor"}
    assert len(list(Path(numbers.folder, "_claims").glob("*.revoked"))) == 1


def test_batch_and_streaming_enrollment_are_mutually_exclusive_without_duplicates(
    spark, tables, store, tmp_path
):
    # Only Bob's first trip falls within the batch job's lookback window.
    table_rows = make_new_driver_tables(
        ("ana", "gil@example.com", at("03-01")), ("bob", "gil@example.com", at("04-03"))
    )
    inputs = tables(**table_rows)
    original_write = store.participants._write
    write_rows(
        tmp_path / "feed" / "0.parquet", "first_trips", table_rows["first_trips"]
    )
    store.participants.initialize(inputs.participants)

    def run_stream():
        feed_df = feeds.read_feed(
            spark, tmp_path / "feed", INPUT_SCHEMAS["first_trips"]
        )
        feeds.await_queries(
            enrollment.start(feed_df, inputs, ProgramStore(spark, store.folder), V2)
        )

    def write_after_stream_attempt(df, folder):
        with pytest.raises(StreamingQueryException, match="AlreadyClaimed"):
            run_stream()
        original_write(df, folder)

    with store.streamed_enrollments.claimed(), pytest.raises(
        AlreadyClaimed, match="enrollments"
    ):
        elsewhere(enroll, inputs, store, V2)
    store.participants._write = write_after_stream_attempt
    assert collect_values(enroll(inputs, store, V2), "applicant_id") == ["bob"]
    run_stream()
    assert collect_values(store.streamed_enrollments.read(), "applicant_id") == ["ana"]
    assert collect_values(store.enrollment_outbox.read(), "event_key") == [
        "enrollment:ana",
        "enrollment:bob",
    ]
