"""Tests for batched message delivery and alerting. All passwords, keys and addresses here are fake."""

import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    AS_OF,
    V2,
    at,
    make_new_driver_tables,
    participant,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
)
from tests.test_jobs import Crash, read_store_contents, inject_write_failure
from vouchline.cli import main
from vouchline.operators import alerts
from vouchline.operators.delivery import DELIVERY_STATUS_SCHEMA, split_into_batches
from vouchline.operators.messages import MESSAGES_SCHEMA
from vouchline.plans.alerts import alerting, send_alerts
from vouchline.plans.daily import run_day
from vouchline.plans.exports import deliver, export_profiles
from vouchline.plans.store import ProgramStore
from vouchline.sources.literals import create_local_df

REDACTION_CASES = {
    "jdbc:postgresql://db.example/app?user=job&password=hunter2&ssl=true": "password=***&ssl=true",
    "cannot reach mysql://job:hunter2@db.example/app": "mysql://***@db.example/app",
    '400 for {"api_key": "a hunter2", "campaign_id": 7}': '"api_key": ***, "campaign_id": 7',
    "sent Authorization: Basic hunter2 in vain": "Basic *** in vain",
    "404 for https://chat.example/hooks/hunter2 today": "https://chat.example/*** today",
}


@pytest.fixture
def inbox(tmp_path):
    """Return a file-backed sender that also works on executors, and a function that reads the sent payloads."""
    log_path = tmp_path / "received"
    log_path.touch()

    def send(event_key, recipient_id, payload):
        with log_path.open("a") as log:
            log.write(f"{payload}\n")

    return send, lambda: list(map(json.loads, log_path.read_text().splitlines()))


def make_outbox_df(spark, count: int):
    return create_local_df(
        spark,
        [(f"test:{key}", "test", "gil", str(key)) for key in range(count)],
        MESSAGES_SCHEMA,
    )


@pytest.mark.parametrize(("count", "sizes"), [(0, []), (4, [4]), (10, [4, 4, 2])])
def test_batches_respect_size_limit_and_contain_each_message_once(spark, count, sizes):
    batches = [
        collect_rows(batch_df)
        for batch_df in split_into_batches(make_outbox_df(spark, count), 4)
    ]
    assert list(map(len, batches)) == sizes
    assert sorted(row for batch in batches for row in batch) == collect_rows(
        make_outbox_df(spark, count)
    )


def test_restart_resends_only_the_uncommitted_batch(spark, store, inbox):
    (send, read_payloads), original_write = inbox, store.deliveries._write

    def crash_after_third_batch(df, folder):
        original_write(df, folder)
        if Path(folder).name.startswith("000003"):
            raise Crash

    store.deliveries._write = crash_after_third_batch
    with pytest.raises(Crash):
        deliver(make_outbox_df(spark, 23), send, store, senders=2, wave_size=5)
    assert (len(read_payloads()), store.deliveries.read().count()) == (15, 10)
    uncommitted = read_payloads()[10:]

    statuses_df = deliver(
        make_outbox_df(spark, 23),
        send,
        ProgramStore(spark, store.folder),
        senders=2,
        wave_size=5,
    )
    assert Counter(read_payloads()) == Counter([*range(23), *uncommitted])
    assert collect_rows(statuses_df, "status", "runs_tried") == [("sent", 1)] * 23


def test_failed_job_sends_one_immediate_alert_and_stops_downstream_jobs(
    spark, tables, store, inbox
):
    table_rows = make_new_driver_tables(("ana", "gil@example.com", at("04-02 10:00")))
    table_rows["trips"].append(trip(2, 1, at("04-03 10:00")))
    inputs, (send, read_payloads) = (
        tables(**table_rows, trip_totals=[make_price_row(1), make_price_row(2)]),
        inbox,
    )
    for job, alert_count in [("enroll", 1), ("enroll", 1), ("refresh", 2), ("pay", 3)]:
        failing_store = inject_write_failure(
            ProgramStore(spark, store.folder),
            "ledger" if job == "pay" else "participants",
            job,
        )
        with pytest.raises(Crash):
            run_day(inputs, failing_store, V2, send)
        assert (
            len(read_payloads()),
            read_payloads()[-1]["subject"],
            store.ledger.read().count(),
        ) == (alert_count, job, 0)
    baseline_store = ProgramStore(spark)
    for target_store in (store, baseline_store):
        run_day(inputs, target_store, V2, send)
    send_alerts(store, send)
    assert read_store_contents(store) == read_store_contents(baseline_store)
    assert [
        (alert["job"], alert["reason"], alert["urgent"]) for alert in read_payloads()
    ] == [(job, "Crash", True) for job in ("enroll", "refresh", "pay")]


def test_incomplete_profiles_and_failed_deliveries_alert_once_except_enrollment_triggers(
    spark, tables, store, inbox
):
    def reject_all_but_gil(event_key, recipient_id, payload):
        if recipient_id != "gil":
            raise ValueError("rejected")

    participants = [participant("ana"), participant("bob", updated_at_local=None)]
    export_profiles(tables(participants=participants).participants, store, V2)
    triggers = [
        ("bonus:gil_a:b_referred", "bonus", "a:b", "{}"),
        ("enrollment:cy", "enrollment", "hal", "{}"),
    ]
    outbox_df, (send, read_payloads) = (
        store.profile_outbox.read().union(
            create_local_df(spark, triggers, MESSAGES_SCHEMA)
        ),
        inbox,
    )
    for _ in range(2):
        deliver(outbox_df, reject_all_but_gil, store, senders=1)
        send_alerts(store, send, senders=1)
    assert sorted(
        (
            alert["kind"],
            alert["subject"],
            alert["reason"],
            alert["job"],
            alert["urgent"],
        )
        for alert in read_payloads()
    ) == [
        ("applicant_profile", "ana", "rejected", "refresh", False),
        ("applicant_profile", "bob", "incomplete", "refresh", False),
        ("bonus", "gil_a:b_referred", "rejected", "pay", True),
    ]
    assert all(
        alert[field] in alert["message"]
        for alert in read_payloads()
        for field in ("job", "subject", "reason")
    )


def test_failure_alert_is_sent_when_store_is_unavailable(spark, inbox):
    send, read_payloads = inbox
    with pytest.raises(OSError, match="store down"), alerting(
        "pay", AS_OF, ProgramStore(spark, "gone://store"), send
    ):
        raise OSError("store down")
    assert [alert["message"] for alert in read_payloads()] == [
        "The pay job of 2024-04-05 06:00:00 failed: store down"
    ]


def test_undelivered_alert_does_not_mask_job_error_and_is_retried(store, inbox):
    send, read_payloads = inbox
    for _ in range(2):
        with pytest.raises(Crash), alerting("pay", AS_OF, store, lambda *args: 1 / 0):
            raise Crash
    assert collect_values(send_alerts(store, send, senders=1), "status") == ["sent"]
    with pytest.raises(Crash), alerting("pay", AS_OF, store, send):
        raise Crash
    assert [alert["subject"] for alert in read_payloads()] == ["pay"]


def test_alerts_redact_credentials_and_omit_stack_traces(spark):
    statuses = [
        (f"bonus:{key}", "gil", "failed", 1, error, None)
        for key, error in enumerate(REDACTION_CASES)
    ]
    delivery_alerts = collect_rows(
        alerts.build_delivery_failure_alerts(
            create_local_df(spark, statuses, DELIVERY_STATUS_SCHEMA)
        ),
        "event_key",
        "payload",
    )
    for (error, redacted), (_, delivery_payload) in zip(
        REDACTION_CASES.items(), delivery_alerts, strict=True
    ):
        job_payload = alerts.build_job_failure_alert(
            "pay", AS_OF, OSError(f"{error}\n\tat some.Frame(Source.java:1)")
        ).payload
        assert "hunter2" not in delivery_payload + job_payload
        assert (
            redacted
            in json.loads(delivery_payload)["reason"]
            == json.loads(job_payload)["reason"]
        )


def test_cli_commands_alert_on_failure(spark, store, tmp_path, capsys):
    common_args = [
        "--tables",
        str(tmp_path / "missing"),
        "--store",
        store.folder,
        "--as-of",
        "2024-04-05T06:00",
    ]
    for command, job in (("pay", "pay"), ("daily-run", "day")):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            main([command, *common_args, "--alert-sender", "builtins:print"])
        (output_line,) = capsys.readouterr().out.splitlines()
        assert output_line.startswith(
            f"alert:job:{job}:2024-04-05T06:00:00:AnalysisException referral_team "
        )
