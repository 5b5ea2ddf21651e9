"""The payment job: book the bonuses of achieved referrals, each exactly once."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators import bonuses
from vouchline.operators.messages import bonus_triggers
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize, scratch_scope
from vouchline.sources.tables import Source, Tables

JOB = "pay"
INPUT_TABLES = ("participants", "bonus_requests")


def pay(tables: Tables, store: ProgramStore, run: Run) -> DataFrame:
    """Book the owed legs, notify their payees, then mark the participants paid. Returns the legs booked by this run.

    Participants are marked last because their legs then stop being owed. Until that write commits, a retry finds the
    same legs and writes only the missing ledger entries and notifications. Both tables are locked throughout.

    Few participants are owed a bonus on any given day, so their legs are materialized once and reused by every step.
    """
    tables.require(INPUT_TABLES)
    store.pin_version(run)
    label = run.label(JOB)
    with store.participants.claimed(), store.ledger.claimed():
        run_concurrently(
            store.spark,
            lambda: store.participants.initialize(tables.participants),
            lambda: store.ledger.initialize(tables.bonus_requests),
        )
        participants = store.participants.read(before=label)
        owed = bonuses.owed_legs(participants, run)
        if not store.participants.has(label):
            with scratch_scope():
                legs = materialize(owed)
                book(legs, store, run, label)
                store.participants.replace(
                    bonuses.mark_paid(participants, run, owed=legs), label
                )
        booked_legs = store.ledger.written(label)
        store.report(JOB, run, {"new_legs": booked_legs.count()})
    return bonuses.accepted_legs(owed).join(
        booked_legs, "referral_bonus_id", "left_semi"
    )


@scratch_scope()
def book(owed: DataFrame, store: ProgramStore, run: Run, label: str) -> None:
    """Append the legs to the ledger, then queue notifications for the payees of the accepted legs.

    Idempotent: each step skips rows that already exist in its target table.
    """
    with store.ledger.claimed():
        accepted = append_to_ledger(owed, store, label)
        store.bonus_outbox.append_new(
            bonus_triggers(accepted, run.campaigns), "event_key", label
        )


def append_to_ledger(owed: DataFrame, store: ProgramStore, label: str) -> DataFrame:
    """Quarantine invalid legs, append accepted legs not yet in the ledger and return all accepted legs."""
    accepted = materialize(bonuses.accepted_legs(owed))
    with store.ledger.claimed():
        new_legs = store.ledger.lacking(accepted, "referral_bonus_id")
        run_concurrently(
            store.spark,
            lambda: store.ledger.append(
                bonuses.ledger_rows(new_legs, store.ledger.greatest("id")), label
            ),
            lambda: store.rejected_legs.append_new(
                bonuses.rejected_legs(owed), "referral_bonus_id", label
            ),
        )
    return accepted


def pay_v1(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Pay achieved referrals, with the applicant's email in brackets in the explanation."""
    return pay(
        Tables(spark, source), ProgramStore(spark, store_dir), run.under(Version.V1)
    )


def pay_v2(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Pay achieved referrals, with the version 2 explanation text."""
    return pay(
        Tables(spark, source), ProgramStore(spark, store_dir), run.under(Version.V2)
    )


def mark_participants_paid(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Only set bonus ids on participants with an accepted leg, to repair payments booked but never marked paid."""
    table = ProgramStore(spark, store_dir).participants
    with table.claimed():
        table.initialize(Tables(spark, source).participants)
        table.replace(bonuses.mark_paid(table.read(), run), run.label("mark"))
    return table.read().select(
        "applicant_id", "godfather_id", "state", "bonus_request_id", "updated_at_utc"
    )
