"""The back pay job: pay earned bonuses that the payment job missed.

The payment job only pays rows that are achieved and not yet marked paid on the day it runs. It misses referrals that
aged out before payment, referrals whose last trips were loaded after expiry, and legs that were lost after their
referral was marked paid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.operators import bonuses, progress
from vouchline.operators.messages import bonus_triggers
from vouchline.operators.relational import lookup_join
from vouchline.plans.pay import append_to_ledger
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize_result
from vouchline.sources.tables import Source, Tables

JOB = "back_pay"
INPUTS = (*progress.INPUTS[Version.V2], "bonus_requests")
OUTPUT_COLUMNS = (
    "referral_bonus_id",
    "region_id",
    "driver_id",
    "amount",
    "currency",
    "currency_factor",
    "amount_dated_at",
)


def earned_claims(tables: Tables, participants: DataFrame) -> DataFrame:
    """Return referrals of any age that the payment job no longer considers but that qualify after a trip recount."""
    has_ended = F.col("state").isin(rules.EXPIRED, rules.CLEAR, rules.OBSOLETE)
    candidates = participants.where(
        has_ended | (F.col("state") == rules.ACHIEVED) & rules.is_marked_paid()
    )
    return progress.recount_valid_trips(tables, candidates).where("is_earned")


def back_pay(tables: Tables, store: ProgramStore, run: Run) -> DataFrame:
    """Book earned legs that are missing from the ledger, notify their payees and mark any unmarked applicants paid.

    Returns the booked legs, with the referral's ``valid_trips`` and the ``cause``: ``lost_leg``, ``aged_out`` or
    ``undercounted``. As in the payment job, participants are marked last and a rerun completes an interrupted run.
    """
    tables.require(INPUTS)
    store.pin_version(run)
    with store.participants.claimed(), store.ledger.claimed():
        store.participants.initialize(tables.participants)
        store.ledger.initialize(tables.bonus_requests)
        label = run.label(JOB)
        participants = store.participants.read(before=label)
        claims = materialize_result(lambda: earned_claims(tables, participants))
        if not store.participants.has(label):
            payable_overrides = {
                "state": F.lit(rules.ACHIEVED),
                "bonus_request_id": F.lit(None),
            }
            owed = bonuses.owed_legs(claims.withColumns(payable_overrides), run)
            accepted = append_to_ledger(owed, store, label)
            back_paid_legs = store.ledger.written_by(JOB)
            legs_to_notify = accepted.join(
                back_paid_legs, "referral_bonus_id", "left_semi"
            )
            store.bonus_outbox.append_new(
                bonus_triggers(legs_to_notify, run.campaigns), "event_key", label
            )
            store.participants.replace(
                bonuses.mark_paid(participants, run, late_legs=owed), label
            )
        booked_legs = store.ledger.written(label)
        store.report(JOB, run, {"back_paid_legs": booked_legs.count()})
    return _with_causes(booked_legs, claims)


def bonus_back_pay(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Pay earned referrals that aged out unpaid, were undercounted, or were marked paid with a leg missing."""
    return back_pay(Tables(spark, source), ProgramStore(spark, store_dir), run)


def _with_causes(booked_legs: DataFrame, claims: DataFrame) -> DataFrame:
    cause_conditions = {
        "lost_leg": F.bool_or(rules.is_marked_paid()),
        "aged_out": F.bool_or(rules.met_target()),
    }
    join_keys = ["referral_bonus_id", "driver_id"]
    leg_causes = (
        bonuses.explode_legs(claims)
        .groupBy(join_keys)
        .agg(
            F.max("valid_trips").alias("valid_trips"),
            first_matching_label(cause_conditions, otherwise="undercounted").alias(
                "cause"
            ),
        )
    )
    return lookup_join(
        booked_legs.select(*OUTPUT_COLUMNS), leg_causes, join_keys, "left"
    )
