"""Build ledger rows from achieved referrals. Each referral has two payment legs: the referrer's and the applicant's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import timestamp_literal
from vouchline.functions.text import render_template
from vouchline.operators.relational import first_per_key, lookup_join
from vouchline.operators.sequences import hash_block, number_rows
from vouchline.settings import Run, Version
from vouchline.sources.schemas import BONUS_REQUESTS_SCHEMA, STRING, schema

LEGS_SCHEMA = schema(BONUS_REQUESTS_SCHEMA[1:], applicant_id=STRING, type=STRING)
REJECTED_LEGS_SCHEMA = schema(LEGS_SCHEMA, reject_reason=STRING)

REFERRER_LEG = "godfather"
APPLICANT_LEG = "applicant"

# Text used in ledger rows. Finance and driver statements depend on this wording.
CATEGORY = "referral"
LEG_SUFFIXES = {REFERRER_LEG: "_referrer", APPLICANT_LEG: "_referred"}
LEG_LABELS = {REFERRER_LEG: "referido", APPLICANT_LEG: "referente"}
BONUS_ID_TEMPLATE = "{godfather_id}_{applicant_id}{suffix}"
NOTES_TEMPLATE = "Referral program. Referrer: {godfather_id}. Applicant: {applicant_id}"
EXPLANATION_TEMPLATES = {
    Version.V1: "Programa de referidos: {word} {applicant_fullname} ({applicant_email})",
    Version.V2: "Programa de referidos: {word} {applicant_fullname}{applicant_email}",
}

# Ledger constraints: required columns must be non-null, and short text columns must fit the character limit.
REQUIRED_COLUMNS = ("timezone", "currency", "currency_factor", "tax_code")
SHORT_TEXT_COLUMNS = (
    "referral_bonus_id",
    "region_id",
    "timezone",
    "currency",
    "tax_code",
)
SHORT_TEXT_LIMIT = 255


def explode_legs(participants: DataFrame) -> DataFrame:
    """Explode each row into two legs, each with its ``referral_bonus_id``, ``type``, payee and ``amount``."""
    leg_structs = [
        F.struct(
            F.lit(leg).alias("type"),
            F.lit(LEG_SUFFIXES[leg]).alias("suffix"),
            F.lit(LEG_LABELS[leg]).alias("word"),
            F.col(f"{leg}_id").alias("driver_id"),
            F.col(f"conditions_amount_granted_{leg}").alias("amount"),
        )
        for leg in (REFERRER_LEG, APPLICANT_LEG)
    ]
    legs = participants.select("*", F.inline(F.array(*leg_structs)))
    return legs.withColumns(
        {
            "referral_bonus_id": render_template(BONUS_ID_TEMPLATE),
            "region_id": F.col("first_do_region_id"),
        }
    )


def referral_legs(participants: DataFrame) -> DataFrame:
    """Return the legs from ``explode_legs`` that have a positive amount."""
    return explode_legs(participants).where("amount > 0")


def owed_legs(participants: DataFrame, run: Run) -> DataFrame:
    """Return the legs of achieved referrals not yet marked paid. ``reject_reason`` is null for valid legs."""
    rejection_rules = {
        f"missing_{name}": f"{name} IS NULL" for name in REQUIRED_COLUMNS
    }
    rejection_rules |= {
        f"overlong_{name}": f"length({name}) > {SHORT_TEXT_LIMIT}"
        for name in SHORT_TEXT_COLUMNS
    }
    ledger_columns = {
        "amount_dated_at": F.lit(run.yesterday),
        "notes": render_template(NOTES_TEMPLATE),
        "explanation": render_template(EXPLANATION_TEMPLATES[run.version]),
        "category": F.lit(CATEGORY),
        "created_at_utc": timestamp_literal(run.as_of),
        "reject_reason": first_matching_label(rejection_rules),
    }
    payable = participants.where(
        (F.col("state") == rules.ACHIEVED) & ~rules.is_marked_paid()
    )
    legs = referral_legs(payable.withColumnRenamed("created_at_utc", "enrolled_at"))
    return legs.withColumns(ledger_columns).select(
        *REJECTED_LEGS_SCHEMA.names, "enrolled_at"
    )


def rejected_legs(owed: DataFrame) -> DataFrame:
    return owed.where("reject_reason IS NOT NULL").select(REJECTED_LEGS_SCHEMA.names)


def accepted_legs(owed: DataFrame) -> DataFrame:
    """Deduplicate valid legs by bonus id. If a referral was enrolled more than once, its earliest row sets the amount."""
    valid_legs = owed.where("reject_reason IS NULL")
    return first_per_key(
        valid_legs, "referral_bonus_id", ["enrolled_at", *LEGS_SCHEMA.names]
    ).select(LEGS_SCHEMA.names)


def not_in_ledger(legs: DataFrame, ledger: DataFrame) -> DataFrame:
    return lookup_join(
        legs,
        ledger.select("referral_bonus_id").distinct(),
        "referral_bonus_id",
        "left_anti",
    )


def program_payments(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows written by the referral program, excluding manual adjustments."""
    return ledger.where(F.col("category") == CATEGORY)


def ledger_rows(legs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Assign legs sequential ids after the maximum ``id`` in ``ledger``, which only needs to contain that value.

    Bonus ids must be unique. The numbering depends only on them, so a retried task assigns the same ids.
    """
    hashed = legs.withColumn("spread", F.xxhash64("referral_bonus_id"))
    numbered = number_rows(
        hashed, [], ["spread", "referral_bonus_id"], hash_block("spread"), "id"
    )
    max_id = ledger.agg(F.zeroifnull(F.max("id"))).scalar()
    return numbered.withColumn("id", F.col("id") + max_id).select(
        BONUS_REQUESTS_SCHEMA.names
    )


def mark_paid(
    participants: DataFrame,
    run: Run,
    late_legs: DataFrame | None = None,
    owed: DataFrame | None = None,
) -> DataFrame:
    """Set ``bonus_request_id`` on all rows of each applicant with an accepted leg, preferring the applicant's leg.

    Legs already in the ledger count too, so this also completes an interrupted run. If ``late_legs`` is given, it
    replaces the currently owed legs, and rows already marked paid are left unchanged. Pass the participants'
    materialized ``owed_legs`` as ``owed`` to avoid an extra scan.
    """
    if late_legs is not None:
        owed = late_legs
    elif owed is None:
        owed = owed_legs(participants, run)
    applicant_bonus_id = F.when(
        F.col("type") == APPLICANT_LEG, F.col("referral_bonus_id")
    )
    bonus_ids = (
        owed.where("reject_reason IS NULL")
        .groupBy("applicant_id")
        .agg(
            F.coalesce(F.min(applicant_bonus_id), F.min("referral_bonus_id")).alias(
                "mark"
            )
        )
    )
    new_bonus_id = (
        F.col("mark")
        if late_legs is None
        else F.when(~rules.is_marked_paid(), F.col("mark"))
    )
    updates = {
        "bonus_request_id": F.coalesce(new_bonus_id, "bonus_request_id"),
        "updated_at_utc": F.nvl2(
            new_bonus_id, timestamp_literal(run.as_of), "updated_at_utc"
        ),
    }
    return (
        lookup_join(participants, bonus_ids, "applicant_id", "left")
        .withColumns(updates)
        .drop("mark")
    )
