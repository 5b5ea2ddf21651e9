"""Erase PII (names and emails) from referrals past the retention cutoff. Ids, states and amounts are preserved."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.clock import timestamp_literal
from vouchline.operators.bonuses import explode_legs
from vouchline.operators.relational import flag_members, lookup_join

PII_COLUMNS = (
    "applicant_email",
    "applicant_fullname",
    "applicant_code",
    "godfather_fullname",
)


def retired_applicants(participants: DataFrame, before: datetime) -> DataFrame:
    """Return each ``applicant_id`` whose rows are all obsolete and were last updated strictly before the cutoff."""
    is_retired = (F.col("state") == rules.OBSOLETE) & (
        F.col("updated_at_utc") < timestamp_literal(before)
    )
    flags = participants.groupBy("applicant_id").agg(
        F.bool_and(is_retired.eqNullSafe(True)).alias("is_retired")
    )
    return flags.where("is_retired").select("applicant_id")


def flag_referrals(df: DataFrame, retired_ids: DataFrame) -> DataFrame:
    """Add an ``erased`` flag to participants or history rows, true if the applicant is retired."""
    return flag_members(df, retired_ids, "applicant_id", "erased")


def flag_payments(
    ledger: DataFrame, participants: DataFrame, retired_ids: DataFrame
) -> DataFrame:
    """Add an ``erased`` flag to ledger rows of any category, true if the bonus id matches a retired applicant's leg."""
    legs = explode_legs(
        lookup_join(participants, retired_ids, "applicant_id", "left_semi")
    )
    return flag_members(ledger, legs, "referral_bonus_id", "erased")


def erase(flagged: DataFrame, columns: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Set ``columns`` to the empty string in rows flagged ``erased``, even where they were null."""
    return flagged.withColumns(
        {name: F.when(F.col("erased"), "").otherwise(F.col(name)) for name in columns}
    )
