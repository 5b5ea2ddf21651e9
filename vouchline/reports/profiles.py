"""Progress profiles built from the stored participant data, without a refresh."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.operators.profiles import (
    Role,
    find_profile_defects,
    union_both_roles,
    incomplete_profiles,
    profile_pages,
    profiles,
)
from vouchline.settings import Version
from vouchline.sources.tables import Source, Tables


def build_referrer_profiles_v1(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referrer's active referrals as ten parallel lists, with day-first dates."""
    return profiles(Tables(spark, source).participants, Role.REFERRER, Version.V1)


def build_referrer_profiles_v2(spark: SparkSession, source: Source) -> DataFrame:
    """Return each referrer's active referrals as ten parallel lists, with year-first timestamps."""
    return profiles(Tables(spark, source).participants, Role.REFERRER, Version.V2)


def build_applicant_profiles_v1(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active applicant's referrer and progress, with day-first dates."""
    return profiles(Tables(spark, source).participants, Role.APPLICANT, Version.V1)


def build_applicant_profiles_v2(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active applicant's referrer and progress, with year-first timestamps."""
    return profiles(Tables(spark, source).participants, Role.APPLICANT, Version.V2)


def paginate_referrer_profiles(
    spark: SparkSession, source: Source, page_size: int = 20
) -> DataFrame:
    """Paginate referrer profiles to handle referral lists too large for a single row or message."""
    return profile_pages(
        Tables(spark, source).participants, Role.REFERRER, Version.V2, page_size
    )


def rejected_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the referrer and applicant profiles that an export would reject because a field is null."""
    participants = Tables(spark, source).participants
    return union_both_roles(
        lambda role: incomplete_profiles(participants, role, Version.V2)
    )


def find_invalid_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return profiles that cannot be sent or have misaligned lists, along with the invalid fields."""
    participants = Tables(spark, source).participants
    return union_both_roles(lambda role: find_profile_defects(participants, role))
