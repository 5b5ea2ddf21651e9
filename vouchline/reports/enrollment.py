"""Reports on enrollment eligibility, missed enrollments and drop-off reasons."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import day_start, interval_literal
from vouchline.functions.text import normalize_email
from vouchline.operators import enrollment
from vouchline.operators.relational import (
    first_per_key,
    flag_members,
    lookup_join,
    union_all,
)
from vouchline.operators.spelling import join_on_single_edit
from vouchline.operators.terms import (
    TERM_SNAPSHOT_COLUMNS,
    get_latest_terms,
    terms_validity_periods,
)
from vouchline.operators.trips import driver_keys
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

FIRST_TRIP_COLUMNS = (
    "first_do_journey_id",
    "first_do_local_dttm",
    "first_do_region_id",
)
AUDITED_TERM_COLUMNS = (
    "required_do_num",
    "week_num_limit",
    "amount_granted_godfather",
    "amount_granted_applicant",
)


def get_current_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's latest terms under each rules version, identified by ``variant``."""
    config = Tables(spark, source).region_config
    return union_all(
        *(
            get_latest_terms(config, version).select(
                F.lit(version.value).alias("variant"), "*"
            )
            for version in Version
        )
    )


def open_invitations(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered drivers who were referred but never enrolled, with the referrer who would be credited."""
    tables = Tables(spark, source, "drivers", "users", "applications", "participants")
    return enrollment.open_invitations(tables, tables.participants)


def get_recent_first_trips(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return first trips within the lookback window in regions with terms, whether or not the driver was referred.

    This is the top of the enrollment funnel. Each applicant has one row, with their earliest matching trip and their
    lexicographically smallest email.
    """
    tables = Tables(spark, source, *enrollment.INPUTS)
    term_regions = get_latest_terms(tables.region_config, run.version).selectExpr(
        "region_id AS first_do_region_id"
    )
    recent = enrollment.first_trips_by_region(tables, run, rules.in_lookback(run))
    detail_columns = ["applicant_code", *FIRST_TRIP_COLUMNS, "first_do_agency_id"]
    order_by = ["first_do_local_dttm", *detail_columns]
    earliest = first_per_key(
        recent.join(term_regions, "first_do_region_id", "left_semi"),
        "applicant_id",
        order_by,
    )
    emails = tables.users.groupBy(F.col("id_user").alias("applicant_id")).agg(
        F.min(normalize_email("ds_email")).alias("applicant_email")
    )
    return earliest.join(emails, "applicant_id").select(
        "applicant_id", "applicant_email", *detail_columns
    )


def build_enrollment_funnel(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the furthest enrollment funnel step reached by each driver with a reported first trip.

    Use this to explain why a driver was not enrolled. ``outcome`` is ``enrolled``, ``eligible``, or the drop-off
    reason: ``broken_record``, ``no_code``, ``no_referrer``, ``self_referral``, ``no_terms`` or ``not_recent``.
    """
    tables = Tables(spark, source, *enrollment.INPUTS)
    emails = tables.users.groupBy(F.col("id_user").alias("applicant_id")).agg(
        F.min(normalize_email("ds_email")).alias("first_email"),
        F.max(normalize_email("ds_email")).alias("last_email"),
    )
    term_regions = get_latest_terms(tables.region_config, run.version).selectExpr(
        "region_id AS first_do_region_id"
    )
    candidates = lookup_join(
        enrollment.first_trips_by_region(tables, run, F.lit(True)),
        emails,
        "applicant_id",
    )
    candidates = flag_members(
        candidates,
        enrollment.eligible_referrers(tables.users),
        "applicant_code",
        "has_referrer",
    )
    candidates = flag_members(
        candidates, term_regions, "first_do_region_id", "has_terms"
    )
    dropoff_rules = {
        "broken_record": "first_email IS NULL",
        "no_code": "NOT has_referrer AND coalesce(applicant_code, '') = ''",
        "no_referrer": "NOT has_referrer",
        "self_referral": "applicant_code = first_email AND applicant_code = last_email",
        "no_terms": "NOT has_terms",
        "not_recent": "is_recent IS NOT TRUE",
    }
    steps = F.lit([*dropoff_rules, "eligible"])
    reached_steps = candidates.select(
        "applicant_id",
        F.array_position(steps, first_matching_label(dropoff_rules, "eligible")).alias(
            "step"
        ),
    )
    initial_steps = tables.first_trips.join(
        driver_keys(tables.drivers), "fk_driver_id"
    ).selectExpr("applicant_id", "1L AS step")
    furthest_steps = (
        union_all(reached_steps, initial_steps)
        .groupBy("applicant_id")
        .agg(F.max("step").cast("int").alias("step"))
    )
    outcome = F.when(F.col("is_enrolled"), "enrolled").otherwise(
        F.element_at(steps, F.col("step"))
    )
    flagged = flag_members(
        furthest_steps, tables.participants, "applicant_id", "is_enrolled"
    )
    return flagged.select("applicant_id", outcome.alias("outcome"))


def preview_enrollment_candidates(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Preview an enrollment run: every match of first trip, referrer and terms, flagged if already enrolled."""
    tables = Tables(spark, source, *enrollment.INPUTS)
    candidates = enrollment.candidates(tables, run).select(
        "applicant_id",
        "applicant_email",
        "applicant_code",
        "godfather_id",
        *FIRST_TRIP_COLUMNS,
        "dateline_dttm",
    )
    return flag_members(
        candidates, tables.participants, "applicant_id", "already_enrolled"
    )


def summarize_enrollment_by_region(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count the applicants a run would enroll and the duplicate candidates it would skip, per region with terms."""
    return _compute_preview_counts(Tables(spark, source, *enrollment.INPUTS), run)


def summarize_enrollment(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return enrollment preview totals across all regions, with the number of applicants active before the run."""
    tables = Tables(spark, source, *enrollment.INPUTS)
    return enrollment.total_counts(
        _compute_preview_counts(tables, run), tables.participants
    )


def _compute_preview_counts(tables: Tables, run: Run) -> DataFrame:
    referrals = materialize(enrollment.referrals(tables, run, rules.in_lookback(run)))
    tables = tables.replacing(
        users=enrollment.get_applicant_accounts(referrals, tables.users)
    )
    new_participants = enrollment.new_participants(
        referrals, tables.users, tables.participants, run
    )
    return enrollment.region_counts(
        tables, run, referrals, tables.participants, new_participants
    )


def find_missed_enrollments(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find eligible referred drivers who were never enrolled and whose first trip predates the lookback window.

    ``arrived_late`` is true if the trip was loaded into the warehouse after the last daily run that could have used it.
    Otherwise that run was missed or failed.
    """
    tables = Tables(spark, source, *enrollment.INPUTS)
    date_columns = ("dt_start_local_at", "tm_loaded_utc_at")
    referrals = enrollment.referrals(
        tables, run, F.col("dt_start_local_at") < run.today, date_columns
    )
    eligible = enrollment.with_applicant_email(
        enrollment.exclude_enrolled(referrals, tables.participants), tables.users
    )
    order_by = [
        F.desc("is_recent"),
        "dt_start_local_at",
        "godfather_id",
        "first_do_region_id",
        "tm_loaded_utc_at",
    ]
    time_to_last_run = run.as_of - datetime.combine(
        run.lookback_start, datetime.min.time()
    )
    last_eligible_run = day_start("dt_start_local_at") + interval_literal(
        time_to_last_run
    )
    return (
        first_per_key(eligible, "applicant_id", order_by)
        .where("NOT is_recent")
        .select(
            "applicant_id",
            "godfather_id",
            F.col("first_do_region_id").alias("region_id"),
            F.col("dt_start_local_at").alias("first_trip_date"),
            (F.col("tm_loaded_utc_at") > last_eligible_run).alias("arrived_late"),
        )
    )


def resolve_invitation_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each application's invitation code to a referrer, or report why it cannot be resolved."""
    tables = Tables(spark, source, "applications", "drivers", "users")
    codes = _normalize_invitation_codes(tables.applications)
    accounts = _get_accounts_by_code(tables.users).where("invitation_code != ''")
    referrers_by_code = accounts.groupBy("invitation_code").agg(
        F.count_distinct("driver_id").alias("referrers"),
        F.min("driver_id").alias("godfather_id"),
    )
    applicants = codes.join(
        tables.drivers, F.expr("sk_applicantdetail = fk_applicant_id")
    )
    own_emails = accounts.selectExpr(
        "id_user AS id_driver", "invitation_code"
    ).distinct()
    self_referred = lookup_join(
        applicants, own_emails, ["id_driver", "invitation_code"], "left_semi"
    )
    outcome_rules = {
        "no_code": "coalesce(invitation_code, '') = ''",
        "unknown": "referrers IS NULL",
        "self_referral": "is_own_email",
        "not_a_driver": "referrers = 0",
        "ambiguous": "referrers > 1",
    }
    flagged = flag_members(codes, self_referred, "sk_applicantdetail", "is_own_email")
    return lookup_join(flagged, referrers_by_code, "invitation_code", "left").select(
        "sk_applicantdetail",
        "invitation_code",
        first_matching_label(outcome_rules, otherwise="matched").alias("outcome"),
        F.zeroifnull("referrers").alias("referrers"),
        F.when(~F.col("is_own_email"), F.col("godfather_id")).alias("godfather_id"),
    )


def find_mistyped_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find unmatched invitation codes that look like an email and are a single edit away from a driver's email."""
    tables = Tables(spark, source, "applications", "users")
    emails = (
        _get_accounts_by_code(tables.users)
        .groupBy("invitation_code")
        .agg(F.min("driver_id").alias("godfather_id"))
    )
    unmatched_codes = (
        _normalize_invitation_codes(tables.applications)
        .where(F.col("invitation_code").contains("@"))
        .groupBy("invitation_code")
        .agg(F.count("*").alias("application_count"))
        .join(emails, "invitation_code", "left_anti")
    )
    driver_emails = emails.where("godfather_id IS NOT NULL").withColumnRenamed(
        "invitation_code", "suggested_email"
    )
    return join_on_single_edit(
        unmatched_codes, "invitation_code", driver_emails, "suggested_email"
    ).select("invitation_code", "suggested_email", "godfather_id", "application_count")


def audit_enrollment_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Find participants whose terms snapshot differs from the regional terms in effect at their first trip.

    Enrollment uses the latest terms at run time, which may be days after the trip.
    """
    tables = Tables(spark, source, "participants", "region_config")
    timezones = tables.participants.selectExpr(
        "first_do_region_id AS region_id", "timezone"
    ).distinct()
    periods = terms_validity_periods(tables.region_config, timezones).withColumnRenamed(
        "timezone", "period_zone"
    )
    join_condition = F.expr(
        """first_do_region_id = region_id AND timezone = period_zone
           AND valid_from <= first_do_local_dttm AND (valid_until IS NULL OR first_do_local_dttm < valid_until)"""
    )
    finding_rules = {
        "no_terms": "created_at IS NULL",
        "different": " OR ".join(
            f"{term} IS DISTINCT FROM {TERM_SNAPSHOT_COLUMNS[term]}"
            for term in AUDITED_TERM_COLUMNS
        ),
    }
    return (
        tables.participants.join(periods, join_condition, "left")
        .select(
            "applicant_id",
            "godfather_id",
            "first_do_region_id",
            "first_do_local_dttm",
            first_matching_label(finding_rules).alias("finding"),
            F.col("created_at").alias("terms_created_at"),
            *AUDITED_TERM_COLUMNS,
        )
        .where("finding IS NOT NULL")
    )


def _normalize_invitation_codes(applications: DataFrame) -> DataFrame:
    return applications.select(
        "sk_applicantdetail",
        normalize_email("ds_driver_invitation_code").alias("invitation_code"),
    )


def _get_accounts_by_code(users: DataFrame) -> DataFrame:
    """Return users with their normalized email as the invitation code; ``driver_id`` is null if they cannot refer."""
    driver_id = F.when(rules.is_driver(), F.col("id_user")).alias("driver_id")
    return users.select(
        "id_user", normalize_email("ds_email").alias("invitation_code"), driver_id
    )
