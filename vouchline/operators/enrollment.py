"""Match new drivers to the drivers who referred them.

A driver is a candidate if the invitation code on their sign-up form is another driver's email and the region of
their first completed trip has terms. Duplicate warehouse rows and shared emails cause join fan-out.

``candidates`` enumerates every combination. The job needs only each applicant's top-ranked one and a count of the
rest, so ``referrals`` deduplicates each table before joining it and tracks the multiplicity as a count. This way
heavy skew, such as one code on a third of the forms and one email on a third of the accounts, adds no cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import min_by_sort_key
from vouchline.functions.clock import timestamp_literal
from vouchline.functions.text import full_name, normalize_email
from vouchline.operators.relational import (
    first_per_key,
    build_range_predicate,
    lookup_join,
    top_per_key,
    union_all,
)
from vouchline.operators.terms import TERM_SNAPSHOT_COLUMNS, get_latest_terms
from vouchline.settings import Run
from vouchline.sources.schemas import LONG, PARTICIPANTS_SCHEMA, STRING, schema
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Tables

INPUTS = (
    "first_trips",
    "trips",
    "agencies",
    "regions",
    "drivers",
    "users",
    "applications",
    "region_config",
    "participants",
)

INVITATIONS_SCHEMA = schema(
    fk_driver_id=LONG,
    applicant_id=STRING,
    applicant_email=STRING,
    applicant_fullname=STRING,
    applicant_code=STRING,
    godfather_id=STRING,
    godfather_fullname=STRING,
)

# Sort order for finding an applicant's earliest participants row.
ENROLLMENT_ORDER = list(dict.fromkeys(["created_at_utc", *PARTICIPANTS_SCHEMA.names]))
# Sort order for choosing which of an applicant's candidates to enroll.
PRECEDENCE = list(
    dict.fromkeys(["first_do_local_dttm", "godfather_id", *PARTICIPANTS_SCHEMA.names])
)
# Subsets of that order that break ties between users sharing an email, and between loads of a trip in one region.
REFERRER_PRECEDENCE = ("godfather_id", "godfather_fullname")
LOAD_PRECEDENCE = ("first_do_journey_id", "timezone", "first_do_agency_id")


def enrolled_ids(participants: DataFrame) -> DataFrame:
    """Return the distinct ids of all applicants ever enrolled, in any state."""
    return participants.select("applicant_id").distinct()


def exclude_enrolled(df: DataFrame, participants: DataFrame) -> DataFrame:
    """Drop previously enrolled applicants, regardless of when their referral ended."""
    return lookup_join(df, enrolled_ids(participants), "applicant_id", "left_anti")


def already_enrolled(df: DataFrame, participants: DataFrame) -> DataFrame:
    return lookup_join(df, enrolled_ids(participants), "applicant_id", "left_semi")


def eligible_referrers(users: DataFrame) -> DataFrame:
    """Return the users eligible to refer, keyed by invitation code (their normalized email)."""
    return users.where(rules.is_driver()).select(
        normalize_email("ds_email").alias("applicant_code"),
        F.col("id_user").alias("godfather_id"),
        full_name().alias("godfather_fullname"),
    )


def first_trip_details(tables: Tables, dated: Column) -> DataFrame:
    """Return first trips whose ``trips`` row matches ``dated``, with location, applicant and invitation code."""
    return _sign_ups(tables, _trip_loads(tables, dated)).join(
        _applicant_emails(tables.users), "applicant_id"
    )


def match_referrers(trip_details: DataFrame, users: DataFrame) -> DataFrame:
    """Join first trips to every driver matching the invitation code, excluding self-referrals."""
    return trip_details.where(rules.not_self_referral()).join(
        eligible_referrers(users), "applicant_code"
    )


def candidates(tables: Tables, run: Run) -> DataFrame:
    """Return a participants row for every combination of recent first trip, referrer and latest terms."""
    matches = match_referrers(
        first_trip_details(tables, rules.in_lookback(run)), tables.users
    )
    return participant_rows(
        matches.join(_offered_terms(tables, run), "first_do_region_id"), run
    )


def first_trips_by_region(
    tables: Tables, run: Run, dated: Column, load_order: Sequence[str] = LOAD_PRECEDENCE
) -> DataFrame:
    """Join each ``first_trips`` row to its applicant and, per region, the first load of its trip matching ``dated``.

    ``is_recent`` separates loads inside and outside the lookback window; ``loads`` is the count before deduplication.
    """
    return _sign_ups(tables, _first_loads(tables, run, dated, load_order))


def referrals(
    tables: Tables, run: Run, dated: Column, load_order: Sequence[str] = LOAD_PRECEDENCE
) -> DataFrame:
    """Inner join ``first_trips_by_region`` to the top-ranked referrer and terms.

    ``combinations`` counts the combinations of loads, referrers and tied terms that each row represents. Self-referrals
    must still be excluded downstream, by ``with_applicant_email`` or ``count_candidates``.
    """
    referrers = _deduplicate_referrers(tables.users)
    terms = _deduplicate_terms(tables, run)
    trips_with_terms = lookup_join(
        first_trips_by_region(tables, run, dated, load_order),
        terms,
        "first_do_region_id",
    )
    return (
        lookup_join(trips_with_terms, referrers, "applicant_code")
        .withColumn("combinations", F.expr("loads * holders * ties"))
        .drop("loads", "holders", "ties")
    )


def prefilter_referral_inputs(first_trips: DataFrame, tables: Tables) -> Tables:
    """Prefilter ``referrals`` inputs for a small set of first trips: trips by key range, users by invitation code."""
    drivers = tables.drivers.join(
        first_trips.selectExpr("fk_driver_id AS sk_driver"), "sk_driver", "left_semi"
    )
    codes = tables.applications.join(
        drivers, F.expr("sk_applicantdetail = fk_applicant_id"), "left_semi"
    )
    codes = materialize(
        codes.select(
            normalize_email("ds_driver_invitation_code").alias("code")
        ).distinct()
    )
    return tables.replacing(
        first_trips=first_trips,
        trips=tables.trips.where(build_range_predicate(first_trips, "sk_journey")),
        users=tables.users.join(
            codes, normalize_email("ds_email") == F.col("code"), "left_semi"
        ),
    )


def open_invitations(tables: Tables, participants: DataFrame) -> DataFrame:
    """Return the registrations of never-enrolled drivers whose code matches a referrer, with the top-ranked referrer.

    The result follows ``INVITATIONS_SCHEMA``: the candidate fields that do not depend on the first trip.
    """
    sign_ups = tables.drivers.join(
        tables.applications, F.expr("fk_applicant_id = sk_applicantdetail")
    )
    applicants = exclude_enrolled(
        sign_ups.select(
            F.col("sk_driver").alias("fk_driver_id"), *_applicant_columns()
        ),
        participants,
    )
    invited = with_applicant_email(
        lookup_join(applicants, _deduplicate_referrers(tables.users), "applicant_code"),
        tables.users,
    )
    return first_per_key(invited, "fk_driver_id", ["applicant_email"]).select(
        INVITATIONS_SCHEMA.names
    )


def invited_participants(
    first_trips: DataFrame, invitations: DataFrame, tables: Tables, run: Run
) -> DataFrame:
    """Build ``new_participants`` rows by joining first trips of any date to ``open_invitations``."""
    invited = materialize(lookup_join(first_trips, invitations, "fk_driver_id"))
    pruned_tables = tables.replacing(first_trips=invited).filtered(
        trips=build_range_predicate(invited, "sk_journey")
    )
    invited_trips = lookup_join(
        invited,
        _first_loads(pruned_tables, run, F.lit(True), LOAD_PRECEDENCE),
        "sk_journey",
    )
    matches = lookup_join(
        invited_trips, _deduplicate_terms(tables, run), "first_do_region_id"
    )
    candidate_rows = participant_rows(
        matches.withColumnRenamed("tm_start_local_at", "first_do_local_dttm"), run
    )
    return first_per_key(candidate_rows, "applicant_id", PRECEDENCE)


def get_applicant_accounts(referred: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``users`` to the applicants in ``referred``, the only rows that downstream steps need."""
    return lookup_join(
        users,
        referred.selectExpr("applicant_id AS id_user").distinct(),
        "id_user",
        "left_semi",
    )


def get_existing_enrollments(referred: DataFrame, participants: DataFrame) -> DataFrame:
    """Return the ``enrolled_ids`` of the applicants in ``referred``, the only ids that downstream steps need."""
    applicants = referred.select("applicant_id").distinct()
    return enrolled_ids(
        lookup_join(
            participants.select("applicant_id"), applicants, "applicant_id", "left_semi"
        )
    )


def with_applicant_email(referred: DataFrame, users: DataFrame) -> DataFrame:
    """Add the applicant's email and drop self-referrals.

    The smallest email other than the code takes precedence, so only each account's two smallest need to be joined.
    """
    top_emails = top_per_key(
        _applicant_emails(users).distinct(), "applicant_id", ["applicant_email"], 2
    ).drop("place")
    return lookup_join(referred, top_emails, "applicant_id").where(
        rules.not_self_referral()
    )


def new_participants(
    referred: DataFrame, users: DataFrame, participants: DataFrame, run: Run
) -> DataFrame:
    """Return one participants row for each applicant in ``referred`` who was never enrolled."""
    candidate_rows = participant_rows(
        with_applicant_email(exclude_enrolled(referred, participants), users), run
    )
    return first_per_key(candidate_rows, "applicant_id", PRECEDENCE)


def count_candidates(referred: DataFrame, users: DataFrame) -> DataFrame:
    """Add a ``candidates`` column: the number of rows ``candidates()`` would return for each row of ``referred``."""
    email_counts = (
        _applicant_emails(users)
        .dropna()
        .groupBy("applicant_id", F.col("applicant_email").alias("applicant_code"))
        .count()
    )
    user_counts = email_counts.groupBy("applicant_id").agg(
        F.sum("count").alias("user_rows")
    )
    self_referral_counts = email_counts.withColumnRenamed("count", "self_rows")
    with_counts = lookup_join(
        lookup_join(referred, user_counts, "applicant_id"),
        self_referral_counts,
        ["applicant_id", "applicant_code"],
        "left",
    )
    return with_counts.selectExpr(
        *referred.columns,
        "combinations * (user_rows - coalesce(self_rows, 0)) AS candidates"
    )


def region_counts(
    tables: Tables,
    run: Run,
    referred: DataFrame,
    prior_participants: DataFrame,
    enrolled: DataFrame,
) -> DataFrame:
    """Count newly ``enrolled`` applicants and candidates skipped as already enrolled, for each region with terms."""
    skipped = count_candidates(
        already_enrolled(referred, prior_participants), tables.users
    ).drop("applicant_id")
    return (
        union_all(
            _offered_terms(tables, run).select("first_do_region_id"), enrolled, skipped
        )
        .groupBy(F.col("first_do_region_id").alias("region_id"))
        .agg(
            F.count("applicant_id").alias("new_applicants"),
            F.zeroifnull(F.sum("candidates")).alias("duplicates"),
        )
    )


def total_counts(per_region: DataFrame, prior_participants: DataFrame) -> DataFrame:
    """Return one row with the number of applicants active before the run and the totals of ``region_counts``."""
    active = prior_participants.where(rules.is_active()).agg(
        F.count_distinct("applicant_id").alias("active_before")
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("active_before", "new_applicants", "duplicates")
    ]
    return union_all(active, per_region).agg(*totals)


def participant_rows(matches: DataFrame, run: Run) -> DataFrame:
    """Initialize participants rows with a deadline, initial state, zeroed counters and audit timestamps."""
    as_of = timestamp_literal(run.as_of)
    initial_values = {
        "dateline_dttm": rules.deadline(F.col("conditions_week_num"), run),
        "state": F.lit(rules.ON_TIME),
        "do_num": F.lit(0),
        "do_strange_num": F.lit(0),
        "bonus_request_id": F.lit(None).cast("string"),
        "created_at_utc": as_of,
        "updated_at_utc": as_of,
        "updated_at_local": F.lit(None).cast("timestamp_ntz"),
    }
    return matches.withColumns(initial_values).select(PARTICIPANTS_SCHEMA.names)


def _min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_column: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *min_by_sort_key(*order_by), F.count("*").alias(count_column)
    )


def _deduplicate_referrers(users: DataFrame) -> DataFrame:
    return _min_per_key(
        eligible_referrers(users), ["applicant_code"], REFERRER_PRECEDENCE, "holders"
    )


def _deduplicate_terms(tables: Tables, run: Run) -> DataFrame:
    return _min_per_key(
        _offered_terms(tables, run),
        ["first_do_region_id"],
        list(TERM_SNAPSHOT_COLUMNS.values()),
        "ties",
    )


def _first_loads(
    tables: Tables, run: Run, dated: Column, load_order: Sequence[str]
) -> DataFrame:
    first_trip_keys = tables.first_trips.select("sk_journey").distinct()
    loads = lookup_join(
        _trip_loads(tables, dated), first_trip_keys, "sk_journey", "left_semi"
    )
    loads = loads.withColumn("is_recent", rules.in_lookback(run))
    return _min_per_key(
        loads, ["sk_journey", "first_do_region_id", "is_recent"], load_order, "loads"
    )


def _trip_loads(tables: Tables, dated: Column) -> DataFrame:
    return (
        tables.trips.where(dated)
        .join(tables.agencies, F.expr("fk_agency_id = sk_agency"))
        .join(tables.regions, F.expr("fk_region_id = sk_region"))
        .selectExpr(
            "sk_journey",
            "id_journey AS first_do_journey_id",
            "id_region AS first_do_region_id",
            "ds_time_zone AS timezone",
            "id_agency AS first_do_agency_id",
            "dt_start_local_at",
            "tm_loaded_utc_at",
        )
    )


def _sign_ups(tables: Tables, loads: DataFrame) -> DataFrame:
    return (
        tables.first_trips.join(loads, "sk_journey")
        .join(tables.drivers, F.expr("fk_driver_id = sk_driver"))
        .join(tables.applications, F.expr("fk_applicant_id = sk_applicantdetail"))
        .select(
            *loads.columns,
            F.col("tm_start_local_at").alias("first_do_local_dttm"),
            *_applicant_columns()
        )
    )


def _applicant_columns() -> list[Column]:
    return [
        F.col("id_driver").alias("applicant_id"),
        full_name().alias("applicant_fullname"),
        normalize_email("ds_driver_invitation_code").alias("applicant_code"),
    ]


def _applicant_emails(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id_user").alias("applicant_id"),
        normalize_email("ds_email").alias("applicant_email"),
    )


def _offered_terms(tables: Tables, run: Run) -> DataFrame:
    latest_terms = get_latest_terms(tables.region_config, run.version).drop(
        "created_at"
    )
    return latest_terms.withColumnsRenamed(
        {"region_id": "first_do_region_id", **TERM_SNAPSHOT_COLUMNS}
    )
