"""Prefilter the warehouse tables to the rows needed for a range of program days.

Enrollment only needs a few days of new drivers and the refresh only needs active participants, but each scans full
tables to find them. Days processed in the same batch can share a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.text import normalize_email
from vouchline.operators.dimensions import bitmap_prefilter
from vouchline.operators.relational import flag_members, lookup_join, union_all
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Tables


def prefilter_inputs(
    tables: Tables, participants: DataFrame, date_filter: Column
) -> Tables:
    """Return the inputs needed to refresh ``participants`` and to enroll and refresh new drivers.

    New drivers are those whose first trip matches ``date_filter``. Rows are only filtered, never modified or
    deduplicated, so the jobs count duplicates exactly as they would on the full tables.
    """
    first_trip_loads = _filter_by_keys(
        tables.trips.where(date_filter), tables.first_trips.select("sk_journey")
    )
    first_trips = _filter_by_keys(
        tables.first_trips, first_trip_loads.select("sk_journey")
    )
    new_drivers = _filter_by_keys(
        tables.drivers, first_trips.selectExpr("fk_driver_id AS sk_driver")
    )
    applications = _filter_by_keys(
        tables.applications,
        new_drivers.selectExpr("fk_applicant_id AS sk_applicantdetail"),
    )
    active_ids = participants.where(rules.is_active()).selectExpr(
        "applicant_id AS id_driver"
    )
    drivers = _filter_by_keys(
        tables.drivers, union_all(active_ids, new_drivers.select("id_driver"))
    )
    return tables.replacing(
        first_trips=first_trips,
        applications=applications,
        drivers=drivers,
        users=_prefilter_accounts(tables.users, new_drivers, applications),
        trips=_prefilter_trips(tables.trips, drivers, first_trip_loads),
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return materialize(lookup_join(df, keys.distinct(), keys.columns, "left_semi"))


def _prefilter_accounts(
    users: DataFrame, new_drivers: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return the new drivers' own accounts and the accounts referenced by their invitation codes."""
    codes = applications.select(
        normalize_email("ds_driver_invitation_code").alias("code")
    )
    flagged = flag_members(
        users, new_drivers.selectExpr("id_driver AS id_user"), "id_user", "is_own"
    )
    flagged = flag_members(
        flagged.withColumn("code", normalize_email("ds_email")),
        codes,
        "code",
        "is_named",
    )
    return materialize(flagged.where("is_own OR is_named").select(users.columns))


def _prefilter_trips(
    trips: DataFrame, drivers: DataFrame, first_trip_loads: DataFrame
) -> DataFrame:
    """Return a superset of the drivers' trips and ``first_trip_loads``, whose driver key may differ or be null."""
    keys = union_all(
        drivers.selectExpr("sk_driver AS fk_driver_id"),
        first_trip_loads.select("fk_driver_id"),
    )
    driver_trips = bitmap_prefilter(trips, keys, "fk_driver_id")
    return materialize(
        union_all(driver_trips, first_trip_loads.where(F.isnull("fk_driver_id")))
    )
