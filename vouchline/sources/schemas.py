"""Declared schemas of the input tables. Timestamps are UTC unless their name says local; money is in minor units."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from an input or has a different data type."""


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def enforce_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Validate ``df`` and select the expected columns by name. Extra columns are dropped and types are never cast."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: " + "; ".join(mismatches))
    return (
        df if df.columns == expected_schema.names else df.select(expected_schema.names)
    )


TRIPS_SCHEMA = schema(
    sk_journey=LONG,
    id_journey=STRING,
    fk_driver_id=LONG,
    fk_agency_id=LONG,
    fk_region_id=LONG,
    fk_end_state_id=LONG,
    dt_start_local_at=DATE,
    tm_start_utc_at=TIMESTAMP_NTZ,
    alerts=STRING,
    tm_loaded_utc_at=TIMESTAMP_NTZ,
)
TRIP_TOTALS_SCHEMA = schema(
    fk_journey_id=LONG, ds_pricing_source=STRING, tm_loaded_utc_at=TIMESTAMP_NTZ
)
FIRST_TRIPS_SCHEMA = schema(
    sk_journey=LONG, fk_driver_id=LONG, tm_start_local_at=TIMESTAMP_NTZ
)
DRIVERS_SCHEMA = schema(
    sk_driver=LONG,
    id_driver=STRING,
    ds_name=STRING,
    ds_surname=STRING,
    fk_applicant_id=LONG,
)
USERS_SCHEMA = schema(
    id_user=STRING,
    ds_email=STRING,
    ds_name=STRING,
    ds_surname=STRING,
    fk_company_id=LONG,
)
APPLICATIONS_SCHEMA = schema(sk_applicantdetail=LONG, ds_driver_invitation_code=STRING)
REGIONS_SCHEMA = schema(sk_region=LONG, id_region=STRING, ds_time_zone=STRING)
AGENCIES_SCHEMA = schema(sk_agency=LONG, id_agency=STRING)
END_STATES_SCHEMA = schema(sk_end_state=LONG, ds_end_state=STRING)

REGION_CONFIG_SCHEMA = schema(
    region_id=STRING,
    required_do_num=INT,
    week_num_limit=INT,
    amount_granted_godfather=INT,
    amount_granted_applicant=INT,
    currency=STRING,
    currency_factor=INT,
    tax_code=STRING,
    created_at=TIMESTAMP_NTZ,
)
PARTICIPANTS_SCHEMA = schema(
    applicant_id=STRING,
    applicant_email=STRING,
    applicant_fullname=STRING,
    first_do_journey_id=STRING,
    first_do_local_dttm=TIMESTAMP_NTZ,
    dateline_dttm=TIMESTAMP_NTZ,
    first_do_region_id=STRING,
    timezone=STRING,
    first_do_agency_id=STRING,
    applicant_code=STRING,
    godfather_id=STRING,
    do_num=INT,
    state=STRING,
    conditions_week_num=INT,
    conditions_required_do=INT,
    conditions_amount_granted_godfather=INT,
    conditions_amount_granted_applicant=INT,
    bonus_request_id=STRING,
    created_at_utc=TIMESTAMP_NTZ,
    updated_at_utc=TIMESTAMP_NTZ,
    updated_at_local=TIMESTAMP_NTZ,
    do_strange_num=INT,
    currency=STRING,
    currency_factor=INT,
    tax_code=STRING,
    godfather_fullname=STRING,
)
BONUS_REQUESTS_SCHEMA = schema(
    id=LONG,
    referral_bonus_id=STRING,
    region_id=STRING,
    timezone=STRING,
    driver_id=STRING,
    amount=INT,
    currency=STRING,
    currency_factor=INT,
    tax_code=STRING,
    amount_dated_at=DATE,
    notes=STRING,
    explanation=STRING,
    category=STRING,
    created_at_utc=TIMESTAMP_NTZ,
)

INPUT_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trip_totals": TRIP_TOTALS_SCHEMA,
    "first_trips": FIRST_TRIPS_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "users": USERS_SCHEMA,
    "applications": APPLICATIONS_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "agencies": AGENCIES_SCHEMA,
    "end_states": END_STATES_SCHEMA,
    "region_config": REGION_CONFIG_SCHEMA,
    "participants": PARTICIPANTS_SCHEMA,
    "bonus_requests": BONUS_REQUESTS_SCHEMA,
}
