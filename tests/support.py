"""Row builders and comparison helpers. All people, emails and places in the tests are fictional."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from vouchline.settings import DEFAULT_AS_OF, Run, Version
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import INPUT_SCHEMAS

AS_OF = DEFAULT_AS_OF
V1 = Run(version=Version.V1)
V2 = Run(version=Version.V2)
SECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1}) for unit in ("seconds", "minutes", "hours", "days")
)

GREENWICH, LIMA, TOKYO, NOWHERE = 1, 2, 3, 4
CANCELLED, DROP_OFF, OLD_DROP_OFF = 1, 4, 9
DIMENSIONS = {
    "regions": [
        {"sk_region": GREENWICH, "id_region": "greenwich", "ds_time_zone": "UTC"},
        {"sk_region": LIMA, "id_region": "lima", "ds_time_zone": "America/Lima"},
        {"sk_region": TOKYO, "id_region": "tokyo", "ds_time_zone": "Asia/Tokyo"},
        {"sk_region": NOWHERE, "id_region": "nowhere", "ds_time_zone": "Not/AZone"},
    ],
    "agencies": [{"sk_agency": 1, "id_agency": "agency"}],
    "end_states": [
        {"sk_end_state": CANCELLED, "ds_end_state": "rider cancel"},
        {"sk_end_state": DROP_OFF, "ds_end_state": "drop off"},
        {"sk_end_state": OLD_DROP_OFF, "ds_end_state": "drop off"},
    ],
}


def at(text: str) -> datetime:
    """Parse a string such as ``03-20 22:15`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def trip(key: int, driver_key: int | None, start: datetime, **other) -> dict:
    return {
        "sk_journey": key,
        "id_journey": f"trip{key}",
        "fk_driver_id": driver_key,
        "fk_agency_id": 1,
        "fk_region_id": GREENWICH,
        "fk_end_state_id": DROP_OFF,
        "dt_start_local_at": start.date(),
        "tm_start_utc_at": start,
        "tm_loaded_utc_at": start + HOUR,
        **other,
    }


def make_price_row(
    key: int, pricing_source: str | None = "meter", loaded: datetime = AS_OF
) -> dict:
    return {
        "fk_journey_id": key,
        "ds_pricing_source": pricing_source,
        "tm_loaded_utc_at": loaded,
    }


def driver(key: int, name: str, **other) -> dict:
    return {
        "sk_driver": key,
        "id_driver": name,
        "ds_name": name,
        "ds_surname": "Doe",
        "fk_applicant_id": key,
        **other,
    }


def user(name: str, **other) -> dict:
    return {
        "id_user": name,
        "ds_email": f"{name}@example.com",
        "ds_name": name,
        "ds_surname": "Doe",
        "fk_company_id": 1,
        **other,
    }


def make_application_row(key: int, invitation_code: str | None) -> dict:
    return {"sk_applicantdetail": key, "ds_driver_invitation_code": invitation_code}


def terms(region: str = "greenwich", **other) -> dict:
    return {
        "region_id": region,
        "required_do_num": 2,
        "week_num_limit": 2,
        "amount_granted_godfather": 50,
        "amount_granted_applicant": 20,
        "currency": "EUR",
        "currency_factor": 100,
        "tax_code": "T1",
        "created_at": at("01-01"),
        **other,
    }


def participant(name: str, referrer: str = "gil", **other) -> dict:
    return {
        "applicant_id": name,
        "applicant_email": f"{name}@example.com",
        "applicant_fullname": f"{name} Doe",
        "first_do_local_dttm": at("03-26 12:00"),
        "dateline_dttm": at("04-10 12:00"),
        "first_do_region_id": "greenwich",
        "timezone": "UTC",
        "applicant_code": f"{referrer}@example.com",
        "godfather_id": referrer,
        "godfather_fullname": f"{referrer} Doe",
        "do_num": 0,
        "do_strange_num": 0,
        "state": "on_time",
        "conditions_week_num": 2,
        "conditions_required_do": 2,
        "conditions_amount_granted_godfather": 50,
        "conditions_amount_granted_applicant": 20,
        "created_at_utc": at("03-27 06:00"),
        "updated_at_utc": at("03-27 06:00"),
        "updated_at_local": at("03-27 06:00"),
        "currency": "EUR",
        "currency_factor": 100,
        "tax_code": "T1",
        **other,
    }


def make_payment_row(key: int, bonus_id: str, amount: int | None = 50, **other) -> dict:
    referrer, applicant, role = bonus_id.split("_")
    return {
        "id": key,
        "referral_bonus_id": bonus_id,
        "region_id": "greenwich",
        "timezone": "UTC",
        "driver_id": applicant if role == "referred" else referrer,
        "amount": amount,
        "currency": "EUR",
        "currency_factor": 100,
        "tax_code": "T1",
        "amount_dated_at": at("03-31").date(),
        "category": "referral",
        "created_at_utc": at("04-01 06:00"),
        **other,
    }


def make_new_driver_tables(
    *drivers: tuple[str, str | None, datetime]
) -> dict[str, list[dict]]:
    """Build input rows for drivers given as (name, invitation code, first trip time) and the default referrer, Gil."""
    keyed_drivers = [(key, *fields) for key, fields in enumerate(drivers, 1)]
    return {
        "drivers": [driver(key, name) for key, name, _, _ in keyed_drivers],
        "users": [user("gil"), *(user(name) for _, name, _, _ in keyed_drivers)],
        "applications": [
            make_application_row(key, code) for key, _, code, _ in keyed_drivers
        ],
        "trips": [trip(key, key, start) for key, _, _, start in keyed_drivers],
        "first_trips": [
            {"sk_journey": key, "fk_driver_id": key, "tm_start_local_at": start}
            for key, _, _, start in keyed_drivers
        ],
        "region_config": [terms()],
    }


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    columns = INPUT_SCHEMAS[table].names
    assert all(row.keys() <= set(columns) for row in rows)
    return create_local_df(
        spark,
        ([row.get(column) for column in columns] for row in rows),
        INPUT_SCHEMAS[table],
    )


def make_input_dfs(
    spark: SparkSession, **table_rows: list[dict]
) -> dict[str, DataFrame]:
    """Build a DataFrame for every input table. Omitted tables default to the standard dimensions or are empty."""
    return {
        table: make_input_df(spark, table, {**DIMENSIONS, **table_rows}.get(table, []))
        for table in INPUT_SCHEMAS
    }


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **table_rows: list[dict]) -> Path:
    """Write every input table to ``folder`` as Parquet, with the same defaults as ``make_input_dfs``."""
    for table in INPUT_SCHEMAS:
        write_rows(
            folder / f"{table}.parquet",
            table,
            {**DIMENSIONS, **table_rows}.get(table, []),
        )
    return folder


def query_duckdb(folder: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, folder: Path, query: str) -> int:
    """Assert that ``df`` matches the DuckDB query result and return the number of rows compared."""
    columns, expected = query_duckdb(folder, query)
    actual = collect_rows(df)
    assert df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, sort_rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    return len(actual)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
