"""Build the referral progress profiles that the messaging service shows to drivers.

A profile is ten parallel lists with one entry per active referral. A cleared referral leaves a blank placeholder.
"""

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import all_matching_labels, sort_key
from vouchline.functions.clock import (
    day_first_date,
    day_first_time,
    to_date,
    year_first_time,
)
from vouchline.functions.text import wrap_in_quotes
from vouchline.operators.relational import lookup_join, union_all
from vouchline.operators.sequences import number_rows
from vouchline.settings import Version
from vouchline.sources.schemas import PARTICIPANTS_SCHEMA, STRING, schema


class Role(StrEnum):
    REFERRER = "referrer"
    APPLICANT = "applicant"


OWNER_ID_COLUMNS = {Role.REFERRER: "godfather_id", Role.APPLICANT: "applicant_id"}

# Maps each profile field to its source column in participants. Each role sees the other's name and email.
REFERRER_SOURCES = {
    "name": "applicant_fullname",
    "email": "applicant_email",
    "dateline": "dateline_dttm",
    "required_do": "conditions_required_do",
    "state": "state",
    "actual_do": "do_num",
    "updated_at_local": "updated_at_local",
    "conditions_week_num": "conditions_week_num",
    "conditions_godfather_amount": "conditions_amount_granted_godfather",
    "conditions_applicant_amount": "conditions_amount_granted_applicant",
}
SOURCES = {
    Role.REFERRER: REFERRER_SOURCES,
    Role.APPLICANT: {
        **REFERRER_SOURCES,
        "name": "godfather_fullname",
        "email": "applicant_code",
    },
}
FIELDS = list(REFERRER_SOURCES)
PROFILES_SCHEMA = schema(external_id=STRING, **dict.fromkeys(FIELDS, STRING))

TIME_FORMATS = {
    Version.V1: {"dateline": day_first_date, "updated_at_local": day_first_time},
    Version.V2: {"dateline": year_first_time, "updated_at_local": year_first_time},
}
SEPARATOR = ", "
ENTRY_ORDER = list(
    dict.fromkeys(
        [
            "created_at_utc",
            "applicant_email",
            "applicant_id",
            *PARTICIPANTS_SCHEMA.names,
        ]
    )
)


def format_field(entry: Column, field: str, role: Role, version: Version) -> Column:
    """Format one profile field of a participant struct as a string."""
    value = entry[SOURCES[role][field]]
    formatter = TIME_FORMATS[version].get(field)
    placeholder = "''" if formatter and version == Version.V2 else ""
    text = wrap_in_quotes(formatter(value)) if formatter else value.cast("string")
    return F.when(entry["state"] == rules.CLEAR, placeholder).otherwise(text)


def profiles(participants: DataFrame, role: Role, version: Version) -> DataFrame:
    """Return one row per referrer or applicant, listing all their active referrals in enrollment order.

    A referrer's entries are sorted and concatenated per day in parallel, so the final step only concatenates the daily
    results. Each profile is still a single row, and the job fails if it is too large for Spark; ``profile_pages`` has
    no such limit.
    """
    entries = _entries(participants, role)
    if role == Role.APPLICANT:
        return _concat_entries(entries, role, version)
    daily = _concat_entries(
        entries.withColumn("day", _entry_date()), role, version, "day"
    )
    ordered = daily.groupBy("external_id").agg(
        F.sort_array(F.collect_list(F.struct("day", *FIELDS))).alias("days")
    )
    return ordered.select(
        "external_id",
        *(_concat_non_null(f"days.{field}").alias(field) for field in FIELDS),
    )


def profile_pages(
    participants: DataFrame, role: Role, version: Version, page_size: int
) -> DataFrame:
    """Split profiles into numbered pages of at most ``page_size`` entries to bound row and group size."""
    numbered = number_rows(
        _entries(participants, role),
        "external_id",
        ["entry"],
        _entry_date(),
        "entry_no",
    )
    paged = numbered.withColumn("page_no", F.ceil(F.col("entry_no") / page_size))
    return _concat_entries(paged, role, version, "page_no")


def incomplete_profiles(
    participants: DataFrame, role: Role, version: Version
) -> DataFrame:
    """Return the ``profiles`` with a null field, using null counts to avoid building the others."""
    owners = (
        find_profile_defects(participants, role)
        .where("defect = 'rejected'")
        .selectExpr(f"external_id AS {OWNER_ID_COLUMNS[role]}")
    )
    return profiles(
        lookup_join(participants, owners, OWNER_ID_COLUMNS[role], "left_semi"),
        role,
        version,
    )


def union_both_roles(build: Callable[[Role], DataFrame]) -> DataFrame:
    """Union the results of ``build`` for referrers and applicants, labeled by ``profile_role``."""
    return union_all(
        *(
            build(role).select(F.lit(role.value).alias("profile_role"), "*")
            for role in Role
        )
    )


def is_incomplete() -> Column:
    """Return a predicate matching profiles that have a null field and cannot be sent."""
    return F.expr(" OR ".join(f"{field} IS NULL" for field in FIELDS))


def find_profile_defects(participants: DataFrame, role: Role) -> DataFrame:
    """Find profiles with nulls: ``rejected`` if an entire list is null, ``misaligned`` if only some entries are."""
    is_visible = F.col("state") != rules.CLEAR
    null_counts = [
        F.count_if(is_visible & F.isnull(source)).alias(field)
        for field, source in SOURCES[role].items()
    ]
    max_nulls = F.greatest(*FIELDS)
    return (
        participants.where(rules.is_active())
        .groupBy(F.col(OWNER_ID_COLUMNS[role]).alias("external_id"))
        .agg(F.count("*").alias("entries"), *null_counts)
        .where(max_nulls > 0)
        .select(
            "external_id",
            "entries",
            F.when(max_nulls == F.col("entries"), "rejected")
            .otherwise("misaligned")
            .alias("defect"),
            F.array_join(
                all_matching_labels({field: f"{field} > 0" for field in FIELDS}), ","
            ).alias("missing_fields"),
        )
    )


def _entries(participants: DataFrame, role: Role) -> DataFrame:
    """Pack each active row into a struct that serves as both sort key and payload.

    Columns after the last displayed one are omitted because they cannot affect the output.
    """
    last_index = max(map(ENTRY_ORDER.index, SOURCES[role].values()))
    entry = sort_key(
        *(
            name
            for name in ENTRY_ORDER[: last_index + 1]
            if name != OWNER_ID_COLUMNS[role]
        )
    )
    return participants.where(rules.is_active()).select(
        F.col(OWNER_ID_COLUMNS[role]).alias("external_id"), entry.alias("entry")
    )


def _entry_date() -> Column:
    return to_date("entry.created_at_utc")


def _concat_entries(
    entries: DataFrame, role: Role, version: Version, *group_cols: str
) -> DataFrame:
    """Sort each group's entries by their raw values, then format and concatenate each field."""

    def format_entries(field: str) -> Column:
        return F.transform(
            "entries", lambda entry: format_field(entry, field, role, version)
        ).alias(field)

    return (
        entries.groupBy("external_id", *group_cols)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("external_id", *group_cols, *map(format_entries, FIELDS))
        .select(
            "external_id",
            *group_cols,
            *(_concat_non_null(field).alias(field) for field in FIELDS),
        )
    )


def _concat_non_null(array_col: str) -> Column:
    """Concatenate the non-null elements of an array, or return null if there are none."""
    return F.expr(
        f"if(array_max({array_col}) IS NULL, NULL, array_join({array_col}, '{SEPARATOR}'))"
    )
