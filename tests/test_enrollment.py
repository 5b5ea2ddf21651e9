from datetime import date

import pytest

from tests.support import (
    AS_OF,
    DAY,
    LIMA,
    SECOND,
    V2,
    at,
    make_input_df,
    make_new_driver_tables,
    participant,
    collect_rows,
    terms,
    user,
    collect_values,
)
from vouchline import Run, Tables, Version
from vouchline.functions.rules import in_lookback
from vouchline.operators import enrollment
from vouchline.operators.terms import get_latest_terms
from vouchline.reports.enrollment import (
    preview_enrollment_candidates,
    resolve_invitation_codes,
    find_missed_enrollments,
    summarize_enrollment_by_region,
    audit_enrollment_terms,
)

REFERRER_EMAIL = "gil@example.com"
RECENT_TIME = at("04-02 22:15")


def enrolled(tables: Tables, run: Run = V2):
    referrals_df = enrollment.referrals(tables, run, in_lookback(run))
    return enrollment.new_participants(
        referrals_df, tables.users, tables.participants, run
    )


def test_enrollment_snapshots_terms_and_sets_deadline(tables):
    (row,) = enrolled(
        tables(**make_new_driver_tables(("ana", "  Gil@Example.COM ", RECENT_TIME)))
    ).collect()
    assert row.asDict() == participant(
        "ana",
        first_do_journey_id="trip1",
        first_do_agency_id="agency",
        first_do_local_dttm=RECENT_TIME,
        dateline_dttm=at("04-17 22:15"),
        bonus_request_id=None,
        created_at_utc=AS_OF,
        updated_at_utc=AS_OF,
        updated_at_local=None,
    )


def test_lookback_covers_the_days_before_the_run(tables):
    inputs = tables(
        **make_new_driver_tables(
            *(
                (day, REFERRER_EMAIL, at(day))
                for day in ("03-31", "04-01", "04-04", "04-05")
            )
        )
    )
    assert collect_values(enrolled(inputs), "applicant_id") == ["04-01", "04-04"]
    assert collect_values(enrolled(inputs, Run(lookback_days=5)), "applicant_id") == [
        "03-31",
        "04-01",
        "04-04",
    ]


def test_invitation_code_must_match_another_drivers_email(spark, source):
    codes = {
        "a": None,
        "b": "nobody@example.com",
        "c": "c@example.com",
        "d": "rider@example.com",
        "e": f"{REFERRER_EMAIL}\t",
        "f": REFERRER_EMAIL,
    }
    table_rows = make_new_driver_tables(
        *((name, code, RECENT_TIME) for name, code in codes.items())
    )
    table_rows["users"] += [
        user("rider", fk_company_id=-1),
        user("rider", fk_company_id=None),
    ]
    inputs = source(**table_rows)
    assert collect_values(enrolled(Tables(spark, inputs)), "applicant_id") == ["f"]
    outcomes = [row[2] for row in collect_rows(resolve_invitation_codes(spark, inputs))]
    assert outcomes == [
        "no_code",
        "unknown",
        "self_referral",
        "not_a_driver",
        "unknown",
        "matched",
    ]


def test_shared_email_enrolls_once_under_min_referrer_id(tables):
    table_rows = make_new_driver_tables(("ana", REFERRER_EMAIL, RECENT_TIME))
    table_rows["users"] += [
        user("zed", ds_email=REFERRER_EMAIL),
        user("abe", ds_email=REFERRER_EMAIL.upper()),
    ]
    assert collect_rows(
        enrolled(tables(**table_rows)), "applicant_id", "godfather_id"
    ) == [("ana", "abe")]


def test_uses_next_applicant_email_when_min_email_equals_invitation_code(tables):
    table_rows = make_new_driver_tables(("zoe", REFERRER_EMAIL, RECENT_TIME))
    table_rows["users"] += [
        user("zoe", ds_email=REFERRER_EMAIL),
        user("zoe", ds_email="zz@example.com"),
        user("zoe", ds_email=None),
    ]
    assert collect_values(enrolled(tables(**table_rows)), "applicant_email") == [
        "zoe@example.com"
    ]


def test_enrolled_applicant_is_skipped_and_counted_once_per_candidate(spark, source):
    table_rows = make_new_driver_tables(
        ("ana", REFERRER_EMAIL, RECENT_TIME), ("bob", REFERRER_EMAIL, RECENT_TIME)
    )
    table_rows["users"].append(user("gil"))
    table_rows["region_config"] += [
        terms(required_do_num=9),
        terms(week_num_limit=9),
        terms("lima"),
    ]
    inputs = source(**table_rows, participants=[participant("ana", state="obsolete")])
    assert collect_rows(summarize_enrollment_by_region(spark, inputs)) == [
        ("greenwich", 1, 6),
        ("lima", 0, 0),
    ]
    assert (
        collect_values(preview_enrollment_candidates(spark, inputs), "already_enrolled")
        == [False] * 6 + [True] * 6
    )


@pytest.mark.parametrize(
    ("version", "expected"),
    [
        (Version.V1, [("tied", 3), ("undated", 7), ("waiting", 8)]),
        (Version.V2, [("tied", 3), ("tied", 4), ("undated", 2), ("waiting", 8)]),
    ],
)
def test_get_latest_terms(spark, version, expected):
    config = [
        terms("tied", required_do_num=4),
        terms("tied", required_do_num=3),
        terms("undated"),
        terms("undated", required_do_num=7, created_at=None),
        terms("waiting"),
        terms("waiting", required_do_num=8, created_at=AS_OF + DAY),
    ]
    latest_df = get_latest_terms(make_input_df(spark, "region_config", config), version)
    assert collect_rows(latest_df, "region_id", "required_do_num") == expected


def test_missed_enrollments_distinguish_late_data_from_missed_runs(spark, source):
    table_rows = make_new_driver_tables(
        ("late", REFERRER_EMAIL, at("03-20")),
        ("timely", REFERRER_EMAIL, at("03-20")),
        ("recent", REFERRER_EMAIL, RECENT_TIME),
    )
    table_rows["trips"][0]["tm_loaded_utc_at"] = at("03-24 06:00") + SECOND
    table_rows["trips"][1]["tm_loaded_utc_at"] = at("03-24 06:00")
    assert collect_rows(find_missed_enrollments(spark, source(**table_rows))) == [
        ("late", "gil", "greenwich", date(2024, 3, 20), True),
        ("timely", "gil", "greenwich", date(2024, 3, 20), False),
    ]


def test_terms_audit_uses_latest_terms_across_dst_fall_back(spark, source):
    # In Madrid the first version takes effect at 02:45 summer time and the second, later, at 02:15 winter time.
    config = [
        terms(required_do_num=5, created_at=at("10-27 00:45")),
        terms(required_do_num=6, created_at=at("10-27 01:15")),
    ]
    participants = [
        participant(
            local_time,
            timezone="Europe/Madrid",
            first_do_local_dttm=at(f"10-27 {local_time}"),
        )
        for local_time in ("02:00", "02:30", "02:50")
    ]
    audit_df = audit_enrollment_terms(
        spark, source(region_config=config, participants=participants)
    )
    assert collect_rows(audit_df, "applicant_id", "required_do_num") == [
        ("02:00", None),
        ("02:30", 6),
        ("02:50", 6),
    ]


def test_trip_duplicated_across_regions_enrolls_in_region_with_earliest_deadline(
    tables,
):
    table_rows = make_new_driver_tables(("ana", REFERRER_EMAIL, RECENT_TIME))
    table_rows["trips"].append({**table_rows["trips"][0], "fk_region_id": LIMA})
    table_rows["region_config"].append(terms("lima", week_num_limit=1))
    assert collect_rows(
        enrolled(tables(**table_rows)), "first_do_region_id", "timezone"
    ) == [("lima", "America/Lima")]
