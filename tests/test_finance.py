"""Tests for the finance reports and back pay, using small ledgers with hand-computed results."""

from datetime import date

from tests.support import (
    AS_OF,
    CANCELLED,
    DAY,
    HOUR,
    LIMA,
    SECOND,
    at,
    driver,
    participant,
    make_payment_row,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
)
from vouchline.plans.back_pay import bonus_back_pay
from vouchline.reports import finance

EARLY, DEADLINE = at("03-28"), at("04-10 12:00")


def driving(**trip_counts: int) -> dict[str, list[dict]]:
    """Build drivers with the given valid trip counts. Trip IDs start at 10 for the first driver, 20 for the second."""
    keys = {name: key for key, name in enumerate(trip_counts, 1)}
    trips = [
        trip(10 * keys[name] + n, keys[name], EARLY)
        for name, count in trip_counts.items()
        for n in range(count)
    ]
    return {
        "drivers": [driver(key, name) for name, key in keys.items()],
        "trips": trips,
    }


def test_unearned_bonuses_report_actual_ledger_amounts(spark, source):
    participants = [
        participant("lost", bonus_request_id="x"),
        participant("twice", bonus_request_id="x"),
        participant(
            "wrong", bonus_request_id="x", conditions_amount_granted_godfather=0
        ),
        participant("unmarked"),
        participant("unpaid", bonus_request_id="x"),
        participant("undated", dateline_dttm=None),
        participant("aimless", conditions_required_do=None),
        *[
            participant("fine", conditions_required_do=target)
            for target in (9, 2, 2, None)
        ],
        participant("fine", "hal", conditions_required_do=3),
    ]
    paid_applicants = [
        "twice",
        "twice",
        "unmarked",
        "undated",
        "aimless",
        "fine",
        "nobody",
    ]
    ledger = [
        make_payment_row(key, f"gil_{name}_referrer")
        for key, name in enumerate(paid_applicants)
    ] + [
        make_payment_row(10, "gil_lost_referred", 20),
        make_payment_row(11, "gil_wrong_referrer", 500),
        make_payment_row(12, "hal_fine_referrer", None),
        make_payment_row(13, "gil_unpaid_referrer", category="manual"),
    ]
    inputs = source(
        participants=participants,
        bonus_requests=ledger,
        **driving(fine=2, twice=1, undated=5),
    )
    assert collect_rows(finance.find_unearned_bonuses(spark, inputs)) == [
        ("gil_aimless_referrer", "gil", "EUR", 1, 50, "no_target", None, 0),
        ("gil_lost_referred", "lost", "EUR", 1, 20, "unearned", 2, 0),
        ("gil_nobody_referrer", "gil", "EUR", 1, 50, "no_referral", None, None),
        ("gil_twice_referrer", "gil", "EUR", 2, 100, "unearned", 2, 1),
        ("gil_undated_referrer", "gil", "EUR", 1, 50, "no_deadline", 2, None),
        ("gil_unmarked_referrer", "gil", "EUR", 1, 50, "unearned", 2, 0),
        ("gil_wrong_referrer", "gil", "EUR", 1, 500, "unearned", 2, 0),
        ("hal_fine_referrer", "hal", "EUR", 1, None, "unearned", 3, 2),
    ]


def test_recount_deduplicates_trips_by_latest_load(spark, source):
    rows = driving(ana=4, bob=1)
    reload_fields = {"tm_loaded_utc_at": EARLY + DAY}
    rows["trips"] += [
        trip(10, 1, EARLY),
        trip(11, 1, EARLY, fk_end_state_id=CANCELLED, **reload_fields),
        trip(12, 2, EARLY, **reload_fields),
        trip(20, 1, EARLY, **reload_fields),
        trip(30, 1, DEADLINE),
        trip(31, 1, DEADLINE + 5 * HOUR - SECOND, fk_region_id=LIMA),
    ]
    inputs = source(
        **rows,
        trip_totals=[
            make_price_row(13),
            make_price_row(13, "strange_journey"),
            make_price_row(10, "Strange_Journey"),
        ],
        participants=[participant("ana", conditions_required_do=9)],
        bonus_requests=[make_payment_row(1, "gil_ana_referrer")],
    )
    assert collect_values(
        finance.find_unearned_bonuses(spark, inputs), "valid_trips"
    ) == [3]


def test_back_pay_settles_each_missed_leg_once(spark, source, store):
    participants = [
        *[participant("aged", state="obsolete", do_num=2)] * 2,
        participant(
            "under", state="expired", do_num=1, conditions_amount_granted_applicant=0
        ),
        participant(
            "lost", state="achieved", do_num=2, bonus_request_id="gil_lost_referrer"
        ),
        participant("due", state="achieved", do_num=2),
        participant("short", state="clear", do_num=2),
        participant("refused", state="clear", tax_code=None),
        participant("undated", state="expired", dateline_dttm=None),
    ]
    trips = driving(aged=2, under=3, lost=2, due=2, short=1, refused=2, undated=2)
    inputs = source(
        participants=participants,
        bonus_requests=[make_payment_row(7, "gil_lost_referrer")],
        **trips,
    )
    for _ in range(2):
        settled_df = bonus_back_pay(spark, inputs, store_dir=store.folder)
        assert collect_rows(
            settled_df,
            "referral_bonus_id",
            "amount",
            "amount_dated_at",
            "valid_trips",
            "cause",
        ) == [
            ("gil_aged_referred", 20, date(2024, 4, 4), 2, "aged_out"),
            ("gil_aged_referrer", 50, date(2024, 4, 4), 2, "aged_out"),
            ("gil_lost_referred", 20, date(2024, 4, 4), 2, "lost_leg"),
            ("gil_under_referrer", 50, date(2024, 4, 4), 3, "undercounted"),
        ]
    assert collect_values(store.ledger.read(), "id") == [7, 8, 9, 10, 11]
    assert collect_values(store.bonus_outbox.read(), "recipient_id") == [
        "aged",
        "gil",
        "gil",
        "lost",
    ]
    assert (
        collect_values(store.rejected_legs.read(), "reject_reason")
        == ["missing_tax_code"] * 2
    )
    marked_paid_df = store.participants.read().where("bonus_request_id IS NOT NULL")
    assert collect_rows(marked_paid_df, "bonus_request_id", "updated_at_utc") == [
        *[("gil_aged_referred", AS_OF)] * 2,
        ("gil_lost_referrer", at("03-27 06:00")),
        ("gil_under_referrer", AS_OF),
    ]
    assert finance.find_unearned_bonuses(
        spark, {**inputs, **store.as_inputs()}
    ).isEmpty()


def test_preview_assigns_first_matching_status_to_each_owed_leg(spark, source):
    participants = [
        participant("ana", state="achieved"),
        participant(
            "ana",
            state="achieved",
            created_at_utc=AS_OF,
            conditions_amount_granted_godfather=70,
        ),
        participant("bob", state="achieved", conditions_amount_granted_applicant=0),
        participant(
            "cy",
            state="achieved",
            currency=None,
            conditions_amount_granted_applicant=None,
        ),
        participant("di", state="achieved", bonus_request_id="x"),
        participant("ed", state="Achieved"),
    ]
    ledger = [
        make_payment_row(1, "gil_bob_referrer", category="manual"),
        make_payment_row(2, "gil_cy_referrer"),
    ]
    assert collect_rows(
        finance.preview_payments(
            spark, source(participants=participants, bonus_requests=ledger)
        )
    ) == [
        ("greenwich", "EUR", 100, "in_ledger", 1, 50),
        ("greenwich", "EUR", 100, "new", 2, 70),
        ("greenwich", "EUR", 100, "repeated", 2, 90),
        ("greenwich", None, 100, "rejected", 1, 50),
    ]


def test_reconciliation_reports_first_finding_per_bonus_id(spark, source):
    participants = [participant(name, bonus_request_id="x") for name in ("ana", "bob")]
    participants += [
        participant("ana", conditions_amount_granted_godfather=60),
        participant("cy"),
        participant("di"),
    ]
    ledger = [
        make_payment_row(1, "gil_ana_referrer", 60),
        *(make_payment_row(key, "gil_bob_referrer", 2**31 - 1) for key in (2, 3)),
        make_payment_row(4, "gil_bob_referred", None),
        make_payment_row(5, "gil_cy_referrer"),
        make_payment_row(6, "gil_nobody_referrer"),
        make_payment_row(7, "gil_di_referrer", category="manual"),
    ]
    assert collect_rows(
        finance.reconcile_ledger(
            spark, source(participants=participants, bonus_requests=ledger)
        )
    ) == [
        ("gil_ana_referred", "lost_leg", 20, 0, None),
        ("gil_bob_referred", "wrong_amount", 20, 1, None),
        ("gil_bob_referrer", "paid_twice", 50, 2, 2**32 - 2),
        ("gil_cy_referrer", "not_marked", 50, 1, 50),
        ("gil_nobody_referrer", "no_referral", None, 1, 50),
    ]


def test_duplicate_is_any_payment_after_the_first_by_time_and_id(spark, source):
    ledger = [
        make_payment_row(
            1,
            "gil_ana_referrer",
            -(2**31),
            created_at_utc=at("04-02 00:00"),
            driver_id="hal",
        ),
        make_payment_row(2, "gil_ana_referrer", created_at_utc=at("04-01 23:59")),
        make_payment_row(3, "gil_ana_referrer", None, created_at_utc=at("04-01 23:59")),
        make_payment_row(4, "gil_ana_referrer", category="manual"),
        make_payment_row(5, "Gil_ana_referrer"),
    ]
    assert collect_rows(
        finance.find_duplicate_payments(spark, source(bonus_requests=ledger))
    ) == [
        (1, "gil_ana_referrer", "hal", "EUR", 2, 2**31, 1),
        (3, "gil_ana_referrer", "gil", "EUR", 2, None, 0),
    ]


def test_rollup_groups_by_currency_and_distinguishes_null_dates_from_subtotals(
    spark, source
):
    ledger = [
        make_payment_row(1, "gil_ana_referrer", 150),
        make_payment_row(
            2, "gil_ana_referrer", -50, amount_dated_at=None, category="manual"
        ),
        make_payment_row(3, "gil_ana_referred", 7, region_id="lima", currency_factor=0),
        make_payment_row(4, "gil_bob_referrer", None, currency="JPY"),
    ]
    march = date(2024, 3, 1)
    assert collect_rows(
        finance.roll_up_payouts(spark, source(bonus_requests=ledger))
    ) == [
        ("currency", "EUR", None, None, 3, 2, 107, 1.0),
        ("currency", "JPY", None, None, 1, 1, 0, 0.0),
        ("month", "EUR", "greenwich", march, 1, 1, 150, 1.5),
        ("month", "EUR", "greenwich", None, 1, 1, -50, -0.5),
        ("month", "EUR", "lima", march, 1, 1, 7, 0.0),
        ("month", "JPY", "greenwich", march, 1, 1, 0, 0.0),
        ("region", "EUR", "greenwich", None, 2, 1, 100, 1.0),
        ("region", "EUR", "lima", None, 1, 1, 7, 0.0),
        ("region", "JPY", "greenwich", None, 1, 1, 0, 0.0),
    ]


def test_liability_uses_earliest_row_per_applicant(spark, source):
    participants = [
        *[participant("ana", state="achieved")] * 2,
        participant("bob", currency=None),
        participant("bob", state="achieved", created_at_utc=AS_OF),
        participant("cy", state="obsolete", do_num=2),
        participant("di", state="clear", do_num=1),
        participant("ed", state="expired", do_num=5),
        participant("flo", state="achieved", bonus_request_id="x"),
    ]
    inputs = source(
        participants=participants,
        bonus_requests=[make_payment_row(1, "gil_ana_referrer")],
    )
    assert collect_rows(finance.compute_open_liability(spark, inputs)) == [
        ("greenwich", "EUR", 100, "due", 1, 1, 20),
        ("greenwich", "EUR", 100, "lapsed", 1, 2, 70),
        ("greenwich", None, 100, "possible", 1, 2, 70),
    ]


def test_statement_splits_by_role_and_resets_running_total_each_year(spark, source):
    ledger = [
        make_payment_row(1, "gil_ana_referrer", 40, amount_dated_at=date(2023, 12, 31)),
        *(make_payment_row(key, "gil_bob_referrer") for key in (2, 3)),
        make_payment_row(4, "hal_gil_referred", 20),
        make_payment_row(5, "gil_fix_Referrer", -5, amount_dated_at=None),
        make_payment_row(6, "gil_cy_referrer", None, currency="JPY"),
    ]
    assert collect_rows(
        finance.build_driver_bonus_statement(spark, source(bonus_requests=ledger))
    ) == [
        ("gil", "EUR", 100, date(2023, 12, 1), 1, 40, 0, 0, 40),
        ("gil", "EUR", 100, date(2024, 3, 1), 3, 100, 20, 0, 120),
        ("gil", "EUR", 100, date(2024, 4, 1), 1, 0, 0, -5, 115),
        ("gil", "JPY", 100, date(2024, 3, 1), 1, 0, 0, 0, 0),
    ]
