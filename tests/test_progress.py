from datetime import date

import pytest

from tests.support import (
    AS_OF,
    CANCELLED,
    DAY,
    HOUR,
    LIMA,
    MINUTE,
    NOWHERE,
    OLD_DROP_OFF,
    SECOND,
    TOKYO,
    V1,
    V2,
    at,
    driver,
    participant,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
)
from vouchline.operators.progress import (
    apply_progress,
    progress_changes,
    refresh_participants,
)
from vouchline.reports.progress import (
    compute_daily_progress,
    build_deadline_reminders,
    compute_time_to_target,
    count_trips_by_time_zone,
)

PROGRESS_COLUMNS = ("state", "do_num", "do_strange_num")
EARLY_TIME = at("03-01 12:00")
ANA_DRIVER_ROWS = [driver(1, "ana")]


@pytest.fixture
def refreshed(tables):
    """Return a function that refreshes Ana's participant rows. Prices default to one regular price per trip."""

    def refresh(run, participants, trips, prices=None):
        prices = (
            [make_price_row(key) for key in {row["sk_journey"] for row in trips}]
            if prices is None
            else prices
        )
        inputs = tables(
            participants=participants,
            drivers=ANA_DRIVER_ROWS,
            trips=trips,
            trip_totals=prices,
        )
        return refresh_participants(inputs, inputs.participants, run)

    return refresh


@pytest.mark.parametrize("run", [V1, V2])
def test_state_transitions_occur_at_exact_boundaries(refreshed, run):
    expected = [
        (AS_OF - 9 * DAY - SECOND, "obsolete"),
        (AS_OF - 9 * DAY, "clear"),
        (AS_OF - 7 * DAY - SECOND, "clear"),
        (AS_OF - 7 * DAY, "expired"),
        (AS_OF, "expired"),
        (AS_OF + SECOND, "on_time"),
    ]
    rows = [participant("ana", dateline_dttm=deadline) for deadline, _ in expected]
    assert (
        collect_rows(
            refreshed(run, rows, [trip(1, 1, EARLY_TIME)]), "dateline_dttm", "state"
        )
        == expected
    )


def test_achieved_state_persists_after_deadline_until_cleared(refreshed):
    rows = [participant("ana", dateline_dttm=AS_OF - days * DAY) for days in (1, 8)]
    assert collect_values(
        refreshed(V1, rows, [trip(1, 1, EARLY_TIME), trip(2, 1, EARLY_TIME)]), "state"
    ) == ["achieved", "clear"]


def test_each_row_counts_trips_strictly_before_its_deadline(refreshed):
    deadlines = [at("04-01 12:00"), at("04-01 12:00") + SECOND, at("04-03 12:00")]
    start_times = [
        at("04-01 12:00") - SECOND,
        at("04-01 12:00"),
        at("04-02 12:00"),
        at("04-03 12:00"),
    ]
    result = refreshed(
        V1,
        [participant("ana", dateline_dttm=deadline) for deadline in deadlines],
        [trip(key, 1, start) for key, start in enumerate(start_times)],
    )
    assert collect_rows(result, "dateline_dttm", "do_num") == list(
        zip(deadlines, [1, 2, 3], strict=True)
    )


def test_v1_subtracts_each_flagged_trip_once(refreshed):
    alerts = [
        None,
        "distance_too_short,duration_too_short",
        "gps,distance-too-short",
        "DURATION_TOO_SHORT",
    ]
    trips = [trip(key, 1, EARLY_TIME, alerts=text) for key, text in enumerate(alerts)]
    trips.append(trip(9, 1, EARLY_TIME, fk_end_state_id=CANCELLED))
    assert collect_rows(
        refreshed(V1, [participant("ana")], trips), *PROGRESS_COLUMNS
    ) == [("achieved", 2, 2)]


def test_v2_counts_one_trip_per_price_row_and_requires_current_end_state_key(refreshed):
    trips = [
        trip(1, 1, EARLY_TIME),
        trip(2, 1, EARLY_TIME),
        trip(3, 1, EARLY_TIME),
        trip(4, 1, EARLY_TIME, fk_end_state_id=OLD_DROP_OFF),
    ]
    prices = [
        make_price_row(1),
        make_price_row(1),
        make_price_row(1, None),
        make_price_row(2, "strange_journey"),
        make_price_row(4),
    ]
    assert collect_rows(
        refreshed(V2, [participant("ana")], trips, prices), *PROGRESS_COLUMNS
    ) == [("achieved", 3, 1)]


@pytest.mark.parametrize(("run", "count"), [(V1, 1), (V2, 0)])
def test_deadline_evening_trip_with_negative_utc_offset_counts_only_in_v1(
    refreshed, run, count
):
    row = participant("ana", timezone="America/Lima", dateline_dttm=at("04-04 22:00"))
    assert collect_values(
        refreshed(run, [row], [trip(1, 1, at("04-05 01:00"), fk_region_id=LIMA)]),
        "do_num",
    ) == [count]


@pytest.mark.parametrize(("run", "state"), [(V1, "obsolete"), (V2, "achieved")])
def test_v2_never_marks_achieved_referral_obsolete(refreshed, run, state):
    row = participant("ana", state="achieved", dateline_dttm=AS_OF - 10 * DAY)
    assert collect_values(refreshed(run, [row], [trip(1, 1, EARLY_TIME)]), "state") == [
        state
    ]


def test_row_without_qualifying_trip_is_unchanged(refreshed):
    row = participant("ana", do_num=7, dateline_dttm=at("03-05"))
    (result,) = (
        refreshed(V1, [row], [trip(1, 1, EARLY_TIME, fk_region_id=NOWHERE)])
        .select(*row)
        .collect()
    )
    assert result.asDict() == row


def test_local_timestamp_uses_participant_time_zone(refreshed):
    rows = [participant("ana", timezone=zone) for zone in ("Asia/Tokyo", "Not/AZone")]
    result = refreshed(V1, rows, [trip(1, 1, EARLY_TIME)])
    assert collect_rows(result, "updated_at_local", "state") == [
        (at("04-05 15:00"), "on_time"),
        (None, "expired"),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_trip_count_overflow_raises_error_with_applicant_id(tables, configured, ansi):
    configured({"spark.sql.ansi.enabled": ansi})
    df = tables(participants=[participant("ana")]).participants

    def apply_counts(completed: int, suspicious: int) -> list[tuple]:
        count_exprs = (
            "1L AS qualifying",
            f"{completed}L AS completed",
            f"{suspicious}L AS suspicious",
        )
        return collect_rows(
            apply_progress(
                df, df.selectExpr("applicant_id", "dateline_dttm", *count_exprs), V1
            ),
            *PROGRESS_COLUMNS,
        )

    assert apply_counts(2**31, 1) == [("achieved", 2**31 - 1, 1)]
    for suspicious in (0, 2**31):
        with pytest.raises(Exception, match="applicant ana has 2147483648 trips"):
            apply_counts(2**31, suspicious)


def test_trips_are_counted_in_their_own_time_zone(spark, source):
    start = at("04-10 08:00")
    trips = [
        trip(1, 1, start),
        trip(2, 1, start + 8 * HOUR, fk_region_id=LIMA),
        trip(3, 1, start, fk_region_id=TOKYO),
    ]
    counts_df = count_trips_by_time_zone(
        spark,
        source(
            participants=[participant("ana")] * 2, drivers=ANA_DRIVER_ROWS, trips=trips
        ),
    )
    assert collect_rows(counts_df, "time_zone", "completed_trips") == [
        ("America/Lima", 1),
        ("UTC", 1),
    ]


@pytest.mark.parametrize("target", [3, 1200])
def test_deciding_trip_is_found_for_small_and_large_targets(spark, source, target):
    trips = [trip(key, 1, EARLY_TIME + key * MINUTE) for key in range(1, 1301)]
    inputs = source(
        participants=[participant("ana", conditions_required_do=target)],
        drivers=ANA_DRIVER_ROWS,
        trips=trips + trips[:5],
        trip_totals=[make_price_row(2, "strange_journey")],
    )
    result = compute_time_to_target(spark, inputs)
    assert collect_rows(result, "valid_trips", "deciding_trip", "in_time") == [
        (1299, target + 1, True)
    ]


def test_daily_progress_includes_idle_days_and_carries_forward_earlier_trips(
    spark, source
):
    trips = [
        trip(1, 1, EARLY_TIME),
        trip(2, 1, at("04-03 09:00")),
        trip(3, 1, at("04-05 01:00")),
    ]
    inputs = source(
        participants=[participant("ana", first_do_local_dttm=at("04-03 09:00"))],
        drivers=ANA_DRIVER_ROWS,
        trips=trips,
    )
    assert collect_rows(
        compute_daily_progress(spark, inputs),
        "progress_date",
        "trips_that_day",
        "trips_so_far",
    ) == [
        (date(2024, 4, 3), 1, 2),
        (date(2024, 4, 4), 0, 2),
        (date(2024, 4, 5), 1, 3),
    ]


def test_reminders_are_generated_within_three_days_of_deadline(spark, source):
    time_remaining = {
        "due": 0 * HOUR,
        "soon": 90 * MINUTE,
        "edge": 72 * HOUR,
        "far": 72 * HOUR + SECOND,
    }
    inputs = source(
        participants=[
            participant(name, dateline_dttm=AS_OF + delta)
            for name, delta in time_remaining.items()
        ]
    )
    assert collect_rows(
        build_deadline_reminders(spark, inputs), "applicant_id", "hours_left"
    ) == [("edge", 72), ("soon", 1)]


def test_progress_changes_matches_rows_without_unique_key_when_one_is_unchanged(tables):
    stale = participant("ana")
    current = participant("ana", do_num=5)
    obsolete = participant("ana", state="obsolete")
    old_df = tables(participants=[stale, stale, current, obsolete]).participants
    new_df = tables(participants=[current, current, current, obsolete]).participants
    assert collect_rows(
        progress_changes(old_df, new_df), "old_do_num", "new_do_num"
    ) == [(0, 5), (0, 5)]
