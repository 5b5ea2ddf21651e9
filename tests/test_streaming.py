"""Streaming tests on hand-built micro-batches: late data, corrections, redelivery and batch replay."""

from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from tests.scans import count_scans, record_scans
from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    V2,
    at,
    driver,
    make_new_driver_tables,
    participant,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
    write_rows,
    write_tables,
)
from vouchline import Tables
from vouchline.plans.daily import run_day
from vouchline.plans.enroll import enroll
from vouchline.sources.schemas import INPUT_SCHEMAS
from vouchline.sources.stored import KeyedTable
from vouchline.streaming import (
    activity,
    enrollment,
    feeds,
    ingest,
    ledger,
    pricing,
    progress,
    shifts,
)

NOON = at("04-01 12:00")


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Append rows to the feeds and process them. With ``replay``, delete the last commit and rerun that batch."""
    file_ids = count()

    def run_stream(start, replay=False, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_rows(tmp_path / table / f"{next(file_ids)}.parquet", table, rows)
        streams = [
            feeds.read_feed(spark, tmp_path / table, INPUT_SCHEMAS[table])
            for table in rows_by_table
        ]
        feeds.await_queries(start(*streams))
        if replay:
            for commits_dir in Path(store.folder).glob("checkpoints/*/commits"):
                last_commit = max(
                    commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
                )
                for commit_file in commits_dir.glob(f"*{last_commit.name}*"):
                    commit_file.unlink()
            feeds.await_queries(start(*streams))

    return run_stream


@pytest.fixture
def ana(tables):
    return tables(
        participants=[participant("ana"), participant("bob")],
        drivers=[driver(1, "ana"), driver(2, "bob")],
    )


def test_ingest_deduplicates_regardless_of_lateness_and_keeps_corrections(
    deliver, store
):
    start = partial(ingest.start, store=store)
    original = trip(1, 1, NOON)
    orphan = trip(2, None, NOON)
    deliver(start, trips=[original, original, orphan, trip(3, 1, NOON + 60 * DAY)])
    deliver(
        start,
        replay=True,
        trips=[
            original,
            orphan,
            {**original, "alerts": ""},
            trip(4, 1, NOON - 60 * DAY),
        ],
    )
    assert collect_values(ingest.accepted_trips(store).read(), "sk_journey") == [
        1,
        1,
        3,
        4,
    ]
    assert collect_rows(
        ingest.unusable_trips(store).read(), "sk_journey", "status"
    ) == [(2, "no_driver")]


def test_earlier_first_trip_replaces_enrollment_without_duplicate_event(
    deliver, tables, store
):
    rows = make_new_driver_tables(("ana", "gil@example.com", at("01-10")))
    start = partial(enrollment.start, tables=tables(**rows), store=store, run=V2)
    for day, replay in (("01-10", False), ("01-05", True), ("01-20", False)):
        deliver(
            start,
            replay,
            first_trips=[{**rows["first_trips"][0], "tm_start_local_at": at(day)}],
        )
    assert collect_values(store.streamed_enrollments.read(), "first_do_local_dttm") == [
        at("01-05")
    ]
    assert collect_values(store.enrollment_outbox.read(), "event_key") == [
        "enrollment:ana"
    ]


def test_enrollment_stream_reads_warehouse_rows_loaded_after_startup(
    spark, store, tmp_path
):
    folder = write_tables(tmp_path / "warehouse")
    rows = make_new_driver_tables(("ana", "gil@example.com", NOON))
    (tmp_path / "feed").mkdir()
    first_trips = feeds.read_feed(
        spark, tmp_path / "feed", INPUT_SCHEMAS["first_trips"]
    )
    (query,) = enrollment.start(
        first_trips,
        Tables(spark, folder, *INPUT_SCHEMAS),
        store,
        V2,
        every="100 milliseconds",
    )
    try:
        write_tables(folder, **rows)
        (tmp_path / "feed" / "0.parquet").hardlink_to(folder / "first_trips.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    ((applicant_id, created_at),) = collect_rows(
        store.streamed_enrollments.read(), "applicant_id", "created_at_utc"
    )
    assert applicant_id == "ana" and V2.now().as_of - created_at < HOUR


def test_stream_enrolled_driver_is_refreshed_and_paid_with_one_enrollment_event(
    deliver, tables, store
):
    # Ana's first trip predates the lookback window. Both the stream and the daily job find Bob; the job finds Cy first.
    first_trip_times = {"ana": at("03-25"), "bob": at("04-02"), "cy": at("04-03")}
    rows = make_new_driver_tables(
        *((name, "gil@example.com", start) for name, start in first_trip_times.items())
    )
    rows["trips"].append(trip(4, 1, NOON))
    inputs = tables(**rows, trip_totals=[make_price_row(key) for key in range(1, 5)])
    start = partial(enrollment.start, tables=inputs, store=store, run=V2)
    deliver(start, first_trips=rows["first_trips"][:2])
    run_day(inputs, store, V2)
    deliver(start, first_trips=rows["first_trips"])
    assert enroll(inputs, store, replace(V2, as_of=V2.as_of + DAY)).isEmpty()
    assert collect_rows(
        store.participants.read(), "applicant_id", "do_num", "bonus_request_id"
    ) == [
        ("ana", 2, "gil_ana_referred"),
        ("bob", 1, None),
        ("cy", 1, None),
    ]
    assert collect_values(store.streamed_enrollments.read(), "applicant_id") == [
        "ana",
        "bob",
    ]
    assert collect_values(store.enrollment_outbox.read(), "event_key") == [
        f"enrollment:{name}" for name in first_trip_times
    ]


def test_progress_batch_reads_only_affected_applicants(
    deliver, ana, store, monkeypatch
):
    progress.follow_active_participants(ana, store)
    monkeypatch.setattr(
        KeyedTable, "read", lambda *_: pytest.fail("a batch read a whole table")
    )
    deliver(partial(progress.start, tables=ana, store=store), trips=[trip(1, 2, NOON)])
    assert collect_rows(
        progress.live_progress(store).written("progress-0"),
        "applicant_id",
        "valid_trips",
    ) == [("bob", 1)]


def test_corrections_reassign_retract_and_reclassify_counted_trips(deliver, ana, store):
    start = partial(progress.start, tables=ana, store=store)
    trips = [trip(key, 1, NOON) for key in range(4)]
    deliver(start, trips=trips)
    newer_load = {"tm_loaded_utc_at": NOON + DAY}
    stale_load = {"tm_loaded_utc_at": NOON}
    corrections = [
        {**trips[0], **newer_load, "fk_driver_id": 2},
        {**trips[1], **newer_load, "fk_end_state_id": None},
        {**trips[2], **newer_load, "alerts": "distance_too_short"},
        {**trips[3], **stale_load, "fk_end_state_id": None},
    ]
    deliver(start, replay=True, trips=corrections)
    progress_df = progress.live_progress(store).read()
    assert collect_rows(
        progress_df, "applicant_id", "valid_trips", "suspicious_trips"
    ) == [("ana", 1, 1), ("bob", 1, 0)]


def test_newly_tracked_applicants_are_backfilled_from_stored_trips(
    deliver, tables, store
):
    drivers = [driver(key, name) for key, name in enumerate(("ana", "bob", "cy"), 1)]
    before = tables(
        participants=[participant("ana"), participant("bob")], drivers=drivers
    )
    after = tables(
        participants=[participant("ana", dateline_dttm=NOON), participant("cy")],
        drivers=drivers,
    )
    deliver(
        partial(progress.start, tables=before, store=store),
        trips=[trip(key, key, NOON) for key in (1, 2, 3)],
    )
    progress.follow_active_participants(after, store)
    deliver(
        partial(progress.start, tables=after, store=store), trips=[trip(4, 3, NOON)]
    )
    assert collect_rows(
        progress.live_progress(store).read(), "applicant_id", "valid_trips"
    ) == [("ana", 0), ("cy", 2)]


def test_each_leg_is_paid_and_written_to_outbox_exactly_once(deliver, tables, store):
    start = partial(ledger.start, tables=tables(), store=store, run=V2)
    rows = [
        participant("ana", state="achieved"),
        participant("cy", state="achieved", timezone=None),
    ]
    deliver(start, participants=rows)
    deliver(
        start, replay=True, participants=[*rows, participant("bob", state="achieved")]
    )
    assert collect_values(store.ledger.read(), "id") == [1, 2, 3, 4]
    assert collect_values(ledger.read_streamed_payments(store), "driver_id") == [
        "ana",
        "bob",
        "gil",
        "gil",
    ]
    assert collect_values(store.bonus_outbox.read(), "recipient_id") == [
        "ana",
        "bob",
        "gil",
        "gil",
    ]
    assert (
        collect_values(store.rejected_legs.read(), "reject_reason")
        == ["missing_timezone"] * 2
    )


def test_unpriced_trips_are_buffered_until_join_window_closes(deliver, store):
    start = partial(pricing.start, store=store)
    loaded_at = NOON + HOUR

    def collect_results():
        return collect_rows(
            pricing.priced_trips(store).read(), "sk_journey", "priced", "suspicious"
        )

    deliver(
        start,
        trips=[trip(key, 1, NOON) for key in (1, 2, 3)],
        trip_totals=[make_price_row(1, loaded=loaded_at - 6 * HOUR)],
    )
    assert collect_results() == [(1, True, False)]
    prices = [
        make_price_row(2, "strange_journey", loaded_at + 6 * HOUR),
        make_price_row(3, loaded=loaded_at + 6 * HOUR + SECOND),
    ]
    # Advance both feeds to just before the first trips' join window closes, when the oldest price is about to expire.
    window_boundary = loaded_at + 6 * HOUR + feeds.MAX_OUT_OF_ORDER_DELAY
    deliver(
        start,
        replay=True,
        trips=[trip(4, 1, window_boundary - HOUR)],
        trip_totals=[*prices, make_price_row(9, loaded=window_boundary)],
    )
    assert collect_results() == [(1, True, False), (2, True, True)]
    deliver(
        start,
        trips=[trip(5, 1, window_boundary)],
        trip_totals=[make_price_row(9, loaded=window_boundary + HOUR)],
    )
    assert collect_results() == [(1, True, False), (2, True, True), (3, False, False)]
    pricing.close(store)
    pricing.close(store)
    assert collect_results()[3:] == [(4, False, False), (5, False, False)]


def test_future_dated_trip_does_not_mark_on_time_trips_late(deliver, ana, store, spark):
    start = partial(activity.start, tables=ana, store=store)
    original_conf = spark.conf.getAll
    deliver(
        start,
        trips=[trip(1, 1, NOON), trip(2, 1, NOON + 300 * DAY, tm_loaded_utc_at=NOON)],
    )
    deliver(start, trips=[trip(3, 1, NOON + 47 * HOUR)])
    boundary_trip = trip(
        4,
        1,
        NOON + MINUTE,
        tm_loaded_utc_at=NOON + 48 * HOUR + MINUTE,
        alerts="duration_too_short",
    )
    deliver(
        start,
        replay=True,
        trips=[
            boundary_trip,
            trip(5, 1, NOON, tm_loaded_utc_at=NOON + 48 * HOUR + MINUTE),
        ],
    )
    assert collect_rows(
        activity.hourly_activity(store), "hour_start", "trip_rows", "alerted_rows"
    ) == [
        (NOON, 2, 1),
        (NOON + 47 * HOUR, 1, 0),
        (NOON + 300 * DAY, 1, 0),
    ]
    assert collect_values(activity.late_trips(store).read(), "sk_journey") == [5]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_every_row_is_counted_or_marked_late_in_any_arrival_order(
    deliver, ana, store, order
):
    start = partial(activity.start, tables=ana, store=store)
    for key in order:
        started_at = NOON + 30 * key * DAY
        on_time = trip(key, 1, started_at)
        late = trip(key, 1, started_at, tm_loaded_utc_at=started_at + 3 * DAY)
        deliver(start, replay=key == 0, trips=[on_time, late])
    hourly_counts = collect_rows(
        activity.hourly_activity(store), "hour_start", "trip_rows"
    )
    assert hourly_counts == [(NOON + 30 * key * DAY, 1) for key in range(3)]
    assert collect_values(activity.late_trips(store).read(), "sk_journey") == [0, 1, 2]


def test_out_of_order_trip_merges_two_shifts(deliver, ana, store):
    start = partial(shifts.start, tables=ana, store=store)
    deliver(
        start,
        trips=[trip(0, 1, NOON - DAY), trip(1, 1, NOON), trip(1, 1, NOON + 4 * HOUR)],
    )
    assert shifts.driver_shifts(store).count() == 3
    deliver(start, replay=True, trips=[trip(2, 1, NOON + 2 * HOUR)])
    assert collect_rows(shifts.driver_shifts(store)) == [
        ("ana", NOON - DAY, NOON - DAY, 1),
        ("ana", NOON, NOON + 4 * HOUR, 2),
    ]


def test_shifts_scan_batch_and_stored_shifts_once(deliver, ana, store, monkeypatch):
    start = partial(shifts.start, tables=ana, store=store)
    deliver(start, trips=[trip(1, 1, NOON)])
    scans = record_scans(monkeypatch)
    deliver(start, replay=True, trips=[trip(1, 1, NOON), trip(2, 1, NOON + HOUR)])
    assert count_scans(scans, "LogicalRDD") == 1
    assert count_scans(scans, "/driver_shifts/") == 1
    assert collect_rows(shifts.driver_shifts(store)) == [("ana", NOON, NOON + HOUR, 2)]


def test_shifts_skip_invalid_rows_and_count_corrected_trip_once(deliver, ana, store):
    start = partial(shifts.start, tables=ana, store=store)
    invalid_rows = [
        trip(7, None, NOON),
        trip(8, 9, NOON),
        trip(9, 1, NOON, tm_start_utc_at=None),
    ]
    deliver(start, trips=invalid_rows)
    assert shifts.driver_shifts(store).isEmpty()
    deliver(
        start,
        trips=[
            *invalid_rows,
            trip(1, 1, NOON),
            trip(1, 1, NOON),
            trip(2, 1, NOON + HOUR),
            trip(3, 2, NOON),
        ],
    )
    deliver(
        start,
        trips=[
            trip(1, 1, NOON + 3 * HOUR),
            trip(2, 9, NOON),
            trip(3, 1, NOON + 5 * HOUR + SECOND),
        ],
    )
    deliver(start, trips=[])
    assert collect_rows(shifts.driver_shifts(store)) == [
        ("ana", NOON, NOON + 3 * HOUR, 2),
        ("ana", NOON + 5 * HOUR + SECOND, NOON + 5 * HOUR + SECOND, 1),
        ("bob", NOON, NOON, 1),
    ]


def test_shifts_get_batch_key_range_without_extra_scan(
    deliver, ana, store, monkeypatch
):
    df_class, fetched_columns = type(ana.drivers), []
    original_first = df_class.first
    monkeypatch.setattr(
        df_class,
        "first",
        lambda df: fetched_columns.extend(df.columns) or original_first(df),
    )
    start = partial(shifts.start, tables=ana, store=store)
    deliver(start, trips=[trip(1, 1, NOON), trip(3, 1, NOON)])
    deliver(start, trips=[trip(1, 1, NOON), trip(2, 1, NOON), trip(3, 1, NOON)])
    assert fetched_columns and "min(sk_journey)" not in fetched_columns
    assert collect_rows(shifts.driver_shifts(store)) == [("ana", NOON, NOON, 3)]


def test_shift_lookup_excludes_out_of_range_and_superseded_shifts(
    deliver, ana, store, monkeypatch
):
    def record_lookup(*args, **kwargs):
        matched_df = read_keys(*args, **kwargs)
        fetched_shifts.extend(collect_rows(matched_df, "first_start", "last_start"))
        return matched_df

    start = partial(shifts.start, tables=ana, store=store)
    read_keys = KeyedTable.read_keys
    fetched_shifts = []
    deliver(
        start,
        trips=[trip(1, 1, NOON - DAY), trip(2, 1, NOON), trip(3, 1, NOON + 4 * HOUR)],
    )
    deliver(start, trips=[trip(4, 1, NOON + 2 * HOUR)])
    monkeypatch.setattr(KeyedTable, "read_keys", record_lookup)
    deliver(start, trips=[trip(5, 1, NOON + 6 * HOUR)])
    assert collect_rows(shifts.driver_shifts(store)) == [
        ("ana", NOON - DAY, NOON - DAY, 1),
        ("ana", NOON, NOON + 6 * HOUR, 4),
    ]
    assert fetched_shifts == [(NOON, NOON + 4 * HOUR)]


def test_shifts_handle_null_trip_keys_and_start_time_in_dst_gap(deliver, ana, store):
    start = partial(shifts.start, tables=ana, store=store)
    dst_gap_time = at("03-10 02:30:00.000001")
    deliver(start, trips=[trip(1, 1, dst_gap_time - 2 * HOUR)])
    deliver(start, trips=[trip(None, 1, dst_gap_time)] * 2)
    assert collect_rows(shifts.driver_shifts(store)) == [
        ("ana", dst_gap_time - 2 * HOUR, dst_gap_time, 2)
    ]


def test_shift_backfill_is_empty_without_participants(spark, source):
    inputs = source(trips=[trip(1, 1, NOON)], drivers=[driver(1, "ana")])
    assert shifts.backfill_driver_shifts(spark, inputs, batches=2).isEmpty()


def test_activity_backfill_is_idempotent(spark, source, store):
    inputs = source(trips=[trip(key, 1, NOON + key * DAY) for key in range(4)])
    for _ in range(2):
        result = activity.backfill_hourly_activity(
            spark, inputs, store.folder, batches=2
        )
        assert collect_values(result, "trip_rows") == [1, 1, 1, 1]
