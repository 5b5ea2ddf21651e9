"""Tests that rows per task in the progress reports stay bounded as the date range or trip count grows."""

from datetime import date

from tests.shuffles import FORCE_SHUFFLE_CONF, rows_per_shuffle
from tests.support import (
    DAY,
    at,
    driver,
    participant,
    make_price_row,
    collect_rows,
    trip,
    collect_values,
)
from vouchline.operators.trips import valid_trips
from vouchline.reports.progress import compute_daily_progress


def test_idle_days_are_never_shuffled(spark, configured, source):
    configured(FORCE_SHUFFLE_CONF)
    start_times = [at(day) for day in ("01-05", "02-01", "02-01", "04-05", "04-07")]
    inputs = source(
        participants=[participant("ana", first_do_local_dttm=at("01-10"))],
        drivers=[driver(1, "ana")],
        trips=[trip(key, 1, start) for key, start in enumerate(start_times)],
    )
    progress_df = compute_daily_progress(
        spark, {name: df.repartition(2) for name, df in inputs.items()}
    )
    assert max(rows_per_shuffle(progress_df)) <= len(start_times) + 1
    trip_dates = [start.date() for start in start_times]
    report_dates = [date(2024, 1, 10) + day * DAY for day in range(87)]
    assert collect_rows(progress_df) == [
        (
            "ana",
            day,
            trip_dates.count(day),
            sum(trip_date <= day for trip_date in trip_dates),
        )
        for day in report_dates
    ]


def test_valid_trips_partition_count_scales_with_trip_count(spark, configured, tables):
    configured({**FORCE_SHUFFLE_CONF, "spark.vouchline.rowsPerTask": "5"})
    num_partitions = spark.sparkContext.defaultParallelism + 10
    inputs = tables(
        participants=[participant("ana")],
        drivers=[driver(1, "ana")],
        trips=[trip(key, 1, at("04-01")) for key in range(5 * num_partitions)],
        trip_totals=[make_price_row(0, "strange_journey")],
    )
    valid_df = valid_trips(inputs, inputs.participants.select("applicant_id"))
    assert valid_df.rdd.getNumPartitions() == num_partitions
    assert collect_values(valid_df, "sk_journey") == list(range(1, 5 * num_partitions))
