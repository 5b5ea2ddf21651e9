"""Streaming counts of trips, completions and short-trip alerts per region and hour.

Each micro-batch writes partial counts, which are summed at read time. This needs no watermark, so a row is counted
regardless of when or in what order the feed delivers it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions import rules
from vouchline.functions.clock import hour_start
from vouchline.operators.trips import flag_completed, join_regions
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, TRIPS_SCHEMA, schema
from vouchline.sources.stored import StoredTable
from vouchline.sources.tables import Source, Tables
from vouchline.streaming import feeds
from vouchline.streaming.backfill import DEFAULT_BATCHES, Backfill

COUNT_COLUMNS = ("trip_rows", "completed_rows", "alerted_rows")
HOURLY_COUNTS_SCHEMA = schema(
    region_id=STRING, hour_start=TIMESTAMP_NTZ, **dict.fromkeys(COUNT_COLUMNS, LONG)
)


def late_trips(store: ProgramStore) -> StoredTable:
    return store.table("late_trips", TRIPS_SCHEMA)


def hourly_activity(store: ProgramStore) -> DataFrame:
    """Return the current totals per region and hour, including the most recent hours."""
    sum_exprs = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return (
        _get_batch_counts_table(store)
        .read()
        .groupBy("region_id", "hour_start")
        .agg(*sum_exprs)
    )


def count_by_hour(trips: DataFrame, tables: Tables) -> DataFrame:
    """Count trips per region and hour, excluding late-arriving trips and those without a start time or region."""
    on_time_df = flag_completed(
        join_regions(trips.where(~feeds.is_late()), tables.regions), tables.end_states
    )
    return on_time_df.groupBy(
        "region_id", hour_start("tm_start_utc_at").alias("hour_start")
    ).agg(
        F.count("*").alias("trip_rows"),
        F.count_if("is_completed").alias("completed_rows"),
        F.count_if(F.col("is_completed") & rules.has_short_trip_alert()).alias(
            "alerted_rows"
        ),
    )


def start(
    trips: DataFrame, tables: Tables, store: ProgramStore, every: str | None = None
) -> list[StreamingQuery]:
    """Start a query that appends each micro-batch's counts and routes late-arriving trips to a separate table."""
    counts_table = _get_batch_counts_table(store)
    late_trips_table = late_trips(store)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            store.spark,
            lambda: counts_table.append_once(
                count_by_hour(batch_df, tables.reopened() if every else tables), label
            ),
            lambda: late_trips_table.append_once(
                batch_df.where(feeds.is_late()), label
            ),
        )

    return [
        feeds.for_each_batch(trips, store, "activity", every, process_batch).start()
    ]


def backfill_hourly_activity(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the warehouse's trips through the activity stream and return the counts per region and hour."""
    tables = Tables(spark, source, "trips", "regions", "end_states")
    store = ProgramStore(spark, store_dir)
    Backfill(store, "activity", tables.trips).run(
        lambda trips: start(trips, tables, store), batches
    )
    return hourly_activity(store)


def _get_batch_counts_table(store: ProgramStore) -> StoredTable:
    return store.table("hourly_activity", HOURLY_COUNTS_SCHEMA)
