"""Ingest trip rows into landing tables as they arrive, dropping exact duplicates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import to_date
from vouchline.operators.relational import union_all
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.sources.schemas import DATE, STRING, TRIPS_SCHEMA, schema
from vouchline.sources.stored import StoredTable
from vouchline.sources.tables import Source, Tables
from vouchline.streaming import feeds
from vouchline.streaming.backfill import DEFAULT_BATCHES, Backfill

LANDED_TRIPS_SCHEMA = schema(TRIPS_SCHEMA, status=STRING, load_date=DATE)
REJECTION_RULES = {
    "no_driver": "fk_driver_id IS NULL",
    "no_start": "tm_start_utc_at IS NULL",
    "no_region": "fk_region_id IS NULL",
}


def accepted_trips(store: ProgramStore) -> StoredTable:
    return store.table("accepted_trips", LANDED_TRIPS_SCHEMA)


def unusable_trips(store: ProgramStore) -> StoredTable:
    return store.table("unusable_trips", LANDED_TRIPS_SCHEMA)


def start(
    trips: DataFrame, store: ProgramStore, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that deduplicates trips, appends the valid ones and quarantines the rest.

    A redelivered row has the same load date as the original, so only stored rows with the batch's load dates are
    checked. Unlike watermark-based deduplication, this needs no streaming state and handles arbitrarily late data.
    """

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        classified_trips = batch_df.withColumns(
            {
                "status": first_matching_label(REJECTION_RULES, "accepted"),
                "load_date": to_date("tm_loaded_utc_at"),
            }
        )
        (load_dates,) = classified_trips.agg(F.collect_set("load_date")).first()

        def append_new_rows(table: StoredTable, incoming: DataFrame) -> None:
            existing = table.read().where(F.col("load_date").isin(load_dates))
            table.append_once(incoming.subtract(existing), label)

        run_concurrently(
            store.spark,
            partial(
                append_new_rows,
                accepted_trips(store),
                classified_trips.where("status = 'accepted'"),
            ),
            partial(
                append_new_rows,
                unusable_trips(store),
                classified_trips.where("status != 'accepted'"),
            ),
        )

    return [
        feeds.for_each_batch(
            trips.select(TRIPS_SCHEMA.names), store, "ingest", every, ingest_batch
        ).start()
    ]


def backfill_trip_ingest(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the warehouse's trips into both landing tables and return their union with each row's ``status``."""
    store = ProgramStore(spark, store_dir)
    Backfill(store, "ingest", Tables(spark, source).trips).run(
        lambda trips: start(trips, store), batches
    )
    return union_all(accepted_trips(store).read(), unusable_trips(store).read()).drop(
        "load_date"
    )
