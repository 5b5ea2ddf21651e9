"""Jobs that load and maintain copies of the warehouse's trips."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.clock import to_date
from vouchline.operators.relational import union_all
from vouchline.operators.trips import CURRENT_TRIPS_SCHEMA, flat_trips, upsert_trips
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.delimited import read_extract
from vouchline.sources.literals import create_local_df, create_empty_df
from vouchline.sources.schemas import DATE, LONG, TRIPS_SCHEMA, schema
from vouchline.sources.scratch import materialize, materialize_with_metrics
from vouchline.sources.stored import KeyedTable, StoredTable
from vouchline.sources.tables import Source, Tables

log = logging.getLogger(__name__)

MERGE_LOG_SCHEMA = schema(load_date=DATE, inserted=LONG, replaced=LONG)


def rebuild_flat_trips(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the denormalized trips table, with business ids, outcome and pricing source."""
    tables = Tables(
        spark, source, "trips", "trip_totals", "drivers", "end_states", "regions"
    )
    return ProgramStore(spark, store_dir).publish("flat_trips", flat_trips(tables))


def load_trip_extract(
    spark: SparkSession, extract_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load trip CSV files, quarantine malformed records with their raw text and return each record's status."""
    store = ProgramStore(spark, store_dir)
    # CSV column pruning parses only the selected columns, so materialize to validate each full record exactly once.
    records = materialize(read_extract(spark, extract_dir, TRIPS_SCHEMA))
    loaded, quarantined = run_concurrently(
        spark,
        lambda: store.publish(
            "extracted_trips", records.where("raw_record IS NULL").drop("raw_record")
        ),
        lambda: store.publish(
            "malformed_trips", records.where("raw_record IS NOT NULL")
        ),
    )
    return union_all(
        loaded.withColumn("status", F.lit("loaded")),
        quarantined.drop("raw_record").withColumn("status", F.lit("quarantined")),
    )


def current_trips(store: ProgramStore) -> KeyedTable:
    """Return the table that holds the latest loaded version of each trip."""
    return store.keyed_table("current_trips", CURRENT_TRIPS_SCHEMA, "sk_journey")


def merge_log(store: ProgramStore) -> StoredTable:
    """Return the table of inserted and replaced trip counts for each merge of a load date."""
    return store.table("merge_log", MERGE_LOG_SCHEMA)


def merge_trips(
    table: KeyedTable, incoming_trips: DataFrame, label: str
) -> dict[str, int]:
    """Upsert new and corrected trips, writing only changed rows, and return the inserted and replaced counts."""
    changes = upsert_trips(table.read_keys(incoming_trips), incoming_trips).where(
        "change IS NOT NULL"
    )
    observation = Observation()
    counts = (
        F.count_if(F.col("change") == change_type).alias(change_type)
        for change_type in ("inserted", "replaced")
    )
    table.append(changes.observe(observation, *counts), label)
    return observation.get


def merge_load_dates(
    store: ProgramStore, trips: DataFrame, load_dates: list[date]
) -> None:
    """Merge trips one load date at a time and log the change counts for each date."""
    for load_date in load_dates:
        label = f"loaded-{load_date}"
        counts = merge_trips(
            current_trips(store),
            trips.where(to_date("tm_loaded_utc_at") == load_date),
            label,
        )
        log_entry = (load_date, counts["inserted"], counts["replaced"])
        log.info("trips loaded on %s: %d inserted, %d replaced", *log_entry)
        merge_log(store).append(
            create_local_df(store.spark, [log_entry], MERGE_LOG_SCHEMA), label
        )


def upsert_current_trips(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Initialize the current trips table from historical loads, then incrementally merge each recent load date."""
    trips = Tables(spark, source).trips
    store = ProgramStore(spark, store_dir)
    load_date = to_date("tm_loaded_utc_at")
    historical, recent = trips.where(load_date < run.lookback_start), trips.where(
        load_date >= run.lookback_start
    )
    (recent, metrics), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(recent, load_dates=F.collect_set(load_date)),
        lambda: current_trips(store).initialize(
            upsert_trips(create_empty_df(spark, CURRENT_TRIPS_SCHEMA), historical)
        ),
    )
    merge_load_dates(store, recent, sorted(metrics["load_dates"]))
    return current_trips(store).read()
