"""Join completed trips to their pricing rows, which arrive on a separate feed.

Nearly every price arrives in the same micro-batch as its trip. A stream-stream join would still write and evict each
row individually in the state store, which costs far more than the join itself. Instead, each micro-batch runs a batch
join, and only recent rows are carried over to the next.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions import rules
from vouchline.functions.clock import interval_literal, timestamp_literal, time_slot
from vouchline.operators.relational import union_all
from vouchline.plans.store import ProgramStore
from vouchline.sources.literals import create_empty_df
from vouchline.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, schema
from vouchline.sources.stored import StoredTable
from vouchline.sources.tables import Source, Tables
from vouchline.streaming import feeds
from vouchline.streaming.backfill import DEFAULT_BATCHES, Backfill

PRICING_WINDOW = timedelta(hours=6)

ARRIVALS_SCHEMA = schema(
    sk_journey=LONG,
    loaded_at=TIMESTAMP_NTZ,
    is_trip=BOOLEAN,
    fk_driver_id=LONG,
    ds_pricing_source=STRING,
)
PRICED_TRIPS_SCHEMA = schema(
    sk_journey=LONG,
    fk_driver_id=LONG,
    trip_loaded_at=TIMESTAMP_NTZ,
    totals_loaded_at=TIMESTAMP_NTZ,
    ds_pricing_source=STRING,
    priced=BOOLEAN,
    suspicious=BOOLEAN,
)


def priced_trips(store: ProgramStore) -> StoredTable:
    return store.table("priced_trips", PRICED_TRIPS_SCHEMA)


def start(
    trips: DataFrame,
    trip_totals: DataFrame,
    store: ProgramStore,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each match once both rows arrive, and each unpriced trip once the watermark passes its pricing window."""
    output_table = priced_trips(store)
    pending_table = _get_pending_table(store)

    def join_batch(batch_df: DataFrame, label: str) -> None:
        events = union_all(
            batch_df.withColumn("is_new", F.lit(True)), pending_table.read(before=label)
        )
        watermark = timestamp_literal(_compute_watermark(events))
        overdue = F.col("loaded_at") + interval_literal(PRICING_WINDOW) < watermark
        output_table.append_once(_match_trips_to_prices(events, overdue), label)
        # Retain prices for two windows: a pending trip can be one window old, and its matching price one window older.
        price_expired = (
            F.col("loaded_at") + interval_literal(2 * PRICING_WINDOW) < watermark
        )
        pending_table.replace(
            events.where(~F.when(F.col("is_trip"), overdue).otherwise(price_expired)),
            label,
        )

    completed_trips = trips.where(
        F.col("fk_end_state_id") == rules.COMPLETED_END_STATE_KEY
    )
    arrivals = union_all(
        completed_trips.selectExpr(
            "sk_journey",
            "tm_loaded_utc_at AS loaded_at",
            "true AS is_trip",
            "fk_driver_id",
        ),
        trip_totals.selectExpr(
            "fk_journey_id AS sk_journey",
            "tm_loaded_utc_at AS loaded_at",
            "false AS is_trip",
            "ds_pricing_source",
        ),
    )
    return [
        feeds.for_each_batch(
            arrivals, store, "pricing", every, join_batch, state=[pending_table]
        ).start()
    ]


def close(store: ProgramStore) -> None:
    """Flush unmatched pending trips as unpriced and clear the state. Call only after both feeds have permanently ended."""
    pending_table = _get_pending_table(store)
    events = pending_table.read().withColumn("is_new", F.lit(False))
    priced_trips(store).append_once(
        _match_trips_to_prices(events, overdue=F.lit(True)), "closed"
    )
    pending_table.replace(create_empty_df(store.spark, ARRIVALS_SCHEMA), "closed")


def backfill_trip_pricing(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay all of the warehouse's trips and prices and return the matched pairs and unpriced trips."""
    tables = Tables(spark, source, "trips", "trip_totals")
    store = ProgramStore(spark, store_dir)
    backfill = Backfill(store, "pricing", tables.trips, tables.trip_totals)
    backfill.run(lambda trips, trip_totals: start(trips, trip_totals, store), batches)
    close(store)
    return priced_trips(store).read()


def _get_pending_table(store: ProgramStore) -> StoredTable:
    return store.table("awaiting_pricing", ARRIVALS_SCHEMA)


def _compute_watermark(events: DataFrame) -> datetime:
    """Return the load time before which no more rows are expected from either feed."""
    max_load_times = events.selectExpr(
        "max(if(is_trip, loaded_at, NULL))", "max(if(is_trip, NULL, loaded_at))"
    ).first()
    return (
        min(max_load_times) - feeds.MAX_OUT_OF_ORDER_DELAY
        if all(max_load_times)
        else datetime.min
    )


def _match_trips_to_prices(events: DataFrame, overdue: Column) -> DataFrame:
    """Return trip-price matches that include a new row, plus ``overdue`` trips with no matching price.

    The join key includes a time bucket, so even with a heavily skewed trip key, only rows close in time are compared.
    """
    loaded_at = F.col("loaded_at")
    window = interval_literal(PRICING_WINDOW)
    bucket_width = 2 * PRICING_WINDOW
    trips = events.where("is_trip").select(
        "sk_journey",
        "fk_driver_id",
        loaded_at.alias("trip_loaded_at"),
        F.col("is_new").alias("is_new_trip"),
        overdue.alias("is_overdue"),
        time_slot(loaded_at, bucket_width).alias("trip_slot"),
    )
    candidate_buckets = F.array(
        time_slot(loaded_at - window, bucket_width),
        time_slot(loaded_at + window, bucket_width),
    )
    prices = events.where("NOT is_trip").select(
        F.col("sk_journey").alias("fk_journey_id"),
        "ds_pricing_source",
        loaded_at.alias("totals_loaded_at"),
        F.col("is_new").alias("is_new_price"),
        F.explode(candidate_buckets).alias("slot"),
    )
    in_window = F.abs(F.col("totals_loaded_at") - F.col("trip_loaded_at")) <= window
    return (
        trips.join(
            prices,
            F.expr("sk_journey = fk_journey_id AND trip_slot = slot") & in_window,
            "left",
        )
        .withColumns(
            {
                "priced": F.isnotnull("fk_journey_id"),
                "suspicious": rules.is_priced_strange(),
            }
        )
        .where("if(priced, is_new_trip OR is_new_price, is_overdue)")
    )
