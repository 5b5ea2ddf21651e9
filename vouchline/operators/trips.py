"""Join trips to the warehouse dimension tables.

Regions and end states are small, so Spark broadcasts them automatically based on file size. The drivers table grows
with the data, so that join estimates its size first and falls back to salting when it is too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import is_locally_before, valid_zone_or_null, to_local
from vouchline.operators.dimensions import (
    KeyStatistics,
    estimate_broadcast_bytes,
    join_dimension,
)
from vouchline.operators.relational import (
    first_per_key,
    lookup_join,
    estimate_partition_count,
    union_all,
)
from vouchline.sources.schemas import STRING, TIMESTAMP_NTZ, TRIPS_SCHEMA, schema
from vouchline.sources.scratch import materialize, materialize_with_metrics
from vouchline.sources.tables import Tables

FLAT_TRIPS_SCHEMA = schema(
    journey_id=STRING,
    driver_id=STRING,
    end_state=STRING,
    start_at=TIMESTAMP_NTZ,
    region_id=STRING,
    ds_pricing_source=STRING,
)
REGION_ZONES_SCHEMA = schema(region_id=STRING, time_zone=STRING)
CURRENT_TRIPS_SCHEMA = schema(TRIPS_SCHEMA, first_loaded_at=TIMESTAMP_NTZ)

FLAT_COLUMN_MAPPING = {
    "id_journey": "journey_id",
    "applicant_id": "driver_id",
    "ds_end_state": "end_state",
    "tm_start_utc_at": "start_at",
}


def completed(trips: DataFrame, end_states: DataFrame) -> DataFrame:
    """Return the trips that ended in a drop-off."""
    drop_offs = end_states.where(F.col("ds_end_state") == rules.COMPLETED_END_STATE)
    return trips.join(drop_offs, F.expr("fk_end_state_id = sk_end_state"), "left_semi")


def flag_completed(trips: DataFrame, end_states: DataFrame) -> DataFrame:
    """Add ``is_completed``, which is false for a missing or unknown end state."""
    end_state_lookup = end_states.select("sk_end_state", "ds_end_state")
    return (
        trips.join(end_state_lookup, F.expr("fk_end_state_id = sk_end_state"), "left")
        .withColumn(
            "is_completed", F.col("ds_end_state").eqNullSafe(rules.COMPLETED_END_STATE)
        )
        .drop(*end_state_lookup.columns)
    )


def join_regions(trips: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join trips to regions, adding ``region_id`` and ``time_zone``. Invalid time zones become null."""
    region_lookup = regions.select(
        "sk_region",
        F.col("id_region").alias("region_id"),
        valid_zone_or_null("ds_time_zone").alias("time_zone"),
    )
    return trips.join(region_lookup, F.expr("fk_region_id = sk_region")).drop(
        "sk_region"
    )


def local_start() -> Column:
    """Return the trip's start time in its region's time zone. Requires the columns added by ``join_regions``."""
    return to_local("tm_start_utc_at", "time_zone")


def driver_keys(drivers: DataFrame) -> DataFrame:
    """Map each surrogate key ``fk_driver_id`` to its business key ``applicant_id``."""
    return drivers.selectExpr("sk_driver AS fk_driver_id", "id_driver AS applicant_id")


def join_drivers(
    trips: DataFrame,
    drivers: DataFrame,
    applicants: DataFrame | None = None,
    statistics: KeyStatistics | None = None,
) -> DataFrame:
    """Join trips to all drivers, or only to ``applicants``, adding ``applicant_id`` and any other applicant columns.

    ``applicants`` must have one row per applicant and no other string column. It is resolved to driver keys first, so
    trips, by far the largest side, is joined only once. ``statistics`` describes the source table of the trips.
    """
    all_keys = driver_keys(drivers)
    dimension = (
        all_keys
        if applicants is None
        else lookup_join(all_keys, applicants, "applicant_id")
    )
    estimated_bytes = estimate_broadcast_bytes(
        all_keys, further_columns=len(dimension.columns) - len(all_keys.columns)
    )
    return join_dimension(
        trips,
        dimension,
        "fk_driver_id",
        F.xxhash64("sk_journey"),
        estimated_bytes,
        applicants is not None,
        statistics,
    )


def aggregate_pricing_flags(trip_totals: DataFrame) -> DataFrame:
    """Return one row per priced ``sk_journey``, with ``is_strange`` true if any of its pricing rows is flagged."""
    return trip_totals.groupBy(F.col("fk_journey_id").alias("sk_journey")).agg(
        F.bool_or(rules.is_priced_strange()).alias("is_strange")
    )


def strange_trips(trip_totals: DataFrame) -> DataFrame:
    """Return the distinct ``sk_journey`` keys of trips whose pricing is flagged as strange."""
    return (
        trip_totals.where(rules.is_priced_strange())
        .selectExpr("fk_journey_id AS sk_journey")
        .distinct()
    )


def flag_strange(
    trips: DataFrame, trip_totals: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``is_strange``, leaving the rows partitioned so that grouping by trip needs no extra shuffle.

    Filter on the flag instead of using an anti join, which Spark would push below the joins that filter the trips.
    ``num_partitions`` sets the parallelism of the join and of any subsequent grouping by trip.
    """
    flags = strange_trips(trip_totals).withColumn("is_strange", F.lit(True))
    if num_partitions:
        trips, flags = (
            df.repartition(num_partitions, "sk_journey") for df in (trips, flags)
        )
    return trips.join(flags, "sk_journey", "left").withColumn(
        "is_strange", F.col("is_strange").isNotNull()
    )


def trips_with_local_start(
    tables: Tables, applicants: DataFrame, before: Column | None = None
) -> DataFrame:
    """Return the applicants' completed trip rows that have a ``local_start``, optionally ``before`` a local cutoff."""
    applicant_trips = join_drivers(
        completed(tables.trips, tables.end_states),
        tables.drivers,
        applicants,
        tables.statistics["trips"],
    )
    with_regions = join_regions(applicant_trips, tables.regions).where(
        "time_zone IS NOT NULL AND tm_start_utc_at IS NOT NULL"
    )
    if before is not None:
        with_regions = with_regions.where(
            is_locally_before("tm_start_utc_at", "time_zone", before)
        )
    return with_regions.withColumn("local_start", local_start())


def valid_trips(
    tables: Tables, applicants: DataFrame, before: Column | None = None
) -> DataFrame:
    """Deduplicate the normally priced trips from ``trips_with_local_start``, keeping the earliest ``local_start``."""
    return (
        flag_strange(
            trips_with_local_start(tables, applicants, before),
            tables.trip_totals,
            estimate_partition_count(tables.trips),
        )
        .where("NOT is_strange")
        .groupBy("sk_journey", *applicants.columns)
        .agg(F.min("local_start").alias("local_start"))
    )


def distinct_trips_per_group(
    tables: Tables, members: DataFrame, group_col: str, with_pricing: bool = False
) -> DataFrame:
    """Count the distinct ``completed_trips`` of each group's applicants, and ``strange_trips`` if ``with_pricing``.

    ``members`` holds distinct pairs of ``group_col`` and ``applicant_id``. Nearly all trips have a single driver key
    and are pre-aggregated by that key before joining, so a high-volume driver's trips never fan out across their
    groups. Only trips whose loads have conflicting driver keys are joined individually.
    """
    trip_loads = (
        completed(tables.trips, tables.end_states)
        .where("fk_driver_id IS NOT NULL")
        .select("sk_journey", "fk_driver_id")
    )
    trip_flags = trip_loads.withColumn("is_strange", F.lit(False))
    if with_pricing:
        strange_totals = tables.trip_totals.where(rules.is_priced_strange())
        trip_flags = union_all(
            trip_flags,
            strange_totals.selectExpr(
                "fk_journey_id AS sk_journey", "true AS is_strange"
            ),
        )
    trip_counts, metrics = materialize_with_metrics(
        trip_flags.groupBy("sk_journey")
        .agg(
            F.min("fk_driver_id").alias("low"),
            F.max("fk_driver_id").alias("high"),
            F.bool_or("is_strange").alias("strange"),
        )
        .where("low IS NOT NULL")
        .groupBy(
            F.expr("if(low = high, low, NULL) AS fk_driver_id"),
            F.expr("if(low < high, sk_journey, NULL) AS sk_journey"),
        )
        .agg(
            F.count("*").alias("completed_trips"),
            F.count_if("strange").alias("strange_trips"),
        ),
        contested=F.count("sk_journey"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("completed_trips", "strange_trips")
    ]
    driver_lookup = driver_keys(tables.drivers)
    member_counts = lookup_join(
        members,
        trip_counts.join(driver_lookup, "fk_driver_id")
        .groupBy("applicant_id")
        .agg(*sum_exprs),
        "applicant_id",
    )
    if metrics["contested"]:
        multi_driver_trips = materialize(
            trip_counts.where("sk_journey IS NOT NULL").drop("fk_driver_id")
        )
        trip_applicants = (
            trip_loads.join(multi_driver_trips, "sk_journey")
            .distinct()
            .join(driver_lookup, "fk_driver_id")
            .drop("fk_driver_id")
        )
        member_counts = union_all(
            member_counts,
            trip_applicants.distinct()
            .join(members, "applicant_id")
            .drop("applicant_id")
            .distinct(),
        )
    return member_counts.groupBy(group_col).agg(*sum_exprs)


def region_zones(regions: DataFrame) -> DataFrame:
    return regions.selectExpr("id_region AS region_id", "ds_time_zone AS time_zone")


def flatten(trips: DataFrame, trip_totals: DataFrame, tables: Tables) -> DataFrame:
    """Denormalize to one row per trip and pricing row, with end state and region, using the flat column names."""
    priced_trips = trips.join(
        trip_totals.withColumnRenamed("fk_journey_id", "sk_journey"), "sk_journey"
    )
    enriched_trips = join_regions(priced_trips, tables.regions).join(
        tables.end_states, F.expr("fk_end_state_id = sk_end_state")
    )
    return enriched_trips.withColumnsRenamed(FLAT_COLUMN_MAPPING)


def flat_trips(tables: Tables) -> DataFrame:
    """Return every trip that has a driver, an end state, a region and a price, identified by business keys."""
    with_drivers = join_drivers(
        tables.trips, tables.drivers, statistics=tables.statistics["trips"]
    )
    trip_totals = tables.trip_totals.select("fk_journey_id", "ds_pricing_source")
    return flatten(with_drivers, trip_totals, tables).select(FLAT_TRIPS_SCHEMA.names)


def latest_load_order() -> list[Column | str]:
    """Return the sort order for deduplicating a trip's loads: latest first, ties broken by all columns ascending."""
    return [F.desc("tm_loaded_utc_at"), *TRIPS_SCHEMA.names]


def upsert_trips(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and add a ``change`` column: inserted, replaced or null if unchanged.

    ``existing`` must have one row per trip. The latest load replaces the entire row. Both that selection and
    ``first_loaded_at`` are minima, so the merge is idempotent and independent of load order.
    """
    versions = union_all(
        existing.withColumn("is_stored", F.lit(True)),
        incoming.withColumns(
            {"first_loaded_at": F.col("tm_loaded_utc_at"), "is_stored": F.lit(False)}
        ),
    )
    sort_order = [*latest_load_order(), F.desc("is_stored")]
    latest_versions = first_per_key(
        versions.drop("first_loaded_at"), "sk_journey", sort_order
    )
    first_load_times = versions.groupBy("sk_journey").agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.expr("min(if(is_stored, first_loaded_at, NULL)) AS stored_since"),
    )
    change_conditions = {
        "inserted": "stored_since IS NULL",
        "replaced": "NOT is_stored OR first_loaded_at < stored_since",
    }
    return latest_versions.join(first_load_times, "sk_journey").select(
        *CURRENT_TRIPS_SCHEMA.names,
        first_matching_label(change_conditions).alias("change")
    )
