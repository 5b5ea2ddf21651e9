"""Count trips against deadlines and update participant states.

Both versions of the refresh reduce trips to *tallies*: an ``applicant_id``, the ``completed`` and ``suspicious``
weights, and ``counts_from``, the earliest deadline for which the trip counts. A single operator then aggregates the
tallies for every applicant and deadline, without joining trips to individual participant rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.clock import (
    to_date,
    day_start,
    interval_literal,
    is_before_in_any_zone,
    is_locally_before,
    timestamp_literal,
    to_local,
)
from vouchline.operators.dimensions import KeyStatistics
from vouchline.operators.prefilter import is_broadcast_anyway, bloom_prefilter
from vouchline.operators.relational import first_per_key, lookup_join, union_all
from vouchline.operators.sequences import running_sums, time_block
from vouchline.operators.trips import (
    FLAT_TRIPS_SCHEMA,
    completed,
    join_drivers,
    flatten,
    join_regions,
    local_start,
    latest_load_order,
    trips_with_local_start,
    valid_trips,
)
from vouchline.settings import Run, Version
from vouchline.sources.schemas import PARTICIPANTS_SCHEMA, STRING, TIMESTAMP_NTZ, schema
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Tables

INPUTS = {
    Version.V1: ("participants", "trips", "drivers", "end_states", "regions"),
    Version.V2: (
        "participants",
        "trips",
        "drivers",
        "end_states",
        "regions",
        "trip_totals",
    ),
}
STAGED_TRIPS_SCHEMA = schema(
    FLAT_TRIPS_SCHEMA,
    time_zone=STRING,
    first_deadline=TIMESTAMP_NTZ,
    last_deadline=TIMESTAMP_NTZ,
)

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
WEIGHTS = ("qualifying", "completed", "suspicious")
PROGRESS_COLUMNS = ("state", "do_num", "do_strange_num")
REFRESHED_COLUMNS = (*PROGRESS_COLUMNS, "updated_at_utc", "updated_at_local")


def should_refresh(version: Version) -> Column:
    """Return a predicate matching the rows to recount.

    Version 1 recounts all active participants. Version 2 recounts only running ones, leaving other states unchanged.
    """
    return rules.is_active() if version == Version.V1 else rules.is_running()


def deadline_ranges(participants: DataFrame) -> DataFrame:
    """Return each applicant's first and last deadline. These differ only for applicants with multiple rows."""
    return (
        participants.where("dateline_dttm IS NOT NULL")
        .groupBy("applicant_id")
        .agg(
            F.min("dateline_dttm").alias("first_deadline"),
            F.max("dateline_dttm").alias("last_deadline"),
        )
    )


def qualifying_trips(
    trips: DataFrame,
    tables: Tables,
    deadline_bounds: DataFrame,
    statistics: KeyStatistics | None = None,
) -> DataFrame:
    """Return completed trips with ``local_start`` before the applicant's last deadline, adding ``is_alerted``."""
    flags = {
        "is_alerted": rules.has_short_trip_alert(),
        "has_id": F.col("id_journey").isNotNull(),
    }
    applicant_trips = join_drivers(
        completed(trips, tables.end_states).withColumns(flags),
        tables.drivers,
        deadline_bounds,
        statistics,
    )
    with_time_zone = join_regions(applicant_trips, tables.regions).where(
        "time_zone IS NOT NULL"
    )
    before_deadline = with_time_zone.where(
        is_locally_before("tm_start_utc_at", "time_zone", "last_deadline")
    )
    return before_deadline.withColumn("local_start", local_start())


def alert_tallies(tables: Tables, participants: DataFrame) -> DataFrame:
    """Build version 1 tallies from active participants' trips. Trips with a short-trip alert are suspicious."""
    deadline_bounds = deadline_ranges(participants.where(rules.is_active()))
    trips = qualifying_trips(
        tables.trips, tables, deadline_bounds, tables.statistics["trips"]
    )
    return _tallies(
        trips,
        _first_deadline_after("tm_start_utc_at"),
        F.col("has_id"),
        F.lit(1),
        F.col("is_alerted"),
    )


def stage_trips(tables: Tables, participants: DataFrame) -> DataFrame:
    """Return running participants' completed trips through the end of the deadline date in UTC, one row per price.

    Rows include the time zone and deadlines, so counting needs no further join. These trips are a small, recent subset
    of the table, so prices for other trips are filtered out before the shuffle.
    """
    applicant_trips = _running_participant_trips(tables, participants)
    totals = tables.trip_totals.select("fk_journey_id", "ds_pricing_source")
    if not is_broadcast_anyway(totals):
        applicant_trips = materialize(
            applicant_trips.drop(
                "fk_agency_id", "dt_start_local_at", "alerts", "tm_loaded_utc_at"
            )
        )
        totals = bloom_prefilter(
            totals, "fk_journey_id", applicant_trips.select("sk_journey")
        )
    return flatten(applicant_trips, totals, tables).select(STAGED_TRIPS_SCHEMA.names)


def staged_tallies(staged_trips: DataFrame) -> DataFrame:
    """Build version 2 tallies from staged trips. Trips priced as strange are suspicious."""
    return _pricing_tallies(staged_trips, F.lit(1), rules.is_priced_strange())


def pricing_tallies(tables: Tables, participants: DataFrame) -> DataFrame:
    """Build the equivalent of ``staged_tallies`` without a staging table.

    Multiple prices for a trip are pre-aggregated into weights to avoid join fan-out.
    """
    totals = tables.trip_totals.groupBy("fk_journey_id").agg(
        F.count("*").alias("prices"),
        F.count_if(rules.is_priced_strange()).alias("strange_prices"),
    )
    priced_trips = flatten(
        _running_participant_trips(tables, participants), totals, tables
    )
    return _pricing_tallies(priced_trips, F.col("prices"), F.col("strange_prices"))


def count_before_deadlines(
    deadlines: DataFrame, tallies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative tally weights, with ``applicant_id``, ``by`` and ``dateline_dttm`` as the join keys.

    Deadlines and tallies are unioned into one timeline, where the running sum at each deadline gives its count. All
    trips before an applicant's first deadline share one timestamp, so they are aggregated before the shuffle.
    Deadlines with no qualifying trips are omitted.
    """
    keys = ["applicant_id", *by]
    deadline_events = deadlines.where("dateline_dttm IS NOT NULL").select(
        *keys, "dateline_dttm"
    )
    timeline = (
        union_all(
            deadline_events, tallies.withColumnRenamed("counts_from", "dateline_dttm")
        )
        .groupBy(*keys, "dateline_dttm")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in WEIGHTS))
    )
    sum_cols = {name: name for name in WEIGHTS}
    return running_sums(
        timeline, keys, ["dateline_dttm"], time_block("dateline_dttm"), **sum_cols
    ).where("qualifying > 0")


def count_trips(
    tables: Tables,
    participants: DataFrame,
    version: Version,
    staged_trips: DataFrame | None = None,
) -> DataFrame:
    """Count trips for the rows that ``version`` refreshes. Version 2 uses ``staged_trips`` if provided."""
    if version == Version.V1:
        tallies = alert_tallies(tables, participants)
    else:
        tallies = (
            pricing_tallies(tables, participants)
            if staged_trips is None
            else staged_tallies(staged_trips)
        )
    return count_before_deadlines(participants.where(should_refresh(version)), tallies)


def apply_progress(participants: DataFrame, counts: DataFrame, run: Run) -> DataFrame:
    """Return all participants, updating counts, state and timestamps on refreshable rows with a qualifying trip.

    The counters are 32-bit columns. An overflow fails the job with an error that identifies the applicant.
    """
    valid_count = F.col("completed") - F.col("suspicious")
    updates = {
        "state": rules.classify_state(valid_count, F.col("now"), run),
        "do_num": _checked_int_cast(valid_count),
        "do_strange_num": _checked_int_cast(F.col("suspicious")),
        "updated_at_utc": timestamp_literal(run.as_of),
        "updated_at_local": F.col("now"),
    }
    should_update = should_refresh(run.version) & F.col("qualifying").isNotNull()
    return (
        participants.join(counts, ["applicant_id", "dateline_dttm"], "left")
        .withColumn("now", rules.local_now(run))
        .withColumns(
            {
                name: F.when(should_update, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(participants.columns)
    )


def refresh_participants(
    tables: Tables, participants: DataFrame, run: Run
) -> DataFrame:
    """Compute the refresh job's result for ``participants`` directly from the warehouse, without writing anything."""
    return apply_progress(
        participants, count_trips(tables, participants, run.version), run
    )


def recount_valid_trips(tables: Tables, participants: DataFrame) -> DataFrame:
    """Add ``valid_trips`` from current warehouse data, and ``is_earned``: whether that count meets the row's target.

    Unlike a refresh, this deduplicates trips by latest load and excludes any that were ever priced as strange. Both
    columns are null if the row has no deadline, and ``is_earned`` is null if it has no target.
    """
    deadline_bounds = deadline_ranges(participants)
    last_deadline = F.col("last_deadline")
    # A later load may reassign a trip to another driver, so every load is needed, but only for the candidate trips.
    candidate_keys = (
        trips_with_local_start(tables, deadline_bounds, before=last_deadline)
        .select("sk_journey")
        .distinct()
    )
    latest_loads = first_per_key(
        tables.trips.join(candidate_keys, "sk_journey", "left_semi"),
        "sk_journey",
        latest_load_order(),
    )
    valid_df = valid_trips(
        tables.replacing(trips=materialize(latest_loads)),
        deadline_bounds,
        before=last_deadline,
    )
    counts_from = F.greatest(
        F.col("local_start") + interval_literal(TIMESTAMP_RESOLUTION), "first_deadline"
    ).alias("counts_from")
    tallies = valid_df.select(
        "applicant_id", counts_from, *(F.lit(1).alias(name) for name in WEIGHTS)
    )
    join_keys = ["applicant_id", "dateline_dttm"]
    counts = count_before_deadlines(participants, tallies).selectExpr(
        *join_keys, "qualifying AS valid_trips"
    )
    return (
        lookup_join(participants, counts, join_keys, "left")
        .withColumn(
            "valid_trips",
            F.when(F.col("dateline_dttm").isNotNull(), F.zeroifnull("valid_trips")),
        )
        .withColumn(
            "is_earned", F.col("valid_trips") >= F.col("conditions_required_do")
        )
    )


def progress_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the snapshots before and after a refresh and return the rows whose state or counters changed.

    The table has no primary key. Rows are matched on the columns that a refresh never modifies, since rows that agree
    on those are all refreshed to the same values.
    """
    match_key = F.struct(
        *(name for name in PARTICIPANTS_SCHEMA.names if name not in REFRESHED_COLUMNS)
    ).alias("fixed")
    before, after = (
        df.select(match_key, F.struct(*REFRESHED_COLUMNS).alias("old"))
        for df in (old_df, new_df)
    )
    count_deltas = (
        union_all(
            before.withColumn("gain", F.lit(-1)), after.withColumn("gain", F.lit(1))
        )
        .groupBy("fixed", "old")
        .agg(F.sum("gain").alias("gain"))
    )
    replaced = lookup_join(
        before, count_deltas.where("gain < 0"), ["fixed", "old"], "left_semi"
    )
    return (
        lookup_join(
            replaced,
            count_deltas.where("gain > 0").selectExpr("fixed", "old AS new"),
            "fixed",
        )
        .where(" OR ".join(f"old.{name} != new.{name}" for name in PROGRESS_COLUMNS))
        .selectExpr(
            "fixed.applicant_id",
            "fixed.godfather_id",
            "fixed.dateline_dttm",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in PROGRESS_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def _running_participant_trips(tables: Tables, participants: DataFrame) -> DataFrame:
    completed_trips = tables.trips.where(
        F.col("fk_end_state_id") == rules.COMPLETED_END_STATE_KEY
    )
    deadline_bounds = deadline_ranges(participants.where(rules.is_running()))
    applicant_trips = join_drivers(
        completed_trips, tables.drivers, deadline_bounds, tables.statistics["trips"]
    )
    return applicant_trips.where(to_date("tm_start_utc_at") <= to_date("last_deadline"))


def _pricing_tallies(trips: DataFrame, weight: Column, suspicious: Column) -> DataFrame:
    is_eligible = (F.col("end_state") == rules.COMPLETED_END_STATE) & F.col(
        "time_zone"
    ).isNotNull()
    before_deadline = trips.where(
        is_eligible & is_locally_before("start_at", "time_zone", "last_deadline")
    )
    before_deadline = before_deadline.withColumnRenamed("driver_id", "applicant_id")
    # Staging filters by UTC date, so in time zones behind UTC a trip on the deadline's last evening does not count.
    counts_from = F.greatest(_first_deadline_after("start_at"), day_start("start_at"))
    return _tallies(
        before_deadline,
        counts_from,
        F.col("journey_id").isNotNull(),
        weight,
        suspicious,
    )


def _tallies(
    trips: DataFrame,
    counts_from: Column,
    has_id: Column,
    weight: Column,
    suspicious: Column,
) -> DataFrame:
    return trips.select(
        "applicant_id",
        "time_zone",
        counts_from.alias("counts_from"),
        weight.alias("qualifying"),
        (weight * has_id.cast("int")).alias("completed"),
        suspicious.cast("long").alias("suspicious"),
    )


def _first_deadline_after(utc_start_col: str) -> Column:
    earliest_deadline = F.greatest(
        to_local(utc_start_col, "time_zone") + interval_literal(TIMESTAMP_RESOLUTION),
        "first_deadline",
    )
    return F.when(
        is_before_in_any_zone(utc_start_col, "first_deadline"), F.col("first_deadline")
    ).otherwise(earliest_deadline)


def _checked_int_cast(count: Column) -> Column:
    error_message = F.format_string(
        "applicant %s has %d trips, more than a 32-bit counter holds",
        "applicant_id",
        count,
    )
    return F.coalesce(count.try_cast("int"), F.raise_error(error_message))
