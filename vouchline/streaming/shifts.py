"""Sessionize referred drivers' trips into working shifts as they arrive.

Spark's session windows would keep all of a driver's rows in one task and cannot count distinct trips. Instead, each
micro-batch's new trip starts are merged with the stored shifts within the session gap, so even a fleet account's
unbounded shift costs one row per batch. Counts are additive, except for the few trips whose start time was corrected:
those are stored in a separate table and counted once in each shift they fall in.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions.clock import interval_literal
from vouchline.operators.enrollment import enrolled_ids
from vouchline.operators.relational import build_range_predicate, lookup_join, union_all
from vouchline.operators.sequences import sessionize, aggregate_sessions
from vouchline.operators.trips import join_drivers
from vouchline.plans.store import ProgramStore
from vouchline.sources.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, schema
from vouchline.sources.scratch import materialize, materialize_with_metrics
from vouchline.sources.stored import KeyedTable
from vouchline.sources.tables import Source, Tables
from vouchline.streaming import feeds
from vouchline.streaming.backfill import DEFAULT_BATCHES, Backfill

SESSION_GAP = timedelta(hours=2)
TRIP_KEY_COLUMNS = ["applicant_id", "sk_journey"]
TRIP_STARTS_SCHEMA = schema(applicant_id=STRING, sk_journey=LONG, start=TIMESTAMP_NTZ)
SHIFTS_SCHEMA = schema(
    applicant_id=STRING,
    first_start=TIMESTAMP_NTZ,
    last_start=TIMESTAMP_NTZ,
    trip_count=LONG,
    start_count=LONG,
)


def driver_shifts(store: ProgramStore) -> DataFrame:
    """Return the current state of all shifts, including open ones."""
    return _get_shifts_table(store).read().drop("start_count")


def deduplicate_starts(trips: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct trip starts from both inputs, with ``is_new`` set for those not in ``known``."""
    incoming_starts = trips.selectExpr(
        *TRIP_KEY_COLUMNS, "tm_start_utc_at AS start", "true AS is_new"
    )
    all_starts = union_all(incoming_starts, known.withColumn("is_new", F.lit(False)))
    return all_starts.groupBy(TRIP_STARTS_SCHEMA.names).agg(
        F.bool_and("is_new").alias("is_new")
    )


def find_corrected_starts(starts: DataFrame) -> DataFrame:
    """Filter distinct ``starts`` to trips with multiple start times. These are rare, so their keys are materialized first."""
    corrected_trips = materialize(
        starts.groupBy(TRIP_KEY_COLUMNS)
        .count()
        .where("count > 1")
        .select(TRIP_KEY_COLUMNS)
    )
    return lookup_join(starts, corrected_trips, TRIP_KEY_COLUMNS, "left_semi")


def merge_shifts(
    shifts: DataFrame, new_sessions: DataFrame, corrected_starts: DataFrame
) -> DataFrame:
    """Merge ``new_sessions`` into ``shifts``, using all their ``corrected_starts`` to count each trip once per shift."""
    correction_markers = corrected_starts.selectExpr(
        *TRIP_KEY_COLUMNS, "start AS first_start", "start AS last_start"
    ).distinct()
    return (
        sessionize(
            union_all(shifts, new_sessions, correction_markers),
            "applicant_id",
            "first_start",
            "last_start",
            SESSION_GAP,
        )
        .groupBy("applicant_id", "run_no")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.expr(
                "sum(start_count) - count(sk_journey) + count(DISTINCT sk_journey) AS trip_count"
            ),
            F.sum("start_count").alias("start_count"),
        )
        .where("start_count > 0")
    )


def start(
    trips: DataFrame, tables: Tables, store: ProgramStore, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that incrementally updates shifts. An out-of-order trip can extend a shift or merge two."""
    starts_table = store.table(
        "trip_starts", schema(TRIP_STARTS_SCHEMA, is_new=BOOLEAN)
    )
    corrections_table = store.table("corrected_trip_starts", TRIP_STARTS_SCHEMA)
    shifts_table = _get_shifts_table(store)

    def record_starts(batch_df: DataFrame, label: str) -> None:
        inputs = tables.reopened() if every else tables
        participant_trips = join_drivers(
            batch_df, inputs.drivers, enrolled_ids(inputs.participants)
        )
        batch_starts, key_bounds = materialize_with_metrics(
            participant_trips.select(*TRIP_KEY_COLUMNS, "tm_start_utc_at"),
            least=F.min("sk_journey"),
            greatest=F.max("sk_journey"),
        )
        starts_in_range = starts_table.read(before=label).where(
            build_range_predicate(
                batch_starts,
                "sk_journey",
                (key_bounds["least"], key_bounds["greatest"]),
            )
        )
        known_starts = lookup_join(
            starts_in_range,
            batch_starts.select("sk_journey").distinct(),
            "sk_journey",
            "left_semi",
        )
        starts_table.append(deduplicate_starts(batch_starts, known_starts), label)

    def extend_shifts(new_starts: DataFrame, label: str) -> None:
        new_sessions = materialize(
            aggregate_sessions(
                new_starts, "applicant_id", "start", SESSION_GAP, start_count=F.lit(1)
            )
        )
        earliest_starts, batch_metrics = materialize_with_metrics(
            new_sessions.groupBy("applicant_id").agg(
                F.min("first_start").alias("since")
            ),
            since=F.min("since").cast(STRING),
        )
        # Filtering on read is safe: shifts only grow, so if one ends too early for the batch, so do its earlier versions.
        recent_shifts = shifts_table.read_keys(
            earliest_starts,
            only=_is_within_session_gap(
                F.lit(batch_metrics["since"]).cast(TIMESTAMP_NTZ)
            ),
        )
        affected_shifts = materialize(
            lookup_join(recent_shifts, earliest_starts, "applicant_id").where(
                _is_within_session_gap(F.col("since"))
            )
        )
        corrected_starts = lookup_join(
            corrections_table.read(), earliest_starts, "applicant_id", "left_semi"
        )
        shifts_table.append(
            merge_shifts(affected_shifts, new_sessions, corrected_starts),
            label,
            remove=affected_shifts,
        )

    def sessionize_batch(batch_df: DataFrame, label: str) -> None:
        if not starts_table.has(label):
            record_starts(batch_df, label)
        if not corrections_table.has(label):
            corrections_table.append(
                find_corrected_starts(starts_table.written(label)), label
            )
        if not shifts_table.has(label):
            extend_shifts(starts_table.written(label).where("is_new"), label)

    return [
        feeds.for_each_batch(
            trips.where(~feeds.is_late()),
            store,
            "shifts",
            every,
            sessionize_batch,
            [shifts_table],
        ).start()
    ]


def backfill_driver_shifts(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the warehouse's trips through the shifts stream and return all shifts, including open ones."""
    tables = Tables(spark, source, "trips", "drivers", "participants")
    store = ProgramStore(spark, store_dir)
    Backfill(store, "shifts", tables.trips).run(
        lambda trips: start(trips, tables, store), batches
    )
    return driver_shifts(store)


def _is_within_session_gap(since: Column) -> Column:
    return F.col("last_start") >= since - interval_literal(SESSION_GAP)


def _get_shifts_table(store: ProgramStore) -> KeyedTable:
    return store.bucketed_table(
        "driver_shifts", SHIFTS_SCHEMA, "applicant_id", "first_start"
    )
