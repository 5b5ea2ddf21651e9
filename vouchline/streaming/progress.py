"""Incrementally update active participants' trip counts as trips and their corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions import rules
from vouchline.operators import progress
from vouchline.operators.relational import union_all
from vouchline.operators.trips import CURRENT_TRIPS_SCHEMA, driver_keys
from vouchline.plans.store import ProgramStore
from vouchline.plans.trip_tables import merge_trips
from vouchline.settings import Version
from vouchline.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from vouchline.sources.scratch import materialize
from vouchline.sources.stored import KeyedTable
from vouchline.sources.tables import Source, Tables
from vouchline.streaming import feeds
from vouchline.streaming.backfill import DEFAULT_BATCHES, Backfill

STREAM_NAME = "progress"
GOAL_KEY_COLUMNS = ["applicant_id", "dateline_dttm"]
LIVE_PROGRESS_SCHEMA = schema(
    applicant_id=STRING,
    dateline_dttm=TIMESTAMP_NTZ,
    valid_trips=LONG,
    suspicious_trips=LONG,
)


def live_progress(store: ProgramStore) -> KeyedTable:
    return store.bucketed_table("live_progress", LIVE_PROGRESS_SCHEMA, "applicant_id")


def counted_trips(store: ProgramStore) -> KeyedTable:
    """Return the table of trip versions reflected in the counts, each marked as an insert or a replacement."""
    return store.keyed_table(
        "counted_trips", schema(CURRENT_TRIPS_SCHEMA, change=STRING), "sk_journey"
    )


def follow_active_participants(tables: Tables, store: ProgramStore) -> None:
    """Sync the tracked applicants with the active participants. Call only while the stream is stopped.

    New applicants and those whose deadline changed are counted from the trips streamed so far; inactive ones are removed.
    """
    counts_table = live_progress(store)
    trips_table = counted_trips(store)
    deadlines = progress.deadline_ranges(tables.participants.where(rules.is_active()))
    goals = deadlines.selectExpr("applicant_id", "last_deadline AS dateline_dttm")
    tracked_goals = counts_table.read()
    new_goals = goals.join(tracked_goals, GOAL_KEY_COLUMNS, "left_anti")
    # Exclude a batch that was interrupted between its two writes, because the stream will apply it on restart.
    unapplied_label = next(
        (
            label
            for label in trips_table.labels() - counts_table.labels()
            if label.startswith(STREAM_NAME)
        ),
        None,
    )
    initial_deltas = _compute_count_deltas(
        trips_table.read(before=unapplied_label).withColumn("sign", F.lit(1)),
        tables,
        new_goals,
    )
    counts_table.append(
        _apply_count_deltas(new_goals, initial_deltas),
        "roster",
        remove=tracked_goals.join(goals, "applicant_id", "left_anti"),
    )


def start(
    trips: DataFrame, tables: Tables, store: ProgramStore, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that updates tracked applicants' counts, adding new trip versions and retracting replaced ones.

    Only the trips and applicants affected by a micro-batch are shuffled and written.
    """
    counts_table = live_progress(store)
    trips_table = counted_trips(store)
    if not counts_table.labels():
        follow_active_participants(tables, store)

    def update_counts(batch_df: DataFrame, label: str) -> None:
        if not trips_table.has(label):
            merge_trips(trips_table, batch_df, label)
        upserted_trips = trips_table.written(label)
        replaced_trips = trips_table.read_keys(
            upserted_trips.where("change = 'replaced'"), before=label
        )
        changes = union_all(
            upserted_trips.withColumn("sign", F.lit(1)),
            materialize(replaced_trips).withColumn("sign", F.lit(-1)),
        )
        drivers = (tables.reopened() if every else tables).drivers
        affected_drivers = drivers.join(
            changes.selectExpr("fk_driver_id AS sk_driver").distinct(),
            "sk_driver",
            "left_semi",
        )
        inputs = tables.replacing(drivers=materialize(affected_drivers))
        affected_counts = materialize(
            counts_table.read_keys(driver_keys(inputs.drivers))
        )
        counts_table.append_once(
            _apply_count_deltas(
                affected_counts, _compute_count_deltas(changes, inputs, affected_counts)
            ),
            label,
        )

    return [
        feeds.for_each_batch(
            trips,
            store,
            STREAM_NAME,
            every,
            update_counts,
            state=[counts_table, trips_table],
        ).start()
    ]


def backfill_progress(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the warehouse's trips through the progress stream and return each active applicant's trip counts."""
    tables = Tables(spark, source, *progress.INPUTS[Version.V1])
    store = ProgramStore(spark, store_dir)
    Backfill(store, STREAM_NAME, tables.trips).run(
        lambda trips: start(trips, tables, store), batches
    )
    return live_progress(store).read()


def _compute_count_deltas(
    changes: DataFrame, tables: Tables, goals: DataFrame
) -> DataFrame:
    """Return the applicant's count deltas for each qualifying trip in ``changes``. A negative ``sign`` is a retraction."""
    deadlines = goals.selectExpr("applicant_id", "dateline_dttm AS last_deadline")
    return progress.qualifying_trips(changes, tables, deadlines).selectExpr(
        "applicant_id",
        "last_deadline AS dateline_dttm",
        "if(is_alerted, 0L, sign) AS valid_trips",
        "if(is_alerted, sign, 0L) AS suspicious_trips",
    )


def _apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("valid_trips", "suspicious_trips")
    )
    return union_all(counts, deltas).groupBy(*GOAL_KEY_COLUMNS).agg(*sum_exprs)
