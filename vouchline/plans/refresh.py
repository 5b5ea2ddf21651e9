"""The refresh job: recount participants' trips, update their states and export their progress profiles."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions import rules
from vouchline.operators import progress
from vouchline.operators.trips import FLAT_TRIPS_SCHEMA, region_zones
from vouchline.plans.exports import export_profiles
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import scratch_scope
from vouchline.sources.tables import Source, Tables

JOB = "refresh"


@scratch_scope()
def refresh(tables: Tables, store: ProgramStore, run: Run) -> DataFrame:
    """Recompute and overwrite the participants table, export both profile types and return the refreshed table.

    Trip counts are fully recomputed on every run to pick up late-arriving and corrected trips. Readers see the old
    table until the new one is committed.
    """
    tables.require(progress.INPUTS[run.version])
    store.pin_version(run)
    label = run.label(JOB)
    with store.participants.claimed():
        store.participants.initialize(tables.participants)
        if not store.participants.has(label):
            participants = store.participants.read()
            staged = (
                stage(tables, participants, store, run)
                if run.version == Version.V2
                else None
            )
            trip_counts = progress.count_trips(
                tables, participants, run.version, staged
            )
            store.participants.replace(
                progress.apply_progress(participants, trip_counts, run), label
            )
        refreshed = store.participants.written(label)
        export_profiles(refreshed, store, run)
    return refreshed


@scratch_scope()
def stage(
    tables: Tables, participants: DataFrame, store: ProgramStore, run: Run
) -> DataFrame:
    """Overwrite the region zones and staged trips tables, log row counts and return the staged trips."""
    # Write the small table first to fail fast on an unwritable store, before scanning the trips.
    store.region_zones.replace(region_zones(tables.regions), run.label(JOB))
    running_count, _ = run_concurrently(
        store.spark,
        lambda: participants.where(rules.is_running()).count(),
        lambda: store.staged_trips.replace(
            progress.stage_trips(tables, participants), run.label(JOB)
        ),
    )
    staged = store.staged_trips.read()
    store.report(
        "stage", run, {"running_rows": running_count, "staged_rows": staged.count()}
    )
    return staged


def publish_changes(
    store: ProgramStore, old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Publish the progress changes between two participant snapshots for incremental consumers."""
    return store.publish(
        "progress_changes", progress.progress_changes(old_snapshot, new_snapshot)
    )


def refresh_v1(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh every active participant, excluding trips with a short-trip alert."""
    return refresh(
        Tables(spark, source), ProgramStore(spark, store_dir), run.under(Version.V1)
    )


def refresh_v2(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage trips and refresh progress for running participants, excluding trips with anomalous prices."""
    return refresh(
        Tables(spark, source), ProgramStore(spark, store_dir), run.under(Version.V2)
    )


def staged_trips(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Stage the completed trips of running participants up to the end of their deadline day."""
    tables = Tables(spark, source, *progress.INPUTS[Version.V2])
    return stage(
        tables, tables.participants, ProgramStore(spark, store_dir), run
    ).select(FLAT_TRIPS_SCHEMA.names)
