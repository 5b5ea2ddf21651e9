"""The enrollment job: enroll referred drivers who have just completed their first trip."""

from pyspark.sql import DataFrame, SparkSession

from vouchline.functions import rules
from vouchline.functions.clock import timestamp_literal
from vouchline.operators import enrollment
from vouchline.operators.messages import enrollment_triggers
from vouchline.plans.exports import export_cohort, has_cohort
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize, scratch_scope
from vouchline.sources.tables import Source, Tables

JOB = "enroll"


@scratch_scope()
def enroll(tables: Tables, store: ProgramStore, run: Run) -> DataFrame:
    """Append new participants, notify their referrers, export the cohort, report metrics and return the new rows.

    New participants come from the lookback window and from streaming enrollments since the last run. They are written
    first, and all other outputs are derived from the stored rows. A rerun completes a run interrupted at any point,
    and skips the warehouse scan if the report and cohort are already stored. Streaming micro-batches cannot run
    concurrently with this job, so the two never enroll the same applicant.
    """
    tables.require(enrollment.INPUTS)
    store.pin_version(run)
    label = run.label(JOB)
    with store.participants.claimed(), store.streamed_enrollments.claimed():
        if store.job_log.has(label) and has_cohort(store, run):
            notify_referrers(store, run)
            return store.participants.written(label)
        # Initialize first so that an unwritable store fails before the warehouse is scanned.
        store.participants.initialize(tables.participants)
        referrals = materialize(
            enrollment.referrals(tables, run, rules.in_lookback(run))
        )
        prior_participants = store.participants.read(before=label)
        accounts, existing_enrollments = run_concurrently(
            store.spark,
            lambda: materialize(
                enrollment.get_applicant_accounts(referrals, tables.users)
            ),
            lambda: materialize(
                enrollment.get_existing_enrollments(referrals, prior_participants)
            ),
        )
        tables = tables.replacing(users=accounts)
        batch_enrollments = enrollment.new_participants(
            referrals, tables.users, existing_enrollments, run
        )
        store.participants.append_once(
            _merge_streamed_enrollments(batch_enrollments, prior_participants, store),
            label,
        )
        new_enrollments = store.participants.written(label)
        run_concurrently(
            store.spark,
            lambda: notify_referrers(store, run),
            lambda: export_cohort(store.participants.read(), store, run),
            lambda: _write_report(
                store,
                run,
                enrollment.region_counts(
                    tables, run, referrals, existing_enrollments, new_enrollments
                ),
                prior_participants,
            ),
        )
    return new_enrollments


def notify_referrers(store: ProgramStore, run: Run) -> None:
    """Queue triggers for every enrollment run missing from the outbox, including earlier interrupted runs."""
    for label in sorted(store.participants.labels() - store.enrollment_outbox.labels()):
        if label.startswith(f"{JOB}-"):
            triggers = enrollment_triggers(
                store.participants.written(label), run.campaigns
            )
            store.enrollment_outbox.append_new(triggers, "event_key", label)


def _merge_streamed_enrollments(
    batch_enrollments: DataFrame, prior_participants: DataFrame, store: ProgramStore
) -> DataFrame:
    """Merge batch and streamed enrollments, preferring the streamed row because its referrer was already notified."""
    if not store.streamed_enrollments.labels():
        return batch_enrollments
    streamed_enrollments = enrollment.exclude_enrolled(
        store.streamed_enrollments.read(), prior_participants
    )
    return streamed_enrollments.unionByName(
        enrollment.exclude_enrolled(batch_enrollments, streamed_enrollments)
    )


def _write_report(
    store: ProgramStore,
    run: Run,
    region_counts: DataFrame,
    prior_participants: DataFrame,
) -> None:
    label = run.label(JOB)
    store.region_reports.append_once(
        region_counts.withColumn("as_of", timestamp_literal(run.as_of)), label
    )
    store.report(
        JOB,
        run,
        enrollment.total_counts(store.region_reports.written(label), prior_participants)
        .first()
        .asDict(),
    )


def enroll_v1(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Enroll recently started referred drivers under each region's latest terms, preferring undated terms."""
    return enroll(
        Tables(spark, source), ProgramStore(spark, store_dir), run.under(Version.V1)
    )


def enroll_v2(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Enroll recently started referred drivers under each region's latest dated terms."""
    return enroll(
        Tables(spark, source), ProgramStore(spark, store_dir), run.under(Version.V2)
    )
