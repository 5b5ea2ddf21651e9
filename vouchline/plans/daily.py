"""Orchestrate the daily pipeline and multi-day backfills."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.clock import timestamp_literal
from vouchline.operators import enrollment, progress
from vouchline.operators.delivery import Sender
from vouchline.operators.narrowing import prefilter_inputs
from vouchline.operators.relational import union_all
from vouchline.plans import pay
from vouchline.plans.alerts import alerting
from vouchline.plans.enroll import enroll
from vouchline.plans.refresh import refresh
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.schemas import LONG, TIMESTAMP_NTZ, schema
from vouchline.sources.scratch import scratch_scope
from vouchline.sources.stored import StoredTable
from vouchline.sources.tables import Source, Tables

JOB = "day"
MEASURES = (
    "active_before",
    "new_applicants",
    "duplicates",
    "running_rows",
    "staged_rows",
    "new_legs",
)


def run_log(store: ProgramStore) -> StoredTable:
    """Return the run log table, which has one row of metrics per completed day."""
    return store.table(
        "run_log", schema(as_of=TIMESTAMP_NTZ, **dict.fromkeys(MEASURES, LONG))
    )


def run_day(
    tables: Tables, store: ProgramStore, run: Run, alert: Sender | None = None
) -> None:
    """Run the enroll, refresh and pay jobs, each reading the previous job's output, and log the day as completed.

    A job failure is reported through ``alert`` and stops the downstream jobs. Rerunning an incomplete day resumes it;
    a completed day is skipped.
    """
    log_table = run_log(store)
    with alerting(JOB, run.as_of, store, alert):
        tables.require(
            [*enrollment.INPUTS, *progress.INPUTS[run.version], *pay.INPUT_TABLES]
        )
        with store.participants.claimed():
            if log_table.has(run.label(JOB)):
                store.pin_version(run)
                return
            if any(label > run.label(JOB) for label in log_table.labels()):
                raise ValueError(
                    f"a later day is finished already, and running {run.as_of} would set its states back"
                )
            for job in (enroll, refresh, pay.pay):
                with alerting(job.__name__, run.as_of, store, alert):
                    job(tables, store, run)
            log_table.append(
                store.counts(run, *MEASURES).withColumn(
                    "as_of", timestamp_literal(run.as_of)
                ),
                run.label(JOB),
            )


def catch_up(
    tables: Tables,
    store: ProgramStore,
    run: Run,
    first_day: date,
    last_day: date,
    alert: Sender | None = None,
) -> None:
    """Backfill each day in order, at ``run``'s time of day, using only the trips loaded by that time."""
    for offset in range((last_day - first_day).days + 1):
        as_of = datetime.combine(first_day + timedelta(days=offset), run.as_of.time())
        tables_as_of = tables.filtered(
            trips=F.col("tm_loaded_utc_at") <= timestamp_literal(as_of)
        )
        run_day(tables_as_of, store, replace(run, as_of=as_of), alert)


@contextmanager
def shared_inputs(
    tables: Tables, store: ProgramStore, runs: Sequence[Run]
) -> Iterator[Tables]:
    """Yield the input tables for ``runs``, prefiltering the warehouse once if more than one run is pending.

    While prefiltered inputs are in use, other writers cannot add participants, whose trips would be missing.
    """
    completed_labels = run_log(store).labels()
    lookback_filters = [
        rules.in_lookback(run) for run in runs if run.label(JOB) not in completed_labels
    ]
    if len(lookback_filters) < 2:
        yield tables
        return
    tables.require(enrollment.INPUTS)
    with store.participants.claimed(), store.streamed_enrollments.claimed(), scratch_scope():
        enrolled = (
            store.participants.read()
            if store.participants.labels()
            else tables.participants
        )
        participants = union_all(enrolled, store.streamed_enrollments.read_unmerged())
        yield prefilter_inputs(tables, participants, reduce(or_, lookback_filters))


def daily_run(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
    alert: Sender | None = None,
) -> DataFrame:
    """Run the full pipeline for one day and return the updated participants."""
    store = ProgramStore(spark, store_dir)
    run_day(Tables(spark, source), store, run, alert)
    return store.participants.read()


def run_summary(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the metrics that the three jobs reported for a day, running it first if it has not completed."""
    store = ProgramStore(spark, store_dir)
    run_day(Tables(spark, source), store, run)
    return run_log(store).written(run.label(JOB)).select(*MEASURES)


def backfill_missed_days(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
    days: int = 3,
) -> DataFrame:
    """Backfill the last ``days`` days with the version 1 jobs after an outage and return each referral's status."""
    store = ProgramStore(spark, store_dir)
    catch_up(
        Tables(spark, source),
        store,
        run.under(Version.V1),
        run.today - timedelta(days=days - 1),
        run.today,
    )
    return store.participants.read().select(
        "applicant_id",
        "godfather_id",
        "dateline_dttm",
        *progress.PROGRESS_COLUMNS,
        "bonus_request_id",
        "created_at_utc",
        "updated_at_utc",
    )
