"""Maintain participant history, which supports point-in-time queries and allows old snapshots to be expired.

Every refresh and payment run writes a full snapshot of the table. The history stores only each day's changes.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from vouchline.operators.history import (
    PERIODS_SCHEMA,
    changed_periods,
    snapshot_as_of,
    with_period_ids,
)
from vouchline.plans import daily, pay
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources import retention
from vouchline.sources.schemas import schema
from vouchline.sources.stored import KeyedTable
from vouchline.sources.tables import Source, Tables


def get_history_table(store: ProgramStore) -> KeyedTable:
    history_schema = schema(PERIODS_SCHEMA, period_id=BinaryType())
    return store.keyed_table(
        "participant_history", history_schema, "period_id", exclusive=True
    )


def record_snapshot(
    store: ProgramStore, participants: DataFrame, as_of: datetime
) -> None:
    """Atomically record the snapshot taken at ``as_of``. Recording the same timestamp again is a no-op."""
    history = get_history_table(store)
    label = Run(as_of).label(daily.JOB)
    with history.claimed():
        recorded_labels = {
            name for name in history.labels() if name.startswith(daily.JOB)
        }
        if label in recorded_labels:
            return
        if label < max(recorded_labels, default=""):
            raise ValueError(f"the history already goes beyond {as_of}")
        history.append(
            with_period_ids(
                changed_periods(history.read_unmerged(), participants, as_of)
            ),
            label,
        )


def record_daily_snapshots(store: ProgramStore) -> list[str]:
    """Record the initial participants snapshot and that of each completed day, and return their labels in order."""
    history = get_history_table(store)
    commits = store.participants.commits()
    unexpired_labels = {commit.label for commit in commits if not commit.is_expired}
    initial_labels = [
        commit.label for commit in commits[:1] if commit.label in unexpired_labels
    ]
    completed_run_times = sorted(
        row.as_of for row in daily.run_log(store).read().select("as_of").collect()
    )
    as_of_by_label = {
        label: as_of
        for as_of in completed_run_times
        if (label := Run(as_of).label(pay.JOB)) in unexpired_labels
    }
    with history.claimed():
        if initial_labels:
            initial_periods = changed_periods(
                history.read(), store.participants.written(*initial_labels), as_of=None
            )
            history.initialize(with_period_ids(initial_periods))
        for label, as_of in as_of_by_label.items():
            record_snapshot(store, store.participants.written(label), as_of)
    return [*initial_labels, *as_of_by_label]


def archive(store: ProgramStore, keep: int = 1) -> None:
    """Update the history, then expire all but the latest ``keep`` days' snapshots of the tables overwritten daily.

    The latest day is always retained, along with anything written since by an incomplete day.
    """
    with store.participants.claimed():
        retention.retain_labels(
            store.participants, record_daily_snapshots(store)[-max(keep, 1) :]
        )
        for table in (store.staged_trips, store.region_zones, store.cohort):
            retention.retain_latest_versions(table, keep)


def participants_as_of(store: ProgramStore, as_of: datetime) -> DataFrame:
    """Rebuild the participants from the history for the last day recorded by ``as_of``, without update timestamps."""
    return snapshot_as_of(get_history_table(store).read(), as_of)


def participant_history(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
    days: int = 3,
    keep: int = 1,
) -> DataFrame:
    """Run the version 1 jobs for the last ``days`` days, archive each, and return every record's validity periods."""
    tables = Tables(spark, source)
    store = ProgramStore(spark, store_dir)
    runs = [
        replace(run, as_of=run.as_of - timedelta(days=days_ago))
        for days_ago in reversed(range(days))
    ]
    with daily.shared_inputs(tables, store, runs) as inputs:
        for day in (day_run.today for day_run in runs):
            daily.catch_up(inputs, store, run.under(Version.V1), day, day)
            archive(store, keep)
    return get_history_table(store).read().select(PERIODS_SCHEMA.names)
