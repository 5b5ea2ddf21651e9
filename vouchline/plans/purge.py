"""The purge job: erase PII past its retention period from the participants, their history and the ledger."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.erasure import (
    PII_COLUMNS,
    erase,
    flag_payments,
    flag_referrals,
    retired_applicants,
)
from vouchline.operators.history import merge_periods, with_period_ids
from vouchline.operators.relational import union_all
from vouchline.plans.enroll import notify_referrers
from vouchline.plans.history import get_history_table, record_daily_snapshots
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources import retention
from vouchline.sources.stored import StoredTable
from vouchline.sources.tables import Source, Tables

log = logging.getLogger(__name__)

INPUT_TABLES = ("participants", "bonus_requests")
RETENTION_DAYS = 30
OUTPUT_COLUMNS = (
    "applicant_id",
    "godfather_id",
    *PII_COLUMNS,
    "id",
    "referral_bonus_id",
    "amount",
    "explanation",
)


def purge(
    tables: Tables, store: ProgramStore, run: Run, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Erase the PII of applicants retired more than ``retention_days`` ago, and expire all earlier table versions.

    Rows are retained, so nobody can be enrolled or paid twice. Each table is overwritten atomically, and a rerun
    completes an interrupted purge. A table that is not yet in the store is purged before it is first written.

    Returns the directories written by an earlier process that still contain erased values, for the store's owner to
    delete. Run this between daily runs: a run in progress needs the earlier versions and would have to start over.
    """
    if retention_days < 0:
        raise ValueError("the retention cannot be negative")
    tables.require(INPUT_TABLES)
    job = f"purge_after_{retention_days}_days"
    label = run.label(job)
    history = get_history_table(store)
    with store.participants.claimed(), store.ledger.claimed(), history.claimed():
        notify_referrers(store, run)
        participants = (
            store.participants.read()
            if store.participants.labels()
            else tables.participants
        )
        ledger = store.ledger.read() if store.ledger.labels() else tables.bonus_requests
        retired = _get_expired_applicants(participants, run, retention_days)
        if history.labels():
            record_daily_snapshots(store)
            _overwrite_and_expire_history(
                history,
                with_period_ids(
                    merge_periods(erase(flag_referrals(history.read(), retired)))
                ),
                label,
            )
        _overwrite_and_expire_history(
            store.ledger,
            erase(flag_payments(ledger, participants, retired), ["explanation"]),
            label,
        )
        _overwrite_and_expire_history(
            store.participants, erase(flag_referrals(participants, retired)), label
        )

    if not store.job_log.has(label):
        flagged_tables = _flag_rows_to_purge(store, run, retention_days)
        store.report(
            job,
            run,
            {
                f"erased_{name}": df.where("erased").count()
                for name, df in flagged_tables.items()
            },
        )
    leftover_dirs = [
        path
        for table in (store.participants, store.ledger, history)
        for path in retention.leftovers(table)
    ]
    for path in leftover_dirs:
        log.warning(
            "remove %s, which an earlier process wrote and which may hold erased values",
            path,
        )
    return leftover_dirs


def purge_personal_data(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Erase names and emails past the retention period, and return all resulting participant and ledger rows."""
    store = ProgramStore(spark, store_dir)
    purge(Tables(spark, source), store, run, retention_days)
    tagged_dfs = (
        df.withColumn("table_name", F.lit(name))
        for name, df in _flag_rows_to_purge(store, run, retention_days).items()
    )
    return union_all(*tagged_dfs).select("table_name", "erased", *OUTPUT_COLUMNS)


def _get_expired_applicants(
    participants: DataFrame, run: Run, retention_days: int
) -> DataFrame:
    return retired_applicants(
        participants, before=run.as_of - timedelta(days=retention_days)
    )


def _overwrite_and_expire_history(
    table: StoredTable, df: DataFrame, label: str
) -> None:
    if not table.has(label):
        table.replace(df, label)
    retention.retain_labels(table, [label])


def _flag_rows_to_purge(
    store: ProgramStore, run: Run, retention_days: int
) -> dict[str, DataFrame]:
    """Return the stored participants and ledger by table name, flagging the rows in scope for the purge."""
    participants = store.participants.read()
    retired = _get_expired_applicants(participants, run, retention_days)
    return {
        "participants": flag_referrals(participants, retired),
        "bonus_requests": flag_payments(store.ledger.read(), participants, retired),
    }
