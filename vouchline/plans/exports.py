"""Write the outboxes and the cohort export, and deliver queued messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions.clock import timestamp_literal
from vouchline.operators import bonuses, messages
from vouchline.operators.delivery import (
    DELIVERY_BATCH_SIZE,
    Sender,
    attempt_delivery,
    split_into_batches,
    get_undelivered_messages,
)
from vouchline.operators.profiles import Role, union_both_roles, is_incomplete, profiles
from vouchline.operators.relational import union_all
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.scratch import materialize_with_metrics, scratch_scope
from vouchline.sources.stored import KeyedTable
from vouchline.sources.tables import Source, Tables

PROFILES_JOB = "profiles"


def export_cohort(participants: DataFrame, store: ProgramStore, run: Run) -> None:
    """Overwrite the cohort documents."""
    store.cohort.replace(
        messages.cohort_documents(participants, run.cohort), run.label("cohort")
    )


def has_cohort(store: ProgramStore, run: Run) -> bool:
    """Return whether the latest cohort export attempt was committed and belongs to this run."""
    cohort = store.cohort
    return (
        cohort.last_label() == run.label("cohort")
        and cohort.attempts()[-1] in cohort.commits()
    )


@scratch_scope()
def export_profiles(participants: DataFrame, store: ProgramStore, run: Run) -> None:
    """Queue this run's update for each complete profile of any size, quarantine the rest and report the counts."""
    store.pin_version(run)
    label = run.label(PROFILES_JOB)
    if store.job_log.has(label):
        return
    all_profiles, metrics = materialize_with_metrics(
        union_both_roles(lambda role: profiles(participants, role, run.version)),
        profile_updates=F.count_if(~is_incomplete()),
        rejected_profiles=F.count_if(is_incomplete()),
    )
    complete_by_role = {
        role: all_profiles.where(
            (F.col("profile_role") == role.value) & ~is_incomplete()
        )
        for role in Role
    }
    updates = union_all(
        *(messages.profile_updates(complete_by_role[role], role, run) for role in Role)
    )
    rejected = all_profiles.where(is_incomplete()).withColumn(
        "as_of", timestamp_literal(run.as_of)
    )
    run_concurrently(
        store.spark,
        lambda: store.profile_outbox.append_once(updates, label),
        lambda: store.rejected_profiles.append_once(rejected, label),
    )
    store.report(PROFILES_JOB, run, metrics)


def deliver(
    outbox: DataFrame,
    send: Sender,
    store: ProgramStore,
    senders: int | None = None,
    wave_size: int = DELIVERY_BATCH_SIZE,
) -> DataFrame:
    """Send the messages not yet recorded as sent, record the results and return all delivery statuses.

    ``senders`` is the number of tasks that call ``send`` concurrently, for rate-limited services. Results are committed
    after each batch of ``wave_size`` messages, so restarting an interrupted delivery resends at most one batch.
    """
    return send_in_waves(outbox, send, store.deliveries, senders, wave_size)


@scratch_scope()
def send_in_waves(
    outbox: DataFrame,
    send: Sender,
    statuses: KeyedTable,
    senders: int | None,
    wave_size: int,
) -> DataFrame:
    """Like ``deliver``, but with any status table. Concurrent deliveries are rejected to prevent duplicate sends."""
    num_partitions = senders or statuses.spark.sparkContext.defaultParallelism
    with statuses.claimed():
        for batch in split_into_batches(
            get_undelivered_messages(outbox, statuses.read()), wave_size
        ):
            statuses.append(
                attempt_delivery(batch.repartition(num_partitions, "event_key"), send),
                "attempt",
            )
    return statuses.read()


def profile_outbox(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Queue one profile update per complete referrer or applicant profile."""
    store = ProgramStore(spark, store_dir)
    export_profiles(Tables(spark, source).participants, store, run)
    return store.profile_outbox.written(run.label(PROFILES_JOB))


def bonus_outbox(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Queue a "bonus granted" trigger for each payable leg that has none yet, and return the outbox."""
    outbox = ProgramStore(spark, store_dir).bonus_outbox
    legs = bonuses.accepted_legs(
        bonuses.owed_legs(Tables(spark, source).participants, run)
    )
    outbox.append_new(
        messages.bonus_triggers(legs, run.campaigns), "event_key", run.label("notify")
    )
    return outbox.read()


def cohort_export(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Export all applicants ever enrolled as JSON documents for the analytics service, and return the exported ids."""
    store = ProgramStore(spark, store_dir)
    export_cohort(Tables(spark, source).participants, store, run)
    documents = store.cohort.read()
    return documents.selectExpr(
        "explode(ids) AS applicant_id", "name AS cohort_name", "id_type", "document_no"
    )
