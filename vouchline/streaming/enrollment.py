"""Enroll referred drivers as their first trips arrive. There is no lookback window, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vouchline.functions.choices import sort_key
from vouchline.operators import enrollment
from vouchline.operators.messages import enrollment_triggers
from vouchline.operators.relational import union_all
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables
from vouchline.streaming import feeds
from vouchline.streaming.backfill import DEFAULT_BATCHES, Backfill
from vouchline.streaming.invitations import InvitationIndex


def start(
    first_trips: DataFrame,
    tables: Tables,
    store: ProgramStore,
    run: Run,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a stream that upserts each new applicant's top-ranked candidate and notifies the referrer once.

    A candidate replaces the stored row only if it takes precedence, so arrival order does not matter. When ``every``
    is set, each micro-batch reloads the other tables and stamps rows with the current time.

    The next enrollment job merges these rows into the participants table, after which the stream ignores them. That
    job and each micro-batch lock the stream's table, so they run serially if both are configured to wait for locks.
    """
    table = store.streamed_enrollments
    index = InvitationIndex(store, tables)

    def enroll_batch(batch_df: DataFrame, label: str) -> None:
        inputs, batch_run = (tables.reopened(), run.now()) if every else (tables, run)
        if index.catch_up(inputs):
            candidates = materialize(
                enrollment.invited_participants(
                    batch_df, index.of_drivers(batch_df), inputs, batch_run
                )
            )
        else:
            candidates = materialize(
                _scan_warehouse_invitations(batch_df, inputs, store, batch_run)
            )
        precedence = sort_key(*enrollment.PRECEDENCE)
        existing = table.read_keys(candidates).select(
            "applicant_id", precedence.alias("held")
        )
        upserts = candidates.join(existing, "applicant_id", "left").where(
            F.isnull("held") | (precedence < F.col("held"))
        )
        table.append_once(upserts, label)
        store.enrollment_outbox.append_new(
            enrollment_triggers(table.written(label), run.campaigns), "event_key", label
        )

    def enroll_batch_with_lock(batch_df: DataFrame, label: str) -> None:
        with table.claimed():
            enroll_batch(batch_df, label)

    return [
        feeds.for_each_batch(
            first_trips,
            store,
            "enrollment",
            every,
            enroll_batch_with_lock,
            state=[table],
        ).start()
    ]


def backfill_enrollment(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay all first trips, regardless of date, through the enrollment stream and return the enrolled applicants."""
    tables = Tables(spark, source, *enrollment.INPUTS)
    store = ProgramStore(spark, store_dir)
    backfill = Backfill(store, "enrollment", tables.first_trips)
    backfill.run(
        lambda first_trips: start(first_trips, tables, store, run),
        batches,
        arrival="sk_journey",
    )
    return store.streamed_enrollments.read().select(
        "applicant_id",
        "godfather_id",
        "first_do_journey_id",
        "first_do_local_dttm",
        "dateline_dttm",
        "first_do_region_id",
        "conditions_required_do",
    )


def _scan_warehouse_invitations(
    first_trips: DataFrame, tables: Tables, store: ProgramStore, run: Run
) -> DataFrame:
    """Return the same rows as the index lookup by scanning drivers, applications and users, shuffling only matches."""
    referrals = materialize(
        enrollment.referrals(
            enrollment.prefilter_referral_inputs(first_trips, tables),
            run,
            dated=F.lit(True),
        )
    )
    existing_participants = union_all(
        tables.participants, store.participants.read()
    ).join(referrals, "applicant_id", "left_semi")
    return enrollment.new_participants(
        referrals,
        enrollment.get_applicant_accounts(referrals, tables.users),
        existing_participants,
        run,
    )
