"""Pay bonuses for achieved referrals continuously from a feed of participant rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vouchline.operators.bonuses import owed_legs
from vouchline.plans.pay import book
from vouchline.plans.store import ProgramStore
from vouchline.settings import Run
from vouchline.sources.tables import Tables
from vouchline.streaming import feeds


def start(
    participants: DataFrame,
    tables: Tables,
    store: ProgramStore,
    run: Run,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a stream that records each micro-batch's payments using the same logic as the payment job.

    Payments are deduplicated against the ledger, so a row can safely be redelivered at any time. When ``every`` is
    set, payments are stamped with the current time.
    """
    store.ledger.initialize(tables.bonus_requests)

    def record_payments(batch_df: DataFrame, label: str) -> None:
        book(owed_legs(batch_df, run.now() if every else run), store, run, label)

    return [
        feeds.for_each_batch(
            participants, store, "ledger", every, record_payments
        ).start()
    ]


def read_streamed_payments(store: ProgramStore) -> DataFrame:
    """Return the ledger rows written by the stream."""
    return store.ledger.written(
        *(label for label in store.ledger.labels() if label.startswith("ledger-"))
    )
