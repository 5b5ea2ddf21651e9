"""Send deduplicated alerts for failed jobs, rejected profiles and failed message deliveries.

Alerts use a dedicated sender, with the same signature as the message sender, and a separate delivery status table.
Job failures are reported immediately; all other alerts are collected from the store by ``send_alerts``.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators import alerts
from vouchline.operators.delivery import (
    DELIVERY_STATUS_SCHEMA,
    DELIVERY_BATCH_SIZE,
    Sender,
)
from vouchline.operators.messages import MESSAGES_SCHEMA
from vouchline.operators.relational import union_all
from vouchline.plans.exports import send_in_waves
from vouchline.plans.store import ProgramStore
from vouchline.sources.literals import create_local_df
from vouchline.sources.stored import KeyedTable, StoredTable

log = logging.getLogger(__name__)

ALERT_RAISED_NOTE = "An alert has been raised for this error."


def alert_statuses(store: ProgramStore) -> KeyedTable:
    return store.keyed_table(
        "alert_deliveries", DELIVERY_STATUS_SCHEMA, "event_key", exclusive=True
    )


@contextmanager
def alerting(
    job: str, as_of: datetime, store: ProgramStore, alert: Sender | None
) -> Iterator[None]:
    """If the block raises, send a job failure alert through ``alert`` (unless it is None) and re-raise.

    The alert is sent from this process and needs neither Spark nor the store. Recording its status does, so while they
    are unavailable a failed retry resends it with the same key. When blocks are nested, only the innermost alerts.
    """
    try:
        yield
    except Exception as error:
        if alert is not None and ALERT_RAISED_NOTE not in getattr(
            error, "__notes__", ()
        ):
            _queue_and_send_alert(
                alerts.build_job_failure_alert(job, as_of, error), store, alert
            )
            error.add_note(ALERT_RAISED_NOTE)
        raise


def send_alerts(
    store: ProgramStore,
    alert: Sender,
    senders: int | None = None,
    batch_size: int = DELIVERY_BATCH_SIZE,
) -> DataFrame:
    """Send pending alerts and return the delivery statuses of all alerts.

    Covers rejected profiles, failed deliveries of profile updates and bonus triggers, and job failures whose immediate
    alert could not be sent. Run this after each delivery.
    """
    outbox = union_all(
        _unsent_job_alerts(store).read(),
        alerts.held_back(store.rejected_profiles.read()),
        alerts.build_delivery_failure_alerts(store.deliveries.read()),
    )
    return send_in_waves(outbox, alert, alert_statuses(store), senders, batch_size)


def _unsent_job_alerts(store: ProgramStore) -> StoredTable:
    return store.table("unsent_job_alerts", MESSAGES_SCHEMA)


def _queue_and_send_alert(
    message: alerts.Message, store: ProgramStore, alert: Sender
) -> None:
    statuses, (event_key, _, recipient_id, payload) = alert_statuses(store), message
    with _log_and_suppress_errors(f"look up {event_key}"):
        if (
            not statuses.read()
            .where((F.col("event_key") == event_key) & (F.col("status") == "sent"))
            .isEmpty()
        ):
            return
    with _log_and_suppress_errors(f"send {event_key}"):
        response = alert(event_key, recipient_id, payload)
        with _log_and_suppress_errors(f"record {event_key}"):
            status_row = (
                event_key,
                recipient_id,
                "sent",
                1,
                None,
                None if response is None else str(response),
            )
            statuses.append(
                create_local_df(store.spark, [status_row], DELIVERY_STATUS_SCHEMA),
                "attempt",
            )
        return
    with _log_and_suppress_errors(f"queue {event_key}"):
        _unsent_job_alerts(store).append_new(
            create_local_df(store.spark, [message], MESSAGES_SCHEMA),
            "event_key",
            "queued",
        )


@contextmanager
def _log_and_suppress_errors(step: str) -> Iterator[None]:
    """Log and suppress exceptions so that an alerting failure never masks the original error."""
    try:
        yield
    except Exception:
        log.exception("could not %s", step)
