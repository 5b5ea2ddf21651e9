"""Deliver outbox messages from the executors through a caller-supplied sender."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.operators.sequences import number_rows
from vouchline.sources.schemas import INT, STRING, schema
from vouchline.sources.scratch import materialize, materialize_with_metrics

Sender = Callable[[str, str, str], object]

DELIVERY_STATUS_SCHEMA = schema(
    event_key=STRING,
    recipient_id=STRING,
    status=STRING,
    runs_tried=INT,
    last_error=STRING,
    receipt=STRING,
)
DELIVERY_BATCH_SIZE = 100_000


def get_undelivered_messages(outbox: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the messages not recorded as sent, with the attempt count and last error from earlier runs."""
    history = statuses.drop("recipient_id", "receipt")
    messages = outbox.select("event_key", "recipient_id", "payload")
    return (
        messages.join(history, "event_key", "left")
        .where("status IS DISTINCT FROM 'sent'")
        .drop("status")
    )


def split_into_batches(messages: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of ``batch_size`` messages, then any remainder, partitioned so each reads only its own payloads.

    Messages are ordered by a hash of their key, which gives every batch a similar mix of kinds and recipients.
    """
    if batch_size < 1:
        raise ValueError("a wave holds at least one message")
    pending, metrics = materialize_with_metrics(
        messages.withColumn("wave", F.lit(0)), count=F.count("*")
    )
    num_batches = math.ceil(metrics["count"] / batch_size)
    if num_batches > 1:
        hashed = pending.withColumn("lot", F.md5("event_key"))
        numbered = number_rows(
            hashed, [], ["lot", "event_key"], F.substring("lot", 1, 4), "place"
        )
        batched = numbered.withColumn(
            "wave", F.expr(f"(place - 1) DIV {batch_size}")
        ).select(pending.columns)
        pending = materialize(batched.hint("rebalance", "wave"), partition_by=["wave"])
    for batch_id in range(num_batches):
        yield pending.where(F.col("wave") == batch_id).drop("wave")


def attempt_delivery(messages: DataFrame, send: Sender) -> DataFrame:
    """Call ``send(event_key, recipient_id, payload)`` for each ``get_undelivered_messages`` row and return its status.

    The sender signals failure by raising, which does not block other messages. Its return value, such as the service
    response, is stored as ``receipt``. Messages are sent every time the result is evaluated, including on task
    retries, so delivery is at-least-once and the receiver should deduplicate on ``event_key``.
    """

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [None] * len(batch)
            receipts = [None] * len(batch)
            for index, message in enumerate(batch.to_pylist()):
                try:
                    response = send(
                        message["event_key"],
                        message["recipient_id"],
                        message["payload"],
                    )
                except Exception as error:
                    errors[index] = str(error) or type(error).__name__
                else:
                    receipts[index] = None if response is None else str(response)
            string_type = batch.schema.field("event_key").type
            results = batch.drop_columns("payload").append_column(
                "error", pa.array(errors, string_type)
            )
            yield results.append_column("receipt", pa.array(receipts, string_type))

    result_schema = schema(
        messages.drop("payload").schema, error=STRING, receipt=STRING
    )
    return messages.mapInArrow(send_batches, result_schema).selectExpr(
        "event_key",
        "recipient_id",
        "if(error IS NULL, 'sent', 'failed') AS status",
        "coalesce(runs_tried, 0) + 1 AS runs_tried",
        "coalesce(error, last_error) AS last_error",
        "receipt",
    )
