"""Shared streaming utilities and a reader for feeds (directories that continuously receive Parquet files)."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vouchline.functions.clock import interval_literal
from vouchline.plans.store import ProgramStore
from vouchline.sources import retention
from vouchline.sources.scratch import scratch_scope
from vouchline.sources.stored import StoredTable

LATENESS_THRESHOLD = timedelta(hours=48)
# Watermark delay: how far out of load-time order a feed may be before a trip stops waiting for its price.
MAX_OUT_OF_ORDER_DELAY = timedelta(hours=24)


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read existing and new Parquet files under ``path`` recursively as a stream."""
    return spark.readStream.schema(schema).parquet(str(path), recursiveFileLookup=True)


def is_late() -> Column:
    """Return a predicate for trips loaded too long after their start time to be included in a live view."""
    return F.col("tm_loaded_utc_at") - F.col("tm_start_utc_at") > interval_literal(
        LATENESS_THRESHOLD
    )


def for_each_batch(
    stream: DataFrame,
    store: ProgramStore,
    name: str,
    every: str | None,
    batch_handler: Callable[[DataFrame, str], None],
    state: Sequence[StoredTable] = (),
) -> DataStreamWriter:
    """Build a writer that calls ``batch_handler(batch_df, label)`` per micro-batch. Labels are stable across retries.

    ``every`` is the trigger interval, such as "1 minute"; without it, the query processes the available data and stops.
    Each batch first expires ``state`` table versions that only earlier batches needed, and cleans up its scratch data.
    """

    @scratch_scope()
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{name}-{batch_id}"
        for table in state:
            retention.retain_for_replay(table, label)
        batch_handler(batch_df, label)

    return (
        stream.writeStream.option(
            "checkpointLocation", f"{store.folder}/checkpoints/{name}"
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(run_batch)
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
