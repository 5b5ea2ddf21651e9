"""Replay historical data through a stream in its original arrival order.

The data is written in a few large batches to feed tables in the store. Both the batch boundaries and the delivered
batches are persisted, so a restarted backfill resumes where it stopped.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.sources.schemas import STRING, schema
from vouchline.streaming.feeds import await_queries, read_feed

DEFAULT_BATCHES = 3

StreamStarter = Callable[..., Sequence[StreamingQuery]]


class Backfill:
    """A resumable backfill of the stream ``name``, which takes one streaming DataFrame for each of ``history_dfs``."""

    def __init__(self, store: ProgramStore, name: str, *history_dfs: DataFrame):
        self._spark = store.spark
        self._histories = history_dfs
        self._cuts = store.table(
            f"backfills/{name}/cuts", schema(cuts=ArrayType(STRING))
        )
        self._feeds = [
            store.table(f"backfills/{name}/feed{i}", df.schema)
            for i, df in enumerate(history_dfs)
        ]

    def ranges(self, arrival: str, num_batches: int) -> list[Column]:
        """Return consecutive range predicates on ``arrival`` that split the first input into roughly equal batches."""
        quantiles = F.percentile_approx(
            arrival, [i / num_batches for i in range(num_batches)], 100
        )
        self._cuts.initialize(
            self._histories[0].agg(quantiles.cast("array<string>").alias("cuts"))
        )
        boundaries = (self._cuts.read().first().cuts or [])[1:]
        above_bounds = [
            F.col(arrival)
            > F.lit(bound).cast(self._histories[0].schema[arrival].dataType)
            for bound in boundaries
        ]
        return [
            lower & ~upper
            for lower, upper in pairwise([F.lit(True), *above_bounds, F.lit(False)])
        ]

    def deliver(
        self, start_queries: StreamStarter, range_predicates: Sequence[Column]
    ) -> None:
        """For each range in order, append its rows to the feeds and run the streaming queries until they catch up."""
        for batch_index, predicate in enumerate(range_predicates):
            append_tasks = (
                partial(
                    feed.append_once,
                    history_df.where(predicate),
                    f"delivery-{batch_index}",
                )
                for feed, history_df in zip(self._feeds, self._histories, strict=True)
            )
            run_concurrently(self._spark, *append_tasks)
            await_queries(
                start_queries(
                    *(
                        read_feed(self._spark, feed.folder, feed.schema)
                        for feed in self._feeds
                    )
                )
            )

    def run(
        self,
        start_queries: StreamStarter,
        num_batches: int = DEFAULT_BATCHES,
        arrival: str = "tm_loaded_utc_at",
    ) -> None:
        self.deliver(start_queries, self.ranges(arrival, num_batches))
