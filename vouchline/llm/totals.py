"""Sum integer arrays across tasks, as one pass of an iterative fit.

Each task emits its nonzero cells and Spark sums them by index, so the collected result is the size of the model
regardless of the number of rows or tasks. Integer addition is order-independent, so the fit is deterministic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.llm.workers import configure_workers

CELL_SCHEMA = "place long, value long"


def sum_over_batches(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Call ``accumulate(batch, array)`` for each batch, with one zero-initialized array per task, and sum the arrays."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(batch, partial_sum)
        return iter(_cells(partial_sum).to_batches())

    configure_workers(df.sparkSession)
    return _sum_cells(df.mapInArrow(aggregate_partition, CELL_SCHEMA), shape)


def sum_over_groups(
    df: DataFrame,
    key_col: str,
    shape: tuple[int, ...],
    agg_fn: Callable[[pa.Table], np.ndarray],
) -> np.ndarray:
    """Apply ``agg_fn`` to each group of ``df`` and sum the results. Each group must be of bounded size."""

    def aggregate_group(group: pa.Table) -> pa.Table:
        return _cells(agg_fn(group))

    configure_workers(df.sparkSession)
    return _sum_cells(
        df.groupBy(key_col).applyInArrow(aggregate_group, CELL_SCHEMA), shape
    )


def _cells(array: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(array)
    return pa.table({"place": indices, "value": array.flat[indices]})


def _sum_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    sums = cells.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
