"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss.

An intermediate result is deleted when its enclosing ``scratch_scope`` exits. Each job and micro-batch opens its own
scope, so a long-running process holds no more scratch data than a single batch does. A report's intermediate results
have no scope, because the caller has yet to evaluate the report from them, and are kept until the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from vouchline.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may fall back on a temporary one."""
    spark_context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="vouchline-"))
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate results materialized in a block or decorated function when it exits, even on failure.

    Anything that reads them must be evaluated inside the scope. Scopes can be nested and are isolated between threads.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Unlike ``checkpoint()``, writing a table gives downstream joins accurate size statistics and allows column pruning.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    return _store(rows, _scope.get(), partition_by)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics collected in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute()``, then delete the intermediate results it created."""
    outer_scope = _scope.get()
    with scratch_scope():
        return _store(compute(), outer_scope)


def apply_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order, materializing each output and deleting it once the next stage has consumed it."""
    if not stages:
        return rows
    return materialize_result(lambda: stages[-1](apply_stages(rows, stages[:-1])))


def _store(
    rows: DataFrame, scope: ExitStack | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    folder = folders.reserve_path(spark, new_scratch_path(spark, "step"))
    try:
        rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    finally:
        if scope is None:
            folders.remove_own(spark, folder, at_exit=True)
        else:
            scope.callback(folders.remove_own, spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)
