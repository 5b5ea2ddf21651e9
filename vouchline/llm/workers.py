"""Helpers for running Python UDFs over Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterable
from functools import cached_property
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import vouchline

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20
LONG_TEXT_THRESHOLD = 2**18
MAX_CACHE_BYTES = 96 * 2**20
BYTES_PER_ENTRY = 128
BYTES_PER_CHARACTER = 8


class WordCache(dict):
    """Caches ``compute`` results by word. At about ``limit`` bytes, evicts all but the oldest ``kept_share`` fraction.

    Frequent words tend to appear first, so keeping the oldest entries takes much less time and memory than LRU tracking.
    A cache that outlives its task should evict everything, since later texts may be in another language. The limit is
    in bytes rather than entries because, in a script without spaces, one word may be a whole paragraph.
    """

    def __init__(
        self, compute: Callable, limit: int = MAX_CACHE_BYTES, kept_share: float = 0.0
    ):
        super().__init__()
        self._compute = compute
        self._limit = limit
        self._kept = kept_share * limit
        self._held = 0

    def __missing__(self, word: str):
        if self._held >= self._limit:
            while self._held > self._kept:
                self._held -= BYTES_PER_ENTRY + BYTES_PER_CHARACTER * len(
                    self.popitem()[0]
                )
        self._held += BYTES_PER_ENTRY + BYTES_PER_CHARACTER * len(word)
        result = self[word] = self._compute(word)
        return result


class TaskLocal:
    """A lazily initialized per-task ``value``. Each task unpickles its own copy, so the value is freed with the task.

    Spark reuses Python workers, so anything cached for a worker's lifetime holds memory through all later stages.
    """

    def __init__(self, factory: Callable):
        self._build = factory

    @cached_property
    def value(self):
        return self._build()


def find_matches(text: str, pattern, **options) -> Iterable[str]:
    """Return the full text of each match of a compiled ``pattern``.

    Long texts are matched lazily: a list is faster, but takes many times the memory of the text.
    """
    if len(text) > LONG_TEXT_THRESHOLD or pattern.groups:
        return map(itemgetter(0), pattern.finditer(text, **options))
    return pattern.findall(text, **options)


def configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and add this library to the workers' ``PYTHONPATH``.

    A batch of texts takes many times more memory as Python objects. The path supports running from an uninstalled
    checkout; remote workers need the library shipped with ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(vouchline.__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def make_batch_udf(
    df: DataFrame, return_type: DataType, batch_fn: Callable[[pa.Array], pa.Array]
) -> Callable[..., Column]:
    """Create an Arrow UDF for ``df`` that applies ``batch_fn`` to each batch, then releases unused Arrow memory."""
    configure_workers(df.sparkSession)

    def process_batch(batch: pa.Array) -> pa.Array:
        result = batch_fn(batch)
        pa.default_memory_pool().release_unused()
        return result

    return F.arrow_udf(process_batch, return_type)


def make_scalar_udf(
    df: DataFrame, return_type: DataType, factory: Callable[[], Callable]
) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but apply a per-value function obtained by calling ``factory`` on the worker."""
    arrow_type = to_arrow_type(return_type)
    return make_batch_udf(
        df,
        return_type,
        lambda batch: pa.array(list(map(factory(), batch.to_pylist())), arrow_type),
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)
