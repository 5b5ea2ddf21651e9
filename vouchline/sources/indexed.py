"""A growing table that supports key existence checks and maximum id lookups without a full table scan.

The outbox must not contain duplicate messages, nor the ledger duplicate payments, so a stream checks both in every
batch. Older commits are therefore covered by *summary tables*: a hash-bucketed key index, from which a batch reads only
the buckets it needs, and a single row holding the maximum id. Only the later, unindexed commits are scanned.

A summary's labels identify the commits it covers. It is valid only while the table's active commits start with exactly
those, so neither an interrupted update nor a table replacement can cause incorrect results.
"""

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchline.operators.prefilter import estimate_size_bytes
from vouchline.operators.relational import exclude_existing_keys
from vouchline.sources import retention
from vouchline.sources.bucketed import BucketedTable
from vouchline.sources.stored import Commit, StoredTable, get_active_commits

UNINDEXED_BYTES_SETTING = "spark.vouchline.unindexedBytes"
DEFAULT_UNINDEXED_BYTES = 32 * 2**20
MAX_UNINDEXED_WRITES = 30
COVERAGE_LABEL_PATTERN = re.compile(r"first-(\d+)-[0-9a-f]+")


class IndexedTable(StoredTable):
    """A stored table whose lookups scan a bounded number of recent commits and use a summary table for the rest."""

    def append_new(self, df: DataFrame, key: str, label: str) -> None:
        with self._guarded():
            self.append(self.lacking(df, key), label)

    def lacking(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is null or not in the table."""
        index = self.index(key)
        return exclude_existing_keys(
            df, self._with_tail(index, lambda: index.read_keys(df)), key
        )

    def greatest(self, column: str) -> DataFrame:
        """Return a single row with the maximum of ``column``, which is null if the column has no values."""
        summary = _MaxValueTable(
            self.spark,
            f"{self.folder}_greatest_{column}",
            StructType([self.schema[column]]),
        )
        return _aggregate_max(self._with_tail(summary.claimed_with(self), summary.read))

    def index(self, key: str) -> BucketedTable:
        index = BucketedTable(
            self.spark, f"{self.folder}_by_{key}", StructType([self.schema[key]]), [key]
        )
        return index.claimed_with(self)

    def _with_tail(
        self, summary: StoredTable, read_summary: Callable[[], DataFrame]
    ) -> DataFrame:
        """Combine the summary, if valid, with the unindexed values, updating it if they exceed the threshold."""
        commits = get_active_commits(self.commits())
        covered_count = _count_covered_commits(summary, commits)
        unindexed_df = self._load(commits[covered_count:])
        values_df = unindexed_df.select(summary.schema.names)
        if not self._is_long(unindexed_df, len(commits) - covered_count):
            return values_df.union(read_summary()) if covered_count else values_df
        write_summary = summary.append if covered_count else summary.replace
        write_summary(values_df.dropna().distinct(), _build_coverage_label(commits))
        retention.retain_labels(summary, [summary.last_label()])
        return read_summary()

    def _is_long(self, unindexed_df: DataFrame, num_writes: int) -> bool:
        max_bytes = int(
            self.spark.conf.get(UNINDEXED_BYTES_SETTING, str(DEFAULT_UNINDEXED_BYTES))
        )
        return num_writes > MAX_UNINDEXED_WRITES or (
            num_writes > 0 and estimate_size_bytes(unindexed_df) > max_bytes
        )


class _MaxValueTable(StoredTable):
    """A single-column table that stores only the maximum value written to it."""

    def replace(self, df: DataFrame, label: str = "full") -> None:
        super().replace(_aggregate_max(df), label)

    def append(self, df: DataFrame, label: str) -> None:
        self.replace(df.union(self.read()), label)


def _aggregate_max(df: DataFrame) -> DataFrame:
    (column,) = df.columns
    return df.agg(F.max(column).alias(column))


def _build_coverage_label(commits: Sequence[Commit]) -> str:
    commit_names = "/".join(commit.name for commit in commits)
    return (
        f"first-{len(commits)}-{hashlib.sha256(commit_names.encode()).hexdigest()[:16]}"
    )


def _count_covered_commits(summary: StoredTable, commits: Sequence[Commit]) -> int:
    """Return how many commits the summary covers, starting from the oldest, or 0 if it is missing or invalid."""
    matches = (
        COVERAGE_LABEL_PATTERN.fullmatch(commit.label)
        for commit in reversed(summary.commits())
    )
    latest_match = next(filter(None, matches), None)
    count = int(latest_match[1]) if latest_match else 0
    return (
        count
        if count and latest_match[0] == _build_coverage_label(commits[:count])
        else 0
    )
