"""File-based output tables with atomic writes.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and a failed append can leave partial
output behind. Here every write goes to its own numbered subfolder, which becomes visible to readers only once it is
committed with a success marker. Nothing is ever overwritten, and old versions remain until ``retention`` expires them.

Each commit has a label that identifies, for example, a run or micro-batch, so a restarted job can skip completed work.
"""

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchline.operators.prefilter import (
    is_broadcast_anyway,
    bloom_prefilter,
    bloom_anti_join,
)
from vouchline.operators.relational import (
    first_per_key,
    build_range_predicate,
    exclude_existing_keys,
)
from vouchline.sources import folders
from vouchline.sources.claims import Claim, claimed
from vouchline.sources.literals import create_empty_df
from vouchline.sources.schemas import BOOLEAN, INT, schema

COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-(replace|append|fold)-([\w.-]+)")
EXPIRED_MARKER_PREFIX = "_expired-"
SUPERSEDES = {
    "append": (),
    "fold": ("append",),
    "replace": ("append", "fold", "replace"),
}
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Commit(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str
    is_expired: bool

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class VersionExpiredError(LookupError):
    """Raised when the requested rows belong to an expired commit."""


def get_active_commits(commits: Iterable[Commit]) -> list[Commit]:
    """Return the commits not superseded by a later one. ``commits`` must be ordered oldest first."""
    active: list[Commit] = []
    for commit in commits:
        active = [
            earlier for earlier in active if earlier.kind not in SUPERSEDES[commit.kind]
        ] + [commit]
    return active


def get_readable_folders(commits: Sequence[Commit]) -> list[str]:
    for commit in commits:
        if commit.is_expired:
            raise VersionExpiredError(commit.folder)
    return [commit.folder for commit in commits]


class StoredTable:
    """A table consisting of its latest committed replacement and all appends committed after it.

    Concurrent writers are not supported. An ``exclusive`` table enforces this with a lock, so a second writer fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_schema: StructType,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        exclusive: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = table_schema
        self._file_schema = table_schema
        self._file_format = file_format
        self._partition_by = list(partition_by)
        self._exclusive = exclusive
        self._claimed_folder = folder
        self._complete: set[str] = set()

    def claimed(self) -> AbstractContextManager[Claim]:
        """Lock an exclusive table against other writers. Hold the lock for the whole read-modify-write cycle."""
        return claimed(self.spark, self._claimed_folder)

    def claimed_with(self, owner: "StoredTable") -> Self:
        """Share ``owner``'s write lock, so that a writer acquires and loses access to both tables together."""
        self._exclusive, self._claimed_folder = owner._exclusive, owner._claimed_folder
        return self

    def labels(self) -> set[str]:
        return {commit.label for commit in self.commits()}

    def last_label(self) -> str | None:
        return next((commit.label for commit in reversed(self.commits())), None)

    def has(self, label: str) -> bool:
        return label in self.labels()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the first commit labelled ``before``.

        Later writes do not affect the returned DataFrame.
        """
        return self._load(self._visible(before))

    def written(self, *labels: str) -> DataFrame:
        """Return the rows written under any of ``labels``."""
        return self._load(
            [commit for commit in self.commits() if commit.label in labels]
        )

    def written_by(self, job_name: str) -> DataFrame:
        """Return the rows from all unexpired commits of a job or stream."""
        unexpired_labels = (
            commit.label for commit in self.commits() if not commit.is_expired
        )
        return self.written(
            *(label for label in unexpired_labels if label.startswith(f"{job_name}-"))
        )

    def initialize(self, df: DataFrame) -> None:
        """Write the table's initial contents if it has no commits yet."""
        with self._guarded():
            if not self.commits():
                self.replace(df, "initial")

    def replace(self, df: DataFrame, label: str = "full") -> None:
        self._commit(df, "replace", label)

    def append(self, df: DataFrame, label: str) -> None:
        self._commit(df, "append", label)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append idempotently, skipping the write if a commit with this label already exists."""
        with self._guarded():
            if not self.has(label):
                self.append(df, label)

    def append_new(self, df: DataFrame, key: str, label: str) -> None:
        """Append the rows whose ``key`` is not already in the table."""
        with self._guarded():
            self.append(exclude_existing_keys(df, self.read(), key), label)

    def compact(self) -> None:
        """Rewrite the table as a single replacement, so that readers no longer open many small appends."""
        with self._guarded():
            self.replace(self.read(), "compacted")

    def attempts(self) -> list[Commit]:
        """Return all write attempts, committed or not, oldest first."""
        names = set(folders.children(self.spark, self.folder))
        matches = filter(
            None,
            map(
                COMMIT_FOLDER_PATTERN.fullmatch,
                {name.removeprefix(EXPIRED_MARKER_PREFIX) for name in names},
            ),
        )
        return sorted(
            Commit(
                int(m[1]),
                m[2],
                m[3],
                f"{self.folder}/{m[0]}",
                EXPIRED_MARKER_PREFIX + m[0] in names,
            )
            for m in matches
        )

    def commits(self) -> list[Commit]:
        """Return all committed writes, including expired ones."""
        attempts = self.attempts()
        for attempt in (
            attempt for attempt in attempts if attempt.folder not in self._complete
        ):
            if attempt.is_expired or folders.exists(
                self.spark, f"{attempt.folder}/_SUCCESS"
            ):
                self._complete.add(attempt.folder)
        return [attempt for attempt in attempts if attempt.folder in self._complete]

    def _visible(self, before: str | None) -> list[Commit]:
        return get_active_commits(
            takewhile(lambda commit: commit.label != before, self.commits())
        )

    def _next_number(self) -> int:
        return max((attempt.number for attempt in self.attempts()), default=0) + 1

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        return (
            self._open(get_readable_folders(commits))
            if commits
            else create_empty_df(self.spark, self._file_schema)
        )

    def _open(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, self._file_format, self._file_schema)

    def _guarded(self) -> AbstractContextManager[Claim | None]:
        return self.claimed() if self._exclusive else nullcontext()

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        if not COMMIT_FOLDER_PATTERN.fullmatch(f"0-{kind}-{label}"):
            raise ValueError(
                f"a label holds letters, digits, dots and dashes only: {label!r}"
            )
        column_names = self._file_schema.names
        with self._guarded() as claim:
            folder = folders.reserve_path(
                self.spark, f"{self.folder}/{self._next_number():06d}-{kind}-{label}"
            )
            self._write(
                df if df.columns == column_names else df.select(column_names), folder
            )
            if claim is not None:
                claim.confirm()
            folders.touch(self.spark, f"{folder}/_SUCCESS")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.option(SUCCESS_MARKER_SETTING, False).save(
            folder, self._file_format, partitionBy=self._partition_by or None
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Appends are upserts that write only the changed rows."""

    max_upserts = 50

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_schema: StructType,
        key: Sequence[str],
        exclusive: bool = False,
    ):
        super().__init__(spark, folder, table_schema, exclusive=exclusive)
        self.key = list(key)
        self._file_schema = schema(table_schema, commit_no=INT, is_removed=BOOLEAN)

    def read(self, before: str | None = None) -> DataFrame:
        commits = self._visible(before)
        base_df = self._load([commit for commit in commits if commit.kind == "replace"])
        changes_df = self._load(
            [commit for commit in commits if commit.kind != "replace"]
        )
        unchanged_df = bloom_anti_join(base_df, self.key, changes_df)
        return self._live(unchanged_df.unionByName(self._newest(changes_df)))

    def read_unmerged(self) -> DataFrame:
        """Read all active commits without a shuffle, including rows that a later upsert replaced or deleted."""
        return self._live(self._load(self._visible(None)))

    def read_keys(
        self, keys_df: DataFrame, before: str | None = None, only: Column | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``keys_df``, joining on whichever key columns it contains.

        The ``only`` predicate filters rows before the shuffle. An upsert must never change it from true to false for a
        key, or the superseded row would reappear.
        """
        join_keys = [name for name in self.key if name in keys_df.columns]
        candidates_df = self._load_near(self._visible(before), keys_df, join_keys[0])
        if only is not None:
            candidates_df = candidates_df.where(only | F.col("is_removed"))
        return self._live(
            self._newest(
                candidates_df.join(
                    keys_df.select(join_keys).distinct(), join_keys, "left_semi"
                )
            )
        )

    def written(self, *labels: str) -> DataFrame:
        return self._live(super().written(*labels))

    def replace(self, df: DataFrame, label: str = "full") -> None:
        super().replace(self._stamped(df), label)

    def append(
        self, df: DataFrame, label: str, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and, in the same commit, delete the keys in ``remove`` that are not also in ``df``."""
        changes_df = self._stamped(df)
        if remove is not None:
            changes_df = changes_df.unionByName(
                self._stamped(remove.select(self.key), True), allowMissingColumns=True
            )
        super().append(changes_df, label)
        self._fold_upserts()

    def _load_near(
        self, commits: Sequence[Commit], keys_df: DataFrame, key: str
    ) -> DataFrame:
        """Load the rows that may match ``keys_df``.

        A single old key can widen a batch's key range to the whole table, so large tables also use a Bloom filter.
        """
        stored_df = self._load(commits)
        if is_broadcast_anyway(stored_df):
            return stored_df.where(build_range_predicate(keys_df, key))
        return bloom_prefilter(stored_df, key, keys_df.select(key))

    def _fold_upserts(self) -> None:
        """Merge accumulated upserts into one commit. Full compaction runs only once the row count has doubled."""
        commits = self._visible(None)
        upserts = [commit for commit in commits if commit.kind == "append"]
        if len(upserts) <= self.max_upserts:
            return
        if self._load(commits).count() >= 2 * self._load(commits[:1]).count():
            self.compact()
        else:
            self._commit(self._newest(self._load(upserts)), "fold", "folded")

    def _stamped(self, df: DataFrame, is_removed: bool = False) -> DataFrame:
        return df.withColumns(
            {"commit_no": F.lit(self._next_number()), "is_removed": F.lit(is_removed)}
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [F.desc("commit_no"), "is_removed"])

    def _live(self, df: DataFrame) -> DataFrame:
        return df.where("NOT is_removed").select(self.schema.names)
