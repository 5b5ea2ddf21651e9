"""A hash-bucketed keyed table whose point lookups read only a few files, regardless of key distribution.

Range pruning is ineffective for unordered IDs. Instead, each write is partitioned into bucket folders by the hash of
the first key column, with more buckets for larger writes, and a lookup reads only the buckets for its keys. Bucket
counts are powers of two, so a single hash of a key identifies its bucket in writes of any size.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.sources import folders
from vouchline.sources.scratch import materialize_with_metrics, scratch_scope
from vouchline.sources.stored import (
    SUCCESS_MARKER_SETTING,
    Commit,
    KeyedTable,
    get_readable_folders,
)

ROWS_PER_BUCKET_SETTING = "spark.vouchline.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 50_000
MAX_BUCKETS = 2**14
BUCKET_FOLDER_PATTERN = re.compile(r"bucket=(\d+)-of-(\d+)")


class BucketedTable(KeyedTable):
    """A keyed table bucketed by its first key column, which ``read_keys`` must be given."""

    def _write(self, df: DataFrame, folder: str) -> None:
        rows_per_bucket = int(
            self.spark.conf.get(ROWS_PER_BUCKET_SETTING, str(DEFAULT_ROWS_PER_BUCKET))
        )
        with scratch_scope():
            materialized_df, metrics = materialize_with_metrics(df, count=F.count("*"))
            num_buckets = min(
                2 ** (metrics["count"] // rows_per_bucket).bit_length(), MAX_BUCKETS
            )
            bucketed_df = materialized_df.withColumn(
                "bucket",
                F.format_string(f"%d-of-{num_buckets}", self._bucket(num_buckets)),
            )
            sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *self.key
            )
            sorted_df.write.option(SUCCESS_MARKER_SETTING, False).parquet(
                folder, partitionBy="bucket"
            )

    def _open(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _load_near(
        self, commits: Sequence[Commit], keys_df: DataFrame, key: str
    ) -> DataFrame:
        hashes, min_key, max_key = keys_df.agg(
            F.collect_set(self._bucket(MAX_BUCKETS)), F.min(key), F.max(key)
        ).first()
        paths = [
            path
            for folder in get_readable_folders(commits)
            for path in self._holding(folder, hashes)
        ]
        return (
            self._open(paths).where(F.col(key).between(min_key, max_key))
            if paths
            else self._load([])
        )

    def _holding(self, folder: str, hashes: list[int]) -> list[str]:
        """Return one write's bucket paths for the given key hashes, or the whole folder if it is not bucketed."""
        bucket_matches = list(
            filter(
                None,
                map(
                    BUCKET_FOLDER_PATTERN.fullmatch,
                    folders.children(self.spark, folder),
                ),
            )
        )
        if not bucket_matches:
            return [folder]
        bucket_ids = {key_hash % int(bucket_matches[0][2]) for key_hash in hashes}
        return [
            f"{folder}/{match[0]}"
            for match in bucket_matches
            if int(match[1]) in bucket_ids
        ]

    def _bucket(self, num_buckets: int) -> Column:
        key_field = self.schema[self.key[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)),
            F.lit(num_buckets),
        )
