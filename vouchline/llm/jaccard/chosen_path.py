"""Chosen Path candidate generation (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join").

Each run starts with all texts in one bucket. A bucket is split by sampling a few token positions and, for each one,
assigning texts to child buckets by their token at that position. Similar texts tend to stay in the same bucket, while
dissimilar ones separate quickly. Small buckets are searched by brute force on sketches. A dense bucket (mostly similar
texts) would never become small, so it is emitted whole, as is any bucket remaining at the maximum depth. Buckets are
never truncated. All runs are processed together but use independent tokens, so missing a pair in one run does not
reduce the probability of finding it in another.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vouchline.llm.bloom import BloomFilter
from vouchline.llm.jaccard.settings import JoinSettings
from vouchline.llm.jaccard.shingles import PATH_TOKENS, SKETCH_BYTES, path_tokens
from vouchline.llm.workers import make_scalar_udf
from vouchline.operators.relational import first_per_key, lookup_join, union_all
from vouchline.sources.schemas import INT
from vouchline.sources.scratch import materialize, materialize_with_metrics

DENSE_SHARE_OF_THRESHOLD = 0.7
DENSITY_BITS = 32
SKETCH_ERRORS_ALLOWED = 4


def candidate_clusters(
    texts: DataFrame, contents: DataFrame, count: int, settings: JoinSettings
) -> DataFrame:
    """Return ``(cluster, node, anchor)`` rows such that similar texts share a cluster with high probability.

    ``texts`` has ``count`` rows of ``node``, ``tokens`` and ``sketch``. ``contents`` has each node's ``text``, one row
    per copy. A cluster's ``anchor`` is the minimum hash of its nodes, so heavily overlapping clusters usually have the
    same anchor.
    """
    leaves = union_all(
        *_iter_leaf_buckets(
            texts.select("node", "tokens"), contents, settings.depth(count), settings
        )
    )
    is_small = F.col("size") <= settings.bucket_limit
    small_buckets = (
        leaves.where(is_small)
        .select("bucket", "node")
        .join(texts.select("node", "sketch"), "node")
    )
    large_buckets = leaves.where(~is_small).select(
        F.col("bucket").alias("cluster"), "node", "anchor"
    )
    return materialize(
        union_all(_brute_force(small_buckets, settings.threshold), large_buckets)
    )


def _iter_leaf_buckets(
    texts: DataFrame, contents: DataFrame, depth: int, settings: JoinSettings
) -> Iterator[DataFrame]:
    """Yield, for each level, the members of buckets that contain multiple texts and are not split further."""
    runs = texts.withColumn(
        "run", F.explode(F.sequence(F.lit(1), F.lit(settings.runs(depth))))
    )
    roots = runs.withColumn("bucket", F.xxhash64("run", F.lit(settings.seed)))
    root_token_index = (F.col("run") - 1) * settings.most_draws + F.col("draw") - 1
    path_token_index = F.pmod(F.xxhash64("bucket", "draw"), F.lit(PATH_TOKENS))
    members = _split_buckets(roots, root_token_index, settings).drop("tokens")
    density = F.lit(0.0)
    for level in range(1, depth + 1):
        should_split = (F.count("*") > settings.bucket_limit) & (
            density < DENSE_SHARE_OF_THRESHOLD * settings.threshold
        )
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.min(F.xxhash64("node")).alias("anchor"),
            (should_split & F.lit(level < depth)).alias("goes_on"),
        )
        bucketed = lookup_join(members, bucket_stats.where("size > 1"), "bucket")
        if level > 1:
            bucketed = bucketed.withColumn(
                "tokens", F.when(F.col("goes_on"), F.col("tokens"))
            )
        bucketed, metrics = materialize_with_metrics(
            bucketed, going_on=F.count_if("goes_on")
        )
        yield bucketed.where("NOT goes_on").select("bucket", "node", "size", "anchor")
        if not metrics["going_on"]:
            return
        to_split = bucketed.where("goes_on")
        if level == 1:
            to_split = _with_path_tokens(
                to_split, contents, metrics["going_on"], settings.width
            )
        members = _split_buckets(to_split, path_token_index, settings)
        density = _mean_similarity()


def _with_path_tokens(
    members: DataFrame, contents: DataFrame, count: int, width: int
) -> DataFrame:
    """Add the ``tokens`` for each member's run. This is deferred because most texts are singletons after one split."""
    tokens_udf = make_scalar_udf(
        members, ArrayType(ArrayType(INT)), lambda: partial(path_tokens, width=width)
    )
    filtered_contents = BloomFilter.of(members, "node", count).possible_hits(
        contents, "node"
    )
    tokens = (
        members.groupBy("node")
        .agg(F.collect_set("run").alias("runs"))
        .join(first_per_key(filtered_contents, "node", ["node"]), "node")
        .select(
            "node",
            F.col("runs").alias("run"),
            tokens_udf(F.struct("text", "runs")).alias("tokens"),
        )
        .select("node", F.inline(F.arrays_zip("run", "tokens")))
    )
    return members.join(materialize(tokens), ["node", "run"])


def _split_buckets(
    members: DataFrame, place: Column, settings: JoinSettings
) -> DataFrame:
    """Assign each member to one child bucket per sampled token position. Sampling is deterministic per bucket id."""
    min_draws, fraction = divmod(settings.branching, 1)
    num_draws = int(min_draws) + (
        F.pmod(F.xxhash64("bucket"), F.lit(2**20)) < fraction * 2**20
    ).cast("int")
    draws = members.select(
        "bucket",
        "node",
        "run",
        "tokens",
        F.explode(F.sequence(F.lit(1), num_draws)).alias("draw"),
    )
    return draws.select(
        F.xxhash64("bucket", "draw", F.col("tokens")[place]).alias("bucket"),
        "node",
        "run",
        "tokens",
    )


def _mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from aggregates, without enumerating pairs.

    With each token's lowest bit mapped to +1 or -1, the expected product of two texts' signs is their similarity. The
    squared sum of the signs at a position is the sum of those products over all ordered pairs, plus the text count.
    """
    squared_sums = " + ".join(
        f"pow(sum(2 * (tokens[{i}] & 1) - 1), 2)" for i in range(DENSITY_BITS)
    )
    return F.expr(
        f"try_divide(({squared_sums}) / {DENSITY_BITS} / count(*) - 1, count(*) - 1)"
    )


def _brute_force(members: DataFrame, threshold: float) -> DataFrame:
    """Split each small bucket into connected components of similar sketches, deduplicated across runs."""
    std_error = math.sqrt(threshold * (1 - threshold) / SKETCH_BYTES)
    min_matches = (threshold - SKETCH_ERRORS_ALLOWED * std_error) * SKETCH_BYTES
    groups_udf = make_scalar_udf(
        members,
        ArrayType(ArrayType(INT)),
        lambda: partial(close_groups, least_equal=min_matches),
    )
    nodes = F.transform("places", lambda place: F.col("nodes")[place])
    return (
        members.groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("node", "sketch"))).alias("members"))
        .select(
            F.col("members.node").alias("nodes"),
            F.explode(groups_udf("members.sketch")).alias("places"),
        )
        .select(nodes.alias("nodes"))
        .distinct()
        .selectExpr(
            "xxhash64(nodes) AS cluster",
            "array_min(transform(nodes, n -> xxhash64(n))) AS anchor",
            "nodes",
        )
        .select("cluster", F.explode("nodes").alias("node"), "anchor")
    )


def close_groups(sketches: list[bytes], least_equal: float) -> list[list[int]]:
    """Return the sketch indices of each connected component with at least two members."""
    matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    adjacency = (matrix[:, None] == matrix).sum(axis=2, dtype=np.uint8) >= least_equal
    labels, prev_labels = adjacency.argmax(axis=1), np.arange(len(matrix))
    while (labels != prev_labels).any():
        labels, prev_labels = (
            np.where(adjacency, labels[labels], len(matrix)).min(axis=1),
            labels,
        )
    return [
        np.flatnonzero(labels == label).tolist()
        for label in np.flatnonzero(np.bincount(labels) > 1)
    ]
