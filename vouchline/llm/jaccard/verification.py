"""Exact verification of links within candidate clusters, without materializing a row per pair.

Texts with the same minimum anchor form a *group*. Texts very close to the centre of a large group form its *core*.
Jaccard distance satisfies the triangle inequality, so core texts are all linked and need no pairwise comparison. When
only the classes are needed, the core radius is doubled to cover every text linked to the group's most central text,
which connects them all.

A group's core and non-core texts are each partitioned into a *family* of bounded-size *blocks*. Each text is a build
row in one block and is replicated as a probe row (``is_visitor``) to the earlier blocks of every family it shares a
cluster with. A task compares a block's build rows with each other or with a bounded batch (``shift``) of its probe
rows. Each pair is therefore compared at most once, however many clusters it shares, and a group of any size is spread
over as many tasks as it needs. Tasks return link counts and a spanning forest.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vouchline.llm.bloom import BloomFilter
from vouchline.llm.jaccard.comparison import (
    centre_of,
    compare_texts,
    distance_from_centre,
    is_near_centre,
)
from vouchline.llm.jaccard.settings import JoinSettings
from vouchline.llm.workers import make_scalar_udf
from vouchline.operators.relational import (
    first_per_key,
    lookup_join,
    top_per_key,
    union_all,
)
from vouchline.sources.schemas import BOOLEAN, DOUBLE
from vouchline.sources.scratch import materialize, materialize_with_metrics

LARGE_GROUP_SIZE = 50
CENTRE_SAMPLE_SIZE = 15
BYTES_PER_TEXT = 2048
BLOCK_PAIRS_PER_TASK = 8
MIN_BLOCK_BYTES = 2**18
MAX_BLOCKS_PER_FAMILY = 2**32


def verify_links(
    clusters: DataFrame,
    texts: DataFrame,
    contents: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Return ``(node, root, links)`` edges. Summing ``links`` per node gives its number of linked documents.

    ``texts`` has each node's number of ``copies``, and ``contents`` has its ``text``, one row per copy. If
    ``count_links`` is false, connectivity is the same but ``links`` may be overcounted.
    """
    candidates = materialize(_get_candidate_texts(clusters, texts, contents))
    members, metrics = materialize_with_metrics(
        _flag_cores(candidates, settings, count_links), weight=F.sum("weight")
    )
    assignments = materialize(_assign_blocks(members, metrics["weight"] or 1, settings))

    def compare_batch(batch: pa.Table) -> pa.Table:
        return compare_texts(batch, settings)

    verified_links = (
        _meetings(clusters, assignments)
        .join(candidates.select("node", "text"), "node")
        .groupBy("block", "shift")
        .applyInArrow(compare_batch, "node binary, root binary, links long")
    )
    core_links = assignments.where("in_core AND family_copies > copies").selectExpr(
        "node", "root", "family_copies - copies"
    )
    return materialize(verified_links.union(core_links))


def _get_candidate_texts(
    clusters: DataFrame, texts: DataFrame, contents: DataFrame
) -> DataFrame:
    """Return each clustered text with its ``anchor`` and ``group_size``, avoiding a shuffle of the other texts."""
    node_anchors = clusters.groupBy("node").agg(F.min("anchor").alias("anchor"))
    group_sizes = node_anchors.groupBy("anchor").agg(F.count("*").alias("group_size"))
    filtered_contents = BloomFilter.of(
        clusters, "node", clusters.count()
    ).possible_hits(contents, "node")
    return (
        lookup_join(node_anchors, group_sizes, "anchor")
        .join(texts.select("node", "copies"), "node")
        .join(first_per_key(filtered_contents, "node", ["node"]), "node")
    )


def _flag_cores(
    candidates: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Add ``weight`` (in bytes) and the ``in_core`` flag.

    Any centre gives correct results, but computing it from a sample of the group's members yields a large core.
    """
    weighted = candidates.withColumn(
        "weight", F.length("text").cast("long") + BYTES_PER_TEXT
    )
    is_large = F.col("group_size") >= LARGE_GROUP_SIZE
    large_groups, radius = weighted.where(is_large), (1 - settings.exact_threshold) / 2
    centres = _compute_centres(
        top_per_key(large_groups, "anchor", ["node"], CENTRE_SAMPLE_SIZE), settings
    )
    if not count_links:
        centres, radius = (
            _compute_centres(
                _select_nearest_to_centre(large_groups, centres, settings), settings
            ),
            2 * radius,
        )
    is_near_udf = make_scalar_udf(
        candidates,
        BOOLEAN,
        lambda: partial(is_near_centre, settings=settings, radius=radius),
    )
    return union_all(
        lookup_join(large_groups, centres, "anchor").withColumn(
            "in_core", is_near_udf(F.struct("text", "centre"))
        ),
        weighted.where(~is_large).withColumn("in_core", F.lit(False)),
    ).select("node", "anchor", "copies", "weight", "in_core")


def _compute_centres(sampled_texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute ``(anchor, centre)`` from a bounded sample of each group's texts. A single text is its own centre."""
    centre_udf = make_scalar_udf(
        sampled_texts, BinaryType(), lambda: partial(centre_of, settings=settings)
    )
    return sampled_texts.groupBy("anchor").agg(
        centre_udf(F.collect_list("text")).alias("centre")
    )


def _select_nearest_to_centre(
    members: DataFrame, centres: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the text nearest to each group's centre. In a group of edited copies, this is the original."""
    distance_udf = make_scalar_udf(
        members, DOUBLE, lambda: partial(distance_from_centre, settings=settings)
    )
    distances = lookup_join(members, centres, "anchor").withColumn(
        "distance", distance_udf(F.struct("text", "centre"))
    )
    return first_per_key(distances, "anchor", ["distance", "node"])


def _assign_blocks(
    members: DataFrame, total_weight: int, settings: JoinSettings
) -> DataFrame:
    """Add each text's ``family`` (a range of block ids), assigned ``block`` and block ``capacity`` in bytes.

    A family with k times the average weight per task gets enough blocks for its block pairs to fill k tasks evenly,
    subject to the block size limits.
    """
    families = members.groupBy("anchor", "in_core").agg(
        F.sum("weight").alias("family_weight"),
        F.sum("copies").alias("family_copies"),
        F.min("node").alias("root"),
    )
    num_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight = F.col("family_weight")
    target_size = weight / F.sqrt(
        weight / total_weight * num_tasks * 2 * BLOCK_PAIRS_PER_TASK
    )
    capacity = F.least(
        F.greatest(target_size, F.lit(MIN_BLOCK_BYTES)), F.lit(settings.block_bytes)
    )
    num_blocks = F.ceil(weight / capacity)
    first_block = F.shiftright("anchor", 1) + F.when(F.col("in_core"), 0).otherwise(
        MAX_BLOCKS_PER_FAMILY
    )
    block_cols = {
        "family": F.struct(
            first_block.alias("first"), (first_block + num_blocks - 1).alias("last")
        ),
        "block": first_block + F.pmod(F.xxhash64("node", "anchor"), num_blocks),
        "capacity": capacity,
    }
    return lookup_join(members, families, ["anchor", "in_core"]).withColumns(block_cols)


def _meetings(clusters: DataFrame, homes: DataFrame) -> DataFrame:
    """Assign texts to comparison batches, returning ``(block, shift, node, copies, is_visitor)``.

    Build rows are replicated to every batch of their block, while each probe row goes to one. Build rows are compared
    with each other in batch 0, which core blocks skip.
    """
    block_rows = union_all(
        homes.withColumn("is_visitor", F.lit(False)),
        materialize(_replicate_to_earlier_blocks(clusters, homes)),
    )
    block_stats = block_rows.groupBy("block").agg(
        F.expr("ceil(sum(if(is_visitor, weight, 0)) / max(capacity)) AS shifts"),
        F.expr("int(bool_and(in_core)) AS first_shift"),
        F.expr("count_if(NOT is_visitor) AS residents"),
    )
    probe_batch = F.array(F.pmod(F.xxhash64("node", "block"), "shifts"))
    all_batches = F.sequence(F.lit(0), F.greatest(F.col("shifts") - 1, F.lit(0)))
    return (
        lookup_join(
            block_rows,
            block_stats.where("residents > 0 AND (first_shift = 0 OR shifts > 0)"),
            "block",
        )
        .withColumn(
            "shift",
            F.explode(F.when(F.col("is_visitor"), probe_batch).otherwise(all_batches)),
        )
        .selectExpr(
            "block", "first_shift + shift AS shift", "node", "copies", "is_visitor"
        )
    )


def _replicate_to_earlier_blocks(clusters: DataFrame, homes: DataFrame) -> DataFrame:
    """Return a probe row for each text and each earlier block of the families it shares a cluster with.

    Families are joined as rows, so a cluster can span any number of them.
    """
    members = clusters.select("cluster", "node").join(homes, "node")
    cluster_families = members.selectExpr("cluster", "family AS hosts").distinct()
    upper_bound = F.when(F.col("in_core"), F.col("family.first")).otherwise(
        F.col("block")
    )
    probe_cols = ["node", "copies", "weight", "capacity"]
    return (
        lookup_join(members, cluster_families, "cluster")
        .select(*probe_cols, upper_bound.alias("own"), "hosts")
        .where("hosts.first < own")
        .distinct()
        .selectExpr(
            *probe_cols,
            "explode(sequence(hosts.first, least(hosts.last, own - 1))) AS block"
        )
        .withColumn("is_visitor", F.lit(True))
    )
