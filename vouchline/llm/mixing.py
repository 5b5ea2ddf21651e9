"""Mix sources to target weights using weighted fair queueing, in pure Spark SQL.

Each source queues its documents in pseudorandom order, reshuffled for every epoch needed to reach its target. A
document's virtual finish time is its source's cumulative token count, including that document, divided by the source's
share of the mix. Sorting by finish time gives every segment of the stream the target shares, and truncating it at the
budget meets each source's target to within a few documents. Only ids and sizes are sorted; no text is shuffled until
the plan is applied with ``Mix.take``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.llm.columns import word_count
from vouchline.operators.dimensions import estimate_broadcast_bytes, join_dimension
from vouchline.operators.relational import unique_column_name, lookup_join
from vouchline.operators.sequences import running_sums
from vouchline.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a mix of sources.

    Attributes:
        sizes: One row per input row: ``doc_id``, ``source``, ``size``, and its source's ``source_size`` and ``target``.
        schedule: One row per sampled occurrence of a document: ``doc_id``, ``source``, ``epoch`` (1-based), ``size``,
            ``finish_time`` and ``position``, its token offset in the stream.
    """

    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with ``epochs`` (times the row is sampled) and ``taken`` (tokens it contributes)."""
        epoch_counts = self.schedule.groupBy(_document_key().alias("document")).agg(
            F.count("*").alias("epochs")
        )
        joined = lookup_join(
            self.sizes.withColumn("document", _document_key()),
            epoch_counts,
            "document",
            "left",
        )
        epochs = F.zeroifnull("epochs")
        return joined.drop("document").withColumns(
            {"epochs": epochs, "taken": epochs * F.col("size")}
        )

    def take(self, docs: DataFrame, position: str = "position") -> DataFrame:
        """Return the scheduled rows of ``docs``, once per occurrence. Sort by ``position`` to get the stream."""
        key = unique_column_name(docs, "document")
        pos_col = unique_column_name(docs, f"planned_{position}")
        offsets = self.schedule.select(
            _document_key().alias(key), F.col("position").alias(pos_col)
        )
        return (
            docs.join(offsets, _document_key() == F.col(key))
            .withColumn(position, F.col(pos_col))
            .drop(key, pos_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a stream of ``budget_share`` times the size of ``docs``, allocated by the ``weight`` of each ``source``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight to the
    other sources. Documents are never split. ``size`` is their token count and defaults to the word count of ``text``.
    The same documents and seed give the same plan regardless of partitioning; ties in finish time are broken by source
    and id.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, and multiple
    weights for a source are summed. Documents with a null or zero size are never sampled. Rows with the same ``doc_id``
    and ``source`` (null-safe) form one document and are sampled together. Other columns are ignored, and empty input
    gives an empty plan.
    """
    n_tokens = F.greatest(
        word_count("text") if size is None else size.cast("long"), F.lit(0)
    )
    doc_sizes = docs.select("doc_id", "source", _source_key(), n_tokens.alias("size"))
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, total=F.zeroifnull(F.sum("size"))
    )
    budget = budget_share * metrics["total"]

    targets = _compute_targets(doc_sizes, weights, budget, max_epochs)
    sizes = join_dimension(
        doc_sizes,
        targets,
        "source_key",
        F.xxhash64("doc_id", "size"),
        estimate_broadcast_bytes(targets),
    )
    queues = (
        sizes.where("size > 0 AND target > 0")
        .groupBy("source_key", "source", "doc_id", "source_size", "target")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(1), F.ceil(F.col("target") / F.col("source_size")))
            ),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
    )
    queued = _with_running_sums(
        queues, ["source_key"], ["epoch", "lot", "doc_id"], queued="size"
    )
    finish_time = F.col("queued") * budget / F.col("target")
    with_finish_time = queued.select(
        "doc_id", "source", "epoch", "size", finish_time.alias("finish_time")
    )
    stream = _with_running_sums(
        with_finish_time, [], ["finish_time", "source", "doc_id", "epoch"], sent="size"
    )
    schedule = stream.where(F.col("sent") <= budget).withColumn(
        "position", F.col("sent") - F.col("size")
    )
    return Mix(sizes.drop("source_key"), schedule.drop("sent"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", F.col("source").isNull())
    )
    numbered = _with_running_sums(sources, [], ["is_null", "source"], number=F.lit(1))
    return numbered.select(
        "source", F.lit(list(cycle))[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise the tokens per unit of weight until uncapped sources use the remaining budget."""
    # Sum as decimals so that the result does not depend on row order.
    weight = F.sum(F.col("weight").cast("decimal(28, 14)"))
    source_weights = (
        weights.where("weight > 0").groupBy(_source_key()).agg(weight.alias("weight"))
    )
    sizes = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "source_key", "left").withColumn(
            "weight", F.zeroifnull("weight")
        )
    )

    cap = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        sums = F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        capped_size, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source_key",
                "source_size",
                F.least(cap, F.col("weight") * level).alias("target"),
            )
        level = next_level


def _with_running_sums(
    df: DataFrame, keys: list[str], order_by: list[str], **values: Column | str
) -> DataFrame:
    """Add running sums using range partitioning, which spreads a skewed key across as many tasks as needed.

    Range boundaries are sampled, so the partitioned data is materialized to avoid resampling for each consumer.
    """
    partitioned = df.repartitionByRange(
        *(F.asc_nulls_last(name) for name in keys + order_by)
    )
    materialized = materialize(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    return running_sums(materialized, keys, order_by, F.col("range_no"), **values).drop(
        "range_no"
    )


def _source_key() -> Column:
    return F.to_json(F.array(F.col("source").cast("string"))).alias("source_key")


def _document_key() -> Column:
    return F.to_json(
        F.array(F.col("doc_id").cast("string"), F.col("source").cast("string"))
    )
