"""Group documents into classes of exact and near duplicates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.llm.bloom import BloomFilter
from vouchline.llm.columns import null_to_empty, text_key
from vouchline.llm.jaccard.chosen_path import candidate_clusters
from vouchline.llm.jaccard.settings import DEFAULT_SETTINGS, JoinSettings
from vouchline.llm.jaccard.shingles import SAMPLE_SCHEMA, samples
from vouchline.llm.jaccard.verification import verify_links
from vouchline.llm.workers import make_scalar_udf
from vouchline.operators.graphs import connected_components
from vouchline.operators.relational import first_per_key, lookup_join, union_all
from vouchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each ``(doc_id, text)`` row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates. Links are verified
    on the full texts, so there are no false positives; ``settings.recall`` bounds the probability of missing one. A
    class is a connected component of the link graph, identified by its minimum ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle is linked only to texts
    with the same words. Null, empty and blank texts are linked to each other. Ids are only used to label classes, so
    they may be null or duplicated. Extra columns are ignored, and empty input returns no rows.
    """
    rows, classes = _classify(docs, settings, count_links=True)
    return lookup_join(
        rows.select("doc_id", "node"), classes, "node", "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "zeroifnull(n_links) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) from each class of ``similarity_classes``, unchanged.

    Rows that a Bloom filter identifies as singletons bypass deduplication, so most texts are never shuffled. Link
    counts are not needed here, so a text's near duplicates are compared with that text rather than with each other.
    """
    classes = materialize_result(
        lambda: _classify(docs, settings, count_links=False)[1].select("node", "leads")
    )
    bloom = BloomFilter.of(classes, "node", classes.count())
    keyed_docs = docs.select(
        text_key("text").alias("node"), "doc_id", F.struct("*").alias("row")
    )
    candidates = bloom.possible_hits(keyed_docs, "node").withColumn(
        "tie", F.xxhash64(F.to_json("row"))
    )
    deduplicated = first_per_key(candidates, "node", ["doc_id", "tie"])
    representatives = deduplicated.join(
        classes.where("NOT leads").select("node"), "node", "left_anti"
    )
    return (
        bloom.sure_misses(keyed_docs, "node")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _classify(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and the class of each node that has duplicates or links."""
    contents = docs.select(
        "doc_id",
        text_key("text").alias("node"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    num_tokens = settings.runs(settings.depth(docs.count())) * settings.most_draws
    minhashes = make_scalar_udf(
        docs,
        SAMPLE_SCHEMA,
        lambda: partial(samples, width=settings.width, tokens=num_tokens),
    )("text")
    minhash_cols = {name: minhashes[name] for name in SAMPLE_SCHEMA.names}
    rows = materialize(contents.withColumns(minhash_cols).drop("text"))
    distinct_texts = rows.groupBy("node").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in minhash_cols),
    )
    texts, metrics = materialize_with_metrics(distinct_texts, count=F.count("*"))

    clusters = candidate_clusters(
        texts, contents.drop("doc_id"), metrics["count"], settings
    )
    links = verify_links(
        clusters, texts, contents.drop("doc_id"), settings, count_links
    )
    return rows, _build_classes(texts, links)


def _build_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``(node, class_id, class_size, n_links, leads)``. ``leads`` flags the text with its class's lowest id."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    members = materialize(
        union_all(
            texts.select("node", "first_id", "copies"),
            links.select("node", "links"),
            components,
        )
        .groupBy("node")
        .agg(
            F.min("first_id").alias("first_id"),
            *(F.sum(name).alias(name) for name in ("copies", "links")),
            F.coalesce(F.min("component"), "node").alias("component"),
        )
        .where("copies > 1 OR links > 0")
    )
    representative = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))
    classes = members.groupBy("component").agg(
        representative.alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup_join(members, classes, "component").selectExpr(
        "node",
        "leader.first_id AS class_id",
        "class_size",
        "copies - 1 + zeroifnull(links) AS n_links",
        "node = leader.node AS leads",
    )
