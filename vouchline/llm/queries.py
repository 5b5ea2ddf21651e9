"""Report queries that apply the operators to a folder's corpus tables, with one row per document, page or vector."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.llm import bpe
from vouchline.llm.boilerplate import LARGE_SITE_RATIO, drop_boilerplate
from vouchline.llm.clustering import cluster_vectors
from vouchline.llm.jaccard import similarity_classes
from vouchline.llm.language import identify_language, train_language_model
from vouchline.llm.mixing import Mix, assign_cyclic_weights, plan_mix
from vouchline.llm.quality import apply_quality_rules, measure_quality
from vouchline.llm.secret_scan import BASE_RULES, find_secrets
from vouchline.llm.tables import read_corpus
from vouchline.llm.token_counts import count_tokens
from vouchline.llm.vector_codes import compress, train_codebooks
from vouchline.llm.vectors import digest
from vouchline.llm.web import extract_visible_text, url_host
from vouchline.llm.workers import tokenizer_file
from vouchline.operators.dimensions import estimate_broadcast_bytes, join_dimension
from vouchline.sources.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def encoded_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    ranks = tokenizer_file(RANK_FILE, tokenizers)
    return bpe.round_trip(
        read_corpus(spark, folder, "documents"), ranks, packed=True
    ).select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count under its best unigram segmentation."""
    token_counts = count_tokens(
        read_corpus(spark, folder, "documents"), tokenizer_file(PIECE_MODEL, tokenizers)
    )
    return token_counts.select("doc_id", "source", "lang", "n_tokens")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that each document contributes to the ``training_mix``."""
    usage = training_mix(read_corpus(spark, folder, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs"
    )


def training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the word count of ``docs``, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        max_epochs=2,
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's visible text without its host's boilerplate lines. The HTML is parsed only once."""
    pages = read_corpus(spark, folder, "pages")
    page_texts = pages.select(
        "page_id",
        url_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    return drop_boilerplate(materialize(page_texts), "host", LARGE_SITE_RATIO)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return similarity_classes(read_corpus(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and compression metrics, and whether it passes the quality rules."""
    metrics = measure_quality(read_corpus(spark, folder, "documents"))
    return apply_quality_rules(metrics.drop("text", "source", "n_chars")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "reason",
            "compression_ratio",
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
        ),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each 64-dimensional vector to one of eight clusters, and report per-cluster and total inertia."""
    result = cluster_vectors(
        read_corpus(spark, folder, "embeddings"),
        dimensions=64,
        clusters=8,
        iterations=10,
        seed=3,
    )
    members = materialize(
        result.members.select("vec_id", "cluster", "distance", "n_compared")
    )
    digests = F.lit([digest(centroid) for centroid in result.centroids]).cast(
        "array<string>"
    )
    return _with_group_sum(members, "cluster", "distance", "cluster_inertia").select(
        *("vec_id", "cluster", "distance", "cluster_inertia"),
        members.agg(F.sum("distance")).scalar().alias("inertia"),
        F.get(digests, "cluster").alias("centroid_sha256"),
        "n_compared",
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of them are ``held_out`` from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, folder, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quantize_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each vector as 16 subvectors. Return its code, error, label's total error and a codebook digest."""
    embeddings = read_corpus(spark, folder, "embeddings")
    codebooks = train_codebooks(embeddings, parts=16, entries=64, iterations=2)
    codes = materialize(compress(embeddings, codebooks).drop("embedding"))
    return _with_group_sum(codes, "label", "error", "label_error").select(
        *("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error"),
        F.lit(digest(codebooks.entries)).alias("codebooks_sha256"),
    )


def _with_group_sum(
    vectors: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the per-group sum of ``value_col``, treating null keys as one group.

    Uses a join because a window would process each group in a single task.
    """
    keyed = vectors.withColumn("group_key", F.to_json(F.array(group_col)))
    sums = materialize(
        keyed.groupBy("group_key").agg(F.sum(value_col).alias(output_col))
    )
    return join_dimension(
        keyed, sums, "group_key", F.xxhash64("vec_id"), estimate_broadcast_bytes(sums)
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
