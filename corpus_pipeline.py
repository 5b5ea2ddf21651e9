"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.llm import bpe
from vouchline.llm.boilerplate import LARGE_SITE_RATIO, drop_boilerplate
from vouchline.llm.jaccard import drop_near_duplicates
from vouchline.llm.quality import filter_prose
from vouchline.llm.queries import RANK_FILE, training_mix
from vouchline.llm.tables import read_corpus
from vouchline.llm.workers import tokenizer_file
from vouchline.operators.relational import unique_column_name
from vouchline.sources.scratch import apply_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, including those with null or empty text."""
    return filter_prose(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and update ``n_chars`` for changed documents. No rows are dropped.

    Exact and near duplicates, as defined by the next stage, count once. This leaves heavily duplicated text intact
    for that stage to deduplicate. Null text stays null, and null sources are treated as a single source.
    """
    pages_df = docs.select(F.struct("*").alias("row"), "source", "text")
    cleaned_df = drop_boilerplate(
        pages_df, "source", LARGE_SITE_RATIO, count_copies=False
    )
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each group of exact or near duplicates. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, sampling each document at most twice. Documents with no words are dropped."""
    position_col = unique_column_name(docs, "position")
    return (
        training_mix(docs)
        .take(docs, position_col)
        .sort(position_col)
        .drop(position_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (empty for null text) and flag whether they decode to the original."""
    return bpe.encode_and_verify(docs, tokenizer_file(RANK_FILE)).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        "round_trips",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return apply_stages(read_corpus(spark, sf_dir, "documents"), stages)
