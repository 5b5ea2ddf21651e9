"""Schemas and reader for the corpus tables, each stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from vouchline.operators.prefilter import estimate_size_bytes
from vouchline.sources.schemas import INT, LONG, STRING, enforce_schema, schema

CORPUS_SCHEMAS = {
    "documents": schema(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "pages": schema(page_id=LONG, url=STRING, html=STRING),
    "conversations": schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
    "embeddings": schema(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT),
}
ROW_GROUP_BYTES = 128 * 2**20
MIN_BYTES_PER_TASK = 3 * 2**20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table. Raise ``SchemaMismatchError`` if one is missing."""
    raw_df = spark.read.parquet(f"{folder}/{name}.parquet")
    df = enforce_schema(raw_df, CORPUS_SCHEMAS[name], name)
    # A single file with one row group is read by one task, so repartition it to parallelize the text processing.
    size_bytes = estimate_size_bytes(raw_df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    is_single_small_file = (
        size_bytes <= ROW_GROUP_BYTES and len(raw_df.inputFiles()) == 1
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if is_single_small_file and num_partitions > 1
        else df
    )
