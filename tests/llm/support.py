"""Helpers for building small test corpora. All texts, addresses and IDs in these tests are synthetic."""

import math
import random
import re
import tracemalloc
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vouchline.llm.columns import WORD_PATTERN
from vouchline.llm.tables import CORPUS_SCHEMAS
from vouchline.sources.literals import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "same text",
    "same text",
    "it's  they'll\u00a0no-break\u2003em\x1cfile\x85next\x00nul",
    "naïve café 日本語のテキスト Привет 🙂👩‍👩‍👧 e\u0301 \U0010ffff",
    "<|endoftext|> <s> ▁marker",
    "x" * 5_000 + " " * 3_000 + "1234567890" * 300,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with a mix of frequent and rare words that compresses like natural language."""
    rng = random.Random(seed)
    syllables = "ta ri on en lo mi ka su the an er in po de ul st".split()

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            [""] * 8 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence | None = None,
    ids: Sequence | None = None,
) -> DataFrame:
    records = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in records
    ]
    return create_local_df(spark, rows, CORPUS_SCHEMAS["documents"]).repartition(3)


def embeddings(
    spark: SparkSession, vectors: Sequence, ids: Sequence | None = None
) -> DataFrame:
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in zip(ids or range(len(vectors)), vectors, strict=True)
    ]
    return create_local_df(spark, rows, CORPUS_SCHEMAS["embeddings"]).repartition(3)


def make_invalid_vectors(dimensions: int) -> list:
    non_finite_vectors = (
        [0.5] * (dimensions - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    )
    return [None, [], [0.5] * (dimensions + 1), *non_finite_vectors]


def write_corpus(corpus_dir: Path, table: str, rows: list[dict]) -> Path:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(CORPUS_SCHEMAS[table])),
        corpus_dir / f"{table}.parquet",
    )
    return corpus_dir


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "row", "count", "with.dot")}
    )


def collect_sorted_by_id(df: DataFrame, column: str, id_col: str = "doc_id") -> list:
    return df.select(id_col, column).toArrow().sort_by(id_col)[column].to_pylist()


def read_corpus_rows(corpus_dir: Path, table: str = "documents") -> list[dict]:
    arrow_table = pq.read_table(corpus_dir / f"{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def peak_bytes_per_character(func: Callable[[str], object], text: str) -> float:
    tracemalloc.start()
    try:
        func(text)
        return tracemalloc.get_traced_memory()[1] / len(text)
    finally:
        tracemalloc.stop()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|InArrow|InPandas", get_physical_plan(df)))
