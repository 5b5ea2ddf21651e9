"""Filter out texts that are too short, too repetitive or too random to be prose.

The compression ratio of prose depends mostly on its length. Templated and looping text compresses far better, and
encoded or random data far worse. Each text is measured in full, to detect repetition at any distance, and in fixed-size
chunks, to detect low-quality sections that would otherwise average out. Each text passes through Python once. The
expected range for each length is then fitted per language on the materialized metrics, and the rules run in plain SQL.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from zstandard import ZstdCompressor

from vouchline.functions.choices import first_matching_label
from vouchline.llm.bloom import BloomFilter
from vouchline.llm.columns import to_valid_utf8, text_key
from vouchline.llm.compression_bands import BandRules, with_fitted_limits
from vouchline.llm.jaccard.shingles import shingles
from vouchline.llm.workers import make_scalar_udf
from vouchline.sources.schemas import DOUBLE, LONG, schema
from vouchline.sources.scratch import materialize, materialize_result

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 3
COMPRESSION_LEVEL = 3
FAMILY_WINDOW = 5
MEASURES_SCHEMA = schema(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    n_bytes=LONG,
    bytes_per_character=LONG,
    least_shingle=LONG,
    compression_ratio=DOUBLE,
    chunk_ratios=ArrayType(DOUBLE),
)


@dataclass(frozen=True)
class QualityRules(BandRules):
    """Thresholds that a text must meet, in addition to the compression ratio limits.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by duplicate word trigrams.
        max_bad_chunk_share: Maximum fraction of chunks outside the compression band for their size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_bad_chunk_share: float = 0.25


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Run ``measure_quality`` followed by ``apply_quality_rules``.

    To avoid materializing the text, call them separately and drop it in between.
    """
    return apply_quality_rules(measure_quality(docs, rules, text), rules, language)


def measure_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add the ``MEASURES_SCHEMA`` metrics for each full text, replacing any existing columns with those names.

    Words are split on ASCII whitespace. A null text is treated as empty: it has no words and a null ratio. A text
    shorter than the chunk size has no chunks. Empty input gives empty output.
    """
    measure_udf = make_scalar_udf(
        docs,
        MEASURES_SCHEMA,
        lambda: partial(measure, rules, ZstdCompressor(COMPRESSION_LEVEL)),
    )
    metrics = measure_udf(to_valid_utf8(text))
    return docs.withColumns({name: metrics[name] for name in MEASURES_SCHEMA.names})


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = DEFAULT_RULES, language: str = "lang"
) -> DataFrame:
    """Add ``base_failed`` (word rules only), ``kept``, the first rejection ``reason`` and diagnostic columns.

    The diagnostics are ``lowest_ratio``, ``highest_ratio``, ``n_chunks``, ``n_repetitive_chunks`` and
    ``n_incompressible_chunks``. Existing columns with these names are replaced. A null or empty text is too short, and
    ratio limits are inclusive. Duplicate rows get the same result. Empty input gives empty output.

    Compression bands are fitted per language and script on all texts that pass the word rules. Null languages form one
    group, as do all rows if the language column is missing. Near-duplicates usually share their minimum shingle hash
    and are counted once.
    """
    failures = _failure_conditions(rules)
    base_failed = failures["too_short"] | failures["repeated_words"]
    observations = materialize(metrics).select(
        F.struct("*").alias("row"),
        F.xxhash64(_language_key(metrics, language), "bytes_per_character").alias(
            "kind"
        ),
        F.col("least_shingle").alias("family"),
        "n_bytes",
        F.when(~base_failed, F.col("compression_ratio")).alias("ratio"),
    )
    chunks = F.col("row.chunk_ratios")
    diagnostics = {
        "lowest_ratio": F.col("lowest"),
        "highest_ratio": F.col("highest"),
        "n_chunks": F.size(chunks).cast("long"),
        "n_repetitive_chunks": F.size(
            F.filter(chunks, lambda ratio: ratio < F.col("chunk_lowest"))
        ).cast("long"),
        "n_incompressible_chunks": F.size(
            F.filter(chunks, lambda ratio: ratio > F.col("chunk_highest"))
        ).cast("long"),
    }
    row = F.col("row")
    for name, column in diagnostics.items():
        row = row.withField(name, column)
    with_limits = with_fitted_limits(observations, rules).select(F.inline(F.array(row)))
    reason = first_matching_label(failures)
    return with_limits.withColumns(
        {"base_failed": base_failed, "kept": reason.isNull(), "reason": reason}
    )


def filter_prose(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged.

    No text is materialized, and very few passing texts are shuffled.
    """
    lang = _language_key(docs, language)
    key = text_key(F.concat_ws(" ", lang, text))
    keyed = docs.select(
        F.struct("*").alias("row"),
        key.alias("key"),
        F.col(text).alias("text"),
        lang.alias("lang"),
    )
    metrics = measure_quality(keyed.drop("row"), rules).drop("text")
    rejected = materialize_result(
        lambda: apply_quality_rules(metrics, rules)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    bloom = BloomFilter.of(rejected, "key", rejected.count())
    rows = keyed.select("key", "row")
    false_positives = bloom.possible_hits(rows, "key").join(
        rejected, "key", "left_anti"
    )
    return bloom.sure_misses(rows, "key").union(false_positives).select("row.*")


def measure(rules: QualityRules, compressor: ZstdCompressor, text: str) -> dict:
    """Compute the ``MEASURES_SCHEMA`` metrics for one text.

    Bytes per character is a proxy for script: it separates Latin from Cyrillic or Arabic, and those from Chinese.
    """
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    size = rules.chunk_bytes
    starts = (
        [min(start, len(data) - size) for start in range(0, len(data), size)]
        if len(data) >= size
        else []
    )
    return {
        "n_words": len(words),
        "word_chars": len(text) - _count_occurrences(data, WHITE_SPACE),
        "n_symbols": _count_occurrences(data, SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_bytes": len(data),
        "bytes_per_character": round(len(data) / max(len(text), 1)),
        "least_shingle": int(shingles(data, FAMILY_WINDOW)[0]) >> 1,
        "compression_ratio": (
            len(compressor.compress(data)) / len(data) if data else None
        ),
        "chunk_ratios": [
            len(compressor.compress(data[start : start + size])) / size
            for start in starts
        ],
    }


def _language_key(docs: DataFrame, language: str) -> Column:
    """Encode the language as JSON, so that null is distinct from every language name."""
    return F.to_json(
        F.array(
            (F.col(language) if language in docs.columns else F.lit(None)).cast(
                "string"
            )
        )
    )


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    bad_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    return {
        "too_short": F.col("n_words") < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * F.col("n_words"),
        "repetitive": F.col("compression_ratio") < F.col("lowest_ratio"),
        "incompressible": F.col("compression_ratio") > F.col("highest_ratio"),
        "bad_chunks": bad_chunks > rules.max_bad_chunk_share * F.col("n_chunks"),
    }


def _count_occurrences(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW)), strict=False))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_duplicate = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(
        np.count_nonzero(np.convolve(is_duplicate, np.ones(REPEAT_WINDOW, bool)))
    )
