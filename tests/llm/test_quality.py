"""Tests for document quality filtering. The low-quality texts are synthetic."""

import base64
import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    edited,
    generate_prose,
    uses_python_worker,
    read_corpus_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_rows
from vouchline.llm import quality
from vouchline.llm.quality import DEFAULT_RULES, evaluate_quality, filter_prose, measure
from vouchline.llm.queries import document_quality

WORD_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_word_measures(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = (text or "").split("\n")
    trigram_positions = {}
    for index in range(len(words) - 2):
        trigram_positions.setdefault(tuple(words[index : index + 3]), []).append(index)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(words_of(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(
            {
                start + offset
                for positions in trigram_positions.values()
                if len(positions) > 1
                for start in positions
                for offset in range(3)
            }
        ),
    )


def generate_noise(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def generate_templated_text(n_words: int) -> str:
    return " ".join(
        f"https://shop.example/catalogue/item?colour=blue&number={number}"
        for number in range(n_words)
    )


@given(
    st.lists(
        st.sampled_from(
            ["a", "b", "é#", " ", " ", "\n", "\r", "\x0b", "\x1c", "\u00a0"]
        ),
        max_size=60,
    )
)
def test_word_measures_match_reference(parts):
    measures = measure(DEFAULT_RULES, ZstdCompressor(), "".join(parts))
    assert tuple(measures[name] for name in WORD_MEASURES) == reference_word_measures(
        "".join(parts)
    )


def test_rules_report_rejection_reasons_and_keep_valid_prose(spark):
    repeated_text = " ".join([generate_prose(1, 25)] * 2)
    cases = {
        generate_prose(0, 49): "too_short",
        generate_prose(0, 50): None,
        generate_prose(0, 2_000): None,
        generate_prose(0, 300_000): None,
        f"{repeated_text} {generate_prose(2, 50)}": None,
        f"{repeated_text} {generate_prose(2, 49)}": "repeated_words",
        generate_templated_text(200): "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_templated_text(100)} {generate_noise(200)}": "bad_chunks",
        f"{generate_prose(3, 5_000)} {generate_noise(100)}": None,
    }
    evaluated_df = evaluate_quality(documents(spark, list(cases)))
    assert collect_sorted_by_id(evaluated_df, "reason") == list(cases.values())
    assert collect_sorted_by_id(evaluated_df, "kept") == [
        reason is None for reason in cases.values()
    ]
    assert collect_sorted_by_id(evaluated_df, "base_failed") == [
        reason in ("too_short", "repeated_words") for reason in cases.values()
    ]


def test_compression_ratio_bounds_decrease_with_length():
    lower_bounds, upper_bounds = zip(
        *(DEFAULT_RULES.band(length) for length in (0, 100, 1_000, 10_000, 10**9)),
        strict=True,
    )
    assert list(lower_bounds) == sorted(set(lower_bounds), reverse=True)
    assert list(upper_bounds) == sorted(set(upper_bounds), reverse=True)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100), generate_prose(0, 100)]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "reason", "n_words"
    )
    assert collect_rows(evaluate_quality(docs), "doc_id", *WORD_MEASURES) == [
        (doc_id, *reference_word_measures(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(filter_prose(docs)) == collect_rows(
        docs.where(f"doc_id >= {len(EDGE_CASE_TEXTS)}")
    )
    assert collect_rows(evaluate_quality(documents(spark, []))) == []


def test_report_measures_every_sample_document(spark, data_dir):
    report = document_quality(spark, data_dir / "sf0.01")
    expected = [
        (row["doc_id"], *reference_word_measures(row["text"]))
        for row in read_corpus_rows(data_dir / "sf0.01")
    ]
    assert collect_rows(report, "doc_id", *WORD_MEASURES) == expected
    assert set(collect_rows(report, "base_failed", "kept")) == {
        (False, True),
        (False, False),
        (True, False),
    }


def test_fitted_bounds_separate_low_quality_text_from_prose(spark, data_dir):
    """Fitting is unsupervised, and labels for odd document IDs are held out from hyperparameter tuning."""
    corpus_dir = data_dir / "sf0.1"
    kept_by_id = dict(
        collect_rows(
            document_quality(spark, corpus_dir).where(
                "NOT base_failed AND doc_id % 2 = 1"
            ),
            "doc_id",
            "kept",
        )
    )
    labels = [
        row
        for row in read_corpus_rows(corpus_dir, "labels")
        if row["doc_id"] in kept_by_id
    ]
    low_quality_kept, high_quality_kept = (
        [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == label]
        for label in (0, 1)
    )
    assert sum(low_quality_kept) < 0.4 * len(low_quality_kept)
    assert sum(high_quality_kept) > 0.98 * len(high_quality_kept)


def test_bounds_are_not_skewed_by_duplicates_or_majority_language(spark):
    normal_texts = [generate_prose(seed, 200) for seed in range(100)]
    padded_texts = [
        generate_prose(seed, 130).replace(" ", "### ") for seed in range(100, 131)
    ]
    duplicates = [padded_texts[0]] * 200 + [
        edited(padded_texts[0], 1, seed) for seed in range(200)
    ]
    docs = documents(spark, normal_texts + duplicates + padded_texts[1:])
    docs = docs.withColumn(
        "lang", F.when(F.col("doc_id") < len(normal_texts + duplicates), "en")
    )
    assert (
        collect_sorted_by_id(evaluate_quality(docs), "kept")
        == [True] * 100 + [False] * 400 + [True] * 30
    )
    assert filter_prose(docs).count() == 130
    assert filter_prose(docs.where("lang = 'en'").drop("lang")).count() == 100


def test_bounds_narrow_gradually_as_language_sample_size_grows(spark):
    padded_text, sizes = generate_prose(100, 130).replace(" ", "### "), range(1, 41)
    rows = [
        (padded_text if seed == size else generate_prose(seed, 200), str(size))
        for size in sizes
        for seed in range(size + 1)
    ]
    evaluated_df = evaluate_quality(
        documents(spark, *zip(*rows, strict=True)), language="source"
    ).where(F.col("text") == padded_text)
    _, lower_bounds, kept = zip(
        *collect_rows(evaluated_df.selectExpr("int(source)", "lowest_ratio", "kept")),
        strict=True,
    )
    assert lower_bounds[0] < lower_bounds[5] < lower_bounds[-1]
    assert (
        max(abs(current - previous) for previous, current in pairwise(lower_bounds[9:]))
        < 0.01
    )
    assert not any(kept[14:])


def test_each_text_is_measured_once(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        quality, "ZstdCompressor", lambda level: CountingCompressor(level)
    )

    class CountingCompressor:
        def __init__(self, level: int):
            self._compressor = ZstdCompressor(level)

        def compress(self, data: bytes) -> bytes:
            calls.add(1)
            return self._compressor.compress(data)

    filtered_df = filter_prose(
        documents(spark, [generate_prose(seed, 100) for seed in range(30)])
    )
    assert (filtered_df.count(), calls.value, uses_python_worker(filtered_df)) == (
        30,
        30,
        False,
    )
