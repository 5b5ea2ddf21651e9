"""Tests for language identification. The languages defined here are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows
from vouchline.llm.language import (
    Ftrl,
    NGrams,
    Training,
    features,
    identify_language,
    train_language_model,
)
from vouchline.llm.queries import predict_document_languages

SYLLABLES = {
    "north": "ka ri on st ul ø ta",
    "south": "ta ri lo mi ña que ka",
    "east": "ка ри он ло ta",
}
FAST_TRAINING = Training(
    texts_per_language=30,
    texts_per_shard=40,
    ngrams=NGrams(bits=12),
    learner=Ftrl(epochs=1),
)


def generate_text(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


LABELLED_TEXTS = [
    (generate_text(language, seed, 12), language)
    for seed in range(60)
    for language in SYLLABLES
]


def train_model(spark, rows, training_config=FAST_TRAINING):
    return train_language_model(
        documents(spark, *zip(*rows, strict=True)), training_config, language="source"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, LABELLED_TEXTS)


@pytest.mark.parametrize("at_once", [1, 7, 1_000])
@pytest.mark.parametrize("text", ["", "a", "Abab abab 日本🙂 ABAB"])
def test_counts_each_ngram_once_regardless_of_chunk_size(monkeypatch, text, at_once):
    monkeypatch.setattr(features, "CHARACTERS_AT_ONCE", at_once)
    padded = f" {text.lower()} "
    expected = Counter(
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded) - size + 1)
    )
    assert sorted(NGrams().counts(text)[1]) == sorted(expected.values())


def test_weights_match_published_per_coordinate_ftrl_update(spark):
    rng = random.Random(0)
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.8, l2=0.1, epochs=2)
    rows = [
        (0, i, i % 3, [i % 3, rng.randrange(3, 9)], [1.0, rng.random()])
        for i in range(40)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(coord) -> float:
        soft_thresholded = math.copysign(max(abs(z[coord]) - learner.l1, 0), -z[coord])
        return soft_thresholded / (
            (learner.beta + math.sqrt(n[coord])) / learner.alpha + learner.l2
        )

    for _, _, label, *vector in rows * 2:
        pairs = list(zip(*vector, strict=True))
        exp_logits = [
            math.exp(
                sum(
                    value * compute_weight((feature, class_id))
                    for feature, value in pairs
                )
            )
            for class_id in range(3)
        ]
        for class_id in range(3):
            for feature, value in pairs:
                coord, gradient = (feature, class_id), value * (
                    exp_logits[class_id] / sum(exp_logits) - (class_id == label)
                )
                sigma = (
                    math.sqrt(n[coord] + gradient**2) - math.sqrt(n[coord])
                ) / learner.alpha
                z[coord], n[coord] = (
                    z[coord] + gradient - sigma * compute_weight(coord),
                    n[coord] + gradient**2,
                )

    examples_df = spark.createDataFrame(
        rows, "shard int, lot int, label int, features array<int>, values array<float>"
    )
    weights = learner.fit(examples_df, shards=1, features=9, classes=3)
    assert np.allclose(
        weights,
        [
            [compute_weight((feature, class_id)) for class_id in range(3)]
            for feature in range(9)
        ],
        atol=1e-4,
    )
    assert weights[:3].all() and not weights[3:].all()


def test_document_frequencies_use_full_corpus_not_sample(model):
    doc_freqs = Counter(
        feature
        for text, _ in LABELLED_TEXTS
        for feature in FAST_TRAINING.ngrams.counts(text)[0].tolist()
    )
    expected = [
        1 + math.log((1 + len(LABELLED_TEXTS)) / (1 + doc_freqs[feature]))
        for feature in range(FAST_TRAINING.ngrams.size)
    ]
    assert np.allclose(model.tf_idf.idf, expected)


def test_model_is_unaffected_by_row_order_partitioning_and_invalid_rows(
    spark, configured, model
):
    configured({"spark.sql.shuffle.partitions": "2"})
    retrained = train_model(
        spark,
        [*LABELLED_TEXTS[::-1], (None, "west"), ("12 !", "west"), ("unlabelled", None)],
    )
    assert (retrained.languages, retrained.temperature) == (
        ("east", "north", "south"),
        model.temperature,
    )
    assert np.array_equal(retrained.weights, model.weights)


def test_handles_edge_cases_and_long_text_with_prefix_in_another_language(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "42 + 🙂",
        f"{generate_text('east', 0, 50)} {generate_text('south', 0, 200_000)}",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "language")
    predictions_df = identify_language(docs, model)
    rows = collect_rows(predictions_df, "doc_id", "lang_pred", "score")
    for text, (_, language, score) in zip(texts, rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            language in SYLLABLES and 1 / 3 <= score <= 1
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert rows[-1][1] == "south"
    assert predictions_df.columns == [*docs.columns, "lang_pred"]


def test_temperature_scaling_calibrates_scores(spark):
    # A quarter of the labels are deliberately flipped, so calibrated scores should be close to 0.75.
    rng = random.Random(0)
    languages = ("north", "east")
    rows = [
        (
            generate_text(languages[seed % 2], seed, 30),
            languages[(seed + (rng.random() < 0.25)) % 2],
        )
        for seed in range(1_200)
    ]
    low_lr_config = replace(
        FAST_TRAINING,
        texts_per_language=1_000,
        calibrate_on_every=2,
        learner=Ftrl(alpha=0.003, epochs=1),
    )
    model = train_model(spark, rows, replace(low_lr_config, texts_per_shard=600))
    unseen_texts = [
        generate_text(languages[seed % 2], -seed, 30) for seed in range(1, 200)
    ]
    assert abs(mean(model.predict(text)[1] for text in unseen_texts) - 0.75) < 0.06
    assert (
        abs(
            mean(
                replace(model, temperature=1).predict(text)[1] for text in unseen_texts
            )
            - 0.75
        )
        > 0.1
    )


@pytest.mark.parametrize(
    ("languages", "expected"),
    [([], []), ([None], [("und", 0)]), (["north"], [("north", 1)])],
)
def test_handles_empty_unlabelled_and_single_language_corpora(
    spark, tmp_path, languages, expected
):
    corpus_dir = write_corpus(
        tmp_path,
        "documents",
        [{"doc_id": 0, "text": "kari", "lang": lang} for lang in languages],
    )
    assert (
        collect_rows(
            predict_document_languages(spark, corpus_dir), "lang_pred", "score"
        )
        == expected
    )


def test_held_out_documents_are_predicted_accurately_without_leakage(
    spark, data_dir, tmp_path
):
    docs = read_corpus_rows(data_dir / "sf0.01")
    report = collect_rows(predict_document_languages(spark, data_dir / "sf0.01"))
    assert [row[:2] for row in report] == [
        (doc["doc_id"], zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2) for doc in docs
    ]
    held_out = [(doc, row) for doc, row in zip(docs, report, strict=True) if row[1]]
    assert mean(doc["lang"] == row[2] for doc, row in held_out) > 0.97

    for doc, _ in held_out:
        doc.update(lang="other", text="something else entirely")
    rerun_report = collect_rows(
        predict_document_languages(spark, write_corpus(tmp_path, "documents", docs))
    )
    assert [row for row in rerun_report if not row[1]] == [
        row for row in report if not row[1]
    ]
