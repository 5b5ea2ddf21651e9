"""Train a language identification model on labelled texts, calibrate its scores and run inference."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from vouchline.llm.columns import to_valid_utf8
from vouchline.llm.language.features import NGrams, TfIdf
from vouchline.llm.language.ftrl import (
    RESOLUTION,
    Ftrl,
    iter_examples,
    log_softmax,
    logits,
)
from vouchline.llm.totals import sum_over_groups
from vouchline.llm.workers import make_scalar_udf
from vouchline.operators.dimensions import (
    estimate_broadcast_bytes,
    require_broadcastable,
)
from vouchline.operators.relational import first_per_key, top_per_key
from vouchline.sources.schemas import DOUBLE, INT, STRING, schema
from vouchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

UNDETERMINED = "und"
LETTER_PATTERN = regex.compile(r"\p{L}")
PREDICTION_SCHEMA = schema(lang_pred=STRING, score=DOUBLE)
SPARSE_VECTOR_SCHEMA = schema(features=ArrayType(INT), values=ArrayType(FloatType()))
TEMPERATURES = 2.0 ** np.linspace(-5, 5, 161)
BYTES_PER_WEIGHT = 8
OVERSAMPLE_MARGIN = 50


@dataclass(frozen=True)
class Training:
    """Training configuration.

    Attributes:
        texts_per_language: Maximum number of distinct, full-length texts per language used to fit the weights and
            temperature, sampled by hash. Document frequencies are always computed from all texts.
        calibrate_on_every: One in this many sampled texts is held out from training to calibrate the temperature.
        texts_per_shard: Approximate number of texts that one task trains on sequentially.
        ngrams: The feature extractor.
        learner: The optimizer, with its learning rate, penalties and number of epochs.
    """

    texts_per_language: int = 800
    calibrate_on_every: int = 5
    texts_per_shard: int = 400
    ngrams: NGrams = NGrams()
    learner: Ftrl = Ftrl()


DEFAULT_TRAINING = Training()


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: sorted ``languages``, feature-by-language ``weights`` and a softmax ``temperature``."""

    languages: tuple[str, ...]
    tf_idf: TfIdf
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        features, values = self.tf_idf.vector(text)
        log_probs = log_softmax(
            logits(values, self.weights.take(features, axis=0)).astype(float)
            / self.temperature
        )
        return self.languages[log_probs.argmax()], math.exp(log_probs.max())


@scratch_scope()
def train_language_model(
    docs: DataFrame,
    training: Training = DEFAULT_TRAINING,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Train on the rows that have a language label and a text containing a letter. No other columns are read.

    The model is independent of row order and partitioning. Duplicate rows all count towards the document frequencies
    but are deduplicated for sampling, and a text labelled with two languages is an example of each. If no rows are
    usable, the model has no languages.
    """
    labelled = docs.select(
        to_valid_utf8(text).alias("text"),
        F.col(language).cast("string").alias("language"),
    )
    labelled = labelled.where(
        F.isnotnull("language") & F.col("text").rlike(LETTER_PATTERN.pattern)
    )
    labelled = labelled.withColumn("lot", F.xxhash64("language", "text"))
    hashes = materialize(labelled.select("language", "lot").distinct())
    counts, metrics = materialize_with_metrics(
        hashes.groupBy("language").count(), classes=F.count("*")
    )
    n_features = training.ngrams.size
    n_classes = metrics["classes"]
    require_broadcastable(
        docs.sparkSession,
        BYTES_PER_WEIGHT * n_features * n_classes,
        f"{n_classes} languages' weights",
    )
    languages = tuple(sorted(row.language for row in counts.collect()))

    tf_idf = TfIdf.of(labelled, training.ngrams)
    sample, metrics = materialize_with_metrics(
        _sample_per_language(hashes, counts, training.texts_per_language),
        texts=F.count("*"),
    )
    n_shards = metrics["texts"] // training.texts_per_shard + 1
    examples = _build_examples(labelled, sample, languages, tf_idf).withColumn(
        "shard", F.pmod("lot", F.lit(n_shards))
    )
    is_calibration = F.col("number") % training.calibrate_on_every == 0
    weights = training.learner.fit(
        examples.where(~is_calibration), n_shards, n_features, n_classes
    )
    temperature = _fit_temperature(examples.where(is_calibration), weights)
    return LanguageModel(languages, tf_idf, weights, temperature)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its calibrated probability.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties resolve to the first language. Existing columns with these names are replaced. Empty input gives empty output.
    """
    prediction = make_scalar_udf(docs, PREDICTION_SCHEMA, lambda: model.predict)(
        to_valid_utf8(text)
    )
    return docs.withColumns(
        {name: prediction[name] for name in PREDICTION_SCHEMA.names}
    )


def _sample_per_language(
    hashes: DataFrame, counts: DataFrame, sample_size: int
) -> DataFrame:
    """Select the smallest hashes per language. Hashes are uniform, so only the low end of the range needs ranking."""
    expected_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    candidates = hashes.join(F.broadcast(counts), "language").where(
        expected_rank <= 2 * sample_size + OVERSAMPLE_MARGIN
    )
    return top_per_key(candidates, "language", ["lot"], sample_size)


def _build_examples(
    labelled: DataFrame, sample: DataFrame, languages: tuple[str, ...], tf_idf: TfIdf
) -> DataFrame:
    """Vectorize and materialize the sampled texts, each with its ``label`` and per-language rank (``number``)."""
    ranks = sample.selectExpr("lot", "place AS number")
    require_broadcastable(
        sample.sparkSession,
        estimate_broadcast_bytes(ranks),
        "the hashes of the sampled texts",
    )
    texts = first_per_key(labelled.join(F.broadcast(ranks), "lot"), "lot", ["language"])
    label = (
        F.array_position(
            F.lit(list(languages)).cast("array<string>"), F.col("language")
        )
        - 1
    )
    vector = make_scalar_udf(labelled, SPARSE_VECTOR_SCHEMA, lambda: tf_idf.vector)(
        "text"
    )
    examples = texts.select(
        "lot", "number", label.alias("label"), vector.alias("vector")
    )
    return materialize(examples.select("lot", "number", "label", "vector.*"))


def _fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Return the value in ``TEMPERATURES`` that minimizes cross-entropy on the examples, or 1 if there are none.

    As in Platt scaling, labels are smoothed, more strongly when there are fewer examples. Otherwise a perfectly
    classified calibration set would push every score to 1.
    """
    count = examples.count()
    label_smoothing = 1 / (count + 2)
    losses = sum_over_groups(
        examples,
        "shard",
        TEMPERATURES.shape,
        partial(_compute_losses, weights, label_smoothing),
    )
    return float(TEMPERATURES[losses.argmin()]) if count else 1.0


def _compute_losses(weights: np.ndarray, doubt: float, shard: pa.Table) -> np.ndarray:
    losses = np.zeros(len(TEMPERATURES))
    for label, features, values in iter_examples(shard):
        log_probs = log_softmax(
            logits(values, weights[features]) / TEMPERATURES[:, None]
        )
        losses -= (1 - doubt) * log_probs[:, label] + doubt * log_probs.mean(axis=1)
    return np.rint(losses / RESOLUTION).astype(np.int64)
