"""Sparse TF-IDF vectorization of text using hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vouchline.llm.totals import sum_over_batches

CHARACTERS_AT_ONCE = 2**16
CHAR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NGrams:
    """Character n-grams of length 1 to ``longest`` from lowercased, space-padded text, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 16

    @property
    def size(self) -> int:
        return 2**self.bits

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices of the full text and their counts. Long texts are processed in chunks."""
        padded = f" {text.lower()} "
        chunks = (
            np.concatenate([*self._hashed(padded, pos)])
            for pos in range(0, len(padded), CHARACTERS_AT_ONCE)
        )
        if len(padded) <= CHARACTERS_AT_ONCE:
            return np.unique(next(chunks), return_counts=True)
        counts = sum(np.bincount(chunk, minlength=self.size) for chunk in chunks)
        return np.flatnonzero(counts), counts[counts > 0]

    def _hashed(self, text: str, start: int) -> Iterator[np.ndarray]:
        """Yield the feature indices of the n-grams that begin in the chunk at ``start``, one array per length."""
        chunk = text[start : start + CHARACTERS_AT_ONCE + self.longest - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            prefix_hashes = hashes[: len(code_points) - offset]
            hashes = (
                (prefix_hashes ^ prefix_hashes >> 15) + code_points[offset:]
            ) * CHAR_HASH_MULTIPLIER
            yield hashes[:CHARACTERS_AT_ONCE] >> 32 - self.bits


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF vectorizer: the ``ngrams`` extractor and the inverse document frequency of each feature."""

    ngrams: NGrams
    idf: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, ngrams: NGrams) -> "TfIdf":
        """Fit the IDF on the ``text`` of all rows. An extra slot after the document frequencies holds the row count."""

        def accumulate_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
            for text in batch["text"].to_pylist():
                totals[ngrams.counts(text)[0]] += 1
            totals[-1] += len(batch)

        totals = sum_over_batches(
            texts.select("text"), (ngrams.size + 1,), accumulate_batch
        )
        return cls(ngrams, 1 + np.log((1 + totals[-1]) / (1 + totals[:-1])))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and their L2-normalized TF-IDF values, using sublinear term frequency."""
        features, counts = self.ngrams.counts(text)
        values = (1 + np.log(counts)) * self.idf.take(features)
        return features.astype(np.int32), (
            values / np.sqrt(np.square(values).sum())
        ).astype(np.float32)
