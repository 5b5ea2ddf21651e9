"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds the matching pieces, and the Viterbi recurrence tracks only the best score and its
token count. The rules follow SentencePiece's unigram encoder: ties go to the path with the longer last piece, and an
out-of-vocabulary character scores ten less than the lowest-scoring piece.
"""

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from operator import itemgetter
from os import PathLike
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from vouchline.llm.columns import to_valid_utf8
from vouchline.llm.workers import WordCache, find_matches, make_scalar_udf
from vouchline.sources.schemas import LONG

UNKNOWN_PENALTY = 10.0
WORD_PATTERN = re.compile("▁*[^▁]+|▁+")


def count_tokens(
    docs: DataFrame, model_file: str | PathLike, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the whole text's best-scoring segmentation (0 for null or empty text).

    Pieces, scores and normalization come from a SentencePiece model. For a unigram model the count matches its encoder.
    Other model types, such as BPE, are treated as unigram models, so the count may differ from their own encoding.
    An existing ``n_tokens`` column is replaced. Empty input yields empty output.
    """
    model_proto = Path(model_file).read_bytes()
    return docs.withColumn(
        "n_tokens",
        make_scalar_udf(docs, LONG, lambda: _load_token_counter(model_proto).count)(
            to_valid_utf8(text_col)
        ),
    )


class TokenCounter:
    """Counts the tokens in a text. Counts are computed and cached per word, unless a piece could span two words."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }

        self._normalize = model.normalize
        self._falls_back_on_bytes = any(map(model.is_byte, piece_ids))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._words_stand_alone = "▁" in scores and all(
            map(WORD_PATTERN.fullmatch, scores)
        )
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1))
        self._matcher.make_automaton()
        self._count_word = WordCache(self._viterbi).__getitem__

    def count(self, text: str) -> int:
        normalized = self._normalize(text)
        if self._words_stand_alone:
            return sum(map(self._count_word, find_matches(normalized, WORD_PATTERN)))
        return self._viterbi(normalized)

    def _viterbi(self, normalized: str) -> int:
        """Return the token count of the best-scoring path.

        Edges arrive ordered by end index, longest first, so keeping the first of equal scores applies the tie-break.
        """
        scores = [0.0] + [-inf] * len(normalized)
        counts = [0] * (len(normalized) + 1)
        in_unknown_run = [False] * (len(normalized) + 1)
        for last_index, (length, score, num_tokens) in self._steps(normalized):
            end = last_index + 1
            start = end - length
            if (path_score := scores[start] + score) > scores[end]:
                scores[end], in_unknown_run[end] = path_score, not num_tokens
                counts[end] = counts[start] + (num_tokens or not in_unknown_run[start])
        return counts[-1]

    def _steps(self, normalized: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return the lattice edges as ``(last_index, (length, score, num_tokens))``.

        With byte fallback, an unknown character counts as one token per byte. Otherwise its ``num_tokens`` is 0, and
        each run of unknown characters counts as a single token.
        """
        matches = self._matcher.iter(normalized)
        if self._characters.issuperset(normalized):
            return matches
        unknown_edges = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._falls_back_on_bytes else 0,
                ),
            )
            for index, character in enumerate(normalized)
            if character not in self._characters
        )
        return heapq.merge(matches, unknown_edges, key=itemgetter(0))


@lru_cache(1)
def _load_token_counter(model_file: bytes) -> TokenCounter:
    return TokenCounter(model_file)
