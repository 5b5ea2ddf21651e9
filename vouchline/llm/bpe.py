"""Byte-level BPE encoding and decoding using a tiktoken-format rank file.

Applying a piece's merges one by one takes superlinear time. However, a token sequence is the BPE encoding if and only
if every adjacent pair, re-encoded in isolation, yields the same two tokens. The encoder therefore greedily takes the
longest token compatible with the previous one and backtracks when there is none. Only one such sequence reaches any
position, so dead-end positions are never retried and the running time is linear in the length of the piece.
"""

import base64
from collections import defaultdict
from io import BytesIO
from itertools import pairwise
from math import inf
from os import PathLike
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from vouchline.llm.columns import null_to_empty, to_valid_utf8
from vouchline.llm.workers import WordCache, TaskLocal, find_matches, make_batch_udf
from vouchline.sources.schemas import BOOLEAN, INT, schema

# Pre-tokenizes text into pieces that are encoded separately, as the public 50k byte-level vocabularies expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHE_BYTES = 48 * 2**20
BYTES_PER_PAIR = 64
PIECE_CACHE_KEEP_RATIO = 7 / 8


def encode(
    docs: DataFrame,
    rank_file: str | PathLike,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for the full text, without special tokens. Null or empty text yields an empty array.

    Like all transforms in this module, it overwrites existing output columns and gives empty output for empty input.
    """
    encoder = _per_task_encoder(rank_file, pattern)
    encode_udf = make_batch_udf(
        docs, ArrayType(INT), lambda texts: _encode_batch(texts, encoder.value)
    )
    # Mark the UDF nondeterministic so Spark does not re-encode the text for every Python UDF that reads the ids.
    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(to_valid_utf8(text))
    )


def decode(
    docs: DataFrame, rank_file: str | PathLike, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing the ``decoded`` column.

    The bytes are valid UTF-8 only if the ids start and end on character boundaries. The result is null if the array
    is null or contains a null or an out-of-vocabulary id.
    """
    tokens = _tokens_by_id(rank_file)
    decode_udf = make_batch_udf(
        docs, BinaryType(), lambda lists: _decode_batch(lists, tokens)
    )
    return docs.withColumn("decoded", decode_udf(token_ids))


def round_trip(
    docs: DataFrame,
    rank_file: str | PathLike,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two.

    If ``packed`` is True, the ids are returned only as ``packed_ids``, in the format of ``pack_token_ids``.
    """
    id_field = {"packed_ids": BinaryType()} if packed else {"token_ids": ArrayType(INT)}
    encoder = _per_task_encoder(rank_file, pattern)
    tokens = _tokens_by_id(rank_file)
    result_schema = schema(**id_field, decoded=BinaryType())

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        lists = _encode_batch(texts, encoder.value)
        return pa.StructArray.from_arrays(
            [_packed(lists) if packed else lists, _decode_batch(lists, tokens)],
            result_schema.names,
        )

    result = make_batch_udf(docs, result_schema, round_trip_batch)(to_valid_utf8(text))
    return docs.withColumns({name: result[name] for name in result_schema.names})


def encode_and_verify(
    docs: DataFrame,
    rank_file: str | PathLike,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
) -> DataFrame:
    """Apply ``encode`` and add or replace ``round_trips``: whether the ids decode to exactly the original bytes.

    The comparison runs in the Python worker to avoid serializing the text back to the JVM.
    """
    encoder = _per_task_encoder(rank_file, pattern)
    tokens = _tokens_by_id(rank_file)
    result_schema = schema(token_ids=ArrayType(INT), same=BOOLEAN)

    def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
        lists = _encode_batch(texts, encoder.value)
        matches_input = pc.equal(_decode_batch(lists, tokens), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([lists, matches_input], result_schema.names)

    result = make_batch_udf(docs, result_schema, encode_and_verify_batch)(
        to_valid_utf8(text)
    )
    return docs.withColumns(
        {
            "token_ids": result.token_ids,
            "round_trips": result.same & F.is_valid_utf8(null_to_empty(text)),
        }
    )


def pack_token_ids(docs: DataFrame, token_ids: str = "token_ids") -> DataFrame:
    """Add or replace ``packed_ids``: the ids as little-endian uint32 values, the format used in training shards.

    The result is null if the array is null or contains a null.
    """
    return docs.withColumn(
        "packed_ids", make_batch_udf(docs, BinaryType(), _packed)(token_ids)
    )


class Encoder:
    """BPE encoder for one text at a time. Bytes are stored as Latin-1 strings for the Aho-Corasick matcher.

    The piece cache and the token pair cache together use at most ``memo_bytes``.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        memo_bytes: int = MAX_CACHE_BYTES,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._matcher = ahocorasick.Automaton()
        for token in self._ranks:
            self._matcher.add_word(token, (token, len(token) - 1))
        self._matcher.make_automaton()
        self._shorter = {
            token: self._longest_prefix(token[:-1]) for token in self._ranks
        }
        self._packed = {
            token: rank.to_bytes(4, "little") for token, rank in self._ranks.items()
        }
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_known = 0
        self._most_pairs = memo_bytes // 3 // BYTES_PER_PAIR + 1
        self._piece_ids = WordCache(
            self._encode_piece, 2 * memo_bytes // 3, PIECE_CACHE_KEEP_RATIO
        )

    def encode(self, text: str) -> np.ndarray:
        # By default, regex releases the GIL for every match, which accounts for a third of the matching time.
        pieces = find_matches(text, self._pattern, concurrent=False)
        buffer = BytesIO()
        buffer.writelines(map(self._piece_ids.__getitem__, pieces))
        return np.frombuffer(buffer.getvalue(), "<i4")

    def _encode_piece(self, piece: str) -> bytes:
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        return self._packed.get(data) or b"".join(
            map(self._packed.get, self._backtrack(data))
        )

    def _backtrack(self, data: str) -> list[str]:
        size = len(data)
        prefix_by_token = self._shorter
        pair_cache = self._may_follow
        longest_match = [""] * (size + 1)
        for last_index, (token, offset) in self._matcher.iter(data):
            longest_match[last_index - offset] = token
        tokens, dead_ends = [""], set()
        start, token = 0, longest_match[0]
        while start < size:
            if not token:
                dead_ends.add(start)
                start -= len(tokens[-1])
                token = prefix_by_token[tokens.pop()]
                continue
            end = start + len(token)
            is_compatible = pair_cache[tokens[-1]].get(token)
            if is_compatible is None:
                is_compatible = self._learn(tokens[-1], token)
            if is_compatible and end not in dead_ends:
                tokens.append(token)
                start, token = end, longest_match[end]
            else:
                token = prefix_by_token[token]
        return tokens[1:]

    def _learn(self, left: str, right: str) -> bool:
        self._pairs_known += 1
        if self._pairs_known % self._most_pairs == 0:
            self._may_follow.clear()
        is_compatible = self._may_follow[left][right] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that merging the pair's bytes, lowest rank first, yields the same tokens. ``left`` may be empty."""
        parts = list(left + right)
        get_rank = self._ranks.get
        ranks = [get_rank(first + second, inf) for first, second in pairwise(parts)]
        while (min_rank := min(ranks, default=inf)) < inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], inf)
        return parts == ([left, right] if left else [right])

    def _longest_prefix(self, data: str) -> str:
        while data and data not in self._ranks:
            data = data[:-1]
        return data


def read_ranks(contents: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    fields = contents.split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


def _encode_batch(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    return pa.array(list(map(encoder.encode, texts.to_pylist())), pa.list_(pa.int32()))


def _packed(lists: pa.ListArray) -> pa.Array:
    id_arrays = (
        ids.values if ids.is_valid and not ids.values.null_count else None
        for ids in lists
    )
    return pa.array(
        [
            None if ids is None else ids.to_numpy().astype("<u4").tobytes()
            for ids in id_arrays
        ],
        pa.binary(),
    )


def _decode_batch(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    in_range = pc.and_(
        pc.greater_equal(lists.values, 0), pc.less(lists.values, len(tokens))
    )
    token_bytes = tokens.take(pc.if_else(in_range, lists.values, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(lists.offsets, token_bytes, mask=lists.is_null()), b""
    )


def _per_task_encoder(rank_file: str | PathLike, pattern: str) -> TaskLocal:
    contents = Path(rank_file).read_bytes()
    return TaskLocal(lambda: Encoder(read_ranks(contents), pattern))


def _tokens_by_id(rank_file: str | PathLike) -> pa.Array:
    tokens = {
        rank: token for token, rank in read_ranks(Path(rank_file).read_bytes()).items()
    }
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
