"""Text shingling and the MinHash samples used for candidate generation."""

from functools import cache

import numpy as np
from pyspark.sql.types import ArrayType, BinaryType
from xxhash import xxh3_64_intdigest

from vouchline.sources.schemas import INT, schema

PATH_TOKENS = 64
SKETCH_BYTES = 128
SAMPLE_SCHEMA = schema(tokens=ArrayType(INT), sketch=BinaryType())

MAX_CELLS_PER_BATCH = 2**18
WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word n-grams. Shorter or empty texts get one hash."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes = (
            hashes * WORD_HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        )
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def samples(text: bytes, width: int, tokens: int) -> dict:
    """Compute a text's MinHash values. Two texts match on each with probability equal to their Jaccard similarity.

    In the result, ``tokens`` holds the requested number of 32-bit values for the runs' first splits, and ``sketch``
    holds one-byte values for estimating similarity.
    """
    minhashes = _compute_minhashes(
        shingles(text, width), _permutation_multipliers(max(tokens, SKETCH_BYTES), 0)
    )
    return {
        "tokens": minhashes[:tokens].astype(np.int32),
        "sketch": minhashes[:SKETCH_BYTES].astype(np.uint8).tobytes(),
    }


def path_tokens(row: dict, width: int) -> list[np.ndarray]:
    """Compute independent MinHash values of the row's ``text`` for each of its ``runs`` (numbered from 1)."""
    hashes = shingles(row["text"], width)
    return [
        _compute_minhashes(hashes, _permutation_multipliers(PATH_TOKENS, run)).astype(
            np.int32
        )
        for run in row["runs"]
    ]


@cache
def _permutation_multipliers(count: int, seed: int) -> np.ndarray:
    """Return one odd multiplier per MinHash function. Multiplying by an odd number permutes the 32-bit integers."""
    return np.array(
        [xxh3_64_intdigest(n.to_bytes(4), seed) | 1 for n in range(count)], np.uint64
    ).astype(np.uint32)


def _compute_minhashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    low_bits = hashes.astype(np.uint32)
    batch_size = max(1, MAX_CELLS_PER_BATCH // len(hashes))
    argmins = [
        (multipliers[i : i + batch_size, None] * low_bits).argmin(axis=1)
        for i in range(0, len(multipliers), batch_size)
    ]
    return hashes[np.concatenate(argmins)] >> np.uint64(32)
