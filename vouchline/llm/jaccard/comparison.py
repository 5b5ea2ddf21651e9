"""Exact Jaccard comparisons over a bounded number of texts within a single task."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from vouchline.llm.jaccard.settings import JoinSettings
from vouchline.llm.jaccard.shingles import shingles


def centre_of(texts: list[bytes], settings: JoinSettings) -> bytes:
    """Return the shingles that occur in a majority of ``texts``, packed as bytes."""
    return _majority_shingles(
        [shingles(text, settings.width) for text in texts]
    ).tobytes()


def distance_from_centre(row: dict, settings: JoinSettings) -> float:
    """Return the Jaccard distance between the row's ``text`` and ``centre``."""
    return float(_distance_to_centre(row, settings))


def is_near_centre(row: dict, settings: JoinSettings, radius: Fraction) -> bool:
    """Return whether ``text`` is within Jaccard distance ``radius`` of ``centre``, using exact arithmetic."""
    return _distance_to_centre(row, settings) <= radius


def compare_texts(batch: pa.Table, settings: JoinSettings) -> pa.Table:
    """Find the links in one ``(block, shift)`` batch.

    Probe rows (``is_visitor``) are compared with the block's own rows, which form the build side. When ``shift`` is 0,
    the build rows are also compared with each other.
    """
    batch = batch.sort_by([("is_visitor", "ascending"), ("node", "ascending")])
    shingle_sets = [
        shingles(text, settings.width) for text in batch["text"].to_pylist()
    ]
    build_count = batch["is_visitor"].to_pylist().count(False)
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(shingle_sets), np.int64)
    roots = np.arange(len(shingle_sets))
    start = 1 if batch["shift"][0].as_py() == 0 else build_count
    for i, matches in _find_similar_sets(
        shingle_sets, build_count, start, settings.exact_threshold
    ):
        link_counts[i] += copies[matches].sum()
        link_counts[matches] += copies[i]
        to_merge = np.zeros(len(shingle_sets), bool)
        to_merge[roots[matches]] = to_merge[i] = True
        roots[to_merge[roots]] = to_merge.argmax()
    return pa.table(
        {"node": batch["node"], "root": batch["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _find_similar_sets(
    sets: list[np.ndarray], build_count: int, start: int, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set index from ``start`` onward, with the indices of earlier build-side sets that meet ``threshold``.

    The first ``build_count`` sets go into an inverted index, each stored as its symmetric difference from their
    majority shingles. This preserves pairwise differences and makes near duplicates cost only as much as their edits.
    """
    majority = _majority_shingles(sets[:build_count])
    diffs = [np.setxor1d(hashes, majority, assume_unique=True) for hashes in sets]
    sizes = np.array([len(hashes) for hashes in sets])
    diff_sizes = np.array([len(diff) for diff in diffs])

    index = np.concatenate(diffs[:build_count])
    order = index.argsort()
    index = index[order]
    set_ids = np.repeat(np.arange(build_count), diff_sizes[:build_count])[order]
    for i in range(start, len(sets)):
        ends = index.searchsorted(diffs[i], "right")
        lengths = ends - index.searchsorted(diffs[i], "left")
        postings = np.repeat(ends - lengths.cumsum(), lengths) + np.arange(
            lengths.sum()
        )
        hamming = (
            diff_sizes[:build_count]
            + diff_sizes[i]
            - 2 * np.bincount(set_ids[postings], minlength=build_count)
        )
        size_sums = sizes[:build_count] + sizes[i]
        is_similar = (size_sums - hamming) * threshold.denominator >= (
            size_sums + hamming
        ) * threshold.numerator
        yield i, np.flatnonzero(is_similar[:i])


def _distance_to_centre(row: dict, settings: JoinSettings) -> Fraction:
    text_shingles = shingles(row["text"], settings.width)
    centre = np.frombuffer(row["centre"], np.uint64)
    hamming = len(np.setxor1d(text_shingles, centre, assume_unique=True))
    return Fraction(2 * hamming, len(text_shingles) + len(centre) + hamming)


def _majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]
