import re

import pytest

from vouchline.llm.workers import LONG_TEXT_THRESHOLD, WordCache, find_matches


def test_cache_capacity_depends_on_word_length():
    def get_peak_cache_size(word_length: int) -> int:
        cache = WordCache(str.upper, limit=200_000)
        sizes = []
        for i in range(1_000):
            word = str(i).rjust(word_length, "x")
            assert cache[word] == word.upper()
            sizes.append(len(cache))
        return max(sizes)

    assert get_peak_cache_size(5) == 1_000
    assert get_peak_cache_size(10_000) == 3


@pytest.mark.parametrize("kept_share", [0, 0.5])
def test_eviction_retains_earliest_words_only_if_configured(kept_share):
    cache = WordCache(str.upper, limit=20_000, kept_share=kept_share)
    for word in ["the", *map(str, range(1_000))]:
        assert cache[word] == word.upper() and len(cache) < 150
    assert ("the" in cache) == (kept_share > 0)


@pytest.mark.parametrize("pattern", [r"\w+", r"(a)(b)?"])
@pytest.mark.parametrize("repeats", [0, 2, LONG_TEXT_THRESHOLD])
def test_find_matches_returns_full_matches_for_short_and_long_texts(pattern, repeats):
    assert (
        list(find_matches("ab a " * repeats, re.compile(pattern)))
        == ["ab", "a"] * repeats
    )
