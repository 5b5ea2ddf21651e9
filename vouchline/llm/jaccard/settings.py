"""Similarity join settings, and the recursion depth and number of runs derived from them."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from vouchline.llm.jaccard.shingles import PATH_TOKENS

MIN_DEPTH = 4


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and partitioning settings for the join.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity of two texts' shingle sets for the texts to be linked.
        recall: Probability of finding a link exactly at the threshold at maximum depth. It is higher for other links.
        bucket_limit: Buckets with at most this many texts are searched by brute force rather than split.
        block_bytes: Approximate maximum bytes of text on each side of a task's comparison.
        seed: Random seed for path selection.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 250
    block_bytes: int = 16 * 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.width >= 1
            and self.bucket_limit >= 2
        ):
            raise ValueError(f"these settings are out of range: {self}")

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction without floating-point error, so that a similarity of 4/5 meets 0.8."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def branching(self) -> float:
        """Mean tokens sampled per split, chosen so that a pair at the threshold shares one child bucket on average."""
        return 1 / self.threshold

    @property
    def most_draws(self) -> int:
        """Maximum number of tokens sampled per split."""
        return math.ceil(self.branching)

    def depth(self, num_texts: int) -> int:
        """Return the maximum recursion depth: enough halvings to reduce ``num_texts`` to ``bucket_limit``."""
        return max(
            MIN_DEPTH, math.ceil(math.log2(max(num_texts, 1) / self.bucket_limit))
        )

    def runs(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall.

        The buckets that a pair shares form a branching process, and a run finds the pair if that process survives. Runs
        share no tokens, so their misses are independent. Within a run, all splits after the first sample from the same
        ``PATH_TOKENS`` tokens, so the survival probability is averaged over how many of those match for the pair.
        """
        survival_prob = 0.0
        for matches in range(PATH_TOKENS + 1):
            outcome_prob = self.threshold**matches * (1 - self.threshold) ** (
                PATH_TOKENS - matches
            )
            survival_prob += (
                math.comb(PATH_TOKENS, matches)
                * outcome_prob
                * self._survival(matches / PATH_TOKENS, depth)
            )
        return (
            math.ceil(math.log(1 - self.recall, 1 - survival_prob))
            if survival_prob < 1
            else 1
        )

    def _survival(self, match_rate: float, depth: int) -> float:
        min_draws, fraction = divmod(self.branching, 1)
        survival_prob = 1.0
        for level in range(depth, 0, -1):
            child_failure_prob = (
                1 - (match_rate if level > 1 else self.threshold) * survival_prob
            )
            survival_prob = 1 - child_failure_prob**min_draws * (
                1 - fraction + fraction * child_failure_prob
            )
        return survival_prob


DEFAULT_SETTINGS = JoinSettings()
