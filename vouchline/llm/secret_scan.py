"""Scan texts for credentials, evaluating all rules in a single pass.

The rules are compiled into one automaton that scans a text's bytes in reverse, because in that direction it reports
where matches *start*. A per-rule automaton then reads only the matched bytes to find the end. The time per byte is
independent of the number of rules, and there is no backtracking.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from vouchline.llm.automata import compile_patterns
from vouchline.llm.columns import to_valid_utf8
from vouchline.llm.workers import make_scalar_udf
from vouchline.sources.schemas import LONG, STRING, schema

SPAN_SCHEMA = schema(kind=STRING, start=LONG, value_start=LONG, end=LONG)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: The name under which matches are reported.
        value: The pattern of the secret itself.
        min_length: Minimum value length. Shorter matches are dropped but still consume their text for this rule.
        context: The pattern that must precede the value, matched greedily.
    """

    kind: str
    value: str
    min_length: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule("bearer", r"[\w.~+/-]+=*", min_length=20, context=r"Bearer\x20+"),
    SecretRule("url_password", r"[^\s:/@]+@", min_length=5, context=r"://[^\s:/@]+:"),
    SecretRule("github", r"(gh[oprsu]|github_pat)_\w+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, value_start, end)`` sorted by start and then by rule order.

    Offsets are in code points and the end is exclusive. Each rule yields its non-overlapping, leftmost-longest matches;
    matches from different rules may overlap. A null or empty text gets an empty array. An existing ``secrets`` column
    is replaced. Empty input gives empty output.
    """
    scanner = SecretScanner(rules)
    return docs.withColumn(
        "secrets",
        make_scalar_udf(docs, ArrayType(SPAN_SCHEMA), lambda: scanner.spans)(
            to_valid_utf8(text)
        ),
    )


class SecretScanner:
    """A scanner that applies compiled rules to one text at a time."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self._rules = list(rules)
        self._starts = compile_patterns(patterns, anywhere=True, backwards=True)
        self._matches = [compile_patterns([pattern]) for pattern in patterns]
        self._contexts = [compile_patterns([rule.context]) for rule in rules]
        if self._starts.accepted[self._starts.start]:
            raise ValueError("a rule must not match the empty text")

    def spans(self, text: str) -> list[tuple[str, int, int, int]]:
        data = text.encode()
        matches = sorted(self._leftmost_matches(data))
        char_offsets = _byte_to_char_offsets(
            data,
            {
                offset
                for start, _, value_start, end in matches
                for offset in (start, value_start, end)
            },
        )
        return [
            (
                self._rules[rule_index].kind,
                char_offsets[start],
                char_offsets[value_start],
                char_offsets[end],
            )
            for start, rule_index, value_start, end in matches
            if char_offsets[end] - char_offsets[value_start]
            >= self._rules[rule_index].min_length
        ]

    def _leftmost_matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, value_start, end)`` for each match, with offsets in bytes."""
        for rule_index, intervals in self._possible_starts(data).items():
            end = 0
            for first, last in reversed(intervals):
                while (start := max(first, end)) <= last:
                    end = self._matches[rule_index].longest(data, start, len(data))
                    yield start, rule_index, self._contexts[rule_index].longest(
                        data, start, end
                    ), end

    def _possible_starts(self, data: bytes) -> dict[int, list[list[int]]]:
        """Return each rule's match start offsets as inclusive byte intervals, in descending order.

        Consecutive offsets are merged, so a hex dump of any size produces a single interval.
        """
        by_rule = defaultdict(list)
        for offset_from_end, rule_indices in self._starts.matches(data[::-1]):
            start = len(data) - offset_from_end
            for rule_index in rule_indices:
                intervals = by_rule[rule_index]
                if intervals and intervals[-1][0] == start + 1:
                    intervals[-1][0] = start
                else:
                    intervals.append([start, start])
        return by_rule


def _byte_to_char_offsets(data: bytes, offsets: set[int]) -> dict[int, int]:
    """Map each UTF-8 byte offset to the number of characters that start before it."""
    boundaries = sorted(offsets)
    continuation_bytes = bytes(range(0x80, 0xC0))
    lengths = (
        len(data[start:end].translate(None, continuation_bytes))
        for start, end in pairwise([0, *boundaries])
    )
    return dict(zip(boundaries, accumulate(lengths), strict=True))
