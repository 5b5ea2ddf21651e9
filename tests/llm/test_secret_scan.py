"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    peak_bytes_per_character,
    generate_prose,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vouchline.llm.automata import compile_patterns
from vouchline.llm.queries import document_secrets
from vouchline.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
)

BACKTRACKING_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "to\u212aen",
    "AKIA",
    "MADEUP0",
    "0123abcd",
    *"=: '\"é🙂",
]
BASE_SCANNER = SecretScanner(BASE_RULES)
FULL_SCANNER = SecretScanner(DEFAULT_RULES)

pattern_strategy = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:B)", r"\d", r"[^\Wa]"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,2}"])
    ),
    max_leaves=5,
)


def scan_with_backtracking(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BACKTRACKING_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(pattern_strategy, min_size=1, max_size=3), st.text("abB1\n", max_size=7)
)
def test_automaton_reports_exact_match_start_and_end_offsets(patterns, text):
    candidate_spans = [
        (start, end) for end in range(len(text) + 1) for start in range(end + 1)
    ]
    spans = {
        (n, a, b)
        for n, pattern in enumerate(patterns)
        for a, b in candidate_spans
        if re.fullmatch(pattern, text[a:b])
    }
    forward_matches = compile_patterns(patterns, anywhere=True).matches(text.encode())
    backward_matches = compile_patterns(
        patterns, anywhere=True, backwards=True
    ).matches(text.encode()[::-1])
    assert {
        (n, offset) for offset, pattern_ids in forward_matches for n in pattern_ids
    } == {(n, end) for n, _, end in spans if end}
    starts = {
        (n, len(text) - offset)
        for offset, pattern_ids in backward_matches
        for n in pattern_ids
    }
    assert starts == {(n, start) for n, start, _ in spans if start < len(text)}


def test_automaton_is_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).transitions) == 4
    assert len(compile_patterns(["(a|b)*abb|(a|b)*babb"]).transitions) == 5
    assert len(compile_patterns(["a{3,}|aaaa+"]).transitions) == 5


@pytest.mark.parametrize("value", [r"^key", r"(a)\1", r"a(?=b)", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", value)])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_rules_match_backtracking_reference(text):
    assert [
        (kind, start, end) for kind, start, _, end in BASE_SCANNER.spans(text)
    ] == scan_with_backtracking(text)
    assert [
        span for span in FULL_SCANNER.spans(text) if span[0] in BACKTRACKING_RULES
    ] == BASE_SCANNER.spans(text)


def test_match_below_min_length_still_consumes_input():
    assert BASE_SCANNER.spans("token=password = madeupmadeup") == []
    assert BASE_SCANNER.spans("🙂 password = madeupmadeup") == [("assign", 2, 13, 25)]


def test_finds_consecutive_fixed_length_matches():
    spans = SecretScanner(
        [SecretRule("three", "a{3}"), SecretRule("two", "a{2}")]
    ).spans("aaaaaaa")
    assert [span[:2] for span in spans] == [
        ("three", 0),
        ("two", 0),
        ("two", 2),
        ("three", 3),
        ("two", 4),
    ]


def test_scanning_long_hex_dump_has_low_memory_overhead():
    assert peak_bytes_per_character(FULL_SCANNER.spans, "f" * 200_000) < 5


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        ),
        ("web_token", f"eyJ{'x' * 15}.eyJ{'x' * 15}.{'x' * 15}"),
        ("bearer", "Bearer " + "x" * 20),
        ("url_password", "://someone:madeup@"),
        ("github", "ghp_" + "x" * 36),
        ("slack", "xoxb-" + "x" * 20),
        ("google", "AIza" + "x" * 35),
        ("stripe", "sk_live_" + "x" * 24),
    ],
)
def test_detects_full_span_of_known_secret_formats(kind, secret):
    assert [
        (detected_kind, start, end)
        for detected_kind, start, _, end in FULL_SCANNER.spans(f"é {secret} .")
    ] == [(kind, 2, 2 + len(secret))]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(0, 300_000) + " " + "f" * 100_000
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]), "secrets"
    )
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans]
        for spans in collect_sorted_by_id(find_secrets(docs), "secrets")
    ]
    assert actual == [
        scan_with_backtracking(text or "") for text in [*EDGE_CASE_TEXTS, long_text]
    ]
    assert actual[-1] == [("hex", len(long_text) - 100_000, len(long_text))]
    assert collect_rows(find_secrets(documents(spark, []))) == []


def test_report_counts_and_hashes_base_rule_spans(spark, data_dir):
    expected = []
    for row in read_corpus_rows(data_dir / "sf0.01"):
        spans = scan_with_backtracking(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BACKTRACKING_RULES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert any(row[1] for row in expected)
    assert (
        collect_rows(document_secrets(spark, data_dir / "sf0.01").drop("spans"))
        == expected
    )
