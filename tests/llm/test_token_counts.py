import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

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
from vouchline.llm.queries import PIECE_MODEL, document_token_counts
from vouchline.llm.token_counts import TokenCounter, count_tokens
from vouchline.llm.workers import tokenizer_file

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores: dict[str, float], byte_fallback: bool = False) -> bytes:
    """Serialize a SentencePiece model with a synthetic vocabulary by encoding its protobuf fields directly."""

    def encode_field(field_number: int, data: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(data)]) + data

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, 1, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x20, 0])
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@pytest.fixture(scope="module")
def segmented_length():
    """Return a reference token counter that uses the Hugging Face unigram encoder with the same vocabulary."""
    model = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    non_control_ids = [
        i for i in range(model.get_piece_size()) if not model.is_control(i)
    ]
    unigram = Unigram(
        [(model.id_to_piece(i), model.get_score(i)) for i in non_control_ids],
        model.unk_id(),
        True,
    )
    return lambda text: len(unigram.tokenize(model.normalize(text))) if text else 0


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=20,
    ),
    st.booleans(),
    st.text("ab é日", max_size=30),
)
@example({"a": -1}, False, "b b")
def test_counts_match_sentencepiece_with_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    model = build_unigram_model(scores, byte_fallback)
    assert TokenCounter(model).count(text) == len(
        SentencePieceProcessor(model_proto=model).encode(text)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    model = build_unigram_model({"▁": -1, "a": -1, "bc": -2, "▁ab": -2, "c": -2})
    assert SentencePieceProcessor(model_proto=model).encode("abc", out_type=str) == [
        "▁",
        "a",
        "bc",
    ]
    assert TokenCounter(model).count("abc") == 3


def test_counting_long_text_does_not_hold_all_words_in_memory():
    counter = TokenCounter(build_unigram_model({"▁": -1, "a": -1, "b": -1}))
    assert peak_bytes_per_character(counter.count, "ab " * 100_000) < 12


def test_handles_edge_case_rows(spark, segmented_length):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]
    model = tokenizer_file(PIECE_MODEL)
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens"), model
    )
    assert collect_sorted_by_id(counts_df, "n_tokens") == list(
        map(segmented_length, texts)
    )
    assert collect_rows(count_tokens(documents(spark, []), model)) == []


def test_report_counts_tokens_for_every_document(spark, data_dir, segmented_length):
    expected = [
        segmented_length(row["text"]) for row in read_corpus_rows(data_dir / "sf0.01")
    ]
    assert (
        collect_sorted_by_id(
            document_token_counts(spark, data_dir / "sf0.01"), "n_tokens"
        )
        == expected
    )
