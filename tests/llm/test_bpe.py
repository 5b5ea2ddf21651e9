import base64
import gc
import hashlib
import random
import struct
import time
from string import ascii_lowercase

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    peak_bytes_per_character,
    get_physical_plan,
    generate_prose,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vouchline.llm import bpe
from vouchline.llm.queries import RANK_FILE, encoded_documents
from vouchline.llm.workers import make_scalar_udf, tokenizer_file
from vouchline.sources.schemas import INT

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "merging", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def rank_file():
    return tokenizer_file(RANK_FILE)


@pytest.fixture(scope="module")
def merging(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def encoder(rank_file):
    return bpe.Encoder(bpe.read_ranks(rank_file.read_bytes()))


@settings(max_examples=500, deadline=None)
@given(
    st.text(st.characters(codec="utf-8", exclude_categories=["Cn"]))
    | st.text("ab e's\n1.é")
)
def test_token_ids_match_tiktoken(encoder, merging, text):
    assert encoder.encode(text).tolist() == merging.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=60),
)
def test_matches_tiktoken_with_unreachable_or_misordered_tokens(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert bpe.Encoder(ranks).encode(text).tolist() == build_reference_encoder(
        ranks
    ).encode_ordinary(text)


def test_encoding_time_is_linear_in_pretoken_length(encoder, merging):
    def time_encoding(n_words: int) -> float:
        pretoken = "".join(filter(str.isalpha, generate_prose(n_words, n_words)))
        start_time = time.process_time()
        token_ids = encoder.encode(pretoken)
        elapsed = time.process_time() - start_time
        assert merging.decode(token_ids.tolist()) == pretoken
        return elapsed

    assert time_encoding(100_000) < 40 * time_encoding(10_000)


def test_encoding_long_text_has_low_memory_overhead(encoder):
    assert peak_bytes_per_character(encoder.encode, "one more word " * 30_000) < 3


def test_memory_stays_within_budget_with_many_distinct_words(rank_file, merging):
    budget_bytes, rng = 2**20, random.Random(0)
    encoder = bpe.Encoder(
        bpe.read_ranks(rank_file.read_bytes()), memo_bytes=budget_bytes
    )
    lines = [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(100))
        for _ in range(300)
    ]
    text = "\n".join(lines)
    peak_bytes = peak_bytes_per_character(
        lambda _: [len(encoder.encode(line)) for line in lines], text
    ) * len(text)
    assert peak_bytes < 1.2 * budget_bytes
    assert encoder.encode(text).tolist() == merging.encode_ordinary(text)


def test_workers_release_encoder_after_task(spark, rank_file):
    docs = documents(
        spark, [generate_prose(seed, 20) for seed in range(24)]
    ).repartition(12)
    assert all(collect_sorted_by_id(bpe.encode(docs, rank_file), "token_ids"))
    count_encoders = make_scalar_udf(
        docs,
        INT,
        lambda: lambda _: sum(type(obj) is bpe.Encoder for obj in gc.get_objects()),
    )
    assert set(collect_rows(docs.select(count_encoders("text")))) == {(0,)}


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, rank_file, merging):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    decoded_df = bpe.decode(bpe.encode(docs, rank_file), rank_file)
    assert collect_sorted_by_id(decoded_df, "token_ids") == [
        merging.encode_ordinary(text or "") for text in texts
    ]
    assert collect_sorted_by_id(decoded_df, "decoded") == [
        (text or "").encode() for text in texts
    ]
    assert decoded_df.columns == docs.columns
    single_pass_df = bpe.round_trip(docs, rank_file)
    assert get_physical_plan(single_pass_df).count("coalesce(text") == 1
    assert collect_rows(single_pass_df) == collect_rows(decoded_df)
    assert collect_sorted_by_id(
        bpe.round_trip(docs, rank_file, packed=True), "packed_ids"
    ) == collect_sorted_by_id(bpe.pack_token_ids(decoded_df), "packed_ids")
    verified_df = bpe.encode_and_verify(docs, rank_file)
    assert collect_rows(verified_df, "token_ids", "round_trips") == collect_rows(
        decoded_df.selectExpr("token_ids", "true")
    )


def test_invalid_token_ids_decode_to_null(spark, rank_file):
    values_sql = "(0, array(64, 65)), (1, array()), (2, NULL), (3, array(64, NULL)), (4, array(-1)), (5, array(999999))"
    df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(doc_id, token_ids)"
    ).coalesce(1)
    assert collect_sorted_by_id(bpe.decode(df, rank_file), "decoded") == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert collect_sorted_by_id(
        bpe.pack_token_ids(df.where("doc_id < 4")), "packed_ids"
    ) == [struct.pack("<2I", 64, 65), b"", None, None]


def test_empty_table(spark, rank_file):
    assert (
        collect_rows(bpe.decode(bpe.encode(documents(spark, []), rank_file), rank_file))
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Encoder({b"a": 0})


def test_report_hashes_token_ids_and_bytes_and_encodes_once(spark, data_dir, merging):
    expected = []
    for row in read_corpus_rows(data_dir / "sf0.01"):
        token_ids = merging.encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
    report_df = encoded_documents(spark, data_dir / "sf0.01")
    assert get_physical_plan(report_df).count("coalesce(text") == 1
    assert collect_rows(report_df) == expected
