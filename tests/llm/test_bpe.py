"""Test token IDs against unchunked tiktoken encoding, and the encode/decode round trip."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kithmark.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def plain() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def choppy() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(chunk_length=2)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*" \n\t\r'sa1²._-é字。😀\xa0\x1c\x85\u0301", "'ll", "  ", "the"]
        )
    ).map("".join)
)
def test_chunking_at_safe_boundaries_preserves_token_ids(plain, choppy, text):
    assert choppy.encode(text).tolist() == plain.encode_ordinary(text)


@pytest.mark.parametrize("run", ["a", " ", "\n", "7", "字", "!"])
def test_long_text_without_boundaries_round_trips(tokenizer, run):
    text = run * 1_200_000 + "x"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_and_preserve_columns(
    spark, plain, tokenizer, packed
):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 30_000)]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(docs_df, tokenizer, packed=packed), tokenizer)
    assert result.columns == docs_df.columns
    for text, row in zip(texts, sorted(result.collect()), strict=True):
        ids = plain.encode_ordinary(text or "")
        assert row.token_ids == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert row.decoded == (text or "").encode()


def test_decode_returns_raw_bytes_or_null(spark, plain, tokenizer):
    partial_char_ids = plain.encode_ordinary("\U00013000")[:1]
    tokens_df = table(
        spark,
        "n int, token_ids array<int>",
        list(enumerate([partial_char_ids, [], None, [1, None], [-1], [10**8]])),
    )
    decoded = [
        row.decoded for row in sorted(bpe.decode(tokens_df, tokenizer).collect())
    ]
    assert decoded == [b"\xf0", b"", None, None, None, None]


def test_query_digests_match_reference_encoding(spark, plain, small_dir):
    result = queries.token_round_trip(spark, small_dir)
    assert get_physical_plan(result).count("ArrowEvalPython") == 2
    actual = {row.doc_id: tuple(row[1:]) for row in result.collect()}
    for row in read_table_rows(small_dir, "documents"):
        ids = plain.encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert actual.pop(row["doc_id"]) == (len(ids), *digests)
    assert not actual
