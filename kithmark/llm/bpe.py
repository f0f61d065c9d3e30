"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from kithmark.llm.batches import apply_batch_udf

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a pre-token always ends and the next is independent of the preceding text: whitespace after
# non-whitespace, punctuation after a letter or digit, and a digit after a letter.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，！？]|(?<=[A-Za-z])[0-9]"
)

_ID = np.dtype("<u4")


class Tokenizer:
    """A BPE tokenizer. Its ranks are serialized with the tasks, so only the driver needs the rank file."""

    def __init__(self, ranks: dict[bytes, int], chunk_length: int = 16_384) -> None:
        """Texts are encoded in chunks of about ``chunk_length`` characters; chunking does not affect the token ids."""
        self.chunk_length = chunk_length
        self._ranks = ranks

    @classmethod
    def from_file(cls, path: str | None = None, **options: int) -> "Tokenizer":
        """Load a file of ``base64 rank`` lines, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, **options
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, treating special token strings as ordinary text."""
        return np.concatenate([np.empty(0, _ID), *self._encode_chunks(text)], dtype=_ID)

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. The result may be invalid UTF-8, as a slice of ids can end mid-character."""
        return self._texts.decode_bytes(token_ids.tolist())

    @cached_property
    def _texts(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "texts",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _pieces(self) -> tiktoken.Encoding:
        """An encoding that treats its input as one pre-token. Built lazily, only for very long character runs."""
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_chunks(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY.search(text, start + self.chunk_length)
            chunk = text[start : boundary.start() if boundary else len(text)]
            if len(chunk) <= 2 * self.chunk_length:
                yield self._texts.encode_to_numpy(chunk, disallowed_special=())
            else:
                # tiktoken's regex engine overflows its stack on very long runs of one character class.
                for match in regex.finditer(SPLIT_PATTERN, chunk):
                    yield self._pieces.encode_to_numpy(match[0], disallowed_special=())
            start += len(chunk)


def encode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``token_ids``: an array of ids or, if ``packed``, their bytes as little-endian unsigned 32-bit integers.

    Null or empty text produces no ids, and long text is never truncated. All rows are preserved, including duplicates,
    and an existing ``token_ids`` column is overwritten. No shuffle is required.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        batch_ids = [tokenizer.encode(value or "") for value in texts.to_pylist()]
        if packed:
            return pa.array([ids.tobytes() for ids in batch_ids], pa.binary())
        return pa.array(
            [ids.astype(np.int32) for ids in batch_ids], pa.list_(pa.int32())
        )

    return df.withColumn(
        "token_ids",
        apply_batch_udf(
            df, text_col, encode_batch, "binary" if packed else "array<int>"
        ),
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the raw bytes for a column of token ids in either format produced by :func:`encode`.

    The result is null if the ids are null or contain an invalid token id. All rows are preserved, and an
    existing ``decoded`` column is overwritten.
    """

    def decode_row(value: bytes | list[int] | None) -> bytes | None:
        if value is None or isinstance(value, list) and None in value:
            return None
        try:
            return tokenizer.decode(
                np.frombuffer(value, _ID)
                if isinstance(value, bytes)
                else np.array(value, _ID)
            )
        except (KeyError, OverflowError, ValueError):
            return None

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [decode_row(value) for value in values.to_pylist()], pa.binary()
        )

    return df.withColumn(
        "decoded", apply_batch_udf(df, ids_col, decode_batch, "binary")
    )
