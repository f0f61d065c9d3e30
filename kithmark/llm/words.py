"""Vectorized tokenization of text batches. Flat arrays avoid per-token Python overhead."""

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ASCII_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, in input order. Null texts produce no tokens."""

    data: np.ndarray
    """Concatenated UTF-8 bytes of all texts, each terminated by a newline."""
    in_word: np.ndarray
    """Boolean mask of the bytes that belong to a token."""
    text_starts: np.ndarray
    """Start byte offset of each text, followed by the end offset of the last text."""
    starts: np.ndarray
    """Start byte offset of each token (inclusive)."""
    ends: np.ndarray
    """End byte offset of each token (exclusive)."""
    codes: np.ndarray
    """Index of each token in ``vocabulary``."""
    vocabulary: pa.Array

    def bounds(self) -> np.ndarray:
        """Return the token offset of each text, followed by the total token count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets relative to the start of the containing text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        bases = self.text_starts[
            np.searchsorted(self.text_starts, offsets, "right") - 1
        ]
        return (
            offsets
            - bases
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, bases)
            )
        )


def split_at_spaces(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    data, text_starts = _concat_texts(texts)
    return _build_tokenized_texts(
        data, text_starts, np.frombuffer(data.translate(_NOT_SPACE), bool)
    )


def split_at_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased sequences of Unicode letters, marks and digits."""
    data, text_starts = _concat_texts(texts)
    in_word = np.frombuffer(data.translate(_ASCII_ALPHANUMERIC), bool).copy()
    non_ascii_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >= 0x80)
    in_word[non_ascii_offsets] = _word_character_mask(
        np.frombuffer(data, np.uint8)[non_ascii_offsets]
    )
    tokens = _build_tokenized_texts(data, text_starts, in_word)
    return replace(tokens, vocabulary=pc.utf8_lower(tokens.vocabulary))


def ngram_hashes(token_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sequence of ``n`` consecutive tokens, indexed by the position of its first token."""
    count = max(len(token_hashes) - n + 1, 0)
    ngrams = token_hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= _GOLDEN_RATIO
        ngrams += token_hashes[offset : offset + count]
    return ngrams


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the pairs in two parallel index arrays. Indexes must be below 2**31."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    keys = keys[runs(keys)[0]]
    return keys >> 32, keys & 0xFFFFFFFF


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    lines = pc.ascii_lower(
        pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n", null_handling="replace"
        )
    )
    offsets = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1)
    return lines.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def _word_character_mask(non_ascii_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-ASCII bytes that belong to a letter, mark or digit."""
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    is_word_char = np.array(
        [unicodedata.category(chr(point))[0] in "LMN" for point in unique_points], bool
    )
    return is_word_char[inverse][np.cumsum(non_ascii_bytes >= 0xC0) - 1]


def _build_tokenized_texts(
    data: bytes, text_starts: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False)).astype(np.int32)
    # Build a zero-copy view of the text buffer in which tokens and separators alternate.
    offsets = pa.py_buffer(np.append(boundaries, np.int32(len(data))))
    segments = pa.Array.from_buffers(
        pa.string(), len(boundaries), [None, offsets, pa.py_buffer(data)]
    )
    tokens = segments.take(np.arange(0, len(boundaries), 2)).dictionary_encode()
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    return TokenizedTexts(
        np.frombuffer(data, np.uint8),
        in_word,
        text_starts,
        starts,
        ends,
        tokens.indices.to_numpy(),
        tokens.dictionary,
    )
