"""License notice detection that tolerates typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, every match contains at
least one unmodified seed, so an exact search for the seeds finds all candidates. Fuzzy matching runs only on those.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, product

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kithmark.llm.batches import apply_batch_udf
from kithmark.llm.expressions import with_struct_fields

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_RESULT_SCHEMA = (
    "n_words bigint, notices array<struct<"
    "word: bigint, label: string, phrase: string, edits: int, score: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Short phrases from the standard notices of common licenses.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license version 2", 2),
    Notice("apache", "licensed under the apache license", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 2),
    Notice("reserved", "all rights reserved", 2),
)


def find_notices(
    df: DataFrame, notices: Sequence[Notice] = NOTICES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and a ``notices`` array of matches, ordered by position.

    Texts and phrases are normalized by lowercasing A-Z and joining their words with single spaces. Any
    non-alphanumeric ASCII character is a word delimiter, and matches cover whole words. Each match has the zero-based
    index of its first ``word``, a ``label``, a ``phrase``, the number of ``edits``, a ``score`` of 1 minus the edits
    per character, and ``start`` and ``end`` offsets in code points. All exact matches are reported. A fuzzy match is
    dropped if it overlaps a match of the same notice with fewer edits, or with equal edits and an earlier position.

    Null or empty texts have no words, and texts are never truncated. All rows are retained, including duplicates,
    and existing columns with the output names are replaced. No shuffle is required.
    """
    matcher = _NoticeMatcher(notices)
    result_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def search_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                matcher.search(data or b"")
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            result_type,
        )

    return with_struct_fields(
        df, apply_batch_udf(df, text_col, search_batch, _RESULT_SCHEMA)
    )


def _normalize_text(data: bytes) -> str:
    return b" ".join(data.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


class _NoticeMatcher:
    """Fuzzy matcher with one Aho-Corasick automaton for all seeds and one regex per notice and edit distance."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise ValueError("at least one notice is needed")
        self._notices = list(dict.fromkeys(notices))
        self._seeds = ahocorasick.Automaton()
        self._lengths, self._patterns = [], []
        for notice_idx, notice in enumerate(self._notices):
            phrase, num_seeds = (
                _normalize_text(notice.phrase.encode()),
                notice.max_edits + 1,
            )
            if not 1 <= num_seeds <= len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} is too short for {notice.max_edits} edits"
                )
            self._lengths.append(len(phrase))
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                    for k in range(num_seeds)
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
        self._seeds.make_automaton()

    def search(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the notice matches for a UTF-8 text."""
        normalized = _normalize_text(data)
        candidates = {
            (idx, last + 1 - end)
            for last, entries in self._seeds.iter(normalized)
            for idx, end in entries
        }
        matches = (
            sorted(self._verify(data.decode(errors="replace"), normalized, candidates))
            if candidates
            else []
        )
        return normalized.count(" ") + bool(normalized), matches

    def _verify(
        self, text: str, normalized: str, candidates: set[tuple[int, int]]
    ) -> Iterator[tuple]:
        """Yield verified matches. Each candidate is (notice index, start in the normalized text assuming no edits)."""
        word_spans = [match.span() for match in _WORD.finditer(text)]
        word_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=0)
        )

        def find_words_near(offset: int, tolerance: int) -> range:
            return range(
                bisect_left(word_starts, offset - tolerance),
                bisect_right(word_starts, offset + tolerance),
            )

        windows = set()
        for notice_idx, start in candidates:
            tolerance, stop = (
                self._notices[notice_idx].max_edits,
                start + self._lengths[notice_idx] + 1,
            )
            windows.update(
                product(
                    [notice_idx],
                    find_words_near(start, tolerance),
                    find_words_near(stop, tolerance),
                )
            )

        matches = []
        for notice_idx, first, stop in windows:
            window_text = (
                normalized[word_starts[first] : word_starts[stop] - 1]
                if first < stop
                else ""
            )
            edit_counts = (
                k
                for k, pattern in enumerate(self._patterns[notice_idx])
                if pattern.fullmatch(window_text)
            )
            if (edits := next(edit_counts, None)) is not None:
                matches.append((edits, first, stop, notice_idx))

        covered = set()
        for edits, first, stop, notice_idx in sorted(matches):
            notice = self._notices[notice_idx]
            positions = {(notice_idx, word_idx) for word_idx in range(first, stop)}
            if edits == 0 or covered.isdisjoint(positions):
                covered |= positions
                score = 1 - edits / self._lengths[notice_idx]
                yield first, notice.label, notice.phrase, edits, score, word_spans[
                    first
                ][0], word_spans[stop - 1][1]
