"""Spark expressions for finding, sorting, formatting and redacting text spans.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and the end is exclusive.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from kithmark.llm.expressions import let, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """Regex-based detector for one kind of span."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    """Predicate that validates the matched text. Invalid matches are dropped, and their text is not searched again."""

    def spans(self, text: Column) -> Column:
        """Return the spans of the leftmost non-overlapping matches that pass validation."""
        return as_spans(
            F.filter(
                find_matches(text, self.pattern), lambda m: self.is_valid(m["value"])
            ),
            self.kind,
        )

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a valid match."""
        return exists(regexp_extract_all(text, lit(self.pattern), 0), self.is_valid)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end`` and ``value``, plus the text ``before`` and ``after`` it up to the adjacent match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def as_spans(matches: Column, kind: str) -> Column:
    """Convert structs with ``start`` and ``end`` fields to spans of the given kind."""
    return transform(matches, lambda match: _span(lit(kind), match))


def merge_and_sort_spans(*span_lists: Column) -> Column:
    """Concatenate the span arrays and sort by start offset, preserving input order for ties."""
    keyed = transform(
        concat(*span_lists),
        lambda span, i: struct(span["start"], i, span.alias("span")),
    )
    return sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``. Spans must be sorted by start offset; overlapping spans are merged."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(replacement)),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, redact_segment), ""), tail)

    # Fixed-width UTF-32 allows slicing by offset, whereas UTF-8 must be scanned from the start for every slice.
    ends = prefix_scan(spans["end"], greatest)
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32: let(ends, lambda max_ends: replace_spans(utf32, max_ends)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _span(kind: Column, offsets: Column) -> Column:
    return struct(
        kind.alias("kind"), offsets["start"].alias("start"), offsets["end"].alias("end")
    )
